"""Subword segmentation lattices for batches of words, and the forward-backward algorithm over them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from readnext.llm.text import even_slices, offsets_to_run_ids, concat_ranges, to_bytes

_SLICE_BYTES = 1 << 16


@dataclass(frozen=True)
class PieceTrie:
    """A trie of reversed pieces. Node 0 is the root; other nodes have a parent, a byte and an optional piece id."""

    parents: np.ndarray
    labels: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> PieceTrie:
        """Build a trie from distinct, non-empty pieces, using each piece's index in the sequence as its id."""
        nodes: dict[tuple[int, int], int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in reversed(piece):
                node = nodes.setdefault((node, byte), len(nodes) + 1)
            terminal_nodes.append(node)
        piece_ids = np.full(len(nodes) + 1, -1, np.int32)
        piece_ids[terminal_nodes] = np.arange(len(pieces))
        return cls(*np.array(list(nodes), np.int32).T, piece_ids)

    @cached_property
    def children(self) -> np.ndarray:
        """Transition table mapping ``node * 256 + byte`` to the child node, or 0 if there is none.

        Each task builds its own copy, which is cheaper than serializing it.
        """
        table = np.zeros(len(self.pieces) << 8, np.min_scalar_type(len(self.pieces)))
        table[self.parents << 8 | self.labels] = np.arange(1, len(self.pieces))
        return table

    def lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        """Yield each slice of a binary column of words with its lattice. Each word is prefixed with a space."""
        prefixed = pc.binary_join_element_wise(b" ", words, b"")
        for rows in even_slices(to_bytes(prefixed)[1], _SLICE_BYTES):
            yield rows, self._lattice(*to_bytes(prefixed[rows]))

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> Lattice:
        depths = concat_ranges(1, np.diff(offsets))
        depth_order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        depths = depths[depth_order]
        word_ids = offsets_to_run_ids(offsets)[depth_order]
        matches = []
        active = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        size = 0
        while len(active):
            nodes = self.children[nodes << 8 | data[depth_order[active] - size]].astype(
                np.int64
            )
            size += 1
            pieces = self.pieces[nodes]
            matched = np.flatnonzero(pieces >= 0)
            matches.append(
                (active[matched], pieces[matched], np.full(len(matched), size))
            )
            extendable = np.flatnonzero((nodes > 0) & (depths[active] > size))
            active = active[extendable]
            nodes = nodes[extendable]
        ends, pieces, sizes = map(np.concatenate, zip(*matches))
        order = np.argsort(ends, kind="stable")
        ends = ends[order]
        targets = (depth_order + word_ids + 1)[ends]
        return Lattice(
            offsets + np.arange(len(offsets)),
            targets - sizes[order],
            targets,
            pieces[order],
            depths[ends],
        )


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice with a state at every byte boundary of a word and an edge for every matching piece.

    ``offsets`` delimit each word's states. Edges are sorted by the ``depths`` of their targets, then by target.
    """

    offsets: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    depths: np.ndarray

    def log_likelihoods(self, piece_scores: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        return self._forward(piece_scores[self.pieces])[self.offsets[1:] - 1]

    def expected_uses(
        self, piece_scores: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece across these words, weighted by ``word_counts``."""
        scores = piece_scores[self.pieces]
        word_ids = offsets_to_run_ids(self.offsets)[self.targets]
        forward = self._forward(scores)
        steps = self.targets - self.sources - self.depths
        order = np.argsort(steps * self.offsets[-1] + self.sources)
        backward = self._sweep(
            self.targets[order], self.sources[order], scores[order], steps[order]
        )
        log_posteriors = (
            forward[self.sources]
            + scores
            + backward[self.targets]
            - forward[self.offsets[1:] - 1][word_ids]
        )
        return np.bincount(
            self.pieces,
            np.exp(log_posteriors) * word_counts[word_ids],
            len(piece_scores),
        )

    def _forward(self, scores: np.ndarray) -> np.ndarray:
        return self._sweep(self.sources, self.targets, scores, self.depths)

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        scores: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total probability of all paths into each state, vectorizing each step across words."""
        log_probs = np.zeros(self.offsets[-1])
        edge_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        step_offsets = np.flatnonzero(
            np.diff(
                steps[edge_offsets[:-1]], prepend=steps[0] - 1, append=steps[-1] + 1
            )
        )
        for start, stop in pairwise(step_offsets.tolist()):
            groups = edge_offsets[start:stop]
            edges = slice(edge_offsets[start], edge_offsets[stop])
            log_probs[targets[groups]] = np.logaddexp.reduceat(
                log_probs[sources[edges]] + scores[edges], groups - groups[0]
            )
        return log_probs
