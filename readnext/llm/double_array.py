"""A double-array trie of integer sequences (Aoe, 1989)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ROOT = 0
FREE = -1


@dataclass(frozen=True)
class DoubleArray:
    """A trie in which state ``s`` transitions on symbol ``c`` to ``t = base[s] + c`` if ``check[t] == s``.

    Sequences are passed as one concatenated array, with their start offsets followed by the final end offset.
    """

    base: np.ndarray
    check: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, offsets: np.ndarray) -> DoubleArray:
        """Build a trie level by level from sequences of small, non-negative symbols."""
        alphabet_size = int(symbols.max(initial=0)) + 1
        trie = cls(np.zeros(1, np.int64), np.array([ROOT]))
        states = np.full(len(offsets) - 1, ROOT)
        for active, positions in _iter_levels(offsets):
            parents, labels = np.divmod(
                np.unique(states[active] * alphabet_size + symbols[positions]),
                alphabet_size,
            )
            trie = trie._with_edges(parents, labels)
            states[active] = trie.step(states[active], symbols[positions])
        return trie

    @property
    def nodes(self) -> np.ndarray:
        """All states except the root. ``check`` holds their parents."""
        return np.flatnonzero(self.check != FREE)[1:]

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each state and symbol, or ``FREE`` if there is no transition."""
        targets = self.base[states] + symbols
        is_valid = (states != FREE) & (targets > ROOT) & (targets < len(self.check))
        return np.where(
            is_valid & (self.check.take(targets, mode="clip") == states), targets, FREE
        )

    def walk(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the state after each symbol of each sequence."""
        visited = np.empty(len(symbols), np.int64)
        states = np.full(len(offsets) - 1, ROOT)
        for active, positions in _iter_levels(offsets):
            visited[positions] = states[active] = self.step(
                states[active], symbols[positions]
            )
        return visited

    def subtree_sums(self, values: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each state and its descendants, given each state's level."""
        sums, nodes = values.copy(), self.nodes
        deepest_first = nodes[np.argsort(-levels[nodes])]
        for level_nodes in np.split(
            deepest_first, np.flatnonzero(np.diff(levels[deepest_first])) + 1
        ):
            np.add.at(sums, self.check[level_nodes], sums[level_nodes])
        return sums

    def _with_edges(self, parents: np.ndarray, labels: np.ndarray) -> DoubleArray:
        """Add all edges (sorted) of the given leaf states. Place siblings first-fit, then fill gaps with single children."""
        trie = self
        _, starts, child_counts = np.unique(
            parents, return_index=True, return_counts=True
        )
        for start, n_children in zip(
            starts[child_counts > 1], child_counts[child_counts > 1]
        ):
            label_offsets = labels[start : start + n_children] - labels[start]
            trie, slots = trie._with_room(label_offsets[-1] + 1)
            slots = slots[slots < len(trie.check) - label_offsets[-1]]
            for offset in label_offsets[1:]:
                slots = slots[trie.check[slots + offset] == FREE]
            trie.base[parents[start]], trie.check[slots[0] + label_offsets] = (
                slots[0] - labels[start],
                parents[start],
            )
        singletons = starts[child_counts == 1]
        trie, slots = trie._with_room(len(singletons))
        trie.base[parents[singletons]], trie.check[slots[: len(singletons)]] = (
            slots[: len(singletons)] - labels[singletons],
            parents[singletons],
        )
        return trie

    def _with_room(self, n_slots: int) -> tuple[DoubleArray, np.ndarray]:
        """Return a copy with exactly ``n_slots`` free slots after its last state, and the indices of all its free slots."""
        end = np.flatnonzero(self.check != FREE)[-1] + 1
        base, check = (
            np.concatenate([array[:end], np.full(n_slots, FREE)])
            for array in (self.base, self.check)
        )
        return DoubleArray(base, check), np.flatnonzero(check == FREE)


def _iter_levels(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each level, yield the indices of the sequences that reach it and the positions of their symbols at that level."""
    lengths = np.diff(offsets)
    for level in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > level)
        yield active, offsets[active] + level
