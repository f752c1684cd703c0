"""A Merkle tree stored as an append-only log in post-order (Crosby and Wallach, 2009)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import count

import numpy as np


@dataclass(frozen=True)
class TreeShape:
    """A tree in which each group of ``fan_out`` consecutive nodes shares a parent. A level's last group may be smaller.

    A node is identified by its level (0 for the leaves) and its zero-based index within that level.
    """

    leaves: int
    fan_out: int

    @property
    def height(self) -> int:
        return next(level for level in count() if self.fan_out**level >= self.leaves)

    def width(self, level: int | np.ndarray) -> int | np.ndarray:
        """Return the number of nodes at a level."""
        return -(-self.leaves // self.fan_out**level)

    def position(self, level: int | np.ndarray, index: np.ndarray) -> np.ndarray:
        """Return each node's log position, which follows its descendants and all nodes completed before its first leaf."""
        level_spans = self.fan_out ** np.arange(self.height + 1)
        node_span = np.expand_dims(self.fan_out**level, -1)
        first_leaf = index[..., None] * node_span
        subtree_widths = -(
            -np.minimum(node_span, self.leaves - first_leaf) // level_spans
        ) * (level_spans <= node_span)
        return (first_leaf // level_spans + subtree_widths).sum(axis=-1) - 1

    def siblings(self, leaf_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log positions and sides of the siblings along each leaf's path to the root.

        Both arrays are indexed by leaf, level and slot in the sibling group. The side is -1 for a left sibling, 1 for a
        right sibling and 0 for the path node itself or an empty slot.
        """
        levels = np.arange(self.height)[:, None]
        ancestors = leaf_indices[:, None, None] // self.fan_out**levels
        group = ancestors - ancestors % self.fan_out + np.arange(self.fan_out)
        return self.position(levels, group), np.sign(group - ancestors) * (
            group < self.width(levels)
        )

    def append(
        self, base_level: int, start_index: int, digests: Sequence[str], top_level: int
    ) -> Iterator[tuple[int, int, int, str]]:
        """Yield ``(position, level, index, digest)`` for consecutive nodes at ``base_level`` and their ancestors.

        Each ancestor, up to ``top_level``, is emitted after its last child. ``start_index`` must be aligned with the
        start of a subtree rooted at ``top_level``.
        """
        pending_digests: list[list[str]] = [[] for _ in range(top_level)]
        positions = self.position(
            base_level, start_index + np.arange(len(digests))
        ).tolist()
        for position, index, digest in zip(positions, count(start_index), digests):
            yield position, base_level, index, digest
            for level in range(base_level, top_level):
                pending_digests[level].append(digest)
                if len(
                    pending_digests[level]
                ) < self.fan_out and index + 1 < self.width(level):
                    break
                digest, pending_digests[level] = (
                    sha256("".join(pending_digests[level]).encode()).hexdigest(),
                    [],
                )
                position = position + 1
                index = index // self.fan_out
                yield position, level + 1, index, digest
