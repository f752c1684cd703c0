"""SimHash over shingle windows (Charikar, 2002) and multi-index fingerprint search (Norouzi et al., 2012)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from readnext.llm.text import sizes_to_offsets, concat_ranges

BITS = 64
MAX_BLOCK_BITS = 16


@dataclass(frozen=True)
class SimHashVotes:
    """Per-bit prefix sums of integer shingle weights, added where the hash bit is set and subtracted otherwise.

    Row ``i`` of ``balance`` covers the first ``i`` shingles. Several counters of dtype ``lane`` are packed into each
    64-bit word. They may overflow into each other, but the difference between two rows remains correct.
    """

    balance: np.ndarray
    lane: np.dtype

    @classmethod
    def of(
        cls, hashes: np.ndarray, weights: np.ndarray, max_window_size: int
    ) -> SimHashVotes:
        """Accumulate the votes for windows of up to ``max_window_size`` shingles."""
        lane = np.min_scalar_type(2 * max_window_size * int(weights.max(initial=0)))
        votes = np.zeros((len(hashes) + 1, BITS), lane)
        np.multiply(
            np.unpackbits(hashes.view(np.uint8)),
            (2 * weights.astype(lane)).repeat(BITS),
            out=votes[1:].ravel(),
        )
        packed = votes.view(np.uint64)
        packed[1:] -= (weights.astype(np.uint64) * _broadcast_to_lanes(1, lane))[
            :, None
        ]
        return cls(np.cumsum(packed, axis=0, out=packed), lane)

    def __len__(self) -> int:
        return len(self.balance)

    def at(self, row_indices: np.ndarray) -> SimHashVotes:
        """Select the rows at the given indices."""
        return SimHashVotes(self.balance.take(row_indices, axis=0), self.lane)

    def fingerprints(self, lag: int) -> np.ndarray:
        """Compute the SimHash of the shingles between rows ``i`` and ``i + lag``, in constant time per fingerprint."""
        bias, biased_balance = self._raised
        return np.packbits(
            (biased_balance[lag:] - self.balance[:-lag]).view(self.lane) > bias
        ).view(np.uint64)

    @cached_property
    def _raised(self) -> tuple[int, np.ndarray]:
        """A bias of half the lane range, and the balance plus that bias, so subtraction never borrows across lanes."""
        bias = np.iinfo(self.lane).max // 2
        return bias, self.balance + _broadcast_to_lanes(bias, self.lane)


def _broadcast_to_lanes(value: int, lane: np.dtype) -> np.uint64:
    return np.full(8 // lane.itemsize, value, lane).view(np.uint64)[0]


def hamming_neighbourhoods(
    radius: int, n_blocks: int
) -> list[tuple[int, int, np.ndarray]]:
    """Return each bit block's shift, its mask, and all bit-flip patterns within its per-block radius.

    The per-block radii sum to ``radius + 1 - n_blocks``, so fingerprints that exceed all of them are beyond ``radius``.
    """
    if n_blocks * MAX_BLOCK_BITS < BITS:
        raise ValueError(f"a block can have at most {MAX_BLOCK_BITS} bits")
    neighbourhoods = []
    for block in range(n_blocks):
        shift, end = (BITS * boundary // n_blocks for boundary in (block, block + 1))
        values = np.arange(1 << end - shift)
        neighbourhoods.append(
            (
                shift,
                len(values) - 1,
                values[
                    np.bitwise_count(values) <= max(0, (radius - block) // n_blocks)
                ],
            )
        )
    return neighbourhoods


@dataclass(frozen=True)
class HammingIndex:
    """Finds every stored fingerprint within Hamming distance ``radius`` of a query, with one lookup per bit block.

    Each fingerprint is indexed under all ``hamming_neighbourhoods`` of its blocks. ``occupied`` is a bitmap with one
    bit per block and key; the ``n``-th set bit maps to the bucket of ``members`` starting at ``offsets[n]``.
    """

    stored: np.ndarray
    radius: int
    blocks: list[tuple[int, int]]
    occupied: np.ndarray
    set_before: np.ndarray
    offsets: np.ndarray
    members: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, radius: int, n_blocks: int) -> HammingIndex:
        """Index the fingerprints by each of their ``n_blocks`` contiguous bit blocks."""
        neighbourhoods = hamming_neighbourhoods(radius, n_blocks)
        keys = np.hstack(
            [
                ((fingerprints[:, None] >> shift & mask).view(np.int64) ^ flips)
                + (block_index << MAX_BLOCK_BITS)
                for block_index, (shift, mask, flips) in enumerate(neighbourhoods)
            ]
        )
        counts = np.bincount(keys.ravel(), minlength=n_blocks << MAX_BLOCK_BITS)
        occupied = np.packbits(counts > 0, bitorder="little").view("<u8")
        offsets = sizes_to_offsets(counts[counts > 0])
        members = np.argsort(keys.ravel()) // keys.shape[1]
        int32_arrays = (
            array.astype(np.int32)
            for array in (
                sizes_to_offsets(np.bitwise_count(occupied)),
                offsets,
                members,
            )
        )
        return cls(
            fingerprints,
            radius,
            [block[:2] for block in neighbourhoods],
            occupied,
            *int32_arrays,
        )

    def search(
        self, queries: np.ndarray, margin: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query index and stored fingerprint index of each pair within the radius.

        The lookups also retrieve most pairs just beyond the radius. Those within ``margin`` extra bits are included.
        """
        is_occupied = np.unpackbits(
            self.occupied.view(np.uint8), bitorder="little"
        ).view(bool)
        hit_indices, keys = [], []
        for block_index, (shift, mask) in enumerate(self.blocks):
            block_keys = (queries >> shift & mask).view(np.int64)
            hit_indices.append(
                np.flatnonzero(
                    is_occupied[block_index << MAX_BLOCK_BITS :].take(block_keys)
                )
            )
            keys.append(
                block_keys.take(hit_indices[-1]) + (block_index << MAX_BLOCK_BITS)
            )
        hit_indices = np.concatenate(hit_indices)
        keys = np.concatenate(keys)
        rank_in_word = np.bitwise_count(
            self.occupied.take(keys >> 6) << (~keys & 63).view(np.uint64)
        )
        bucket_ranks = self.set_before.take(keys >> 6) + rank_in_word.astype(np.int64)
        starts = self.offsets.take(bucket_ranks - 1)
        sizes = self.offsets.take(bucket_ranks) - starts
        collisions = np.flatnonzero(sizes > 1)
        query_indices = np.concatenate(
            [hit_indices, np.repeat(hit_indices[collisions], sizes[collisions] - 1)]
        )
        stored_indices = self.members.take(
            np.concatenate(
                [starts, concat_ranges(starts[collisions] + 1, sizes[collisions] - 1)]
            )
        )
        matches = np.flatnonzero(
            np.bitwise_count(
                queries.take(query_indices) ^ self.stored.take(stored_indices)
            )
            <= self.radius + margin
        )
        return np.divmod(
            np.unique(
                query_indices[matches] * len(self.stored) + stored_indices[matches]
            ),
            len(self.stored),
        )
