"""Cross-polytope locality-sensitive hashing (LSH) with fast rotations and multiprobe (Andoni et al., 2015)."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from readnext.llm.text import GOLDEN_GAMMA, mix64

# Shorter vectors are padded to this width, below which three Hadamard rounds poorly approximate a random rotation.
MIN_WIDTH = 64
SKETCH_LANES = 2

_ROUNDS = 3
_TRIAL_PAIRS = 2_000


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    width = len(columns)
    result = np.ascontiguousarray(columns * columns.dtype.type(width**-0.5))
    for stage in range(width.bit_length() - 1):
        low, high = result.reshape(width >> stage + 1, 2, -1).swapaxes(0, 1)
        low[:], high[:] = low + high, low - high
    return result


@dataclass(frozen=True)
class PolytopeHash:
    """Angular LSH with ``tables`` hash tables of ``2 ** bits`` buckets each, for vectors of up to ``width`` dimensions.

    Each hash rotates the vector and returns the nearest signed axis; hashes are concatenated to reach ``bits`` bits.
    In each table, the first of a vector's ``probes`` buckets is its primary bucket, and the others are those most
    likely to contain its neighbours. Two vectors *collide* if they share a bucket that is primary for at least one.
    """

    width: int
    bits: int
    probes: int
    tables: int = 1
    seed: int = 0

    def reaching(self, recall: float, cosine: float) -> PolytopeHash:
        """Return a copy with enough tables to reach ``recall`` at this cosine similarity, estimated on random pairs."""
        first, noise = np.random.default_rng(self.seed).standard_normal(
            (2, _TRIAL_PAIRS, self.width), np.float32
        )
        first /= np.linalg.norm(first, axis=1, keepdims=True)
        noise -= first * (first * noise).sum(axis=1, keepdims=True)
        second = cosine * first + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(
            noise, axis=1, keepdims=True
        )
        one_table = replace(self, tables=1)
        collisions = np.count_nonzero(
            collide_below(one_table.buckets(first), one_table.buckets(second), np.inf)
        )
        if not collisions:
            raise ValueError(
                f"a cosine of {cosine} is too low to be found by hashing into {self.bits} bits"
            )
        return replace(
            self,
            tables=math.ceil(
                math.log1p(-recall) / math.log1p(-collisions / (_TRIAL_PAIRS + 1))
            ),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids indexed by vector, table and probe. Ids are not shared across tables or vector lengths."""
        return np.stack(
            [self._probe(vectors, table) for table in range(self.tables)], axis=1
        ).view(np.int64)

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return a SimHash sketch per vector: the sign bits of its rotated components, packed into 64-bit lanes.

        The fraction of bits in which two sketches differ is approximately the angle between the vectors divided by pi.
        """
        signs = np.hstack(
            [self._rotated(vectors, lane)[:, :64] > 0 for lane in range(SKETCH_LANES)]
        )
        return np.ascontiguousarray(np.packbits(signs, axis=1)).view(np.int64)

    def _probe(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Use beam search to find the concatenated hashes with the smallest sum of squared gaps to the nearest axes."""
        rows = np.arange(len(vectors))[:, None]
        hash_bits = self.width.bit_length()
        ids = np.full((len(vectors), 1), vectors.shape[1] << 32 | table, np.uint64)
        costs = np.zeros((len(vectors), 1))
        for offset in range(0, self.bits, hash_bits):
            rotated = self._rotated(vectors, SKETCH_LANES + table, offset)[
                :, : 1 << min(hash_bits, self.bits - offset) - 1
            ]
            axes, gaps = _nearest_axes(rotated, self.probes)
            ids = mix64(
                ids[:, :, None] * GOLDEN_GAMMA + axes[:, None].astype(np.uint64)
            ).reshape(len(vectors), -1)
            costs = (costs[:, :, None] + gaps[:, None] ** 2).reshape(len(vectors), -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            ids, costs = ids[rows, best], costs[rows, best]
        return ids

    def _rotated(self, vectors: np.ndarray, *stream: int) -> np.ndarray:
        columns = np.zeros((self.width, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        for signs in np.random.default_rng([self.seed, *stream]).choice(
            np.float32([-1, 1]), (_ROUNDS, self.width, 1)
        ):
            columns = hadamard(columns * signs)
        return columns.T


def collide_below(left: np.ndarray, right: np.ndarray, limit: float) -> np.ndarray:
    """Return whether each pair, given as ``PolytopeHash.buckets``, collides in a bucket with an id below ``limit``."""
    directions = (left, right), (right, left)
    collisions = (
        (indexed[:, :, :1] == probes) & (probes < limit)
        for indexed, probes in directions
    )
    return np.logical_or(*collisions).any(axis=(1, 2))


def max_sketch_distance(cosine: float) -> int:
    """Return the sketch Hamming distance allowed at this cosine similarity: five standard deviations above the mean."""
    bits = 64 * SKETCH_LANES
    flip_prob = math.acos(cosine) / math.pi
    return (
        math.ceil(bits * flip_prob + 5 * math.sqrt(bits * flip_prob * (1 - flip_prob)))
        + 2
    )


def _nearest_axes(rotated: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` signed axes nearest to each row, and the gap between each projection and the largest."""
    components = np.ascontiguousarray(np.hstack([rotated, -rotated]))
    rows = np.arange(len(rotated))
    axes, values = [], []
    for _ in range(min(count, components.shape[1])):
        axes.append(components.argmax(axis=1))
        values.append(components[rows, axes[-1]])
        components[rows, axes[-1]] = -np.inf
    return np.column_stack(axes), values[0][:, None] - np.column_stack(values)
