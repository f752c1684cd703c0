"""Dense matrix utilities shared by several models."""

from __future__ import annotations

import numpy as np

# Eigenvalues at or below this fraction of the largest are treated as floating-point noise.
EIGENVALUE_TOLERANCE = 1e-12


class ConvergenceError(ArithmeticError):
    """Raised when a fit reaches its iteration limit. An unconverged model is never returned."""


def eigendecompose(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues in descending order and the matching eigenvectors as columns."""
    values, vectors = np.linalg.eigh(matrix)
    return values[::-1], np.ascontiguousarray(vectors[:, ::-1])


def truncated_eigendecompose(
    matrix: np.ndarray, rtol: float = EIGENVALUE_TOLERANCE
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``eigendecompose``, but drop eigenvalues at or below ``rtol`` times the largest."""
    values, vectors = eigendecompose(matrix)
    is_significant = values > rtol * values.max(initial=0)
    return values[is_significant], vectors[:, is_significant]


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Compute the log-softmax of each row."""
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def uniform_by_id(ids: np.ndarray, num_columns: int, seed: int) -> np.ndarray:
    """Generate a deterministic row of pseudo-random numbers in [0, 1) per id, independent of partitioning."""
    # SplitMix64 (Steele, Lea and Flood, 2014), with one stream for each column.
    streams = np.random.default_rng(seed).integers(
        0, 2**64, num_columns, dtype=np.uint64
    )
    state = ids.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + streams
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (state >> np.uint64(11)) / 2.0**53
