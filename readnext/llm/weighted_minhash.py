"""Improved consistent weighted sampling (Ioffe, 2010) and the weighted Jaccard similarity that it estimates."""

from __future__ import annotations

import numpy as np

from readnext.llm.text import (
    GOLDEN_GAMMA,
    even_slices,
    mix64,
    offsets_to_run_ids,
    make_salts,
)

# Elements sampled per slice, kept small enough for the working arrays to fit in the CPU cache.
_SLICE_ELEMENTS = 16_384


def weighted_minhash_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute a signature of ``n_hashes`` hashed samples for each weighted set delimited by ``offsets``.

    Sets must be non-empty and weights positive. The probability that two signatures match at a given position equals
    the weighted Jaccard similarity of their sets.
    """
    signatures = np.empty((len(offsets) - 1, n_hashes), np.uint64)
    for set_slice in even_slices(offsets, _SLICE_ELEMENTS):
        span = slice(offsets[set_slice.start], offsets[set_slice.stop])
        bounds = offsets[set_slice.start : set_slice.stop + 1] - span.start
        members = elements[span]
        log_weights = np.log(weights[span]).astype(np.float32)
        set_ids = offsets_to_run_ids(bounds)
        for hash_index, salt in enumerate(make_salts(n_hashes)):
            r, c, beta = _draw_variates(members, salt)
            level = np.floor(log_weights / r + beta)
            log_a = np.log(c) - r * (level - beta + 1)
            min_indices = np.flatnonzero(
                log_a == np.minimum.reduceat(log_a, bounds[:-1])[set_ids]
            )
            sample_indices = min_indices[np.searchsorted(min_indices, bounds[:-1])]
            sample_levels = level[sample_indices].astype(np.int64).view(np.uint64)
            signatures[set_slice, hash_index] = mix64(
                (members[sample_indices] + sample_levels * GOLDEN_GAMMA) ^ salt
            )
    return signatures


def weighted_jaccard(
    elements: np.ndarray,
    weights: np.ndarray,
    other_elements: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Return the sum of minimum weights over the sum of maximum weights for two non-empty sets of distinct elements."""
    _, indices, other_indices = np.intersect1d(
        elements, other_elements, assume_unique=True, return_indices=True
    )
    intersection = np.minimum(weights[indices], other_weights[other_indices]).sum()
    return float(intersection / (weights.sum() + other_weights.sum() - intersection))


def _draw_variates(
    elements: np.ndarray, salt: np.uint64
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draw two Gamma(2, 1) variates and one uniform variate per element, determined only by the element and salt."""
    first_hash = mix64(elements + salt)
    second_hash = mix64(first_hash)

    def to_uniform(bits: np.ndarray, shift: int) -> np.ndarray:
        return (
            ((bits >> shift).astype(np.int32) & (1 << 21) - 1).astype(np.float32) + 0.5
        ) * 2.0**-21

    r, c = (
        -np.log(to_uniform(bits, 0) * to_uniform(bits, 21))
        for bits in (first_hash, second_hash)
    )
    return r, c, to_uniform(first_hash, 42)
