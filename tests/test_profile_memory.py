"""Tests for per-task memory usage when averaging user profiles."""

import tracemalloc

import numpy as np
import pyarrow as pa

from readnext.numeric.arrow import matrix_to_vectors
from readnext.numeric.sparse import SparseRows
from readnext.operators import tfidf


def test_average_by_user_streams_results_in_small_batches(monkeypatch):
    monkeypatch.setattr(tfidf, "_COMBINE_CELLS", 4_000)
    vectors = matrix_to_vectors(
        SparseRows.from_dense(np.random.default_rng(1).random((2_000, 400)) + 1)
    )
    ratings_batch = pa.record_batch(
        {"user_id": np.arange(2_000), "rating": np.ones(2_000), "vector": vectors}
    )
    user_ids = []
    tracemalloc.start()
    try:
        for profile_batch in tfidf._average_by_user([ratings_batch]):
            user_ids += profile_batch["user_id"].to_pylist()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert user_ids == list(range(2_000))
    assert peak_bytes < ratings_batch.nbytes / 4
