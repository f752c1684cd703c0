"""Tests for the numeric routines that run inside Spark tasks."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from readnext.numeric import arrow
from readnext.numeric.arrow import (
    with_buffered_output,
    group_batches_by_key,
    vectors_to_matrix,
    matrix_to_vectors,
)
from readnext.numeric.blocks import sum_batches
from readnext.numeric.dense import uniform_by_id
from readnext.numeric.sparse import SparseRows, to_dense, sum_by_group

shapes = array_shapes(min_dims=2, max_dims=2, max_side=9)
matrices = arrays(np.float64, shapes, elements=st.sampled_from([0, 0, 1, -2.5]))
fast_settings = settings(deadline=None, database=None)


@fast_settings
@given(matrices, st.sampled_from([1, 5, 70]))
def test_sparse_products_match_dense_products(matrix, num_columns):
    rows = SparseRows.from_dense(matrix)
    rng = np.random.default_rng(0)
    right = rng.random((matrix.shape[1], num_columns))
    left = rng.random((num_columns, len(matrix)))
    np.testing.assert_allclose(rows @ right, matrix @ right, atol=1e-12)
    np.testing.assert_allclose(left @ rows, left @ matrix, atol=1e-12)
    groups = rng.integers(0, 3, len(matrix))
    selector = np.eye(3)[groups].T * left[0]
    np.testing.assert_allclose(
        sum_by_group(rows, groups, 3, left[0]), selector @ matrix, atol=1e-12
    )


@fast_settings
@given(matrices, st.integers(0, 9), st.booleans())
def test_sliced_vector_column_round_trips(matrix, start, sparse):
    column = matrix_to_vectors(SparseRows.from_dense(matrix) if sparse else matrix)
    np.testing.assert_array_equal(
        to_dense(vectors_to_matrix(column[start:], matrix.shape[1])), matrix[start:]
    )


@fast_settings
@given(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 4))
def test_groups_are_reassembled_across_batches(keys, batch_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    expected = [[key] * keys.count(key) for key in sorted(set(keys))]
    assert [
        group["key"].to_pylist() for group in group_batches_by_key(batches, "key")
    ] == expected


def test_output_is_buffered_until_end_of_input_or_byte_limit(monkeypatch):
    batches = pa.table({"number": range(10)}).to_batches(2)

    def count_unread_after_first_output() -> int:
        source = iter(batches)
        assert (
            next(with_buffered_output(lambda batch_iter: batch_iter)(source))
            == batches[0]
        )
        return len(list(source))

    assert count_unread_after_first_output() == 0
    monkeypatch.setattr(arrow, "HELD_OUTPUT_BYTES", 2 * batches[0].nbytes)
    assert count_unread_after_first_output() == 3
    assert (
        list(with_buffered_output(lambda batch_iter: batch_iter)(iter(batches)))
        == batches
    )


def test_random_numbers_are_deterministic_per_id_and_uniform():
    ids = np.arange(-5_000, 5_000)
    samples = uniform_by_id(ids, 4, seed=0)
    np.testing.assert_array_equal(uniform_by_id(ids[::-7], 4, seed=0), samples[::-7])
    np.testing.assert_allclose(
        np.quantile(samples, [0, 0.25, 0.5, 1]), [0, 0.25, 0.5, 1], atol=0.02
    )
    np.testing.assert_allclose(np.corrcoef(samples.T), np.eye(4), atol=0.05)


def test_buffered_output_uses_bounded_memory():
    def generate_large_batches(batches):
        return (
            pa.record_batch({"number": pa.repeat(number, 1 << 18)})[1:]
            for number in range(50)
        )

    baseline_bytes = pa.total_allocated_bytes()
    actual = []
    for batch in with_buffered_output(generate_large_batches)(iter([])):
        assert pa.total_allocated_bytes() - baseline_bytes < 16 << 20
        actual.append((batch["number"][0].as_py(), len(batch)))
    assert actual == [(number, (1 << 18) - 1) for number in range(50)]


def test_large_partial_sums_are_reduced_to_one_row_before_collect(spark, monkeypatch):
    df_class, collected = type(spark.range(0)), []
    to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class, "toArrow", lambda df: collected.append(to_arrow(df)) or collected[-1]
    )
    (total,) = sum_batches(
        spark.range(8, numPartitions=2),
        lambda batch: (np.full(10**6, len(batch)),),
        8 * 10**6,
    )
    assert (total == 8).all() and [len(table) for table in collected] == [1]
