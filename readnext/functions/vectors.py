"""Column expressions for vectors.

A dense vector is an ``array<double>``. A sparse one is a struct of ascending indices (``slots``) and their ``weights``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    concat,
    inline_outer,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from readnext.functions.lists import coalesce_to_empty

SPARSE_VECTOR = "struct<slots: array<int>, weights: array<double>>"


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def norm(vector: Column) -> Column:
    """Return the L2 norm of an array."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def sparse_vector(indices: Column, weights: Column) -> Column:
    """Build a sparse vector from arrays of indices and weights."""
    return struct(indices.alias("slots"), weights.alias("weights"))


def explode_sparse(vector: Column) -> Column:
    """Explode a sparse vector into one ``(slot, weight)`` row per stored value, or one row of nulls if it has none."""
    return inline_outer(arrays_zip(vector["slots"], vector["weights"])).alias(
        "slot", "weight"
    )


def one_hot(index: Column) -> Column:
    """Return a sparse vector with a single 1 at ``index``."""
    return sparse_vector(array(index), array(lit(1.0)))


def concat_sparse(*blocks: tuple[Column, int]) -> Column:
    """Concatenate sparse vectors given as ``(vector, offset)`` pairs. A null vector is treated as all zeros."""

    def shift_indices(block: Column, offset: int) -> Column:
        return transform(
            coalesce_to_empty(block["slots"]), lambda index: index + offset
        )

    indices = concat(*(shift_indices(block, offset) for block, offset in blocks))
    return sparse_vector(
        indices, concat(*(coalesce_to_empty(block["weights"]) for block, _ in blocks))
    )
