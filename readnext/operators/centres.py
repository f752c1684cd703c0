"""Cluster similar vectors around centroids that are replicated to every task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from readnext.numeric.arrow import vectors_to_matrix
from readnext.numeric.blocks import Summary, sum_batches
from readnext.numeric.sparse import (
    to_dense,
    to_fastest_layout,
    sum_by_group,
    steps,
    normalise_rows,
)

MAX_CENTROID_BYTES = 32 << 20
_COSINES_PER_CHUNK = 1 << 21


def fit_centroids(
    vectors: DataFrame, num_centroids: int, width: int, num_iterations: int
) -> np.ndarray:
    """Fit up to ``num_centroids`` unit centroids with spherical k-means on all vectors.

    The number of centroids is capped to fit in ``MAX_CENTROID_BYTES``.
    """
    key = vectors.columns[0]
    num_centroids = max(1, min(num_centroids, MAX_CENTROID_BYTES // (8 * width)))
    seeds = (
        vectors.orderBy(xxhash64(key, lit("centre")), key)
        .limit(num_centroids)
        .toArrow()
    )
    centroids = to_dense(normalise_rows(vectors_to_matrix(seeds["vector"], width)))

    def sum_by_cluster(batch: pa.RecordBatch) -> Summary:
        assignments = np.concatenate(
            [
                chunk.round(9).argmax(axis=1)
                for chunk in iter_cosine_chunks(batch["vector"], centroids)
            ]
        )
        return (
            sum_by_group(
                normalise_rows(vectors_to_matrix(batch["vector"], width)),
                assignments,
                len(centroids),
                np.ones(len(batch)),
            ),
        )

    for _ in range(num_iterations):
        new_centroids = normalise_rows(
            sum_batches(vectors.select("vector"), sum_by_cluster, centroids.nbytes)[0]
        )
        centroids = np.where(
            new_centroids.any(axis=1, keepdims=True), new_centroids, centroids
        )
    return centroids


def iter_cosine_chunks(
    vectors: pa.Array, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the cosine similarities between the vectors and all centroids in chunks of bounded size."""
    for chunk in steps(len(vectors), _COSINES_PER_CHUNK // len(centroids)):
        yield to_fastest_layout(
            normalise_rows(vectors_to_matrix(vectors[chunk], centroids.shape[1]))
        ) @ centroids.T


def map_centroid_similarities(
    centroids: np.ndarray, result_type: str, map_fn: Callable[[np.ndarray], pa.Array]
) -> Column:
    """Build a column by applying ``map_fn`` to the cosine similarities between each ``vector`` and all centroids."""

    @arrow_udf(result_type)
    def map_similarities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            yield from map(map_fn, iter_cosine_chunks(vectors, centroids))

    return map_similarities("vector")
