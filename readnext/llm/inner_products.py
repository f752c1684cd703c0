"""Exact top-k inner products by norm-bucketed retrieval (LEMP: Teflioudi, Gemulla and Mykytiuk, 2015).

Vectors are sorted by norm and split into task-sized shards, and each shard into buckets of similar norm. Queries first
search the highest-norm shard to get a score threshold, and are then sent only to shards whose maximum norm could reach
it. Within a bucket, the threshold implies a minimum cosine similarity to the query. If that minimum is high, candidates
are pruned using bounds on the query's largest coordinates; otherwise they are pruned by norm alone. The inner products
of the remaining candidates are then computed exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    sqrt,
    try_divide,
    when,
)

from readnext.llm.blocks import settle
from readnext.llm.text import concat_ranges
from readnext.numeric.sparse import steps
from readnext.operators.ranking import with_row_number, top_k
from readnext.operators.skew import hash_bucket, choose_task_count
from readnext.operators.tiling import MAX_TASKS

SHARD_ROWS = 65_536
QUERY_BLOCK_ROWS = 16_384
BUCKET_ROWS = 1_024

# At or above this local cosine threshold, coordinate pruning is faster than multiplying by the whole bucket.
_COORDINATE_COSINE = 0.9
_FOCUS_COORDINATES = 5
_QUERY_BATCH_SIZE = 512
# Bounds are computed in floating point and relaxed by this tolerance so that they never exclude a tie.
_EPSILON = 1e-6
_NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max
_PAIRS_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shelf_rows: int = SHARD_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return the top ``k`` integer vectors by inner product for each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id. A query never
    matches its own id, and gets fewer rows if there are fewer than ``k`` candidates. Shorter vectors are zero-padded.
    Rows with a null id, vector or component are dropped. Products that overflow 64 bits are clamped. Duplicate rows are
    treated as separate queries and candidates. Other columns are ignored, and empty input gives an empty result.
    """
    spark = vectors.sparkSession
    ranked_df = with_row_number(
        _select_valid_vectors(vectors, id_column, vector_column),
        [desc("length"), "id"],
        "place",
    )
    query_df = settle(
        _select_valid_vectors(queries, id_column, vector_column).withColumn(
            "query", monotonically_increasing_id()
        )
    )
    num_vectors = ranked_df.count()
    shard_size = max(
        1,
        math.ceil(
            num_vectors
            / choose_task_count(
                spark, num_vectors, min(bucket_rows, shelf_rows), shelf_rows
            )
        ),
    )
    sharded_df = ranked_df.withColumn("shelf", floor((col("place") - 1) / shard_size))
    max_norms = np.sort(
        sharded_df.groupBy("shelf").max("length").toArrow()["max(length)"].to_numpy()
    )
    num_blocks = max(1, math.ceil(query_df.count() / query_block_rows))
    query_df = query_df.withColumn("block", hash_bucket(num_blocks, "query"))
    num_tasks = min(max(1, num_blocks * len(max_norms)), MAX_TASKS)

    def group_by_cell(df: DataFrame) -> GroupedData:
        cell = (col("block") * len(max_norms) + col("shelf")).cast("int")
        return (
            df.withColumn("cell", cell)
            .drop("block", "shelf")
            .repartitionById(num_tasks, "cell")
            .groupBy("cell")
        )

    def search(probes_df: DataFrame) -> DataFrame:
        candidates_df = sharded_df.join(
            probes_df.select("shelf", "block").distinct(), "shelf"
        )
        cells = group_by_cell(probes_df).cogroup(group_by_cell(candidates_df))
        return cells.applyInArrow(
            lambda block, shard: search_shard(block, shard, k, bucket_rows)[0],
            _PAIRS_SCHEMA,
        )

    def count_candidate_shards(min_norm: pa.Array) -> pa.Array:
        return pa.array(
            len(max_norms) - np.searchsorted(max_norms, min_norm.to_numpy())
        )

    initial_df = settle(
        search(
            query_df.withColumns(
                {"shelf": lit(0).cast("bigint"), "to_beat": lit(_NO_SCORE)}
            )
        )
    )
    thresholds_df = initial_df.groupBy("query").agg(
        when(count("*") == k, F.min("score")).alias("to_beat")
    )
    bounded_df = query_df.join(thresholds_df, "query", "left").withColumn(
        "to_beat", coalesce("to_beat", lit(_NO_SCORE))
    )
    min_norm = coalesce(try_divide("to_beat", "length"), lit(0.0)) * (1 - _EPSILON)
    num_probes = arrow_udf(count_candidate_shards, "bigint")(min_norm)
    probes_df = bounded_df.withColumn(
        "shelf", explode(sequence(lit(0), num_probes - 1))
    ).where(col("shelf") > 0)
    top_k_df = top_k(
        initial_df.union(search(settle(probes_df))),
        ["query"],
        [desc("score"), "vec_id"],
        k,
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def search_shard(
    queries: pa.Table, shard: pa.Table, k: int, bucket_rows: int
) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` shard vectors scoring at least ``to_beat``, and the number of products computed."""
    shard = shard.sort_by([("length", "descending"), ("id", "ascending")])
    dim = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py() or 0
            for table in (queries, shard)
        ),
    )
    query_vectors = _Vectors.of(queries, dim)
    shard_vectors = _Vectors.of(shard, dim)
    scores = np.full((len(queries), k), _NO_SCORE)
    ids = np.zeros((len(queries), k), np.int64)
    min_scores = queries["to_beat"].to_numpy()
    num_products = 0

    for bucket in map(shard_vectors.take, steps(len(shard), bucket_rows)):
        for batch in steps(len(queries), _QUERY_BATCH_SIZE):
            batch_queries = query_vectors.take(batch)
            thresholds = np.maximum(min_scores[batch], scores[batch, -1])
            rows, columns, batch_scores, num_computed = _search_bucket(
                batch_queries, thresholds, bucket
            )
            _update_top_k(
                scores[batch], ids[batch], rows, batch_scores, bucket.ids[columns]
            )
            num_products += num_computed

    rows, ranks = np.nonzero(scores > _NO_SCORE)
    columns = {
        "query_id": query_vectors.ids[rows],
        "vec_id": ids[rows, ranks],
        "score": scores[rows, ranks],
    }
    return pa.table({"query": queries["query"].take(rows), **columns}), num_products


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    components: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> _Vectors:
        vectors = table["vector"].combine_chunks()
        sizes = pc.list_value_length(vectors).to_numpy()
        components = np.zeros((len(table), dim), np.int64)
        components[np.repeat(np.arange(len(table)), sizes), concat_ranges(0, sizes)] = (
            vectors.flatten().to_numpy()
        )
        return cls(table["id"].to_numpy(), components, table["length"].to_numpy())

    def take(self, rows: slice | np.ndarray) -> _Vectors:
        return _Vectors(self.ids[rows], self.components[rows], self.lengths[rows])

    def directions(self) -> np.ndarray:
        return self.components / np.maximum(self.lengths, 1)[:, None]


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = col(vector_column).cast("array<bigint>")
    squared_norm = aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )
    columns = (
        col(id_column).cast("bigint").alias("id"),
        vector.alias("vector"),
        sqrt(squared_norm).alias("length"),
    )
    return df.select(*columns).dropna()


def _search_bucket(
    queries: _Vectors, thresholds: np.ndarray, bucket: _Vectors
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the query index, vector index and score of each pair meeting its threshold, and the product count."""
    min_norm = thresholds / np.maximum(queries.lengths, 1) * (1 - _EPSILON)
    min_cosine = min_norm / max(bucket.lengths[0], 1)

    by_norm = np.flatnonzero(min_cosine < _COORDINATE_COSINE)
    num_candidates = np.count_nonzero(
        bucket.lengths >= min_norm[by_norm].min(initial=np.inf)
    )
    max_product = queries.lengths.max() * bucket.lengths[0]
    products = _multiply_exact(
        np.matmul,
        queries.components[by_norm],
        bucket.components[:num_candidates].T,
        max_product,
    )
    norm_rows, norm_columns = np.nonzero(products >= thresholds[by_norm, None])

    by_coordinates = np.flatnonzero(
        (min_cosine >= _COORDINATE_COSINE) & (min_cosine <= 1)
    )
    coord_rows, coord_columns = _within_coordinate_ranges(
        queries.take(by_coordinates), min_cosine[by_coordinates], bucket
    )
    coord_rows = by_coordinates[coord_rows]
    coord_scores = [
        _multiply_exact(
            np.vecdot,
            queries.components[coord_rows[batch]],
            bucket.components[coord_columns[batch]],
            max_product,
        )
        for batch in steps(len(coord_rows), BUCKET_ROWS)
    ]

    rows = np.concatenate([by_norm[norm_rows], coord_rows])
    columns = np.concatenate([norm_columns, coord_columns])
    scores = np.concatenate([products[norm_rows, norm_columns], *coord_scores])
    is_match = (scores >= thresholds[rows]) & (queries.ids[rows] != bucket.ids[columns])
    return (
        rows[is_match],
        columns[is_match],
        scores[is_match],
        products.size + len(coord_rows),
    )


def _multiply_exact(
    multiply: np.ufunc, left: np.ndarray, right: np.ndarray, max_product: float
) -> np.ndarray:
    """Compute integer products bounded by ``max_product``, clamping on overflow.

    Doubles are used where possible: they are faster, and represent every partial sum exactly below 2 ** 53.
    """
    approx = multiply(left.astype(np.float64), right.astype(np.float64))
    if max_product < 2**52:
        return approx.astype(np.int64)
    fits_int64 = np.abs(approx) < _MAX_SCORE * (1 - _EPSILON / 2)
    return np.where(
        fits_int64, multiply(left, right), np.sign(approx).astype(np.int64) * _MAX_SCORE
    )


def _within_coordinate_ranges(
    queries: _Vectors, min_cosine: np.ndarray, bucket: _Vectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and vector indices of the pairs left after pruning on each query's largest coordinates.

    The angles that two unit vectors make with any axis differ by at most the angle between the vectors.
    """
    if len(min_cosine) == 0:
        return np.zeros(0, int), np.zeros(0, int)
    directions = queries.directions()
    bucket_coords = np.ascontiguousarray(bucket.directions().T)
    max_angle = np.arccos(min_cosine)[:, None] + _EPSILON
    feasible = np.ones((len(min_cosine), len(bucket.ids)), bool)
    for axes in np.argsort(-np.abs(directions), axis=1).T[:_FOCUS_COORDINATES]:
        angle = np.arccos(np.clip(directions[np.arange(len(axes)), axes], -1, 1))[
            :, None
        ]
        lower = np.cos(np.minimum(angle + max_angle, np.pi))
        upper = np.cos(np.maximum(angle - max_angle, 0))
        feasible &= (bucket_coords[axes] >= lower - _EPSILON) & (
            bucket_coords[axes] <= upper + _EPSILON
        )
    return np.nonzero(feasible)


def _update_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    """Merge new candidates into each row's top k in place, ordered by descending score and then id."""
    num_queries, k = scores.shape
    is_candidate = (new_scores > scores[rows, -1]) | (new_ids < ids[rows, -1])
    rows = np.append(np.repeat(np.arange(num_queries), k), rows[is_candidate])
    new_scores = np.append(scores, new_scores[is_candidate])
    new_ids = np.append(ids, new_ids[is_candidate])
    order = np.lexsort([new_ids, ~new_scores, rows])
    top_indices = order[
        np.searchsorted(rows[order], np.arange(num_queries))[:, None] + np.arange(k)
    ]
    scores[:], ids[:] = new_scores[top_indices], new_ids[top_indices]
