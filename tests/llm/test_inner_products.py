"""Tests for norm-bucketed maximum inner product search, checked against brute force."""

from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from readnext.llm.inner_products import search_shard, top_inner_products
from tests.llm.corpora import frame

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


def generate_vectors(shape: str) -> np.ndarray:
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(600, 12))
    if shape == "clustered":
        centres = rng.normal(size=(20, 12))
        return (
            np.repeat(
                1_000 * centres / np.linalg.norm(centres, axis=1, keepdims=True),
                30,
                axis=0,
            )
            + 15 * noise
        )
    return {
        "uneven": noise * rng.lognormal(4, 1.5, (600, 1)),
        "tied": noise[:, :3],
        "huge": noise * 2e8,
    }[shape]


@pytest.mark.parametrize("shape", ["uneven", "clustered", "tied", "huge"])
def test_matches_brute_force(spark, shape):
    rows = list(enumerate(generate_vectors(shape).astype(int).tolist()))
    vectors = frame(spark, rows, VECTOR_SCHEMA)
    queries = vectors.where("vec_id % 7 = 0")
    actual = top_inner_products(
        queries, vectors, 5, shelf_rows=160, query_block_rows=50, bucket_rows=25
    )
    assert sorted(actual.collect()) == list(brute_force_top_k(rows[::7], rows, 5))


@pytest.mark.parametrize("shape", ["uneven", "clustered"])
def test_norm_and_coordinate_pruning_each_skip_most_products(shape):
    vectors = generate_vectors(shape).astype(int)
    ids = np.arange(len(vectors))
    shard = pa.table(
        {
            "id": ids,
            "vector": vectors.tolist(),
            "length": np.linalg.norm(vectors, axis=1),
        }
    )
    queries = shard.append_column("query", [ids]).append_column(
        "to_beat", [np.zeros_like(ids)]
    )
    assert search_shard(queries, shard, 2, 20)[1] < 0.3 * len(vectors) ** 2


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [3, -4]),
        (2, [0, 0]),
        (3, []),
        (4, [-3, 4, 9]),
        (5, [-1]),
        (6, [2, 2]),
        (6, [2, 2]),
    ]
    rows = [*valid_rows, (7, None), (8, [1, None]), (None, [5, 5])]
    vectors = frame(spark, rows, VECTOR_SCHEMA).withColumns(
        {name: lit("clash") for name in ("length", "score", "id")}
    )
    assert sorted(top_inner_products(vectors, vectors, 9).collect()) == sorted(
        brute_force_top_k(valid_rows, valid_rows, 9)
    )


def test_large_scores_are_exact_and_saturate_on_int64_overflow(spark):
    vectors = frame(
        spark,
        [(1, [2**40, 1]), (2, [2**20, 3]), (3, [2**40, 0]), (4, [-(2**40), 0])],
        VECTOR_SCHEMA,
    )
    actual = top_inner_products(vectors.where("vec_id = 1"), vectors, 3).orderBy("rank")
    assert actual.select("vec_id", "score").collect() == [
        (3, 2**63 - 1),
        (2, 2**60 + 3),
        (4, 1 - 2**63),
    ]


def test_empty_tables(spark):
    empty_df = frame(spark, [], VECTOR_SCHEMA)
    one_row_df = frame(spark, [(1, [1])], VECTOR_SCHEMA)
    assert (
        top_inner_products(one_row_df, empty_df, 3).collect()
        == top_inner_products(empty_df, one_row_df, 3).collect()
        == []
    )
