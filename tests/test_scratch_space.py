"""Tests for disk and memory usage of large operations, with thresholds lowered so small inputs count as large."""

import tracemalloc
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from readnext import scratch
from readnext.models.matrix import (
    SweepChain,
    ItemPanel,
    RatingMatrix,
    _Block,
    _GramMessage,
)
from readnext.models.word_vectors import train_word_vectors
from readnext.numeric.arrow import vectors_to_matrix
from readnext.numeric.sparse import to_dense
from readnext.operators import neighbours, skew, tfidf, tiling
from readnext.operators.embeddings import WordVectors, embed_users
from readnext.operators.neighbours import largest_products, nearest
from tests.test_factor_models import (
    STEPS,
    cells,
    collect_item_vectors,
    make_clustered_ratings,
)
from tests.test_neighbours import (
    assert_top_k,
    make_edge_case_vectors,
    compute_cosine_similarities,
    frame,
    pairs,
)


@pytest.fixture
def checkpoints(monkeypatch):
    """Record each checkpoint created by ``scratch.materialize`` with its row count.

    Holding these references prevents garbage collection from deleting the checkpoint files.
    """
    recorded, materialize = [], scratch.materialize

    def materialize_spy(df):
        checkpoint_df = materialize(df)
        recorded.append((checkpoint_df, checkpoint_df.count()))
        return checkpoint_df

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    return recorded


@pytest.fixture
def all_is_large(monkeypatch):
    monkeypatch.setattr(scratch, "LARGE_SHUFFLE_BYTES", 1)
    monkeypatch.setattr(scratch, "MAX_TURNS", 3, raising=False)


def get_stored_checkpoint_columns(checkpoints: list) -> list[list[str]]:
    """Return the column names of each checkpoint that still exists on disk."""
    uris = (
        df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        for df, _ in checkpoints
    )
    return [
        df.columns
        for (df, _), uri in zip(checkpoints, uris)
        if Path(urlparse(uri).path).exists()
    ]


def test_large_user_profiles_are_built_in_batches(
    spark, monkeypatch, all_is_large, checkpoints
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    items = make_edge_case_vectors(30, 1)
    rated_mask = np.random.default_rng(2).random((40, 30)) < 0.4
    train_df = pairs(spark, rated_mask).selectExpr(
        "*", "double(1 + item_id % 3) AS rating"
    )
    profiles = (
        tfidf.build_user_profiles(train_df, frame(spark, "item_id", items, True))
        .toArrow()
        .sort_by("user_id")
    )
    ratings = rated_mask * (1 + np.arange(30) % 3)
    expected = ratings @ items / ratings.sum(axis=1, keepdims=True)
    np.testing.assert_allclose(
        to_dense(vectors_to_matrix(profiles["vector"], 40)), expected, atol=1e-12
    )
    assert max(row_count for _, row_count in checkpoints) <= 20


def test_large_search_batches_queries_and_retains_only_results(
    spark, monkeypatch, all_is_large, checkpoints
):
    monkeypatch.setattr(tiling, "BLOCK_VECTORS", 10)
    monkeypatch.setattr(tiling, "STRIP_BLOCKS", 2)
    users = make_edge_case_vectors(70, 3)
    items = make_edge_case_vectors(30, 4)
    seen = np.random.default_rng(5).random((70, 30)) < 0.2
    vector_dfs = frame(spark, "user_id", users, True), frame(
        spark, "item_id", items, True
    )
    assert_top_k(
        nearest(*vector_dfs, 5, excluded=pairs(spark, seen)),
        np.where(seen, np.nan, compute_cosine_similarities(users, items)),
        5,
    )
    assert (
        max(row_count for df, row_count in checkpoints if df.columns == ["block"]) == 3
    )
    assert get_stored_checkpoint_columns(checkpoints) == [["user_id", "picks"]] * 3


def test_large_chain_checkpoints_each_sweep_and_retains_only_final_result(
    spark, monkeypatch, checkpoints
):
    matrix = RatingMatrix.of(spark.createDataFrame(cells(make_clustered_ratings(4, 3))))
    chain = SweepChain(ItemPanel.random(2, 0), slice(None), *STEPS, sweeps=3)
    with matrix.in_memory():
        baseline = matrix.sweep(chain)
        checkpoints.clear()
        monkeypatch.setattr(scratch, "LARGE_SHUFFLE_BYTES", 1)
        checkpointed = matrix.sweep(chain)
    assert (
        len(checkpoints) == 3 and len(get_stored_checkpoint_columns(checkpoints)) == 1
    )
    np.testing.assert_array_equal(
        collect_item_vectors(matrix, checkpointed.panel),
        collect_item_vectors(matrix, baseline.panel),
    )
    np.testing.assert_allclose(checkpointed.sweeps, baseline.sweeps, rtol=1e-12)
    np.testing.assert_allclose(checkpointed.outcomes, baseline.outcomes, rtol=1e-12)


def test_block_serializes_and_deserializes_messages_one_at_a_time():
    num_partners = 40
    vectors = np.random.default_rng(6).random((500, 32))
    partner_ids, ids = np.divmod(np.arange(num_partners * 500), 500)
    routes = {
        "partner": partner_ids,
        "id": ids,
        "other": pa.nulls(len(ids), pa.int64()),
    }
    ratings = {
        "partner": partner_ids,
        "id": ids,
        "other": ids,
        "rating": np.ones(len(ids)),
    }
    rows = pa.concat_tables(
        [pa.table(routes), pa.table(ratings)], promote_options="default"
    )
    block = _Block.of(rows.append_column("home", pa.array([0] * len(rows))), part=0)

    def measure_memory(func) -> tuple:
        tracemalloc.start()
        try:
            initial_arrow_bytes = pa.total_allocated_bytes()
            return (
                func(),
                tracemalloc.get_traced_memory()[1]
                + pa.total_allocated_bytes()
                - initial_arrow_bytes,
            )
        finally:
            tracemalloc.stop()

    messages, write_memory = measure_memory(
        lambda: block.circulate(vectors, range(num_partners), {})
    )
    assert write_memory < 1.25 * messages.nbytes
    (products, *_), read_memory = measure_memory(
        lambda: _GramMessage.read(block, dict(enumerate(messages["block"])))
    )
    assert read_memory < 0.25 * messages.nbytes
    np.testing.assert_allclose(products, 2 * num_partners * vectors)


def test_banded_search_retains_one_top_k_list_per_query(
    spark, monkeypatch, checkpoints
):
    monkeypatch.setattr(tiling, "BLOCK_VECTORS", 25)
    monkeypatch.setattr(neighbours, "FIRST_BAND_VECTORS", 10)
    rng = np.random.default_rng(7)
    users = rng.normal(size=(30, 4))
    items = rng.normal(size=(100, 4))
    seen = rng.random((30, 100)) < 0.1
    top_k_df = largest_products(
        frame(spark, "user_id", users),
        frame(spark, "item_id", items),
        5,
        pairs(spark, seen),
    )
    assert_top_k(top_k_df, np.where(seen, np.nan, users @ items.T), 5)
    retained_row_counts = [
        row_count
        for df, row_count in checkpoints
        if "picks" in df.columns and get_stored_checkpoint_columns([(df, row_count)])
    ]
    assert sum(retained_row_counts) == 30


def test_embed_users_retains_only_user_vector_checkpoint(spark, checkpoints):
    embeddings_df = spark.createDataFrame(
        [("red", [1.0, 0.0]), ("blue", [0.0, 1.0])],
        "token string, embedding array<float>",
    )
    articles_df = spark.createDataFrame(
        [(1, "red red blue"), (2, "blue")], "item_id bigint, body string"
    )
    train_df = spark.createDataFrame(
        [(7, 1, 3.0), (7, 2, 3.0)], "user_id bigint, item_id bigint, rating double"
    )
    assert embed_users(
        train_df, articles_df, WordVectors.of(embeddings_df)
    ).collect() == [(7, [0.5, 0.5])]
    assert get_stored_checkpoint_columns(checkpoints) == [["user_id", "vector"]]


def test_train_word_vectors_deletes_intermediate_article_checkpoints(
    spark, checkpoints
):
    articles = [
        (item_id, ["red", "green"] if item_id % 2 else ["blue", "green"])
        for item_id in range(6)
    ]
    word_vectors_df = train_word_vectors(
        spark.createDataFrame(articles, "item_id bigint, words array<string>"),
        dimensions=2,
    )
    assert {row.token: row.articles for row in word_vectors_df.collect()} == {
        "red": 3,
        "blue": 3,
        "green": 6,
    }
    assert sum("item_id" in df.columns for df, _ in checkpoints) == 3
    assert not any(
        "item_id" in columns for columns in get_stored_checkpoint_columns(checkpoints)
    )
