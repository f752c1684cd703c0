"""Tests for checkpoint cleanup after steps and jobs finish, and for their peak disk usage."""

import tracemalloc
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from readnext import scratch
from readnext.models.kmeans import cluster_users
from readnext.models.matrix import SweepChain, ItemPanel, RatingMatrix, _ChainTasks
from readnext.models.nmf import fit_nmf
from readnext.models.svd import fit_clustered_svd, fit_svd
from readnext.numeric.arrow import vectors_to_matrix
from readnext.numeric.sparse import to_dense
from readnext.operators import neighbours, tfidf, tiling
from readnext.operators.popularity import build_popular_lists
from readnext.operators.shortlists import nearest_within_bounds
from readnext.plans.embeddings import embedding_recall_job
from readnext.plans.experiment import Experiment
from readnext.session import run_concurrently
from readnext.sources.tables import Table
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

USER_VECTOR_COLUMNS = ["user_id", "vector"]
BLOCK_COLUMNS = ["block", "home"]
PANEL_COLUMNS = ["home", "sender", "block"]
MODEL_COLUMNS = ["side", "id", "cluster", "factors"]


class CheckpointTracker:
    """Track a test's checkpoints, recording in ``moments`` which are on disk each time one is created.

    Keeping references to the DataFrames prevents garbage collection from removing their files.
    """

    def __init__(self) -> None:
        self.made, self.moments = [], []

    def note(self, df):
        checkpoint_uri = (
            df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        self.made.append((df, df.columns, Path(urlparse(checkpoint_uri).path)))
        self.moments.append(self.left())
        return df

    def left(self) -> list[list[str]]:
        return [columns for _, columns, path in self.made if path.exists()]


@pytest.fixture
def disk(spark, monkeypatch):
    tracker = CheckpointTracker()
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(df_class, "checkpoint", lambda df: tracker.note(checkpoint(df)))
    return tracker


@pytest.fixture
def all_is_large(monkeypatch):
    monkeypatch.setattr(scratch, "LARGE_SHUFFLE_BYTES", 1)
    monkeypatch.setattr(scratch, "MAX_TURNS", 2)


def test_step_deletes_only_its_own_unreferenced_checkpoints(spark, disk):
    input_df = scratch.materialize(spark.range(3).toDF("given"))

    @scratch.keeps_only_result
    def compute() -> dict:
        (intermediate_df,) = run_concurrently(
            spark, lambda: scratch.settle(input_df.toDF("spent"))
        )
        return {
            "rows": [scratch.settle(intermediate_df.toDF("kept")).where("kept > 0")]
        }

    assert sorted(compute()["rows"][0].collect()) == [(1,), (2,)]
    assert disk.left() == [["given"], ["kept"]]


def test_profile_batches_are_stored_one_at_a_time(spark, disk, all_is_large):
    items = make_edge_case_vectors(30, 1)
    rated = np.random.default_rng(2).random((12, 30)) < 0.3
    train, profiles_by_user = pairs(spark, rated).selectExpr("*", "1d AS rating"), {}
    for profiles, batch_ratings in tfidf.iter_profile_batches(
        train, frame(spark, "item_id", items, True)
    ):
        batch = profiles.toArrow()
        assert (
            set(batch["user_id"].to_pylist())
            == {row.user_id for row in batch_ratings.collect()}
            and len(batch) < 12
        )
        profiles_by_user |= zip(
            batch["user_id"].to_pylist(),
            to_dense(vectors_to_matrix(batch["vector"], 40)),
        )
    expected = rated @ items / rated.sum(axis=1, keepdims=True)
    np.testing.assert_allclose(
        [profiles_by_user[user] for user in sorted(profiles_by_user)],
        expected,
        atol=1e-12,
    )
    assert max(map(len, disk.moments)) < len(disk.made) and not disk.left()


def test_batched_table_replace_commits_only_after_last_batch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(7, 8))

    def iter_batches():
        for start in (0, 2):
            yield spark.range(start, start + 2)
            assert table.read().collect() == [(7,)]

    assert sorted(table.replace_in_pieces(iter_batches()).collect()) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert sorted(table.read().collect()) == [(0,), (1,), (2,), (3,)]


def test_embedding_job_deletes_intermediate_checkpoints_before_reporting(
    spark, odd_site, disk
):
    assert embedding_recall_job(spark, odd_site).count() == 1
    assert disk.moments[-1] == [
        ["user_id", "item_id", "strength", "rating", "is_test"],
        ["user_id", "list_0"],
    ]


def test_fit_retains_only_panels_still_in_use(spark, disk):
    def fit():
        panel = ItemPanel.random(2, 0)
        for _ in range(3):
            panel = (yield SweepChain(panel, slice(None), *STEPS, sweeps=1)).panel
        return panel

    matrix = RatingMatrix.of(spark.createDataFrame(cells(make_clustered_ratings(4, 3))))
    assert np.isfinite(collect_item_vectors(matrix, matrix.run({0: fit()})[0])).all()
    assert [snapshot.count(PANEL_COLUMNS) for snapshot in disk.moments] == [0, 1, 2, 2]


@pytest.mark.parametrize("fit", [fit_svd, fit_nmf])
def test_completed_fit_retains_only_its_model(spark, disk, fit):
    ratings = spark.createDataFrame(cells(make_clustered_ratings(4, 3)))
    assert (
        fit(RatingMatrix.of(ratings), 2).users.count()
        == ratings.select("user_id").distinct().count()
    )
    assert disk.left() == [BLOCK_COLUMNS, MODEL_COLUMNS]


def test_tfidf_lists_delete_profiles_but_retain_upstream_steps(spark, odd_site, disk):
    experiment = Experiment(spark, odd_site)
    lists = scratch.keeps_only_result(experiment.lists)("tfidf", 3)
    assert lists.count() and USER_VECTOR_COLUMNS not in disk.left()
    assert experiment.train.count() and experiment.article_vectors.count()


def test_banded_search_retains_only_top_k_lists(spark, disk, monkeypatch):
    monkeypatch.setattr(tiling, "BLOCK_VECTORS", 10)
    monkeypatch.setattr(neighbours, "FIRST_BAND_VECTORS", 10)
    rng = np.random.default_rng(7)
    users = rng.normal(size=(8, 4))
    items = rng.normal(size=(40, 4))
    seen = rng.random((8, 40)) < 0.1
    vector_dfs = frame(spark, "user_id", users), frame(spark, "item_id", items)
    assert_top_k(
        neighbours.largest_products(*vector_dfs, 5, pairs(spark, seen)),
        np.where(seen, np.nan, users @ items.T),
        5,
    )
    assert {tuple(columns) for columns in disk.left()} == {("user_id", "picks")}


@pytest.mark.parametrize(
    ("larger_id_first", "expected"), [(False, [5, -2, 3]), (True, [5, 4, 3])]
)
def test_top_k_merge_avoids_explode_and_breaks_ties_by_id(
    spark, larger_id_first, expected
):
    rows = [
        (1, [(5, 0.5), (3, 1e-12), (9, -1.0)]),
        (1, [(4, 0.0), (-2, -1e-12)]),
        (2, []),
    ]
    lists = spark.createDataFrame(rows, neighbours.lists_schema("user_id", "item_id"))
    merged = neighbours.merge_top_k_lists(
        lists, 3, neighbours.Ranking(larger_id_first=larger_id_first)
    )
    assert merged.select("user_id", "picks.item_id").collect() == [(1, expected)]
    assert "Generate" not in merged._jdf.queryExecution().optimizedPlan().toString()


def test_resumed_sweep_sends_only_selected_columns_to_user_blocks(spark, monkeypatch):
    received_bytes = spark.sparkContext.accumulator(0)
    answer = _ChainTasks.answer

    def count_bytes_and_answer(tasks, block, messages):
        received_bytes.add(
            sum(message.as_buffer().size for message in messages.values())
        )
        return answer(tasks, block, messages)

    monkeypatch.setattr(_ChainTasks, "answer", count_bytes_and_answer)
    matrix = RatingMatrix.of(spark.createDataFrame(cells(make_clustered_ratings(4, 3))))
    steps = (lambda _, products: products), (
        lambda _, rows, sums: np.hstack([rows[:, 2:], sums])
    )
    chain = SweepChain(ItemPanel.random(200, 0), slice(2), *steps, sweeps=3)
    baseline = matrix.sweep(chain)
    baseline_bytes = received_bytes.value
    monkeypatch.setattr(scratch, "LARGE_SHUFFLE_BYTES", 1)
    resumed = matrix.sweep(chain)
    assert received_bytes.value - baseline_bytes < baseline_bytes / 2
    np.testing.assert_allclose(
        collect_item_vectors(matrix, resumed.panel),
        collect_item_vectors(matrix, baseline.panel),
        rtol=1e-12,
    )


def test_clustered_fit_retains_only_clusters_and_model(spark, disk):
    ratings = spark.createDataFrame(cells(make_clustered_ratings(4, 3)))
    clusters = cluster_users(RatingMatrix.of(ratings))
    assert fit_clustered_svd(ratings, clusters, 2).users.count() == clusters.count()
    assert disk.left() == [
        BLOCK_COLUMNS,
        ["user_id", "vector", "square"],
        ["side", "id", "part", "factors"],
    ]


def test_bounded_search_retains_only_top_k_lists(spark, disk, monkeypatch):
    monkeypatch.setattr(tiling, "BLOCK_VECTORS", 10)
    users, items = (
        np.random.default_rng(count).normal(size=(count, 4)) for count in (8, 40)
    )
    lists = nearest_within_bounds(
        frame(spark, "user_id", users), frame(spark, "item_id", items), 5
    )
    assert_top_k(lists, compute_cosine_similarities(users, items), 5)
    assert disk.left() == [["user_id", "picks"]]


def test_large_fits_run_sequentially(spark, all_is_large):
    matrix = RatingMatrix.of(spark.createDataFrame(cells(make_clustered_ratings(4, 3))))
    order = []

    def fit(name: str):
        order.append(name)
        yield SweepChain(ItemPanel.random(2, 0), slice(None), *STEPS, sweeps=1)
        order.append(name)

    run_concurrently(
        spark, lambda: matrix.run({0: fit("a")}), lambda: matrix.run({0: fit("b")})
    )
    assert "".join(order) in ("aabb", "bbaa")


def test_build_popular_lists_retains_only_top_k_lists(spark, disk):
    scores = spark.range(5).selectExpr("id AS item_id", "id AS score")
    seen = spark.createDataFrame([(7, 4)], "user_id bigint, item_id bigint")
    lists = build_popular_lists(seen.select("user_id"), seen, scores, 2)
    assert lists.select("picks.item_id").collect() == [([3, 2],)]
    assert disk.left() == [["user_id", "picks", "given", "unsure"]]
