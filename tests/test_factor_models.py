"""Tests for the factor models on edge-case matrices and on matrices split across many blocks."""

import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from readnext.models import kmeans, nmf, svd
from readnext.models import matrix as matrix_module
from readnext.models.kmeans import cluster_users
from readnext.models.matrix import (
    SweepChain,
    SweepGrams,
    ItemPanel,
    RatingMatrix,
    ChainResult,
)
from readnext.models.nmf import fit_nmf
from readnext.models.svd import fit_clustered_svd, fit_clustered_svds, fit_svd
from readnext.models.word_vectors import train_word_vectors
from readnext.numeric import blocks
from readnext.numeric.dense import ConvergenceError, uniform_by_id
from readnext.operators import skew
from readnext.session import run_concurrently
from tests.brute_force import DenseRatings, low_rank_approximation

RNG = np.random.default_rng(3)
EDGE_CASE_MATRICES = {
    "one cell": np.array([[2.0]]),
    "one user": np.ones((1, 30)),
    "equal users": np.tile(RNG.random(40), (25, 1)),
    "repeated singular values": np.kron(np.eye(20), np.ones((2, 3))),
    "one dominant user": np.vstack(
        [np.full(50, 40.0), RNG.random((40, 50)) * (RNG.random((40, 50)) < 0.2)]
    ),
}
STEPS = (lambda gram, rows: rows / np.trace(gram)), (
    lambda grams, rows, products: rows + products @ grams[-1].users
)


def cells(matrix: np.ndarray) -> pa.Table:
    rows, columns = np.nonzero(matrix)
    return pa.table(
        {
            "user_id": rows - 3,
            "item_id": columns * 2**55 - 5,
            "rating": matrix[rows, columns],
        }
    )


def make_clustered_ratings(*sizes: int) -> np.ndarray:
    groups = np.repeat(np.arange(len(sizes)), sizes)
    rated_mask = groups[:, None] == np.arange(6 * len(sizes)) // 6
    return rated_mask * (3 + np.random.default_rng(1).random(rated_mask.shape))


@pytest.mark.parametrize("name", EDGE_CASE_MATRICES)
def test_models_fit_edge_case_matrices(spark, name):
    dense = DenseRatings(cells(EDGE_CASE_MATRICES[name]))
    matrix = RatingMatrix.of(spark.createDataFrame(cells(EDGE_CASE_MATRICES[name])))
    svd_scores, nmf_scores = (
        dense.product(fit(matrix, 4).table.toArrow()) for fit in (fit_svd, fit_nmf)
    )
    squared_norm = (dense.matrix**2).sum()
    min_error = ((dense.matrix - low_rank_approximation(dense.matrix, 4)) ** 2).sum()
    assert ((dense.matrix - svd_scores) ** 2).sum() == pytest.approx(
        min_error, abs=1e-9
    )
    assert squared_norm - ((dense.matrix - nmf_scores) ** 2).sum() >= 0.9 * (
        squared_norm - min_error
    )


def test_svd_converges_with_restarts_and_deep_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(svd, "MAX_BASIS_BLOCKS", 3)
    monkeypatch.setattr(svd, "_SPARE_DIRECTIONS", 5)
    monkeypatch.setattr(blocks, "MAX_FAN_IN", 2)
    monkeypatch.setattr(matrix_module, "MAX_BLOCK_CELLS", 1_000)
    ratings = np.random.default_rng(5).random((60, 50)) ** 4
    model = fit_svd(RatingMatrix.of(spark.createDataFrame(cells(ratings))), 3)
    scores = DenseRatings(cells(ratings)).product(model.table.toArrow())
    np.testing.assert_allclose(scores, low_rank_approximation(ratings, 3), atol=1e-6)


def make_ratings_with_crawler() -> np.ndarray:
    """Build ratings for three user clusters, plus a crawler that rated all their items and twice as many others."""
    return np.vstack(
        [np.pad(make_clustered_ratings(9, 6, 4), [(0, 0), (0, 36)]), np.ones(54)]
    )


def test_models_are_invariant_to_block_size_and_skew_handling(spark, monkeypatch):
    ratings = cells(make_ratings_with_crawler())
    dense = DenseRatings(ratings)

    def fit_all():
        matrix = RatingMatrix.of(spark.createDataFrame(ratings))
        return run_concurrently(
            spark,
            lambda: dense.product(fit_svd(matrix, 2).table.toArrow()),
            lambda: dense.product(fit_nmf(matrix, 2).table.toArrow()),
            lambda: cluster_users(matrix).orderBy("user_id").toPandas().to_numpy(),
        )

    baseline = fit_all()
    np.testing.assert_allclose(
        baseline[0], low_rank_approximation(dense.matrix, 2), atol=1e-7
    )
    monkeypatch.setattr(matrix_module, "MAX_BLOCK_ITEMS", 12)
    monkeypatch.setattr(skew, "HEAVY_KEY_ROWS", 20)
    for actual, expected in zip(fit_all(), baseline):
        np.testing.assert_allclose(actual, expected, atol=1e-7)


def test_crawler_ratings_are_split_across_blocks_and_sweep_does_not_shuffle_ratings(
    spark, monkeypatch
):
    monkeypatch.setattr(matrix_module, "MAX_BLOCK_ITEMS", 6)
    monkeypatch.setattr(skew, "HEAVY_KEY_ROWS", 20)
    matrix = RatingMatrix.of(spark.createDataFrame(cells(make_ratings_with_crawler())))
    stored_blocks = blocks.unpack_blocks(
        matrix.user_side.union(matrix.item_side).toArrow().to_batches()
    )
    ratings_per_block = [
        sum(len(tile.weights) for _, tile in block.tiles.values())
        for block in stored_blocks
    ]
    assert (
        sum(ratings_per_block) == np.count_nonzero(make_ratings_with_crawler())
        and max(ratings_per_block) < 54
    )
    with matrix.in_memory():
        panel = matrix.sweep(
            SweepChain(ItemPanel.random(2, 0), slice(None), *STEPS, sweeps=1)
        ).panel
        plan = (
            matrix.user_vectors(panel)._jdf.queryExecution().executedPlan().toString()
        )
    # Spark adds no shuffles beyond the explicit ones that distribute the vectors.
    assert plan.count("InMemoryTableScan") == 2 and "ENSURE_REQUIREMENTS" not in plan


@pytest.mark.parametrize(
    "module, fit", [(svd, fit_svd), (nmf, fit_nmf), (kmeans, cluster_users)]
)
def test_fit_raises_when_max_sweeps_is_reached(spark, monkeypatch, module, fit):
    monkeypatch.setattr(module, "MAX_SWEEPS", 0)
    with pytest.raises(ConvergenceError):
        fit(RatingMatrix.of(spark.createDataFrame(cells(make_ratings_with_crawler()))))


def test_clustered_svd_fits_one_model_per_cluster(spark):
    ratings = make_clustered_ratings(7, 7, 7)
    train = spark.createDataFrame(cells(ratings))
    clusters = cluster_users(RatingMatrix.of(train), 3)
    assert [row.cluster for row in clusters.orderBy("user_id").collect()] == [0] * 7 + [
        1
    ] * 7 + [2] * 7
    scored = (
        fit_clustered_svd(train, clusters, factors=1)
        .score(train)
        .orderBy("user_id", "item_id")
    )
    expected = np.vstack(
        [low_rank_approximation(group, 1) for group in np.split(ratings, 3)]
    )
    np.testing.assert_allclose(
        scored.toArrow()["score"], expected[ratings > 0], atol=1e-7
    )


def test_sweeps_are_shared_across_clusters_and_clusterings(spark, monkeypatch):
    monkeypatch.setattr(svd, "SWEEPS_PER_CHECKPOINT", 1)
    sweep_parts = RatingMatrix.sweep_parts
    part_counts = []
    monkeypatch.setattr(
        RatingMatrix,
        "sweep_parts",
        lambda *args: part_counts.append(len(args[1])) or sweep_parts(*args),
    )
    ratings = np.random.default_rng(6).random((70, 60)) ** 4
    train = spark.createDataFrame(cells(ratings))
    users = np.arange(70)
    label_sets = [0 * users, users % 2, 2 * (users > 1)]
    clusterings = [
        spark.createDataFrame(pa.table({"user_id": users - 3, "cluster": labels}))
        for labels in label_sets
    ]
    for labels, model in zip(
        label_sets, fit_clustered_svds(train, clusterings, factors=3), strict=True
    ):
        scores = (
            model.score(train)
            .orderBy("user_id", "item_id")
            .toArrow()["score"]
            .to_numpy()
            .reshape(ratings.shape)
        )
        for cluster in np.unique(labels):
            np.testing.assert_allclose(
                scores[labels == cluster],
                low_rank_approximation(ratings[labels == cluster], 3),
                atol=1e-6,
            )
    assert part_counts[0] == 5 > part_counts[-1] and len(part_counts) <= 6


def test_chained_sweeps_use_global_gram_matrices_even_with_empty_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(matrix_module, "MAX_BLOCK_ITEMS", 2)
    ratings = make_clustered_ratings(2, 1)
    matrix = RatingMatrix.of(spark.createDataFrame(cells(ratings)))
    result = matrix.sweep(
        SweepChain(ItemPanel.random(2, 0), slice(None), *STEPS, sweeps=3)
    )
    items = uniform_by_id(DenseRatings(cells(ratings)).items, 2, 0)
    for grams, output_gram in zip(result.sweeps, result.outcomes, strict=True):
        input_gram = items.T @ items
        users = STEPS[0](items.T @ items, ratings @ items)
        items = STEPS[1](
            [SweepGrams(input_gram, users.T @ users)], items, ratings.T @ users
        )
        np.testing.assert_allclose(
            [*grams, output_gram], [input_gram, users.T @ users, items.T @ items]
        )
    assert len(result.sweeps) == 3
    np.testing.assert_allclose(collect_item_vectors(matrix, result.panel), items)


def collect_item_vectors(matrix: RatingMatrix, panel: ItemPanel) -> np.ndarray:
    return np.array(
        [row.vector for row in matrix.item_vectors(panel).orderBy("item_id").collect()]
    )


def test_chain_writes_only_its_own_columns_to_a_reliable_checkpoint(spark, monkeypatch):
    monkeypatch.setattr(matrix_module, "MAX_BLOCK_ITEMS", 5)
    matrix = RatingMatrix.of(spark.createDataFrame(cells(make_clustered_ratings(4, 3))))
    with matrix.in_memory():
        first = matrix.sweep(
            SweepChain(ItemPanel.random(9, 0), slice(None), *STEPS, sweeps=1)
        )
        next_chain = SweepChain(first.panel, slice(None), *STEPS, sweeps=2, resting=7)
        appended = matrix.sweep(next_chain)
        rewritten = matrix.sweep(next_chain._replace(rewrite=True))

    def get_widths(panel: ItemPanel) -> list[set[int]]:
        return [
            {rows.shape[1] for rows in blocks.unpack_blocks(df.toArrow().to_batches())}
            for df in panel.stored
        ]

    assert get_widths(appended.panel) == [{9}, {2}] and get_widths(rewritten.panel) == [
        {9}
    ]
    for df in appended.panel.stored:
        lineage = df._jdf.queryExecution().toRdd().toDebugString()
        assert "ReliableCheckpointRDD" in lineage and "Shuffled" not in lineage
    panel = collect_item_vectors(matrix, appended.panel)
    np.testing.assert_allclose(
        panel[:, :7], collect_item_vectors(matrix, first.panel)[:, :7]
    )
    np.testing.assert_allclose(panel, collect_item_vectors(matrix, rewritten.panel))
    np.testing.assert_allclose([appended.gram, rewritten.gram], [panel.T @ panel] * 2)


def test_chain_cleans_up_shuffle_files(spark, monkeypatch):
    matrix = RatingMatrix.of(spark.createDataFrame(cells(make_clustered_ratings(4, 3))))
    block_manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager()
    local_dirs = [Path(local_dir) for local_dir in block_manager.getLocalDiskDirs()]
    dfs, visit = [], RatingMatrix._visit
    # Keep references to the DataFrames so garbage collection cannot remove their shuffle files.
    monkeypatch.setattr(
        RatingMatrix, "_visit", lambda *args: dfs.append(visit(*args)) or dfs[-1]
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    chain = SweepChain(ItemPanel.random(2, 0), slice(None), *STEPS, sweeps=3)
    with matrix.in_memory():
        matrix.sweep(chain)
        files_before = list_shuffle_files()
        deadline = time.monotonic() + 30
        matrix.sweep(chain)
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.1)
        assert not list_shuffle_files() - files_before


def run_lanczos_in_memory(
    ratings: np.ndarray, num_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run the block Lanczos sweep chains in NumPy and return the singular values and vectors."""
    solver = svd._block_lanczos(num_factors, svd.STRICT_TOLERANCE, seed=0)
    result = None
    stored = np.arange(ratings.shape[1])
    while True:
        try:
            chain = solver.send(result)
        except StopIteration as stop:
            return stop.value[0], stop.value[1].step(stored)
        (frozen_columns, rows), grams = (
            np.hsplit(chain.panel.step(stored), [chain.resting]),
            [],
        )
        for _ in range(chain.sweeps):
            input_columns = rows[:, chain.shown]
            users = chain.user_step(
                input_columns.T @ input_columns, ratings @ input_columns
            )
            grams.append(SweepGrams(input_columns.T @ input_columns, users.T @ users))
            rows = chain.item_step(grams, rows, ratings.T @ users)
        stored = np.hstack([frozen_columns, rows])
        result = ChainResult(ItemPanel(()), stored.T @ stored, grams, [])


@pytest.mark.parametrize("items", [1, 14, 33, 64, 70, 165, 400])
@pytest.mark.parametrize("dominance", [1, 30, 1_000])
@pytest.mark.parametrize("decay", ["slow", "fast", "flat", "low rank"])
def test_chained_lanczos_is_exact_despite_orthogonality_loss_or_rank_deficiency(
    items, dominance, decay
):
    indices = np.arange(items)
    rng = np.random.default_rng(items)
    spectra = {
        "slow": (1 + indices) ** -0.1,
        "fast": 0.8**indices,
        "flat": indices**0.0,
        "low rank": 1.0 * (indices < 9),
    }
    spectrum = spectra[decay] * np.where(indices == 0, dominance, 1)
    left, right = (
        np.linalg.qr(rng.normal(size=(num_rows, items)))[0]
        for num_rows in (items + 5, items)
    )
    ratings = left * spectrum @ right.T
    expected = np.pad(spectrum, (0, 15))[:15]
    values, vectors = run_lanczos_in_memory(ratings, 15)
    np.testing.assert_allclose(
        values**2, expected**2, rtol=1e-6, atol=1e-12 * dominance**2
    )
    np.testing.assert_allclose(
        np.linalg.norm(ratings @ vectors, axis=0), expected, rtol=1e-6, atol=1e-7
    )
    np.testing.assert_allclose(
        vectors.T @ vectors, np.diag(np.arange(15) < items), atol=1e-8
    )


def test_kmeans_recovers_clusters_and_svd_reconstructs_small_cluster_exactly(spark):
    ratings = make_clustered_ratings(3, 20)
    train = spark.createDataFrame(cells(ratings))
    clusters = cluster_users(RatingMatrix.of(train))
    assert [row.cluster for row in clusters.orderBy("user_id").collect()] == [0] * 3 + [
        1
    ] * 20

    all_pairs = spark.createDataFrame(cells(np.ones_like(ratings)))
    scored = (
        fit_clustered_svd(train, clusters, factors=4)
        .score(all_pairs)
        .orderBy("user_id", "item_id")
    )
    expected = np.vstack([ratings[:3], low_rank_approximation(ratings[3:], 4)])
    np.testing.assert_allclose(
        scored.toArrow()["score"].to_numpy().reshape(ratings.shape), expected, atol=1e-7
    )


def test_identical_users_form_one_cluster(spark):
    rows = cluster_users(
        RatingMatrix.of(spark.createDataFrame(cells(EDGE_CASE_MATRICES["equal users"])))
    ).collect()
    assert {
        (row.cluster, round(row.own_distance, 5), row.other_distance) for row in rows
    } == {(0, 0.0, None)}


def test_trained_word_vectors_separate_topics(spark):
    rng = np.random.default_rng(2)
    topics = [
        [f"{name}{number}" for number in range(8)] for name in ("sea", "hill", "town")
    ]
    texts = [
        (item, rng.choice(topics[item % 3], 12).tolist()) for item in range(45)
    ] + [(98, []), (99, ["once"])]
    embeddings = train_word_vectors(
        spark.createDataFrame(texts, "item_id bigint, words array<string>"),
        dimensions=3,
    )
    vectors = {
        row.token: np.array(row.embedding) / np.linalg.norm(row.embedding)
        for row in embeddings.collect()
    }
    assert vectors.keys() == set(sum(topics, []))
    unit_vectors = np.array([vectors[word] for word in sum(topics, [])])
    np.testing.assert_allclose(
        unit_vectors @ unit_vectors.T, np.kron(np.eye(3), np.ones((8, 8))), atol=0.05
    )
