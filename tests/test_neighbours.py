"""Tests for exact and approximate nearest-neighbour search against a brute-force score matrix."""

import math

import numpy as np
import pyarrow as pa
import pytest

from readnext.numeric.arrow import matrix_to_vectors
from readnext.numeric.sparse import SparseRows, normalise_rows
from readnext.operators import inverted_lists, neighbours, shortlists, skew, tiling
from readnext.operators.inverted_lists import nearly_nearest
from readnext.operators.neighbours import (
    BY_COSINE,
    BY_DOT_PRODUCT,
    BY_POSITIVE_COSINE,
    Ranking,
    compute_cosine_ranks,
    largest_products,
    nearest,
)
from readnext.operators.shortlists import Grouping, nearest_within_bounds
from tests.compare import PlanResults, run_sql_definition, to_ranked_lists


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(tiling, "BLOCK_VECTORS", 25)


def make_edge_case_vectors(count: int, seed: int) -> np.ndarray:
    """Generate sparse mixed-sign vectors, of which about a third are duplicates of one vector and some are zero."""
    rng = np.random.default_rng(seed)
    rows = rng.normal(0.5, 1, (count, 40)) * (rng.random((count, 40)) < 0.08)
    rows[::3] = np.eye(40)[3] + np.eye(40)[7]
    rows[1::20] = 0
    return rows


def frame(spark, id_column: str, matrix: np.ndarray, sparse: bool = False):
    vectors = matrix_to_vectors(SparseRows.from_dense(matrix) if sparse else matrix)
    return spark.createDataFrame(
        pa.table({id_column: np.arange(len(matrix)), "vector": vectors})
    )


def pairs(spark, mask: np.ndarray):
    return spark.createDataFrame(
        pa.table(dict(zip(("user_id", "item_id"), np.nonzero(mask))))
    )


def compute_cosine_similarities(
    queries: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    is_defined = np.outer(queries.any(axis=1), candidates.any(axis=1))
    return np.where(
        is_defined, normalise_rows(queries) @ normalise_rows(candidates).T, np.nan
    )


def rank_items(scores: np.ndarray, larger_id_first: bool = False) -> list[int]:
    eligible_items = np.flatnonzero(~np.isnan(scores)).tolist()
    return sorted(
        eligible_items,
        key=lambda item: (-round(scores[item], 9), -item if larger_id_first else item),
    )


def assert_top_k(lists, scores: np.ndarray, k: int, larger_id_first: bool = False):
    rows = lists.collect()
    expected = [
        (user, top_items)
        for user, user_scores in enumerate(scores)
        if (top_items := rank_items(user_scores, larger_id_first)[:k])
    ]
    assert (
        sorted((row.user_id, [match.item_id for match in row.picks]) for row in rows)
        == expected
    )
    assert all(
        match.score == pytest.approx(scores[row.user_id, match.item_id])
        for row in rows
        for match in row.picks
    )


@pytest.mark.parametrize("sparse", [False, True])
@pytest.mark.parametrize(
    "k, ranking",
    [
        (3, BY_COSINE),
        (100, BY_POSITIVE_COSINE),
        (7, Ranking(larger_id_first=True)),
        (30, BY_DOT_PRODUCT),
    ],
)
def test_nearest_matches_brute_force_across_tiles(
    spark, small_tiles, sparse, k, ranking
):
    users = make_edge_case_vectors(40, 1)
    items = make_edge_case_vectors(70, 2)
    seen = np.random.default_rng(3).random((40, 70)) < 0.2
    seen[0], seen[2, 1:] = True, True
    scores = (
        compute_cosine_similarities(users, items) if ranking.cosine else users @ items.T
    )
    scores[seen | (ranking.positive_only & (scores <= 0))] = np.nan
    vector_dfs = frame(spark, "user_id", users, sparse), frame(
        spark, "item_id", items, sparse
    )
    assert_top_k(
        nearest(*vector_dfs, k, ranking, pairs(spark, seen)),
        scores,
        k,
        ranking.larger_id_first,
    )


def test_pruning_low_norm_candidates_preserves_top_k(spark, small_tiles, monkeypatch):
    monkeypatch.setattr(neighbours, "FIRST_BAND_VECTORS", 6)
    rng = np.random.default_rng(4)
    users = rng.normal(size=(24, 3))
    items = rng.normal(size=(80, 3)) / np.arange(1, 81)[:, None]
    users[0], items[70:] = 0, 0
    seen = rng.random((24, 80)) < 0.1
    seen[1], seen[2, :66] = True, True
    lists = largest_products(
        frame(spark, "user_id", users),
        frame(spark, "item_id", items),
        2,
        pairs(spark, seen),
    )
    assert_top_k(lists, np.where(seen, np.nan, users @ items.T), 2)


@pytest.mark.parametrize("sparse", [False, True])
def test_cosine_ranks_across_tiles_with_skewed_user(
    spark, small_tiles, monkeypatch, sparse
):
    monkeypatch.setattr(skew, "HEAVY_KEY_ROWS", 40)
    users = make_edge_case_vectors(40, 5)
    items = make_edge_case_vectors(70, 6)
    query_mask = np.random.default_rng(7).random((42, 72)) < 0.1
    query_mask[3] = True
    scores = np.pad(
        compute_cosine_similarities(users, items), (0, 2), constant_values=np.nan
    )
    vector_dfs = frame(spark, "user_id", users, sparse), frame(
        spark, "item_id", items, sparse
    )
    rows = compute_cosine_ranks(*vector_dfs, pairs(spark, query_mask)).collect()
    assert len(rows) == query_mask.sum()
    for user, item, score, rank in rows:
        order = rank_items(scores[user])
        expected = (
            (pytest.approx(scores[user, item]), order.index(item) + 1)
            if item in order
            else (None, None)
        )
        assert (score, rank) == expected


@pytest.mark.parametrize("sparse", [False, True])
def test_inverted_lists_meet_recall_target_with_many_duplicates(
    spark, monkeypatch, sparse
):
    monkeypatch.setattr(tiling, "BLOCK_VECTORS", 300)
    users = abs(make_edge_case_vectors(1_000, 8))
    items = abs(make_edge_case_vectors(900, 9))
    scores = compute_cosine_similarities(users, items)
    rows = nearly_nearest(
        frame(spark, "user_id", users, sparse),
        frame(spark, "item_id", items, sparse),
        10,
    ).collect()
    assert (
        sorted(row.user_id for row in rows)
        == np.flatnonzero(users.any(axis=1)).tolist()
    )
    hits = []
    for user, matches in rows:
        item_ids, reported_scores = zip(*matches)
        assert len(set(item_ids)) == 10 and np.all(np.diff(reported_scores) <= 1e-9)
        np.testing.assert_allclose(reported_scores, scores[user, item_ids], atol=1e-9)
        hits += list(
            scores[user, item_ids] >= np.sort(np.nan_to_num(scores[user]))[-10] - 1e-9
        )
    assert np.mean(hits) >= 0.92


@pytest.mark.parametrize("users, items", [(1, 1), (5, 3), (30, 200)])
def test_inverted_lists_handle_small_inputs(spark, users, items):
    rng = np.random.default_rng(0)
    vector_dfs = frame(spark, "user_id", rng.normal(size=(users, 4))), frame(
        spark, "item_id", rng.normal(size=(items, 4))
    )
    assert [len(row.picks) for row in nearly_nearest(*vector_dfs, 10).collect()] == [
        min(10, items)
    ] * users


@pytest.mark.parametrize("clustered", [False, True])
def test_bounded_search_is_exact_and_prunes_most_pairs_of_clustered_vectors(
    spark, monkeypatch, caplog, clustered
):
    monkeypatch.setattr(tiling, "BLOCK_VECTORS", 100)
    users, items = make_edge_case_vectors(150, 10), make_edge_case_vectors(400, 11)
    if clustered:
        users, items = (
            rows + 9 * np.eye(40)[np.arange(len(rows)) % 8] for rows in (users, items)
        )
    with caplog.at_level("INFO", shortlists.__name__):
        lists = nearest_within_bounds(
            frame(spark, "user_id", users),
            frame(spark, "item_id", items),
            5,
            Grouping(30),
        )
    assert_top_k(lists, compute_cosine_similarities(users, items), 5)
    assert sum(record.args[0] for record in caplog.records) < (30 if clustered else 140)


@pytest.mark.parametrize("kind", ["tfidf", "embedding"])
def test_approximate_plans_meet_recall_target_against_exact_plans(
    spark, medium_site, kind
):
    names = [f"approx_recommend_{kind}", f"recommend_{kind}"]
    results = PlanResults(spark, medium_site, names)
    approximate, exact = (
        to_ranked_lists(results[name], value="score") for name in names
    )
    assert approximate.keys() == exact.keys() and all(
        len(approximate[user]) == len(exact[user]) for user in exact
    )
    assert (
        0.92
        <= np.mean(
            [
                score >= exact[user][-1] - 1e-9
                for user in exact
                for score in approximate[user]
            ]
        )
        < 1
    )


def make_topic_vectors(count: int, seed: int, num_topics: int = 40) -> np.ndarray:
    """Generate vectors with low weights on ten shared terms and high weights on some of their topic's ten terms."""
    rng = np.random.default_rng(seed)
    topic_mask = np.arange(10 * num_topics) // 10 == rng.integers(
        num_topics, size=(count, 1)
    )
    return np.c_[
        0.1 * rng.random((count, 10)),
        topic_mask * rng.random(topic_mask.shape).round(1) ** 2,
    ]


def run_with_scored_fraction(caplog, module, search):
    caplog.clear()
    with caplog.at_level("INFO", module.__name__):
        return search(), caplog.records[-1].args[0]


def test_inverted_lists_score_smaller_fraction_as_catalogue_grows(spark, caplog):
    rng = np.random.default_rng(12)
    users = rng.normal(size=(1_200, 6))
    scored_fractions = []
    for items in (rng.normal(size=(count, 6)) for count in (600, 6_000)):
        vector_dfs = frame(spark, "user_id", users), frame(spark, "item_id", items)
        lists, fraction = run_with_scored_fraction(
            caplog, inverted_lists, lambda: nearly_nearest(*vector_dfs, 10)
        )
        thresholds = np.sort(compute_cosine_similarities(users, items))[:, -10]
        assert (
            np.mean(
                [
                    match.score >= thresholds[user] - 1e-9
                    for user, matches in lists.collect()
                    for match in matches
                ]
            )
            >= 0.92
        )
        scored_fractions.append(fraction)
    assert scored_fractions[1] < scored_fractions[0] / 3 < 10


@pytest.fixture
def shuffled_vectors(monkeypatch):
    """Return a function that counts the non-null vectors shuffled to tiles or blocks so far."""
    shuffled_dfs = []
    original = tiling.without_null_vectors
    monkeypatch.setattr(
        tiling,
        "without_null_vectors",
        lambda df: shuffled_dfs.append(df) or original(df),
    )
    return lambda: sum(df.where("vector IS NOT NULL").count() for df in shuffled_dfs)


@pytest.mark.parametrize("search", [nearest, nearly_nearest, nearest_within_bounds])
def test_search_across_blocks_shuffles_each_vector_once(
    spark, small_tiles, shuffled_vectors, search
):
    rng = np.random.default_rng(17)
    users = rng.normal(size=(60, 12))
    items = rng.normal(size=(150, 12))
    hashed_users = frame(spark, "user_id", users).selectExpr(
        "xxhash64(user_id) AS user_id", "vector"
    )
    lists = search(hashed_users, frame(spark, "item_id", items), 10)
    assert [len(row.picks) for row in lists.collect()] == [10] * 60
    assert shuffled_vectors() == 60 + 150


def test_nearest_merges_lists_across_strips_and_excludes_seen_items_of_skewed_user(
    spark, small_tiles, monkeypatch
):
    monkeypatch.setattr(tiling, "STRIP_BLOCKS", 2)
    monkeypatch.setattr(skew, "HEAVY_KEY_ROWS", 40)
    users = make_edge_case_vectors(40, 18)
    items = make_edge_case_vectors(120, 19)
    seen = np.random.default_rng(20).random((40, 120)) < 0.1
    seen[3, :110] = True
    vector_dfs = frame(spark, "user_id", users, True), frame(
        spark, "item_id", items, True
    )
    lists = nearest(*vector_dfs, 7, Ranking(larger_id_first=True), pairs(spark, seen))
    assert_top_k(
        lists,
        np.where(seen, np.nan, compute_cosine_similarities(users, items)),
        7,
        larger_id_first=True,
    )


def test_cosines_too_close_for_single_precision_are_ranked_exactly(spark):
    rng = np.random.default_rng(21)
    items = np.eye(40)[rng.integers(3, 40, 2_000)]
    items[:30] = np.pad(
        np.array([3.0, 2.0, 1.0]) + 3e-7 * rng.random((30, 3)), [(0, 0), (0, 37)]
    )
    users = np.pad(rng.random((20, 3)), [(0, 0), (0, 37)])
    vector_dfs = frame(spark, "user_id", users, True), frame(
        spark, "item_id", items, True
    )
    assert_top_k(nearest(*vector_dfs, 5), compute_cosine_similarities(users, items), 5)
