"""Tests that single-pass sketch estimates stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from readnext.operators.sketches import estimate_heavy_hitters
from tests.compare import PlanResults, assert_same_rows, run_sql_definition


@pytest.fixture(scope="module", params=["odd_site", "medium_site"])
def results(request, spark):
    plans = ["approx_audience_counts", "approx_top_items", "approx_recall_quantiles"]
    return PlanResults(spark, request.getfixturevalue(request.param), plans)


def test_audience_counts(results):
    events = (
        run_sql_definition(results.site, "valid_events")
        .to_pandas()
        .fillna({"user_country": "0"})
    )
    groups = {
        ("all", ""): events,
        **{
            ("country", country): group
            for country, group in events.groupby("user_country")
        },
    }
    estimates = {
        (row.pop("scope"), row.pop("user_country")): row
        for row in results.rows("approx_audience_counts")
    }
    assert estimates.keys() == groups.keys()
    for key, group in groups.items():
        assert estimates[key].pop("events") == len(group)
        pairs = group[["user_id", "item_id"]].drop_duplicates()
        expected = {
            "users": pairs["user_id"].nunique(),
            "items": pairs["item_id"].nunique(),
            "pairs": len(pairs),
        }
        assert estimates[key] == pytest.approx(expected, rel=0.03, abs=1)


def test_top_items_are_exact_with_enough_counters(results):
    expected = (
        run_sql_definition(results.site, "item_popularity")
        .sort_by("rank")
        .select(["rank", "item_id", "score"])[:50]
    )
    assert_same_rows(
        results["approx_top_items"],
        expected.set_column(0, "rank", expected["rank"].cast(pa.int32())),
    )


@pytest.mark.parametrize(
    "items",
    [np.random.default_rng(0).zipf(1.3, 40_000), np.arange(40_000)],
    ids=["steep", "flat"],
)
def test_top_items_with_far_fewer_counters_than_items(spark, items):
    strengths = items % 5 + 1
    exact_scores = Counter(np.repeat(items, strengths).tolist())
    error_bound = strengths.sum() / 200
    events_df = spark.createDataFrame(
        pa.table({"item_id": items, "strength": strengths})
    )
    rows = estimate_heavy_hitters(events_df, 20, counters=200).orderBy("rank").collect()
    assert [row.rank for row in rows] == list(range(1, 21))
    assert rows == sorted(rows, key=lambda row: (-row.score, row.item_id))
    assert all(
        0 <= exact_scores[row.item_id] - row.score <= error_bound for row in rows
    )
    min_top_k_score = min(exact_scores.pop(row.item_id) for row in rows)
    assert max(exact_scores.values()) <= min_top_k_score + error_bound


def test_recall_quantiles(results):
    user_metrics = run_sql_definition(
        results.site, "evaluate_supplied_lists"
    ).to_pandas()
    rows = results.rows("approx_recall_quantiles")
    assert len(rows) == 5 * user_metrics["ranker"].nunique()
    for row in rows:
        recalls = np.sort(
            user_metrics["recall"][user_metrics["ranker"] == row["ranker"]]
        )
        ranks = np.flatnonzero(recalls == row["recall"]) + 1
        assert row["users"] == len(recalls)
        assert np.abs(ranks - len(recalls) * row["percent"] / 100).min() <= 1
