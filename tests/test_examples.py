"""Small example-based tests with hand-computed expected values."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence, size, transform

from readnext import scratch
from readnext.functions import csv
from readnext.functions.events import agent_family, time_bucket
from readnext.functions.lists import take_weighted_share
from readnext.functions.text import tokenize
from readnext.functions.vectors import SPARSE_VECTOR
from readnext.operators import evaluation, events, hybrid, popularity, ratings, tfidf
from readnext.operators.embeddings import filter_strong_ratings
from readnext.sources.site import SCHEMAS
from tests.sites import make_event_row


@pytest.fixture
def value(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def log(spark, *rows):
    return events.valid_events(
        spark.createDataFrame(list(rows), SCHEMAS["interactions"])
    )


def lists(spark, items_by_user):
    rows = [
        (user_id, [(item_id,) for item_id in item_ids])
        for user_id, item_ids in items_by_user.items()
    ]
    return spark.createDataFrame(
        rows, "user_id bigint, picks array<struct<item_id: bigint>>"
    )


def get_recommended_item_ids(df):
    return [recommendation.item_id for recommendation in df.first().picks]


def test_rating_is_log_scaled_sum_of_event_strengths(spark):
    actions = [
        (10, "VIEW"),
        (10, "LIKE"),
        (11, "VIEW"),
        (12, "LIKE"),
        (12, "COMMENT CREATED"),
    ]
    ratings_df = ratings.with_rating(
        ratings.pair_strengths(
            log(spark, *(make_event_row(0, 1, *action) for action in actions))
        )
    )
    assert {row.item_id: row.rating for row in ratings_df.collect()} == pytest.approx(
        {10: 2, 11: 1, 12: 3}
    )
    assert [row.item_id for row in filter_strong_ratings(ratings_df).collect()] == [12]


def test_cold_start_filter_counts_distinct_items_not_events(spark):
    rows = [
        *(make_event_row(0, 1, i % 4) for i in range(9)),
        *(make_event_row(0, 2, i) for i in range(5)),
    ]
    assert events.get_active_users(log(spark, *rows)).collect() == [(2,)]


def test_latest_country_and_region_are_resolved_independently(spark):
    rows = (
        make_event_row(1, 1, 1, region="SP", country="BR"),
        make_event_row(2, 1, 1, country="US"),
        make_event_row(3, 1, 1),
    )
    assert events.get_latest_user_locations(log(spark, *rows)).collect() == [
        (1, "US", "SP")
    ]


@pytest.mark.parametrize("k, expected", [(3, [11, 12, 14]), (10, [11, 12, 13, 14])])
def test_item_popular_in_two_regions_counts_twice_towards_country_limit(
    spark, k, expected
):
    scores = [("SP", 10, 9), ("SP", 11, 4), ("MG", 12, 8), ("RJ", 12, 7), ("MG", 13, 3)]
    regional_scores_df = spark.createDataFrame(
        [*(("BR", *row) for row in scores), ("US", "NY", 14, 20)],
        ["user_country", "user_region", "item_id", "score"],
    )
    global_scores_df = regional_scores_df.groupBy("item_id").agg(
        F.sum("score").alias("score")
    )
    locations_df = spark.createDataFrame(
        [(1, "BR", "SP")], ["user_id", "user_country", "user_region"]
    )
    seen_df = spark.createDataFrame([(1, 10)], ["user_id", "item_id"])
    assert (
        get_recommended_item_ids(
            popularity.build_geo_lists(
                locations_df, seen_df, regional_scores_df, global_scores_df, k
            )
        )
        == expected
    )


def test_hybrids_rank_consensus_items_first(spark):
    cascade_lists = {
        "a": [1, 2, 3, 4],
        "b": [1, 5, 6, 7],
        "c": [1, 2, 8, 9],
        "d": [1, 10, 11, 12],
    }
    blend_lists = {"e": [1, 2, 3, 4, 5, 6], "f": [7, 3, 8, 9, 10, 11]}
    lists_df = spark.createDataFrame(
        [(1, *entry) for entry in {**cascade_lists, **blend_lists}.items()],
        SCHEMAS["supplied_lists"],
    )
    assert hybrid.cascade(lists_df, list(cascade_lists), 4).first().picks == [
        (1, "all"),
        (2, "pair"),
        (3, "a"),
        (5, "b"),
    ]
    assert hybrid.blend(lists_df, list(blend_lists), 3).first().picks == [
        (3, "both"),
        (1, "e"),
        (2, "e"),
    ]


def test_quotas_use_exact_arithmetic(value):
    assert value(size(take_weighted_share(sequence(lit(1), lit(10)), 3))) == 3


def test_bigrams_are_built_after_stop_word_removal(spark):
    articles = [
        (item_id, None, None, body)
        for item_id, body in enumerate(["red the apple", "red red pear", "the pear"])
    ]
    catalogue_df = spark.createDataFrame(
        articles, "item_id bigint, url string, title string, body string"
    )
    tokens_df = tfidf.tokenise_for_tfidf(catalogue_df, {"en": frozenset(["the"])})
    vocabulary = tfidf.build_vocabulary(tokens_df, min_share=0, max_share=1)
    weights_df = (
        tfidf.explode_term_weights(
            tfidf.article_vectors(tokens_df, vocabulary), vocabulary
        )
        .where("item_id = 0")
        .drop("item_id")
    )
    expected = {"red": 0.473630, "apple": 0.622766, "red apple": 0.622766}
    assert dict(weights_df.collect()) == pytest.approx(expected, abs=1e-6)


def test_profiles_ignore_unknown_articles_but_count_empty_ones(spark):
    rows = [(1, ([0], [1.0])), (2, ([1], [1.0])), (3, ([], []))]
    vectors_df = spark.createDataFrame(rows, f"item_id bigint, vector {SPARSE_VECTOR}")
    rating_rows = [
        (7, 1, 1.0),
        (7, 2, 3.0),
        (7, 404, 2.0),
        (8, 1, 1.0),
        (8, 3, 1.0),
        (9, 3, 1.0),
        (10, 404, 1.0),
    ]
    profiles_df = tfidf.build_user_profiles(
        spark.createDataFrame(rating_rows, ["user_id", "item_id", "rating"]), vectors_df
    )
    assert dict(profiles_df.collect()) == {
        7: ([0, 1], [0.25, 0.75]),
        8: ([0], [0.5]),
        9: ([], []),
    }


def test_profiles_with_large_shuffle_are_materialized_under_lock(spark, monkeypatch):
    monkeypatch.setattr(scratch, "LARGE_SHUFFLE_BYTES", 1)
    lock_states = []
    original_materialize = scratch.materialize
    monkeypatch.setattr(
        scratch,
        "materialize",
        lambda df: lock_states.append(scratch._large_shuffle_lock.locked())
        or original_materialize(df),
    )
    vectors_df = spark.createDataFrame(
        [(1, ([0], [1.0]))], f"item_id bigint, vector {SPARSE_VECTOR}"
    )
    profiles_df = tfidf.build_user_profiles(
        spark.createDataFrame([(7, 1, 2.0)], ["user_id", "item_id", "rating"]),
        vectors_df,
    )
    assert (
        lock_states == [True]
        and "Shuffled" not in profiles_df._jdf.queryExecution().toRdd().toDebugString()
    )
    assert dict(profiles_df.collect()) == {7: ([0], [1.0])}


def test_term_counting_splits_batches_by_word_count(monkeypatch):
    monkeypatch.setattr(tfidf, "_COUNTED_WORDS", 4)
    batch = pa.record_batch(
        {
            "item_id": range(5),
            "words": [["a"] * 9, [], ["a", "b"], ["b", "c"], ["c"] * 3],
        }
    )
    assert [
        chunk["item_id"].to_pylist()
        for chunk in tfidf._split_by_word_count(iter([batch]))
    ] == [[0, 1, 2], [3], [4]]


def test_capped_and_uncapped_recall_differ(spark):
    predictions_df = lists(spark, {1: [1, 2], 2: [6, 7], 3: [9, 1]})
    held_out = {1: [1, 2, 3, 4], 2: [5], 3: [8, 9]}
    test_df = spark.createDataFrame(
        [
            (user_id, item_id)
            for user_id, item_ids in held_out.items()
            for item_id in item_ids
        ],
        ratings.USER_ITEM_KEY,
    )
    assert evaluation.compare_recall(
        {"a": predictions_df}, test_df, 2, "name"
    ).first() == ("a", 3, 3, 5, 0.6, 0.5, 0.5, 2 / 3)
    assert (
        evaluation.compare_recall(
            {"a": predictions_df}, test_df, 2, "name", good_recall=0.6
        )
        .first()
        .share_reached
        == 1 / 3
    )
    assert evaluation.compute_recall_at_k(
        predictions_df, test_df, [1, 2]
    ).collect() == [(1, 3, 2, 7, 2 / 7), (2, 3, 3, 7, 3 / 7)]


def test_extracts_agent_family_and_time_bucket(value):
    assert value(agent_family(lit("Mozilla/5.0 (X11)"))) == "Mozilla/5.0"
    assert [value(time_bucket(lit(ts))) for ts in (1_465_413_032, -1)] == [5, 9]


def test_tokenize_handles_unicode(value):
    text = lit(
        "ÇÃO e\N{COMBINING ACUTE ACCENT}cole x_1 it's ΟΔΟΣ \U00020000 \U00020000\U00020001"
    )
    assert value(tokenize(text, 2)) == [
        "ção",
        "cole",
        "x_1",
        "it",
        "οδος",
        "\U00020000\U00020001",
    ]


def test_parses_long_quoted_field_without_truncation(value):
    text = 'a "quoted" word,\r\n' * 40_000
    record = '1,"' + text.replace('"', '""') + '",'
    assert value(transform(csv.records(lit(f"{record}\r\n\nlast")), csv.fields)) == [
        ["1", text, None],
        ["last"],
    ]
