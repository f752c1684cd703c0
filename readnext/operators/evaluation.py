"""Recall of recommendation lists against held-out ratings.

*Capped* recall divides a user's hits by at most the list length, so that a perfect list scores 1. *Uncapped*
recall divides by the total number of held-out items.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    nullifzero,
    percentile,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from readnext.functions.lists import coalesce_to_empty
from readnext.operators.ranking import union_ranker_lists, pivot_by_ranker
from readnext.scratch import materialize, settle

# Minimum recall for a user to count towards ``share_reached``.
GOOD_RECALL_THRESHOLD = 0.1


def build_recall_report(recs: DataFrame, test: DataFrame, k: int) -> DataFrame:
    """Return each test user's ``predicted`` and ``actual`` items with ``hits``, ``denominator`` and ``recall``.

    Each row collects all of a user's test items. Use ``compute_user_recall`` when only the metrics are needed.
    """
    actual = test.groupBy("user_id").agg(
        sort_array(collect_list("item_id")).alias("actual")
    )
    joined = actual.join(
        recs.select("user_id", col("picks.item_id").alias("predicted")),
        "user_id",
        "left",
    )
    joined = joined.select(
        "user_id", coalesce_to_empty(col("predicted")).alias("predicted"), "actual"
    )
    return with_capped_recall(
        joined, size(array_intersect("actual", "predicted")), size("actual"), k
    )


def compute_user_recall(
    rec_sets: Mapping[str | int, DataFrame], test: DataFrame, k: int, label_col: str
) -> DataFrame:
    """Compute capped recall per test user and recommendation set, with the set's name in ``label_col``.

    The other columns are ``user_id``, ``recommended``, ``actual``, ``hits``, ``denominator`` and ``recall``.
    """
    outcomes = compute_user_outcomes(rec_sets, test, label_col).select(
        "user_id", "actual", inline("outcomes")
    )
    return with_capped_recall(outcomes, col("hits"), col("actual"), k)


def compute_user_outcomes(
    rec_sets: Mapping[str | int, DataFrame],
    test: DataFrame,
    label_col: str,
    **hit_conditions: Column,
) -> DataFrame:
    """Return each test user's ``actual`` item count and an ``outcomes`` array with one struct per recommendation set.

    Each struct holds the set's name in ``label_col`` and the ``recommended`` and ``hits`` counts. Each entry in
    ``hit_conditions`` adds a field of the same name that counts the hits whose test rows meet that condition.
    """
    list_cols = {name: f"list_{i}" for i, name in enumerate(rec_sets)}
    outcomes = [
        struct(
            lit(name).alias(label_col),
            zeroifnull(F.max(array_size(list_col))).alias("recommended"),
            *(
                count_if(array_contains(list_col, col("item_id")) & condition).alias(
                    metric
                )
                for metric, condition in {"hits": lit(True), **hit_conditions}.items()
            ),
        )
        for name, list_col in list_cols.items()
    ]
    return (
        _join_recommendations(
            test, {list_cols[name]: recs for name, recs in rec_sets.items()}
        )
        .groupBy("user_id")
        .agg(count("*").alias("actual"), array(*outcomes).alias("outcomes"))
    )


def with_capped_recall(
    users: DataFrame, hits: Column, actual: Column, k: int
) -> DataFrame:
    """Add ``hits``, a ``denominator`` of at most ``k``, and their ratio ``recall``."""
    with_counts = users.withColumns(
        {"hits": hits.cast("int"), "denominator": least(actual, lit(k)).cast("int")}
    )
    return with_counts.withColumn("recall", col("hits") / col("denominator"))


def pooled_recall_aggregates() -> list[Column]:
    """Return aggregates for ``hits``, ``denominator`` and their ratio ``global_recall``; all are 0 on empty input."""
    hits = zeroifnull(F.sum("hits"))
    denominator = zeroifnull(F.sum("denominator"))
    ratio = zeroifnull(try_divide(hits, denominator))
    return [
        hits.alias("hits"),
        denominator.alias("denominator"),
        ratio.alias("global_recall"),
    ]


def summarise_recall(
    user_recall: DataFrame, label_col: str, good_recall: float = GOOD_RECALL_THRESHOLD
) -> DataFrame:
    """Return each label's user count, pooled, mean and exact median recall, and share of users reaching ``good_recall``.

    Recall is a ratio of two small integers, so the statistics come from a small histogram rather than per-user rows.
    """
    histogram = user_recall.groupBy(label_col, "recall").agg(
        count("*").alias("users"),
        F.sum("hits").alias("hits"),
        F.sum("denominator").alias("denominator"),
    )
    recall = col("recall")
    user_count = col("users")
    return histogram.groupBy(label_col).agg(
        F.sum(user_count).alias("users"),
        *pooled_recall_aggregates(),
        (F.sum(recall * user_count) / F.sum(user_count)).alias("mean_recall"),
        percentile(recall, 0.5, user_count).alias("median_recall"),
        (
            F.sum(when(recall >= good_recall, user_count).otherwise(0))
            / F.sum(user_count)
        ).alias("share_reached"),
    )


def compare_recall(
    rec_sets: Mapping[str | int, DataFrame],
    test: DataFrame,
    k: int,
    label_col: str,
    good_recall: float = GOOD_RECALL_THRESHOLD,
) -> DataFrame:
    """Return one ``summarise_recall`` row per recommendation set, even when there are no test users."""
    summary = summarise_recall(
        compute_user_recall(rec_sets, test, k, label_col), label_col, good_recall
    )
    return reindex_by_label(rec_sets, summary, label_col).fillna(
        0, ["users", "hits", "denominator", "global_recall"]
    )


def get_future_reads(
    events: DataFrame, ratings: DataFrame, known_items: DataFrame
) -> DataFrame:
    """Return ``(user_id, item_id, is_new_item)`` for later reads by users with ratings, excluding items they rated.

    An item is new if it is not in ``known_items``.
    """
    users_with_ratings = materialize(ratings.select("user_id").distinct())
    unrated = (
        events.select("user_id", "item_id")
        .distinct()
        .join(ratings, ["user_id", "item_id"], "left_anti")
    )
    known_item_flags = known_items.select("item_id", lit(False).alias("is_new_item"))
    flagged_reads = unrated.join(users_with_ratings, "user_id", "left_semi").join(
        known_item_flags, "item_id", "left"
    )
    return flagged_reads.select("user_id", "item_id", "is_new_item").fillna(True)


def compare_future_recall(
    rec_sets: Mapping[str, DataFrame], future_reads: DataFrame, k: int, label_col: str
) -> DataFrame:
    """Return each set's ``users``, pooled capped recall and ``new_item_hits`` against ``get_future_reads`` output."""
    outcomes = compute_user_outcomes(
        rec_sets, future_reads, label_col, new_item_hits=col("is_new_item")
    )
    user_recall = with_capped_recall(
        outcomes.select("actual", inline("outcomes")), col("hits"), col("actual"), k
    )
    hits, *recall_aggs = pooled_recall_aggregates()
    metrics = (
        count("*").alias("users"),
        hits,
        F.sum("new_item_hits").alias("new_item_hits"),
        *recall_aggs,
    )
    return reindex_by_label(
        rec_sets, user_recall.groupBy(label_col).agg(*metrics), label_col
    ).fillna(0)


def compare_uncapped_recall(
    rec_sets: Mapping[str, DataFrame], test: DataFrame, k: int, label_col: str
) -> DataFrame:
    """Sum ``recommended``, ``hits`` and ``actual`` over all test users for each set, and add uncapped ``recall``."""
    count_cols = ["recommended", "hits", "actual"]
    totals = (
        compute_user_recall(rec_sets, test, k, label_col)
        .groupBy(label_col)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return _with_uncapped_recall(
        reindex_by_label(rec_sets, totals, label_col).fillna(0, count_cols)
    )


def compute_recall_at_k(
    recs: DataFrame, test: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Return ``(k, users, hits, actual, recall)`` with uncapped recall over all test users at each cutoff."""
    rank = nullifzero(array_position("items", col("item_id")))
    ranked = _join_recommendations(test, {"items": recs}).withColumn("rank", rank)
    user_hits = ranked.groupBy("user_id").agg(
        count("*").alias("actual"),
        *(count_if(col("rank") <= k).alias(f"hits_{k}") for k in cutoffs),
    )
    hits_by_cutoff = [
        struct(lit(k).alias("k"), zeroifnull(F.sum(f"hits_{k}")).alias("hits"))
        for k in cutoffs
    ]
    totals = user_hits.agg(
        count("*").alias("users"),
        zeroifnull(F.sum("actual")).alias("actual"),
        array(*hits_by_cutoff).alias("cuts"),
    )
    return _with_uncapped_recall(
        totals.select("*", inline("cuts")).select("k", "users", "hits", "actual")
    )


def compute_served_user_recall(recs: DataFrame, test: DataFrame, k: int) -> DataFrame:
    """Return one row of uncapped recall over test ``users`` with recommendations; the rest are ``skipped_users``."""
    has_recs = col("recommended") > 0
    totals = compute_user_recall({"served": recs}, test, k, "lists").agg(
        count_if(has_recs).alias("users"),
        count_if(~has_recs).alias("skipped_users"),
        *(
            zeroifnull(F.sum(when(has_recs, col(name)))).alias(name)
            for name in ("hits", "actual")
        ),
    )
    return _with_uncapped_recall(totals)


def reindex_by_label(
    labels: Iterable[str | int], summary: DataFrame, label_col: str
) -> DataFrame:
    """Return the summary row for each label, with null metrics for labels missing from ``label_col``."""
    all_labels = summary.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(label_col)
    )
    return all_labels.join(summary, label_col, "left")


def _join_recommendations(
    test: DataFrame, rec_sets: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each test rating to its user's item ids from each set. Spark splits a hot user's ratings to handle skew."""
    return test.join(
        settle(pivot_by_ranker(union_ranker_lists(rec_sets), list(rec_sets))),
        "user_id",
        "left",
    )


def _with_uncapped_recall(totals: DataFrame) -> DataFrame:
    return totals.withColumn("recall", try_divide("hits", "actual"))
