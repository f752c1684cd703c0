"""Implicit ratings and their train/test split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count_if,
    lit,
    md5,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)

from readnext.functions.events import event_strength, smoothed_rating
from readnext.functions.lists import integer_divide
from readnext.operators.events import MIN_ITEMS
from readnext.operators.ranking import with_row_number
from readnext.operators.skew import SkewedKeys, with_running_totals
from readnext.session import run_concurrently

TEST_PERCENT = 20
SPLIT_SEED = 20
USER_ITEM_KEY = ["user_id", "item_id"]


def pair_strengths(events: DataFrame) -> DataFrame:
    """Sum event strength per user-item pair, returning ``(user_id, item_id, strength)``. Supports streaming."""
    return events.groupBy(*USER_ITEM_KEY).agg(F.sum("strength").alias("strength"))


def with_rating(pairs: DataFrame) -> DataFrame:
    """Add a ``rating`` column derived from each pair's summed strength."""
    return pairs.withColumn("rating", smoothed_rating(col("strength")))


def split_ratings(
    pairs: DataFrame,
    min_items: int = MIN_ITEMS,
    test_percent: int = TEST_PERCENT,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Return ``(user_id, item_id, strength, rating, is_test)`` for users with at least ``min_items`` items.

    ``pairs`` is the materialised output of ``pair_strengths``. Each user's pairs are ordered by a seeded hash and
    the first ``test_percent`` percent are held out, so the split has exact sizes and is independent of row order and
    of other users.
    """
    split_hash = md5(concat_ws(":", lit(seed), *USER_ITEM_KEY))
    skewed_keys = SkewedKeys.of(pairs, "user_id")
    ranked = with_running_totals(
        pairs,
        skewed_keys,
        order=[split_hash, "item_id"],
        amount=lit(1),
        band=substring(split_hash, 1, 2),
    )
    is_test = col("running") <= _test_size(col("total"), test_percent)
    active_user_ratings = with_rating(ranked.where(col("total") >= min_items))
    return active_user_ratings.select(
        *USER_ITEM_KEY, "strength", "rating", is_test.alias("is_test")
    )


def build_histories(ratings: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Collect each history into one row of ascending ``item_ids`` and their ``ratings``.

    This is an export format: row size grows with history length. No job in this library processes it further.
    """
    collected = ratings.groupBy(*by).agg(
        sort_array(collect_list(struct("item_id", "rating"))).alias("history")
    )
    return collected.select(
        *by,
        col("history.item_id").alias("item_ids"),
        col("history.rating").alias("ratings"),
    )


def with_matrix_indices(ratings: DataFrame) -> DataFrame:
    """Return the ratings with 0-based user and item indices, ``row_no`` and ``col_no``, assigned in id order."""

    def build_index(id_col: str, index_col: str) -> DataFrame:
        return with_row_number(
            ratings.select(id_col).distinct(), [id_col], index_col
        ).withColumn(index_col, col(index_col) - 1)

    user_index, item_index = run_concurrently(
        ratings.sparkSession,
        lambda: build_index("user_id", "row_no"),
        lambda: build_index("item_id", "col_no"),
    )
    return (
        ratings.join(user_index, "user_id")
        .join(item_index, "item_id")
        .select(*USER_ITEM_KEY, "row_no", "col_no", "rating")
    )


def compute_funnel_counts(
    interactions: DataFrame,
    min_items: int = MIN_ITEMS,
    test_percent: int = TEST_PERCENT,
) -> DataFrame:
    """Return one row with the counts at each step from the raw log to the train/test split, using a single scan."""
    is_valid = event_strength(col("event_type")).isNotNull()
    pair_counts = interactions.groupBy(*USER_ITEM_KEY).agg(
        count_if(is_valid).alias("events"), count_if(~is_valid).alias("rejected")
    )
    user_counts = pair_counts.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        F.sum("rejected").alias("rejected"),
        count_if(col("events") > 0).alias("items"),
    )
    item_count = col("items")
    is_active = item_count >= min_items
    metrics = {
        "events": col("events"),
        "rejected": col("rejected"),
        "users": when(item_count > 0, 1),
        "active_users": when(is_active, 1),
        "active_events": when(is_active, col("events")),
        "pairs": when(is_active, item_count),
        "train_pairs": when(
            is_active, item_count - _test_size(item_count, test_percent)
        ),
        "test_pairs": when(is_active, _test_size(item_count, test_percent)),
    }
    return user_counts.agg(
        *(zeroifnull(F.sum(metric)).alias(name) for name, metric in metrics.items())
    )


def _test_size(item_count: Column, test_percent: int) -> Column:
    return integer_divide(item_count * test_percent + 50, 100)
