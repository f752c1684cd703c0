"""Event log validation, user activity and user locations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    max_by,
    raise_error,
    when,
    zeroifnull,
)

from readnext.functions.events import EVENT_STRENGTHS, event_strength

# Users with fewer distinct items are cold-start users.
MIN_ITEMS = 5


def valid_events(
    interactions: DataFrame,
    strengths: Mapping[str, int] = EVENT_STRENGTHS,
    strict: bool = False,
) -> DataFrame:
    """Keep events of a known type and add ``strength``. If ``strict``, fail the job and report any unknown type."""
    event_type = col("event_type")
    is_known_type = event_type.isin(list(strengths))
    if strict:
        unknown_type_error = raise_error(
            format_string("unknown event type '%s'", event_type)
        )
        is_known_type = when(is_known_type, True).otherwise(unknown_type_error)
    return interactions.where(is_known_type).withColumn(
        "strength", event_strength(event_type, strengths)
    )


def rejected_events(
    interactions: DataFrame, strengths: Mapping[str, int] = EVENT_STRENGTHS
) -> DataFrame:
    """Return the rows with a null or unknown event type, which ``valid_events`` drops."""
    return interactions.where(
        col("event_type").isNull() | ~col("event_type").isin(list(strengths))
    )


def visits(events: DataFrame) -> DataFrame:
    """Pre-aggregate events to one row per user, item and location, as input for ratings, popularity and locations."""
    grouped = events.groupBy("user_id", "item_id", "user_country", "user_region")
    return grouped.agg(F.sum("strength").alias("strength"), F.max("seq").alias("seq"))


def count_user_activity(events: DataFrame) -> DataFrame:
    """Return ``(user_id, items, events)`` with each user's distinct item count and event count."""
    user_item_counts = events.groupBy("user_id", "item_id").count()
    return user_item_counts.groupBy("user_id").agg(
        count("*").alias("items"), F.sum("count").alias("events")
    )


def get_active_users(events: DataFrame, min_items: int = MIN_ITEMS) -> DataFrame:
    """Return the ``user_id`` of each user with at least ``min_items`` distinct items."""
    return (
        count_user_activity(events).where(col("items") >= min_items).select("user_id")
    )


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the rows whose ``user_id`` is in ``users``."""
    return df.join(users, "user_id", "left_semi")


def get_latest_user_locations(events: DataFrame) -> DataFrame:
    """Return each user's latest non-null ``user_country`` and, independently, ``user_region``. Supports streaming."""

    def latest_non_null(col_name: str) -> Column:
        return max_by(col_name, when(col(col_name).isNotNull(), col("seq"))).alias(
            col_name
        )

    if not events.isStreaming:
        # max_by on strings forces a sort-based aggregation, so pre-aggregate to one row per user and location.
        events = events.groupBy("user_id", "user_country", "user_region").agg(
            F.max("seq").alias("seq")
        )
    return events.groupBy("user_id").agg(
        latest_non_null("user_country"), latest_non_null("user_region")
    )


def compute_location_coverage(test: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row of test rating counts, broken down by the granularity of the user's location."""
    users = (
        test.groupBy("user_id")
        .count()
        .join(locations.withColumn("listed", lit(True)), "user_id", "left")
    )
    is_matched, has_region, has_country = (
        col(name).isNotNull() for name in ("listed", "user_region", "user_country")
    )
    conditions = {
        "test_rows": lit(True),
        "absent": ~is_matched,
        "with_region": has_region,
        "country_only": has_country & ~has_region,
        "unplaced": is_matched & ~has_country & ~has_region,
    }
    return users.agg(
        *(
            zeroifnull(F.sum(when(condition, col("count")))).alias(name)
            for name, condition in conditions.items()
        )
    )
