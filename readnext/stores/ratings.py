"""Ratings updated incrementally from delivered events, without rescanning the historical log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, max_by, when

from readnext.operators.events import MIN_ITEMS, filter_by_users, valid_events
from readnext.operators.ratings import USER_ITEM_KEY, pair_strengths, with_rating
from readnext.scratch import materialize, settle
from readnext.sources.tables import KeyedTable, Table


class RatingStore:
    """Total strength per user-item pair. Includes cold-start users, so their history counts once they become active."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._pairs = KeyedTable(
            spark,
            path,
            "user_id bigint, item_id bigint, strength bigint",
            USER_ITEM_KEY,
        )

    def start_from(self, events: DataFrame) -> None:
        """Initialize the store with totals from historical events. No-op if it is already initialized."""
        if self._pairs.version() is None:
            self._pairs.upsert(pair_strengths(events), 0)

    def merge(self, events_table: Table) -> None:
        """Merge the events appended to ``events_table`` since the last merge.

        Store version ``n`` includes exactly the source versions below ``n``, so a single write commits both
        the updated totals and the source offset.
        """
        start_version = self._pairs.version() or 0
        source_version = events_table.version()
        if source_version is None or source_version < start_version:
            return
        new_events = valid_events(events_table.read(since=start_version)).select(
            *USER_ITEM_KEY, "strength"
        )
        existing_pairs = self._pairs.read(
            matching=new_events.select(*USER_ITEM_KEY).distinct()
        )
        self._pairs.upsert(
            pair_strengths(new_events.unionByName(existing_pairs)), source_version + 1
        )

    def version(self) -> int | None:
        """Return the version of the last merge, 0 if only initialized, or None if uninitialized."""
        return self._pairs.version()

    def changed_histories(self, since: int, min_items: int = MIN_ITEMS) -> DataFrame:
        """Return all ratings of currently active users who had a pair upserted at version ``since`` or later."""
        changed_users = (
            self._pairs.changes.read(since=since)
            .where(col("version") >= since)
            .select("user_id")
            .distinct()
        )
        pairs = settle(self._pairs.read(matching=settle(changed_users)))
        active_users = settle(
            pairs.groupBy("user_id").count().where(col("count") >= min_items)
        )
        return with_rating(filter_by_users(pairs, active_users)).select(
            *USER_ITEM_KEY, "rating"
        )

    def ratings(self, min_items: int = MIN_ITEMS) -> DataFrame:
        """Return active users' ratings, with each row's change type from the last merge in ``change``."""
        last_merge_version = max(1, self._pairs.version() or 0)
        in_last_merge = col("version") == last_merge_version
        changelog = self._pairs.changes
        pairs = materialize(
            changelog.read(before=last_merge_version)
            .union(changelog.read(since=last_merge_version).where(in_last_merge))
            .groupBy(*USER_ITEM_KEY)
            .agg(
                max_by("strength", "version").alias("strength"),
                bool_or(~in_last_merge).alias("existed"),
                bool_or(in_last_merge).alias("touched"),
            )
        )
        user_item_counts = pairs.groupBy("user_id").agg(
            count("*").alias("items"), count_if("existed").alias("old_items")
        )
        was_rated = col("existed") & (col("old_items") >= min_items)
        change_type = (
            when(~was_rated, "inserted")
            .when(col("touched"), "updated")
            .otherwise("unchanged")
        )
        active_pairs = pairs.join(
            materialize(user_item_counts.where(col("items") >= min_items)), "user_id"
        )
        return with_rating(active_pairs).select(
            *USER_ITEM_KEY, "strength", "rating", change_type.alias("change")
        )
