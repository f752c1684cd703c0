"""Streaming jobs that incrementally update tables from the interactions stream.

Running totals are kept in Spark's state store, with partial aggregation before the shuffle. Each micro-batch writes
only the rows that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from readnext.functions.events import utc_day
from readnext.operators.events import (
    get_active_users,
    filter_by_users,
    get_latest_user_locations,
    valid_events,
)
from readnext.operators.popularity import geo_popularity
from readnext.operators.ranking import top_k
from readnext.operators.ratings import USER_ITEM_KEY, pair_strengths, with_rating
from readnext.scratch import materialize
from readnext.sources.tables import KeyedTable
from readnext.streaming.job import ContributionsJob, StreamJob
from readnext.streaming.state import ACTIVATIONS, activations

LEADERBOARD_SIZE = 50


class _UpsertJob(StreamJob):
    """Base class for jobs that upsert changed rows into a single keyed table."""

    schema: str
    key: list[str]

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.table = KeyedTable(spark, f"{job_dir}/table", self.schema, self.key)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class ItemPopularityJob(_UpsertJob):
    """Maintains each item's event count, total strength and latest event timestamp."""

    schema = "item_id bigint, events bigint, score bigint, last_ts bigint"
    key = ["item_id"]

    def transform(self, interactions: DataFrame) -> DataFrame:
        agg_exprs = [
            count("*").alias("events"),
            F.sum("strength").alias("score"),
            F.max("ts").alias("last_ts"),
        ]
        return valid_events(interactions).groupBy("item_id").agg(*agg_exprs)


class UserLocationsJob(_UpsertJob):
    """Maintains each user's last known country and region, by log order rather than arrival order."""

    schema = "user_id bigint, user_country string, user_region string"
    key = ["user_id"]

    def transform(self, interactions: DataFrame) -> DataFrame:
        return get_latest_user_locations(valid_events(interactions))


class RatingsJob(_UpsertJob):
    """Maintains implicit ratings. All pairs are stored, so a user's earlier ratings appear once they become active."""

    schema = "user_id bigint, item_id bigint, strength bigint, rating double"
    key = USER_ITEM_KEY

    def transform(self, interactions: DataFrame) -> DataFrame:
        return with_rating(pair_strengths(valid_events(interactions)))

    def read(self) -> DataFrame:
        return filter_by_users(
            self.table.read(), materialize(get_active_users(self.table.changes.read()))
        )


class DailyRegionLeadersJob(ContributionsJob):
    """Maintains the most popular items per day, country and region.

    Scores never decrease, so an item in the overall top k was also in the top k of the batch that last updated it.
    Each batch writes only its own top k, sorted by day so that single-day reads benefit from data skipping.
    """

    schema = "event_day date, user_country string, user_region string, item_id bigint, score bigint"
    key = ["event_day", "user_country", "user_region"]

    def transform(self, interactions: DataFrame) -> DataFrame:
        return geo_popularity(
            valid_events(interactions), utc_day(col("ts")).alias("event_day")
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return self._leaders(df).drop("rank")

    def read(self) -> DataFrame:
        return self._leaders(self.table.read()).select(
            *self.key, "rank", "item_id", "score"
        )

    def _leaders(self, df: DataFrame) -> DataFrame:
        scores = df.groupBy(*self.key, "item_id").agg(F.max("score").alias("score"))
        return top_k(scores, self.key, [desc("score"), "item_id"], LEADERBOARD_SIZE)


class UserActivationJob(_UpsertJob):
    """Tracks when each active user was first seen and when they reached enough distinct items to leave cold start."""

    schema = ACTIVATIONS
    key = ["user_id"]
    output_mode = "append"

    def transform(self, interactions: DataFrame) -> DataFrame:
        return activations(valid_events(interactions))
