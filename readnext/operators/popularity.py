"""Global and geographic item popularity, and popularity-based recommenders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, transform

from readnext.operators.charts import EMPTY_PICKS_SQL, build_charts, fill_from_charts
from readnext.operators.supplied import exclude_seen_items

_PLACE_TIERS = {"region": "user_region", "country": "user_country"}
_GLOBAL_TIER = {"global": None}


def item_popularity(events: DataFrame) -> DataFrame:
    """Sum event strength per item, returning ``(item_id, score)``."""
    return events.groupBy("item_id").agg(F.sum("strength").alias("score"))


def geo_popularity(events: DataFrame, *extra_group_cols: Column | str) -> DataFrame:
    """Return ``(user_country, user_region, item_id, score)`` for events with a country and region. Supports streaming."""
    geo_cols = ["user_country", "user_region"]
    geo_events = events.where(
        col("user_country").isNotNull() & col("user_region").isNotNull()
    )
    return geo_events.groupBy(*extra_group_cols, *geo_cols, "item_id").agg(
        F.sum("strength").alias("score")
    )


def aggregate_events_for_pairs(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sum event strength by location and item for the given user-item pairs, as input for popularity scoring."""
    matched_events = events.join(pairs, pairs.columns, "left_semi")
    return matched_events.groupBy("user_country", "user_region", "item_id").agg(
        F.sum("strength").alias("strength")
    )


def build_popular_lists(
    users: DataFrame, seen: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` most popular unseen items for each user. Picks have ``item_id``, ``tier`` and ``score``."""
    lists = users.select("user_id", expr(EMPTY_PICKS_SQL).alias("picks"))
    return fill_from_charts(
        lists, seen, build_charts(popularity, _GLOBAL_TIER), _GLOBAL_TIER, k
    )


def build_geo_lists(
    locations: DataFrame,
    seen: DataFrame,
    geo_popularity: DataFrame,
    popularity: DataFrame,
    k: int,
) -> DataFrame:
    """Return ``k`` unseen items per user in ``locations``, falling back from regional to country to global popularity.

    A region's chart contains the rows of ``geo_popularity`` with that region code, regardless of country. A country's
    chart has one row per region and item; scores are not summed across regions. An unknown location skips its tier.
    """
    charts = build_charts(geo_popularity, _PLACE_TIERS).unionByName(
        build_charts(popularity, _GLOBAL_TIER)
    )
    lists = locations.withColumn("picks", expr(EMPTY_PICKS_SQL))
    return fill_from_charts(lists, seen, charts, _PLACE_TIERS | _GLOBAL_TIER, k).select(
        "user_id", "picks"
    )


def backfill_with_popular(
    supplied_lists: DataFrame, seen: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Remove seen items from supplied lists and backfill to ``k`` with popular ones. Supplied picks have a null score."""

    def to_pick(item_id: Column) -> Column:
        null_score = lit(None).cast("bigint")
        return struct(
            item_id.alias("item_id"),
            lit("supplied").alias("tier"),
            null_score.alias("score"),
        )

    lists = exclude_seen_items(supplied_lists, seen, k).select(
        "ranker", "user_id", transform("item_ids", to_pick).alias("picks")
    )
    return fill_from_charts(
        lists, seen, build_charts(popularity, _GLOBAL_TIER), _GLOBAL_TIER, k
    )
