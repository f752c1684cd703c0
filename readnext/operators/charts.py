"""Fill the remaining slots of recommendation lists from popularity charts.

A chart is the ``(tier, place, item_id, score)`` rows of one tier and place, ordered by descending score. An item can
appear more than once in a chart. Most lists can be filled from each chart's top rows (its ``head``), which are small
enough to broadcast. The few users who have seen nearly all of those rows fall back to the full charts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    col,
    collect_set,
    concat,
    desc,
    explode,
    explode_outer,
    get,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from readnext.functions.lists import (
    deduplicate_by_item,
    let,
    coalesce_to_empty,
    integer_divide,
)
from readnext.operators.ranking import collect_in_rank_order, with_row_number, top_k
from readnext.operators.skew import broadcast_if_small
from readnext.scratch import keeps_only_result, settle

# Maps each tier, in priority order, to the column of ``lists`` with the user's place, or None for a global chart.
Tiers = Mapping[str, str | None]

GLOBAL_PLACE = ""
EMPTY_PICKS_SQL = (
    "cast(array() as array<struct<item_id: bigint, tier: string, score: bigint>>)"
)
HEAD_ROWS = 1_000

_CHART_KEY = ["tier", "place"]
_PICK_COLUMNS = ["item_id", "tier", "score"]
_ROW_BYTES = 80


def build_charts(scores: DataFrame, tiers: Tiers) -> DataFrame:
    """Explode rows with an ``item_id``, a ``score`` and the tiers' place columns into one chart row per tier."""
    return scores.select(_explode_chart_keys(tiers), "item_id", "score")


@keeps_only_result
def fill_from_charts(
    lists: DataFrame, seen: DataFrame, charts: DataFrame, tiers: Tiers, k: int
) -> DataFrame:
    """Fill each list's ``picks`` up to ``k`` items, tier by tier.

    Each tier excludes items that are already seen or picked, takes one row per remaining slot, and then deduplicates
    by item, keeping the first row. Deduplication can therefore leave slots for the next tier.
    """
    filled = settle(_fill_from_top_rows(lists, seen, charts, tiers, k))
    needs_fallback = filled.where("unsure")
    if needs_fallback.isEmpty():
        return filled.select(*lists.columns)
    reset_lists = needs_fallback.withColumn(
        "picks", F.slice("picks", 1, col("given"))
    ).select(*lists.columns)
    completed = filled.where(~col("unsure")).select(*lists.columns)
    return completed.unionByName(
        _fill_from_full_charts(settle(reset_lists), seen, charts, tiers, k)
    )


def _fill_from_top_rows(
    lists: DataFrame, seen: DataFrame, charts: DataFrame, tiers: Tiers, k: int
) -> DataFrame:
    """Fill lists from the top ``HEAD_ROWS`` rows of each chart.

    Adds ``given``, the initial number of picks, and ``unsure``, which is true where the top rows were not enough.
    """
    ranked = top_k(charts, _CHART_KEY, [desc("score"), "item_id"], HEAD_ROWS)
    heads = settle(
        ranked.groupBy(*_CHART_KEY).agg(
            collect_in_rank_order(*_PICK_COLUMNS).alias("head")
        )
    )
    tier_bytes = dict(
        heads.groupBy("tier").agg(F.sum(size("head")) * _ROW_BYTES).collect()
    )

    head_rows = heads.select(
        *_CHART_KEY, posexplode("head.item_id").alias("row", "item_id")
    )
    place_columns = [column for column in tiers.values() if column]
    seen_with_places = (
        seen.join(lists.select("user_id", *place_columns), "user_id")
        if place_columns
        else seen
    )
    seen_rows = (
        seen_with_places.select("user_id", "item_id", _explode_chart_keys(tiers))
        .join(
            broadcast_if_small(head_rows, sum(tier_bytes.values())),
            [*_CHART_KEY, "item_id"],
        )
        .groupBy("user_id")
        .agg(
            *(
                collect_set(when(col("tier") == tier, col("row"))).alias(f"seen_{tier}")
                for tier in tiers
            )
        )
    )

    # Repartition explicitly: lists start nearly empty and grow here, so input size must not determine parallelism.
    repartitioned = lists.repartition(
        int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions")), "user_id"
    )
    filled = repartitioned.join(seen_rows, "user_id", "left").withColumns(
        {"given": size("picks"), "unsure": lit(False)}
    )
    num_duplicates = (size("head") - size(array_distinct("head.item_id"))).alias(
        "repeated_rows"
    )
    has_slots = _remaining_slots(k) > 0
    candidates = _candidates_from_top_rows(col("seen_rows"), k)
    append_candidates = _append_candidates(k)
    needs_fallback = col("unsure") | (
        array_size("head").eqNullSafe(HEAD_ROWS) & (size("offer") < _remaining_slots(k))
    )
    for tier, column in tiers.items():
        chart = heads.where(col("tier") == tier).select("place", "head", num_duplicates)
        # Producing the join key with a generator keeps this a hash join even when all users share one chart.
        place = explode_outer(when(has_slots, array(_place(column))))
        with_candidates = (
            filled.withColumns(
                {"place": place, "seen_rows": coalesce_to_empty(col(f"seen_{tier}"))}
            )
            .join(broadcast_if_small(chart, tier_bytes.get(tier, 0)), "place", "left")
            .withColumn("offer", candidates)
        )
        filled = append_candidates(
            with_candidates.withColumn("unsure", needs_fallback)
        ).select(*filled.columns)
    return filled.select(*lists.columns, "given", "unsure")


def _candidates_from_top_rows(seen_rows: Column, k: int) -> Column:
    """Return the first rows of ``head`` that are neither seen nor picked.

    The scan is limited to the number of remaining slots plus the number of rows that could be excluded.
    """
    has_picks = size("picks") > 0
    max_picked_rows = when(has_picks, size("picks") + col("repeated_rows")).otherwise(0)
    scan_limit = least(
        size("head"), _remaining_slots(k) + size(seen_rows) + max_picked_rows
    )
    unseen = transform(
        array_except(sequence(lit(0), scan_limit - 1), seen_rows),
        lambda row: get("head", row),
    )
    unpicked = let(
        col("picks.item_id"),
        lambda picked: F.filter(
            unseen, lambda row: ~array_contains(picked, row["item_id"])
        ),
    )
    return when(col("head").isNotNull(), when(has_picks, unpicked).otherwise(unseen))


def _fill_from_full_charts(
    lists: DataFrame, seen: DataFrame, charts: DataFrame, tiers: Tiers, k: int
) -> DataFrame:
    """Fill lists from the full charts. A list with ``n`` excluded rows reads the pages covering the first ``n + k``."""
    key = [
        name for name in lists.columns if name != "picks" and name not in tiers.values()
    ]
    required_charts = charts.join(
        lists.select(_explode_chart_keys(tiers)), _CHART_KEY, "left_semi"
    )
    ranked = with_row_number(
        required_charts, [desc("score"), "item_id"], "row", within=_CHART_KEY
    )
    paged = settle(ranked.withColumn("page", integer_divide(col("row"), HEAD_ROWS)))
    last_page = integer_divide(zeroifnull("count") + k, HEAD_ROWS)
    append_candidates = _append_candidates(k)

    for tier, column in tiers.items():
        chart = paged.where(col("tier") == tier)
        incomplete = lists.where(_remaining_slots(k) > 0).select(
            *key, _place(column).alias("place"), "picks"
        )
        picked = incomplete.select(
            *key, "place", explode("picks.item_id").alias("item_id")
        )
        excluded = picked.unionByName(
            seen.join(incomplete, "user_id").select(*picked.columns)
        )
        excluded_counts = (
            excluded.join(chart, ["place", "item_id"]).groupBy(*key).count()
        )
        eligible = (
            incomplete.join(excluded_counts, key, "left")
            .select(*key, "place", explode(sequence(lit(0), last_page)).alias("page"))
            .repartition(*key, "page")
            .join(chart, ["place", "page"])
            .join(excluded, [*key, "item_id"], "left_anti")
        )
        candidates = (
            top_k(eligible, key, ["row"], k)
            .groupBy(*key)
            .agg(collect_in_rank_order(*_PICK_COLUMNS).alias("offer"))
        )
        lists = settle(
            append_candidates(lists.join(candidates, key, "left")).select(
                *lists.columns
            )
        )
    return lists


def _append_candidates(k: int) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that appends the candidates in ``offer`` to ``picks``, up to ``k`` items in total."""
    truncated = F.slice(coalesce_to_empty(col("offer")), 1, _remaining_slots(k))
    picks = concat("picks", deduplicate_by_item(col("offer"), k))
    return lambda lists: lists.withColumn("offer", truncated).withColumn("picks", picks)


def _remaining_slots(k: int) -> Column:
    return k - size("picks")


def _place(column: str | None) -> Column:
    return col(column) if column else lit(GLOBAL_PLACE)


def _explode_chart_keys(tiers: Tiers) -> Column:
    """Generate ``(tier, place)`` for each chart that a row belongs to."""
    keys = (
        struct(lit(tier).alias("tier"), _place(column).alias("place"))
        for tier, column in tiers.items()
    )
    return inline(array(*keys))
