"""Hybrid recommenders that merge several rankers' lists into one.

The input has one row per user and ranker: ``(user_id, ranker, item_ids)``. A single shuffle pivots each user's lists
into one row, and all later steps are array operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    col,
    concat,
    expr,
    inline,
    least,
    lit,
    size,
    when,
)

from readnext.functions.lists import (
    TOTAL_WEIGHT,
    merge_tiers,
    common_items,
    take_weighted_share,
    deduplicate_items,
)
from readnext.operators.evaluation import pooled_recall_aggregates
from readnext.operators.ranking import pivot_by_ranker

CASCADE_WEIGHTS = (5, 2, 3, 0)
BLEND_WEIGHTS = (5, 5)


def blend(
    ranker_lists: DataFrame,
    rankers: Sequence[str],
    k: int,
    weights: Sequence[int] = BLEND_WEIGHTS,
) -> DataFrame:
    """Merge each ranker's top ``2k`` items: those common to all first, then each ranker's quota of its remaining items.

    Weights are in tenths. Each entry in ``picks`` has ``item_id`` and ``tier``, which is ``'both'`` or a ranker's name.
    """
    ranker_cols = [col(name) for name in rankers]
    user_lists = _pivot_and_clean_lists(ranker_lists, rankers, 2 * k).withColumn(
        "agreed", common_items(*ranker_cols)
    )
    tiers = {"both": col("agreed"), **_apply_quotas(rankers, weights)}
    return _remove_consensus_items(user_lists, rankers).select(
        "user_id", merge_tiers(tiers, k).alias("picks")
    )


def cascade(
    ranker_lists: DataFrame,
    rankers: Sequence[str],
    k: int,
    weights: Sequence[int] = CASCADE_WEIGHTS,
) -> DataFrame:
    """Merge the top ``k`` items of four rankers: collaborative, content, geographic and popular, in that order.

    Tier ``'all'`` holds the items common to all rankers, ignoring a missing content list. Tier ``'pair'`` holds the
    items common to the collaborative and geographic lists. Each ranker then contributes its quota, in tenths, of its
    remaining items, in a tier named after it. The result is truncated to ``k`` and never padded.
    """
    tiers = {
        "all": col("unanimous"),
        "pair": col("agreed"),
        **_apply_quotas(rankers, weights),
    }
    return _prepare_cascade_inputs(ranker_lists, rankers, k).select(
        "user_id", merge_tiers(tiers, k).alias("picks")
    )


def grid_search_cascade_weights(
    ranker_lists: DataFrame, ground_truth: DataFrame, rankers: Sequence[str], k: int
) -> DataFrame:
    """Compute the pooled, capped recall of ``cascade`` for every combination of four weights that sums to ten.

    ``ground_truth`` has ``(user_id, item_ids)``. Consensus items are computed once per user, and only users with at
    least one possible hit are evaluated against all 286 combinations.
    """
    weight_cols = [f"w{i}" for i in range(1, len(rankers) + 1)]
    weight_grid = [
        weights
        for weights in product(range(TOTAL_WEIGHT + 1), repeat=len(weight_cols))
        if sum(weights) == TOTAL_WEIGHT
    ]
    exploded_grid = inline(
        expr(f"array({', '.join(f'struct{weights}' for weights in weight_grid)})")
    ).alias(*weight_cols)

    user_reads = ground_truth.select(
        "user_id", deduplicate_items(col("item_ids")).alias("read")
    )
    possible_hits = array_intersect(concat("agreed", *rankers), "read")
    user_lists = user_reads.join(
        _prepare_cascade_inputs(ranker_lists, rankers, k), "user_id"
    ).select("agreed", *rankers, possible_hits.alias("read"))
    recommended = F.slice(
        array_distinct(
            concat("agreed", *_apply_quotas(rankers, map(col, weight_cols)).values())
        ),
        1,
        k,
    )
    hits = (
        user_lists.where(size("read") > 0)
        .hint("rebalance")
        .select("*", exploded_grid)
        .select(*weight_cols, size(array_intersect(recommended, "read")).alias("hits"))
    )
    denominators = user_reads.agg(
        F.sum(least(size("read"), lit(k))).alias("denominator")
    ).select("*", exploded_grid)
    return (
        hits.unionByName(denominators, allowMissingColumns=True)
        .groupBy(*weight_cols)
        .agg(*pooled_recall_aggregates())
    )


def _pivot_and_clean_lists(
    ranker_lists: DataFrame, rankers: Sequence[str], max_length: int
) -> DataFrame:
    return pivot_by_ranker(ranker_lists, rankers).withColumns(
        {name: deduplicate_items(col(name), max_length) for name in rankers}
    )


def _prepare_cascade_inputs(
    ranker_lists: DataFrame, rankers: Sequence[str], k: int
) -> DataFrame:
    collaborative, content, geographic, popular = (col(name) for name in rankers)
    user_lists = _pivot_and_clean_lists(ranker_lists, rankers, k).withColumn(
        "agreed", common_items(collaborative, geographic)
    )
    content_or_popular = when(size(content) > 0, content).otherwise(popular)
    return _remove_consensus_items(
        user_lists.withColumn(
            "unanimous", common_items(col("agreed"), popular, content_or_popular)
        ),
        rankers,
    )


def _remove_consensus_items(user_lists: DataFrame, rankers: Sequence[str]) -> DataFrame:
    return user_lists.withColumns(
        {name: array_except(name, "agreed") for name in rankers}
    )


def _apply_quotas(
    rankers: Sequence[str], weights: Sequence[int | Column]
) -> dict[str, Column]:
    return {
        name: take_weighted_share(col(name), weight)
        for name, weight in zip(rankers, weights, strict=True)
    }
