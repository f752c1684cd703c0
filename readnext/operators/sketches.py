"""Single-pass approximate aggregations with fixed memory per task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from readnext.functions.events import fill_unknown_category
from readnext.operators.ranking import explode_ranked_lists

# 2**14 registers give a standard error below 1%.
HLL_PRECISION = 14
MISRA_GRIES_COUNTERS = 20_000
PERCENTILES = (10, 25, 50, 75, 90)


def estimate_audience_counts(events: DataFrame) -> DataFrame:
    """Count ``events`` exactly and estimate distinct ``users``, ``items`` and ``pairs``, per country and overall.

    The overall row is computed from the union of the per-country HyperLogLog sketches.
    """
    sketch_inputs = {
        "users": col("user_id"),
        "items": col("item_id"),
        "pairs": xxhash64("user_id", "item_id"),
    }
    by_country = events.groupBy(
        fill_unknown_category(col("user_country")).alias("user_country")
    ).agg(
        count("*").alias("events"),
        *(
            hll_sketch_agg(value, HLL_PRECISION).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    overall = by_country.agg(
        lit("").alias("user_country"),
        zeroifnull(F.sum("events")).alias("events"),
        *(hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    sketches = by_country.withColumn("scope", lit("country")).unionByName(
        overall.withColumn("scope", lit("all"))
    )
    estimates = (hll_sketch_estimate(name).alias(name) for name in sketch_inputs)
    return sketches.select("scope", "user_country", "events", *estimates)


def estimate_heavy_hitters(
    events: DataFrame, k: int, counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Return ``(rank, item_id, score)`` for the ``k`` items with the largest estimated total strength.

    Each task keeps a Misra-Gries summary of ``counters`` items. Scores are never overestimated, and are underestimated
    by at most the total strength of all events divided by ``counters``.
    """
    if counters < k:
        raise ValueError("need at least as many counters as items to report")

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        items = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        for batch in batches:
            items, inverse_indices = np.unique(
                np.r_[items, batch["item_id"].to_numpy()], return_inverse=True
            )
            scores = np.bincount(
                inverse_indices, np.r_[scores, batch["strength"].to_numpy()]
            ).astype(np.int64)
            if len(items) > counters:
                order = np.argsort(-scores, kind="stable")
                items = items[order[:counters]]
                scores = scores[order[:counters]] - scores[order[counters]]
        yield pa.record_batch({"item_id": items, "score": scores})

    def to_pick(entry: Column) -> Column:
        return struct(
            entry["item_id"].alias("item_id"), (-entry["negated"]).alias("score")
        )

    summaries = events.select("item_id", "strength").mapInArrow(
        summarise_partition, "item_id bigint, score bigint"
    )
    top_items = (
        summaries.groupBy("item_id")
        .agg((-F.sum("score")).alias("negated"))
        .orderBy("negated", "item_id")
        .limit(k)
    )
    picks = transform(sort_array(collect_list(struct("negated", "item_id"))), to_pick)
    return explode_ranked_lists(top_items.agg(picks.alias("picks")))


def estimate_recall_quantiles(
    user_recall: DataFrame, label_col: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return ``(label_col, percent, users, recall)``: percentiles of user recall, each within 0.01% of the true rank."""
    quantiles = user_recall.groupBy(label_col).agg(
        count("*").alias("users"),
        percentile_approx(
            "recall", [percent / 100 for percent in percentiles], 10_000
        ).alias("recalls"),
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "recalls")).alias(
        "percent", "recall"
    )
    return quantiles.select(label_col, "users", by_percentile).select(
        label_col, "percent", "users", "recall"
    )
