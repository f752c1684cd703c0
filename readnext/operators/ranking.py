"""Scalable ranking operators: latest row per key, top-k per group and row numbering.

Recommenders return *lists*: one row per user whose ``picks`` array holds structs with an ``item_id``, in rank order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from readnext.functions.lists import coalesce_to_empty
from readnext.scratch import materialize


def get_latest_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the largest ``order_by`` value for each key. Each task shuffles only one row per key."""
    value_cols = [name for name in df.columns if name not in key_cols]
    return (
        df.groupBy(*key_cols)
        .agg(max_by(struct(*value_cols), order_by).alias("latest"))
        .select(*key_cols, "latest.*")
    )


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    For ``k`` up to 1,000 Spark applies the limit before the shuffle, so a skewed group shuffles ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number sorted by ``order_by``, globally or ``within`` groups of any size with non-null keys.

    Rows are range-sorted and numbered within each partition, then a per-partition offset makes the numbers consecutive.
    """
    sorted_df = df.orderBy(*within, *order_by)
    indexed = materialize(
        sorted_df.withColumns(
            {"run": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed.groupBy("run")
        .agg(count("*").alias("rows"), F.max(output_col).alias("last"))
        .collect()
    )
    cumulative_counts = accumulate(partition.rows for partition in partition_stats)
    offsets = pa.table(
        {
            "run": pa.array(
                [partition.run for partition in partition_stats], pa.int32()
            ),
            "shift": pa.array(
                [
                    end - partition.last
                    for partition, end in zip(partition_stats, cumulative_counts)
                ],
                pa.int64(),
            ),
        }
    )
    numbered = indexed.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "run"
    ).select(*df.columns, (col(output_col) + col("shift")).alias(output_col))
    if not within:
        return numbered
    group_offsets = materialize(
        numbered.groupBy(*within).agg((F.min(output_col) - 1).alias("before"))
    )
    return numbered.join(group_offsets, list(within)).select(
        *df.columns, (col(output_col) - col("before")).alias(output_col)
    )


def collect_in_rank_order(*fields: str) -> Column:
    """Aggregate a group's ``top_k`` rows into an array of structs, in rank order."""
    return sort_array(collect_list(struct("rank", struct(*fields).alias("pick"))))[
        "pick"
    ]


def explode_ranked_lists(lists: DataFrame) -> DataFrame:
    """Explode lists into one row per pick, with the list's other columns, a 1-based ``rank`` and the pick's fields."""
    other_cols = [name for name in lists.columns if name != "picks"]
    # An inner explode would make Spark check the array's size first, evaluating the picks twice.
    exploded = lists.select(
        *other_cols, posexplode_outer("picks").alias("place", "pick")
    )
    return exploded.where(col("place").isNotNull()).select(
        *other_cols, (col("place") + 1).alias("rank"), "pick.*"
    )


def keep_only_item_ids(lists: DataFrame) -> DataFrame:
    """Return each user's list with only the ``item_id`` field in its picks."""
    picks = transform("picks.item_id", lambda item_id: struct(item_id.alias("item_id")))
    return lists.select("user_id", picks.alias("picks"))


def union_ranker_lists(lists_by_ranker: Mapping[str, DataFrame]) -> DataFrame:
    """Union the lists of several rankers into ``(ranker, user_id, item_ids)`` rows."""
    item_ids = col("picks.item_id").alias("item_ids")
    return union_with_label(
        {name: df.select("user_id", item_ids) for name, df in lists_by_ranker.items()},
        "ranker",
    )


def pivot_by_ranker(lists: DataFrame, rankers: Sequence[str]) -> DataFrame:
    """Pivot ``(ranker, user_id, item_ids)`` rows to one row per user, with a possibly empty array column per ranker."""
    ranker = col("ranker")
    columns = (
        coalesce_to_empty(first(when(ranker == name, col("item_ids")), True)).alias(
            name
        )
        for name in rankers
    )
    return lists.where(ranker.isin(list(rankers))).groupBy("user_id").agg(*columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that holds each one's key in ``dfs``."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
