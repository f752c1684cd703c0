"""Utilities for balancing tasks under data skew, where one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from readnext.scratch import materialize

# Keys with more rows than this are treated as skewed and split across tasks.
HEAVY_KEY_ROWS = 50_000
NUM_BANDS = 256
MAX_BROADCAST_BYTES = 64 << 20


def choose_task_count(
    spark: SparkSession, amount: float, least: float, most: float
) -> int:
    """Return the number of tasks for ``amount`` of work, with no more than ``most`` per task.

    Tasks are added to fill idle cores as long as each gets about ``least``. There are always at least two, so that
    small inputs follow the same code path as large ones.
    """
    cores = spark.sparkContext.defaultParallelism
    min_tasks = max(2, math.ceil(amount / most))
    full_wave_tasks = math.ceil(min_tasks / cores) * cores
    return max(min_tasks, min(full_wave_tasks, math.ceil(amount / least)))


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``size_bytes`` allows, or else a sort-merge join, where Spark splits skewed keys."""
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df.hint("merge")


def hash_bucket(buckets: int | Column, *columns: Column | str) -> Column:
    """Hash the columns to a deterministic bucket in ``[0, buckets)``, so retried tasks partition rows identically."""
    return pmod(xxhash64(*columns), lit(buckets)).cast("int")


def aggregate_for_skew_join(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per ``key``, for joining back to rows that may be skewed on that key.

    Spark's skew join optimisation applies only if both sides come directly from a shuffle, but a plain aggregate would
    reuse its existing partitioning. Wrapping the grouping key in a struct forces a separate shuffle for the join.
    """
    aggregated = rows.groupBy(struct(key).alias(key)).agg(*aggregates)
    return aggregated.withColumn(key, col(key)[key])


class SkewedKeys(NamedTuple):
    """The ``values`` of column ``key`` that have too many rows for one task. ``size`` is the number of such values."""

    key: str
    values: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> SkewedKeys:
        """Detect skewed keys by counting rows per key. Materialise ``rows`` first, as the caller will read it again."""
        skewed_values = (
            rows.groupBy(key).count().where(col("count") > HEAVY_KEY_ROWS).select(key)
        )
        num_skewed = skewed_values.count()
        return cls(
            key, materialize(skewed_values) if num_skewed else skewed_values, num_skewed
        )

    def flag(self, rows: DataFrame) -> DataFrame:
        """Add an ``is_heavy`` flag marking skewed keys to any DataFrame that has the key column."""
        if not self.size:
            return rows.withColumn("is_heavy", lit(False))
        skew_flags = broadcast_if_small(
            self.values.withColumn("is_heavy", lit(True)), 32 * self.size
        )
        return rows.join(skew_flags, self.key, "left").fillna({"is_heavy": False})

    def quantile_band(self, rows: DataFrame, column: str) -> Column:
        """Return a band index that increases with numeric ``column`` and splits the skewed keys' rows into quantiles."""
        probabilities = [band / NUM_BANDS for band in range(1, NUM_BANDS)]
        boundaries = (
            self.flag(rows)
            .where("is_heavy")
            .approxQuantile(column, probabilities, 0.1 / NUM_BANDS)
            if self.size
            else []
        )
        return F.size(
            F.filter(
                lit(boundaries).cast("array<double>"),
                lambda boundary: boundary < col(column),
            )
        )


def with_running_totals(
    rows: DataFrame,
    skewed_keys: SkewedKeys,
    order: Sequence[Column | str],
    amount: Column,
    band: Column,
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``amount`` per key in ``order``, and ``total``, the sum per key.

    A plain window would sort all rows of a key in one task. Rows with ``skewed_keys`` are instead split into
    bands, which are summed separately and then offset. ``band`` must have at most ``NUM_BANDS`` distinct values and be
    non-decreasing in ``order``.
    """

    def with_window_sums(
        df: DataFrame,
        partition_cols: Sequence[str],
        order_by: Sequence[Column | str],
        value: Column,
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        frame_ends = {"running": Window.currentRow, "total": Window.unboundedFollowing}
        # Repartition first to keep computed sort keys out of the shuffle.
        return df.repartition(*partition_cols).withColumns(
            {
                name: F.sum(value).over(
                    window.rowsBetween(Window.unboundedPreceding, end)
                )
                for name, end in frame_ends.items()
            }
        )

    key = skewed_keys.key
    if not skewed_keys.size:
        return with_window_sums(rows, [key], order, amount)

    is_heavy = col("is_heavy")
    banded = skewed_keys.flag(rows).withColumn("band", when(is_heavy, band))
    band_sums = (
        banded.where(is_heavy).groupBy(key, "band").agg(F.sum(amount).alias("band_sum"))
    )
    offsets = with_window_sums(band_sums, [key], ["band"], col("band_sum")).select(
        key,
        "band",
        (col("running") - col("band_sum")).alias("before_band"),
        col("total").alias("all_bands"),
    )
    return (
        with_window_sums(banded, [key, "band"], order, amount)
        .join(
            broadcast_if_small(offsets, 64 * NUM_BANDS * skewed_keys.size),
            [key, "band"],
            "left",
        )
        .select(
            *rows.columns,
            (col("running") + coalesce("before_band", lit(0))).alias("running"),
            coalesce("all_bands", "total").alias("total"),
        )
    )
