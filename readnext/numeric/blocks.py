"""Distributed NumPy blocks of training data and tree aggregation over them.

An iterative fit packs its rows into blocks once. In each iteration, every task computes a model-sized summary of its
blocks, and a tree reduction merges the summaries. The current model is captured in the task closure, which Spark
broadcasts.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import BinaryType, StructField, StructType

from readnext.numeric.arrow import with_buffered_output

# A partial aggregate: a tuple of scalars and arrays. Summaries are merged by element-wise addition.
Summary = tuple
# Converts the final sum to a more compact form. Must be idempotent.
Rounding = Callable[[Summary], Summary]

BLOCK_SCHEMA = StructType([StructField("block", BinaryType())])
# Limits on the summaries and bytes received by any node of the reduction tree, including the root.
MAX_FAN_IN = 32
MAX_FAN_IN_BYTES = 256 << 20
# The driver is the root of every reduction. It receives at most this many bytes, or else a single summary.
MAX_ROOT_BYTES = 8 << 20


def pack(block: Any, **labels: int) -> pa.RecordBatch:
    """Serialise ``block`` into a single row, with its labels as ``bigint`` columns that Spark can filter on."""
    columns = {name: pa.array([value], pa.int64()) for name, value in labels.items()}
    return pa.record_batch(
        {"block": pa.array([cloudpickle.dumps(block)], pa.binary()), **columns}
    )


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    """Deserialise the blocks from rows created by ``pack``."""
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["block"]
    )


def sum_summaries(summaries: Iterable[Summary]) -> Summary:
    """Sum the summaries element-wise, returning an empty summary if there are none."""
    total: Summary = ()
    for summary in summaries:
        total = tuple(a + b for a, b in zip(total, summary)) if total else summary
    return total


def sum_batches(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], Summary],
    summary_bytes: int = 0,
) -> Summary:
    """Sum ``summarise(batch)`` over a regular DataFrame's Arrow batches. Each summary is about ``summary_bytes``."""
    spark = df.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    summaries = _summarise_partitions(
        df.coalesce(num_tasks), lambda batches: sum_summaries(map(summarise, batches))
    )
    return sum_packed_summaries(summaries, num_tasks, summary_bytes)


@dataclass(frozen=True)
class Blocks:
    """A materialised DataFrame of serialised blocks in ``tasks`` partitions."""

    frame: DataFrame
    tasks: int

    def where(self, condition: Column) -> Blocks:
        """Filter the blocks by a condition on their labels."""
        return Blocks(self.frame.where(condition), self.tasks)

    def sum(
        self,
        summarise: Callable[[Any], Summary],
        summary_bytes: int = 0,
        round_fn: Rounding = tuple,
    ) -> Summary:
        """Sum ``summarise(block)`` over all blocks and apply ``round_fn``. Each summary is about ``summary_bytes``."""
        return self.sum_by_task(
            lambda blocks: sum_summaries(map(summarise, blocks)),
            summary_bytes,
            round_fn,
        )

    def sum_by_task(
        self,
        summarise: Callable[[Iterator], Summary],
        summary_bytes: int = 0,
        round_fn: Rounding = tuple,
    ) -> Summary:
        """Call ``summarise`` once per partition on its blocks and sum the results."""
        summaries = _summarise_partitions(
            self.frame, lambda batches: summarise(unpack_blocks(batches))
        )
        return sum_packed_summaries(summaries, self.tasks, summary_bytes, round_fn)

    def rows(
        self, to_columns: Callable[[Any], dict[str, Any]], schema: str
    ) -> DataFrame:
        """Expand all blocks into rows. ``to_columns(block)`` must return a block's columns in schema order."""

        def expand_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(to_columns(block)) for block in unpack_blocks(batches)
            )

        return self.frame.mapInArrow(with_buffered_output(expand_blocks), schema)


def sum_packed_summaries(
    summaries: DataFrame,
    num_tasks: int,
    summary_bytes: int = 0,
    round_fn: Rounding = tuple,
) -> Summary:
    """Sum serialised summaries from ``num_tasks`` partitions with a tree reduction and apply ``round_fn``.

    ``summary_bytes`` is the approximate size of one summary. If a single task computes the final sum, it rounds the
    result before sending it to the driver.
    """
    fan_in = max(1, min(MAX_FAN_IN, MAX_FAN_IN_BYTES // max(1, summary_bytes)))
    while num_tasks > min(fan_in, max(1, MAX_ROOT_BYTES // max(1, summary_bytes))):
        num_tasks = math.ceil(num_tasks / max(2, fan_in))
        shuffled = summaries.withColumn(
            "task", spark_partition_id() % num_tasks
        ).repartitionById(num_tasks, "task")
        finalise = round_fn if num_tasks == 1 else tuple
        summaries = _summarise_partitions(
            shuffled,
            lambda batches, finalise=finalise: finalise(
                sum_summaries(unpack_blocks(batches))
            ),
        )
    return round_fn(sum_summaries(unpack_blocks(summaries.toArrow().to_batches())))


def _summarise_partitions(
    rows: DataFrame, summarise: Callable[[Iterator[pa.RecordBatch]], Summary]
) -> DataFrame:
    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if summary := summarise(batches):
            yield pack(summary)

    return rows.mapInArrow(summarise_partition, BLOCK_SCHEMA)
