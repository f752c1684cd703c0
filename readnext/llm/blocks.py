"""Compute corpus-wide word or shingle statistics and join them back to the documents that contain them.

Joining every occurrence of a word with its count would shuffle many times the corpus size and skew on frequent words.
Instead, documents are hash-partitioned into blocks of bounded size. Each block emits each of its distinct keys once,
in compressed sorted runs partitioned by key range. Each range is aggregated independently, and the totals are returned
in the order in which the keys were sent. However frequent a key is, a range receives one entry for it from each of a
bounded number of senders.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from readnext.llm.text import sizes_to_offsets
from readnext.operators.ranking import union_with_label
from readnext.operators.skew import hash_bucket, choose_task_count
from readnext.scratch import settle as settle

BLOCK_BYTES = 4 << 20
_MIN_BLOCK_BYTES = 256 << 10
_MAX_BLOCKS_PER_TASK = 64
# A block writes to at most one key range per this many bytes of text, which keeps runs long enough to compress well.
_TEXT_BYTES_PER_RUN = 1_024
_RUNS_SCHEMA = "block int, shard int, size int, entries binary"


@dataclass(frozen=True)
class GroupedKeys:
    """A sort-based grouping of keys. A key is one column of a matrix of unsigned 64-bit integers."""

    distinct: np.ndarray
    order: np.ndarray
    firsts: np.ndarray

    @classmethod
    def group(cls, *lanes: np.ndarray) -> GroupedKeys:
        """Group keys whose components (lanes) are given as one or more arrays of equal length."""
        order = np.argsort(lanes[0]) if len(lanes) == 1 else np.lexsort(lanes[::-1])
        sorted_keys = np.stack([lane[order] for lane in lanes])
        is_first = np.ones(len(order), bool)
        is_first[1:] = (sorted_keys[:, 1:] != sorted_keys[:, :-1]).any(axis=0)
        group_starts = np.flatnonzero(is_first)
        return cls(sorted_keys.take(group_starts, axis=1), order, group_starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of occurrences of each distinct key."""
        return np.diff(self.firsts, append=len(self.order))

    def reduce(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-occurrence values into one value per distinct key."""
        return combine.reduceat(values[self.order], self.firsts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand per-key values to one value per occurrence, in the original order."""
        expanded = np.empty(len(self.order), values.dtype)
        expanded[self.order] = np.repeat(values, self.counts)
        return expanded


@dataclass(frozen=True)
class TextBlocks:
    """Rows with a ``text`` column, shuffled once into ``count`` blocks that all later steps reuse."""

    rows: DataFrame
    count: int
    tasks: int
    text_bytes: int
    most_runs: int

    @classmethod
    def deal(
        cls,
        df: DataFrame,
        by: list[str],
        block_bytes: int,
        text_bytes: int | None = None,
    ) -> TextBlocks:
        """Hash-partition rows into blocks on the ``by`` columns. ``text_bytes`` is computed if not provided."""
        spark = df.sparkSession
        if text_bytes is None:
            text_bytes = (
                df.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0]
                or 0
            )
        count = choose_task_count(
            spark, text_bytes, min(block_bytes, _MIN_BLOCK_BYTES), block_bytes
        )
        tasks = min(
            count,
            max(
                int(spark.conf.get("spark.sql.shuffle.partitions")),
                count // _MAX_BLOCKS_PER_TASK,
            ),
        )
        partitioned = df.withColumn("block", hash_bucket(count, *by)).repartitionById(
            tasks, "block"
        )
        return cls(
            partitioned,
            count,
            tasks,
            text_bytes,
            max(2, block_bytes // _TEXT_BYTES_PER_RUN),
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> TextBlocks:
        """Apply a DataFrame transformation, which must keep every row in its block."""
        return replace(self, rows=func(self.rows))

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *tallies: DataFrame
    ) -> DataFrame:
        """Apply ``func(block, *totals)`` to each block, passing the block's totals from each earlier ``tally``."""
        blocks = self.rows.groupBy("block")
        if not tallies:
            return blocks.applyInArrow(lambda block: func(block), schema)
        tally_ids = range(len(tallies))

        def process_block(block: pa.Table, replies: pa.Table) -> pa.Table:
            return func(
                block,
                *(
                    _unpack_totals(replies.filter(pc.field("tally") == i))
                    for i in tally_ids
                ),
            )

        replies = union_with_label(dict(enumerate(tallies)), "tally").repartitionById(
            self.tasks, "block"
        )
        return blocks.cogroup(replies.groupBy("block")).applyInArrow(
            process_block, schema
        )

    def tally(
        self,
        mapper: Callable[..., tuple[GroupedKeys, np.ndarray]],
        combine: np.ufunc,
        *tallies: DataFrame,
        key_lanes: int = 1,
        key_space: int = 1 << 64,
    ) -> DataFrame:
        """Aggregate across all blocks the integer that ``mapper(block, *totals)`` returns for each distinct key.

        The first key lane must be uniformly distributed below ``key_space``. Pass the result to a later step, which
        receives one total per distinct key that its block emitted, in the same order.
        """
        hops = math.ceil(math.log(self.count, self.most_runs))
        fan_out = math.ceil(self.count ** (1 / hops))
        shuffle = _ButterflyShuffle(
            key_lanes, combine, -(-key_space // fan_out**hops), fan_out, self.tasks
        )
        stride = fan_out ** (hops - 1)

        def emit_runs(block: pa.Table, *totals: np.ndarray) -> pa.Table:
            return shuffle.runs(
                block["block"][0].as_py(), stride, *mapper(block, *totals)
            )

        return shuffle.replies(self.apply(emit_runs, _RUNS_SCHEMA, *tallies), stride)


@dataclass(frozen=True)
class _ButterflyShuffle:
    """Routes keys to the shards that own their ranges, and totals back, through a ``fan_out``-way butterfly network.

    One hop reaches ``fan_out`` shards. With more shards, a sender first writes to one shard in every ``stride``, which
    merges its input and forwards it within that stride.
    """

    key_lanes: int
    combine: np.ufunc
    shard_width: int
    fan_out: int
    tasks: int

    def runs(
        self, sender: int, stride: int, keys: GroupedKeys, values: np.ndarray
    ) -> pa.Table:
        """Pack a sender's distinct keys and their values into one row per next-hop shard."""
        shards = (keys.distinct[0] // (self.shard_width * stride)).view(
            np.int64
        ) * stride + sender % stride
        starts = np.flatnonzero(np.diff(shards, prepend=-1))
        entries = np.vstack([keys.distinct, values.astype(np.int64).view(np.uint64)])
        # Delta-encode the sorted keys, since the deltas take fewer bytes.
        entries[0, 1:] = np.diff(entries[0])
        entries[0, starts] = keys.distinct[0, starts]
        return _pack_runs(
            np.full(len(starts), sender),
            shards[starts],
            entries,
            np.diff(starts, append=len(shards)),
        )

    def replies(self, runs: DataFrame, stride: int) -> DataFrame:
        """Return one row of per-key totals for each run that was sent with this stride."""

        def forward(received: pa.Table) -> pa.Table:
            return self.runs(
                received["shard"][0].as_py(),
                stride // self.fan_out,
                *self._merge(received),
            )

        def reply(received: pa.Table, downstream: pa.Table | None) -> pa.Table:
            keys, merged = self._merge(received)
            totals = keys.spread(
                merged if downstream is None else _unpack_totals(downstream)
            )
            blocks, shards, sizes = (
                received[name].to_numpy() for name in ("block", "shard", "size")
            )
            return _pack_runs(blocks, shards, totals.view(np.uint64)[None], sizes)

        shards = runs.repartitionById(self.tasks, "shard").groupBy("shard")
        if stride == 1:
            return shards.applyInArrow(
                lambda received: reply(received, None), _RUNS_SCHEMA
            )
        downstream = self.replies(
            shards.applyInArrow(lambda received: forward(received), _RUNS_SCHEMA),
            stride // self.fan_out,
        )
        return shards.cogroup(
            downstream.repartitionById(self.tasks, "block").groupBy("block")
        ).applyInArrow(reply, _RUNS_SCHEMA)

    def _merge(self, runs: pa.Table) -> tuple[GroupedKeys, np.ndarray]:
        entries = _unpack_runs(runs, self.key_lanes + 1)
        for start, stop in pairwise(sizes_to_offsets(runs["size"].to_numpy())):
            np.cumsum(entries[0, start:stop], out=entries[0, start:stop])
        keys = GroupedKeys.group(*entries[:-1])
        return keys, keys.reduce(self.combine, entries[-1].view(np.int64))


def _unpack_totals(replies: pa.Table) -> np.ndarray:
    return _unpack_runs(replies.sort_by("shard"), lanes=1)[0].view(np.int64)


def _pack_runs(
    blocks: np.ndarray, shards: np.ndarray, entries: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    """Compress each run of entries into one row. Values are split into byte planes, so unused bytes compress away."""
    codec = pa.Codec("zstd")
    planes = entries.view(np.uint8).reshape(*entries.shape, 8).transpose(0, 2, 1)
    compressed = [
        codec.compress(
            np.ascontiguousarray(planes[:, :, start:stop]).ravel(), asbytes=True
        )
        for start, stop in pairwise(sizes_to_offsets(sizes))
    ]
    metadata = {"block": blocks, "shard": shards, "size": sizes}
    columns = {name: pa.array(values, pa.int32()) for name, values in metadata.items()}
    return pa.table({**columns, "entries": pa.array(compressed, pa.binary())})


def _unpack_runs(runs: pa.Table, lanes: int) -> np.ndarray:
    codec = pa.Codec("zstd")
    offsets = sizes_to_offsets(runs["size"].to_numpy())
    entries = np.empty((lanes, offsets[-1], 8), np.uint8)
    for (start, stop), compressed in zip(pairwise(offsets), runs["entries"]):
        planes = np.frombuffer(
            codec.decompress(compressed.as_buffer(), lanes * 8 * (stop - start)),
            np.uint8,
        )
        for byte_index, plane in enumerate(planes.reshape(lanes, 8, -1).swapaxes(0, 1)):
            entries[:, start:stop, byte_index] = plane
    return entries.view(np.uint64)[:, :, 0]
