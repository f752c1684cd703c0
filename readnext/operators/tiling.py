"""Partitioning of two vector sets into a grid of tiles for blocked matrix multiplication.

Queries and candidates are hashed into blocks of bounded size, and a task processes one *tile*: a block of each.
Nothing is broadcast, and no key can skew a tile, since blocks are assigned by id rather than by content.

``TileGrid`` shuffles a copy of each block for every tile, so with many blocks on both sides its shuffle size is
quadratic in the input. ``StripLayout`` materialises each block once, and tasks read the blocks they need from storage.

A vector set is a DataFrame whose first column is a ``bigint`` id and that has a dense or sparse ``vector`` column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    explode_outer,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from readnext.functions.vectors import sparse_vector
from readnext.numeric.arrow import with_buffered_output, group_batches_by_key
from readnext.numeric.blocks import BLOCK_SCHEMA, pack, unpack_blocks
from readnext.numeric.sparse import steps
from readnext.operators.ranking import union_with_label, union_all
from readnext.operators.skew import hash_bucket, choose_task_count
from readnext.scratch import settle, temporary, count_shuffle_passes
from readnext.session import run_concurrently

# Maximum number of vectors, and of stored values, on one side of a tile.
BLOCK_VECTORS = 40_000
BLOCK_ELEMENTS = 5_000_000
# Minimum number of scores that justifies a separate task.
MIN_TASK_SCORES = 100_000
MAX_TASKS = 100_000
# Number of candidate blocks streamed through one task, one at a time.
STRIP_BLOCKS = 16


class VectorStats(NamedTuple):
    """Size statistics of a vector set: vector count, stored value count and dimensionality."""

    vectors: int = 0
    numbers: int = 0
    width: int = 0

    @property
    def blocks(self) -> int:
        return max(
            1,
            math.ceil(self.vectors / BLOCK_VECTORS),
            math.ceil(self.numbers / BLOCK_ELEMENTS),
        )

    @property
    def bytes(self) -> int:
        return 64 * self.vectors + 12 * self.numbers

    def part(self, num_vectors: int) -> VectorStats:
        """Estimate the statistics for ``num_vectors`` vectors drawn from this set."""
        return VectorStats(
            num_vectors, self.numbers * num_vectors // max(1, self.vectors), self.width
        )


def compute_vector_stats(*vector_sets: DataFrame) -> list[VectorStats]:
    """Compute the statistics of each vector set in a single job."""

    def select_sizes(vectors: DataFrame) -> DataFrame:
        num_values = size(stored_values(vectors))
        width = (
            zeroifnull(try_element_at("vector.slots", lit(-1)) + 1)
            if _is_sparse(vectors)
            else num_values
        )
        return vectors.select(num_values.alias("numbers"), width.alias("width"))

    by_side = union_with_label(
        {side: select_sizes(vectors) for side, vectors in enumerate(vector_sets)},
        "side",
    ).groupBy("side")
    stats = {
        side: VectorStats(*rest)
        for side, *rest in by_side.agg(
            F.count("*"), F.sum("numbers"), F.max("width")
        ).collect()
    }
    return [stats.get(side, VectorStats()) for side in range(len(vector_sets))]


def stored_values(vectors: DataFrame) -> Column:
    """Return the array of values stored in a dense or sparse ``vector`` column."""
    return col("vector.weights" if _is_sparse(vectors) else "vector")


def filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    """Keep the vectors with at least one non-zero value."""
    return vectors.where(exists(stored_values(vectors), lambda value: value != 0))


class TileGrid(NamedTuple):
    """A grid of tiles with ``rows`` query blocks and ``columns`` candidate blocks.

    Its methods convert records to the layout that ``Tile`` describes, replicating them to each tile that needs them.
    """

    rows: int
    columns: int

    @classmethod
    def covering(
        cls, spark: SparkSession, queries: VectorStats, candidates: VectorStats
    ) -> TileGrid:
        """Return the smallest grid whose tiles fit in a task and keep the cluster busy."""
        return cls(
            _choose_query_block_count(spark, queries, candidates, candidates.blocks),
            candidates.blocks,
        )

    def place_queries(
        self, queries: DataFrame, key: str, in_every_row: Column | None = None
    ) -> DataFrame:
        """Replicate each query to all tiles in its grid row, or to the whole grid where ``in_every_row`` is true."""
        rows = array(hash_bucket(self.rows, key))
        if in_every_row is not None:
            rows = when(in_every_row, _range(self.rows)).otherwise(rows)
        return self._place(
            queries, rows, _range(self.columns), col(key).alias("query"), "vector"
        )

    def place_candidates(self, candidates: DataFrame, key: str) -> DataFrame:
        """Replicate each candidate to all tiles in its grid column."""
        grid_column = array(hash_bucket(self.columns, key))
        return self._place(
            candidates,
            _range(self.rows),
            grid_column,
            col(key).alias("match"),
            "vector",
        )

    def place_pairs(
        self, pairs: DataFrame, query_key: str, match_key: str
    ) -> DataFrame:
        """Assign each pair to the one tile that holds both its query and its candidate."""
        row = hash_bucket(self.rows, query_key)
        column = hash_bucket(self.columns, match_key)
        return pairs.select(
            self._tile(row, column),
            col(query_key).alias("query"),
            col(match_key).alias("match"),
        )

    def place_along_rows(
        self,
        pairs: DataFrame,
        query_key: str,
        match_key: str,
        value_column: str,
        in_every_row: Column,
    ) -> DataFrame:
        """Replicate each pair and its ``value_column`` to all tiles in its query's grid row.

        Where ``in_every_row`` is true, the query key is salted with the match key to spread its pairs over all rows.
        """
        salted_row = when(in_every_row, hash_bucket(self.rows, query_key, match_key))
        row = array(salted_row.otherwise(hash_bucket(self.rows, query_key)))
        ids = col(query_key).alias("query"), col(match_key).alias("match")
        return self._place(pairs, row, _range(self.columns), *ids, value_column)

    def _place(
        self, df: DataFrame, rows: Column, columns: Column, *kept: Column | str
    ) -> DataFrame:
        replicated = df.withColumn("row", explode_outer(rows)).withColumn(
            "column", explode_outer(columns)
        )
        return replicated.select(self._tile(col("row"), col("column")), *kept)

    def _tile(self, row: Column, column: Column) -> Column:
        return (row.cast("bigint") * self.columns + column).alias("tile")


class StripLayout(NamedTuple):
    """A layout of ``rows`` query blocks and ``columns`` candidate blocks, the latter grouped into strips.

    A task holds one query block in memory and streams the blocks of one strip, so it can track each query's top
    matches and emit one list for the whole strip. The ``place`` methods assign rows a ``block`` without replication.

    Large query sets are searched in ``turns`` passes of several blocks each, which are stored only during their pass.
    """

    rows: int
    columns: int
    turns: int = 1

    @classmethod
    def covering(
        cls,
        spark: SparkSession,
        queries: VectorStats,
        candidates: VectorStats,
        columns: int = 0,
    ) -> StripLayout:
        """Return the layout with the fewest blocks that fit in a task and keep the cluster busy.

        A non-zero ``columns`` overrides the number of candidate blocks.
        """
        layout = cls(
            0, columns or candidates.blocks, count_shuffle_passes(queries.bytes)
        )
        return layout._replace(
            rows=_choose_query_block_count(spark, queries, candidates, layout.per_row)
        )

    @property
    def per_row(self) -> int:
        return math.ceil(self.columns / STRIP_BLOCKS)

    def place_queries(
        self, rows: DataFrame, key: str, *kept: Column | str
    ) -> DataFrame:
        """Assign each row to a query block by hashing ``key``."""
        return rows.select(
            hash_bucket(self.rows, key).alias("block"), col(key).alias("query"), *kept
        )

    def place_candidates(
        self, rows: DataFrame, key: str, *kept: Column | str
    ) -> DataFrame:
        """Assign each row to a candidate block by hashing ``key``."""
        return rows.select(
            hash_bucket(self.columns, key).alias("block"),
            col(key).alias("match"),
            *kept,
        )

    def map(
        self,
        query_dfs: Sequence[DataFrame],
        candidate_dfs: Sequence[DataFrame],
        process_tiles: Callable[[Iterator[pa.Table]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``process_tiles`` to the tiles of each (query block, strip) pair. Query rows come first in each tile."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first := next(batches, None)) is not None:
                query_block = next(
                    unpack_blocks([first.select(["own"]).rename_columns(["block"])])
                )
                candidate_blocks = unpack_blocks(chain([first], batches))
                yield from process_tiles(
                    pa.concat_tables([query_block, block], promote_options="permissive")
                    for block in candidate_blocks
                )

        def search(queries: DataFrame, candidates: DataFrame) -> DataFrame:
            # This join pairs partitions without a shuffle. The low 33 bits of the id are the row index within a task.
            tiles = candidates.coalesce(self.per_row).crossJoin(
                queries.toDF("own").hint("shuffle_replicate_nl")
            )
            query_block_if_first = when(
                monotonically_increasing_id() % (1 << 33) == 0, col("own")
            )
            return tiles.select("block", query_block_if_first.alias("own")).mapInArrow(
                process_partition, schema
            )

        def run_search_pass(block_range: slice, candidates: DataFrame) -> DataFrame:
            pass_dfs = [
                df.where(col("block").between(block_range.start, block_range.stop - 1))
                for df in query_dfs
            ]
            with temporary(
                _pack_blocks(pass_dfs, block_range.stop - block_range.start)
            ) as queries:
                return settle(search(queries, candidates))

        spark = query_dfs[0].sparkSession
        packed_candidates = _pack_blocks(candidate_dfs, self.columns)
        if self.turns == 1:
            packed_queries = _pack_blocks(query_dfs, self.rows)
            return search(
                *run_concurrently(
                    spark,
                    lambda: settle(packed_queries),
                    lambda: settle(packed_candidates),
                )
            )
        # Round each pass up to whole task waves, so that no core sits idle until the next pass.
        blocks_per_wave = math.ceil(
            spark.sparkContext.defaultParallelism / self.per_row
        )
        block_ranges = steps(
            self.rows,
            blocks_per_wave * math.ceil(self.rows / self.turns / blocks_per_wave),
        )
        with temporary(packed_candidates) as candidates:
            return union_all(
                run_search_pass(block_range, candidates) for block_range in block_ranges
            )


def map_tiles(
    tiled_dfs: Sequence[DataFrame],
    num_tasks: int,
    process_tile: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``process_tile`` to the rows of each tile."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in group_batches_by_key(batches, "tile"):
            yield from process_tile(table)

    # Tiles are small but compute-heavy, so assign them round-robin instead of hashing or coalescing them.
    num_tasks = min(num_tasks, MAX_TASKS)
    partitioned = without_null_vectors(union_all(tiled_dfs)).repartitionById(
        num_tasks, (col("tile") % num_tasks).cast("int")
    )
    return partitioned.sortWithinPartitions("tile").mapInArrow(
        with_buffered_output(process_partition), schema
    )


def without_null_vectors(rows: DataFrame) -> DataFrame:
    """Replace null vectors with empty ones. Spark takes quadratic time to send consecutive null arrays to Python."""
    empty = sparse_vector(array(), array()) if _is_sparse(rows) else array()
    return rows.withColumn("vector", coalesce("vector", empty))


def _choose_query_block_count(
    spark: SparkSession,
    queries: VectorStats,
    candidates: VectorStats,
    tasks_per_row: int,
) -> int:
    """Return the smallest number of query blocks that fit in a task and keep the cluster busy."""
    parallelism = choose_task_count(
        spark, queries.vectors * candidates.vectors, MIN_TASK_SCORES, math.inf
    )
    num_waves = math.ceil(queries.blocks * tasks_per_row / parallelism)
    return max(queries.blocks, num_waves * parallelism // tasks_per_row)


def _pack_blocks(block_dfs: Sequence[DataFrame], num_blocks: int) -> DataFrame:
    """Pack the rows of each ``block`` into a single table, with one partition per block."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack(table.combine_chunks())
            for table in group_batches_by_key(batches, "block")
        )

    partitioned = without_null_vectors(union_all(block_dfs)).repartitionById(
        num_blocks, "block"
    )
    return partitioned.mapInArrow(pack_partition, BLOCK_SCHEMA)


def _is_sparse(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["vector"].dataType, StructType)


def _range(count: int) -> Column:
    return sequence(lit(0), lit(count - 1))
