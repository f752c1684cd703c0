"""Exact top-k nearest neighbour search between two sets of vectors.

Each task of a blocked matrix product emits only its top ``k`` matches per query, so the full score matrix is never
shuffled or stored, and each vector is stored once. Excluded pairs are partitioned by query, or by candidate if the
query is a skewed key, which distributes the history of even the most active user across tasks. All DataFrames are read
more than once, so materialise them first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    col,
    collect_list,
    flatten,
    floor,
    get,
    log2,
    rint,
    size,
    sort_array,
    struct,
    transform,
)

from readnext.numeric.arrow import vectors_to_matrix
from readnext.numeric.blocks import Summary, sum_batches
from readnext.numeric.dense import eigendecompose
from readnext.numeric.sparse import normalise_rows
from readnext.numeric.tiles import SCORE_SCALE, TopKAccumulator, Tile
from readnext.operators.ranking import union_all
from readnext.operators.skew import SkewedKeys
from readnext.operators.tiling import (
    VectorStats,
    TileGrid,
    StripLayout,
    map_tiles,
    compute_vector_stats,
)
from readnext.scratch import keeps_only_result, materialize, settle, temporary

# Below this many candidate blocks, a brute-force search is faster than pruning by norm band.
MIN_BANDED_BLOCKS = 4
FIRST_BAND_VECTORS = 4_000
BAND_GROWTH_FACTOR = 8
# Approximate bytes shuffled and sorted per pick when merging a band.
_PICK_BYTES = 128


class Ranking(NamedTuple):
    """Scoring and ordering options for candidates. Scores equal to nine decimal places are treated as ties."""

    cosine: bool = True
    positive_only: bool = False
    larger_id_first: bool = False


# Cosine similarity is undefined for zero vectors, so they are excluded.
BY_COSINE = Ranking()
BY_POSITIVE_COSINE = Ranking(positive_only=True)
BY_DOT_PRODUCT = Ranking(cosine=False)


class TopKSearch(NamedTuple):
    """A top-``k`` search over vectors of dimension ``width``. ``keys`` names the query and candidate id columns.

    ``offer`` scores a tile's candidates and adds them to the top-k accumulator.
    """

    width: int
    keys: tuple[str, str]
    k: int
    ranking: Ranking = BY_COSINE
    offer: Callable[[Tile, TopKAccumulator], object] = Tile.offer

    def best(self, tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
        """Return the top-k lists across one or more tiles that share the same queries."""
        accumulator = None
        score_threshold = 0 if self.ranking.positive_only else -np.inf
        for table in tables:
            tile = Tile(table, self.width, self.ranking.cosine)
            accumulator = accumulator or TopKAccumulator(
                tile.query_ids, self.k, score_threshold, self.ranking.larger_id_first
            )
            self.offer(tile, accumulator)
            del tile, table
        return accumulator.lists(*self.keys)

    def in_strips(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        layout: StripLayout,
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """Compute the same lists as ``nearest`` using a strip layout, which supports any number of blocks."""
        query_key, match_key = self.keys
        query_dfs = [layout.place_queries(queries, query_key, "vector")]
        candidate_dfs = [layout.place_candidates(candidates, match_key, "vector")]
        if excluded is not None:
            pairs = SkewedKeys.of(excluded, query_key).flag(excluded)
            is_heavy = col("is_heavy")
            query_dfs.append(
                layout.place_queries(
                    pairs.where(~is_heavy), query_key, col(match_key).alias("match")
                )
            )
            candidate_dfs.append(
                layout.place_candidates(
                    pairs.where(is_heavy), match_key, col(query_key).alias("query")
                )
            )
        lists = layout.map(
            query_dfs, candidate_dfs, self.best, lists_schema(*self.keys)
        )
        return (
            lists
            if layout.per_row == 1
            else merge_top_k_lists(lists, self.k, self.ranking)
        )


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    ranking: Ranking = BY_COSINE,
    excluded: DataFrame | None = None,
    extents: Sequence[VectorStats] = (),
) -> DataFrame:
    """Return each query's id and ``picks``: up to ``k`` structs of candidate id and ``score``, highest score first.

    ``excluded`` holds the pairs to omit, keyed by the query and candidate id columns. Queries with no matches produce
    no row. Vector statistics are computed unless provided in ``extents``.
    """
    query_stats, candidate_stats = extents or compute_vector_stats(queries, candidates)
    query_key, match_key = keys = queries.columns[0], candidates.columns[0]
    search = TopKSearch(
        max(query_stats.width, candidate_stats.width),
        keys,
        min(k, max(1, candidate_stats.vectors)),
        ranking,
    )
    if candidate_stats.blocks > 1:
        return search.in_strips(
            queries,
            candidates,
            StripLayout.covering(queries.sparkSession, query_stats, candidate_stats),
            excluded,
        )

    # A single candidate block is replicated to every query block.
    grid = TileGrid.covering(queries.sparkSession, query_stats, candidate_stats)
    tile_inputs = [
        grid.place_queries(queries, query_key),
        grid.place_candidates(candidates, match_key),
    ]
    if excluded is not None:
        tile_inputs.append(grid.place_pairs(excluded, query_key, match_key))
    return map_tiles(
        tile_inputs, grid.rows, lambda table: search.best([table]), lists_schema(*keys)
    )


@keeps_only_result
def largest_products(
    queries: DataFrame, candidates: DataFrame, k: int, excluded: DataFrame
) -> DataFrame:
    """Run a norm-pruned maximum inner product search on dense vectors, equivalent to ``nearest`` by dot product.

    A dot product is bounded by the product of the two norms. Candidates are therefore processed in bands of decreasing
    norm, and a query stops once its ``k``-th score exceeds the bound for all remaining candidates (Teflioudi, Gemulla
    and Mykytiuk, 2015). Few item factors have large norms, so most users skip the bulk of a large catalogue. Large
    searches running concurrently take turns processing their bands.
    """
    stats = compute_vector_stats(queries, candidates)
    if stats[1].blocks < MIN_BANDED_BLOCKS:
        return nearest(queries, candidates, k, BY_DOT_PRODUCT, excluded, stats)

    query_key = queries.columns[0]
    match_key = candidates.columns[0]
    queries, candidates = _with_whitened_norms(queries, candidates)
    norm = col("length")
    lower_bounds = _norm_band_lower_bounds(candidates)
    completed_lists, partial_lists = [], []
    with ExitStack() as pending_stack:
        for upper_bound, lower_bound in zip([math.inf, *lower_bounds], lower_bounds):
            band = materialize(
                candidates.where((norm >= lower_bound) & (norm < upper_bound))
            )
            band_exclusions = excluded.join(band, match_key, "left_semi").join(
                queries, query_key, "left_semi"
            )
            lists = nearest(queries, band, k, BY_DOT_PRODUCT, band_exclusions)
            lists = (
                merge_top_k_lists(union_all([lists, *partial_lists]), k)
                if partial_lists
                else lists
            )
            exceeds_bound = (
                get("picks", k - 1)["score"] > norm * lower_bound + 2 / SCORE_SCALE
            )
            state = queries.join(lists, query_key, "left").withColumn(
                "done", exceeds_bound.eqNullSafe(True)
            )
            with temporary(state, stats[0].vectors * k * _PICK_BYTES) as stored_state:
                completed_lists.append(
                    settle(stored_state.where("done").select(query_key, "picks"))
                )
                with pending_stack.pop_all():
                    pending = pending_stack.enter_context(
                        temporary(stored_state.where(~col("done")))
                    )
            partial_lists = [
                pending.where(col("picks").isNotNull()).select(query_key, "picks")
            ]
            queries = pending.select(*queries.columns)
            if queries.isEmpty():
                break
        return union_all([*completed_lists, *map(settle, partial_lists)])


def compute_cosine_ranks(
    queries: DataFrame, candidates: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Compute each pair's cosine ``score`` and its ``rank`` among all candidates, ordered as in ``nearest``.

    Both are null if either vector is missing or zero. Each pair is scored once. Only the score is then sent to the
    candidate blocks, each of which counts the candidates that rank higher.
    """
    query_key, match_key = pair_key = [queries.columns[0], candidates.columns[0]]
    stats = compute_vector_stats(queries, candidates)
    grid = TileGrid.covering(queries.sparkSession, *stats)
    width = max(side_stats.width for side_stats in stats)
    skewed_keys = SkewedKeys.of(pairs, query_key)
    is_heavy = col("is_heavy")
    schema = f"{query_key} bigint, {match_key} bigint, score double"

    def build_tile_inputs(
        tile_grid: TileGrid, pairs_df: DataFrame, value_col: str
    ) -> list[DataFrame]:
        return [
            tile_grid.place_queries(
                skewed_keys.flag(queries), query_key, in_every_row=is_heavy
            ),
            tile_grid.place_along_rows(
                skewed_keys.flag(pairs_df), *pair_key, value_col, in_every_row=is_heavy
            ),
        ]

    def score_pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for columns in Tile(table, width).pair_scores():
            yield pa.record_batch(list(columns), [*pair_key, "score"])

    def count_higher_ranked(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for columns in Tile(table, width).standings():
            yield pa.record_batch(list(columns), [*pair_key, "score", "ahead"])

    scoring_grid = TileGrid(max(grid.rows, stats[1].part(pairs.count()).blocks), 1)
    scored = map_tiles(
        build_tile_inputs(scoring_grid, pairs.join(candidates, match_key), "vector"),
        scoring_grid.rows,
        score_pairs,
        schema,
    )
    tile_inputs = [
        *build_tile_inputs(grid, scored, "score"),
        grid.place_candidates(candidates, match_key),
    ]
    counts = map_tiles(
        tile_inputs,
        grid.rows * grid.columns,
        count_higher_ranked,
        f"{schema}, ahead bigint",
    )
    rank_aggs = [F.max("score").alias("score"), (F.sum("ahead") + 1).alias("rank")]
    return (
        union_all([counts, pairs.select(*pair_key)]).groupBy(*pair_key).agg(*rank_aggs)
    )


def lists_schema(query_key: str, match_key: str) -> str:
    """Return the DDL schema for a query id and its ``picks``."""
    return (
        f"{query_key} bigint, picks array<struct<{match_key}: bigint, score: double>>"
    )


def merge_top_k_lists(
    lists: DataFrame, k: int, ranking: Ranking = BY_COSINE
) -> DataFrame:
    """Merge each query's partial lists over disjoint candidates into its overall top ``k``.

    Lists are shuffled as arrays because one row per pick is larger and has to be sorted on both sides of the shuffle.
    """
    query_key = lists.columns[0]
    match_key = lists.schema["picks"].dataType.elementType.names[0]

    def with_sort_key(pick: Column) -> Column:
        tie_break = (
            bitwise_not(pick[match_key]) if ranking.larger_id_first else pick[match_key]
        )
        return struct(-rint(pick["score"] * SCORE_SCALE), tie_break, pick.alias("pick"))

    sorted_picks = sort_array(transform(flatten(collect_list("picks")), with_sort_key))
    by_query = lists.where(size("picks") > 0).repartition(query_key).groupBy(query_key)
    return by_query.agg(F.slice(sorted_picks, 1, k)["pick"].alias("picks"))


def _with_whitened_norms(
    queries: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``length`` to both DataFrames: the vector norm after whitening the candidates' directions.

    Scaling the candidates down along an axis and the queries up by the same factor preserves all dot products and makes
    the bound several times tighter. Otherwise the few most popular items would dominate a user's norm.
    """

    def compute_direction_gram(batch: pa.RecordBatch) -> Summary:
        directions = normalise_rows(vectors_to_matrix(batch["vector"]))
        return (directions.T @ directions,)

    def with_norm(vectors: DataFrame, scaled_axes: np.ndarray) -> DataFrame:
        @arrow_udf("double")
        def compute_norm(column: pa.Array) -> pa.Array:
            return pa.array(
                np.linalg.norm(vectors_to_matrix(column) @ scaled_axes, axis=1)
            )

        return materialize(vectors.withColumn("length", compute_norm("vector")))

    eigenvalues, eigenvectors = eigendecompose(
        sum_batches(candidates, compute_direction_gram)[0]
    )
    scales = np.sqrt(np.maximum(eigenvalues, 1e-6 * max(eigenvalues[0], 1)))
    return with_norm(queries, eigenvectors * scales), with_norm(
        candidates, eigenvectors / scales
    )


def _norm_band_lower_bounds(candidates: DataFrame) -> list[float]:
    """Return descending lower bounds on the norm, ending in 0, that split the candidates into bands of growing size."""
    bins_per_octave = 4
    norm_bin = floor(log2("length") * bins_per_octave).alias("step")
    histogram = (
        candidates.groupBy(norm_bin).count().where(col("step").isNotNull()).collect()
    )
    lower_bounds = []
    band_size = 0
    target_size = FIRST_BAND_VECTORS
    for bin_index, count in sorted(histogram, reverse=True):
        band_size += count
        if band_size >= target_size:
            lower_bounds.append(2 ** (bin_index / bins_per_octave))
            band_size = 0
            target_size = target_size * BAND_GROWTH_FACTOR
    return [*lower_bounds, 0.0]
