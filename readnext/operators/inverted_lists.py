"""Approximate nearest neighbours by cosine, using an inverted file (IVF) index (Jegou, Douze and Schmid, 2011).

Each candidate is assigned to the inverted *list* of its nearest centroid. A query probes its nearest lists until it
reaches a *budget* of candidates, which it scores exactly. The budget is calibrated by exact search on a query sample.
The number of lists grows with the candidate count, so the budget becomes a smaller fraction of the candidates.

Neighbouring lists are grouped into a *shard* of bounded size, and a shard skewed by duplicates is split into several
blocks. The blocks are streamed against the queries, so a query is stored once however many shards it probes.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, rint, xxhash64

from readnext.numeric.arrow import to_list_array, vectors_to_matrix
from readnext.numeric.sparse import to_dense, to_fastest_layout, steps, normalise_rows
from readnext.numeric.tiles import (
    SCORE_SCALE,
    TopKAccumulator,
    Matches,
    select_top_k_candidates,
)
from readnext.operators.centres import (
    map_centroid_similarities,
    iter_cosine_chunks,
    fit_centroids,
)
from readnext.operators.neighbours import lists_schema, merge_top_k_lists, nearest
from readnext.operators.ranking import top_k
from readnext.operators.skew import hash_bucket
from readnext.operators.tiling import (
    VectorStats,
    StripLayout,
    compute_vector_stats,
    filter_nonzero_vectors,
)
from readnext.scratch import materialize

DEFAULT_TARGET_RECALL = 0.95
PROBE_QUERIES = 256
KMEANS_ITERATIONS = 3
_SCORES_PER_CHUNK = 1 << 21

log = logging.getLogger(__name__)


def nearly_nearest(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    recall: float = DEFAULT_TARGET_RECALL,
    lists: int = 0,
) -> DataFrame:
    """Approximate ``nearest`` at roughly the target ``recall``, with the same result lengths and exact cosine scores.

    ``lists`` is the number of inverted lists and defaults to twice the square root of the candidate count.
    """
    queries = filter_nonzero_vectors(queries)
    candidates = filter_nonzero_vectors(candidates)
    query_stats, candidate_stats = compute_vector_stats(queries, candidates)
    if not query_stats.vectors or not candidate_stats.vectors:
        return nearest(queries.limit(0), candidates.limit(0), k)
    index_stats = candidate_stats._replace(
        width=max(query_stats.width, candidate_stats.width)
    )
    index = InvertedLists.of(
        candidates, index_stats, lists or 2 * math.isqrt(candidate_stats.vectors)
    )
    return index.search(queries, query_stats, k, index.budget_for(queries, k, recall))


@dataclass(frozen=True)
class InvertedLists:
    """An IVF index of non-zero candidates with their ``list`` id, plus each list's centroid, size and shard."""

    entries: DataFrame
    extent: VectorStats
    centres: np.ndarray
    sizes: np.ndarray
    shards: np.ndarray

    @classmethod
    def of(
        cls, candidates: DataFrame, index_stats: VectorStats, lists: int
    ) -> InvertedLists:
        """Fit centroids on all candidates and assign each candidate to the list of its nearest centroid."""
        centroids = fit_centroids(
            candidates, lists, index_stats.width, KMEANS_ITERATIONS
        )
        list_id = map_centroid_similarities(
            centroids,
            "bigint",
            lambda cosines: pa.array(cosines.round(9).argmax(axis=1)),
        )
        entries = materialize(candidates.withColumn("list", list_id))
        list_counts = entries.groupBy("list").count().toArrow()
        sizes = np.bincount(
            list_counts["list"], list_counts["count"], len(centroids)
        ).astype(np.int64)
        return cls(
            entries,
            index_stats,
            centroids,
            sizes,
            _assign_shards(centroids, sizes, index_stats),
        )

    def budget_for(
        self, queries: DataFrame, k: int, recall: float, probes: int = PROBE_QUERIES
    ) -> int:
        """Return the smallest budget that reaches the target ``recall`` on a deterministic sample of ``probes`` queries.

        The sample is shipped to the executors, so the index entries are scanned once without a shuffle.
        """
        key_col = queries.columns[0]
        centroids = self.centres
        sizes = self.sizes
        sampled_queries = queries.orderBy(
            xxhash64(key_col, lit("probe")), key_col
        ).limit(probes)
        sample_vectors = sampled_queries.toArrow()["vector"].combine_chunks()

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            nearer_counts = np.vstack(
                [
                    _count_nearer_candidates(sizes, cosines)
                    for cosines in iter_cosine_chunks(sample_vectors, centroids)
                ]
            )
            unit_queries = to_dense(
                normalise_rows(vectors_to_matrix(sample_vectors, centroids.shape[1]))
            )

            def search_batch(batch: pa.RecordBatch) -> Matches:
                scores = np.ascontiguousarray(
                    np.vstack(list(iter_cosine_chunks(batch["vector"], unit_queries))).T
                )
                rows, columns = select_top_k_candidates(scores, k)
                return Matches(
                    rows,
                    nearer_counts[rows, batch["list"].to_numpy()[columns]] + 1,
                    scores[rows, columns],
                )

            top_matches = Matches.best_of(
                map(search_batch, batches), k, np.arange(len(sample_vectors))
            )
            yield pa.record_batch(list(top_matches), ["probe", "needed", "score"])

        matches = self.entries.select("vector", "list").mapInArrow(
            search_partition, "probe bigint, needed bigint, score double"
        )
        required_budgets = top_k(
            matches, ["probe"], [rint(col("score") * -SCORE_SCALE), "needed"], k
        ).toArrow()["needed"]
        return max(k, int(np.quantile(required_budgets, recall, method="higher")))

    def search(
        self, queries: DataFrame, query_stats: VectorStats, k: int, budget: int
    ) -> DataFrame:
        """Return each non-zero query's top ``k`` matches in its probed lists, and log the percentage of pairs scored."""
        keys = (queries.columns[0], self.entries.columns[0])
        sizes = self.sizes
        select_lists = partial(_select_probe_lists, sizes, budget)
        route = map_centroid_similarities(
            self.centres, "struct<lists: array<bigint>, pairs: bigint>", select_lists
        )
        routed_queries = materialize(
            queries.select(keys[0], route.alias("route"), "vector")
        )
        num_pairs = routed_queries.agg(F.sum("route.pairs")).first()[0]
        log.info(
            "scoring %.1f%% of all pairs",
            100 * num_pairs / query_stats.vectors / self.extent.vectors,
        )

        shard_by_list = np.unique(self.shards, return_inverse=True)[1]
        block_counts = np.array(
            [
                self.extent.part(int(shard_size)).blocks
                for shard_size in np.bincount(shard_by_list, sizes)
            ]
        )

        @arrow_udf("int")
        def assign_block(lists: pa.Array, salts: pa.Array) -> pa.Array:
            shard_ids = shard_by_list[lists]
            return pa.array(
                (block_counts.cumsum() - block_counts)[shard_ids]
                + salts.to_numpy() % block_counts[shard_ids],
                pa.int32(),
            )

        layout = StripLayout.covering(
            queries.sparkSession, query_stats, self.extent, int(block_counts.sum())
        )
        entries = layout.place_candidates(self.entries, keys[1], "vector", "list")
        entries = entries.withColumn(
            "block", assign_block("list", hash_bucket(1 << 30, "match"))
        )
        search_strip = partial(
            _search_strip,
            self.extent.width,
            len(self.centres),
            keys,
            min(k, self.extent.vectors),
        )
        assigned_queries = layout.place_queries(
            routed_queries, keys[0], "vector", "route.lists"
        )
        matches = layout.map(
            [assigned_queries], [entries], search_strip, lists_schema(*keys)
        )
        return matches if layout.per_row == 1 else merge_top_k_lists(matches, k)


def _assign_shards(
    centroids: np.ndarray, sizes: np.ndarray, index_stats: VectorStats
) -> np.ndarray:
    """Bisect the lists by projection onto the axis between two distant centroids until each shard fits in one block."""
    shards = np.zeros(len(centroids), np.int64)
    pending = [np.arange(len(centroids))]
    while pending:
        list_ids = pending.pop()
        if (
            len(list_ids) == 1
            or index_stats.part(int(sizes[list_ids].sum())).blocks == 1
        ):
            shards[list_ids] = list_ids.min()
            continue
        split_axis = (
            centroids[list_ids[(centroids[list_ids] @ centroids[list_ids[0]]).argmin()]]
            - centroids[list_ids[0]]
        )
        pending += np.array_split(
            list_ids[np.argsort(centroids[list_ids] @ split_axis)], 2
        )
    return shards


def _count_nearer_candidates(sizes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """For each query and list, count the candidates in all lists that are nearer to the query."""
    order = np.argsort(-cosines.round(9), axis=1, kind="stable")
    nearer_counts = np.empty(order.shape, np.int64)
    np.put_along_axis(
        nearer_counts, order, sizes[order].cumsum(axis=1) - sizes[order], axis=1
    )
    return nearer_counts


def _select_probe_lists(
    sizes: np.ndarray, budget: int, cosines: np.ndarray
) -> pa.Array:
    """Return the lists that each query probes and their total candidate count."""
    is_probed = (_count_nearer_candidates(sizes, cosines) < budget) & (sizes > 0)
    probed_lists = to_list_array(
        np.r_[0, is_probed.sum(axis=1).cumsum()], np.nonzero(is_probed)[1]
    )
    return pa.StructArray.from_arrays(
        [probed_lists, is_probed @ sizes], ["lists", "pairs"]
    )


def _search_strip(
    width: int, lists: int, keys: tuple[str, str], k: int, tiles: Iterator[pa.Table]
) -> Iterator[pa.RecordBatch]:
    accumulator = None
    for tile in tiles:
        num_queries = len(tile) - tile["query"].null_count
        accumulator = accumulator or TopKAccumulator(
            tile["query"][:num_queries].to_numpy(), k
        )
        _search_tile(width, lists, tile[:num_queries], tile[num_queries:], accumulator)
    return accumulator.lists(*keys)


def _search_tile(
    width: int,
    lists: int,
    query_table: pa.Table,
    candidate_table: pa.Table,
    accumulator: TopKAccumulator,
) -> None:
    """Score each list against only the queries that probe it, packing each query's scores into one row."""
    list_ids = candidate_table["list"].to_numpy()
    candidate_table = candidate_table.take(np.argsort(list_ids))
    sizes = np.bincount(list_ids, minlength=lists)
    candidate_ids = candidate_table["match"].to_numpy()
    candidate_matrix = normalise_rows(
        vectors_to_matrix(candidate_table["vector"], width)
    )
    list_ends = sizes.cumsum()
    list_slices = {
        list_id: slice(list_ends[list_id] - sizes[list_id], list_ends[list_id])
        for list_id in np.flatnonzero(sizes).tolist()
    }
    list_matrices = {
        list_id: to_fastest_layout(candidate_matrix[rows])
        for list_id, rows in list_slices.items()
    }

    probed_lists = query_table["lists"].combine_chunks()
    probed_ids = probed_lists.flatten().to_numpy()
    offsets = probed_lists.offsets.to_numpy()
    query_indices = probed_lists.value_parent_indices().to_numpy()
    score_offsets = np.r_[0, sizes[probed_ids].cumsum()]
    col_starts = score_offsets[:-1] - score_offsets[offsets[query_indices]]
    max_candidates = np.diff(score_offsets[offsets]).max(initial=1)
    for chunk in steps(
        len(query_table), _SCORES_PER_CHUNK // max(max_candidates, width)
    ):
        queries = to_dense(
            normalise_rows(vectors_to_matrix(query_table["vector"][chunk], width))
        )
        scores = np.full((len(queries), max_candidates), -np.inf)
        match_ids = np.empty((len(queries), max_candidates), np.int64)
        probe_order = offsets[chunk.start] + np.argsort(
            probed_ids[offsets[chunk.start] : offsets[chunk.stop]]
        )
        for probe_group in np.split(
            probe_order, np.flatnonzero(np.diff(probed_ids[probe_order])) + 1
        ):
            if (list_id := probed_ids[probe_group[0]]) in list_matrices:
                query_rows = query_indices[probe_group] - chunk.start
                indices = (
                    query_rows,
                    col_starts[probe_group] + np.arange(sizes[list_id])[:, None],
                )
                scores[indices], match_ids[indices] = (
                    list_matrices[list_id] @ queries[query_rows].T,
                    candidate_ids[list_slices[list_id], None],
                )
        indices = select_top_k_candidates(
            scores, accumulator.k, accumulator.floors(chunk)
        )
        accumulator.admit(
            Matches(indices[0] + chunk.start, match_ids[indices], scores[indices])
        )
