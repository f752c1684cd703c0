"""Exact top-k cosine search over dense vectors, with pruning to reduce the number of comparisons.

Queries are clustered around centroids. Each is scored only against a *shortlist*: the candidates within an angle of
its centroid derived from the triangle inequality. Tasks build the shortlists on the fly for each candidate block, so
they are never stored.
"""

from __future__ import annotations

import logging
import math
from typing import NamedTuple

from pyspark.sql import DataFrame

from readnext.numeric.tiles import TopKAccumulator, Tile
from readnext.operators.centres import fit_centroids
from readnext.operators.neighbours import BY_COSINE, TopKSearch, nearest
from readnext.operators.tiling import (
    StripLayout,
    compute_vector_stats,
    filter_nonzero_vectors,
)
from readnext.scratch import keeps_only_result, settle

# Below this many candidate blocks, a brute-force search is faster than pruning first.
MIN_BOUNDED_BLOCKS = 4

log = logging.getLogger(__name__)


class Grouping(NamedTuple):
    """Query clustering settings. Centroid quality affects run time but not results.

    More clusters (``groups``) give smaller shortlists, but each has to sort the candidates, and every task holds all
    centroids. The default is a third of the square root of the number of queries.
    """

    groups: int = 0
    lloyd_steps: int = 2


@keeps_only_result
def nearest_within_bounds(
    queries: DataFrame, candidates: DataFrame, k: int, grouping: Grouping = Grouping()
) -> DataFrame:
    """Return the same lists as ``nearest``, including ties, while pruning candidates too far from a query's centroid.

    A small initial shortlist gives each query a ``k``-th score. Any candidate reaching that score is no further from
    the centroid than the query is, plus that score's angle. This is effective for dense vectors with close neighbours,
    but prunes almost nothing for nearly orthogonal ones, such as TF-IDF vectors.
    """
    spark = queries.sparkSession
    stats = compute_vector_stats(queries, candidates)
    if (
        stats[1].blocks < MIN_BOUNDED_BLOCKS
        or filter_nonzero_vectors(queries).isEmpty()
    ):
        return nearest(queries, candidates, k, BY_COSINE, extents=stats)

    (query_stats, candidate_stats), width = stats, max(
        side_stats.width for side_stats in stats
    )
    num_clusters = grouping.groups or max(1, math.isqrt(query_stats.vectors) // 3)
    centroids = fit_centroids(
        filter_nonzero_vectors(queries), num_clusters, width, grouping.lloyd_steps
    )
    scored_pair_count = spark.sparkContext.accumulator(0)

    def score_shortlists(tile: Tile, top_k_accumulator: TopKAccumulator) -> None:
        scored_pair_count.add(tile.offer_around(centroids, top_k_accumulator))

    search = TopKSearch(
        width,
        (queries.columns[0], candidates.columns[0]),
        min(k, candidate_stats.vectors),
        offer=score_shortlists,
    )
    lists = settle(
        search.in_strips(
            queries,
            candidates,
            StripLayout.covering(spark, query_stats, candidate_stats),
        )
    )
    log.info(
        "scored %.1f%% of all pairs",
        100 * scored_pair_count.value / query_stats.vectors / candidate_stats.vectors,
    )
    return lists
