"""Detect near-duplicate embeddings using multiprobe cross-polytope LSH and exact cosine verification.

Identical vectors are deduplicated first. The distinct vectors are shuffled to their buckets as compact sketches, and
only those with a similar sketch in the same bucket are joined to their full vectors and verified by exact cosine
similarity. Each pair is counted in only one of the buckets where it collides, so tasks emit link counts and spanning
trees instead of pairs.

Oversized buckets are split into tiles of bounded size. Vectors in such a bucket that lie within half the threshold
angle of their centroid form a *clique*: the triangle inequality guarantees that every pair in it meets the threshold,
so tiles skip those pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    sequence,
    signum,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from readnext.functions.vectors import dot, norm
from readnext.llm.blocks import settle
from readnext.llm.components import connected_components
from readnext.llm.cross_polytope import (
    MIN_WIDTH,
    SKETCH_LANES,
    PolytopeHash,
    collide_below,
    max_sketch_distance,
)
from readnext.numeric.arrow import vectors_to_matrix, matrix_to_vectors
from readnext.operators.skew import (
    broadcast_if_small,
    hash_bucket,
    aggregate_for_skew_join,
)

_SKETCH_COLUMNS = [f"sketch_{lane}" for lane in range(SKETCH_LANES)]
_HASHES_SCHEMA = ", ".join(
    ["buckets array<bigint>", *(f"{name} bigint" for name in _SKETCH_COLUMNS)]
)
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LinkRule:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    The bucket count scales with the input so that each bucket holds about ``bucket_vectors`` unrelated vectors. The
    number of hash tables is chosen to achieve ``recall`` for pairs exactly at the threshold; recall is higher for more
    similar pairs. ``tile_vectors`` bounds the number of vectors on each side of a tile.
    """

    threshold: float = 0.95
    recall: float = 0.99
    probes: int = 4
    bucket_vectors: int = 32
    tile_vectors: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    def hashing(self, width: int, num_vectors: int) -> PolytopeHash:
        """Build the hash functions for ``num_vectors`` vectors padded to ``width``."""
        bits = max(
            width.bit_length(), math.ceil(math.log2(num_vectors / self.bucket_vectors))
        )
        return PolytopeHash(width, bits, self.probes, seed=self.seed).reaching(
            self.recall, self.threshold
        )


def embedding_components(
    rows: DataFrame,
    rule: LinkRule = LinkRule(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns each row's id, ``n_links`` (the number of other rows it links to), ``component_id`` (the smallest id in its
    component) and ``kept`` (whether its id equals ``component_id``).

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, are never linked. Vectors of
    different lengths never link to each other. Identical valid vectors always link, so duplicate rows link to each
    other and get the same result. A row with a null id links normally, but is kept only if every id in its component
    is null. Other columns are ignored, and empty input returns no rows.
    """
    vector = col(vector_column)
    is_finite = forall(vector, lambda value: (F.abs(value) < math.inf).eqNullSafe(True))
    hash_lanes = (
        xxhash64(lit(lane), vector).alias(f"lane_{lane}") for lane in range(2)
    )
    fingerprint = when(
        is_finite & exists(vector, lambda value: value != 0), struct(*hash_lanes)
    )
    keyed_df = rows.select(
        col(id_column).alias("id"),
        fingerprint.alias("identity"),
        vector.alias("vector"),
    )

    nodes = _build_hashed_nodes(keyed_df.where(col("identity").isNotNull()), rule)
    joined_df = keyed_df.drop("vector").join(
        _find_linked_nodes(nodes, rule), "identity", "left"
    )
    component_id = coalesce("component_id", "id")
    return joined_df.select(
        col("id").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _build_hashed_nodes(valid_df: DataFrame, rule: LinkRule) -> DataFrame:
    """Return one ``node`` per distinct vector, with its row count (``copies``), minimum ``id``, buckets and sketch."""
    padded_width = greatest(
        lit(MIN_WIDTH), F.pow(2, ceil(log2(F.size("vector") - 0.5))).cast("int")
    )
    hashers = {
        width: rule.hashing(width, count)
        for width, count in valid_df.groupBy(padded_width).count().collect()
    }

    def add_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"])
            for length in lengths.unique().to_pylist():
                group = batch.filter(pc.equal(lengths, length))
                hasher = hashers[min(width for width in hashers if width >= length)]
                vectors = _rescale_vectors(group["vector"])
                hash_columns = [
                    matrix_to_vectors(hasher.buckets(vectors).reshape(len(group), -1)),
                    *hasher.sketches(vectors).T,
                ]
                yield pa.record_batch(
                    [*group.columns, *hash_columns],
                    [*group.column_names, "buckets", *_SKETCH_COLUMNS],
                )

    distinct_df = valid_df.groupBy("identity", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    hashed_df = distinct_df.mapInArrow(
        add_hashes, f"{distinct_df.schema.toNullable().toDDL()}, {_HASHES_SCHEMA}"
    )
    return settle(hashed_df.withColumn("node", monotonically_increasing_id()))


def _find_linked_nodes(nodes: DataFrame, rule: LinkRule) -> DataFrame:
    """Return ``(identity, n_links, component_id)`` for vectors that have exact or near duplicates."""
    entries = nodes.select(
        "node", *_SKETCH_COLUMNS, posexplode("buckets").alias("probe", "bucket")
    )
    entries = entries.withColumn("is_home", col("probe") % rule.probes == 0)
    bucket_sizes = entries.groupBy("bucket").agg(
        F.count("*").alias("entries"), count_if("is_home").alias("residents")
    )
    hot_buckets = settle(bucket_sizes.where(col("entries") > rule.tile_vectors))
    hot_buckets_bytes = 64 * hot_buckets.count()
    hot_entries = entries.join(
        broadcast_if_small(hot_buckets, hot_buckets_bytes), "bucket"
    )
    cliques = settle(_assign_cliques(nodes, hot_entries, rule.threshold))
    membership = broadcast_if_small(
        cliques.select("node", "clique"), 32 * cliques.count()
    )
    grids = broadcast_if_small(
        _plan_tile_grids(
            hot_entries.join(membership, "node", "left"), rule.tile_vectors
        ),
        hot_buckets_bytes,
    )

    tiled_df = _in_tiles(entries.join(membership, "node", "left"), grids)
    candidates = _map_tiles(
        tiled_df,
        partial(_filter_by_sketch, max_sketch_distance(rule.threshold)),
        tiled_df.drop(*_SKETCH_COLUMNS).schema.toDDL(),
    )
    candidate_vectors = settle(candidates).join(
        nodes.select("node", "copies", "vector", "buckets").hint("merge"), "node"
    )
    verified_links = _map_tiles(
        candidate_vectors,
        partial(_verify_links, rule),
        "node bigint, root bigint, links bigint",
    )
    clique_stats = aggregate_for_skew_join(
        cliques, "clique", F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    clique_links = cliques.join(clique_stats, "clique").select(
        "node", "root", col("size") - col("copies")
    )
    links = settle(verified_links.union(clique_links))

    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = link_counts.join(
        connected_components(links.select("node", "root")), "node", "left"
    )
    linked_df = nodes.join(roots, "node", "left").select(
        "identity",
        "id",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        coalesce("root", "node").alias("root"),
    )
    linked_df = settle(linked_df.where(col("n_links") > 0))
    return linked_df.join(
        aggregate_for_skew_join(linked_df, "root", F.min("id").alias("component_id")),
        "root",
    ).drop("id", "root")


def _assign_cliques(
    nodes: DataFrame, hot_entries: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(node, clique, copies)`` for vectors close enough to a centroid to join its clique.

    Each vector is tested only in its most populated bucket, which is the same for nearly all of a tight cluster.
    """
    assignments = hot_entries.groupBy("node").agg(
        F.max(struct("residents", "bucket"))["bucket"].alias("clique")
    )
    max_abs = greatest(array_max("vector"), -array_min("vector")).cast("double")
    members = nodes.join(assignments, "node").withColumn("largest", max_abs)
    scaled = transform("vector", lambda value: value.cast("double") / col("largest"))
    members = settle(members.select("node", "clique", "copies", scaled.alias("vector")))
    # Integer sums are order-independent, which keeps clique assignment deterministic across runs.
    by_dimension = members.select("clique", posexplode("vector")).groupBy(
        "clique", "pos"
    )
    sums = by_dimension.agg(
        F.sum(floor(col("col") * 2**20)).cast("double").alias("sum")
    )
    centroids = aggregate_for_skew_join(
        sums,
        "clique",
        sort_array(collect_list(struct("pos", "sum")))["sum"].alias("centre"),
    )
    vector = col("vector")
    centroid = col("centre")
    is_near_centroid = dot(vector, centroid) > (
        math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    ) * norm(vector) * norm(centroid)
    return (
        members.join(centroids, "clique")
        .where(is_near_centroid)
        .select("node", "clique", "copies")
    )


def _plan_tile_grids(hot_entries: DataFrame, tile_vectors: int) -> DataFrame:
    """Return each oversized bucket's largest clique (``core``) and its numbers of core and non-core groups."""
    core = when(col("clique").isNotNull(), struct("count", "clique"))
    by_bucket = hot_entries.groupBy("bucket", "clique").count().groupBy("bucket")
    bucket_stats = by_bucket.agg(
        F.max(core).alias("core"), F.sum("count").alias("entries")
    )
    core_size = zeroifnull("core.count")
    return bucket_stats.select(
        "bucket",
        col("core.clique").alias("core"),
        ceil(core_size / tile_vectors).alias("core_groups"),
        ceil((col("entries") - core_size) / tile_vectors).alias("loose_groups"),
    )


def _in_tiles(entries: DataFrame, grids: DataFrame) -> DataFrame:
    """Replicate each entry to every ``tile`` pairing its group with another (``side`` -1 or 1) or itself (side 0)."""
    non_core_groups = greatest("loose_groups", lit(1))
    core_groups = zeroifnull("core_groups")
    in_core = col("clique") == col("core")
    group_id = when(
        in_core, non_core_groups + hash_bucket(core_groups, *_SKETCH_COLUMNS, "node")
    ).otherwise(hash_bucket(non_core_groups, *_SKETCH_COLUMNS, "node"))
    other_group_ids = sequence(
        lit(0),
        when(in_core, non_core_groups).otherwise(non_core_groups + core_groups) - 1,
    )
    paired_df = (
        entries.join(grids, "bucket", "left")
        .withColumn("own", group_id)
        .withColumn("other", explode(other_group_ids))
    )
    tile = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    side = signum(col("own") - col("other")).cast("tinyint")
    return paired_df.select(
        tile.alias("tile"),
        side.alias("side"),
        "node",
        "clique",
        "probe",
        "is_home",
        *_SKETCH_COLUMNS,
    )


def _map_tiles(
    tiled_df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, with each tile's rows sorted by side."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            last_tile_start = pc.index(rows["tile"], rows["tile"][-1]).as_py()
            if last_tile_start:
                yield func(rows[:last_tile_start])
            pending = [rows[last_tile_start:]]
        yield from map(func, pending)

    return (
        tiled_df.repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(process_partition, schema)
    )


def _candidates(rows: pa.RecordBatch) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield the left and right row slices and the candidate pair mask for each tile that has candidates.

    A pair is a candidate if at least one entry is in its home bucket and the two do not share a clique.
    """
    tiles, sides, is_home = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("tile", "side", "is_home")
    )
    indices = np.arange(len(rows))
    cliques = pc.coalesce(
        pc.dictionary_encode(rows["clique"]).indices, pa.array(~indices, pa.int32())
    ).to_numpy()
    for start, stop in pairwise(
        [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(), len(rows)]
    ):
        right_start, left_stop = start + np.searchsorted(sides[start:stop], [0, 1])
        left = slice(start, left_stop)
        right = slice(right_start, stop)
        collision_mask = (is_home[left, None] | is_home[right]) & (
            indices[left, None] < indices[right]
        )
        if (
            candidate_mask := collision_mask & (cliques[left, None] != cliques[right])
        ).any():
            yield left, right, candidate_mask


def _filter_by_sketch(radius: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Keep entries in at least one candidate pair whose sketches are within Hamming distance ``radius``."""
    lanes = [rows[name].to_numpy().view(np.uint64) for name in _SKETCH_COLUMNS]
    has_match = np.zeros(len(rows), bool)
    for left, right, candidate_mask in _candidates(rows):
        match_mask = candidate_mask & (
            sum(np.bitwise_count(lane[left, None] ^ lane[right]) for lane in lanes)
            <= radius
        )
        has_match[left] |= match_mask.any(axis=1)
        has_match[right] |= match_mask.any(axis=0)
    return rows.drop_columns(_SKETCH_COLUMNS).filter(has_match)


def _verify_links(rule: LinkRule, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Verify candidate pairs by exact cosine similarity and return ``(node, root, links)`` for linked entries.

    ``links`` is the number of linked rows counted in the entry's tile, and ``root`` is the root node of its component
    within that tile. A pair that collides in several buckets is counted in only one of them.
    """
    nodes, copies, probes = (
        rows[name].to_numpy() for name in ("node", "copies", "probe")
    )
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for left, right, candidate_mask in _candidates(rows):
        tile = rows[left.start : right.stop]
        vectors = _rescale_vectors(tile["vector"])
        norms, (left_size, right_size) = (
            np.linalg.norm(vectors, axis=1),
            candidate_mask.shape,
        )
        cosines = (
            vectors[:left_size]
            @ vectors[-right_size:].T
            / np.outer(norms[:left_size], norms[-right_size:])
        )
        edges = np.argwhere(candidate_mask & (cosines >= rule.threshold)) + [
            0,
            len(tile) - right_size,
        ]
        buckets = (
            tile["buckets"].flatten().to_numpy().reshape(len(tile), -1, rule.probes)
        )
        edges = edges[
            ~collide_below(
                *buckets[edges.T], limit=buckets[0].ravel()[probes[left.start]]
            )
        ]
        np.add.at(link_counts, edges + left.start, copies[edges[:, ::-1] + left.start])
        roots[left.start : right.stop] = left.start + _label_components(
            edges, len(tile)
        )
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _label_components(edges: np.ndarray, size: int) -> np.ndarray:
    labels = np.arange(size)
    while len(edges := edges[labels[edges[:, 0]] != labels[edges[:, 1]]]):
        np.minimum.at(labels, labels[edges].max(axis=1), labels[edges].min(axis=1))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a float64 matrix and scale each row by a power of two.

    Scaling prevents overflow and underflow when values are squared, without changing cosine similarities.
    """
    matrix = vectors_to_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
