"""Cluster near-duplicate documents by the weighted Jaccard similarity of their TF-IDF shingles.

1. Remove exact duplicates and compute each shingle's document frequency over the distinct texts.
2. Compute weighted MinHash signatures (improved consistent weighted sampling) and hash them into LSH bands. Shingles
   unique to one text are collapsed into a single element, which preserves all similarities. Texts whose unique weight
   alone keeps them below the threshold cannot match anything and are skipped.
3. Verify every member of an LSH bucket against a single pivot, so the cost is linear in the cluster size.
4. For buckets that still span several clusters, use an exact prefix filter to prune texts that cannot match another
   cluster. Compare the rest in bounded-size tiles, emitting only edges that merge two clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    first,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)

from readnext.llm.blocks import BLOCK_BYTES, GroupedKeys, TextBlocks, settle
from readnext.llm.components import connected_components, extend_components
from readnext.llm.text import (
    Words,
    mix64,
    sizes_to_offsets,
    offsets_to_run_ids,
    run_sums,
    window_hashes,
    window_starts,
)
from readnext.llm.weighted_minhash import weighted_jaccard, weighted_minhash_signatures
from readnext.numeric.arrow import to_list_array
from readnext.operators.ranking import union_with_label
from readnext.operators.skew import hash_bucket, aggregate_for_skew_join

# Maximum number of elements and texts on one side of a tile.
TILE_ELEMENTS = 200_000
TILE_TEXTS = 128

_VECTORS_SCHEMA = "node bigint, private_share double, elements array<bigint>, weights array<double>, buckets array<bigint>"
_LINKS_SCHEMA = "node bigint, other bigint"
# Tolerance so that floating-point error does not reject a pair exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle weighting and LSH parameters for near-duplicate detection.

    A shingle's weight is ``count * (1 + ln((1 + num_texts) / (1 + doc_freq))) ** idf_power``. The exponent is below one
    because a large cluster of near duplicates inflates the document frequency of its own shingles, and undamped weights
    would let a few edits outweigh the shared content. With the default bands, a pair at the threshold collides in at
    least one bucket with probability 0.9999.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_power: float = 0.5
    bands: int = 24
    band_samples: int = 5


def find_duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per input row with its id, ``class_id`` (the smallest id in its cluster) and ``is_duplicate``
    (whether its id differs from ``class_id``).

    A cluster is a connected component of verified pairs. Texts are lowercased and tokenized on ASCII whitespace. A text
    shorter than the shingle size becomes a single shingle, so null, empty and blank texts form one cluster. Duplicate
    rows get the same cluster, as do different texts that share their smallest id. A row with a null id gets the cluster
    of an exact duplicate that has an id, or nulls if there is none. Other columns are ignored, and an empty input
    returns no rows.
    """
    text = coalesce(make_valid_utf8(text_column), lit(""))
    rows = docs.select(
        col(id_column).cast("bigint").alias("id"),
        unhex(sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )
    digests = settle(
        rows.select("id", "digest", (octet_length("text") + 1).alias("bytes"))
    )
    doc_nodes = settle(
        digests.join(
            aggregate_for_skew_join(digests, "digest", F.min("id").alias("node")),
            "digest",
        )
    )
    vectors = settle(_build_minhash_vectors(rows, doc_nodes, config, block_bytes))

    threshold = config.threshold - _EPSILON
    roots = connected_components(
        _verified(_build_pivot_pairs(vectors), vectors, threshold)
    )
    candidates = settle(
        _apply_prefix_filter(
            settle(_filter_to_mixed_buckets(vectors, roots)), threshold
        )
    )
    roots = extend_components(roots, _links_between_classes(candidates, threshold))

    class_id = coalesce("root", "node")
    return doc_nodes.join(roots, "node", "left").select(
        col("id").alias(id_column),
        class_id.alias("class_id"),
        (col("id") != class_id).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id only undergo this exact deduplication.
    """
    clusters = find_duplicate_classes(
        docs, config, id_column=id_column, text_column=text_column
    )
    canonical_docs = docs.join(
        clusters.where("is_duplicate").select(id_column), id_column, "left_anti"
    )
    return canonical_docs.dropDuplicates([id_column, text_column]).to(docs.schema)


def _build_minhash_vectors(
    rows: DataFrame, doc_nodes: DataFrame, config: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Build the weighted set (rarest element first) and LSH buckets for each distinct text that could have a match."""
    is_exact_duplicate = col("id") != col("node")
    text_bytes, num_texts = (
        doc_nodes.where(col("id").isNotNull())
        .agg(F.sum("bytes"), count_distinct("digest"))
        .first()
    )
    # Route marker rows to the same blocks as the exact duplicates so that the texts are shuffled only once.
    markers = doc_nodes.where(is_exact_duplicate).select(
        "id", "digest", lit(True).alias("copy")
    )
    rows_with_markers = rows.where(col("id").isNotNull()).unionByName(
        markers, allowMissingColumns=True
    )
    blocks = TextBlocks.deal(
        rows_with_markers, ["id", "digest"], block_bytes, text_bytes or 0
    ).transform(
        lambda df: df.groupBy("block", "id", "digest")
        .agg(
            first("text", ignorenulls=True).alias("text"), count("copy").alias("marks")
        )
        .where(col("marks") == 0)
    )

    def count_doc_freqs(block: pa.Table) -> tuple[GroupedKeys, np.ndarray]:
        shingles, _, shingle_indices, _ = _build_postings(
            block["text"], config.shingle_words
        )
        return shingles, np.bincount(shingle_indices)

    def compute_vectors(block: pa.Table, doc_freqs: np.ndarray) -> pa.Table:
        return _minhash_block(block, doc_freqs, num_texts, config)

    return blocks.apply(
        compute_vectors, _VECTORS_SCHEMA, blocks.tally(count_doc_freqs, np.add)
    )


def _build_postings(
    texts: pa.ChunkedArray, size: int
) -> tuple[GroupedKeys, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles and their postings as parallel arrays of text index, shingle index and count."""
    words = Words.of(pc.utf8_lower(texts))
    padding = np.maximum(size - words.counts, 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    starts, offsets = window_starts(sizes_to_offsets(words.counts + padding), size)
    shingles = GroupedKeys.group(window_hashes(hashes, starts, size))
    num_distinct = len(shingles.firsts)
    keys, counts = np.unique(
        offsets_to_run_ids(offsets) * num_distinct
        + shingles.spread(np.arange(num_distinct)),
        return_counts=True,
    )
    return shingles, *np.divmod(keys, num_distinct), counts


def _minhash_block(
    block: pa.Table, doc_freqs: np.ndarray, num_texts: int, config: SimilarityConfig
) -> pa.Table:
    shingles, text_indices, shingle_indices, term_freqs = _build_postings(
        block["text"], config.shingle_words
    )
    doc_freqs = doc_freqs[shingle_indices]
    weights = (
        term_freqs * (1 + np.log((1 + num_texts) / (1 + doc_freqs))) ** config.idf_power
    )
    unique_weight = np.bincount(text_indices, weights * (doc_freqs == 1))
    unique_fraction = unique_weight / np.bincount(text_indices, weights)
    can_match = 1 - unique_fraction >= config.threshold - _EPSILON

    nodes = block["id"].to_numpy()
    texts_with_unique = np.flatnonzero(can_match & (unique_weight > 0))
    is_shared = can_match[text_indices] & (doc_freqs > 1)
    text_indices = np.concatenate([texts_with_unique, text_indices[is_shared]])
    order = np.lexsort(
        [
            np.concatenate([np.ones_like(texts_with_unique), doc_freqs[is_shared]]),
            text_indices,
        ]
    )
    elements = np.concatenate(
        [
            mix64(~nodes[texts_with_unique].view(np.uint64)),
            shingles.distinct[0, shingle_indices[is_shared]],
        ]
    )[order]
    weights = np.concatenate([unique_weight[texts_with_unique], weights[is_shared]])[
        order
    ]
    offsets = sizes_to_offsets(
        np.bincount(text_indices, minlength=len(nodes))[can_match]
    )

    signatures = weighted_minhash_signatures(
        elements, weights, offsets, config.bands * config.band_samples
    )
    buckets = signatures.reshape(-1, config.band_samples).sum(axis=1, dtype=np.uint64)
    return pa.table(
        {
            "node": nodes[can_match],
            "private_share": unique_fraction[can_match],
            "elements": to_list_array(offsets, elements.view(np.int64)),
            "weights": to_list_array(offsets, weights),
            "buckets": to_list_array(
                np.arange(len(offsets)) * config.bands, buckets.view(np.int64)
            ),
        }
    )


def _build_pivot_pairs(vectors: DataFrame) -> DataFrame:
    """Pair each text with the pivot of each of its buckets.

    The pivot is the text with the lowest fraction of unique weight, since it is the most likely to match the others.
    """
    entries = vectors.select(
        "node", "private_share", explode("buckets").alias("bucket")
    )
    pivots = aggregate_for_skew_join(
        entries, "bucket", F.min(struct("private_share", "node"))["node"].alias("other")
    )
    return (
        entries.join(pivots, "bucket")
        .where(col("node") != col("other"))
        .select("node", "other")
        .distinct()
    )


def _filter_to_mixed_buckets(vectors: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep the vectors that share a bucket with another cluster, adding their current ``root``."""
    labelled = vectors.select("node", "buckets").join(roots, "node", "left")
    entries = labelled.select(
        "node",
        coalesce("root", "node").alias("root"),
        explode("buckets").alias("bucket"),
    )
    mixed_buckets = aggregate_for_skew_join(entries, "bucket", _is_mixed()).where(
        "mixed"
    )
    nodes = (
        entries.join(mixed_buckets, "bucket", "left_semi")
        .select("node", "root")
        .distinct()
    )
    return vectors.drop("private_share").join(nodes, "node")


def _is_mixed() -> Column:
    return (F.min("root") != F.max("root")).alias("mixed")


def _apply_prefix_filter(vectors: DataFrame, threshold: float) -> DataFrame:
    """Keep the vectors that share a sufficiently rare shingle with a text in another cluster.

    Two texts have no overlap in the weight ``before`` their rarest common shingle, so their similarity is at most
    ``rest / (rest + before_a + before_b)``, where ``rest`` is either text's remaining weight. Boilerplate shingles sort
    last, so they do not cause a text to pass the filter.
    """

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [row.values.to_numpy() for row in batch["weights"]]
            weight_before = np.concatenate([np.cumsum(row) - row for row in weights])
            text_indices = pc.list_parent_indices(batch["weights"]).to_numpy()
            totals = np.array([row.sum() for row in weights])[text_indices]
            prefix_indices = np.flatnonzero(
                totals - weight_before >= threshold * totals
            )
            yield pa.record_batch(
                {
                    "element": batch["elements"].flatten().take(prefix_indices),
                    "node": batch["node"].take(text_indices[prefix_indices]),
                    "root": batch["root"].take(text_indices[prefix_indices]),
                    "before": weight_before[prefix_indices],
                    "rest": totals[prefix_indices] - weight_before[prefix_indices],
                }
            )

    entries = vectors.mapInArrow(
        extract_prefixes,
        "element bigint, node bigint, root bigint, before double, rest double",
    )
    element_stats = aggregate_for_skew_join(
        entries, "element", F.min(struct("before", "root")).alias("lead"), _is_mixed()
    )
    upper_bound = col("rest") / (col("rest") + col("before") + col("lead.before"))
    candidates = entries.join(element_stats.where("mixed"), "element").where(
        upper_bound >= threshold
    )
    return vectors.join(candidates.select("node").distinct(), "node")


def _links_between_classes(vectors: DataFrame, threshold: float) -> DataFrame:
    """Find edges between cluster roots.

    A bucket's largest cluster is compared only with the other clusters, never with itself. Buckets with the same
    largest cluster are pooled, so that cluster's vectors are shuffled once rather than once per band.
    """
    size = greatest(F.size("elements") / TILE_ELEMENTS, lit(1 / TILE_TEXTS))
    entries = vectors.select(
        "node", "root", size.alias("size"), explode("buckets").alias("bucket")
    )
    largest_cluster = F.max(struct("count", "root"))["root"].alias("pool")
    pools = aggregate_for_skew_join(
        entries.groupBy("bucket", "root").count(),
        "bucket",
        largest_cluster,
        _is_mixed(),
    ).where("mixed")
    members = settle(
        entries.join(pools, "bucket").select("pool", "node", "root", "size").distinct()
    )

    is_other_cluster = col("root") != col("pool")
    tile_rows = ceil(F.sum(when(is_other_cluster, col("size"))))
    tile_columns = ceil(F.sum("size"))
    members = members.join(
        settle(
            members.groupBy("pool").agg(
                tile_rows.alias("rows"), tile_columns.alias("columns")
            )
        ),
        "pool",
    )

    def assign_tiles(side: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        replica_index = explode(sequence(lit(0), col(replicate_axis) - 1))
        return side.select(
            "node",
            "pool",
            hash_bucket(col(hash_axis), "node").alias(hash_axis),
            replica_index.alias(replicate_axis),
        )

    sides = {
        True: assign_tiles(members.where(is_other_cluster), "rows", "columns"),
        False: assign_tiles(members, "columns", "rows"),
    }
    tiles = (
        union_with_label(sides, "asks")
        .join(vectors.drop("buckets"), "node")
        .groupBy("pool", "rows", "columns")
    )
    return tiles.applyInArrow(
        lambda tile: _find_spanning_links(tile, threshold), _LINKS_SCHEMA
    )


def _find_spanning_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each query text (``asks`` is true) with the tile's candidates and return edges between matching clusters.

    Clusters are merged as soon as they match, so there are fewer edges than texts.
    """
    tile = tile.sort_by("asks")
    num_candidates = len(tile) - np.count_nonzero(tile["asks"])
    offsets = sizes_to_offsets(pc.list_value_length(tile["weights"]).to_numpy())
    roots = tile["root"].to_numpy().copy()
    weights = pc.list_flatten(tile["weights"]).to_numpy()
    vocabulary, element_indices = np.unique(
        pc.list_flatten(tile["elements"]), return_inverse=True
    )
    totals = run_sums(weights, offsets)
    candidate_slice = slice(offsets[num_candidates])
    edges = []
    for query in range(num_candidates, len(tile)):
        query_slice = slice(offsets[query], offsets[query + 1])
        query_weights = np.bincount(
            element_indices[query_slice], weights[query_slice], len(vocabulary)
        )
        overlap = run_sums(
            np.minimum(
                query_weights[element_indices[candidate_slice]],
                weights[candidate_slice],
            ),
            offsets[: num_candidates + 1],
        )
        matched_roots = np.unique(
            roots[:num_candidates][
                overlap
                >= threshold * (totals[query] + totals[:num_candidates] - overlap)
            ]
        )
        edges += [
            (roots[query], root) for root in matched_roots if root != roots[query]
        ]
        roots[np.isin(roots, matched_roots)] = roots[query]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"])


def _verified(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Keep the ``(node, other)`` pairs whose exact weighted Jaccard similarity is at least the threshold."""
    weighted_sets = vectors.select("node", "elements", "weights")
    paired_sets = pairs.join(weighted_sets, "node").join(
        weighted_sets.toDF("other", "other_elements", "other_weights"), "other"
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(
                *batch.select(
                    ["elements", "weights", "other_elements", "other_weights"]
                ).columns
            )
            similarity = np.array(
                [
                    weighted_jaccard(*(cell.values.to_numpy() for cell in row))
                    for row in rows
                ]
            )
            yield batch.select(["node", "other"]).filter(similarity >= threshold)

    return paired_sets.mapInArrow(verify, _LINKS_SCHEMA)
