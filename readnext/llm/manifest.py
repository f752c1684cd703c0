"""A Merkle manifest of a table: a root hash that covers all rows, and a short inclusion proof for each row.

Each group of rows has its own tree, and a top tree combines their subroots. Trees are stored as postorder append logs.
Builders take aligned runs of leaves and write their log segments independently; the next tier of builders does the same
with their output. A node's position depends only on the tree's size, so a proof is a set of lookups by position. Only
digests are shuffled, and no task holds more than one builder's nodes, regardless of group size.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    zeroifnull,
)

from readnext.functions.lists import integer_divide
from readnext.llm.postorder import TreeShape
from readnext.llm.text import sizes_to_offsets
from readnext.numeric.arrow import to_list_array
from readnext.operators.ranking import with_row_number, union_all
from readnext.operators.skew import broadcast_if_small, aggregate_for_skew_join
from readnext.scratch import materialize

TOP_TREE = -1

_LOG_SCHEMA = "tree long, size long, builder long, position long, level long, index long, digest string, top boolean"
_ADDRESSES_SCHEMA = "tree long, builder long, source long, position long"
_PROOF_SCHEMA = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class ManifestLayout:
    """Manifest settings: the ``fields`` to hash, how rows are grouped and sorted, and the shape of the trees.

    Each builder processes ``fan_out ** builder_levels`` nodes. This count sets the task size but affects no digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    key: str = "doc_id"
    fan_out: int = 8
    builder_levels: int = 3

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.builder_levels < 1:
            raise ValueError(
                "fan_out must be at least 2, and builder_levels at least 1"
            )

    def leaf(self) -> Column:
        """Return the SHA-256 of the fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
        values = (col(name).cast("string") for name in self.fields)
        encoded = (
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        )
        return sha2(concat(*encoded), 256)

    def builder(self) -> Column:
        """Return the builder id for a node, derived from its ``index``."""
        return integer_divide(col("index"), self.fan_out**self.builder_levels)


@dataclass(frozen=True)
class Manifest:
    """A Merkle ``root`` (None for an empty table), the number of ``trees`` under it, and the data needed for proofs.

    ``leaves`` holds each row's ``key``, ``tree``, tree ``size``, ``index`` in the tree, ``leaf`` digest and the tree's
    ``subroot``. ``log`` holds the ``digest`` at each ``position`` of each ``tree``, including ``TOP_TREE``.
    """

    layout: ManifestLayout
    root: str | None
    trees: int
    leaves: DataFrame
    log: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a manifest from a directory created by ``write``."""
        header = json.loads(spark.read.text(f"{path}/header").first().value)
        tables = (spark.read.parquet(f"{path}/{name}") for name in ("leaves", "log"))
        return cls(
            ManifestLayout(**header["layout"]), header["root"], header["trees"], *tables
        )

    def write(self, path: str) -> None:
        """Save the manifest to a new directory. The header is written last, so a partial write cannot be read."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.log.write.parquet(f"{path}/log")
        header = json.dumps(
            {"layout": asdict(self.layout), "root": self.root, "trees": self.trees}
        )
        self.log.sparkSession.range(1, numPartitions=1).select(lit(header)).write.text(
            f"{path}/header"
        )

    def proofs(self, leaves_df: DataFrame) -> DataFrame:
        """Add ``proof`` to a subset of ``self.leaves``: the concatenated siblings ``before`` and ``after``, per level.

        A builder's leaves share one task, which receives that builder's log segment and the few nodes above it.
        """
        layout = self.layout
        num_trees = self.trees
        keys = ["tree", "builder"]
        requested_df = leaves_df.withColumn("builder", layout.builder())
        builders_df = materialize(
            requested_df.groupBy(*keys, "size").agg(F.min("index").alias("index"))
        )
        is_lower = (col("tree") != TOP_TREE) & (col("level") < layout.builder_levels)
        nodes_df = self.log.select(
            *keys,
            col("tree").alias("source"),
            "position",
            "digest",
            is_lower.alias("is_lower"),
        )
        addresses_df = builders_df.mapInArrow(
            partial(_find_upper_sibling_addresses, layout, num_trees), _ADDRESSES_SCHEMA
        )
        proof_nodes_df = union_all(
            [
                nodes_df.where("is_lower").join(builders_df, keys, "left_semi"),
                addresses_df.join(
                    nodes_df.where("NOT is_lower").drop(*keys), ["source", "position"]
                ),
            ]
        )
        schema = leaves_df.withColumn("proof", lit(None).cast(_PROOF_SCHEMA)).schema
        cogrouped = requested_df.groupBy(*keys).cogroup(
            proof_nodes_df.drop("is_lower").groupBy(*keys)
        )
        return cogrouped.applyInArrow(
            lambda leaves, nodes: _extract_proofs(
                layout.fan_out, num_trees, leaves, nodes
            ),
            schema,
        )

    def audit(self, copy_df: DataFrame) -> DataFrame:
        """Verify a copy of the table against the manifest, returning one row per leaf.

        The output has the key, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root`` and ``verified``.
        ``folded_root`` is the root recomputed from the proof and the copy's row with that key, and ``verified`` is
        whether it equals ``root``. If the row is missing, they are null and false. For duplicate keys, an unchanged row
        is preferred, then the one with the smallest digest. Key matching is null-safe.
        """
        join_keys = {"slot": struct("key"), "entry": struct("key", "leaf")}
        hashed_df = materialize(
            copy_df.select(
                col(self.layout.key).alias("key"), self.layout.leaf().alias("leaf")
            )
        )
        exact_df, fallback_df = (
            aggregate_for_skew_join(
                hashed_df.withColumns(join_keys),
                name,
                F.min("leaf").alias(f"by_{name}"),
            )
            for name in ("entry", "slot")
        )
        matched_df = (
            self.leaves.withColumns(join_keys)
            .join(exact_df, "entry", "left")
            .join(fallback_df, "slot", "left")
        )
        observed_df = materialize(
            matched_df.select(
                *self.leaves.columns, coalesce("by_entry", "by_slot").alias("shown")
            )
        )
        recomputed_df = self.proofs(observed_df).select(
            col("key").alias(self.layout.key),
            "leaf",
            "subroot",
            lit(self.root).cast("string").alias("root"),
            "proof",
            compute_root_from_proof(col("shown"), col("proof")).alias("folded_root"),
        )
        return recomputed_df.withColumn(
            "verified", col("folded_root").eqNullSafe(col("root"))
        )

    def unlisted(self, copy_df: DataFrame) -> DataFrame:
        """Return the added or modified rows of a copy, whose digests match no leaf in the manifest."""
        hashed_df = copy_df.select(
            struct("*").alias("row"), self.layout.leaf().alias("leaf")
        )
        return hashed_df.join(
            aggregate_for_skew_join(self.leaves, "leaf", count("*")),
            "leaf",
            "left_anti",
        ).select("row.*")


def build_manifest(
    df: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Build a table's manifest. A parent is the SHA-256 of its children's hex digests; a single leaf is its own root.

    Groups are sorted bytewise and their leaves by key, both ascending with nulls first. Ties on the key are broken by
    digest, and each duplicate row gets its own leaf. Fields are hashed in full, and null differs from an empty string.
    Other columns are ignored, regardless of name. An empty table has no leaves and no root.
    """
    key_columns = struct(col(layout.group).alias("name")).alias("group"), col(
        layout.key
    ).alias("key")
    # The salt lets the sort spread many identical rows across partitions; their order cannot affect the result.
    salt = monotonically_increasing_id().alias("salt")
    hashed_df = materialize(df.select(*key_columns, layout.leaf().alias("leaf"), salt))
    numbered_df = with_row_number(hashed_df, hashed_df.columns, "row")
    groups_df = numbered_df.groupBy("group").agg(
        F.min("row").alias("first"), count("*").alias("size")
    )
    groups_df = materialize(
        with_row_number(groups_df, ["first"], "tree").withColumn(
            "tree", col("tree") - 1
        )
    )
    size_aggs = (
        count("*"),
        F.max("size"),
        F.sum(octet_length(col("group").cast("string")) + 128),
    )
    num_trees, max_leaves, group_bytes = groups_df.agg(
        *map(zeroifnull, size_aggs)
    ).first()

    assigned_df = numbered_df.join(broadcast_if_small(groups_df, group_bytes), "group")
    leaves_df = assigned_df.select(
        "key", "tree", "size", (col("row") - col("first")).alias("index"), "leaf"
    )
    group_logs_df = _build_tree_logs(
        leaves_df.select("tree", "size", "index", "leaf"), max_leaves, layout
    )
    subroots_df = group_logs_df.where("top").select(
        "tree", col("digest").alias("subroot")
    )
    top_log_df = _build_tree_logs(
        subroots_df.select(lit(TOP_TREE), lit(num_trees), "tree", "subroot"),
        num_trees,
        layout,
    )
    root = top_log_df.where("top").agg(F.max("digest")).first()[0]
    leaves_with_subroot_df = leaves_df.join(
        broadcast_if_small(subroots_df, group_bytes), "tree"
    )
    return Manifest(
        layout, root, num_trees, leaves_with_subroot_df, group_logs_df.union(top_log_df)
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf digest and its proof. Verifying a row needs no other manifest data."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def _build_tree_logs(
    leaves_df: DataFrame, max_leaves: int, layout: ManifestLayout
) -> DataFrame:
    """Build the logs of trees with up to ``max_leaves`` leaves from (tree, size, index, digest) rows."""
    nodes_df, tiers = leaves_df.toDF("tree", "size", "index", "digest"), []

    def build_tier(base_level: int) -> DataFrame:
        builders = nodes_df.withColumn("builder", layout.builder()).groupBy(
            "tree", "builder"
        )
        return materialize(
            builders.applyInArrow(
                lambda inputs: _build_log_segment(layout, base_level, inputs),
                _LOG_SCHEMA,
            )
        )

    for base_level in range(
        0, max(1, TreeShape(max_leaves, layout.fan_out).height), layout.builder_levels
    ):
        tiers.append(build_tier(base_level))
        nodes_df = tiers[-1].where(
            (col("level") == base_level + layout.builder_levels) & ~col("top")
        )
    return union_all(tiers)


def _build_log_segment(
    layout: ManifestLayout, base_level: int, inputs: pa.Table
) -> pa.Table:
    inputs = inputs.sort_by("index")
    metadata = {name: inputs[name][0].as_py() for name in ("tree", "size", "builder")}
    shape = TreeShape(metadata["size"], layout.fan_out)
    top_level = min(shape.height, base_level + layout.builder_levels)
    log_columns = zip(
        *shape.append(
            base_level,
            inputs["index"][0].as_py(),
            inputs["digest"].to_pylist(),
            top_level,
        )
    )
    nodes = dict(
        zip(("position", "level", "index", "digest"), map(pa.array, log_columns))
    )
    metadata_columns = {
        name: np.full(len(nodes["level"]), value) for name, value in metadata.items()
    }
    segment = pa.table(
        {**metadata_columns, **nodes, "top": pc.equal(nodes["level"], shape.height)}
    )
    # Above the leaf level, the previous tier has already written the input nodes to the log.
    return segment.filter(pc.field("level") > base_level) if base_level else segment


def _find_proof_siblings(
    fan_out: int, trees: int, tree: int, size: int, leaves: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return ``TreeShape.siblings`` for the leaves' group tree and then the top tree, with each sibling's tree id."""
    group_siblings = TreeShape(size, fan_out).siblings(leaves)
    top_siblings = TreeShape(trees, fan_out).siblings(np.full(len(leaves), tree))
    sources = np.full(group_siblings[0].shape, tree), np.full(
        top_siblings[0].shape, TOP_TREE
    )
    return tuple(
        np.concatenate(parts, axis=1)
        for parts in (sources, *zip(group_siblings, top_siblings))
    )


def _find_upper_sibling_addresses(
    layout: ManifestLayout, trees: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the addresses of the siblings outside each builder's log segment. They are the same for all its leaves."""
    for batch in batches:
        addresses = []
        for tree, builder, size, index in zip(*batch.to_pydict().values()):
            sources, positions, sides = _find_proof_siblings(
                layout.fan_out, trees, tree, size, np.array([index])
            )
            is_upper = (np.arange(sides.shape[1]) >= layout.builder_levels)[:, None] | (
                sources == TOP_TREE
            )
            mask = is_upper & (sides != 0)
            addresses.append(
                np.broadcast_arrays(tree, builder, sources[mask], positions[mask])
            )
        yield pa.record_batch(
            list(np.hstack(addresses)), ["tree", "builder", "source", "position"]
        )


def _extract_proofs(
    fan_out: int, trees: int, leaves: pa.Table, nodes: pa.Table
) -> pa.Table:
    def encode_addresses(sources: np.ndarray, positions: np.ndarray) -> pa.Array:
        return pa.array(2 * positions + (sources == TOP_TREE))

    tree = leaves["tree"][0].as_py()
    size = leaves["size"][0].as_py()
    sources, positions, sides = _find_proof_siblings(
        fan_out, trees, tree, size, leaves["index"].to_numpy()
    )
    node_addresses = encode_addresses(
        nodes["source"].to_numpy(), nodes["position"].to_numpy()
    )
    digests = nodes["digest"].combine_chunks()

    def concat_siblings(mask: np.ndarray) -> pa.Array:
        sibling_digests = digests.take(
            pc.index_in(
                encode_addresses(sources[mask], positions[mask]), node_addresses
            )
        )
        return pc.binary_join(
            to_list_array(sizes_to_offsets(mask.sum(axis=2).ravel()), sibling_digests),
            "",
        )

    steps = pa.StructArray.from_arrays(
        [concat_siblings(sides < 0), concat_siblings(sides > 0)], ["before", "after"]
    )
    proofs = to_list_array(np.arange(len(leaves) + 1) * sides.shape[1], steps)
    return leaves.drop_columns("builder").append_column("proof", proofs)
