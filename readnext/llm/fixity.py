"""Audit the fixity of replicated WARC archives using Merkle trees.

A leaf hashes, in order, the records that start in one offset range, and an internal node hashes its children.
Replicas with equal roots are byte-identical. When roots differ, the audit descends only the mismatched branches,
down to the records. Ranges depend only on offsets, so trees stay aligned across replicas regardless of corruption.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    get,
    lit,
    lower,
    max_by,
    min_by,
    row_number,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from readnext.llm.blocks import settle

LEAF_BYTES = 64 << 10
FAN_OUT = 16

_LOCATION_COLUMNS = ["archive", "replica", "offset"]
_RECORD_COLUMNS = ["length", "well_formed", "record_id", "digest"]


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per replica and archive. ``levels`` is ordered from leaves to roots; every root is node 0."""

    records: DataFrame
    levels: list[DataFrame]
    fan_out: int

    @classmethod
    def build(
        cls, records: DataFrame, leaf_bytes: int = LEAF_BYTES, fan_out: int = FAN_OUT
    ) -> MerkleForest:
        """Build trees from rows in the ``warc.archive_records`` schema. No node collects more than one leaf's records.

        Duplicate rows count once, and rows with a null replica, archive or offset are dropped.
        """
        valid_df = records.select(*_LOCATION_COLUMNS, *_RECORD_COLUMNS).dropna(
            subset=_LOCATION_COLUMNS
        )
        records = settle(
            valid_df.withColumn("node", _parent_index("offset", leaf_bytes))
        )
        n_leaves = (records.agg(F.max("node")).first()[0] or 0) + 1
        levels = [_hash_children(records, "offset", "leaf")]
        while n_leaves > fan_out ** (len(levels) - 1):
            children = levels[-1].withColumns(
                {"child": col("node"), "node": _parent_index("node", fan_out)}
            )
            levels.append(_hash_children(children, "child", "node"))
        return cls(records, levels, fan_out)

    def roots(self) -> DataFrame:
        """Return ``replica``, ``archive`` and the hex-encoded ``root`` digest of each tree."""
        return self.levels[-1].select(
            "replica", "archive", lower(F.hex("digest")).alias("root")
        )

    def differing_leaves(self, replicas: Sequence[str]) -> DataFrame:
        """Return the ``archive`` and ``node`` of each leaf that differs between replicas or is missing from any of them."""
        mismatches = None
        for level in reversed(self.levels):
            nodes = level.where(col("replica").isin(list(replicas)))
            if mismatches is not None:
                mismatched_parents = mismatches.withColumnRenamed("node", "parent")
                nodes = nodes.withColumn(
                    "parent", _parent_index("node", self.fan_out)
                ).join(mismatched_parents, ["archive", "parent"])
            replicas_agree = (count("*") == len(replicas)) & (
                F.min("digest") == F.max("digest")
            )
            mismatches = (
                nodes.groupBy("archive", "node")
                .agg(replicas_agree.alias("agree"))
                .where(~col("agree"))
                .drop("agree")
            )
        return mismatches

    def findings(self, replicas: Sequence[str]) -> DataFrame:
        """Return ``archive``, ``replica``, ``finding``, ``offset``, ``length`` and ``record_id`` for each discrepancy."""
        replica_records = self.records.where(col("replica").isin(list(replicas)))
        candidates = replica_records.join(
            self.differing_leaves(replicas), ["archive", "node"], "left_semi"
        ).distinct()
        return _compare_with_consensus(candidates, replicas)


def audit_replicas(
    records: DataFrame,
    replicas: Sequence[str],
    *,
    leaf_bytes: int = LEAF_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Compare the given replicas and locate the discrepancies in each copy of each archive.

    Returns ``archive``, ``replica``, ``root``, ``finding``, ``offset``, ``length`` and ``record_id``. A record is
    expected if it is well formed and present in a majority of replicas. A replica with a malformed record at that offset
    is excluded from the vote, and the first replica breaks ties. The findings are:

    - ``altered``: bytes found in place of an expected record, reported with that record's id;
    - ``unexpected``: any other bytes that do not match an expected record;
    - ``missing``: an expected record with nothing in its place, reported at its offset in other replicas;
    - ``moved``: a range of intact records shifted equally by deleted or inserted bytes, with the first record's id;
    - ``intact``: a single row, with a null offset, for a copy with no discrepancies.

    If a replica lacks an expected archive, all its records are missing and its root is null. Duplicate rows count once.
    Rows with a null replica, archive or offset are ignored, as are other columns. Empty input produces no rows.
    """
    forest = MerkleForest.build(
        records.where(col("replica").isin(list(replicas))), leaf_bytes, fan_out
    )
    return (
        forest.roots()
        .join(forest.findings(replicas), ["archive", "replica"], "full")
        .fillna({"finding": "intact"})
    )


def _parent_index(position_column: str, width: int) -> Column:
    return expr(f"`{position_column}` div {width}")


def _hash_children(
    children: DataFrame, position_column: str, node_type: str
) -> DataFrame:
    sorted_children = array_sort(
        collect_set(
            struct(
                col(position_column).alias("position"), F.hex("digest").alias("digest")
            )
        )
    )
    digest = unhex(sha2(concat(lit(node_type), to_json(sorted_children)), 256))
    return settle(
        children.groupBy("replica", "archive", "node").agg(digest.alias("digest"))
    )


def _compare_with_consensus(
    candidates: DataFrame, replicas: Sequence[str]
) -> DataFrame:
    """Determine the expected records by majority vote, regardless of offset, and compare each replica against them."""
    replica_names = lit(list(replicas)).cast("array<string>")
    content_key = ["archive", "digest", "occurrence"]
    records = settle(
        candidates.withColumns(
            {
                "occurrence": row_number().over(
                    Window.partitionBy("archive", "digest", "replica").orderBy("offset")
                ),
                "damaged": count_if(~col("well_formed")).over(
                    Window.partitionBy("archive", "offset")
                ),
            }
        )
    )
    voters = collect_list("replica")
    min_replica_rank = F.min(array_position(replica_names, col("replica")))
    locations = (
        records.where("well_formed")
        .groupBy(*content_key, "offset", "length", "record_id", "damaged")
        .agg(
            voters.alias("holders"),
            struct(size(voters), -min_replica_rank).alias("standing"),
        )
    )
    versions = locations.groupBy(*content_key, "length", "record_id").agg(
        flatten(collect_list("holders")).alias("holders"),
        *(max_by(name, "standing").alias(name) for name in ("offset", "damaged")),
    )
    votes = 2 * size("holders") + array_contains("holders", get(replica_names, 0)).cast(
        "int"
    )
    expected_df = versions.where(votes > len(replicas) - col("damaged"))

    missing_df = expected_df.withColumn(
        "replica", explode(array_except(replica_names, "holders"))
    ).select(*_LOCATION_COLUMNS, struct("length", "record_id").alias("lacked"))
    mismatched_df = records.join(
        expected_df.select(*content_key, col("offset").alias("home")),
        content_key,
        "left",
    ).where(~col("offset").eqNullSafe(col("home")))
    moved_findings = (
        mismatched_df.where(col("home").isNotNull())
        .groupBy("archive", "replica", col("offset") - col("home"))
        .agg(
            lit("moved").alias("finding"),
            F.min("offset").alias("offset"),
            (F.max(col("offset") + col("length")) - F.min("offset")).alias("length"),
            min_by("record_id", "offset").alias("record_id"),
        )
    )
    finding = when(col("occurrence").isNull(), "missing").when(
        col("lacked").isNull(), "unexpected"
    )
    other_findings = (
        mismatched_df.where(col("home").isNull())
        .join(missing_df, _LOCATION_COLUMNS, "full")
        .withColumns(
            {
                "finding": finding.otherwise("altered"),
                "length": coalesce("length", "lacked.length"),
                "record_id": coalesce("lacked.record_id", "record_id"),
            }
        )
    )
    columns = ["archive", "replica", "finding", "offset", "length", "record_id"]
    return other_findings.select(*columns).union(moved_findings.select(*columns))
