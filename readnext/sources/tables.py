"""Versioned output tables that stay readable when a job is interrupted, retried or rerun.

Every write goes to a new versioned Parquet folder and is committed only once Spark writes its ``_SUCCESS`` marker.
No files are overwritten or deleted, so readers never see a partial write.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from readnext.operators.ranking import get_latest_by_key

_WRITE_FOLDER = re.compile(r"(\d+)-(whole|part)-[0-9a-f]+")
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class CommittedWrite(NamedTuple):
    """A committed write, holding either a full snapshot or an incremental append."""

    version: int
    whole: bool
    path: str


class Table:
    """A versioned table that supports atomic replace and append.

    Writes are idempotent per version, so a streaming batch id can safely be used as the version.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them read back from storage."""
        return self._write(rows, version, "whole", partition_by, rows_per_file)

    def replace_in_pieces(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Replace the table with one or more batches in a single commit, writing each before fetching the next."""
        path = self._new_folder(None, "whole")
        for batch in batches:
            batch.write.option(_MARK_SUCCESS, "false").parquet(path, mode="append")
        batch.limit(0).write.option(_MARK_SUCCESS, "true").parquet(path, mode="append")
        return self.spark.read.schema(batch.schema).parquet(path)

    def append(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``rows`` and return them read back from storage."""
        return self._write(rows, version, "part", (), 0)

    def read(self, before: int | None = None, since: int = 0) -> DataFrame:
        """Read the table, optionally limited to versions from ``since`` (inclusive) to ``before`` (exclusive)."""
        paths = self.folders(before, since)
        if self.schema is None and not paths:
            raise FileNotFoundError(f"no finished table at {self.path}")
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(*paths) if paths else reader.parquet().limit(0)

    def folders(self, before: int | None = None, since: int = 0) -> list[str]:
        """Return the Parquet folders that ``read`` scans for the given version range."""
        return [
            commit.path for commit in self._current(before) if commit.version >= since
        ]

    def read_or_build(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it has a committed version, otherwise build and write it."""
        return self.read() if self.version() is not None else self.replace(build())

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there are no commits."""
        return max((commit.version for commit in self._finished()), default=None)

    def superseded(self) -> list[str]:
        """Return folders that neither readers nor a retry of the last write need, for a retention job to prune."""
        retained_commits = {*self._current(None), *self._current(self.version())}
        return [
            commit.path for commit in self._finished() if commit not in retained_commits
        ]

    def _write(
        self,
        rows: DataFrame,
        version: int | None,
        kind: str,
        partition_by: Sequence[str],
        rows_per_file: int,
    ) -> DataFrame:
        path = self._new_folder(version, kind)
        writer = rows.write.option(_MARK_SUCCESS, "true")
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(path, partitionBy=list(partition_by) or None)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def _new_folder(self, version: int | None, kind: str) -> str:
        if version is None:
            latest_version = self.version()
            version = 0 if latest_version is None else latest_version + 1
        return f"{self.path}/{version:08d}-{kind}-{uuid.uuid4().hex[:12]}"

    def _finished(self) -> list[CommittedWrite]:
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path
        marker_glob = hadoop_path(f"{self.path}/*/_SUCCESS")
        file_system = marker_glob.getFileSystem(self.spark._jsc.hadoopConfiguration())
        commits = []
        for marker in file_system.globStatus(marker_glob) or ():
            folder = marker.getPath().toString().removesuffix("/_SUCCESS")
            if match := _WRITE_FOLDER.fullmatch(folder.rpartition("/")[2]):
                commits.append(
                    CommittedWrite(int(match[1]), match[2] == "whole", folder)
                )
        return sorted(commits)

    def _current(self, before: int | None) -> list[CommittedWrite]:
        """Return one commit per version, starting from the latest full snapshot."""
        by_version = {
            commit.version: commit
            for commit in self._finished()
            if before is None or commit.version < before
        }
        snapshot_version = max(
            (commit.version for commit in by_version.values() if commit.whole),
            default=0,
        )
        return [
            commit
            for commit in by_version.values()
            if commit.version >= snapshot_version
        ]


class KeyedTable:
    """A merge-on-read table with one current row per key.

    An upsert writes only the changed rows, and reads keep the latest row per key. Every ``compact_every`` versions
    the table is compacted into a full snapshot, which bounds the number of folders that a reader opens.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 50,
    ) -> None:
        self.changes = Table(spark, path, f"{schema}, version bigint")
        self.key = list(key)
        self.compact_every = compact_every

    def upsert(self, rows: DataFrame, version: int) -> DataFrame:
        """Insert or replace ``rows``, which must be unique by key, and return them read back from storage."""
        versioned_rows = rows.withColumn("version", lit(version).cast("bigint"))
        if version and version % self.compact_every == 0:
            snapshot = self._newest(
                self.changes.read(before=version).unionByName(versioned_rows)
            )
            return (
                self.changes.replace(snapshot, version)
                .where(col("version") == version)
                .drop("version")
            )
        return self.changes.append(versioned_rows, version).drop("version")

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to versions below ``before`` and keys in ``matching``."""
        changes = self.changes.read(before)
        if matching is not None:
            changes = changes.join(
                matching,
                [name for name in self.key if name in matching.columns],
                "left_semi",
            )
        return self._newest(changes).drop("version")

    def version(self) -> int | None:
        """Return the version of the latest committed upsert, or ``None`` if there are no commits."""
        return self.changes.version()

    def _newest(self, changes: DataFrame) -> DataFrame:
        return get_latest_by_key(changes, self.key, "version")


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the table at ``path`` with ``rows`` and return them read back from storage."""
    return Table(rows.sparkSession, path).replace(rows, partition_by=partition_by)


def validate_lineage(
    spark: SparkSession, path: str, lineage: Mapping[str, object]
) -> None:
    """Record the lineage of sibling tables at ``path`` on first use, and raise if it differs on later calls."""
    lineage_table = Table(spark, path, "origin string")
    if lineage_table.version() is None:
        lineage_table.replace(
            spark.range(1, numPartitions=1).select(
                lit(json.dumps(lineage)).alias("origin")
            )
        )
        return
    stored_lineage = json.loads(lineage_table.read().first().origin)
    if changed_keys := [
        name for name in lineage if stored_lineage.get(name) != lineage[name]
    ]:
        changes = "; ".join(
            f"{name} was {stored_lineage.get(name)}, is {lineage[name]}"
            for name in changed_keys
        )
        raise ValueError(
            f"the tables beside {path} were made from other input ({changes}); use a new folder"
        )
