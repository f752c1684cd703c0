"""Tests for persisted tables under reruns, retries and interrupted writes."""

import os

import pytest
from pyspark.errors import PySparkException

from readnext.sources.tables import KeyedTable, Table


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_replace_leaves_previous_version_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(10).selectExpr("if(id < 9, id, raise_error('stop')) AS id")
        )
    assert ids(table.read()) == [0, 1, 2]
    assert ids(table.replace(spark.range(5, 7))) == ids(table.read()) == [5, 6]


def test_write_without_success_marker_is_ignored(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert table.version() is None
    with pytest.raises(FileNotFoundError):
        table.read()
    assert (
        ids(table.read_or_build(lambda: spark.range(1)))
        == ids(table.read_or_build(pytest.fail))
        == [0]
    )


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    assert ids(table.read()) == []
    for version, batch_df in [
        (0, spark.range(2)),
        (1, spark.range(2, 4)),
        (1, spark.range(2, 4)),
    ]:
        table.append(batch_df, version)
    assert (ids(table.read()), ids(table.read(before=1)), ids(table.read(since=1))) == (
        [0, 1, 2, 3],
        [0, 1],
        [2, 3],
    )


def test_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        Table(spark, str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_upserts_survive_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value string", ["id"], compact_every=2
    )
    batches = [[(1, "a"), (2, "b")], [(2, None)], [(3, "c")], [(1, "d")]]
    for version, rows in enumerate(batches):
        assert (
            sorted(
                table.upsert(
                    spark.createDataFrame(rows, "id bigint, value string"), version
                ).collect()
            )
            == rows
        )
    assert dict(table.read().collect()) == {1: "d", 2: None, 3: "c"}
    assert dict(table.read(before=3, matching=spark.range(3)).collect()) == {
        1: "a",
        2: None,
    }
    assert [os.path.basename(path)[:8] for path in table.changes.superseded()] == [
        "00000000",
        "00000001",
    ]
