"""Tests for the Merkle tree audit of WARC replicas. All records and corruption are synthetic."""

import gzip
import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from readnext.llm.fixity import MerkleForest, audit_replicas
from readnext.llm.warc import archive_records, read_replicas, scan_records
from tests.llm.corpora import frame, prose

ARCHIVE_SCHEMA = "replica string, archive string, content binary"


def record(number: int, body: bytes | None = None) -> bytes:
    body = prose(number, 40).encode()[:100] if body is None else body
    return (
        b"WARC/1.1\r\nWARC-Record-ID: <%03d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (number, len(body), body)
    )


RECORD_SIZE = len(record(0))
INTACT_ARCHIVE = b"".join(map(record, range(60)))
FRAGMENTS = [record(1), record(2)[:70], gzip.compress(record(3)), b"\x1f\x8b\x08"]


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def audit(spark, archives, replicas="abc"):
    rows = [
        (replica, name, content)
        for name, copies in archives.items()
        for replica, content in copies.items()
    ]
    records = archive_records(frame(spark, rows, ARCHIVE_SCHEMA))
    return audit_replicas(records, list(replicas), leaf_bytes=500, fan_out=3).collect()


def collect_faults(report):
    faults = (row for row in report if row.finding != "intact")
    return {
        (row.archive, row.replica, row.finding, row.offset, row.record_id)
        for row in faults
    }


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_records_are_delimited_by_content_length_regardless_of_payload(pack):
    parts = [
        pack(record(1, record(2))),
        pack(record(3, b"")),
        pack(record(4, prose(4, 100_000).encode())),
    ]
    scanned = list(scan_records(pa.BufferReader(b"".join(parts))))
    for row, part, record_id in zip(
        scanned, parts, ["<001>", "<003>", "<004>"], strict=True
    ):
        assert row[1:] == (len(part), True, record_id, hashlib.sha256(part).digest())


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_parses_headers_of_any_length(pack):
    note = prose("note", 40_000).encode()
    for length in [*range(32_700, 32_760), len(note)]:
        long_record = pack(
            record(1).replace(b"\r\n", b"\r\nNote: %s\r\n" % note[:length], 1)
        )
        first, second = scan_records(pa.BufferReader(long_record + pack(record(2))))
        assert (first[1:4], second[2:4]) == (
            (len(long_record), True, "<001>"),
            (True, "<002>"),
        )


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.binary(max_size=9)))
def test_scan_covers_every_byte_exactly_once(parts):
    content, position = b"".join(parts), 0
    for offset, length, _, _, digest in scan_records(pa.BufferReader(content)):
        assert (offset, digest) == (
            position,
            hashlib.sha256(content[offset : offset + length]).digest(),
        )
        position += length
    assert position == len(content)


def test_reports_replica_and_offset_for_each_corruption_type(spark):
    report = audit(
        spark,
        {
            "sound": dict.fromkeys("abc", INTACT_ARCHIVE + record(1)),
            "flipped": {
                "a": flip_bit(INTACT_ARCHIVE, 31 * RECORD_SIZE + 90),
                "b": INTACT_ARCHIVE,
                "c": flip_bit(INTACT_ARCHIVE, 7 * RECORD_SIZE),
            },
            "cut": {
                "a": INTACT_ARCHIVE,
                "b": INTACT_ARCHIVE[: 58 * RECORD_SIZE + 80],
                "c": INTACT_ARCHIVE + b"junk",
            },
            "shifted": {
                "a": INTACT_ARCHIVE,
                "b": INTACT_ARCHIVE,
                "c": INTACT_ARCHIVE[: 57 * RECORD_SIZE]
                + INTACT_ARCHIVE[58 * RECORD_SIZE :],
            },
            "lost": {"a": record(0), "b": record(0)},
            "stray": {"c": record(0)},
        },
    )
    assert collect_faults(report) == {
        ("flipped", "a", "altered", 31 * RECORD_SIZE, "<031>"),
        ("flipped", "c", "altered", 7 * RECORD_SIZE, "<007>"),
        ("cut", "b", "altered", 58 * RECORD_SIZE, "<058>"),
        ("cut", "b", "missing", 59 * RECORD_SIZE, "<059>"),
        ("cut", "c", "unexpected", 60 * RECORD_SIZE, None),
        ("shifted", "c", "missing", 57 * RECORD_SIZE, "<057>"),
        ("shifted", "c", "moved", 57 * RECORD_SIZE, "<058>"),
        ("lost", "c", "missing", 0, "<000>"),
        ("stray", "c", "unexpected", 0, "<000>"),
    }
    assert len({row.root for row in report if row.archive == "sound"}) == 1
    assert len({row.root for row in report if row.archive == "flipped"}) == 3
    assert [row.length for row in report if row.finding == "moved"] == [2 * RECORD_SIZE]
    assert sum(row.finding == "intact" for row in report) == 9


def test_matches_record_by_record_comparison_on_random_corruption(spark):
    rng = random.Random(0)
    archives = {}
    expected = set()
    for name in map(str, range(25)):
        originals = [
            record(number, prose(number, rng.randint(1, 60)).encode())
            for number in range(40)
        ]
        copies = {replica: list(originals) for replica in "abc"}
        for number in rng.sample(range(0, 40, 2), rng.randint(0, 6)):
            copies[rng.choice("abc")][number] = flip_bit(
                originals[number], rng.randrange(len(originals[number]))
            )
        archives[name] = {
            replica: b"".join(records) for replica, records in copies.items()
        }
        expected |= {
            (
                name,
                replica,
                "altered",
                sum(map(len, originals[:number])),
                f"<{number:03d}>",
            )
            for replica, records in copies.items()
            for number in range(40)
            if records[number] != originals[number]
        }
    assert collect_faults(audit(spark, archives)) == expected


def test_two_replica_tie_prefers_first_unless_malformed(spark):
    bad_payload = {"a": INTACT_ARCHIVE, "b": flip_bit(INTACT_ARCHIVE, 90)}
    bad_header = {"a": flip_bit(INTACT_ARCHIVE, 0), "b": INTACT_ARCHIVE}
    report = audit(spark, {"silent": bad_payload, "visible": bad_header}, "ab")
    assert collect_faults(report) == {
        ("silent", "b", "altered", 0, "<000>"),
        ("visible", "a", "altered", 0, "<000>"),
    }


def test_traversal_skips_subtrees_with_matching_digests(spark):
    rows = [
        ("a", "x", INTACT_ARCHIVE),
        ("b", "x", flip_bit(INTACT_ARCHIVE, 31 * RECORD_SIZE + 90)),
    ]
    forest = MerkleForest.build(
        archive_records(frame(spark, rows, ARCHIVE_SCHEMA)), leaf_bytes=500, fan_out=3
    )
    assert [level.count() // 2 for level in forest.levels] == [19, 7, 3, 1]
    # Tamper with a leaf whose parent digests match: it goes undetected only if the traversal skips it.
    tampered_digest = when(col("node") == 0, col("replica").cast("binary")).otherwise(
        col("digest")
    )
    forest.levels[0] = forest.levels[0].withColumn("digest", tampered_digest)
    assert forest.differing_leaves(["a", "b"]).collect() == [
        ("x", 31 * RECORD_SIZE // 500)
    ]


@pytest.mark.parametrize("only_spark_reads", [False, True])
def test_audits_directories_of_gzipped_files(spark, tmp_path, only_spark_reads):
    members = [gzip.compress(record(number), mtime=0) for number in range(5)]
    for replica in "ab":
        (tmp_path / replica / "day 1").mkdir(parents=True)
        content = (
            flip_bit(b"".join(members), len(members[0]) + 40)
            if replica == "a"
            else b"".join(members)
        )
        (tmp_path / replica / "day 1" / "x.warc.gz").write_bytes(content)
    if only_spark_reads:
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.replicas.link./all", tmp_path.as_uri()
        )
        records = read_replicas(
            spark, {name: f"viewfs://replicas/all/{name}" for name in "ab"}
        )
    else:
        records = read_replicas(
            spark,
            {"a": str(tmp_path / "a"), "b": (tmp_path / "b").as_uri()},
            whole_bytes=0,
        )
    report = audit_replicas(records, ["a", "b"]).collect()
    assert collect_faults(report) == {
        ("day 1/x.warc.gz", "a", "altered", len(members[0]), "<001>")
    }


def test_edge_case_rows(spark):
    rows = [
        ("a", "x", record(0)),
        ("a", "x", record(0)),
        ("b", "x", None),
        (None, "x", b"?"),
        ("a", None, b"?"),
    ]
    rows += [("z", "x", b"?"), ("a", "empty", b""), ("b", "empty", b"")]
    archives = frame(spark, rows, ARCHIVE_SCHEMA).withColumn("digest", lit("clash"))
    report = audit_replicas(
        archive_records(archives).withColumn("node", lit("clash")), ["a", "b"]
    ).collect()
    assert len(report) == 4 and collect_faults(report) == {
        ("x", "b", "altered", 0, "<000>")
    }
    assert audit(spark, {}) == []
