"""Parse WARC files (ISO 28500), uncompressed or gzipped per record, into records with byte ranges and digests.

Corruption must not hide later records, so every byte of a file belongs to exactly one row: either a well-formed record
or a corrupt byte range that extends to the next possible record start.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substr
from pyspark.sql.pandas.types import from_arrow_schema

from readnext.operators.ranking import union_with_label

RECORD_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "well_formed": pa.bool_(),
        "record_id": pa.string(),
        "digest": pa.binary(),
    }
)
WHOLE_FILE_BYTES = 256 << 20

_VERSION = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)
_RECORD_ID = re.compile(rb"\r\nwarc-record-id:[ \t]*([^\r]*)\r\n", re.IGNORECASE)
# Files and headers are read in chunks of this size.
_CHUNK_BYTES = 1 << 15
_BATCH_ROWS = 4_096


def archive_records(archives: DataFrame) -> DataFrame:
    """Parse WARC records from a DataFrame of ``replica``, ``archive`` and binary ``content``.

    Null or empty content produces a single empty, malformed record.
    """
    contents = archives.select("replica", "archive", coalesce("content", lit(b"")))
    return _parse_records(
        contents, lambda content: pa.BufferReader(content.as_buffer())
    )


def read_replicas(
    spark: SparkSession, folders: Mapping[str, str], whole_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the records of all files under each replica's folder, with ``archive`` set to the file's relative path.

    Spark loads files of up to ``whole_bytes`` fully into memory. Larger files, of any size, are streamed through Arrow
    file systems. For storage that only Spark can access, raise the limit to the largest file; Spark allows up to 2 GB.
    """

    def load_files(folder: str) -> DataFrame:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folder)
        )
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        qualified_path = (
            path.getFileSystem(spark._jsc.hadoopConfiguration())
            .makeQualified(path)
            .toString()
        )
        archive = substr("path", lit(len(qualified_path.rstrip("/")) + 2))
        return files.select(
            archive.alias("archive"),
            col("_metadata.file_path").alias("uri"),
            "length",
            "content",
        )

    def open_file(uri: pa.Scalar) -> pa.NativeFile:
        filesystem, path = FileSystem.from_uri(uri.as_py())
        return filesystem.open_input_file(path)

    files = union_with_label(
        {replica: load_files(folder) for replica, folder in folders.items()}, "replica"
    )
    streamed = _parse_records(
        files.where(col("length") > whole_bytes).select("replica", "archive", "uri"),
        open_file,
    )
    return archive_records(files.where(col("length") <= whole_bytes)).union(streamed)


def scan_records(
    file: pa.NativeFile,
) -> Iterator[tuple[int, int, bool, str | None, bytes]]:
    """Yield the offset, length, well-formed flag, record id and SHA-256 digest of each record or corrupt range."""
    offset, size = 0, file.size()
    while True:
        is_gzipped = _read(file, offset, offset + len(_GZIP_MAGIC)) == _GZIP_MAGIC
        record_end, record_id = (
            _parse_gzip_member if is_gzipped else _parse_plain_record
        )(file, offset)
        stop = record_end or _find_next_record_start(file, offset + 1)
        digest = hashlib.sha256()
        for start in range(offset, stop, _CHUNK_BYTES):
            digest.update(_read(file, start, stop))
        yield offset, stop - offset, bool(record_end), record_id, digest.digest()
        if (offset := stop) >= size:
            return


def _parse_records(
    archives: DataFrame, open_file: Callable[[pa.Scalar], pa.NativeFile]
) -> DataFrame:
    def scan_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for replica, archive, source in zip(*batch.columns):
                with open_file(source) as file:
                    archive_key = replica.as_py(), archive.as_py()
                    yield from (archive_key + record for record in scan_records(file))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = scan_archives(batches)
        while batch_rows := list(islice(records, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=RECORD_SCHEMA)

    return archives.mapInArrow(parse_partition, from_arrow_schema(RECORD_SCHEMA))


def _read(file: pa.NativeFile, start: int, stop: int | None = None) -> bytes:
    stop = min(start + _CHUNK_BYTES, file.size(), stop or file.size())
    return file.read_at(stop - start, start) if start < stop else b""


def _iter_chunks(file: pa.NativeFile, offset: int) -> Iterator[bytes]:
    return (_read(file, start) for start in range(offset, file.size(), _CHUNK_BYTES))


class _Header(NamedTuple):
    """The total record size and record id parsed from a WARC header. Either may be missing."""

    record_size: int | None = None
    record_id: str | None = None

    @classmethod
    def read(cls, chunks: Iterator[bytes]) -> _Header:
        """Parse a header of any length up to its terminating blank line, buffering only the last two chunks."""
        buf = b""
        consumed = 0
        length = None
        record_id = None
        for chunk in chunks:
            buf += chunk
            if not consumed and not _VERSION.startswith(buf[: len(_VERSION)]):
                break
            blank_line_pos = buf.find(_BLANK_LINE)
            end = len(buf) if blank_line_pos < 0 else blank_line_pos + len(_BLANK_LINE)
            length = length or _CONTENT_LENGTH.search(buf, 0, end)
            record_id = record_id or _RECORD_ID.search(buf, 0, end)
            if blank_line_pos >= 0:
                size = length and consumed + end + int(length[1]) + len(_BLANK_LINE)
                return cls(size, record_id and record_id[1].decode(errors="replace"))
            consumed = consumed + max(0, len(buf) - _CHUNK_BYTES)
            buf = buf[-_CHUNK_BYTES:]
        return cls()


def _parse_plain_record(
    file: pa.NativeFile, offset: int
) -> tuple[int | None, str | None]:
    """Return an uncompressed record's end offset (``None`` if malformed) and its id."""
    size, record_id = _Header.read(_iter_chunks(file, offset))
    is_terminated = (
        size
        and _read(file, offset + size - len(_BLANK_LINE), offset + size) == _BLANK_LINE
    )
    return offset + size if is_terminated else None, record_id


def _parse_gzip_member(
    file: pa.NativeFile, offset: int
) -> tuple[int | None, str | None]:
    """Return a gzip member's end offset and record id.

    The offset is ``None`` unless the member is complete, passes its checksum and contains a record.
    """
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def decompress_chunks() -> Iterator[bytes]:
        nonlocal offset
        with suppress(zlib.error):
            while not decompressor.eof and (chunk := _read(file, offset)):
                offset += len(chunk)
                yield decompressor.decompress(chunk)

    size, record_id = _Header.read(chunks := decompress_chunks())
    deque(chunks, maxlen=0)
    return (
        offset - len(decompressor.unused_data) if decompressor.eof and size else None
    ), record_id


def _find_next_record_start(file: pa.NativeFile, offset: int) -> int:
    for start in range(offset, file.size(), _CHUNK_BYTES - len(_VERSION)):
        if match := re.search(
            b"|".join(map(re.escape, (_VERSION, _GZIP_MAGIC))), _read(file, start)
        ):
            return start + match.start()
    return file.size()
