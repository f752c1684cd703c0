"""Streaming ingestion and validation of event CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from readnext.operators.ingest import (
    BAD_SHAPE,
    get_data_lines,
    get_header_lines,
    parse_event_lines,
)
from readnext.sources.site import SCHEMAS
from readnext.sources.tables import Table
from readnext.stores.inbox import Inbox
from readnext.streaming.job import StreamJob


class EventIngestJob(StreamJob):
    """Loads lines into an inbox exactly once, buffering any that arrive before their file's header."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.inbox = Inbox.for_events(spark, job_dir)
        self.headers = Table(spark, f"{job_dir}/headers", SCHEMAS["interaction_lines"])
        self.waiting = Table(spark, f"{job_dir}/waiting", SCHEMAS["interaction_lines"])

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.headers.append(get_header_lines(batch_df), batch_id)
        pending_lines = self.waiting.read(before=batch_id).unionByName(batch_df)
        # File IDs increase over time, so Parquet predicate pushdown on this range skips the headers of earlier files.
        in_file_range = col("file_id").between(
            *pending_lines.agg(F.min("file_id"), F.max("file_id")).first()
        )
        headers = get_header_lines(self.headers.read().where(in_file_range))
        data_lines = get_data_lines(pending_lines)
        self.inbox.load(
            parse_event_lines(data_lines.join(headers, "file_id", "left_semi"), headers)
        )
        self.waiting.replace(data_lines.join(headers, "file_id", "left_anti"), batch_id)

    def read(self) -> DataFrame:
        """Return every line with its status. Buffered lines have no header yet and are reported as ``BAD_SHAPE``."""
        buffered_lines = self.waiting.read().select(
            *self.inbox.key, lit(BAD_SHAPE).alias("status")
        )
        return self.inbox.read().unionByName(buffered_lines, allowMissingColumns=True)
