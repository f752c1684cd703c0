"""Landing zone for parsed CSV records: a typed table for valid records and a quarantine table for invalid ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, xxhash64

from readnext.operators.ingest import (
    ARTICLE_FIELDS,
    EVENT_FIELDS,
    STATUS_OK,
    Field,
    get_data_lines,
    get_header_lines,
    parse_article_files,
    parse_article_records,
    parse_event_lines,
)
from readnext.scratch import cached
from readnext.sources.deliveries import Manifest, read_csv_lines, read_csv_records
from readnext.sources.site import read_table
from readnext.sources.tables import Table


class Inbox:
    """A landing folder with ``accepted`` and ``quarantine`` tables and a ``manifest`` of files read from CSV folders.

    Records are keyed by file id and line or record number.
    """

    def __init__(
        self, spark: SparkSession, folder: str, unit: str, fields: Sequence[Field]
    ) -> None:
        self.key = ["file_id", f"{unit}_no"]
        self._values = [field.name for field in fields]
        self._text = f"{unit}_text"
        key_schema = f"file_id bigint, {unit}_no int"
        value_schema = ", ".join(f"{field.name} {field.type}" for field in fields)
        self.accepted = Table(
            spark, f"{folder}/accepted", f"{key_schema}, {value_schema}"
        )
        self.quarantine = Table(
            spark,
            f"{folder}/quarantine",
            f"{key_schema}, status string, {self._text} string",
        )
        self.manifest = Manifest(spark, f"{folder}/manifest")

    @classmethod
    def for_events(cls, spark: SparkSession, folder: str) -> Inbox:
        """Create an inbox for the output of ``parse_event_lines``."""
        return cls(spark, folder, "line", EVENT_FIELDS)

    @classmethod
    def for_articles(cls, spark: SparkSession, folder: str) -> Inbox:
        """Create an inbox for the output of ``parse_article_files``."""
        return cls(spark, folder, "record", ARTICLE_FIELDS)

    def load(self, parsed_df: DataFrame) -> None:
        """Append records not yet in either table. Fail the whole load if one is redelivered with different content."""
        is_valid = col("status") == STATUS_OK
        delta_df = self._new_or_changed(parsed_df)
        with cached(delta_df):
            valid_count, invalid_count, changed_file_id = delta_df.agg(
                count_if(is_valid), count_if(~is_valid), F.min("changed_file")
            ).first()
            if changed_file_id is not None:
                raise ValueError(
                    f"file {changed_file_id} was delivered again with different records"
                )
            if valid_count:
                self.accepted.append(
                    delta_df.where(is_valid).select(*self.key, *self._values)
                )
            if invalid_count:
                self.quarantine.append(
                    delta_df.where(~is_valid).select(*self.key, "status", self._text)
                )

    def read(self) -> DataFrame:
        """Return all loaded records with their ``status``. Value columns are null for quarantined records."""
        return self._stored().drop(self._text)

    def _stored(self) -> DataFrame:
        accepted_df = self.accepted.read().select(
            *self.key, lit(STATUS_OK).alias("status"), *self._values
        )
        return accepted_df.unionByName(self.quarantine.read(), allowMissingColumns=True)

    def _new_or_changed(self, parsed_df: DataFrame) -> DataFrame:
        if self.accepted.version() is None and self.quarantine.version() is None:
            return parsed_df.withColumn("changed_file", lit(None).cast("bigint"))
        # File ids increase over time, so predicate pushdown on this range skips nearly all stored Parquet data.
        min_file_id, max_file_id = parsed_df.agg(
            F.min("file_id"), F.max("file_id")
        ).first()
        content_hash = when(
            col("status") == STATUS_OK, xxhash64(*self._values)
        ).otherwise(xxhash64(self._text))
        stored_hashes = (
            self._stored()
            .where(col("file_id").between(min_file_id, max_file_id))
            .select(*self.key, content_hash.alias("stored"))
        )
        delta_df = parsed_df.join(stored_hashes, self.key, "left").where(
            ~content_hash.eqNullSafe(col("stored"))
        )
        return delta_df.withColumn(
            "changed_file", when(col("stored").isNotNull(), col("file_id"))
        )


def load_events(
    spark: SparkSession, data_dir: str, folder: str, csv_folder: str | None
) -> Inbox:
    """Incrementally load the ``delivered_events`` inbox from ``csv_folder``, or from ``interaction_lines`` if unset."""
    inbox = Inbox.for_events(spark, f"{folder}/delivered_events")
    if csv_folder:
        lines = read_csv_lines(csv_folder, inbox.manifest)
    else:
        lines = read_table(spark, data_dir, "interaction_lines")
    inbox.load(parse_event_lines(get_data_lines(lines), get_header_lines(lines)))
    return inbox


def load_articles(
    spark: SparkSession, data_dir: str, folder: str, csv_folder: str | None
) -> Inbox:
    """Incrementally load the ``delivered_articles`` inbox from ``csv_folder``, or from ``article_files`` if unset."""
    inbox = Inbox.for_articles(spark, f"{folder}/delivered_articles")
    if csv_folder:
        inbox.load(parse_article_records(read_csv_records(csv_folder, inbox.manifest)))
    else:
        inbox.load(parse_article_files(read_table(spark, data_dir, "article_files")))
    return inbox
