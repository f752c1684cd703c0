"""An article catalogue that is updated incrementally from delivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from readnext.operators.articles import PAGE_COLUMNS, shares
from readnext.operators.ranking import get_latest_by_key
from readnext.sources.tables import KeyedTable, Table

_RECORD_ID_TYPE = "struct<file_id: bigint, record_no: int>"


class CatalogueStore:
    """A store of each article's current page, source ``record`` id and the type of ``change`` that record made."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        page_schema = ", ".join(f"{name} string" for name in PAGE_COLUMNS)
        schema = (
            f"item_id bigint, {page_schema}, change string, record {_RECORD_ID_TYPE}"
        )
        self._articles = KeyedTable(spark, path, schema, ["item_id"])

    def start_from(self, catalogue: DataFrame) -> None:
        """Seed the store with ``catalogue``, unless it already has a committed version."""
        if self._articles.version() is None:
            metadata_columns = {
                "change": lit("unchanged"),
                "record": lit(None).cast(_RECORD_ID_TYPE),
            }
            self._articles.upsert(
                catalogue.select("item_id", *PAGE_COLUMNS).withColumns(
                    metadata_columns
                ),
                0,
            )

    def merge(self, source: Table) -> None:
        """Upsert the share events appended to ``source`` since the last merge.

        Each article keeps the record with the highest ``(file_id, record_no)``, even if files arrive out of order.
        """
        start_version = self._articles.version() or 0
        latest_version = source.version()
        if latest_version is None or latest_version < start_version:
            return
        records = shares(source.read(since=start_version)).select(
            "item_id", *PAGE_COLUMNS, struct("file_id", "record_no").alias("record")
        )
        existing = self._articles.read(
            matching=records.select("item_id").distinct()
        ).select(
            "item_id",
            col("record").alias("stored_record"),
            lit("replaced").alias("change"),
        )
        updates = (
            get_latest_by_key(records, ["item_id"], "record")
            .join(existing, "item_id", "left")
            .where(
                col("stored_record").isNull() | (col("record") > col("stored_record"))
            )
            .select(
                "item_id",
                *PAGE_COLUMNS,
                coalesce("change", lit("inserted")).alias("change"),
                "record",
            )
        )
        self._articles.upsert(updates, latest_version + 1)

    def read(self) -> DataFrame:
        """Return ``(item_id, url, title, body, lang, change)`` for every article."""
        return self._articles.read().drop("record")
