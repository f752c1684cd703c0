"""The input tables of an article-sharing site and their declared schemas."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from readnext.session import apply_defaults

SCHEMAS = {
    "interactions": (
        "seq bigint, ts bigint, event_type string, item_id bigint, user_id bigint, session_id bigint, "
        "user_agent string, user_region string, user_country string"
    ),
    "articles": (
        "seq bigint, ts bigint, event_type string, item_id bigint, author_id bigint, author_session_id bigint, "
        "url string, title string, body string, lang string"
    ),
    "interaction_lines": "file_id bigint, line_no int, line_text string",
    "article_files": "file_id bigint, csv_text string",
    "stop_words": "lang string, word string",
    "word_vectors": "token string, embedding array<float>",
    "feature_shards": "example_id bigint, shard int, features array<double>, strength int",
    "supplied_lists": "user_id bigint, ranker string, item_ids array<bigint>",
    "supplied_truth": "user_id bigint, item_ids array<bigint>",
    "supplied_scores": "user_id bigint, batch_id bigint, scores array<double>",
    "score_batches": "batch_id bigint, item_ids array<bigint>",
}


class TableState(NamedTuple):
    """File system metadata for a table. It changes whenever the table is appended to or overwritten."""

    is_folder: bool
    files: int
    bytes: int
    modified: int


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which is either a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def table_state(spark: SparkSession, data_dir: str, name: str) -> TableState:
    """Return an input table's current file system metadata without reading its data."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    status = file_system.getFileStatus(path)
    summary = file_system.getContentSummary(path)
    return TableState(
        status.isDirectory(),
        summary.getFileCount(),
        summary.getLength(),
        status.getModificationTime(),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    apply_defaults(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
