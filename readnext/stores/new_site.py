"""Bootstrap a new site from raw CSV logs."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from readnext.operators.ingest import (
    get_data_lines,
    get_header_lines,
    parse_article_records,
    parse_event_lines,
)
from readnext.operators.ranking import with_row_number, union_with_label
from readnext.sources.deliveries import read_csv_lines, read_csv_records
from readnext.sources.site import SCHEMAS, table_path
from readnext.stores.inbox import Inbox

# Maps language codes to the names of Spark's built-in stop word lists.
BUNDLED_STOP_LISTS = {"en": "english", "pt": "portuguese"}


def create_site(
    spark: SparkSession, data_dir: str, events_csv: str, articles_csv: str
) -> DataFrame:
    """Import a new site's interactions and articles from CSV files or directories, and return record counts by status.

    ``seq`` is assigned in record order. Invalid records are quarantined under ``imported``, and the stop words table
    is populated from Spark's defaults. Fails if any of the three tables already exists.
    """
    events_inbox = Inbox.for_events(spark, f"{data_dir}/imported/interactions")
    articles_inbox = Inbox.for_articles(spark, f"{data_dir}/imported/articles")
    lines = read_csv_lines(events_csv, events_inbox.manifest)
    events_inbox.load(parse_event_lines(get_data_lines(lines), get_header_lines(lines)))
    articles_inbox.load(
        parse_article_records(read_csv_records(articles_csv, articles_inbox.manifest))
    )
    inboxes = {"interactions": events_inbox, "articles": articles_inbox}
    for name, inbox in inboxes.items():
        with_row_number(inbox.accepted.read(), inbox.key, "seq").drop(
            *inbox.key
        ).write.parquet(table_path(data_dir, name))

    stop_words = [
        (language, word)
        for language, name in BUNDLED_STOP_LISTS.items()
        for word in StopWordsRemover.loadDefaultStopWords(name)
    ]
    spark.createDataFrame(stop_words, SCHEMAS["stop_words"]).write.parquet(
        table_path(data_dir, "stop_words")
    )
    return union_with_label(
        {
            name: inbox.read().groupBy("status").count()
            for name, inbox in inboxes.items()
        },
        "table",
    )
