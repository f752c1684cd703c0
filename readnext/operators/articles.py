"""Build the article catalogue from the article event log and collect stop words for its text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, struct, zeroifnull

from readnext.operators.ranking import get_latest_by_key

CONTENT_SHARED = "CONTENT SHARED"
PAGE_COLUMNS = ["url", "title", "body", "lang"]
# The two languages that have stop words, word vectors and reading preferences.
LANGUAGES = ("en", "pt")
MAX_STOP_WORDS = 50_000

StopWords = dict[str, frozenset[str]]


def shares(articles: DataFrame) -> DataFrame:
    """Filter the article log to share events. A removal event does not retract an earlier share."""
    return articles.where(col("event_type") == CONTENT_SHARED)


def get_latest_articles(articles: DataFrame) -> DataFrame:
    """Return the catalogue: ``(item_id, seq, url, title, body, lang)`` from each item's latest share event."""
    return get_latest_by_key(
        shares(articles).select("item_id", "seq", *PAGE_COLUMNS), ["item_id"], "seq"
    )


def get_article_languages(articles: DataFrame) -> DataFrame:
    """Return the catalogue's ``(item_id, seq, lang)`` without reading the text columns."""
    return get_latest_by_key(
        shares(articles).select("item_id", "seq", "lang"), ["item_id"], "seq"
    )


def find_new_articles(incoming: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the latest share event of each item in the parsed incoming files that has none in the article log."""
    new_shares = shares(incoming).join(
        shares(articles).select("item_id").distinct(), "item_id", "left_anti"
    )
    return get_latest_by_key(
        new_shares, ["item_id"], struct("file_id", "record_no")
    ).select("item_id", *PAGE_COLUMNS)


def find_unknown_items(ratings: DataFrame, articles: DataFrame) -> DataFrame:
    """Return rated items that have no share event, with rating counts and whether they appear in the log at all."""
    rating_counts = ratings.groupBy("item_id").agg(
        count_if(~col("is_test")).alias("train_ratings"),
        count_if("is_test").alias("test_ratings"),
    )
    share_counts = articles.groupBy("item_id").agg(
        count_if(col("event_type") == CONTENT_SHARED).alias("shares")
    )
    never_shared = rating_counts.join(share_counts, "item_id", "left").where(
        zeroifnull("shares") == 0
    )
    return never_shared.select(
        *rating_counts.columns, col("shares").isNotNull().alias("logged")
    )


def collect_stop_words(
    stop_words: DataFrame, languages: Sequence[str] = LANGUAGES
) -> StopWords:
    """Collect each language's stop words to the driver, so an expression can filter tokens without a join."""
    distinct_words = (
        stop_words.where(col("lang").isin(list(languages)))
        .select("lang", "word")
        .distinct()
    )
    rows = distinct_words.limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"expected at most {MAX_STOP_WORDS} stop words")
    return {
        language: frozenset(row.word for row in rows if row.lang == language)
        for language in languages
    }
