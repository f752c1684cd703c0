"""Streaming jobs that incrementally update tables from the articles stream."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from readnext.operators.articles import LANGUAGES, PAGE_COLUMNS, StopWords, shares
from readnext.operators.embeddings import WordVectors, embed_articles
from readnext.operators.events import valid_events
from readnext.operators.language import with_preference
from readnext.operators.ranking import union_all
from readnext.operators.ratings import USER_ITEM_KEY
from readnext.operators.skew import hash_bucket
from readnext.scratch import cached
from readnext.sources.tables import KeyedTable
from readnext.streaming.job import ContributionsJob, StreamJob, start_query
from readnext.streaming.replay import BATCH_BYTES
from readnext.streaming.state import winning_shares

# Number of salted state store keys per article's readers. A job cannot resume from a checkpoint if this changes.
READER_SALT_BUCKETS = 32
# A stateful Python operator holds one pandas DataFrame per row of an Arrow batch, each many times the size of its text.
PAGES_PER_ARROW_BATCH = 1_000

_ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
_start_lock = threading.Lock()

_LANGUAGE_BY_COUNT_COLUMN = {f"{language}_items": language for language in LANGUAGES}
_COUNT_SCHEMA = ", ".join(f"{name} bigint" for name in _LANGUAGE_BY_COUNT_COLUMN)


class ArticleEmbeddingsJob(StreamJob):
    """Maintains the embedding of each article's latest share. A share that cannot be embedded clears the vector."""

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        stop_words: StopWords,
        word_vectors: WordVectors,
    ) -> None:
        super().__init__(spark, job_dir)
        schema = "item_id bigint, seq bigint, vector array<double>"
        self.vectors = KeyedTable(spark, f"{job_dir}/vectors", schema, ["item_id"])
        self._stop_words = stop_words
        self._word_vectors = word_vectors

    def start(self, articles: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job with a capped Arrow batch size, then restore the session config. The query keeps its own copy."""
        conf = articles.sparkSession.conf
        with _start_lock:
            original_batch_size = conf.get(_ARROW_BATCH_SIZE_CONF)
            if not 0 < int(original_batch_size) <= PAGES_PER_ARROW_BATCH:
                conf.set(_ARROW_BATCH_SIZE_CONF, PAGES_PER_ARROW_BATCH)
            try:
                return super().start(articles, every=every)
            finally:
                conf.set(_ARROW_BATCH_SIZE_CONF, original_batch_size)

    def transform(self, articles: DataFrame) -> DataFrame:
        return winning_shares(shares(articles).select("item_id", "seq", *PAGE_COLUMNS))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            embeddings = embed_articles(batch_df, self._stop_words, self._word_vectors)
            self.vectors.upsert(
                batch_df.select("item_id", "seq").join(embeddings, "item_id", "left"),
                batch_id,
            )

    def read(self) -> DataFrame:
        return (
            self.vectors.read()
            .where(col("vector").isNotNull())
            .select("item_id", "vector")
        )


class LanguagePreferenceJob(ContributionsJob):
    """Maintains each user's language preference from events and articles that may arrive out of order.

    The first query (``moves_query``) turns shares into deltas: +1 for an article's new language and -1 for its previous
    one. The second is a stream-stream join of those deltas with distinct user-item pairs. Each pair matches each delta
    of its article exactly once, regardless of arrival order, so a user's deltas sum to their per-language item counts.
    """

    schema = f"user_id bigint, {_COUNT_SCHEMA}"
    output_mode = "append"
    moves_query: StreamingQuery | None = None

    def start(
        self, interactions: DataFrame, articles: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start both queries and return the join query. To stop a polling job, also stop ``moves_query``."""
        current_lang = col("lang")
        previous_lang = col("previous_lang")
        delta_cols = (
            current_lang.eqNullSafe(lang).cast("long")
            - previous_lang.eqNullSafe(lang).cast("long")
            for lang in _LANGUAGE_BY_COUNT_COLUMN.values()
        )
        latest_shares = winning_shares(
            shares(articles).select("item_id", "seq", "lang")
        )
        writer = (
            latest_shares.select("item_id", *delta_cols)
            .toDF("item_id", *_LANGUAGE_BY_COUNT_COLUMN)
            .writeStream.format("parquet")
        )
        deltas_path = f"{self.folder}/moves"
        self.moves_query = start_query(
            writer.option("path", deltas_path), f"{self.folder}/moves_progress", every
        )
        if not every:
            self.moves_query.awaitTermination()
        reader = self.spark.readStream.schema(f"item_id bigint, {_COUNT_SCHEMA}")
        return super().start(
            interactions,
            reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(deltas_path),
            every=every,
        )

    def transform(self, interactions: DataFrame, deltas: DataFrame) -> DataFrame:
        pairs = valid_events(interactions).select(*USER_ITEM_KEY)
        salted_pairs = pairs.dropDuplicates().withColumn(
            "salt", hash_bucket(READER_SALT_BUCKETS, "user_id")
        )
        user_deltas = salted_pairs.join(
            deltas.withColumn("salt", explode(lit(list(range(READER_SALT_BUCKETS))))),
            ["item_id", "salt"],
        )
        return union_all(
            [
                user_deltas.select("user_id", *_LANGUAGE_BY_COUNT_COLUMN),
                pairs.select("user_id"),
            ]
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in _LANGUAGE_BY_COUNT_COLUMN)
        )

    def read(self) -> DataFrame:
        return with_preference(self.merge(self.table.read()))
