"""Article and user embeddings, computed by averaging word vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode_outer,
    expr,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from readnext.functions.text import concat_text_fields, tokenize, remove_stop_words
from readnext.operators.articles import LANGUAGES, StopWords
from readnext.operators.skew import SkewedKeys, broadcast_if_small, with_running_totals
from readnext.scratch import settle, temporary

# A user's document concatenates the articles rated above the threshold and is truncated to the character limit.
STRONG_RATING_THRESHOLD = 2
MAX_DOCUMENT_CHARS = 999_900


@dataclass(frozen=True)
class WordVectors:
    """A ``(token, embedding)`` lookup table of known size."""

    table: DataFrame
    dimensions: int

    @classmethod
    def of(cls, table: DataFrame) -> WordVectors:
        """Wrap the table, validating that all vectors have the same dimension and broadcasting it if small."""
        length = size("embedding")
        vocab_size, min_dim, max_dim = table.agg(
            count("*"), F.min(length), F.max(length)
        ).first()
        if min_dim != max_dim:
            raise ValueError(
                f"word vectors have between {min_dim} and {max_dim} dimensions"
            )
        dimensions = max_dim or 0
        return cls(
            broadcast_if_small(table, vocab_size * (64 + 8 * dimensions)), dimensions
        )

    def embed(self, texts: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the mean ``vector`` and ``matched`` count of each key's ``words``, dropping keys with no match."""
        token_vectors = texts.select(*key, explode_outer("words").alias("token")).join(
            self.table, "token"
        )
        return self.average(
            token_vectors.select(*key, col("embedding").alias("vector")), key, lit(1)
        )

    def average(self, df: DataFrame, key: Sequence[str], weight: Column) -> DataFrame:
        """Return the weighted mean ``vector`` per key, with the total weight as ``matched``."""
        mean_exprs = (
            f"sum(weight * double(vector[{i}])) / sum(weight)"
            for i in range(self.dimensions)
        )
        vector = expr(f"cast(array({', '.join(mean_exprs)}) as array<double>)")
        weighted = df.withColumn("weight", weight)
        return weighted.groupBy(*key).agg(
            vector.alias("vector"), F.sum("weight").alias("matched")
        )


def tokenise_for_embedding(
    catalogue: DataFrame, stop_words: StopWords, languages: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Tokenise each article's title and body and remove stop words, returning ``(item_id, lang, words)``.

    Articles in the first of the two languages use its stop words; all others use those of the second.
    """
    primary_lang, fallback_lang = languages
    words = tokenize(concat_text_fields("title", "body"))
    cleaned = when(
        col("lang") == primary_lang, remove_stop_words(words, stop_words[primary_lang])
    )
    cleaned = cleaned.otherwise(remove_stop_words(words, stop_words[fallback_lang]))
    return catalogue.select("item_id", "lang", cleaned.alias("words"))


def embed_articles(
    catalogue: DataFrame,
    stop_words: StopWords,
    word_vectors: WordVectors,
    languages: Sequence[str] = LANGUAGES,
) -> DataFrame:
    """Return ``(item_id, vector)`` for articles in the given languages with at least one in-vocabulary word."""
    supported = catalogue.where(col("lang").isin(list(languages)))
    return word_vectors.embed(
        tokenise_for_embedding(supported, stop_words, languages), ["item_id"]
    ).select("item_id", "vector")


def filter_strong_ratings(
    ratings: DataFrame, threshold: float = STRONG_RATING_THRESHOLD
) -> DataFrame:
    """Keep ratings above ``threshold``, which indicate strong interest."""
    return ratings.where(col("rating") > threshold)


def build_user_documents(
    train: DataFrame,
    catalogue: DataFrame,
    threshold: float = STRONG_RATING_THRESHOLD,
    max_chars: int = MAX_DOCUMENT_CHARS,
) -> DataFrame:
    """Concatenate the bodies of each user's strongly rated articles, prefixing each with a space.

    Returns ``(user_id, strong_items, chars, document)``. Text is truncated before aggregation, so at most
    ``max_chars`` characters are collected per user.
    """
    excerpts = settle(
        _compute_excerpt_lengths(train, catalogue, threshold, max_chars)
    ).join(catalogue, "item_id", "left")
    excerpt_struct = struct("item_id", concat(lit(" "), _excerpt_text()).alias("text"))
    documents = excerpts.groupBy("user_id").agg(
        array_join(sort_array(collect_list(excerpt_struct))["text"], "").alias(
            "document"
        )
    )
    users = train.groupBy("user_id").agg(
        count_if(col("rating") > threshold).alias("strong_items")
    )
    document = coalesce("document", lit(""))
    return users.join(documents.hint("merge"), "user_id", "left").select(
        "user_id",
        "strong_items",
        F.length(document).alias("chars"),
        document.alias("document"),
    )


def embed_users(
    train: DataFrame,
    catalogue: DataFrame,
    word_vectors: WordVectors,
    threshold: float = STRONG_RATING_THRESHOLD,
    max_chars: int = MAX_DOCUMENT_CHARS,
) -> DataFrame:
    """Return ``(user_id, vector)``: the mean word vector of each document from ``build_user_documents``.

    Stop words are included. The documents are never materialised: articles are space-separated, so each distinct
    excerpt is embedded once, however many users read it. A user's vector is the mean of the excerpt vectors weighted
    by matched word count. The result is computed eagerly, and no intermediate data stays on disk.
    """
    excerpt_key = ["item_id", "kept_chars"]
    with temporary(
        _compute_excerpt_lengths(train, catalogue, threshold, max_chars)
    ) as excerpts:
        # Force a shuffle, even for a small catalogue, so that tasks are sized by the amount of text to tokenise.
        texts = (
            excerpts.select(*excerpt_key)
            .distinct()
            .join(catalogue.hint("merge"), "item_id")
        )
        with temporary(
            word_vectors.embed(
                texts.withColumn("words", tokenize(_excerpt_text())), excerpt_key
            )
        ) as embeddings:
            user_vectors = word_vectors.average(
                excerpts.join(embeddings, excerpt_key), ["user_id"], col("matched")
            )
            return settle(user_vectors.select("user_id", "vector"))


def components(vectors: DataFrame) -> DataFrame:
    """Explode dense vectors into long format, with one row of id, ``dimension`` and ``component`` per element."""
    return vectors.select(
        vectors.columns[0], posexplode("vector").alias("dimension", "component")
    )


def _compute_excerpt_lengths(
    train: DataFrame, catalogue: DataFrame, threshold: float, max_chars: int
) -> DataFrame:
    """Return ``(user_id, item_id, kept_chars)`` for articles starting within ``max_chars``, using body lengths only."""
    strong_ratings = filter_strong_ratings(train, threshold).select(
        "user_id", "item_id"
    )
    lengths = catalogue.select("item_id", F.length("body").alias("body_chars"))
    body_chars = zeroifnull("body_chars")
    skewed_users = SkewedKeys.of(strong_ratings, "user_id")
    bucket = skewed_users.quantile_band(strong_ratings, "item_id")
    with_totals = with_running_totals(
        strong_ratings.join(lengths, "item_id", "left"),
        skewed_users,
        ["item_id"],
        body_chars + 1,
        bucket,
    )
    kept_chars = least(body_chars, max_chars - (col("running") - body_chars))
    within_limit = with_totals.where(kept_chars >= 0)
    return within_limit.select(
        "user_id", "item_id", kept_chars.cast("int").alias("kept_chars")
    )


def _excerpt_text() -> Column:
    return coalesce("body", lit("")).substr(lit(1), col("kept_chars"))
