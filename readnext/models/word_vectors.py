"""Word vectors learned from a catalogue by latent semantic analysis (Deerwester et al., 1990).

This reuses the rating SVD, treating articles as users and words as items. Unlike Spark's Word2Vec, it is deterministic,
loses no accuracy with more partitions, and needs no limit on the vocabulary size.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    log,
    log1p,
    sqrt,
    transform,
    xxhash64,
)

from readnext.models.matrix import RatingMatrix
from readnext.models.svd import truncated_svd
from readnext.scratch import settle, temporary

DIMENSIONS = 48
MIN_ARTICLES = 2


def train_word_vectors(
    texts: DataFrame, dimensions: int = DIMENSIONS, min_articles: int = MIN_ARTICLES
) -> DataFrame:
    """Return ``(token, articles, embedding)`` for words in at least ``min_articles`` of the ``(item_id, words)`` rows.

    Each vector is scaled by its word's IDF, so the unweighted mean over a text is its TF-IDF vector in topic space.
    The result is materialised eagerly. Each intermediate article-word table is deleted once the next is materialised.
    """
    with ExitStack() as temp_tables:
        texts = temp_tables.enter_context(temporary(texts.select("item_id", "words")))
        num_articles = texts.count()
        tokens = texts.select("item_id", explode("words").alias("token"))
        with temp_tables.pop_all():
            term_counts = temp_tables.enter_context(
                temporary(tokens.groupBy("item_id", "token").count())
            )
        doc_freq = (
            term_counts.groupBy("token")
            .agg(count("*").alias("articles"))
            .where(col("articles") >= min_articles)
        )
        idf = log((1 + num_articles) / col("articles"))
        vocabulary = settle(
            doc_freq.withColumns({"word_id": xxhash64("token"), "idf": idf})
        )

        tfidf = log1p("count") * col("idf")
        l2_norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("item_id")))
        cells = term_counts.join(vocabulary, "token").select(
            "item_id", "word_id", tfidf / l2_norm
        )
        with temp_tables.pop_all():
            ratings = temp_tables.enter_context(
                temporary(cells.toDF("user_id", "item_id", "rating"))
            )
        # Sweeps read only the matrix's blocks, so the ratings table can be deleted after this.
        matrix = RatingMatrix.of(ratings)
    if not matrix.items:
        return vocabulary.select(
            "token", "articles", array().cast("array<float>").alias("embedding")
        )

    _, singular_vectors = truncated_svd(matrix, dimensions)
    embedding = transform("vector", lambda value: (value * col("idf")).cast("float"))
    vectors = matrix.item_vectors(singular_vectors).withColumnRenamed(
        "item_id", "word_id"
    )
    return settle(
        vocabulary.join(vectors, "word_id").select(
            "token", "articles", embedding.alias("embedding")
        )
    )
