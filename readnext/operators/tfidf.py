"""TF-IDF article vectors and the user profiles built from them.

Text is tokenised in the JVM. Per-article term counting and vector averaging run on Arrow batches, since exploding to
one row per bigram, or per rating and term, would cost several times as much and add shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, log, when

from readnext.functions.text import concat_text_fields, tokenize, remove_stop_words
from readnext.functions.vectors import SPARSE_VECTOR, explode_sparse
from readnext.numeric.arrow import (
    with_buffered_output,
    coalesce_batches,
    vectors_to_matrix,
    matrix_to_vectors,
)
from readnext.numeric.sparse import SparseRows, sum_by_group, steps, normalise_rows
from readnext.operators.articles import StopWords
from readnext.operators.ranking import union_all
from readnext.operators.skew import (
    SkewedKeys,
    broadcast_if_small,
    hash_bucket,
    choose_task_count,
)
from readnext.operators.tiling import VectorStats, compute_vector_stats
from readnext.scratch import Workspace, settle, count_shuffle_passes
from readnext.session import run_concurrently

VOCABULARY_SIZE = 4_000
# Minimum and maximum fraction of articles that a vocabulary term may occur in.
MIN_DOCUMENT_FREQUENCY = 0.003
MAX_DOCUMENT_FREQUENCY = 0.5
HEADING_REPEATS = 2

# Minimum and maximum bytes of rated article vectors per task when building profiles.
_TASK_BYTES = 8 << 20, 128 << 20
_COMBINE_BYTES = 48 << 20
_COMBINE_CELLS = 1 << 19
# Term counting needs on the order of 100 bytes per word, so batches are split into chunks of about this many words.
_COUNTED_WORDS = 200_000


def tokenise_for_tfidf(
    catalogue: DataFrame, stop_words: StopWords, heading_repeats: int = HEADING_REPEATS
) -> DataFrame:
    """Return ``(item_id, words)``: tokens of two or more characters, excluding the stop words of all languages.

    The URL and title are repeated ``heading_repeats`` times before the body to boost their weight.
    """
    text = concat_text_fields(*["url", "title"] * heading_repeats, "body")
    words = remove_stop_words(
        tokenize(text, min_length=2), frozenset().union(*stop_words.values())
    )
    return catalogue.select("item_id", words.alias("words"))


def compute_term_frequencies(words: DataFrame) -> DataFrame:
    """Return ``(item_id, term, occurrences)`` for each article's unigrams and bigrams."""

    def explode_term_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_word_count(batches):
            terms, counts = _count_terms(batch["words"])
            item_ids = batch["item_id"].take(counts.cell_rows())
            yield pa.record_batch(
                {
                    "item_id": item_ids,
                    "term": terms.take(counts.slots),
                    "occurrences": counts.weights,
                }
            )

    return words.mapInArrow(
        with_buffered_output(explode_term_counts),
        "item_id bigint, term string, occurrences bigint",
    )


def build_vocabulary(
    words: DataFrame,
    size: int = VOCABULARY_SIZE,
    min_share: float = MIN_DOCUMENT_FREQUENCY,
    max_share: float = MAX_DOCUMENT_FREQUENCY,
) -> DataFrame:
    """Return ``(term, slot, article_count, occurrences, idf)`` for the ``size`` most frequent terms.

    Only terms with a document frequency between ``min_share`` and ``max_share`` qualify. Counts are pre-aggregated
    per batch and shuffled once. The result is computed eagerly and is a local table of at most ``size`` rows.
    """

    def pre_aggregate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_word_count(batches):
            terms, counts = _count_terms(batch["words"])
            occurrences = np.bincount(counts.slots, counts.weights).astype(np.int64)
            article_counts = np.bincount(counts.slots)
            yield pa.record_batch(
                {
                    "term": terms,
                    "article_count": article_counts,
                    "occurrences": occurrences,
                }
            )

    num_articles = words.count()
    min_count = math.ceil(Fraction(str(min_share)) * num_articles)
    max_count = math.floor(Fraction(str(max_share)) * num_articles)
    top_terms = (
        words.mapInArrow(
            with_buffered_output(pre_aggregate_counts),
            "term string, article_count bigint, occurrences bigint",
        )
        .groupBy("term")
        .agg(
            F.sum("article_count").alias("article_count"),
            F.sum("occurrences").alias("occurrences"),
        )
        .where(col("article_count").between(min_count, max_count))
        .orderBy(desc("occurrences"), "term")
        .limit(size)
        .toArrow()
    )
    indexed_terms = top_terms.sort_by("term").add_column(
        1, "slot", pa.array(range(len(top_terms)), pa.int32())
    )
    idf = log((1 + num_articles) / (1 + col("article_count"))) + 1
    return words.sparkSession.createDataFrame(indexed_terms).withColumn("idf", idf)


def article_vectors(words: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``(item_id, vector)``: L2-normalised sparse TF-IDF vectors over the vocabulary ``terms``.

    Articles with no vocabulary term get an empty vector. The vocabulary is bounded in size (see ``build_vocabulary``)
    and is shipped in the task closure, which avoids a shuffle.
    """
    vocabulary = terms.toArrow().sort_by("slot")
    vocabulary_terms = vocabulary["term"].combine_chunks()
    idf = vocabulary["idf"].to_numpy()

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_word_count(batches):
            batch_terms, counts = _count_terms(batch["words"])
            slots = (
                pc.index_in(batch_terms, vocabulary_terms)
                .fill_null(-1)
                .to_numpy()[counts.slots]
            )
            cells = np.flatnonzero(slots >= 0)
            cells = cells[np.argsort(slots[cells])]
            weights = counts.weights[cells] * idf[slots[cells]]
            matrix = SparseRows.from_cells(
                counts.cell_rows()[cells], slots[cells], weights, (len(batch), len(idf))
            )
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "vector": matrix_to_vectors(normalise_rows(matrix)),
                }
            )

    return words.mapInArrow(
        with_buffered_output(vectorise), f"item_id bigint, vector {SPARSE_VECTOR}"
    )


def build_user_profiles(train: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return ``(user_id, vector)``: the rating-weighted mean over each user's rated articles that have a vector.

    Vectors are partially aggregated before the shuffle and merged after it, so a highly active user emits only one
    partial mean per batch. A rating is tiny compared with the vector it joins to, so tasks are sized by vector bytes.
    The result is materialised eagerly, one batch of users at a time, and each batch releases its shuffle files.
    """
    spark = train.sparkSession
    (stats,), num_ratings, skewed_users = run_concurrently(
        spark,
        lambda: compute_vector_stats(vectors),
        train.count,
        lambda: SkewedKeys.of(train, "user_id"),
    )
    joined_bytes = stats.part(num_ratings).bytes
    num_batches = _count_user_batches(stats, num_ratings)
    num_tasks = choose_task_count(spark, joined_bytes / num_batches, *_TASK_BYTES)
    schema = f"user_id bigint, rating double, vector {SPARSE_VECTOR}"

    def build_batch_profiles(batch_index: int) -> DataFrame:
        batch_ratings = train.where(
            hash_bucket(num_batches, "user_id", lit("turn")) == batch_index
        )
        salted = skewed_users.flag(batch_ratings).repartition(
            num_tasks, "user_id", when(col("is_heavy"), col("item_id"))
        )
        joined = salted.join(
            broadcast_if_small(vectors, stats.bytes), "item_id"
        ).select("user_id", "rating", "vector")
        partial_means = joined.mapInArrow(
            with_buffered_output(_average_by_user), schema
        )
        by_user = partial_means.repartition(num_tasks, "user_id").sortWithinPartitions(
            "user_id"
        )
        means = by_user.mapInArrow(with_buffered_output(_average_by_user), schema)
        return settle(means.select("user_id", "vector"), joined_bytes)

    return union_all(map(build_batch_profiles, range(num_batches)))


def iter_profile_batches(
    train: DataFrame, vectors: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the ``build_user_profiles`` result and the ratings for each batch of users. A small site has one batch.

    Profiles are many times the size of the ratings. A batch's profiles are deleted when the next batch is requested,
    so anything derived from them must be materialised by then.
    """
    (stats,), num_ratings = run_concurrently(
        train.sparkSession, lambda: compute_vector_stats(vectors), train.count
    )
    for batch_index in range(num_batches := _count_user_batches(stats, num_ratings)):
        batch_ratings = train.where(
            hash_bucket(num_batches, "user_id", lit("share")) == batch_index
        )
        with Workspace() as workspace:
            profiles = build_user_profiles(batch_ratings, vectors)
        yield profiles, batch_ratings
        workspace.keep_only()


def explode_term_weights(vectors: DataFrame, terms: DataFrame) -> DataFrame:
    """Explode sparse vectors into one row of id, ``term`` and ``weight`` per stored value."""
    key = vectors.columns[0]
    cells = vectors.select(key, explode_sparse(col("vector")))
    return cells.join(broadcast(terms.select("slot", "term")), "slot").select(
        key, "term", "weight"
    )


def _count_user_batches(stats: VectorStats, num_ratings: int) -> int:
    """Return the number of user batches.

    Every batch transfers all vectors, so the count is capped to keep that cost within that of the joined ratings.
    """
    return min(
        count_shuffle_passes(stats.part(num_ratings).bytes),
        max(1, num_ratings // max(1, stats.vectors)),
    )


def _split_by_word_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at article boundaries into chunks of about ``_COUNTED_WORDS`` words."""
    for batch in batches:
        chunk_ids = batch["words"].value_lengths().to_numpy().cumsum() // _COUNTED_WORDS
        boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
        yield from (
            batch[start:stop]
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)])
        )


def _count_terms(words: pa.ListArray) -> tuple[pa.Array, SparseRows]:
    """Return the distinct unigrams and bigrams in a batch of articles, and the document-term count matrix."""
    encoded = words.flatten().dictionary_encode()
    unigrams = encoded.dictionary
    codes = encoded.indices.to_numpy().astype(np.int64)
    article_indices = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())

    bigram_starts = np.flatnonzero(article_indices[:-1] == article_indices[1:])
    bigrams = pa.array(
        codes[bigram_starts] * len(unigrams) + codes[bigram_starts + 1]
    ).dictionary_encode()
    first_words, second_words = (
        unigrams.take(code)
        for code in np.divmod(bigrams.dictionary.to_numpy(), len(unigrams))
    )
    terms = pa.concat_arrays(
        [
            unigrams,
            pc.binary_join_element_wise(
                first_words, second_words, pa.scalar(" ", unigrams.type)
            ),
        ]
    )

    term_codes = np.r_[codes, len(unigrams) + bigrams.indices.to_numpy()]
    cells, counts = np.unique(
        np.r_[article_indices, article_indices[bigram_starts]] * len(terms)
        + term_codes,
        return_counts=True,
    )
    return terms, SparseRows.from_cells(
        *np.divmod(cells, len(terms)), counts, (len(words), len(terms))
    )


def _average_by_user(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield weighted mean vectors with their rating totals. Input sorted by user gives exactly one row per user."""
    carry_over: list[pa.Table] = []
    for table in coalesce_batches(batches, _COMBINE_BYTES):
        chunks = _iter_weighted_means(
            pa.concat_tables([*carry_over, table], promote_options="permissive")
        )
        del table
        means = next(chunks)
        for next_means in chunks:
            yield means
            means = next_means
        if len(means) > 1:
            yield means[:-1]
        carry_over = [pa.Table.from_batches([means[-1:]])]
    for last in carry_over:
        yield from last.to_batches()


def _iter_weighted_means(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield per-user weighted means in chunks to bound memory, as the full result can be as large as the input."""
    user_ids, user_indices = np.unique(table["user_id"].to_numpy(), return_inverse=True)
    ratings = table["rating"].to_numpy()
    vectors = vectors_to_matrix(table["vector"])
    totals = np.bincount(user_indices, ratings)
    weights = ratings / totals[user_indices]
    order = np.argsort(user_indices, kind="stable")
    offsets = np.r_[0, np.bincount(user_indices).cumsum()]

    for chunk in steps(len(user_ids), _COMBINE_CELLS // max(1, vectors.shape[1])):
        rows = order[offsets[chunk.start] : offsets[chunk.stop]]
        sums = sum_by_group(
            vectors[rows],
            user_indices[rows] - chunk.start,
            len(user_ids[chunk]),
            weights[rows],
        )
        means = matrix_to_vectors(SparseRows.from_dense(sums))
        yield pa.record_batch(
            {"user_id": user_ids[chunk], "rating": totals[chunk], "vector": means}
        )
