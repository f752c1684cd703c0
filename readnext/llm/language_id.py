"""Language identification by error-correcting output codes.

Each language has a codeword of +1/-1 bits. Each bit splits the languages in two and is predicted by a naive Bayes
classifier over hashed byte n-grams. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) selects the codeword with
the lowest loss, weighting each bit by its accuracy for that language, so a few bit errors are tolerated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, posexplode, sign

from readnext.llm.blocks import settle
from readnext.llm.sampling import bounded_sample
from readnext.llm.text import (
    GOLDEN_GAMMA,
    map_texts,
    offsets_to_run_ids,
    run_sums,
    to_bytes,
)
from readnext.numeric.arrow import to_list_array, matrix_to_vectors
from readnext.operators.skew import broadcast_if_small

UNDETERMINED = "und"
NGRAM_BYTES = (2, 3, 4)
BUCKET_BITS = 18

_SMOOTHING = 0.1
# Log-odds are averaged over a text's n-grams plus this many neutral ones, which lowers confidence for very short texts.
_NEUTRAL_NGRAMS = 10
# Up to this many languages, use an exhaustive code with one bit for every possible split.
_EXHAUSTIVE_LANGUAGES = 6
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, runner_up: string, ambiguous: boolean>"
)


@dataclass(frozen=True)
class LanguageCodebook:
    """A language classifier with a codeword and bit ``reliability`` per language, and n-gram ``weights`` per bit."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def identify(
        self, docs: DataFrame, *, text_column: str = "text", min_score_gap: float = 0.5
    ) -> DataFrame:
        """Add the ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` columns.

        A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_score_gap``. It depends only
        on the full text, so duplicate rows get the same result. Ties go to the language that sorts first. If the text
        is null or has no letters, or the model has no languages, the result is ``und`` with score 0, marked ambiguous.
        Existing columns with these four names are overwritten, and empty input gives an empty result.
        """
        prediction = map_texts(
            lambda texts: self._decode(texts, min_score_gap),
            _PREDICTION_SCHEMA,
            text_column,
        )
        fields = {
            name: col("lang_pred")[name]
            for name in ("lang_pred", "score", "runner_up", "ambiguous")
        }
        return docs.withColumn("lang_pred", prediction).withColumns(fields)

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return, for each text and bit, the mean log-odds per n-gram that the bit is positive."""
        buckets, offsets = _hash_ngrams(texts)
        sums = np.array(
            [run_sums(weights.take(buckets), offsets) for weights in self.weights]
        )
        return sums.reshape(-1, len(texts)).T / (
            np.diff(offsets)[:, None] + _NEUTRAL_NGRAMS
        )

    def shares(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's language probabilities as a softmax over the negated weighted losses."""
        losses = [
            (np.logaddexp(0, -margins * codeword) * reliability).sum(axis=1)
            for codeword, reliability in zip(self.codewords, self.reliability)
        ]
        exp_scores = np.exp(np.min(losses, axis=0) - losses).T
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)

    def _decode(self, texts: pa.Array, min_score_gap: float) -> pa.Array:
        # The first two columns are zero-probability placeholders for "no language" and "no runner-up".
        labels = pa.array([UNDETERMINED, None, *self.languages], pa.string())
        probs = np.zeros((len(texts), len(labels)))
        if self.languages:
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            probs[has_letter, 2:] = np.maximum(
                self.shares(self.margins(texts)), np.finfo(float).tiny
            )[has_letter]
        best, second = np.argsort(-probs, axis=1, kind="stable")[:, :2].T
        score, second_score = (
            probs[np.arange(len(texts)), indices] for indices in (best, second)
        )
        fields = {
            "lang_pred": labels.take(best),
            "score": score,
            "runner_up": labels.take(np.maximum(second, 1)),
            "ambiguous": score - second_score < min_score_gap,
        }
        return pa.record_batch(fields).to_struct_array()


def fit_language_code(
    docs: DataFrame,
    examples_per_language: int = 2_000,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageCodebook:
    """Fit a codebook on the full text of at most ``examples_per_language`` documents per language.

    The id is used only for sampling; rows with a null id or language are ignored. Only the model is collected to the
    driver: at most one count per language and bucket.
    """
    labeled_df = docs.select(id_column, language_column, text_column).toDF(
        "id", "language", "text"
    )
    sample_df = settle(
        bounded_sample(
            labeled_df.select("id", "language").dropna(),
            "id",
            examples_per_language,
            "language",
        )
    )
    train_df = settle(
        labeled_df.join(
            broadcast_if_small(sample_df, 64 * sample_df.count()),
            ["id", "language"],
            "left_semi",
        )
    )

    ngrams = map_texts(
        _count_ngrams, "array<struct<bucket: int, count: bigint>>", "text"
    )
    counts = (
        train_df.select("language", inline(ngrams))
        .groupBy("language", "bucket")
        .sum("count")
        .toArrow()
    )
    languages = sorted(pc.unique(counts["language"]).to_pylist())
    frequencies = np.full((len(languages), 1 << BUCKET_BITS), _SMOOTHING, np.float32)
    language_indices = pc.index_in(
        counts["language"], pa.array(languages, pa.string())
    ).to_numpy()
    frequencies[language_indices, counts["bucket"].to_numpy()] += counts[
        "sum(count)"
    ].to_numpy()
    frequencies /= frequencies.sum(axis=1, keepdims=True, dtype=np.float64)

    codewords = design_codewords(len(languages))
    weights = [
        np.log(frequencies[bit > 0].mean(axis=0) / frequencies[bit < 0].mean(axis=0))
        for bit in codewords.T
    ]
    codebook = LanguageCodebook(
        languages, codewords, np.ones(codewords.shape), np.array(weights)
    )
    return (
        replace(codebook, reliability=_estimate_bit_reliability(codebook, train_df))
        if len(languages) > 1
        else codebook
    )


def design_codewords(num_languages: int) -> np.ndarray:
    """Return a +1/-1 row per language: an exhaustive code for few languages, else the best balanced random code."""
    if num_languages <= _EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1,
        math.ceil(10 * math.log2(num_languages)),
    )
    rng = np.random.default_rng(0)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def _estimate_bit_reliability(
    codebook: LanguageCodebook, train_df: DataFrame
) -> np.ndarray:
    """Return each bit's accuracy on each language's training examples, scaled to a mean of one per language."""
    margins = map_texts(
        lambda texts: matrix_to_vectors(codebook.margins(texts)),
        "array<double>",
        "text",
    )
    margins_df = train_df.select("language", posexplode(margins).alias("bit", "margin"))
    votes_df = margins_df.groupBy("language", "bit").agg(
        F.sum(sign("margin")), count("*")
    )
    accuracy = np.ones(codebook.codewords.shape)
    for language, bit, net_votes, num_examples in votes_df.collect():
        if language in codebook.languages:
            index = codebook.languages.index(language), bit
            accuracy[index] = (
                1 + codebook.codewords[index] * net_votes / (num_examples + 1)
            ) / 2
    return accuracy / accuracy.mean(axis=1, keepdims=True)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams of the lower-cased texts and their offsets, treating ASCII non-letters as spaces."""
    padding = " " * max(NGRAM_BYTES)
    data, offsets = to_bytes(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts).cast(pa.string()), padding, ""
        )
    )
    data = np.append(_LETTERS_ONLY[data], np.full(8, _SPACE, np.uint8))
    byte_windows = np.ndarray(len(data) - 8, "<u8", data, strides=(1,))
    starts = np.flatnonzero((data[:-8] != _SPACE) | (data[1:-7] != _SPACE))
    ngram_windows = byte_windows[starts]
    buckets = np.empty((len(starts), len(NGRAM_BYTES)), np.int64)
    for i, size in enumerate(NGRAM_BYTES):
        buckets[:, i] = (
            ngram_windows & (1 << 8 * size) - 1
        ) * GOLDEN_GAMMA >> 64 - BUCKET_BITS
    return buckets.ravel(), np.searchsorted(starts, offsets) * len(NGRAM_BYTES)


def _count_ngrams(texts: pa.Array) -> pa.Array:
    buckets, offsets = _hash_ngrams(texts)
    packed_keys, counts = np.unique(
        offsets_to_run_ids(offsets) << BUCKET_BITS | buckets, return_counts=True
    )
    entries = pa.record_batch(
        {
            "bucket": (packed_keys & (1 << BUCKET_BITS) - 1).astype(np.int32),
            "count": counts,
        }
    )
    return to_list_array(
        np.searchsorted(packed_keys >> BUCKET_BITS, np.arange(len(offsets))),
        entries.to_struct_array(),
    )
