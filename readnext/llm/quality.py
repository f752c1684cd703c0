"""Document quality scoring with a factorisation machine over hashed words, structural statistics and metadata."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, pmod, xxhash64

from readnext.llm.factorisation_machine import (
    FactorisationMachine,
    fit_factorisation_machine,
)
from readnext.llm.sampling import bounded_sample
from readnext.llm.text import (
    Words,
    map_texts,
    offsets_to_run_ids,
    run_sums,
    to_bytes,
    window_starts,
)
from readnext.numeric.arrow import vectors_to_matrix, matrix_to_vectors
from readnext.numeric.sparse import SparseRows

WORD_BUCKETS = 1 << 15
METADATA_BUCKETS = 1 << 10

_SENTENCE_MARKS = ".,;:'\"()-"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _SENTENCE_MARKS)
_BYTE_KINDS = (string.ascii_uppercase, string.digits, _SENTENCE_MARKS, _SYMBOLS, "\n")
_KIND_OF_BYTE = np.array(
    [
        [*(chr(byte) in kind for kind in _BYTE_KINDS), True].index(True)
        for byte in range(256)
    ]
)
_STATISTICS = len(_BYTE_KINDS) + 6
# Each statistic in [0, 1] is interpolated between the two nearest of this many levels, allowing non-linear effects.
_LEVELS = 12
_WIDTH = WORD_BUCKETS + METADATA_BUCKETS + _STATISTICS * _LEVELS


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the column expressions used as its metadata features."""

    machine: FactorisationMachine
    metadata: Sequence[Column | str] = ()

    def score(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add ``score``, the probability from 0 to 1 that the document is of good quality.

        The score depends only on the full text and metadata, so duplicate rows score the same. Null text is treated as
        empty, and null metadata is a separate category. An existing ``score`` is replaced; empty input returns no rows.
        """
        return docs.withColumn("score", self.probability(text_column))

    def probability(self, text_column: str = "text") -> Column:
        """Return the score as a column expression, for filtering without adding a column."""
        model = self.machine

        def predict(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            return pa.array(model.probabilities(_extract_features(texts, metadata)))

        return map_texts(predict, "double", text_column, _metadata_slots(self.metadata))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_examples: int = 8_000,
    *,
    rank: int = 8,
    penalty: float = 0.01,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit on at most ``max_examples`` labelled documents, collecting their sparse features to the driver.

    ``metadata`` are expressions over ``docs`` treated as categorical features. The id is used only as the join and
    sampling key. Labels other than 0 and 1 are ignored, and rows are deduplicated. With a single class, every document
    is scored with the smoothed class prior; with no labels, the score is 0.5.
    """
    valid_labels = (
        labels.select(id_column, label_column)
        .toDF("id", "label")
        .where(col("label").isin(0, 1))
        .dropna()
    )
    sampled_labels = bounded_sample(valid_labels, "id", max_examples)
    rows = docs.select(id_column, text_column, _metadata_slots(metadata)).toDF(
        "id", "text", "metadata"
    )
    vector_schema = "struct<slots: array<int>, weights: array<float>>"
    features = map_texts(
        lambda texts, slots: matrix_to_vectors(_extract_features(texts, slots)),
        vector_schema,
        "text",
        col("metadata"),
    )
    examples = (
        rows.join(broadcast(sampled_labels), "id")
        .select("id", "label", features.alias("features"))
        .groupBy("id", "label")
        .agg(F.max("features").alias("features"))
        .withColumn("order", xxhash64("features", "label"))
        .toArrow()
        .sort_by("order")
    )
    model = fit_factorisation_machine(
        vectors_to_matrix(examples["features"], _WIDTH),
        examples["label"].to_numpy(),
        rank,
        penalty,
    )
    return QualityModel(model, tuple(metadata))


def _metadata_slots(metadata: Sequence[Column | str]) -> Column:
    slots = (
        pmod(xxhash64(lit(index), value), lit(METADATA_BUCKETS))
        for index, value in enumerate(metadata)
    )
    return array(*slots).cast("array<int>")


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build sparse features per text: square-root hashed term frequencies, one-hot metadata and binned statistics."""
    words = Words.of(pc.utf8_lower(texts))
    hashes = words.hashes()
    word_counts = np.maximum(words.counts, 1)
    buckets = (hashes & WORD_BUCKETS - 1).view(np.int64)
    cells, counts = np.unique(
        offsets_to_run_ids(words.offsets) * WORD_BUCKETS + buckets, return_counts=True
    )
    word_rows, word_slots = np.divmod(cells, WORD_BUCKETS)
    term_freqs = counts / word_counts[word_rows]

    concentration = np.bincount(word_rows, term_freqs**2, len(texts))
    position = np.clip(
        _compute_text_statistics(texts, words, hashes, concentration), 0, 1
    ).ravel() * (_LEVELS - 1)
    level = np.minimum(position.astype(int), _LEVELS - 2)
    level_rows, statistic = np.divmod(np.arange(len(position)), _STATISTICS)
    level_slots = WORD_BUCKETS + METADATA_BUCKETS + statistic * _LEVELS + level

    metadata_slots = WORD_BUCKETS + metadata.flatten().to_numpy()
    row_indices = np.concatenate(
        [word_rows, pc.list_parent_indices(metadata), level_rows, level_rows]
    )
    slots = np.concatenate([word_slots, metadata_slots, level_slots, level_slots + 1])
    values = np.concatenate(
        [
            np.sqrt(term_freqs),
            np.ones(len(metadata_slots)),
            level + 1 - position,
            position - level,
        ]
    )
    return SparseRows.from_cells(
        row_indices, slots, values.astype(np.float32), (len(texts), _WIDTH)
    )


def _compute_text_statistics(
    texts: pa.Array, words: Words, hashes: np.ndarray, concentration: np.ndarray
) -> np.ndarray:
    """Compute structural statistics for each text, scaled to lie mostly between 0 and 1."""
    data, offsets = to_bytes(texts)
    byte_lengths = np.maximum(np.diff(offsets), 1)
    word_counts = np.maximum(words.counts, 1)
    n_kinds = len(_BYTE_KINDS) + 1
    kind_counts = np.bincount(
        offsets_to_run_ids(offsets) * n_kinds + _KIND_OF_BYTE[data],
        minlength=len(texts) * n_kinds,
    )

    bigram_starts, bigram_offsets = window_starts(words.offsets, 2)
    adjacent_repeats = run_sums(
        hashes[bigram_starts] == hashes[bigram_starts + 1], bigram_offsets
    )

    lines = Words.of(texts, b"\n")
    line_rows = offsets_to_run_ids(lines.offsets)
    _, first_indices = np.unique(
        lines.hashes() + line_rows.view(np.uint64), return_index=True
    )
    duplicate_lines = lines.counts - np.bincount(
        line_rows[first_indices], minlength=len(texts)
    )

    return np.column_stack(
        [
            np.sqrt(kind_counts.reshape(-1, n_kinds)[:, :-1] / byte_lengths[:, None]),
            np.log1p(words.counts) / 10,
            np.log1p(byte_lengths / word_counts) / 4,
            np.log1p(word_counts / np.maximum(lines.counts, 1)) / 8,
            np.sqrt(concentration),
            np.sqrt(adjacent_repeats / word_counts),
            np.sqrt(duplicate_lines / np.maximum(lines.counts, 1)),
        ]
    )
