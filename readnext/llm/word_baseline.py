"""A smoothed word-level unigram model, used as a baseline for language model scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.types import StructType

from readnext.llm.blocks import BLOCK_BYTES, GroupedKeys, TextBlocks, settle
from readnext.llm.text import Words, hash_runs, run_sums, to_bytes


def word_baseline(
    docs: DataFrame,
    is_training: Column,
    smoothing: float = 0.1,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace the text with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``, keeping all other columns.

    Texts are split on ASCII whitespace, with A to Z lowercased and one end-of-text token added. Null texts are treated
    as empty. Let ``c`` be a token's count, ``N`` the total token count and ``V`` the vocabulary size in the rows where
    ``is_training`` is true. Then ``base_score`` sums ``log10((c + smoothing) / (N + smoothing * (V + 1)))`` and
    ``n_known`` counts the tokens with ``c > 0``. Every row is scored, and rows are not deduplicated before counting.
    """
    passthrough = struct("*").dropFields(text_column)
    input_df = docs.select(passthrough, id_column, text_column, is_training).toDF(
        "kept", "id", "text", "trains"
    )
    blocks = TextBlocks.deal(input_df, ["id", "text"], block_bytes)

    def count_training_words(block: pa.Table) -> tuple[GroupedKeys, np.ndarray]:
        words, keys, word_ids = _distinct_words(block)
        train_mask = np.repeat(
            block["trains"].fill_null(False).to_numpy(), words.counts
        )
        return keys, keys.reduce(
            np.add, np.bincount(word_ids[train_mask], minlength=len(keys.order))
        )

    def compute_doc_stats(block: pa.Table, totals: np.ndarray) -> pa.Table:
        words, keys, word_ids = _distinct_words(block)
        counts = keys.spread(totals)
        per_word = {
            "known": counts > 0,
            "log_counts": np.log10(counts + smoothing),
            "types": 1 / np.maximum(counts, 1),
        }
        sums = {
            name: run_sums(values[word_ids], words.offsets)
            for name, values in per_word.items()
        }
        return pa.table(
            {
                "kept": block["kept"],
                "trains": block["trains"],
                "words": words.counts,
                **sums,
            }
        )

    stats_schema = StructType.fromDDL(
        "trains boolean, words bigint, known bigint, log_counts double, types double"
    )
    word_counts = blocks.tally(count_training_words, np.add, key_lanes=2)
    stats = settle(
        blocks.apply(
            compute_doc_stats,
            StructType([input_df.schema["kept"], *stats_schema]),
            word_counts,
        )
    )
    # Summing 1 / count over all occurrences counts each distinct word once. Decimal addition avoids rounding error.
    totals = (
        count("*"),
        F.sum(col("words") + 1),
        F.round(F.sum(col("types").cast("decimal(38, 20)"))),
    )
    train_docs, train_tokens, word_types = (
        int(total or 0) for total in stats.where("trains").agg(*totals).first()
    )
    denominator = train_tokens + smoothing * (word_types + (train_docs > 0) + 1)

    n_tokens = col("words") + 1
    new_columns = {
        "n_tokens": n_tokens,
        "n_known": col("known") + int(train_docs > 0),
        "train_tokens": lit(train_tokens).cast("bigint"),
        "base_score": col("log_counts")
        + np.log10(train_docs + smoothing)
        - n_tokens * np.log10(denominator),
    }
    passthrough_columns = (
        col("kept")[name].alias(name)
        for name in docs.drop(text_column, *new_columns).columns
    )
    return stats.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in new_columns.items()),
    )


def _distinct_words(block: pa.Table) -> tuple[Words, GroupedKeys, np.ndarray]:
    """Return the block's words, 128-bit fingerprints of its vocabulary, and each word's vocabulary index."""
    words = Words.of(pc.ascii_lower(block["text"]))
    vocabulary, word_ids = words.distinct()
    return (
        words,
        GroupedKeys.group(
            *(hash_runs(*to_bytes(vocabulary), seed) for seed in range(2))
        ),
        word_ids,
    )
