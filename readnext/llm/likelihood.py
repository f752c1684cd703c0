"""Text likelihood under a unigram model of subword pieces, summed over all segmentations.

The pieces come from an existing SentencePiece vocabulary, which stays fixed. No piece spans two words, so a text's
lattice is the product of its words' lattices, and each distinct word is scored once per slice of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from readnext.llm.blocks import BLOCK_BYTES, settle
from readnext.llm.lattice import PieceTrie
from readnext.llm.text import Words, map_texts, run_sums, text_slices
from readnext.numeric.blocks import sum_batches

# SentencePiece's marker for the space before a word.
_WORD_START = "▁"
# Prior probability that a text ends after any given piece, used until the model is fitted to a corpus.
_PRIOR_END = 1e-3
# Total pseudo-count given to the vocabulary's own scores, so that every piece keeps a nonzero probability.
_PRIOR_PIECES = 1_000.0


@dataclass(frozen=True)
class SubwordModel:
    """A unigram model holding natural-log probabilities of the pieces and end-of-text. The probabilities sum to one."""

    pieces: list[bytes]
    trie: PieceTrie
    piece_scores: np.ndarray
    end_score: float

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> SubwordModel:
        """Build a model from piece log-weights. Missing single bytes get the minimum, so any word can be segmented."""
        scores = (
            dict.fromkeys(
                (bytes([byte]) for byte in range(256)),
                min(scores.values(), default=0.0),
            )
            | scores
        )
        weights = np.array(list(scores.values()))
        log_probs = weights - np.logaddexp.reduce(weights) + np.log1p(-_PRIOR_END)
        return cls(
            list(scores),
            PieceTrie.of(list(scores)),
            log_probs,
            float(np.log(_PRIOR_END)),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> SubwordModel:
        """Load the pieces and scores from a SentencePiece model file on the driver.

        Unigram files store log-probabilities. BPE files store negated ranks, which are converted using Zipf's law.
        """
        vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            vocabulary.is_control,
            vocabulary.is_unknown,
            vocabulary.is_unused,
            vocabulary.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(vocabulary))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([vocabulary.get_score(piece_id) for piece_id in ids])
        if (scores == np.round(scores)).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (
            vocabulary.id_to_piece(piece_id).replace(_WORD_START, " ").encode()
            for piece_id in ids
        )
        return cls.from_scores(
            {
                piece: score
                for piece, score in zip(pieces, scores)
                if b" " not in piece[1:]
            }
        )

    def fit(
        self, docs: DataFrame, num_iterations: int = 2, *, text_column: str = "text"
    ) -> SubwordModel:
        """Re-estimate the probabilities on all words in ``docs`` with ``num_iterations`` of expectation maximization.

        The corpus is aggregated once into a table of word counts, which each iteration scans. Null texts are treated
        as empty, and empty input leaves the model unchanged.
        """
        texts_df = docs.select(col(text_column).alias("text"))
        partial_counts_df = texts_df.mapInArrow(
            _count_words, "word binary, count bigint"
        )
        word_counts_df = settle(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        )
        num_texts = texts_df.count()
        prior = _PRIOR_PIECES * np.exp(np.append(self.piece_scores, self.end_score))
        model = self
        for _ in range(num_iterations):
            expected_counts = prior + np.append(
                model._expected_uses(word_counts_df), num_texts
            )
            scores = np.log(expected_counts / expected_counts.sum())
            model = replace(self, piece_scores=scores[:-1], end_score=float(scores[-1]))
        return model

    def score(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add ``score``, the log10 probability of the text's ASCII-lower-cased words followed by end-of-text.

        Words are split on ASCII whitespace. A null or empty text gets only the end-of-text score. Rows are scored
        independently, without a shuffle, so duplicate rows get the same score. Sums use log space, so long texts do
        not underflow. An existing ``score`` column is overwritten, and empty input gives an empty result.
        """
        trie = self.trie
        piece_scores = self.piece_scores
        end_score = self.end_score

        def score_texts(texts: pa.Array) -> pa.Array:
            words = Words.of(pc.ascii_lower(texts))
            unique_words, word_indices = words.distinct()
            scores = np.empty(len(unique_words))
            for rows, lattice in trie.lattices(unique_words):
                scores[rows] = lattice.log_likelihoods(piece_scores)
            return pa.array(
                (run_sums(scores[word_indices], words.offsets) + end_score) / np.log(10)
            )

        return docs.withColumn(
            "score",
            map_texts(score_texts, "double", text_column, slice_bytes=BLOCK_BYTES),
        )

    def _expected_uses(self, word_counts_df: DataFrame) -> np.ndarray:
        trie, scores = self.trie, self.piece_scores

        def compute_expected_counts(batch: pa.RecordBatch) -> tuple[np.ndarray]:
            counts = batch["count"].to_numpy()
            return (
                sum(
                    lattice.expected_uses(scores, counts[rows])
                    for rows, lattice in trie.lattices(batch["word"])
                ),
            )

        return sum(
            sum_batches(word_counts_df, compute_expected_counts, scores.nbytes),
            np.zeros(len(scores)),
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["text"], BLOCK_BYTES):
            unique_words, word_indices = Words.of(
                pc.ascii_lower(batch["text"][rows])
            ).distinct()
            yield pa.record_batch(
                {"word": unique_words, "count": np.bincount(word_indices)}
            )
