"""Tests for lattice likelihoods against enumerated segmentations, and the word baseline against reference counts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from readnext.llm.likelihood import SubwordModel
from readnext.llm.word_baseline import word_baseline
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, prose, tokenizer_file, words_of

PIECE_SCORES = {
    b" ": -2,
    b"a": -1,
    b"b": -1.5,
    b" a": -2,
    b"ab": -1,
    b"aa": -3,
    b"bab": -2,
    b" aba": -4,
    "é".encode(): -5,
}
MODEL = SubwordModel.from_scores(PIECE_SCORES)


def tokenize(text):
    return words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def enumerate_segmentations(model, data):
    """Yield ``(probability, piece_ids)`` for every segmentation of the bytes."""
    if not data:
        yield 1.0, []
    for piece_id, piece in enumerate(model.pieces):
        if data.startswith(piece):
            for prob, suffix_ids in enumerate_segmentations(model, data[len(piece) :]):
                yield math.exp(model.piece_scores[piece_id]) * prob, [
                    piece_id,
                    *suffix_ids,
                ]


def brute_force_score(model, text):
    word_probs = [
        sum(prob for prob, _ in enumerate_segmentations(model, f" {word}".encode()))
        for word in tokenize(text)
    ]
    return sum(map(math.log10, word_probs)) + model.end_score / math.log(10)


def test_scores_sum_over_all_segmentations(spark):
    texts = [*EDGE_CASE_TEXTS, "ABab éa\nbabab", prose(1, 40, "ab"), prose(1, 40, "ab")]
    scored = (
        MODEL.score(frame(spark, enumerate(texts)).withColumn("score", lit("old")))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        [brute_force_score(MODEL, text) for text in texts]
    )


def test_long_texts_and_long_words_do_not_underflow(spark):
    docs = frame(spark, [(0, "abab " * 300_000), (1, "z" * 30_000)])
    many_words, one_word = MODEL.score(docs).orderBy("doc_id").collect()
    end_score = brute_force_score(MODEL, "")
    assert many_words.score == pytest.approx(
        300_000 * (brute_force_score(MODEL, "abab") - end_score) + end_score
    )
    per_letter = brute_force_score(MODEL, "zz") - brute_force_score(MODEL, "z")
    assert one_word.score == pytest.approx(
        brute_force_score(MODEL, "z") + 29_999 * per_letter
    )


def test_expected_piece_counts_match_enumeration():
    counts = {b"abab": 3, b"a": 1, b"babaab": 2}
    expected = np.zeros(len(MODEL.pieces))
    for word, count in counts.items():
        segmentations = list(enumerate_segmentations(MODEL, b" " + word))
        for prob, piece_ids in segmentations:
            np.add.at(
                expected,
                piece_ids,
                count * prob / sum(segmentation[0] for segmentation in segmentations),
            )
    [(_, lattice)] = MODEL.trie.lattices(pa.array(list(counts)))
    assert lattice.expected_uses(
        MODEL.piece_scores, np.array(list(counts.values()))
    ) == pytest.approx(expected)


def test_fit_preserves_vocabulary_and_improves_held_out_likelihood(spark):
    model = SubwordModel.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))
    fitted = model.fit(
        frame(
            spark, [(n, prose(n, 50, "aeinrst")) for n in range(100)] + [(None, None)]
        )
    )
    assert fitted.pieces == model.pieces
    assert np.exp(fitted.piece_scores).sum() + math.exp(
        fitted.end_score
    ) == pytest.approx(1)
    held_out_df = frame(spark, [(0, prose("unseen", 50, "aeinrst"))])
    assert (
        fitted.score(held_out_df).first().score
        > model.score(held_out_df).first().score + 50
    )


def test_word_baseline_matches_reference_counts(spark):
    texts = (
        [prose(n, 30, "abÉC") for n in range(60)] + EDGE_CASE_TEXTS + ["the " * 100_000]
    )
    rows = [(n, text, n % 4 > 0) for n, text in enumerate(texts)] + [
        (1, texts[1], True),
        (None, "unseen the", None),
    ]
    docs = frame(spark, rows, "doc_id bigint, text string, kept boolean").withColumn(
        "n_known", lit("old")
    )
    counts = Counter(
        token
        for _, text, is_train in rows
        if is_train
        for token in [*tokenize(text), None]
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)

    result = word_baseline(docs, col("kept"), block_bytes=60_000).collect()
    assert Counter(row.doc_id for row in result) == Counter(row[0] for row in rows)
    for row in result:
        tokens = [
            *tokenize(next(text for doc_id, text, _ in rows if doc_id == row.doc_id)),
            None,
        ]
        assert (row.n_tokens, row.train_tokens) == (len(tokens), counts.total())
        assert row.n_known == sum(token in counts for token in tokens)
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / denominator) for token in tokens)
        )


def test_empty_tables(spark):
    empty_df = frame(spark, [])
    assert MODEL.fit(empty_df).piece_scores == pytest.approx(MODEL.piece_scores)
    assert word_baseline(MODEL.score(empty_df), lit(True)).collect() == []
    assert word_baseline(
        frame(spark, [(1, "a b")]), lit(False)
    ).first() == pytest.approx((1, 3, 0, 0, 0))
