"""Tests for the factorisation machine against its definition, and for quality scoring on held-out data."""

import math
import string
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from readnext.llm.factorisation_machine import FactorisationMachine, loss_gradient
from readnext.llm.quality import (
    METADATA_BUCKETS,
    WORD_BUCKETS,
    QualityModel,
    fit_quality_model,
)
from readnext.llm.text import Words
from readnext.numeric.sparse import SparseRows
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, prose, words_of

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_small_model_and_rows():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(6, 7)) * (rng.random((6, 7)) < 0.6)
    rows[2] = 0
    return FactorisationMachine(0.3, rng.normal(size=(7, 4))), rows


def test_linear_time_log_odds_match_pairwise_sum():
    model, rows = make_small_model_and_rows()
    weights = model.parameters[:, 0]
    factors = model.parameters[:, 1:]
    pairwise_sum = sum(
        factors[i] @ factors[j] * rows[:, i] * rows[:, j]
        for i, j in combinations(range(7), 2)
    )
    assert model.log_odds(SparseRows.from_dense(rows))[0] == pytest.approx(
        0.3 + rows @ weights + pairwise_sum
    )


def compute_reference_features(text):
    """Return the text's features keyed by feature index, using a naive per-word implementation."""
    words = words_of(text.lower())
    lines = [line for line in text.split("\n") if line]
    num_words = max(len(words), 1)
    num_bytes = max(len(text.encode()), 1)
    common_punctuation = ".,;:'\"()-"
    bucket_counts = Counter(
        int(Words.of(pa.array([word])).hashes()[0]) % WORD_BUCKETS for word in words
    )
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        common_punctuation,
        set(string.punctuation) - set(common_punctuation),
        "\n",
    )
    statistics = [
        *(
            math.sqrt(sum(char in char_class for char in text) / num_bytes)
            for char_class in char_classes
        ),
        math.log1p(len(words)) / 10,
        math.log1p(num_bytes / num_words) / 4,
        math.log1p(num_words / max(len(lines), 1)) / 8,
        math.hypot(*bucket_counts.values()) / num_words,
        math.sqrt(
            sum(first == second for first, second in pairwise(words)) / num_words
        ),
        math.sqrt((len(lines) - len(set(lines))) / max(len(lines), 1)),
    ]
    bin_weights = [
        max(0, 1 - abs(11 * min(value, 1) - bin_index))
        for value in statistics
        for bin_index in range(12)
    ]
    word_features = {
        bucket: math.sqrt(count / num_words) for bucket, count in bucket_counts.items()
    }
    return word_features | {
        index: value
        for index, value in enumerate(bin_weights, WORD_BUCKETS + METADATA_BUCKETS)
        if value
    }


def test_quality_scores_match_pairwise_sum_over_reference_features(spark):
    parameters = np.random.default_rng(2).normal(
        0, 0.2, (WORD_BUCKETS + METADATA_BUCKETS + 11 * 12, 4)
    )
    texts = [
        *EDGE_CASE_TEXTS[:6],
        prose(1, 90),
        "Buy NOW now! 100% off | é\nmenu\n\nmenu\n(c) 2020, x" + "x" * 900,
    ]
    for row in (
        QualityModel(FactorisationMachine(0.3, parameters))
        .score(frame(spark, enumerate(texts)))
        .collect()
    ):
        terms = [
            value * parameters[index]
            for index, value in compute_reference_features(row.text or "").items()
        ]
        log_odds = (
            0.3
            + sum(term[0] for term in terms)
            + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)), rel=1e-5)


def test_gradient_matches_finite_differences():
    model, rows = make_small_model_and_rows()
    sparse_rows = SparseRows.from_dense(rows)
    labels = np.arange(6) % 2
    loss, feature_indices, gradient = loss_gradient(model, sparse_rows, labels)
    perturbation = np.random.default_rng(1).normal(size=model.parameters.shape) * 1e-7
    perturbed_loss = loss_gradient(
        FactorisationMachine(0.3, model.parameters + perturbation), sparse_rows, labels
    )[0]
    assert perturbed_loss - loss == pytest.approx(
        (gradient * perturbation[feature_indices]).sum(), rel=1e-4
    )


def test_learns_nonlinear_interaction_between_words_and_metadata(spark):
    rows = [
        (n, f"{['alpha', 'gamma'][n % 2]} {prose(n, 3)}", ["forum", "shop"][n // 2 % 2])
        for n in range(2_000)
    ]
    docs_df = frame(spark, rows, "doc_id bigint, text string, site string")
    model = fit_quality_model(
        docs_df,
        frame(spark, [(n, (n + n // 2) % 2) for n in range(1_800)], LABEL_SCHEMA),
        ["site"],
    )
    held_out_rows = model.score(docs_df.where("doc_id >= 1800")).collect()
    assert (
        np.mean(
            [
                (row.score > 0.5) == (row.doc_id + row.doc_id // 2) % 2
                for row in held_out_rows
            ]
        )
        > 0.97
    )


def test_handles_edge_case_rows_and_scores_full_text(spark):
    def make_low_quality_text(seed, num_words):
        return prose(seed, num_words).replace(" ", " | ")

    rows = [
        (n, (prose if n % 2 else make_low_quality_text)(n, 20 + 5 * n), 1)
        for n in range(200)
    ] + [(200, None, None), (None, "x", 1)]
    labels = [(n, n % 2) for n in range(201)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (3, 7),
        (999, 0),
    ]
    schema = "doc_id bigint, text string, label int"
    model = fit_quality_model(
        frame(spark, rows + rows[:5], schema),
        frame(spark, labels, LABEL_SCHEMA),
        ["label"],
        150,
    )

    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(0, 500)} {make_low_quality_text(1, 200_000)}",
        prose("good", 300),
        prose("good", 300),
    ]
    docs_df = frame(
        spark, [(n, text, None) for n, text in enumerate(texts)], schema
    ).withColumn("score", lit("old"))
    scores = [
        row.score
        for row in model.score(docs_df).orderBy("doc_id").select("score").collect()
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert scores[-3] < 0.3 < 0.7 < scores[-2] == scores[-1]
    assert model.score(frame(spark, [], schema)).collect() == []


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, expected
):
    docs_df = frame(spark, [(1, "one"), (2, "two words")])
    scored_rows = (
        fit_quality_model(docs_df, frame(spark, labels, LABEL_SCHEMA))
        .score(docs_df)
        .collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx([expected] * 2)
