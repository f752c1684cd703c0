"""Tests for language identification, including held-out accuracy on synthetic languages."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from readnext.llm.language_id import (
    BUCKET_BITS,
    LanguageCodebook,
    design_codewords,
    fit_language_code,
)
from readnext.llm.text import GOLDEN_GAMMA
from tests.llm.corpora import frame


def generate_text(language: int, seed: object, num_words: int) -> str:
    """Generate random words from language-specific syllables. All languages share the same alphabet."""
    syllable_rng = random.Random(language)
    rng = random.Random(f"{language} {seed}")
    syllables = [
        "".join(syllable_rng.choices("aeioubdgklmnrst", k=2)) for _ in range(20)
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def fit_language_model(spark, num_languages: int) -> LanguageCodebook:
    rows = [
        (n, generate_text(n % num_languages, n, 80), f"l{n % num_languages}")
        for n in range(30 * num_languages)
    ]
    rows += [
        (-1, None, "l0"),
        (-2, generate_text(1, 0, 50), None),
        (None, "no id", "l1"),
        rows[0],
    ]
    return fit_language_code(
        frame(spark, rows, "doc_id bigint, text string, lang string"),
        examples_per_language=25,
    )


@pytest.fixture(scope="module")
def code(spark):
    return fit_language_model(spark, 4)


@pytest.mark.parametrize("languages", [2, 12])
def test_held_out_accuracy(spark, languages):
    docs = frame(
        spark,
        [
            (n % languages, generate_text(n % languages, f"new {n}", 12))
            for n in range(300)
        ],
    )
    correct = [
        row.lang_pred == f"l{row.doc_id}"
        for row in fit_language_model(spark, languages).identify(docs).collect()
    ]
    assert np.mean(correct) > 0.98


def plain_buckets(text: str) -> list[int]:
    data = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text.lower()}    ".encode())
    ngrams = (
        data[i : i + size]
        for i in range(len(data) - 4)
        if data[i : i + 2] != b"  "
        for size in (2, 3, 4)
    )
    return [
        int.from_bytes(ngram, "little") * int(GOLDEN_GAMMA) % 2**64 >> 64 - BUCKET_BITS
        for ngram in ngrams
    ]


def test_fit_and_decoding_match_reference_implementation(spark):
    examples = [
        [generate_text(language, seed, 2) for seed in range(12)] + ["shared"]
        for language in range(3)
    ]
    counts = [Counter(sum(map(plain_buckets, samples), [])) for samples in examples]
    codewords = design_codewords(3)

    def compute_margins(text: str) -> np.ndarray:
        def log_odds(bucket: int, signs: np.ndarray) -> float:
            probs = np.array(
                [
                    (counter[bucket] + 0.1) / (counter.total() + 0.1 * 2**BUCKET_BITS)
                    for counter in counts
                ]
            )
            return math.log(probs[signs > 0].mean() / probs[signs < 0].mean())

        buckets = plain_buckets(text)
        return np.array(
            [
                sum(log_odds(bucket, signs) for bucket in buckets)
                for signs in codewords.T
            ]
        ) / (len(buckets) + 10)

    votes = np.array(
        [
            sum(np.sign(compute_margins(text)) for text in samples) / (len(samples) + 1)
            for samples in examples
        ]
    )
    reliability = (1 + codewords * votes) / (1 + codewords * votes).mean(
        axis=1, keepdims=True
    )
    rows = [
        (20 * n + i, text, f"l{n}")
        for n, samples in enumerate(examples)
        for i, text in enumerate(samples)
    ]
    codebook = fit_language_code(
        frame(spark, rows, "doc_id bigint, text string, lang string")
    )
    texts = [
        f"{generate_text(n % 3, f'new {n}', 4).title()}, é 42 {generate_text(n // 3, n, 1)}"
        for n in range(9)
    ]
    for row in codebook.identify(frame(spark, enumerate(texts))).collect():
        likelihoods = np.exp(
            -(
                reliability * np.log1p(np.exp(-codewords * compute_margins(row.text)))
            ).sum(axis=1)
        )
        assert row.lang_pred == f"l{likelihoods.argmax()}"
        assert row.score == pytest.approx(
            likelihoods.max() / likelihoods.sum(), rel=1e-5
        )


def test_uses_full_text_and_flags_even_mixture_as_ambiguous(spark, code):
    mixtures = [
        f"{generate_text(0, 1, num_words)} {generate_text(2, 1, 400 - num_words)}"
        for num_words in range(150, 250, 5)
    ]
    texts = [f"{generate_text(1, 1, 2_000)} {generate_text(3, 1, 200_000)}", *mixtures]
    long_row, *mixed_rows = (
        code.identify(frame(spark, enumerate(texts)))
        .drop("text")
        .orderBy("doc_id")
        .collect()
    )
    assert (long_row.lang_pred, long_row.ambiguous) == ("l3", False)
    least_confident = min(mixed_rows, key=lambda row: row.score)
    assert least_confident.ambiguous and {
        least_confident.lang_pred,
        least_confident.runner_up,
    } == {"l0", "l2"}


def test_edge_case_rows(spark, code):
    texts = [
        None,
        "",
        "12 + 3",
        "😀 ²",
        "字",
        generate_text(2, 9, 20),
        generate_text(2, 9, 20),
    ]
    docs = frame(spark, enumerate(texts)).withColumns(
        {name: lit("l0") for name in ("score", "lang_pred", "lang")}
    )
    rows = code.identify(docs).orderBy("doc_id").collect()
    assert {
        (row.lang_pred, row.score, row.runner_up, row.ambiguous) for row in rows[:4]
    } == {("und", 0, None, True)}
    assert rows[4].lang_pred in code.languages and rows[4].ambiguous
    assert (
        rows[5][1:] == rows[6][1:]
        and rows[5].lang_pred == "l2"
        and 0.9 < rows[5].score <= 1
    )
    assert code.identify(frame(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "only one", "xx")], ("xx", 1))]
)
def test_fewer_than_two_languages(spark, rows, expected):
    codebook = fit_language_code(
        frame(spark, rows, "doc_id bigint, text string, lang string")
    )
    assert (
        codebook.identify(frame(spark, [(1, "text")]))
        .select("lang_pred", "score")
        .first()
        == expected
    )


@pytest.mark.parametrize("languages", [4, 6, 30])
def test_decoding_corrects_bit_errors(languages):
    codewords = design_codewords(languages)
    min_distance = min(
        (left != right).sum() for left, right in combinations(codewords, 2)
    )
    assert min_distance >= codewords.shape[1] / 4
    received = codewords.astype(float)
    received[:, : (min_distance - 1) // 2] *= -1
    codebook = LanguageCodebook([], codewords, np.ones(codewords.shape), np.zeros(0))
    assert codebook.shares(received).argmax(axis=1).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    assert (
        LanguageCodebook([], codewords, np.ones((2, 2)), np.zeros(0))
        .shares(margins)
        .argmax()
        == 1
    )
    assert (
        LanguageCodebook([], codewords, np.array([[1.5, 0.5]] * 2), np.zeros(0))
        .shares(margins)
        .argmax()
        == 0
    )
