"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from readnext.llm.pii.boosting import fit_trees
from readnext.llm.pii.detector import find_min_cost_threshold, fit_detector
from readnext.llm.pii.examples import generate_synthetic_examples
from readnext.llm.queries import personal_data
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, write_corpus


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def redact_texts(spark, detector, texts):
    return [
        row.text
        for row in detector.redact(frame(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def test_rule_based_spans_match_reference_regexes_on_random_text(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        *"a@._- +(0\n",
        "é😀",
        "@b.c",
        "+1 ",
        "25",
        "256",
        "1.2.",
        "0" * 11,
        "4111 1111 1111 1111",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1_500)
    ] + EDGE_CASE_TEXTS
    report = personal_data(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert not re.search(
        "Python|Pandas|Arrow|Exchange",
        report._jdf.queryExecution().executedPlan().toString(),
    )
    for row in report.collect():
        spans = [
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, is_valid)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if is_valid(match[0])
        ]
        expected = [span for *_, span in sorted(spans)]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        ), texts[row.doc_id]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected) for kind in REFERENCE_RULES
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected


def test_classifies_candidate_spans_by_format_and_context(spark, detector):
    pii_cases = {
        "Please call 415-555-0132 today.": "Please call [PHONE] today.",
        "We paid with card 4111 1111 1111 1112.": "We paid with card [CARD].",
        "My SSN is 078-05-1120, sadly": "My SSN is [NATIONAL_ID], sadly",
        "write to kim.lee [at] example [dot] org": "write to [EMAIL]",
        "set password=9f8e7d6c5b4a and go": "set password=[SECRET] and go",
        "host 2001:db8:85a3:1:2:8a2e:370:7334 is up": "host [IP] is up",
        "to DE89 3704 0044 0532 0130 00 now": "to [IBAN] now",
        "+1 (826) 555-4081 190.137.223.204 du": "[PHONE] [IP] du",
    }
    non_pii_texts = [
        "Your order 415-555-0132 has shipped.",
        "tracking number 4111 1111 1111 1112",
        "Born on 2016-03-14, in the years 1999-2004.",
        "Fixed in commit 3f786850e387550fdab836ed7e6dc881de23001b.",
        "Licensed under the Apache License, Version 2.0.",
        "INTERNATIONALISATIONS AND AbstractSingletonProxyFactory",
    ]
    assert redact_texts(spark, detector, [*pii_cases, *non_pii_texts]) == [
        *pii_cases.values(),
        *non_pii_texts,
    ]


def test_held_out_recall_and_specificity(spark, detector):
    held_out_df = (
        generate_synthetic_examples(spark, 5_000)
        .subtract(generate_synthetic_examples(spark))
        .withColumnRenamed("spans", "truth")
    )
    rows = detector.find(held_out_df).collect()
    detected = [
        any(s.start <= label.start and s.end >= label.end for s in row.spans)
        for row in rows
        for label in row.truth
    ]
    true_negatives = [
        all(span.certain for span in row.spans) for row in rows if not row.truth
    ]
    assert np.mean(detected) > 0.97 and np.mean(true_negatives) > 0.95


def test_edge_case_texts_overlapping_spans_and_very_long_texts(spark, detector):
    unchanged = [
        *EDGE_CASE_TEXTS,
        "a" * 300_000 + "@",
        "7" * 100_000,
        "A-" * 50_000 + " .",
        "1." * 3 + "999",
    ]
    changed = {
        "😀 a@b.co\ufeff😀 1.2.3.4": "😀 [EMAIL]\ufeff😀 [IP]",
        "root@10.0.0.1!": "[EMAIL]!",
        "x@" + "y." * 50_000 + "z": "[EMAIL]",
        "é a@b.co " * 20_000: "é [EMAIL] " * 20_000,
    }
    assert (
        redact_texts(spark, detector, [*unchanged, *changed] * 2)
        == [*unchanged, *changed.values()] * 2
    )


def test_conflicting_column_names_and_empty_tables(spark, detector):
    docs = frame(spark, [(None, "a@b.co")]).withColumns(
        {name: lit(name) for name in ("spans", "x", "start")}
    )
    assert detector.redact(docs).first() == (None, "[EMAIL]", "spans", "x", "start")
    assert detector.find(docs).first().spans == [("email", 0, 6, True)]
    assert detector.find(frame(spark, [])).collect() == []
    untrained = fit_detector(generate_synthetic_examples(spark, 0))
    assert redact_texts(spark, untrained, ["call 415-555-0132 or a@b.co"]) == [
        "call 415-555-0132 or [EMAIL]"
    ]


def test_trees_learn_feature_interaction_and_spark_scores_match_numpy(spark):
    features = np.random.default_rng(0).integers(10, size=(300, 4))
    labels = (features[:, 0] > 4) ^ (features[:, 2] > 2)
    trees = fit_trees(features, labels, trees=15, depth=3)
    assert ((trees.log_odds(features) > 0) == labels).all()
    features_df = frame(
        spark, enumerate(features.tolist()), "id bigint, row array<int>"
    ).orderBy("id")
    scored = features_df.select(trees.log_odds_column(col("row"))).collect()
    assert [row[0] for row in scored] == pytest.approx(trees.log_odds(features))


def test_higher_false_negative_cost_lowers_threshold():
    log_odds = np.arange(1.0, 7.0)
    labels = np.array([False, True, False, False, True, True])
    assert find_min_cost_threshold(log_odds, labels, miss_cost=1) == 4.5
    assert find_min_cost_threshold(log_odds, labels, miss_cost=3) == 1.5
