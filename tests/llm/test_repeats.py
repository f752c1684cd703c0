"""Tests for passage deduplication against a brute-force reference implementation."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from readnext.llm.repeats import CountMinSketch, remove_repeats
from readnext.llm.text import mix64
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, prose, words_of


def brute_force_remove_repeats(rows, window_size):
    def extract_windows(doc_id, text):
        words = words_of(text) if doc_id is not None else []
        return [
            (start, tuple(words[start : start + window_size]))
            for start in range(len(words) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, window in extract_windows(doc_id, text):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        removed_indices = {
            start + i
            for start, window in extract_windows(doc_id, text)
            if min_doc_ids[window] < doc_id
            for i in range(window_size)
        }
        words = words_of(text)
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def make_mixed_rows():
    passage = prose("passage", 60)
    long_text = prose("long", 60_000)
    rows = [
        (doc_id, f"{prose(doc_id, doc_id % 30)}\n{passage}\t{prose(-doc_id, 5)}")
        for doc_id in range(1, 80)
    ]
    rows += [
        (-7, " ".join(passage.split()[:20])),
        (100, long_text),
        (101, f"intro {long_text[5_000:]}"),
        (102, "again " * 40),
    ]
    rows += [(103, prose("twice", 20))] * 2 + [
        (None, passage),
        (None, prose("no id", 20)),
        (104, prose("no id", 20)),
    ]
    rows += [
        (105, " ".join(passage.split()[:12])),
        (106, passage.upper()),
        (2**62, passage),
    ]
    return rows + list(enumerate(EDGE_CASE_TEXTS, 200))


@pytest.mark.parametrize("counters_per_byte", [1.0, 0.0001])
def test_matches_brute_force_regardless_of_sketch_collisions(spark, counters_per_byte):
    rows = make_mixed_rows()
    docs_df = frame(spark, rows).withColumns(
        {column: lit("clash") for column in ("id", "block", "n_words", "kept_text")}
    )
    result_df = remove_repeats(
        docs_df, counters_per_byte=counters_per_byte, block_bytes=100_000
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        brute_force_remove_repeats(rows, 13)
    )


def test_overlapping_windows_are_matched_against_original_text(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(25))))
        for doc_id in range(60)
    ]
    result_df = remove_repeats(frame(spark, rows), 6, block_bytes=400)
    assert Counter(map(tuple, result_df.collect())) == Counter(
        brute_force_remove_repeats(rows, 6)
    )


def test_empty_table(spark):
    assert remove_repeats(frame(spark, [])).collect() == []


def test_sketch_never_underestimates_and_has_few_false_positives():
    items = mix64(np.concatenate([np.arange(20_000), np.arange(500)]).astype(np.uint64))
    sketch = CountMinSketch(depth=2, width=6 * len(items))
    estimates = sketch.estimates(items, sketch.counters(items).counts)
    assert estimates[:500].min() >= 2
    assert (estimates[500:20_000] == 1).mean() > 0.96
