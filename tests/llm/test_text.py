"""Tests for word tokenisation, hashing and aggregation over document blocks."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from readnext.llm.blocks import GroupedKeys, TextBlocks, settle
from readnext.llm.sampling import bounded_sample
from readnext.llm.text import Words, run_sums, window_hashes, window_starts
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, prose, words_of

TEXTS = st.lists(st.none() | st.text("ab\0é \n\x0b", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.of(pa.array(["left out", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.spelled().to_pylist() == [
        word.encode() for text in texts for word in words_of(text)
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_window_hashes_match_iff_words_are_equal(texts, size):
    words = Words.of(pa.array(texts, pa.string()))
    hashes = window_hashes(
        words.hashes(), window_starts(words.offsets, size)[0], size
    ).tolist()
    windows = [
        tuple(doc_words[i : i + size])
        for doc_words in map(words_of, texts)
        for i in range(len(doc_words) - size + 1)
    ]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


@pytest.mark.parametrize("block_bytes", [8_000, 2_500], ids=["one hop", "three hops"])
def test_aggregation_is_exact_and_shuffles_hot_key_once_per_block(spark, block_bytes):
    texts = [
        "hot " * 50 + prose(doc_id % 40, 20) for doc_id in range(100)
    ] + EDGE_CASE_TEXTS
    blocks = TextBlocks.deal(frame(spark, enumerate(texts)), ["doc_id"], block_bytes)

    def count_words(block):
        keys = GroupedKeys.group(Words.of(block["text"]).hashes())
        return keys, keys.counts

    def sum_counts_per_doc(block, totals):
        words = Words.of(block["text"])
        counts = GroupedKeys.group(words.hashes()).spread(totals)
        return pa.table(
            {"doc_id": block["doc_id"], "sum": run_sums(counts, words.offsets)}
        )

    totals_df = settle(blocks.tally(count_words, np.add))
    expected_counts = Counter(word for text in texts for word in words_of(text))
    assert 2 < blocks.count <= totals_df.count() <= blocks.count * blocks.most_runs
    assert dict(
        blocks.apply(
            sum_counts_per_doc, "doc_id bigint, sum bigint", totals_df
        ).collect()
    ) == {
        doc_id: sum(expected_counts[word] for word in words_of(text))
        for doc_id, text in enumerate(texts)
    }
    assert (
        totals_df.groupBy().sum("size").first()[0]
        <= expected_counts.total() - expected_counts["hot"] + blocks.count
    )


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    docs_df = frame(
        spark,
        [(doc_id, "rare" if doc_id < 3 else "common") for doc_id in range(900)] * 2,
    )
    sample = sorted(bounded_sample(docs_df, "doc_id", 20, "text").collect())
    assert Counter(row.text for row in sample) == {"rare": 3, "common": 20}
    assert sample == sorted(
        bounded_sample(docs_df.repartition(5), "doc_id", 20, "text").collect()
    )
    assert bounded_sample(docs_df, "doc_id", 20).distinct().count() == 20
