"""Test benchmark leak detection against a brute-force comparison of every window with every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit

from readnext.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from readnext.llm.simhash import HammingIndex, SimHashVotes
from readnext.llm.tables import read_corpus_table
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_words, frame, prose

ITEMS_SCHEMA = "item_id bigint, text string"
STRICT_RULE = LeakRule(threshold=0.8, shingle_words=5, radius=17)


def shingles(text, size):
    words = re.findall(r"[\u4e00-\u9fff]|[^\W_\u4e00-\u9fff]+", text.lower())
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def brute_force_leaks(texts, items, rule=LeakRule()):
    shingle_sizes = [min(rule.shingle_words, len(shingles(item, 1))) for item in items]
    item_frequencies = Counter(
        shingle
        for item, size in zip(items, shingle_sizes)
        for shingle in set(shingles(item, size))
    )

    def sum_weights(counts):
        return sum(
            count * round(64 / (1 + math.log(item_frequencies.get(shingle, 1))))
            for shingle, count in counts.items()
        )

    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            doc_shingles, item_shingles = shingles(
                text, shingle_sizes[item_id]
            ), Counter(shingles(item, shingle_sizes[item_id]))
            if item_shingles.keys() & set(doc_shingles):
                window_size = item_shingles.total()
                windows = (
                    Counter(doc_shingles[start : start + window_size])
                    for start in range(max(1, len(doc_shingles) - window_size + 1))
                )
                similarities = [
                    sum_weights(window & item_shingles)
                    / sum_weights(window | item_shingles)
                    for window in windows
                ]
                if max(similarities) >= rule.threshold:
                    yield doc_id, item_id, round(
                        max(similarities), 9
                    ), similarities.index(max(similarities))


def collect_leaks(spark, texts, items, **options):
    result_df = find_leaks(
        frame(spark, enumerate(texts)),
        frame(spark, enumerate(items), ITEMS_SCHEMA),
        **options,
    )
    leaks = result_df.select("doc_id", inline("leaks")).withColumn(
        "similarity", F.round("similarity", 9)
    )
    return sorted(leaks.drop("words").collect())


@pytest.mark.parametrize(("radius", "blocks"), [(1, 4), (3, 4), (17, 4), (17, 6)])
def test_hamming_index_radius_search_is_exact(radius, blocks):
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, radius + n % 3 - 1, replace=False))
        for n in range(300)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    matches = HammingIndex.of(fingerprints, radius, blocks).search(queries)
    assert np.array_equal(
        matches, np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    )


@pytest.mark.parametrize(
    ("rule", "index_bytes"),
    [(LeakRule(), 1 << 24), (STRICT_RULE, 1 << 24), (STRICT_RULE, 1 << 21)],
)
def test_matches_brute_force(spark, rule, index_bytes):
    boilerplate = prose("stock phrase", 12)
    items = [
        f"{boilerplate * (n % 2)} {prose(f'item {n}', 8 + 7 * n)}" for n in range(16)
    ] + ["la " * 20]
    texts = [f"{prose(n, 3 * n)} {item} {prose(-n, n)}" for n, item in enumerate(items)]
    texts += [
        f"{prose(n, 9)} {replace_words(item, 7)} {prose(-n, 9)}"
        for n, item in enumerate(items)
    ]
    texts += [
        f'"{items[3].upper().replace(" ", ", ")}"',
        f"{items[4]} and {items[5]} and {items[4]}",
        boilerplate * 3,
    ]
    texts += [
        items[9].rsplit(" ", 2)[0],
        items[9][: len(items[9]) // 2],
        items[9][len(items[9]) // 2 :],
        "la " * 3_000,
    ]
    leaks = collect_leaks(spark, texts, items, rule=rule, index_bytes=index_bytes)
    assert leaks == sorted(brute_force_leaks(texts, items, rule))
    assert sum(leak.similarity < 1 for leak in leaks) > 8


@pytest.mark.parametrize("rule", [LeakRule(), STRICT_RULE])
def test_handles_short_items_cjk_text_and_unicode_separators(spark, rule):
    items = [
        "who wrote this line",
        "Quetzal",
        "长城是在哪个朝代开始修建的？",
        prose("item", 20),
    ]
    texts = [f"{prose(n, 30)} {item} {prose(-n, 5)}" for n, item in enumerate(items)]
    texts += [
        f"请问{items[2]}谢谢",
        "quetzals",
        *(items[3].replace(" ", separator) for separator in "\u00a0\u2014\u3000"),
    ]
    leaks = collect_leaks(spark, texts, items, rule=rule)
    assert leaks == sorted(brute_force_leaks(texts, items, rule))
    assert [leak.item_id for leak in leaks] == [0, 1, 2, 3, 2, 3, 3, 3]


def test_detects_item_with_different_instruction_prefix(spark):
    instructions = [prose(seed, 44) for seed in "ab"]
    questions = [prose(n, 150) for n in range(40)]
    items = [
        f"{instructions[n % 2]} {question}" for n, question in enumerate(questions)
    ]
    texts = [
        f"{instructions[1 - n % 2]} {question}"
        for n, question in enumerate(questions[:10])
    ]
    leaks = collect_leaks(spark, texts, items)
    assert leaks == sorted(brute_force_leaks(texts, items)) and len(leaks) == 10


def test_benchmark_recall_stays_high_after_single_word_edit(spark, medium_site):
    items = [
        row.text for row in read_corpus_table(spark, medium_site, "benchmark").collect()
    ]
    halves = [
        (words[: len(words) // 2], words[len(words) // 2 :])
        for words in map(str.split, items)
    ]
    edits = [
        lambda tail: ["other", *tail[1:]],
        lambda tail: ["added", *tail],
        lambda tail: tail[1:],
    ]
    texts = [
        " ".join([prose(0, 9), *head, *edit(tail), prose(1, 9)])
        for edit in edits
        for head, tail in halves
    ]
    leaks_per_edit = Counter(
        leak.doc_id // len(items) for leak in collect_leaks(spark, texts, items)
    )
    assert all(
        0.9 * len(items) <= leaks_per_edit[n] <= len(items) for n in range(len(edits))
    ), leaks_per_edit


def test_handles_edge_case_rows(spark):
    item = prose("item", 30)
    null_id_item = prose("nameless", 5)
    items = frame(
        spark,
        [(1, item), (1, item), (2, None), (3, ""), (4, "?!"), (None, null_id_item)],
        ITEMS_SCHEMA,
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{prose(0, 200_000)} {item}"),
        (None, item),
        (21, null_id_item),
        (21, null_id_item),
    ]
    docs = frame(spark, rows).withColumn("leaks", lit("old"))
    leaks = [
        (row.doc_id, *leak)
        for row in find_leaks(docs, items).drop("text").collect()
        for leak in row.leaks
    ]
    assert Counter(leaks) == Counter(
        [(20, 1, 1.0, 200_000, 30), (None, 1, 1.0, 0, 30), *[(21, None, 1.0, 0, 5)] * 2]
    )
    assert sorted(drop_contaminated(docs, items).collect()) == [
        (n, text, "old") for n, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_empty_tables(spark):
    assert (
        find_leaks(frame(spark, [(1, prose(1, 20))]), frame(spark, [], ITEMS_SCHEMA))
        .first()
        .leaks
        == []
    )
    assert (
        find_leaks(
            frame(spark, []), frame(spark, [(1, prose(1, 20))], ITEMS_SCHEMA)
        ).collect()
        == []
    )


@pytest.mark.parametrize("run", [1, 2, 37, 511, 600])
def test_packed_simhash_matches_naive_simhash_for_every_window(run):
    rng = np.random.default_rng(run)
    hashes = rng.integers(0, 2**64, 1_500, np.uint64)
    weights = rng.choice(np.uint8([9, 38, 64]), 1_500)
    hashes[:700], weights[:700] = hashes[0], 64
    signed_weights = (
        2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    ) * weights[:, None]
    expected_bits = (
        np.lib.stride_tricks.sliding_window_view(signed_weights, run, axis=0).sum(
            axis=2
        )
        > 0
    )
    assert (
        SimHashVotes.of(hashes, weights, run).fingerprints(run).tolist()
        == np.packbits(expected_bits).view(np.uint64).tolist()
    )
