"""Tests for near-duplicate classes, checked against exact all-pairs comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from readnext.llm import near_duplicates
from readnext.llm.components import connected_components, extend_components
from readnext.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from readnext.llm.text import mix64
from readnext.llm.weighted_minhash import weighted_jaccard, weighted_minhash_signatures
from tests.llm.corpora import replace_words, frame, prose, words_of


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[endpoint] for endpoint in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_classes(texts, config=SimilarityConfig()):
    def count_shingles(text):
        words = words_of(text.lower())
        size = config.shingle_words
        return Counter(
            tuple(words[start : start + size])
            for start in range(max(1, len(words) - size + 1))
        )

    doc_freqs = Counter(
        shingle for text in set(texts) for shingle in count_shingles(text)
    )
    idf = {
        key: (1 + math.log((1 + len(set(texts))) / (1 + n))) ** config.idf_power
        for key, n in doc_freqs.items()
    }
    tfidf = [
        Counter({key: count * idf[key] for key, count in count_shingles(text).items()})
        for text in texts
    ]

    def similarity(left, right):
        intersection = (left & right).total()
        return intersection / (left.total() + right.total() - intersection)

    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if similarity(tfidf[a], tfidf[b]) >= config.threshold
    ]
    return find_connected_components(ids, edges)


def collect_duplicate_classes(docs, *args, **kwargs):
    return {
        row.doc_id: row.class_id
        for row in find_duplicate_classes(docs, *args, **kwargs).collect()
    }


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    left = mix64(np.arange(60, dtype=np.uint64))
    right = mix64(np.arange(10, 70, dtype=np.uint64))
    weights = rng.uniform(0.2, 9, 120)
    signatures = weighted_minhash_signatures(
        np.concatenate([left, right]), weights, np.array([0, 60, 120]), 4_000
    )
    similarity = weighted_jaccard(left, weights[:60], right, weights[60:])
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.025
    )


def test_matches_brute_force_on_chains_clusters_and_borderline_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_ELEMENTS", 500)
    rng = random.Random(3)
    base = prose("base", 120)
    boilerplate = prose("boilerplate", 70)
    texts = [
        replace_words(prose("chain", 100), *range(5, 5 + 8 * step, 8))
        for step in range(11)
    ]
    texts += [
        replace_words(base, *rng.sample(range(0, 120, 10), rng.randrange(6)))
        for _ in range(50)
    ]
    texts += [f"{boilerplate} {prose(i // 2, 2 + i)}" for i in range(30)]
    texts += [prose(i, 40) for i in range(10)] + [
        base.upper(),
        "la " * 50,
        "la " * 45,
        "la " * 20,
    ]
    rng.shuffle(texts)
    expected = brute_force_classes(texts)
    assert 15 < len(set(expected.values())) < 70
    assert (
        collect_duplicate_classes(frame(spark, enumerate(texts)), block_bytes=20_000)
        == expected
    )


def test_tiled_comparison_finds_edges_missed_by_pivots(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_ELEMENTS", 2_000)
    rng = random.Random(4)
    base = prose("original", 100)
    texts = [replace_words(base, *rng.sample(range(5, 95, 6), 4)) for _ in range(45)]
    expected = brute_force_classes(texts, SimilarityConfig(threshold=0.73))
    assert 8 < len(set(expected.values())) < 35
    assert (
        collect_duplicate_classes(
            frame(spark, enumerate(texts)), SimilarityConfig(threshold=0.73)
        )
        == expected
    )


def test_verification_count_is_linear_for_large_clusters_and_shared_boilerplate(
    spark, monkeypatch
):
    base = prose("base", 300)
    boilerplate = prose("boilerplate", 100)
    cluster_texts = [replace_words(base, i % 300, by=i) for i in range(600)] + [
        base
    ] * 600
    paired_texts = [f"{boilerplate} {prose(i // 2, 25)} end{i}" for i in range(600)]
    input_counts = {}

    def track_input_count(name):
        original = getattr(near_duplicates, name)

        def spy(df, *args):
            input_counts[name] = df.count()
            return original(df, *args)

        monkeypatch.setattr(near_duplicates, name, spy)

    track_input_count("_verified")
    track_input_count("_links_between_classes")
    actual = collect_duplicate_classes(
        frame(spark, enumerate(cluster_texts + paired_texts))
    )
    assert actual == {
        doc_id: 0 if doc_id < 1_200 else doc_id - doc_id % 2 for doc_id in range(1_800)
    }
    assert (
        input_counts["_verified"] < 4 * 1_800
        and input_counts["_links_between_classes"] == 0
    )


def test_edge_case_rows(spark):
    long_text = prose("long", 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "one two"),
        (5, "One  two"),
        (6, "two one"),
        (7, "same"),
        (7, "same"),
    ]
    rows += [
        (None, "same"),
        (None, "alone"),
        (-8, long_text),
        (9, replace_words(long_text, 17, 29_000)),
        (10, long_text[: len(long_text) // 2]),
    ]
    docs = frame(spark, rows).withColumns(
        {name: lit(name) for name in ("node", "class_id", "is_duplicate")}
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        [1, 1, 1, 4, 4, 6, 7, 7, 7, None, -8, -8, 10],
        strict=True,
    )
    assert Counter(
        (row.doc_id, row.class_id) for row in find_duplicate_classes(docs).collect()
    ) == Counter(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 6, 7, None, None, -8, 10]
    )


def test_empty_table(spark):
    assert collect_duplicate_classes(frame(spark, [])) == {}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(500, node) for node in range(100, 200)]
        + [(7, 7)]
    )
    edges += [
        (rng.randrange(1_000, 1_100), rng.randrange(1_000, 1_100)) for _ in range(70)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(frame(spark, edges, "a bigint, b bigint")).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("further", [[], [(20, 10), (30, 20), (40, 5), (50, 51)]])
def test_extend_components_relabels_members_when_roots_merge(spark, further):
    edges = [(10, 11), (11, 12), (20, 21), (30, 31), (40, 41), (60, 61)]
    expected = find_connected_components(
        {node for edge in edges + further for node in edge}, edges + further
    )
    components = connected_components(frame(spark, edges, "a bigint, b bigint"))
    actual = extend_components(
        components, frame(spark, further, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
