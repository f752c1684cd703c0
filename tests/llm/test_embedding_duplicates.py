"""Tests for embedding near-duplicate detection, checked against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from readnext.llm import embedding_duplicates
from readnext.llm.cross_polytope import (
    PolytopeHash,
    hadamard,
    collide_below,
    max_sketch_distance,
)
from readnext.llm.embedding_duplicates import LinkRule, embedding_components
from tests.llm.corpora import frame

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
NEAR_CERTAIN_PROBABILITY = 1 - 1e-9


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(vectors, cosines, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def random_cluster(size, cosines, rng, dim=64):
    return random_vectors_at_cosine(
        np.tile(l2_normalise(rng.standard_normal(dim)), (size, 1)), cosines, rng
    )


def brute_force_components(vectors):
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.95
    components = np.arange(len(vectors))
    while (
        (min_labels := np.where(adjacency, components, len(vectors)).min(axis=1))
        != components
    ).any():
        components = min_labels
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in enumerate(components)
    ]


def collect_components(spark, vectors, rule):
    return sorted(
        embedding_components(
            frame(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), rule
        ).collect()
    )


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = np.ones((1, 1))
    for _ in range(5):
        matrix = np.kron(matrix, [[1, 1], [1, -1]]) / np.sqrt(2)
    columns = np.random.default_rng(0).standard_normal((32, 7))
    np.testing.assert_allclose(hadamard(columns), matrix @ columns)


@pytest.mark.parametrize(
    ("length", "width", "bits"),
    [(64, 64, 9), (64, 64, 30), (3, 64, 12), (300, 512, 22)],
)
def test_lsh_meets_target_recall_at_threshold_and_multiprobe_needs_fewer_tables(
    length, width, bits
):
    rng = np.random.default_rng(1)
    left = l2_normalise(rng.standard_normal((3_000, length)) ** 3)
    right = random_vectors_at_cosine(left, 0.95, rng)
    lsh = PolytopeHash(width, bits, probes=4).reaching(0.99, 0.95)
    assert collide_below(lsh.buckets(left), lsh.buckets(right), np.inf).mean() > 0.98
    assert (
        2 * lsh.tables
        <= PolytopeHash(width, bits, probes=1).reaching(0.99, 0.95).tables
    )
    differing_bits = (lsh.sketches(left) ^ lsh.sketches(right)).view(np.uint64)
    assert np.bitwise_count(differing_bits).sum(axis=1).max() <= max_sketch_distance(
        0.95
    )


@pytest.mark.parametrize("tile_vectors", [512, 24])
def test_matches_brute_force_on_chains_clusters_and_duplicates(
    spark, settings, tile_vectors
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "150")
    rng = np.random.default_rng(2)
    chain = [random_cluster(1, 1, rng)]
    for _ in range(12):
        chain.append(random_vectors_at_cosine(chain[-1], 0.96, rng))
    loose = random_cluster(120, rng.uniform(0.94, 1, 120), rng)
    tight = random_cluster(150, 0.995, rng)
    unrelated = l2_normalise(rng.standard_normal((100, 64)))
    borderline = random_vectors_at_cosine(
        unrelated[:40], [0.95 - 1e-9, 0.95 + 1e-9] * 20, rng
    )
    duplicates = [3 * unrelated[50:55], *[loose[:3], tight[:2]] * 9]
    vectors = rng.permutation(
        np.vstack([*chain, loose, tight, unrelated, borderline, *duplicates])
    )
    assert collect_components(
        spark,
        vectors,
        LinkRule(recall=NEAR_CERTAIN_PROBABILITY, tile_vectors=tile_vectors),
    ) == brute_force_components(vectors)


def test_default_rule_recall_just_above_threshold(spark):
    rng = np.random.default_rng(3)
    originals = l2_normalise(rng.standard_normal((2_500, 64)))
    vectors = np.vstack(
        [
            originals,
            random_vectors_at_cosine(originals, rng.uniform(0.945, 0.96, 2_500), rng),
        ]
    )
    actual, expected = np.array(
        [
            collect_components(spark, vectors, LinkRule()),
            brute_force_components(vectors),
        ]
    )[:, :, 1]
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum() > 3_000


def test_dense_cluster_is_linked_without_pairwise_group_comparisons(spark, monkeypatch):
    replication_factors = []
    original_in_tiles = embedding_duplicates._in_tiles

    def spy_in_tiles(entries, grids):
        replication_factors.append(
            original_in_tiles(entries, grids).count() / entries.count()
        )
        return original_in_tiles(entries, grids)

    monkeypatch.setattr(embedding_duplicates, "_in_tiles", spy_in_tiles)
    rows = collect_components(
        spark,
        random_cluster(3_000, 0.997, np.random.default_rng(4)),
        LinkRule(tile_vectors=50),
    )
    assert rows == [(vec_id, 2_999, 0, vec_id == 0) for vec_id in range(3_000)]
    assert replication_factors[0] < 1.5


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [np.nan, 1.0],
        [np.inf, 1.0],
    ] * 2
    rows = [*enumerate(invalid_vectors), (20, [1e300, 1e300]), (21, [1e-320, 1e-320])]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0])]
    rows += [
        (30, [5.0]),
        (30, [5.0]),
        (None, [2.0]),
        (None, [-2.0]),
        (40, [1.0] * 1_000),
        (-40, [1.1] + [1.0] * 999),
    ]
    conflicting_columns = {
        name: lit("own") for name in ("id", "vector", "node", "kept")
    }
    actual = embedding_components(
        frame(spark, rows, VECTORS_SCHEMA).withColumns(conflicting_columns)
    ).collect()
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_vectors)), 22, 23, None)
    ]
    linked = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        *[(30, 2, 30, True)] * 2,
        (None, 2, 30, False),
    ]
    assert Counter(map(tuple, actual)) == Counter(
        [*singletons, *linked, (40, 1, -40, False), (-40, 1, -40, True)]
    )


def test_empty_table_returns_no_rows(spark):
    assert embedding_components(frame(spark, [], VECTORS_SCHEMA)).collect() == []
