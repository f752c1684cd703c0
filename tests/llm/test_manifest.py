"""Tests for the Merkle manifest against reference trees built level by level. Documents and tampering are synthetic."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from readnext.llm.manifest import (
    TOP_TREE,
    ManifestLayout,
    Manifest,
    build_manifest,
    compute_root_from_proof,
)
from readnext.llm.postorder import TreeShape
from readnext.llm.queries import manifest_report
from readnext.llm.tables import SCHEMAS
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, prose


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    doc_id, text, lang, source, n_chars = row
    fields = doc_id, source, lang, n_chars, text
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def build_merkle_levels(nodes, fan_out):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append(
            [
                digest(*levels[-1][start : start + fan_out])
                for start in range(0, len(levels[-1]), fan_out)
            ]
        )
    return levels


def build_merkle_proof(levels, index, fan_out):
    for nodes in levels[:-1]:
        start = index - index % fan_out
        yield "".join(nodes[start:index]), "".join(nodes[index + 1 : start + fan_out])
        index //= fan_out


def brute_force_report(rows, tamper=lambda row: row, fan_out=8):
    """Yield the expected ``manifest_report`` rows for a copy with ``tamper`` applied to each row."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    trees = [
        build_merkle_levels(list(map(leaf_of, group)), fan_out) for group in groups
    ]
    top_tree = build_merkle_levels([tree[-1][0] for tree in trees], fan_out)
    for tree_id, (group, tree) in enumerate(zip(groups, trees)):
        for index, row in enumerate(group):
            proof = [
                *build_merkle_proof(tree, index, fan_out),
                *build_merkle_proof(top_tree, tree_id, fan_out),
            ]
            node = leaf_of(tamper(row))
            for left_siblings, right_siblings in proof:
                node = digest(left_siblings, node, right_siblings)
            root = top_tree[-1][0]
            yield row[0], leaf_of(row), tree[-1][0], root, digest(
                *sum(proof, ())
            ), node, node == root


def documents(spark, rows):
    return frame(spark, rows, SCHEMAS["documents"])


def make_corpus(**sizes):
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    return [
        ((i * 7_919) % 100_003 - 50, prose(i, 3), lang, "web", 3)
        for i, lang in enumerate(langs)
    ]


def shout(row):
    return (
        (row[0], row[1] and row[1].upper(), *row[2:]) if (row[0] or 0) % 3 == 1 else row
    )


@pytest.mark.parametrize("fan_out", [2, 3, 8])
def test_closed_form_positions_match_postorder_traversal(fan_out):
    for num_leaves in [*range(1, 70), 511, 512, 513]:
        shape = TreeShape(num_leaves, fan_out)
        leaves = [str(i) for i in range(num_leaves)]
        levels = build_merkle_levels(leaves, fan_out)

        def traverse_postorder(level, index):
            children = (
                range(
                    index * fan_out, min((index + 1) * fan_out, len(levels[level - 1]))
                )
                if level
                else ()
            )
            return [
                node
                for child in children
                for node in traverse_postorder(level - 1, child)
            ] + [(level, index)]

        order = traverse_postorder(len(levels) - 1, 0)
        assert shape.position(*np.array(order).T).tolist() == list(range(len(order)))
        expected = [
            (position, level, index, levels[level][index])
            for position, (level, index) in enumerate(order)
        ]
        assert list(shape.append(0, 0, leaves, shape.height)) == expected


def test_report_matches_brute_force_on_edge_case_rows_and_boundary_group_sizes(spark):
    rows = make_corpus(
        en=1_025,
        de=512,
        fr=65,
        es=9,
        it=8,
        nl=1,
        É=2,
        **{"": 1, "\U0001d518": 1, "Ａ": 1},
    )
    rows += [
        (200_000 + i, text, None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "-", "1:x"])
    ]
    rows += [
        (None, None, None, None, None),
        (2**63 - 1, prose("long", 100_000), "en", "", -1),
        rows[0],
        rows[0],
    ]
    conflicting_columns = {
        name: lit("own") for name in ("key", "leaf", "group", "index", "root")
    }
    original_df, copy_df = (
        documents(spark, data).withColumns(conflicting_columns)
        for data in (rows, map(shout, rows))
    )
    report = manifest_report(original_df.repartition(3), copy_df).collect()
    assert Counter(map(tuple, report)) == Counter(brute_force_report(rows, shout))
    assert {row.verified for row in report} == {True, False}


def test_small_builders_write_contiguous_logs_and_reloaded_manifest_yields_valid_proofs(
    spark, tmp_path
):
    rows = make_corpus(en=100, **{f"x{size}": size for size in range(1, 11)})
    build_manifest(
        documents(spark, rows), ManifestLayout(fan_out=3, builder_levels=1)
    ).write(str(tmp_path))
    manifest = Manifest.read(spark, str(tmp_path))
    assert {manifest.root} == {row[3] for row in brute_force_report(rows, fan_out=3)}
    log = manifest.log.toPandas()
    assert set(log["tree"]) == {TOP_TREE, *range(11)}
    assert all(
        sorted(positions) == list(range(len(positions)))
        for _, positions in log.groupby("tree")["position"]
    )
    assert log.groupby(["tree", "level", "builder"]).size().max() == 3

    selected_keys = [rows[0][0], rows[99][0], rows[100][0]]
    proofs = manifest.proofs(manifest.leaves.where(col("key").isin(selected_keys)))
    computed_roots = proofs.select(
        "key", compute_root_from_proof(col("leaf"), col("proof"))
    )
    assert dict(computed_roots.collect()) == dict.fromkeys(selected_keys, manifest.root)


def test_audits_copy_with_missing_added_and_duplicate_key_rows(spark):
    rows = [
        (key, text, "en", None, None)
        for key, text in [(1, "lost"), (2, "twin"), (2, "other twin"), (3, "kept")]
    ]
    changed = [(2, "changed twin", "en", None, None), (4, "added", "en", None, None)]
    manifest = build_manifest(documents(spark, rows))
    copy_df = documents(spark, [*rows[2:], *changed])
    outcomes = {
        row.leaf: (row.folded_root is None, row.verified)
        for row in manifest.audit(copy_df).collect()
    }
    assert [outcomes[leaf_of(row)] for row in rows] == [
        (True, False),
        (False, False),
        (False, True),
        (False, True),
    ]
    assert sorted(manifest.unlisted(copy_df).collect()) == changed


@pytest.mark.parametrize("size", [0, 1])
def test_single_leaf_is_root_and_empty_table_has_no_root(spark, size):
    docs = documents(spark, make_corpus(en=size))
    assert manifest_report(docs, docs).collect() == list(
        brute_force_report(make_corpus(en=size))
    )
