"""Tests for the corpus pipeline, using synthetic documents with one injected case per stage."""

import pytest
from pyspark.sql.functions import col, length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from readnext.llm.tables import SCHEMAS
from readnext.sources.tables import Table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_words,
    frame,
    prose,
    tokenizer_file,
    write_corpus,
)

BENCHMARK_ITEM = prose("benchmark item", 25)
CLEAN_DOCS = {doc_id: prose(doc_id, 150) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: prose(doc_id, 150).replace(" ", "### ") for doc_id in range(100, 140)
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: replace_words(CLEAN_DOCS[2], 70),
    202: f"{prose(202, 60)} {BENCHMARK_ITEM} {prose(-202, 60)}",
    203: f"{prose(203, 150)} pat@example.com",
}


def documents(texts):
    return [
        (doc_id, text, "en", None, text and len(text) or None) for doc_id, text in texts
    ]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS), 0)
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        if doc_id % 5
    ]
    rows = documents((CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items())
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=rows,
        labels=labels,
        benchmark=[(0, BENCHMARK_ITEM)],
    )


def test_applies_every_stage_and_preserves_clean_documents(spark, corpus, tmp_path):
    rows = corpus_pipeline.run(spark, corpus, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert {
        row.doc_id: tokenizer.decode(row.token_ids) for row in rows
    } == CLEAN_DOCS | {203: f"{prose(203, 150)} [EMAIL]"}
    assert all(row.round_trips for row in rows)
    stage_dfs = [
        Table(spark, str(tmp_path / name)).read() for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.count() for df in stage_dfs] == [64, 62, 61, 61, 61]
    assert stage_dfs[3].where(length("text") != col("n_chars")).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, corpus, name, stage):
    rows = documents(
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, CLEAN_DOCS[0]),
            *[(50, CLEAN_DOCS[1])] * 2,
            (51, prose("long", 40_000)),
        ]
    )
    conflicting_columns = {
        column: lit("own")
        for column in ("score", "leaks", "spans", "class_id", "token_ids")
    }
    docs_df = frame(spark, rows, SCHEMAS["documents"]).withColumns(conflicting_columns)
    result_df = stage(spark, docs_df, corpus)
    doc_ids = [row.doc_id for row in result_df.collect()]
    assert {None, 51} <= set(doc_ids) and doc_ids.count(50) == (
        1 if name == "near_dedup" else 2
    )
    assert name != "quality" or not {0, 1, 2} & set(doc_ids)
    assert name == "bpe" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, frame(spark, [], SCHEMAS["documents"]), corpus).collect() == []


def test_rerun_skips_completed_stages_and_rejects_changed_corpus(
    spark, tmp_path, monkeypatch
):
    def fail(*_):
        raise RuntimeError("stopped")

    def make_filter_stage(threshold):
        return lambda spark, docs_df, corpus_dir: docs_df.where(
            col("doc_id") > threshold
        )

    corpus_dir = write_corpus(tmp_path, documents=documents(enumerate("abcd")))
    output_dir = str(tmp_path / "prepared")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", make_filter_stage(1)), ("second", fail)]
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, corpus_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", fail), ("second", make_filter_stage(0))]
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.run(spark, corpus_dir, output_dir).collect()
    ) == [2, 3]
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(spark, write_corpus(tmp_path), output_dir)
