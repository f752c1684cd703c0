"""Test that the corpus operators run on Python workers that cannot import the package."""

import os
import subprocess
import sys
from pathlib import Path

import readnext

PROGRAM = """
import importlib.util
import sys

sys.path.insert(0, sys.argv[1])
from readnext.llm import fixity, prefix_trie, queries, tables, warc
from readnext.session import build_session, map_concurrently

spark, folder = build_session("local[4]", {"spark.default.parallelism": "2"}), sys.argv[2]
assert spark.sparkContext.parallelize([0], 1).map(lambda _: importlib.util.find_spec("readnext") is None).first()
documents, turns = (tables.read_corpus_table(spark, folder, name) for name in ("documents", "conversations"))
archives = documents.selectExpr("'only' AS replica", "string(doc_id) AS archive", "binary(text) AS content")
reports = [
    queries.near_duplicate_classes,
    queries.near_duplicate_embeddings,
    queries.document_languages,
    queries.document_quality,
    queries.document_likelihoods,
    queries.repeated_passages,
    queries.nearest_embeddings,
    queries.personal_data,
    queries.benchmark_leaks,
    queries.token_round_trip,
    lambda *_: queries.manifest_report(documents, documents),
    lambda *_: queries.prefix_report(prefix_trie.number_turns(turns)),
    lambda *_: fixity.audit_replicas(warc.archive_records(archives), ["only"]),
]
assert all(map_concurrently(spark, lambda report: report(spark, folder).collect(), reports).values())
"""


def test_operators_run_without_package_on_workers(small_site, tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [
        sys.executable,
        "-c",
        PROGRAM,
        str(Path(readnext.__file__).parents[1]),
        small_site,
    ]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=900
    )
    assert result.returncode == 0, result.stderr[-3_000:]
