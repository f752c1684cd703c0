"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, redact and tokenize.

Each stage takes a session, the output of the previous stage, and the corpus directory, from which it reads labels and
benchmark items. All stages except the last preserve the input columns, including extra ones. Every stage accepts an
empty DataFrame and processes texts of any length without truncation.
"""

from __future__ import annotations

import argparse
import gc
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from readnext.llm.decontamination import drop_contaminated
from readnext.llm.near_duplicates import drop_near_duplicates
from readnext.llm.pii.detector import fit_detector
from readnext.llm.pii.examples import generate_synthetic_examples
from readnext.llm.queries import MIN_QUALITY, byte_pair_codec, quality_model
from readnext.llm.tables import read_corpus_table
from readnext.scratch import resolve_output_folder
from readnext.session import apply_defaults, build_session
from readnext.sources.site import table_state
from readnext.sources.tables import Table, validate_lineage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and blank texts, and those rejected by a classifier trained on the corpus's labelled documents.

    Each row is scored independently on its full text, so duplicate rows are either all kept or all dropped. A score
    equal to the threshold passes.
    """
    _release_memory(spark)
    model = quality_model(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return docs.where(
        col("text").rlike(r"(?U)\S") & (model.probability() >= MIN_QUALITY)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest id, from each cluster of exact and near duplicates.

    Null and empty texts form a single cluster. Very long texts are compared on all their shingles.
    """
    apply_defaults(spark)
    _release_memory(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table anywhere in their text, however long.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    _release_memory(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders throughout texts of any length, and recompute ``n_chars``.

    All rows are kept, including duplicates, and a null text stays null.
    """
    _release_memory(spark)
    redacted = fit_detector(generate_synthetic_examples(spark)).redact(docs)
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trips`` for every row, including duplicates.

    ``round_trips`` is true if the ids decode to the original text. A null text is treated as empty, and long texts are
    not truncated.
    """
    _release_memory(spark)
    return (
        byte_pair_codec()
        .round_trip(docs.select("doc_id", "text"))
        .select(
            "doc_id",
            "token_ids",
            size("token_ids").cast("bigint").alias("n_tokens"),
            (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
        )
    )


def _release_memory(spark: SparkSession) -> None:
    """Free the samples, plans and broadcasts of completed stages so that driver memory usage does not accumulate.

    Arrow and the JVM both retain freed memory until asked to release it, and Spark cleans up only after a GC.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    spark.sparkContext._jvm.java.lang.System.gc()


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus's documents, saving each stage's output as a Parquet ``Table`` in ``output_dir``.

    A rerun resumes after the last completed stage, and fails if the corpus has changed in the meantime.
    """
    folder = resolve_output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    states = {
        name: list(table_state(spark, sf_dir, name))
        for name in ("documents", "labels", "benchmark")
    }
    validate_lineage(spark, f"{folder}/origin", states)
    for name, stage in STAGES:
        docs = Table(spark, f"{folder}/{name}").read_or_build(
            partial(stage, spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus of raw documents into token ids."
    )
    parser.add_argument(
        "corpus_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="folder for each stage's result")
    options = parser.parse_args()
    run(build_session(), options.corpus_dir, options.output_dir)
