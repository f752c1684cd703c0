"""Reports that each apply one operator to a whole corpus. Most take a Spark session and the corpus directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    lit,
    log2,
    sha2,
    size,
    transform,
    when,
)

from readnext.llm.bpe import BytePairCodec
from readnext.llm.decontamination import find_leaks
from readnext.llm.embedding_duplicates import embedding_components
from readnext.llm.inner_products import top_inner_products
from readnext.llm.language_id import fit_language_code
from readnext.llm.likelihood import SubwordModel
from readnext.llm.manifest import build_manifest
from readnext.llm.near_duplicates import find_duplicate_classes
from readnext.llm.pii.candidates import STRICT_PATTERNS
from readnext.llm.pii.detector import fit_detector
from readnext.llm.pii.examples import generate_synthetic_examples
from readnext.llm.prefix_trie import build_prefix_trie
from readnext.llm.quality import QualityModel, fit_quality_model
from readnext.llm.repeats import remove_repeats
from readnext.llm.tables import read_corpus_table
from readnext.llm.word_baseline import word_baseline

MIN_QUALITY = 0.3


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents and flagging the rest as held out."""
    docs = _read_documents_with_holdout(spark, data_dir, folds=3, fold=1)
    model = fit_language_code(docs.where(~col("held_out")))
    return model.identify(docs.select("doc_id", "held_out", "text")).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, with a fifth of the labels held out from training."""
    docs = _read_documents_with_holdout(spark, data_dir, folds=5, fold=0)
    model = quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~_in_fold(5, 0))
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return model.score(docs).select(
        "doc_id", "held_out", "score", predicted.alias("predicted")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id among its exact and near duplicates."""
    return find_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under the subword model and a word baseline; a tenth is held out."""
    docs = _read_documents_with_holdout(spark, data_dir, folds=10, fold=0).select(
        "doc_id", "held_out", "text"
    )
    is_training = ~col("held_out")
    model = SubwordModel.from_sentencepiece(
        _tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    )
    scored = word_baseline(model.fit(docs.where(is_training)).score(docs), is_training)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicates of earlier documents, and hash the remaining text."""
    deduplicated = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the top ``k`` neighbours of every fiftieth embedding by inner product, quantising components to 1/256."""

    def quantise(component: Column) -> Column:
        return when(
            F.abs(component) < float("inf"), floor(256 * component.cast("double"))
        )

    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "vector", transform("embedding", quantise)
    )
    return top_inner_products(vectors.where(col("vec_id") % 50 == 0), vectors, k)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of those flagged ``certain``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    detections = fit_detector(generate_synthetic_examples(spark)).find(
        read_corpus_table(spark, data_dir, "documents")
    )
    certain_spans = F.filter("spans", lambda span: span.certain)
    return detections.select(
        "doc_id",
        *(
            (size(certain_spans) - size(array_remove(certain_spans["kind"], kind)))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in STRICT_PATTERNS
        ),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds benchmark items, how many, the highest similarity, and where they stand."""
    matches = find_leaks(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return matches.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        "leaks",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    return (
        byte_pair_codec(tokenizer_dir)
        .round_trip(read_corpus_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            size("token_ids").cast("bigint").alias("n_tokens"),
            sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
                "ids_sha256"
            ),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count at cosine >= 0.95 and the smallest id in its connected component."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def manifest_report(documents: DataFrame, replica: DataFrame) -> DataFrame:
    """Return each document's manifest digests, a digest of its proof, and whether its ``replica`` row verifies."""
    siblings = array_join(
        transform("proof", lambda step: concat(step["before"], step["after"])), ""
    )
    audited = (
        build_manifest(documents)
        .audit(replica)
        .withColumn("proof", sha2(siblings, 256))
    )
    return audited.withColumnRenamed("proof", "proof_sha256")


def prefix_report(
    numbered_turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node with a digest of the ids of the conversations that end there."""
    return (
        build_prefix_trie(numbered_turns, conversations)
        .with_end_digests()
        .drop("words")
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the corpus quality model, using the log2 bucket of each document's declared length as metadata."""
    return fit_quality_model(docs, labels, metadata=[floor(log2("n_chars"))])


def byte_pair_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the corpus's BPE tokenizer."""
    return BytePairCodec.from_file(_tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR, to the folder that holds {name}"
        )
    return os.path.join(tokenizer_dir, name)


def _in_fold(folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _read_documents_with_holdout(
    spark: SparkSession, data_dir: str, folds: int, fold: int
) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(folds, fold)
    )
