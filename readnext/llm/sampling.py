"""Deterministic, bounded-size sampling for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from readnext.operators.ranking import top_k
from readnext.operators.skew import aggregate_for_skew_join

_HASH_RANGE = 1 << 40


def bounded_sample(
    df: DataFrame, key: str, limit: int, stratify_by: str | None = None
) -> DataFrame:
    """Return up to ``limit`` distinct rows with the lowest ``key`` hashes, overall or per ``stratify_by`` value.

    Intended for narrow rows. They are prefiltered to just over twice the limit to avoid sorting an entire group.
    """
    hash_fraction = pmod(xxhash64(key), lit(_HASH_RANGE)) / _HASH_RANGE
    distinct_df = df.distinct()
    sort_keys = [hash_fraction, *df.columns]
    oversample_size = 2 * limit + 50
    if stratify_by is None:
        return (
            distinct_df.where(hash_fraction * distinct_df.count() <= oversample_size)
            .orderBy(*sort_keys)
            .limit(limit)
        )
    group_sizes = aggregate_for_skew_join(
        distinct_df, stratify_by, count("*").alias("group_rows")
    )
    candidates = distinct_df.join(group_sizes, stratify_by).where(
        hash_fraction * col("group_rows") <= oversample_size
    )
    return top_k(candidates, [stratify_by], sort_keys, limit).select(*df.columns)
