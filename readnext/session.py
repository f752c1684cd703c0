"""Spark session setup and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import lru_cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

SQL_DEFAULTS = {
    # By default, AQE splits a skewed join partition only if that requires no extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default minimum of 1 MB is seconds of work for shuffled ids. The minimum only matters when cores are idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}

APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing call sites costs about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job exceeds the default codegen cache size of 100 classes, and most classes are reused across jobs.
    "spark.sql.codegen.cache.maxEntries": "5000",
}

MAX_CONCURRENT_JOBS = 6


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for this library. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName("readnext").config(
        map={**APPLICATION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the SQL defaults that the jobs rely on, without overriding values already set on the session."""
    local_defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for name, value in (
        SQL_DEFAULTS | local_defaults if is_local(spark) else SQL_DEFAULTS
    ).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


@lru_cache(maxsize=1)
def non_adaptive(spark: SparkSession) -> SparkSession:
    """Return a separate session with AQE disabled, to plan fixed-partition queries once and run each as one job."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``df`` to another session in the same application, so that it runs with that session's configuration."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def map_concurrently(
    spark: SparkSession, job: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run ``job`` concurrently for each key, so that one job can use cores left idle between another's stages."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), key
            )
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run distinct jobs concurrently and return their results in argument order."""
    return list(map_concurrently(spark, lambda job: job(), jobs).values())
