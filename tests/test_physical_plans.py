"""Tests for the physical plan properties that jobs need to scale to a large cluster."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql.functions import col, count, when, xxhash64

from readnext import scratch
from readnext.operators import skew
from readnext.operators.events import get_active_users, filter_by_users
from readnext.operators.popularity import build_geo_lists
from readnext.operators.ranking import top_k
from readnext.plans import preparation


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode=None) -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Record every DataFrame that is checkpointed during the test."""
    dfs, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: dfs.append(df) or checkpoint(df)
    )
    return dfs


def test_funnel_scans_event_log_once(spark, small_site, plan_of):
    assert plan_of(preparation.dataset_funnel(spark, small_site)).count("FileScan") == 1


def test_global_ranking_is_broadcast_regardless_of_regional_ranking_size(
    spark, plan_of, checkpointed, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100_000)
    geo_columns = {
        "user_country": col("id").cast("string"),
        "user_region": col("id").cast("string"),
    }
    geo_scores = spark.range(5_000).withColumns(
        {**geo_columns, "item_id": col("id") % 9, "score": col("id")}
    )
    users = geo_scores.select(col("id").alias("user_id"), *geo_columns)
    build_geo_lists(
        users,
        geo_scores.selectExpr("id AS user_id", "item_id"),
        geo_scores,
        geo_scores.where("id < 9"),
        5,
    )
    initial_plan = plan_of(checkpointed[-1]).partition("Initial Plan")[2]
    assert re.findall(r"(\w+)Join \[place#\d+\]", initial_plan) == [
        "BroadcastHash",
        "SortMerge",
        "SortMerge",
    ]


def test_top_k_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(5_000).withColumn("team", col("id") % 2)
    assert re.search(
        r"Exchange.*WindowGroupLimit[^\n]*Partial",
        plan_of(top_k(df, ["team"], ["id"], 1_000)),
        re.S,
    )


def test_skewed_user_partition_is_split_in_shuffle_join(spark, plan_of, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.shuffle.partitions", "32")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    user_id = when(col("id") % 3 == 0, 0).otherwise(col("id") % 2_000)
    events = spark.range(60_000, numPartitions=4).select(
        user_id.alias("user_id"), xxhash64("id").alias("item_id")
    )
    joined = filter_by_users(events, scratch.materialize(get_active_users(events)))
    assert len(joined.toArrow()) == 60_000
    assert "skew=true" in plan_of(joined)

    with_totals = events.join(
        skew.aggregate_for_skew_join(events, "user_id", count("*").alias("events")),
        "user_id",
    )
    assert max(with_totals.toArrow()["events"].to_pylist()) == 20_020
    assert "skew=true" in plan_of(with_totals)


def test_equivalent_dataframes_stay_cached_until_last_context_exits(spark):
    df, equivalent_df = (spark.range(3).where("id > 0") for _ in range(2))
    with ExitStack() as stack:
        with scratch.cached(df):
            stack.enter_context(scratch.cached(equivalent_df))
        assert equivalent_df.storageLevel.useMemory
    assert not equivalent_df.storageLevel.useMemory


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.example:7077")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark)
