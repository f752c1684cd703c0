"""Tests for code paths used only for very large or skewed data, triggered by lowering their thresholds."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, lit, row_number

from readnext.operators import skew
from readnext.operators.embeddings import components, embed_users
from readnext.operators.ranking import with_row_number
from tests.compare import PlanResults, assert_same_rows, run_sql_definition


def assert_plans_match(spark, site, *plan_names):
    results = PlanResults(spark, site, plan_names)
    for name in plan_names:
        assert_same_rows(results[name], run_sql_definition(site, name))


def test_number_of_skewed_keys_is_not_capped(spark, monkeypatch):
    monkeypatch.setattr(skew, "HEAVY_KEY_ROWS", 2)
    df = spark.range(11_000).select((col("id") % 4_000).alias("key"))
    flagged_df = skew.SkewedKeys.of(df, "key").flag(df)
    assert dict(flagged_df.groupBy("is_heavy").count().collect()) == {
        True: 9_000,
        False: 2_000,
    }


def test_quantile_bands_are_balanced_for_skewed_key_with_sequential_ids(spark):
    df = spark.range(60_000).withColumn("user_id", lit(1))
    band_counts = (
        df.groupBy(skew.SkewedKeys.of(df, "user_id").quantile_band(df, "id"))
        .count()
        .collect()
    )
    assert (
        len(band_counts) == skew.NUM_BANDS
        and max(count for _, count in band_counts) < 2 * 60_000 / skew.NUM_BANDS
    )


def test_row_numbers_are_consecutive_across_partitions_in_skewed_group(spark):
    rng = random.Random(1)
    rows = [
        (row_id, rng.choice("aaaabc"), rng.choice([1, 1, 1, 2, 3]))
        for row_id in range(30_000)
    ]
    df = spark.createDataFrame(rows, "id bigint, team string, score int")
    order_by = [desc("score"), "id"]
    expected_df = df.withColumn(
        "place",
        row_number().over(Window.partitionBy("team").orderBy(*order_by)).cast("bigint"),
    )
    assert_same_rows(
        with_row_number(df, order_by, "place", within=["team"]).toArrow(),
        expected_df.toArrow(),
    )
