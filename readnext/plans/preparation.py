"""Jobs that prepare ratings and the article catalogue from raw logs, and related data quality reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from readnext.operators import articles, events, ratings
from readnext.operators.embeddings import filter_strong_ratings
from readnext.operators.ranking import get_latest_by_key
from readnext.plans.experiment import Experiment
from readnext.scratch import resolve_output_folder
from readnext.session import run_concurrently
from readnext.sources.site import read_table
from readnext.sources.tables import overwrite_table

log = logging.getLogger(__name__)


def weighted_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Assign a strength to each event with a known event type.

    Other rows are written to the ``rejected_events`` table. If ``strict``, they also cause the returned query to fail.
    """
    interactions = read_table(spark, data_dir, "interactions")
    overwrite_table(
        events.rejected_events(interactions),
        f"{resolve_output_folder(spark, output_dir)}/rejected_events",
    )
    return events.valid_events(interactions, strict=strict).select(
        "seq", "user_id", "item_id", "strength"
    )


def article_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the article log, keeping the latest share event for each article."""
    return Experiment(spark, data_dir).catalogue


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's events and distinct items, and flag users who meet the cold-start threshold as active."""
    activity = events.count_user_activity(Experiment(spark, data_dir).events)
    return activity.withColumn("is_active", col("items") >= events.MIN_ITEMS)


def prepare_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build implicit ratings for active users from the event log, with an 80/20 train/test split per user.

    The splits are written as the ``side=train`` and ``side=test`` partitions of the ``ratings`` table, so a rerun
    replaces both atomically. The count of rows with an unknown event type is logged and written to ``ratings_report``.
    """
    experiment = Experiment(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)

    def write_ratings() -> DataFrame:
        split_label = when(col("is_test"), "test").otherwise("train")
        return overwrite_table(
            ratings.split_ratings(experiment.pairs).withColumn("side", split_label),
            f"{folder}/ratings",
            ["side"],
        )

    def write_report() -> None:
        rejected_count = events.rejected_events(experiment.table("interactions")).agg(
            count("*").alias("rejected")
        )
        log.info(
            "rejected %d rows of unknown event type",
            overwrite_table(rejected_count, f"{folder}/ratings_report").first()[0],
        )

    stored_ratings, _ = run_concurrently(spark, write_ratings, write_report)
    return stored_ratings.drop("side")


def strong_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training ratings that are high enough to contribute to a user's embedding."""
    return filter_strong_ratings(Experiment(spark, data_dir).train)


def dataset_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events, users and user-item pairs remaining after each preparation step."""
    return ratings.compute_funnel_counts(read_table(spark, data_dir, "interactions"))


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's training and test history as parallel arrays of items and ratings."""
    rounded_ratings = ratings.split_ratings(
        Experiment(spark, data_dir).pairs
    ).withColumn("rating", F.round("rating", 6))
    return ratings.build_histories(rounded_ratings, by=["user_id", "is_test"])


def latest_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user's latest logged event as their detail record."""
    valid_events = Experiment(spark, data_dir).events.drop("strength")
    return get_latest_by_key(valid_events, ["user_id"], "seq").join(
        events.get_active_users(valid_events), "user_id"
    )


def user_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last known country and region."""
    return events.get_latest_user_locations(Experiment(spark, data_dir).events)


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the test set has a known location for the geographic recommender to use."""
    experiment = Experiment(spark, data_dir)
    return events.compute_location_coverage(
        experiment.test, events.get_latest_user_locations(experiment.events)
    )


def unknown_rated_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated items that have no share event and are therefore unavailable to content-based recommenders."""
    experiment = Experiment(spark, data_dir)
    return articles.find_unknown_items(
        ratings.split_ratings(experiment.pairs), experiment.table("articles")
    )


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training ratings as sparse matrix entries with contiguous row and column indices."""
    return ratings.with_matrix_indices(Experiment(spark, data_dir).train)
