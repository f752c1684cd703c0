"""Global and geographic item popularity, popularity-based recommenders and their evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, when

from readnext.functions.events import fill_unknown_category
from readnext.operators import popularity, sketches
from readnext.operators.evaluation import compare_recall, compute_user_recall
from readnext.operators.ranking import (
    with_row_number,
    explode_ranked_lists,
    union_with_label,
)
from readnext.operators.ratings import USER_ITEM_KEY
from readnext.plans.experiment import LIST_LENGTH, Experiment
from readnext.scratch import materialize
from readnext.session import run_concurrently, map_concurrently


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by total event strength."""
    scores = popularity.item_popularity(Experiment(spark, data_dir).events)
    return with_row_number(scores, [desc("score"), "item_id"], "rank")


def geo_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each item's event strength by country and region."""
    return popularity.geo_popularity(Experiment(spark, data_dir).events)


def approx_top_items(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Estimate the most popular items without keeping a total for every item."""
    return sketches.estimate_heavy_hitters(Experiment(spark, data_dir).events, k)


def approx_audience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, items and user-item pairs by country and overall, to size the rating matrix up front."""
    return sketches.estimate_audience_counts(Experiment(spark, data_dir).events)


def recommend_popular(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the most popular unseen items to each active user."""
    return explode_ranked_lists(Experiment(spark, data_dir).lists("popular", k)).drop(
        "tier"
    )


def recommend_geo(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend items popular in each active user's region, falling back to country and then global popularity."""
    return explode_ranked_lists(Experiment(spark, data_dir).lists("geo", k))


def geo_recall_by_country(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Compare the recall of the geographic and global popularity recommenders by country."""
    experiment = Experiment(spark, data_dir)
    strategies = ("geo", "popular")
    user_recall = compute_user_recall(
        experiment.many_lists(strategies, k), experiment.test, k, "strategy"
    )
    is_geo = col("strategy") == "geo"
    country_totals = (
        user_recall.join(experiment.locations, "user_id", "left")
        .groupBy(fill_unknown_category(col("user_country")).alias("user_country"))
        .agg(
            count_if(is_geo).alias("users"),
            F.sum(when(is_geo, col("denominator"))).alias("denominator"),
            *(
                F.sum(when(col("strategy") == name, col("hits"))).alias(f"{name}_hits")
                for name in strategies
            ),
        )
    )
    recall_columns = {
        f"{name}_recall": col(f"{name}_hits") / col("denominator")
        for name in strategies
    }
    return country_totals.withColumns(recall_columns)


def popularity_leakage_recall(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Measure how leakage from held-out events affects the recall of the popularity recommenders.

    Basis ``'all'`` counts every valid event; ``'train'`` counts only events for user-item pairs in the training set.
    """
    experiment = Experiment(spark, data_dir)

    def build_train_only_lists() -> dict[str, DataFrame]:
        users, locations, train = experiment.steps("users", "active_locations", "train")
        train_events = materialize(
            popularity.aggregate_events_for_pairs(
                experiment.events, train.select(*USER_ITEM_KEY)
            )
        )
        global_scores = popularity.item_popularity(train_events)
        geo_scores = popularity.geo_popularity(train_events)
        popular_lists, geo_lists = run_concurrently(
            spark,
            lambda: popularity.build_popular_lists(users, train, global_scores, k),
            lambda: popularity.build_geo_lists(
                locations, train, geo_scores, global_scores, k
            ),
        )
        return {"popular": popular_lists, "geo": geo_lists}

    def compute_recall(basis: str) -> DataFrame:
        lists = (
            experiment.many_lists(("popular", "geo"), k)
            if basis == "all"
            else build_train_only_lists()
        )
        return compare_recall(lists, experiment.test, k, "strategy")

    recall_by_basis = union_with_label(
        map_concurrently(spark, compute_recall, ("all", "train")), "basis"
    )
    return recall_by_basis.select(
        "strategy", "basis", "hits", "denominator", "global_recall"
    )
