"""Jobs that combine, backfill and evaluate the output of external recommenders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from readnext.operators import hybrid, supplied
from readnext.operators.evaluation import GOOD_RECALL_THRESHOLD, summarise_recall
from readnext.operators.popularity import backfill_with_popular
from readnext.operators.ranking import explode_ranked_lists
from readnext.operators.sketches import estimate_recall_quantiles
from readnext.plans.experiment import LIST_LENGTH, Experiment
from readnext.sources.site import read_table

RANKERS = ("r1", "r2", "r3", "r4")


def recommend_from_scores(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``k`` items from an external model's arrays of similarity scores."""
    scores = read_table(spark, data_dir, "supplied_scores")
    batches = read_table(spark, data_dir, "score_batches")
    return explode_ranked_lists(supplied.lists_from_scores(scores, batches, k)).select(
        "user_id", "rank", "item_id", "score"
    )


def blend_supplied_lists(
    spark: SparkSession,
    data_dir: str,
    k: int = LIST_LENGTH,
    rankers: Sequence[str] = RANKERS[:2],
    weights: Sequence[int] = hybrid.BLEND_WEIGHTS,
) -> DataFrame:
    """Blend two rankers' lists, taking common items first and then a weighted quota from each."""
    return explode_ranked_lists(
        hybrid.blend(read_table(spark, data_dir, "supplied_lists"), rankers, k, weights)
    )


def cascade_supplied_lists(
    spark: SparkSession,
    data_dir: str,
    k: int = LIST_LENGTH,
    rankers: Sequence[str] = RANKERS,
    weights: Sequence[int] = hybrid.CASCADE_WEIGHTS,
) -> DataFrame:
    """Combine four rankers' lists, taking consensus items first and then a weighted quota from each."""
    return explode_ranked_lists(
        hybrid.cascade(
            read_table(spark, data_dir, "supplied_lists"), rankers, k, weights
        )
    )


def cascade_weight_sweep(
    spark: SparkSession,
    data_dir: str,
    k: int = LIST_LENGTH,
    rankers: Sequence[str] = RANKERS,
) -> DataFrame:
    """Tune the four-ranker cascade with a grid search over all integer weights that sum to ten."""
    lists = read_table(spark, data_dir, "supplied_lists")
    ground_truth = read_table(spark, data_dir, "supplied_truth")
    return hybrid.grid_search_cascade_weights(lists, ground_truth, rankers, k)


def backfill_supplied_lists(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Prepare external lists for serving by removing seen items and backfilling with popular items."""
    experiment = Experiment(spark, data_dir)
    lists = backfill_with_popular(
        experiment.table("supplied_lists"), *experiment.steps("train", "popularity"), k
    )
    return explode_ranked_lists(lists).drop("score")


def ranker_overlap(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute the pairwise overlap between external recommenders' lists."""
    return supplied.compute_ranker_overlap(
        read_table(spark, data_dir, "supplied_lists"), k
    )


def evaluate_supplied_lists(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute recall per ranker and user against the supplied ground truth."""
    lists = read_table(spark, data_dir, "supplied_lists")
    ground_truth = read_table(spark, data_dir, "supplied_truth")
    return supplied.compute_supplied_recall(lists, ground_truth, k)


def supplied_recall_summary(
    spark: SparkSession,
    data_dir: str,
    k: int = LIST_LENGTH,
    good_recall: float = GOOD_RECALL_THRESHOLD,
) -> DataFrame:
    """Compare external recommenders by pooled, mean and median recall and the fraction of users with good recall."""
    return summarise_recall(
        evaluate_supplied_lists(spark, data_dir, k), "ranker", good_recall
    )


def approx_recall_quantiles(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Estimate quantiles of per-user recall for each external recommender."""
    return estimate_recall_quantiles(
        evaluate_supplied_lists(spark, data_dir, k), "ranker"
    )
