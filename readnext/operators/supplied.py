"""Operators for lists and scores supplied by external recommenders.

Supplied lists have one row per user and ranker: ``(user_id, ranker, item_ids)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_intersect,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    isnan,
    size,
    sort_array,
)

from readnext.functions.lists import (
    deduplicate_by_item,
    coalesce_to_empty,
    deduplicate_items,
)
from readnext.operators.evaluation import with_capped_recall
from readnext.operators.ratings import USER_ITEM_KEY


def lists_from_scores(scores: DataFrame, batches: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` items from a ``scores`` array aligned with the ``item_ids`` of its batch.

    Ties are broken in favour of the larger item id. Entries with a null id or a null or NaN score are ignored, and
    duplicate items keep their highest score.
    """

    def is_valid(pick: Column) -> Column:
        return (
            pick["item_id"].isNotNull()
            & pick["score"].isNotNull()
            & ~isnan(pick["score"])
        )

    aligned = scores.join(batches, "batch_id").withColumnsRenamed(
        {"scores": "score", "item_ids": "item_id"}
    )
    sorted_picks = sort_array(
        F.filter(arrays_zip("score", "item_id"), is_valid), asc=False
    )
    ranked_lists = aligned.select(
        "user_id", coalesce_to_empty(sorted_picks).alias("picks")
    )
    return ranked_lists.withColumn("picks", deduplicate_by_item(col("picks"), k))


def exclude_seen_items(lists: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` distinct items in each supplied list that the user has not seen."""
    exploded = lists.select(
        "user_id",
        "ranker",
        explode(deduplicate_items(col("item_ids"))).alias("item_id"),
    )
    seen_matches = exploded.join(seen, USER_ITEM_KEY, "left_semi")
    seen_by_list = seen_matches.groupBy("user_id", "ranker").agg(
        collect_list("item_id").alias("seen")
    )
    unseen = array_except(
        deduplicate_items(col("item_ids")), coalesce_to_empty(col("seen"))
    )
    return lists.join(seen_by_list, ["user_id", "ranker"], "left").select(
        "user_id", "ranker", F.slice(unseen, 1, k).alias("item_ids")
    )


def compute_supplied_recall(
    lists: DataFrame, ground_truth: DataFrame, k: int
) -> DataFrame:
    """Return ``(ranker, user_id, hits, denominator, recall)`` for users with both a list and non-empty ground truth.

    Lists are not truncated but the denominator is capped at ``k``, so recall can exceed 1.
    """
    relevant_items = ground_truth.select(
        "user_id", array_compact("item_ids").alias("read")
    ).where(size("read") > 0)
    joined = lists.where(col("item_ids").isNotNull()).join(relevant_items, "user_id")
    scored = with_capped_recall(
        joined, size(array_intersect("item_ids", "read")), size("read"), k
    )
    return scored.select("ranker", "user_id", "hits", "denominator", "recall")


def compute_ranker_overlap(lists: DataFrame, k: int) -> DataFrame:
    """Count the shared and exclusive top-``k`` items for each pair of rankers, over users with a list from both.

    Each user has one row per ranker, so the comparisons per user are bounded by the number of output rows.
    """

    def build_join_side(side: str) -> DataFrame:
        return lists.select(
            "user_id",
            col("ranker").alias(f"ranker_{side}"),
            deduplicate_items(col("item_ids"), k).alias(side),
        )

    ranker_pairs = (
        build_join_side("a")
        .join(build_join_side("b"), "user_id")
        .where(col("ranker_a") < col("ranker_b"))
    )
    overlap_count = F.sum(size(array_intersect("a", "b")))
    return ranker_pairs.groupBy("ranker_a", "ranker_b").agg(
        count("*").alias("users"),
        overlap_count.alias("common"),
        (F.sum(size("a")) - overlap_count).alias("only_a"),
        (F.sum(size("b")) - overlap_count).alias("only_b"),
    )
