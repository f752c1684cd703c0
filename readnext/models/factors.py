"""Scoring, recommendation and storage for fitted latent factor models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from readnext.functions.vectors import dot
from readnext.numeric.arrow import vectors_to_matrix
from readnext.operators.neighbours import largest_products
from readnext.operators.ranking import union_with_label
from readnext.scratch import settle
from readnext.session import map_concurrently


@dataclass(frozen=True)
class FactorModel:
    """A factor model stored as ``(side, id, cluster, factors)`` rows, where ``side`` is ``'user'`` or ``'item'``.

    The score of a user-item pair is the dot product of the user's factors and the item's factors in that user's
    cluster. Every item has a row in every cluster. An unclustered model has only cluster 0.
    """

    table: DataFrame
    clusters: Sequence[int] = (0,)

    @classmethod
    def of(cls, users: DataFrame, items: DataFrame) -> FactorModel:
        """Build a model from user and item DataFrames, each with an id and a ``vector`` column."""
        factors = union_with_label(
            {"user": users.toDF("id", "factors"), "item": items.toDF("id", "factors")},
            "side",
        )
        return cls(
            settle(factors.select("side", "id", lit(0).alias("cluster"), "factors"))
        )

    @classmethod
    def empty(cls, spark: SparkSession) -> FactorModel:
        """Return an empty model for a matrix with no ratings."""
        return cls(
            spark.createDataFrame(
                [], "side string, id bigint, cluster int, factors array<double>"
            )
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> FactorModel:
        """Load a model from its stored ``table``."""
        return cls(table, range((table.agg(F.max("cluster")).first()[0] or 0) + 1))

    @property
    def users(self) -> DataFrame:
        return self._side("user")

    @property
    def items(self) -> DataFrame:
        return self._side("item")

    def truncated(self, rank: int) -> FactorModel:
        """Return a model with only the first ``rank`` factors. For an SVD, this is the truncated SVD of that rank."""
        return FactorModel(
            self.table.withColumn("factors", F.slice("factors", 1, rank)), self.clusters
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the user's ``cluster`` and a ``score`` to each pair. The score is null for unknown users or items."""
        with_user = pairs.join(
            self.users.withColumnRenamed("vector", "user_vector"), "user_id", "left"
        )
        joined = with_user.join(self.items, ["item_id", "cluster"], "left")
        return joined.select(
            *pairs.columns,
            "cluster",
            dot(col("user_vector"), col("vector")).alias("score"),
        )

    def recommend(self, seen: DataFrame, k: int) -> DataFrame:
        """Return ``(cluster, user_id, picks)`` with each user's top ``k`` items by score, excluding ``seen`` pairs."""

        def recommend_for_cluster(cluster: int) -> DataFrame:
            in_cluster = col("cluster") == cluster
            users, items = (
                df.where(in_cluster).drop("cluster") for df in (self.users, self.items)
            )
            return largest_products(users, items, k, excluded=seen)

        return union_with_label(
            map_concurrently(
                self.table.sparkSession, recommend_for_cluster, self.clusters
            ),
            "cluster",
        )

    def squared_error(self, train: DataFrame) -> DataFrame:
        """Return one row with the ``squared_error`` over all cells of the training matrix, including zeros.

        The sum of all squared scores is computed from two small Gram matrices per cluster, then corrected for the
        rated cells.
        """
        rating, score = col("rating"), col("score")
        corrections = self.score(train).select(
            (rating * (rating - 2 * score)).alias("part")
        )
        grams = self.table.select(
            (col("side") == "user").alias("of_user"), "cluster", "factors"
        ).mapInArrow(
            _compute_gram_entries,
            "of_user boolean, cluster bigint, cell bigint, value double",
        )
        user_gram, item_gram = (
            F.sum(when(col("of_user") == is_user, col("value")))
            for is_user in (True, False)
        )
        squares = (
            grams.groupBy("cluster", "cell")
            .agg((user_gram * item_gram).alias("part"))
            .select("part")
        )
        return corrections.unionByName(squares).agg(
            greatest(F.sum("part"), lit(0.0)).alias("squared_error")
        )

    def _side(self, side: str) -> DataFrame:
        side_df = self.table.where(col("side") == side)
        return side_df.select(
            col("id").alias(f"{side}_id"), "cluster", col("factors").alias("vector")
        )


def _compute_gram_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        factors = vectors_to_matrix(batch["factors"])
        groups = batch["cluster"].to_numpy() * 2 + batch["of_user"].to_numpy(
            zero_copy_only=False
        )
        for group in np.unique(groups).tolist():
            gram = (factors[groups == group].T @ factors[groups == group]).ravel()
            labels = {
                "of_user": np.full(len(gram), group % 2 == 1),
                "cluster": np.full(len(gram), group // 2),
            }
            yield pa.record_batch(
                {**labels, "cell": np.arange(len(gram)), "value": gram}
            )
