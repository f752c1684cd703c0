"""SVD recommendations for serving, updated incrementally without refitting or rescanning the historical log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from readnext.functions.lists import coalesce_to_empty
from readnext.models.factors import FactorModel
from readnext.models.fold_in import fold_in
from readnext.operators.ranking import explode_ranked_lists
from readnext.scratch import Workspace, keeps_only_result, settle
from readnext.sources.tables import KeyedTable
from readnext.stores.ratings import RatingStore

_LISTS_SCHEMA = (
    "user_id bigint, picks array<struct<item_id: bigint, score: double>>, change string"
)


class RecommendationStore:
    """Recommendations stored as one row per user, so a refresh replaces the whole list, even with a shorter or empty one.

    Version ``n`` of this store reflects version ``n`` of a ``RatingStore``. A single write therefore commits both the
    new lists and the last processed ratings version, and the next refresh catches up after an interrupted or missed one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.lists = KeyedTable(spark, path, _LISTS_SCHEMA, ["user_id"])

    def start_from(self, build_initial_recs: Callable[[], DataFrame]) -> None:
        """Compute and store recommendations for the model's training users. No-op if already initialized."""
        if self.lists.version() is None:
            self.lists.upsert(
                build_initial_recs().select(
                    "user_id", "picks", lit("kept").alias("change")
                ),
                0,
            )

    @keeps_only_result
    def refresh(self, model: FactorModel, rating_store: RatingStore, k: int) -> None:
        """Recompute the top ``k`` unrated items for each active user whose ratings have changed."""
        processed_version = self.lists.version()
        latest_version = rating_store.version()
        if latest_version <= processed_version:
            return
        with Workspace() as workspace:
            workspace.keep_only(
                histories := settle(
                    rating_store.changed_histories(since=processed_version + 1)
                )
            )
        recs = fold_in(model, histories).recommend(histories, k)
        model_users = model.users.select("user_id", lit("refreshed").alias("change"))
        updates = (
            histories.select("user_id")
            .distinct()
            .join(recs, "user_id", "left")
            .join(model_users, "user_id", "left")
        )
        change_type = coalesce("change", lit("new")).alias("change")
        self.lists.upsert(
            updates.select(
                "user_id", coalesce_to_empty(col("picks")).alias("picks"), change_type
            ),
            latest_version,
        )

    def read(self) -> DataFrame:
        """Return recommendations as ``(user_id, rank, item_id, score, change)`` rows.

        ``change`` is ``'kept'`` for a list from the original model fit, ``'refreshed'`` for one recomputed since, and
        ``'new'`` for a user the model was not trained on.
        """
        return explode_ranked_lists(self.lists.read()).select(
            "user_id", "rank", "item_id", "score", "change"
        )
