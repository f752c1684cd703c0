"""The steps from a site's raw tables to every recommender, each computed at most once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Sequence
from contextvars import copy_context
from functools import wraps
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from readnext.models.factors import FactorModel
from readnext.models.kmeans import CLUSTERS, cluster_users
from readnext.models.matrix import RatingMatrix
from readnext.models.nmf import fit_nmf
from readnext.models.svd import FACTORS, fit_clustered_svd, fit_svd
from readnext.operators import (
    articles,
    embeddings,
    events,
    features,
    hybrid,
    popularity,
    ratings,
    tfidf,
)
from readnext.operators.neighbours import BY_COSINE, Ranking, nearest
from readnext.operators.ranking import keep_only_item_ids, union_ranker_lists, union_all
from readnext.operators.shortlists import nearest_within_bounds
from readnext.scratch import keeps_only_result, settle
from readnext.session import run_concurrently, map_concurrently
from readnext.sources.site import read_table, table_state
from readnext.sources.tables import Table, validate_lineage

Result = TypeVar("Result")

LIST_LENGTH = 50
CONTENT_LIST_LENGTH = 100
STRATEGIES = (
    "popular",
    "geo",
    "svd",
    "nmf",
    "clustered_svd",
    "blend",
    "cascade",
    "tfidf",
    "embedding",
)


def step(compute: Callable[[Experiment], Result]) -> property:
    """A property that is computed on first use. A thread that asks for it meanwhile waits for the result."""

    @wraps(compute)
    def get(self: Experiment) -> Result:
        with self._locks.setdefault(compute.__name__, threading.Lock()):
            if compute.__name__ not in self._results:
                self._results[compute.__name__] = self._context.copy().run(
                    keeps_only_result(compute), self
                )
        return self._results[compute.__name__]

    return property(get)


class Experiment:
    """One split of a site's ratings and all that is fitted on it.

    With an ``artifacts_dir``, the ratings, popularity tables, locations and factor models are loaded from there.
    Any that is missing is built and stored first. The folder belongs to one state of the log and one set of
    parameters, and is refused for any other. With a ``word_vectors_dir``, the vectors that were learned into that
    folder take the place of the site's.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        artifacts_dir: str | None = None,
        factors: int = FACTORS,
        clusters: int = CLUSTERS,
        word_vectors_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.artifacts_dir = artifacts_dir
        self.factors = factors
        self.cluster_count = clusters
        self.word_vectors_dir = word_vectors_dir
        self._needs_places = False
        self._locks: dict[str, threading.Lock] = {}
        self._results: dict[str, Any] = {}
        # Steps outlive whoever asks for them first, so they belong to the workspace of the experiment's maker.
        self._context = copy_context()

    def table(self, name: str) -> DataFrame:
        """One of the site's raw tables."""
        return read_table(self.spark, self.data_dir, name)

    def steps(self, *names: str) -> list:
        """Several steps, computed side by side."""
        return list(
            map_concurrently(
                self.spark, lambda name: getattr(self, name), names
            ).values()
        )

    def given(self, **results: Any) -> Experiment:
        """A variant in which some steps have these results, and all others are computed anew from them."""
        sizes = self.factors, self.cluster_count
        variant = Experiment(
            self.spark,
            self.data_dir,
            None,
            *sizes,
            word_vectors_dir=self.word_vectors_dir,
        )
        variant._results.update(results)
        return variant

    @step
    def events(self) -> DataFrame:
        return events.valid_events(self.table("interactions"))

    @step
    def visits(self) -> DataFrame:
        return settle(events.visits(self.events))

    @step
    def pairs(self) -> DataFrame:
        """The summed strengths. If places are needed too, they come from ``visits`` and the log is read once."""
        has_places = self._needs_places or "visits" in self._results
        return settle(
            ratings.pair_strengths(self.visits if has_places else self.events)
        )

    @step
    def ratings(self) -> DataFrame:
        return self._artifact("ratings", lambda: ratings.split_ratings(self.pairs))

    @property
    def train(self) -> DataFrame:
        return self.ratings.where(~col("is_test")).select(
            "user_id", "item_id", "rating"
        )

    @property
    def test(self) -> DataFrame:
        return self.ratings.where("is_test").select("user_id", "item_id", "rating")

    @step
    def users(self) -> DataFrame:
        return settle(self.ratings.select("user_id").distinct())

    @step
    def popularity(self) -> DataFrame:
        return self._artifact(
            "popularity", lambda: popularity.item_popularity(self.pairs)
        )

    @step
    def geo_popularity(self) -> DataFrame:
        return self._artifact(
            "geo_popularity", lambda: popularity.geo_popularity(self.visits)
        )

    @step
    def locations(self) -> DataFrame:
        return self._artifact(
            "locations", lambda: events.get_latest_user_locations(self.visits)
        )

    @step
    def active_locations(self) -> DataFrame:
        return settle(events.filter_by_users(*self.steps("locations", "users")))

    @step
    def active_events(self) -> DataFrame:
        return events.filter_by_users(self.events, self.users)

    @step
    def category_domains(self) -> DataFrame:
        return settle(features.build_category_index(self.active_events))

    @step
    def matrix(self) -> RatingMatrix:
        return RatingMatrix.of(self.train)

    @step
    def clusters(self) -> DataFrame:
        return cluster_users(self.matrix, self.cluster_count)

    @step
    def svd(self) -> FactorModel:
        return self._model("svd", lambda: fit_svd(self.matrix, self.factors))

    @step
    def nmf(self) -> FactorModel:
        return self._model("nmf", lambda: fit_nmf(self.matrix, self.factors))

    @step
    def clustered_svd(self) -> FactorModel:
        return self._model(
            "clustered_svd",
            lambda: fit_clustered_svd(self.train, self.clusters, self.factors),
        )

    @step
    def catalogue(self) -> DataFrame:
        return articles.get_latest_articles(self.table("articles"))

    @step
    def languages(self) -> DataFrame:
        return settle(articles.get_article_languages(self.table("articles")))

    @step
    def bodies(self) -> DataFrame:
        return self._stored_bodies()

    @step
    def stop_words(self) -> articles.StopWords:
        return articles.collect_stop_words(self.table("stop_words"))

    @step
    def article_words(self) -> DataFrame:
        return settle(tfidf.tokenise_for_tfidf(self.catalogue, self.stop_words))

    @step
    def _vocabulary_and_vectors(self) -> tuple[DataFrame, DataFrame]:
        """One step, so that the articles' words, which are larger than both, go once it ends."""
        words = settle(tfidf.tokenise_for_tfidf(self.catalogue, self.stop_words))
        vocabulary = tfidf.build_vocabulary(words)
        return vocabulary, settle(tfidf.article_vectors(words, vocabulary))

    @property
    def vocabulary(self) -> DataFrame:
        return self._vocabulary_and_vectors[0]

    @property
    def article_vectors(self) -> DataFrame:
        return self._vocabulary_and_vectors[1]

    @step
    def profiles(self) -> DataFrame:
        return tfidf.build_user_profiles(*self.steps("train", "article_vectors"))

    @step
    def word_vectors(self) -> embeddings.WordVectors:
        if self.word_vectors_dir is None:
            return embeddings.WordVectors.of(self.table("word_vectors"))
        return embeddings.WordVectors.of(
            Table(self.spark, f"{self.word_vectors_dir}/word_vectors").read()
        )

    @step
    def article_embeddings(self) -> DataFrame:
        return settle(
            embeddings.embed_articles(
                self.catalogue, *self.steps("stop_words", "word_vectors")
            )
        )

    @step
    def user_embeddings(self) -> DataFrame:
        """It stores the bodies for itself, so that they go once it ends."""
        inputs = run_concurrently(
            self.spark,
            lambda: self.train,
            self._stored_bodies,
            lambda: self.word_vectors,
        )
        return embeddings.embed_users(*inputs)

    def from_profiles(
        self, derive: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """The rows of ``derive(profiles, training ratings)``, which must treat each user on their own.

        They are computed at once, for a share of the users at a time, so the disks never hold all profiles.
        """
        of_share = keeps_only_result(
            lambda profiles, train: settle(derive(profiles, train))
        )
        return union_all(
            of_share(*share)
            for share in tfidf.iter_profile_batches(
                *self.steps("train", "article_vectors")
            )
        )

    def lists(self, strategy: str, k: int = LIST_LENGTH) -> DataFrame:
        """The active users' lists of up to ``k`` items under one of ``STRATEGIES``.

        The two content strategies keep items that the user has seen, and can bring them into ``'cascade'``.
        """
        match strategy:
            case "popular":
                return popularity.build_popular_lists(
                    *self.steps("users", "train", "popularity"), k
                )
            case "geo":
                self._needs_places = True
                return popularity.build_geo_lists(
                    *self.steps(
                        "active_locations", "train", "geo_popularity", "popularity"
                    ),
                    k,
                )
            case "svd" | "nmf" | "clustered_svd":
                return getattr(self, strategy).recommend(self.train, k)
            case "tfidf":
                return self._tfidf_lists(k)
            case "embedding":
                return nearest_within_bounds(
                    *self.steps("user_embeddings", "article_embeddings"), k
                )
            case "blend":
                return self.blend_lists(k)
            case "cascade":
                return self.cascade_lists(k)
        raise ValueError(
            f"unknown strategy {strategy!r}; choose from {', '.join(STRATEGIES)}"
        )

    def many_lists(
        self, strategies: Iterable[str], k: int = LIST_LENGTH
    ) -> dict[str, DataFrame]:
        """``lists`` for several strategies, fitted side by side."""
        return map_concurrently(
            self.spark, lambda strategy: self.lists(strategy, k), strategies
        )

    def many_bare_lists(
        self, strategies: Iterable[str], k: int = LIST_LENGTH
    ) -> dict[str, DataFrame]:
        """``many_lists`` with item ids only. Each strategy's are computed at once, and its scored lists then go."""
        stored = keeps_only_result(
            lambda strategy: settle(keep_only_item_ids(self.lists(strategy, k)))
        )
        return map_concurrently(self.spark, stored, strategies)

    def blend_lists(
        self, k: int, weights: Sequence[int] = hybrid.BLEND_WEIGHTS
    ) -> DataFrame:
        """The two-way hybrid, with weights in tenths for the SVD and the non-negative factorisation."""
        sources = self.many_lists(("svd", "nmf"), 2 * k)
        return hybrid.blend(union_ranker_lists(sources), list(sources), k, weights)

    def cascade_lists(
        self, k: int, weights: Sequence[int] = hybrid.CASCADE_WEIGHTS
    ) -> DataFrame:
        """The four-way hybrid, with weights in tenths for the SVD, TF-IDF, geographic and global popularity."""

        def source(strategy: str) -> DataFrame:
            if strategy == "tfidf":
                return self._tfidf_lists(k, Ranking(larger_id_first=True))
            return self.lists(strategy, k)

        sources = map_concurrently(
            self.spark, source, ("svd", "tfidf", "geo", "popular")
        )
        return hybrid.cascade(union_ranker_lists(sources), list(sources), k, weights)

    @step
    def _checked_artifacts_dir(self) -> str:
        log = table_state(self.spark, self.data_dir, "interactions")
        origin = {
            **log._asdict(),
            "factors": self.factors,
            "clusters": self.cluster_count,
        }
        validate_lineage(self.spark, f"{self.artifacts_dir}/origin", origin)
        return self.artifacts_dir

    def _tfidf_lists(self, k: int, ranking: Ranking = BY_COSINE) -> DataFrame:
        return self.from_profiles(
            lambda profiles, _: nearest(profiles, self.article_vectors, k, ranking)
        )

    def _stored_bodies(self) -> DataFrame:
        return settle(self.catalogue.select("item_id", "body"))

    def _artifact(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if self.artifacts_dir is None:
            return settle(build())
        return Table(self.spark, f"{self._checked_artifacts_dir}/{name}").read_or_build(
            build
        )

    def _model(self, name: str, fit: Callable[[], FactorModel]) -> FactorModel:
        if self.artifacts_dir is None:
            return fit()
        return FactorModel.from_table(self._artifact(name, lambda: fit().table))
