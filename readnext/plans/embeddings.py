"""Plans for the document embedding recommender, from text cleaning to recall evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from readnext.models.word_vectors import DIMENSIONS, MIN_ARTICLES, train_word_vectors
from readnext.operators.embeddings import (
    WordVectors,
    tokenise_for_embedding,
    components,
    embed_articles,
    embed_users,
    build_user_documents,
)
from readnext.operators.evaluation import compute_served_user_recall
from readnext.operators.inverted_lists import DEFAULT_TARGET_RECALL, nearly_nearest
from readnext.operators.ranking import explode_ranked_lists, union_with_label
from readnext.operators.shortlists import nearest_within_bounds
from readnext.plans.experiment import CONTENT_LIST_LENGTH, Experiment
from readnext.scratch import Workspace, keeps_only_result, resolve_output_folder, settle
from readnext.session import run_concurrently
from readnext.sources.tables import overwrite_table


def clean_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case and tokenise each article and remove its language's stop words."""
    experiment = Experiment(spark, data_dir)
    return tokenise_for_embedding(experiment.catalogue, experiment.stop_words).select(
        "item_id",
        "lang",
        array_join("words", " ").alias("clean_text"),
        size("words").alias("tokens"),
    )


def article_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each English or Portuguese article as the mean of its word vectors, with one row per dimension."""
    return components(Experiment(spark, data_dir).article_embeddings)


def user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the bodies of each user's highly rated articles into one document of bounded length."""
    return build_user_documents(*Experiment(spark, data_dir).steps("train", "bodies"))


def user_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each user as the mean of the word vectors in their document, with one row per dimension."""
    return components(Experiment(spark, data_dir).user_embeddings)


@keeps_only_result
def recommend_embedding(
    spark: SparkSession,
    data_dir: str,
    k: int = CONTENT_LIST_LENGTH,
    word_vectors_dir: str | None = None,
) -> DataFrame:
    """Recommend the articles nearest to each user's embedding, including those already seen."""
    return explode_ranked_lists(
        Experiment(spark, data_dir, word_vectors_dir=word_vectors_dir).lists(
            "embedding", k
        )
    )


def approx_recommend_embedding(
    spark: SparkSession,
    data_dir: str,
    k: int = CONTENT_LIST_LENGTH,
    recall: float = DEFAULT_TARGET_RECALL,
    groups: int = 0,
) -> DataFrame:
    """Approximate ``recommend_embedding`` by scoring users against only the nearest article clusters.

    Enough clusters are probed to reach the target ``recall`` of the exact results. By default, the cluster count
    ``groups`` scales with the catalogue size.
    """
    users, articles = Experiment(spark, data_dir).steps(
        "user_embeddings", "article_embeddings"
    )
    return explode_ranked_lists(nearly_nearest(users, articles, k, recall, groups))


@keeps_only_result
def embedding_recall_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = CONTENT_LIST_LENGTH,
    word_vectors_dir: str | None = None,
) -> DataFrame:
    """Run the embedding experiment from the raw logs and return uncapped recall over the users it can serve.

    Also writes the tables being evaluated: ``article_embeddings``, ``user_embeddings`` and
    ``embedding_recommendations``.
    """
    folder = resolve_output_folder(spark, output_dir)
    with Workspace() as workspace:
        experiment = Experiment(spark, data_dir, word_vectors_dir=word_vectors_dir)
        users, articles = run_concurrently(
            spark,
            lambda: overwrite_table(
                experiment.user_embeddings, f"{folder}/user_embeddings"
            ),
            lambda: overwrite_table(
                experiment.article_embeddings, f"{folder}/article_embeddings"
            ),
        )
        workspace.keep_only(test := experiment.test)
        recommendations = overwrite_table(
            nearest_within_bounds(users, articles, k),
            f"{folder}/embedding_recommendations",
        )
        workspace.keep_only(test)
    return compute_served_user_recall(recommendations, test, k)


def fit_word_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: int = DIMENSIONS,
    min_articles: int = MIN_ARTICLES,
) -> DataFrame:
    """Train word vectors on the catalogue and write them to ``word_vectors``, for a site without pretrained ones.

    Words that occur in fewer than ``min_articles`` articles are excluded.
    To use the vectors in other plans, pass ``output_dir`` as their ``word_vectors_dir``.
    """
    word_vectors = _train_catalogue_word_vectors(
        Experiment(spark, data_dir), dimensions, min_articles
    )
    return overwrite_table(
        word_vectors, f"{resolve_output_folder(spark, output_dir)}/word_vectors"
    )


def fitted_embedding_recall(
    spark: SparkSession, data_dir: str, k: int = CONTENT_LIST_LENGTH
) -> DataFrame:
    """Compare the recall of the pretrained word vectors with that of vectors trained on the catalogue."""
    experiment = Experiment(spark, data_dir)

    def recommend_with_fitted_vectors() -> DataFrame:
        word_vectors = WordVectors.of(_train_catalogue_word_vectors(experiment))
        users, articles = run_concurrently(
            spark,
            lambda: embed_users(experiment.train, experiment.bodies, word_vectors),
            lambda: settle(
                embed_articles(
                    experiment.catalogue, experiment.stop_words, word_vectors
                )
            ),
        )
        return nearest_within_bounds(users, articles, k)

    pretrained, fitted = run_concurrently(
        spark, lambda: experiment.lists("embedding", k), recommend_with_fitted_vectors
    )
    lists_by_source = {"ready_made": pretrained, "fitted": fitted}
    return union_with_label(
        {
            name: compute_served_user_recall(lists, experiment.test, k)
            for name, lists in lists_by_source.items()
        },
        "word_vectors",
    )


def _train_catalogue_word_vectors(
    experiment: Experiment,
    dimensions: int = DIMENSIONS,
    min_articles: int = MIN_ARTICLES,
) -> DataFrame:
    return train_word_vectors(
        tokenise_for_embedding(experiment.catalogue, experiment.stop_words),
        dimensions,
        min_articles,
    )
