"""Jobs that ingest incoming CSV files and merge them into the stored ratings and catalogue.

Input comes from the site's raw tables or, if ``csv_folder`` is set, from the files in it. These files are identified
by full path and numbered by arrival order, then by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readnext.plans.experiment import Experiment
from readnext.scratch import resolve_output_folder
from readnext.session import run_concurrently
from readnext.stores.catalogue import CatalogueStore
from readnext.stores.inbox import load_articles, load_events
from readnext.stores.ratings import RatingStore


def ingest_interaction_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load event files into the staging table ``delivered_events`` and return every line with its status."""
    return load_events(
        spark, data_dir, resolve_output_folder(spark, output_dir), csv_folder
    ).read()


def ingest_article_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load article files into the staging table ``delivered_articles`` and return every record with its status."""
    return load_articles(
        spark, data_dir, resolve_output_folder(spark, output_dir), csv_folder
    ).read()


def merge_new_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Merge incoming events into the ``pair_strengths`` table and return the ratings with their change status.

    The event log is read only on the first run, to bootstrap the table.
    """
    folder = resolve_output_folder(spark, output_dir)
    store = RatingStore(spark, f"{folder}/pair_strengths")
    _, staging = run_concurrently(
        spark,
        lambda: store.start_from(Experiment(spark, data_dir).events),
        lambda: load_events(spark, data_dir, folder, csv_folder),
    )
    store.merge(staging.accepted)
    return store.ratings()


def merge_new_articles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Upsert incoming articles into the ``catalogue`` table and return its rows with their change status.

    The article log is read only on the first run, to bootstrap the table.
    """
    folder = resolve_output_folder(spark, output_dir)
    store = CatalogueStore(spark, f"{folder}/catalogue")
    _, staging = run_concurrently(
        spark,
        lambda: store.start_from(Experiment(spark, data_dir).catalogue),
        lambda: load_articles(spark, data_dir, folder, csv_folder),
    )
    store.merge(staging.accepted)
    return store.read()
