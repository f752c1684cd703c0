"""Streaming inference on feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readnext.classifiers.examples import PREDICTION_SCHEMA, Classifier, predict_rows
from readnext.sources.tables import Table
from readnext.streaming.job import StreamJob


class StrengthScoringJob(StreamJob):
    """Scores each example with a fixed model and appends the predictions to a table."""

    def __init__(self, spark: SparkSession, job_dir: str, model: Classifier) -> None:
        super().__init__(spark, job_dir)
        self.predictions = Table(spark, f"{job_dir}/predictions", PREDICTION_SCHEMA)
        self._model = model

    def transform(self, examples: DataFrame) -> DataFrame:
        return predict_rows(examples, self._model)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.predictions.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.predictions.read()
