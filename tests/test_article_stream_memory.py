"""Test that the article stream limits the size of the Arrow batches passed to Python."""

import pyarrow as pa

from readnext.operators.embeddings import WordVectors
from readnext.streaming.articles import ArticleEmbeddingsJob

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_article_stream_limits_arrow_batch_size(spark, tmp_path):
    def get_batch_sizes(batches):
        yield pa.record_batch({"rows": [len(batch) for batch in batches]})

    class BatchSizeRecordingJob(ArticleEmbeddingsJob):
        def transform(self, articles_df):
            return articles_df.mapInArrow(get_batch_sizes, "rows bigint")

        def store(self, df, batch):
            batch_sizes.extend(size for (size,) in df.collect())

    batch_sizes = []
    original_batch_size = spark.conf.get(ARROW_BATCH_SIZE_KEY)
    spark.range(2_500, numPartitions=1).write.parquet(
        source_path := str(tmp_path / "source")
    )
    job = BatchSizeRecordingJob(
        spark, str(tmp_path / "job"), {}, WordVectors(spark.range(0), 0)
    )
    job.start(
        spark.readStream.schema("id bigint").parquet(source_path)
    ).awaitTermination()
    assert batch_sizes == [1_000, 1_000, 500]
    assert spark.conf.get(ARROW_BATCH_SIZE_KEY) == original_batch_size
