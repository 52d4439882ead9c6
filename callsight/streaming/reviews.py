"""Continuous merging of arriving sentence review records into the merged review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callsight.operators.reviews import ReviewTable
from callsight.sources.schemas import SCHEMAS


def upsert_review_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of review records into the review table.

    A micro-batch replayed after a restart changes nothing, and an older record arriving
    after a newer one never replaces it. The table belongs to this stream and its checkpoint.
    """
    reader = spark.readStream.schema(SCHEMAS["sentence_reviews"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    records = reader.parquet(source_dir)
    table = ReviewTable(spark, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, f"batch {batch_id}")

    writer = records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
