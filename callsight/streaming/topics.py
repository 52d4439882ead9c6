"""Running topic-mention counts per call date as topic annotations arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from callsight.sources.schemas import SCHEMAS
from callsight.streaming.batches import BatchTable


COUNTS = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("name", T.StringType()),
    T.StructField("docid", T.LongType()), T.StructField("n", T.LongType()),
])


def _counts(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, COUNTS, lambda rows: rows.groupBy("date", "name", "docid").agg(F.sum("n").alias("n")))


def call_dates(docs: DataFrame) -> DataFrame:
    """One row per call with a call time: (docid, date)."""
    return (
        docs.filter(F.col("docdatetime").isNotNull())
        .groupBy("docid").agg(F.first(F.to_date("docdatetime")).alias("date"))
    )


def count_topic_mentions(spark: SparkSession, source_dir: str, docs: DataFrame, partial_dir: str,
                         checkpoint_dir: str, files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Append per-batch partial counts (date, name, docid, n) of arriving topic rows.

    Each micro-batch is joined to the static call dates, aggregated, and added to the table
    of batches in ``partial_dir``. A batch replayed after a restart counts once, and no
    state is kept between batches.
    """
    reader = spark.readStream.schema(SCHEMAS["doc_topics"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    topics = reader.parquet(source_dir)
    dates = call_dates(docs)
    counts = _counts(spark, partial_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        partial = (
            batch.join(dates, "docid")
            .groupBy("date", "name", "docid").agg(F.count(F.lit(1)).alias("n"))
        )
        counts.append(partial, batch_id)

    writer = topics.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def topic_mention_counts(spark: SparkSession, partial_dir: str) -> DataFrame:
    """Current totals per (date, name): topic rows and distinct calls."""
    return _counts(spark, partial_dir).read().groupBy("date", "name").agg(
        F.sum("n").alias("n"), F.countDistinct("docid").alias("n_calls")
    )
