"""Streaming ingestion of call records and a live per-company quarterly aggregate.

Both read arriving Parquet files with the declared docs schema. Progress and state
live in the checkpoint folder, so a stopped query resumes where it left off: file
sinks commit each micro-batch exactly once, and the aggregate keeps its state in the
checkpoint and appends each batch's changed rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from callsight.functions.dates import quarter_label, ts_literal
from callsight.sources.curate import bad_reason
from callsight.sources.schemas import SCHEMAS
from callsight.streaming.batches import BatchTable

AsOf = str | _dt.datetime
LATE_DAYS = 30


def read_call_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["docs"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def _first_delivery(rows: DataFrame, redelivery_horizon: str | None) -> DataFrame:
    """Keep the first delivery of every docid.

    By default every docid ever seen stays in state (one key per call, in the
    checkpoint's RocksDB store), so a re-delivery is dropped however late it comes.
    With ``redelivery_horizon`` (e.g. "400 days") keys expire once the collection-time
    watermark passes them, bounding the state for feeds whose re-deliveries are known
    to arrive within that horizon.
    """
    if redelivery_horizon is None:
        return rows.dropDuplicates(["docid"])
    # Watermarks run on zoned timestamps; the session zone only shifts the clock, which
    # does not matter for a horizon of days.
    return (
        rows.withColumn("_event_time", F.col("collectdatetime").cast("timestamp"))
        .withWatermark("_event_time", redelivery_horizon)
        .dropDuplicatesWithinWatermark(["docid"])
        .drop("_event_time")
    )


def ingest_calls(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, as_of: AsOf,
                 files_per_batch: int | None = None, available_now: bool = True,
                 redelivery_horizon: str | None = None) -> list[StreamingQuery]:
    """Start the ingestion: quarantined rows to ``<output_dir>/quarantine``, first
    deliveries of valid calls (flagged late / post-dated) to ``<output_dir>/calls``.

    Re-delivered docids are dropped across batches by streaming deduplication, whose
    state lives in the checkpoint (see ``_first_delivery``).
    """
    rows = read_call_stream(spark, source_dir, files_per_batch).withColumn("_reason", bad_reason("docs"))
    quarantine = (
        rows.filter(F.col("_reason").isNotNull())
        .select(F.lit("docs").alias("table_name"), F.col("_reason").alias("reason"), *SCHEMAS["docs"].fieldNames())
        .writeStream.format("parquet").outputMode("append")
        .option("path", f"{output_dir}/quarantine").option("checkpointLocation", f"{checkpoint_dir}/quarantine")
    )
    late = F.col("collectdatetime") > F.col("docdatetime") + F.make_dt_interval(F.lit(LATE_DAYS))
    calls = (
        _first_delivery(rows.filter(F.col("_reason").isNull()).drop("_reason"), redelivery_horizon)
        .withColumn("is_late", late)
        .withColumn("post_dated", F.col("docdatetime") >= ts_literal(as_of))
        .writeStream.format("parquet").outputMode("append")
        .option("path", f"{output_dir}/calls").option("checkpointLocation", f"{checkpoint_dir}/calls")
    )
    return [_trigger(quarantine, available_now).start(), _trigger(calls, available_now).start()]


def curated_calls(spark: SparkSession, output_dir: str) -> DataFrame:
    """The curated calls table written by ``ingest_calls`` (committed batches only)."""
    return spark.read.parquet(f"{output_dir}/calls")


QUARTERS = T.StructType([
    T.StructField("uri", T.StringType()), T.StructField("quarter", T.StringType()),
    T.StructField("n_calls", T.LongType()), T.StructField("sentiment", T.DoubleType()),
])


def _latest(changes: DataFrame) -> DataFrame:
    row = F.max_by(F.struct("n_calls", "sentiment"), "batch").alias("row")
    return changes.groupBy("uri", "quarter").agg(row).select("uri", "quarter", "row.*")


def _quarters(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, QUARTERS, _latest)


def track_company_quarters(spark: SparkSession, source_dir: str, pairs: DataFrame, table_dir: str,
                           checkpoint_dir: str, files_per_batch: int | None = None,
                           available_now: bool = True, redelivery_horizon: str | None = None) -> StreamingQuery:
    """Keep per-(company, quarter) call counts and mean sentiment current as calls arrive.

    ``pairs`` is the static (docid, uri) relation with non-null uri (for example the
    written company_documents table). Calls are deduplicated by docid in state, joined
    to their companies, and aggregated without a watermark, so calls collected months
    late still update their old quarter. Each micro-batch appends the rows it changed
    (update mode) to the table of batches in ``table_dir``; ``company_quarter_table``
    reads the latest row of every (company, quarter).
    """
    calls = (
        read_call_stream(spark, source_dir, files_per_batch)
        .filter(F.col("docid").isNotNull() & F.col("collectdatetime").isNotNull())
        .transform(lambda rows: _first_delivery(rows, redelivery_horizon))
        .filter(F.col("docdatetime").isNotNull())
        .select("docid", "sentiment", quarter_label(F.to_date("docdatetime")).alias("quarter"))
    )
    agg = (
        calls.join(pairs.select("docid", "uri"), "docid")
        .groupBy("uri", "quarter")
        .agg(F.count(F.lit(1)).alias("n_calls"), F.avg("sentiment").alias("sentiment"))
    )
    changes = _quarters(spark, table_dir)
    writer = agg.writeStream.outputMode("update").foreachBatch(changes.append).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def company_quarter_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current per-(company, quarter) aggregate: each key's row from its latest batch."""
    return _latest(_quarters(spark, table_dir).read())
