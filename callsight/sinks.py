"""Writing results: shared Parquet tables and JSON records for display.

Writes never replace existing data: every output goes to a folder that does not exist
yet (Spark's default "error if exists" mode), and the default locations are fresh
per-run folders under the session's shared checkpoint folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from callsight.session import checkpoint_root

MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def shared_table_path(spark: SparkSession, name: str, source_root: str) -> str:
    """A new folder under spark.checkpoint.dir for a table derived from ``source_root``
    (one per call, so no earlier output is ever touched)."""
    tag = hashlib.sha1(source_root.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/tables/{name}-{tag}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> None:
    """Write a Parquet table to a new folder (fails if the folder exists)."""
    writer_df = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = writer_df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_records(df: DataFrame, path: str) -> None:
    """Write rows as JSON records (one object per line) to a new folder."""
    df.write.mode("errorifexists").option("timestampNTZFormat", MICROSECONDS).json(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampNTZFormat", MICROSECONDS).json(path)


def store_and_read(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under spark.checkpoint.dir and read it back.

    Cuts the lineage so that later steps neither recompute ``df`` nor depend on the
    executors that made it. Shuffle files of the write are released as soon as it ends,
    so a chain of stored steps needs the disk of its largest step, not of all of them.
    """
    spark = df.sparkSession
    path = shared_table_path(spark, name, name)
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        write_table(df, path)
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(path)
