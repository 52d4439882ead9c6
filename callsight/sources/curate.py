"""Curation of raw transcript deliveries.

Every table is read with its declared schema. A row is bad when a column the table
promises to fill is null, or (sections, sentences) when its call is not in docs; bad
rows go to a quarantine table with the reason. Good rows lose exact repeats and are
written as the curated table. Every run writes to a folder of its own under the output root and
becomes the current one when all its tables are complete; readers see the current run.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.sources.catalog import Catalog
from callsight.sources.schemas import CALL_REFERENCING, REQUIRED, TABLES

UNKNOWN_CALL = "call missing from docs"


def bad_reason(table: str, known_call: Column | None = None) -> Column:
    """The first failed check of a row as text, null for a good row."""
    checks = [(F.col(c).isNull(), f"null {c}") for c in REQUIRED[table]]
    if known_call is not None:
        checks.append((known_call.isNull(), UNKNOWN_CALL))
    reason = F.lit(None).cast("string")
    for failed, text in reversed(checks):
        reason = F.when(failed, F.lit(text)).otherwise(reason)
    return reason


def validated(cat: Catalog, table: str) -> DataFrame:
    """The raw table with a ``_reason`` column (null for good rows)."""
    df = cat.table(table)
    if table in CALL_REFERENCING:
        calls = cat.table("docs").filter(F.col("docid").isNotNull()).select("docid").distinct()
        calls = calls.withColumn("_known", F.lit(True))
        joined = df.join(calls, "docid", "left")
        return joined.withColumn("_reason", bad_reason(table, F.col("_known"))).drop("_known").select(
            *df.columns, "_reason"
        )
    return df.withColumn("_reason", bad_reason(table))


def curate_table(cat: Catalog, table: str, run: str) -> None:
    """Write ``<run>/curated/<table>`` and ``<run>/quarantine/<table>``."""
    rows = validated(cat, table)
    good = rows.filter(F.col("_reason").isNull()).drop("_reason").dropDuplicates()
    bad = rows.filter(F.col("_reason").isNotNull()).select(
        F.lit(table).alias("table_name"), F.col("_reason").alias("reason"), *cat.table(table).columns
    )
    good.write.parquet(f"{run}/curated/{table}")
    bad.write.parquet(f"{run}/quarantine/{table}")


def curation_summary(cat: Catalog, run: str) -> DataFrame:
    """Per table, counted from the stored tables: rows read, quarantined, removed as repeats, and kept."""
    spark = cat.spark
    zero = F.lit(0).cast("bigint")
    parts = []
    for table in TABLES:
        sources = (
            (cat.table(table), "rows_in"),
            (spark.read.parquet(f"{run}/quarantine/{table}"), "rows_quarantined"),
            (spark.read.parquet(f"{run}/curated/{table}"), "rows_kept"),
        )
        for df, measure in sources:
            cols = {m: (F.count(F.lit(1)) if m == measure else zero).alias(m)
                    for m in ("rows_in", "rows_quarantined", "rows_kept")}
            parts.append(df.agg(*cols.values()).withColumn("table_name", F.lit(table)))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    per_table = counts.groupBy("table_name").agg(*[F.sum(m).alias(m) for m in ("rows_in", "rows_quarantined", "rows_kept")])
    return per_table.select(
        "table_name", "rows_in", "rows_quarantined",
        (F.col("rows_in") - F.col("rows_quarantined") - F.col("rows_kept")).alias("rows_duplicate"), "rows_kept",
    )


def curate_transcript_tables(cat: Catalog, output_root: str, parallel_tables: int = 4) -> DataFrame:
    """Curate all twelve tables into ``output_root`` and return the per-table summary.

    The new run takes the place of the one before it, whose files stay. Tables are independent, so
    up to ``parallel_tables`` of them are submitted as concurrent Spark jobs.
    """
    name = uuid.uuid4().hex
    run = f"{output_root}/runs/{name}"
    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        for done in [pool.submit(curate_table, cat, t, run) for t in TABLES]:
            done.result()
    finished = cat.spark.range(0, 1, 1, 1).select(F.current_timestamp().alias("at"), F.lit(name).alias("run"))
    finished.write.mode("append").parquet(f"{output_root}/finished")
    return curation_summary(cat, run)


def current_run(spark: SparkSession, output_root: str) -> str:
    """The folder of the last complete run."""
    finished = spark.read.parquet(f"{output_root}/finished")
    return f"{output_root}/runs/{finished.agg(F.max_by('run', 'at')).first()[0]}"


def curated_catalog(cat: Catalog, output_root: str) -> Catalog:
    """A catalog over the curated tables of the last complete run."""
    run = current_run(cat.spark, output_root)
    return Catalog(cat.spark, run, {t: cat.spark.read.parquet(f"{run}/curated/{t}") for t in TABLES})
