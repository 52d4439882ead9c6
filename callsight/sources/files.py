"""Readers for deliveries that do not arrive as Parquet, with declared schemas.

* Company metadata as CSV (one row per company listing): list columns hold
  ';'-separated values and become arrays; column names are matched ignoring case.
* Analyst review records as JSON lines, as exported from a document store.

Both return DataFrames shaped like the catalog tables, so they can replace them:
``cat.with_table("company_profiles", read_company_csv(spark, path))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsight.sources.schemas import SCHEMAS

COMPANY_CSV_SCHEMA = T.StructType([
    T.StructField("uri", T.StringType()),
    T.StructField("entityid", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("ig_hy", T.StringType()),
    T.StructField("vgi_sector_1", T.StringType()),
    T.StructField("vgi_sector_2", T.StringType()),
    T.StructField("vgi_sector_3", T.StringType()),
    T.StructField("indices", T.StringType()),
    T.StructField("tickers", T.StringType()),
])


def _split_list(col: str):
    """';'-separated text -> array; empty text -> empty array; null stays null."""
    c = F.col(col)
    return F.when(c.isNull(), F.lit(None)).when(F.trim(c) == "", F.array().cast("array<string>")).otherwise(
        F.split(c, ";")
    )


def read_company_csv(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Company metadata CSV (header row) as a company_profiles table."""
    raw = (
        spark.read.option("header", True).option("delimiter", delimiter).option("enforceSchema", False)
        .option("mode", "PERMISSIVE").schema(COMPANY_CSV_SCHEMA).csv(path)
    )
    out = raw.withColumn("indices", _split_list("indices")).withColumn("tickers", _split_list("tickers"))
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS["company_profiles"].fields])


def read_review_json(spark: SparkSession, path: str) -> DataFrame:
    """Review records as JSON lines, as a sentence_reviews table. Timestamps are read as
    local date-times (no time zone); records that do not parse keep nulls."""
    schema = SCHEMAS["sentence_reviews"]
    return (
        spark.read.schema(schema).option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path)
    )
