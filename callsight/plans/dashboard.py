"""Dashboard refresh: precompute every company-view and sector-view table in one run.

The call -> company relation is built once, written as a shared table and read back,
so every later output starts from the stored relation instead of re-deriving it
(this also cuts the lineage: a lost executor recomputes from the stored table). The
per-company outputs are written partitioned by a hash bucket of the company uri and
sorted by uri: one company's rows are found by pruning to one bucket folder and then
by Parquet row-group statistics, without a folder per company.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.operators import events, heatmap, relations, sentiment, topics
from callsight.plans import defaults as D
from callsight.sinks import write_table
from callsight.sources.catalog import Catalog

AsOf = str | _dt.datetime
COMPANY_BUCKETS = 64


def company_bucket(col: str = "uri", buckets: int = COMPANY_BUCKETS):
    """A stable bucket number of a company uri, for partitioned company outputs."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def write_by_company(df: DataFrame, path: str, key: str = "uri", buckets: int = COMPANY_BUCKETS) -> None:
    """Write a per-company table partitioned by company bucket, rows sorted by company.

    Rows are not shuffled by bucket first: a company holding a large share of the rows
    would otherwise land in a single writer task.
    """
    out = df.withColumn("company_bucket", company_bucket(key, buckets))
    write_table(out, path, partition_by=["company_bucket"], sort_by=[key])


def read_company(spark, path: str, uri: str, buckets: int = COMPANY_BUCKETS) -> DataFrame:
    """One company's rows of a table written by ``write_by_company`` (bucket pruned)."""
    # The bucket expression of a literal folds to a constant, so the partition filter prunes.
    bucket = company_bucket_of_literal(uri, buckets)
    return spark.read.parquet(path).filter((F.col("company_bucket") == bucket) & (F.col("uri") == uri))


def company_bucket_of_literal(uri: str, buckets: int = COMPANY_BUCKETS):
    return F.pmod(F.xxhash64(F.lit(uri)), F.lit(buckets)).cast("int")


def refresh_dashboard(cat: Catalog, output_root: str, as_of: AsOf, trending_days: int = 360,
                      parallel_writes: int = 4) -> DataFrame:
    """Write all dashboard tables under ``output_root`` (a new folder); returns one row
    per written table (output, path, rows), with the row counts of the stored tables."""
    spark = cat.spark
    root = output_root.rstrip("/")
    relation = relations.company_documents(cat)
    write_table(relation, f"{root}/company_documents", sort_by=["docid"])
    shared = cat.with_table("company_documents", spark.read.parquet(f"{root}/company_documents"))

    by_company = {
        "company_topic_differences": topics.all_company_topic_differences(shared),
        "company_quarter_sentiment": sentiment.company_quarter_sentiment(shared),
        "call_qa_md_gap": sentiment.call_qa_md_gap(shared),
        "company_topic_importance": topics.all_company_topic_importance(shared, as_of),
        "company_sentiment_series": sentiment.peer_sentiment_series(shared, None, as_of),
        "company_top_events": events.all_company_top_events(shared),
    }
    plain = {
        "company_theme_views": sentiment.all_company_theme_views(shared, as_of),
        "sector_trending_topics": topics.all_sector_trending_topics(shared, trending_days, as_of),
        "sector_sentiment_zscores": sentiment.all_sector_sentiment_zscores(shared),
        "sector_evasiveness_zscores": sentiment.all_sector_evasiveness_zscores(shared, as_of),
        "sector_and_market_sentiment": sentiment.sector_and_market_sentiment(shared, 700, as_of),
        "sector_topic_changes": topics.all_sector_topic_changes(shared, trending_days, as_of),
        "sector_topic_frequencies": topics.all_sector_topic_frequencies(shared, 1600, as_of),
        "sector_heatmap": heatmap.heatmap_by_sector(
            shared, D.DEFAULT_LEVEL, D.DEFAULT_CATEGORY, D.DEFAULT_START_YEAR, D.DEFAULT_END_YEAR,
            D.DEFAULT_REGION, D.DEFAULT_RATING),
    }
    outputs = [("company_heatmaps", heatmap.all_company_heatmaps(shared).hint("rebalance", "level", "sector"), write_table,
                {"partition_by": ["level", "sector"]})]
    outputs += [(name, df, write_by_company, {}) for name, df in by_company.items()]
    outputs += [(name, df, write_table, {}) for name, df in plain.items()]
    outputs.append(("heatmap_base_cells", heatmap.heatmap_base_cells(shared), write_table, {"partition_by": ["quarter"]}))

    def stored(name: str, df: DataFrame) -> tuple[str, str, int]:
        path = f"{root}/{name}"
        return name, path, spark.read.schema(df.schema).parquet(path).count()

    def write(name, df, fn, kw) -> tuple[str, str, int]:
        fn(df, f"{root}/{name}", **kw)
        return stored(name, df)

    # The outputs are independent jobs over the stored relation: submit them concurrently.
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        written = [pool.submit(write, *o) for o in outputs]
        counts = [stored("company_documents", relation), *(done.result() for done in written)]
    return spark.createDataFrame(counts, "output string, path string, rows bigint")
