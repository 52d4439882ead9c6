"""Streaming jobs over files the test writes itself: results equal the batch analytics,
and a second run over the same checkpoint after more files arrive adds each row once."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from callsight.operators.relations import representative_pairs
from callsight.operators.reviews import ReviewTable, latest_sentence_reviews
from callsight.sources.catalog import Catalog
from callsight.sources.schemas import SCHEMAS
from callsight.streaming import calls, reviews, topics
from tests.conftest import data_dir


def _drop(df, folder, n):
    df.repartition(n).write.mode("append").parquet(folder)


def test_ingest_drops_redeliveries_and_quarantines(spark):
    cat = Catalog(spark, data_dir("sf0.001"))
    run = tempfile.mkdtemp(prefix="ingest-")
    docs = cat.table("docs")
    _drop(docs, f"{run}/in", 2)
    for q in calls.ingest_calls(spark, f"{run}/in", f"{run}/out", f"{run}/ckpt", "2025-01-01 00:00:00", 1):
        q.awaitTermination()
    t = dt.datetime(2020, 1, 1)
    # Made-up late delivery: every call again plus one row without a collection time.
    bad = spark.createDataFrame([(1, "bad", t, None, 0.0)], SCHEMAS["docs"])
    _drop(docs.unionByName(bad), f"{run}/in", 2)
    for q in calls.ingest_calls(spark, f"{run}/in", f"{run}/out", f"{run}/ckpt", "2025-01-01 00:00:00", 1):
        q.awaitTermination()
    out = calls.curated_calls(spark, f"{run}/out")
    assert out.count() == docs.select("docid").distinct().count() == out.select("docid").distinct().count()
    late = out.filter(F.col("is_late")).count()
    expected_late = docs.dropDuplicates(["docid"]).filter(
        F.col("collectdatetime") > F.col("docdatetime") + F.expr("INTERVAL 30 DAYS")).count()
    assert late == expected_late
    assert spark.read.parquet(f"{run}/out/quarantine").filter(F.col("reason") == "null collectdatetime").count() == 1


def test_review_stream_equals_batch_merge(spark):
    cat = Catalog(spark, data_dir("odd"))
    run = tempfile.mkdtemp(prefix="rstream-")
    _drop(cat.table("sentence_reviews"), f"{run}/in", 3)
    reviews.upsert_review_stream(spark, f"{run}/in", f"{run}/table", f"{run}/ckpt", 1).awaitTermination()
    got = sorted(map(tuple, ReviewTable(spark, f"{run}/table").current().collect()))
    assert got == sorted(map(tuple, latest_sentence_reviews(cat).collect()))


def test_topic_mention_counts_equal_batch(spark):
    cat = Catalog(spark, data_dir("sf0.001"))
    run = tempfile.mkdtemp(prefix="tstream-")
    _drop(cat.table("doc_topics"), f"{run}/in", 3)
    topics.count_topic_mentions(spark, f"{run}/in", cat.table("docs"), f"{run}/p", f"{run}/ckpt", 1).awaitTermination()
    got = {(r["date"], r["name"]): (r["n"], r["n_calls"]) for r in topics.topic_mention_counts(spark, f"{run}/p").collect()}
    dates = topics.call_dates(cat.table("docs"))
    exp = cat.table("doc_topics").join(dates, "docid").groupBy("date", "name").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("docid").alias("c")).collect()
    assert got == {(r["date"], r["name"]): (r["n"], r["c"]) for r in exp}


def test_ingest_with_a_redelivery_horizon(spark):
    cat = Catalog(spark, data_dir("sf0.001"))
    run = tempfile.mkdtemp(prefix="ingest-h-")
    docs = cat.table("docs")
    _drop(docs, f"{run}/in", 2)
    _drop(docs, f"{run}/in", 1)
    for q in calls.ingest_calls(spark, f"{run}/in", f"{run}/out", f"{run}/ckpt", "2025-01-01 00:00:00", 1,
                                redelivery_horizon="3650 days"):
        q.awaitTermination()
    out = calls.curated_calls(spark, f"{run}/out")
    assert out.count() == docs.select("docid").distinct().count() == out.select("docid").distinct().count()
