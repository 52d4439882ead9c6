"""Approximate analytics stay within their stated error of the exact values."""

import math

from pyspark.sql import functions as F

from callsight.operators import keywords, relations, sentiment, topics
from callsight.sources.catalog import Catalog
from tests.conftest import data_dir


def test_keyword_doc_counts_within_five_percent(spark):
    cat = Catalog(spark, data_dir("sf0.1"))
    approx = {r["month"]: r for r in keywords.approx_keyword_doc_counts(cat, "liquidity").collect()}
    exact = (
        cat.table("sentences").filter(F.col("text").ilike("%liquidity%")).join(cat.table("docs"), "docid")
        .filter(F.col("docdatetime").isNotNull())
        .groupBy(F.date_format("docdatetime", "yyyy-MM").alias("month"))
        .agg(F.countDistinct("docid").alias("n_doc"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert len(approx) == len(exact) > 0
    for r in exact:
        a = approx[r["month"]]
        assert abs(a["n_doc_approx"] - r["n_doc"]) <= 0.05 * r["n_doc"]
        assert a["n_mentions"] == r["n"]


def test_topic_company_reach_within_five_percent(spark):
    cat = Catalog(spark, data_dir("sf0.1"))
    approx = {r["name"]: r for r in topics.approx_topic_company_reach(cat).collect()}
    exact = (
        cat.table("doc_topics").select("name", "docid").distinct()
        .join(relations.representative_pairs(cat), "docid")
        .groupBy("name").agg(F.countDistinct("uri").alias("n")).collect()
    )
    rows = cat.table("doc_topics").groupBy("name").count().collect()
    assert {r["name"]: r["count"] for r in rows} == {k: v["n_rows"] for k, v in approx.items()}
    for r in exact:
        assert abs(approx[r["name"]]["n_companies_approx"] - r["n"]) <= 0.05 * r["n"]


def test_sector_quartiles_within_rank_tolerance(spark):
    cat = Catalog(spark, data_dir("sf0.1"))
    got = {r["sector"]: r for r in sentiment.sector_sentiment_quantiles(cat).collect()}
    values = (
        relations.representative_pairs(cat).join(relations.sector_pairs(cat), "uri")
        .select("docid", "sector").distinct()
        .join(relations.docs_by_call(cat).filter(F.col("sentiment").isNotNull()), "docid")
        .groupBy("sector").agg(F.sort_array(F.collect_list("sentiment")).alias("v")).collect()
    )
    assert values
    for r in values:
        vs, out = r["v"], got[r["sector"]]
        n = len(vs)
        assert out["n_calls"] == n
        slack = math.ceil(0.01 * n)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vs) if v == out[col]]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= slack
