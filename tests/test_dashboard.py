"""The dashboard refresh writes exactly what the analytics compute, and a company's rows
can be read back from its bucket."""

import tempfile

from callsight.operators import events, sentiment, topics
from callsight.plans import defaults
from callsight.plans.dashboard import read_company, refresh_dashboard
from callsight.sources.catalog import Catalog
from tests.conftest import data_dir

AS_OF = "2025-01-01 00:00:00"


def _rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in (r[c] for c in cols)) for r in df.collect())


def test_written_tables_equal_direct_results(spark):
    cat = Catalog(spark, data_dir("sf0.01"))
    out = tempfile.mkdtemp(prefix="dash-")
    summary = {r["output"]: r["rows"] for r in refresh_dashboard(cat, out, AS_OF).collect()}
    assert summary["company_documents"] > 0
    cols = ["uri", "name", "qa_freq", "md_freq", "diff", "direction"]
    assert _rows(spark.read.parquet(f"{out}/company_topic_differences"), cols) == _rows(
        topics.all_company_topic_differences(cat), cols)
    cols = ["sector", "uri", "sentiment", "z"]
    assert _rows(spark.read.parquet(f"{out}/sector_sentiment_zscores"), cols) == _rows(
        sentiment.all_sector_sentiment_zscores(cat), cols)
    assert summary["company_topic_differences"] == topics.all_company_topic_differences(cat).count()


def test_tables_of_all_hold_the_views_of_one(spark):
    cat = Catalog(spark, data_dir("sf0.01"))
    out = tempfile.mkdtemp(prefix="dash-")
    refresh_dashboard(cat, out, AS_OF).collect()
    uri, sector, topic = defaults.busiest_company(cat), defaults.largest_sector(cat), defaults.commonest_topic(cat)

    def same(name, where, single, cols):
        found = _rows(spark.read.parquet(f"{out}/{name}").where(where), cols)
        assert found and found == _rows(single, cols), name

    one, all_of = f"uri = '{uri}'", f"sector = '{sector}'"
    same("company_topic_importance", f"{one} and name = '{topic}'",
         topics.topic_importance_over_time(cat, uri, topic, AS_OF), ["title", "date", "name", "score"])
    same("company_sentiment_series", one, sentiment.peer_sentiment_series(cat, [uri], AS_OF), ["docid", "date", "sentiment"])
    same("company_top_events", one, events.company_top_events(cat, uri), ["label", "confidence", "rank"])
    same("sector_topic_changes", all_of, topics.topic_change(cat, sector, 360, AS_OF), ["name", "freq_recent", "freq_window"])
    series = topics.topic_frequency_over_time(cat, topic, sector, 1600, AS_OF)
    same("sector_topic_frequencies", f"{all_of} and name = '{topic}' and uri is null",
         series.where("series = 'sector'"), ["year_month", "topic_frequency"])
    months = sentiment.sector_vs_market_sentiment(cat, sector, 700, AS_OF)
    for where, col in ((all_of, "sector_sentiment"), ("sector is null", "market_sentiment")):
        same("sector_and_market_sentiment", where,
             months.where(f"{col} is not null").withColumnRenamed(col, "sentiment"), ["year_month", "sentiment"])


def test_read_one_company_from_its_bucket(spark):
    cat = Catalog(spark, data_dir("sf0.001"))
    out = tempfile.mkdtemp(prefix="dash-")
    refresh_dashboard(cat, out, AS_OF).collect()
    table = spark.read.parquet(f"{out}/company_quarter_sentiment")
    uri = table.first()["uri"]
    one = read_company(spark, f"{out}/company_quarter_sentiment", uri)
    assert one.count() == table.filter(table.uri == uri).count() > 0
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(company_bucket" in plan
