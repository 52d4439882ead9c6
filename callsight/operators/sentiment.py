"""Call-sentiment analytics: peer series, theme view, sector z-scores and trends."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsight.functions.dates import days_before, midnight, month_label, quarter_label, since_midnight
from callsight.functions.text import COMPANY_URI_PREFIX, cap_name, company_name, parse_number, title_name
from callsight.operators import relations as R
from callsight.sources.catalog import Catalog

AsOf = str | _dt.datetime


def _sign(col: str) -> Column:
    return F.when(F.col(col) < 0, "below").otherwise("above")


def peer_sentiment_series(cat: Catalog, companies: DataFrame | Iterable[str] | None, as_of: AsOf, days: int = 1700) -> DataFrame:
    """Call sentiment of several companies (a table with a column uri, some uris, or None for all) over the trailing window, in one query.

    One row per (uri, docs row) of a represented call with a call time in the window and
    a sentiment; repeated docs rows appear twice.
    """
    pairs = R.of_companies(R.representative_pairs(cat), companies)
    docs = cat.table("docs").filter(
        (F.col("docdatetime") >= days_before(as_of, days)) & F.col("sentiment").isNotNull()
    )
    return pairs.join(docs, "docid").select(
        "uri", company_name("uri").alias("name"), "docid", "title",
        F.to_date("docdatetime").alias("date"), "sentiment",
    )


# ---------------------------------------------------------------- theme view


def company_path(uri: str) -> str:
    """The company path of a uri: text after the company prefix, up to the next '/'."""
    return uri[len(COMPANY_URI_PREFIX):].split("/")[0]


def _theme_rows(cat: Catalog, paths: DataFrame, as_of: AsOf) -> DataFrame:
    """subsidiary_paths x docs x doc_topics per (uripath, docid, name) as weights, for
    calls collected in the 180 days before as_of or later."""
    docs = R.docs_by_call(cat, F.col("collectdatetime") >= days_before(as_of, 180)).select(
        "docid", "collectdatetime", "sentiment", "n_copies")
    calls = paths.groupBy("uripath", "docid").agg(F.count(F.lit(1)).alias("n_paths")).join(docs, "docid")
    topics = R.semi(cat.table("doc_topics"), R.call_keys(calls)).groupBy("docid", "name").agg(
        F.count(F.lit(1)).alias("n_topics"))
    return (
        calls.join(topics, "docid")
        .withColumn("w", F.col("n_paths") * F.col("n_copies") * F.col("n_topics"))
    )


def _theme_compare(rows: DataFrame, as_of: AsOf, keys: list[str], present_agg: str = "sum") -> DataFrame:
    if present_agg not in ("sum", "avg"):
        raise ValueError("present_agg must be 'sum' or 'avg'")
    recent_start = days_before(as_of, 90)
    past_start = days_before(as_of, 180)
    ws = F.col("w") * F.col("sentiment")
    weighted_avg = F.try_divide(F.sum(ws), F.sum(F.when(F.col("sentiment").isNotNull(), F.col("w"))))
    present = (
        rows.filter(F.col("collectdatetime") >= recent_start)
        .groupBy(*keys, "name").agg((F.sum(ws) if present_agg == "sum" else weighted_avg).alias("present_sentiment"))
        .withColumn("present_name", F.col("name"))
    )
    past = (
        rows.filter((F.col("collectdatetime") >= past_start) & (F.col("collectdatetime") <= recent_start))
        .groupBy(*keys, "name")
        .agg(weighted_avg.alias("past_sentiment"))
        .withColumn("past_name", F.col("name"))
    )
    joined = past.join(present, [*keys, "name"], "full")
    base = F.abs(F.coalesce(F.col("past_sentiment"), F.lit(0.1)))
    perc = F.when(
        base != 0,
        (F.coalesce(F.col("present_sentiment"), F.lit(0.0)) - F.coalesce(F.col("past_sentiment"), F.lit(0.0))) / base,
    )
    return joined.select(*keys, "name", "past_name", "present_name", "past_sentiment", "present_sentiment",
                         perc.alias("perc_sentiment"))


def company_theme_view(cat: Catalog, uri: str, as_of: AsOf, present_agg: str = "sum") -> DataFrame:
    """Per topic of one company path: summed sentiment of calls collected in the last 90
    days against mean sentiment of calls collected 90 to 180 days before, with the
    relative change; a full outer join keeps topics seen on one side only.

    By definition the recent window is summed while the prior window is averaged;
    ``present_agg="avg"`` compares mean with mean instead.
    """
    path = company_path(uri)
    paths = cat.table("subsidiary_paths").filter(F.col("uripath") == path)
    rows = _theme_rows(cat, paths, as_of)
    out = _theme_compare(rows, as_of, [], present_agg)
    return out.select("past_name", "present_name", "past_sentiment", "present_sentiment", "perc_sentiment")


def all_company_theme_views(cat: Catalog, as_of: AsOf) -> DataFrame:
    """company_theme_view for every company path at once."""
    rows = _theme_rows(cat, cat.table("subsidiary_paths"), as_of)
    out = _theme_compare(rows, as_of, ["uripath"])
    return out.select("uripath", "name", "past_sentiment", "present_sentiment", "perc_sentiment")


# ---------------------------------------------------------------- sector vs market


def sector_vs_market_sentiment(cat: Catalog, sector: str, days: int, as_of: AsOf, lag_days: int = 2) -> DataFrame:
    """Monthly mean of daily mean call sentiment for a sector and for the whole market.

    The market leg keeps calls whose representative has no uri and stops ``lag_days``
    before as_of; a call with two companies counts twice in a daily mean.
    """
    docs = _sentiment_docs(cat, days, as_of)
    members = R.company_documents(cat).join(R.sector_uris(cat, sector), "uri", "left_semi")
    sector_leg = _monthly_sentiment(members, docs, [], "sector_sentiment")
    market_leg = _market_sentiment(cat, docs, as_of, lag_days, "market_sentiment")
    return sector_leg.join(market_leg, "year_month", "full").select("year_month", "sector_sentiment", "market_sentiment")


def sector_and_market_sentiment(cat: Catalog, days: int, as_of: AsOf, lag_days: int = 2) -> DataFrame:
    """The monthly series of sector_vs_market_sentiment for every level-3 sector; rows with a
    null sector are the market's."""
    docs = _sentiment_docs(cat, days, as_of)
    members = R.company_documents(cat).join(R.sector_pairs(cat), "uri")
    market = _market_sentiment(cat, docs, as_of, lag_days, "sentiment").withColumn("sector", F.lit(None).cast("string"))
    return _monthly_sentiment(members, docs, ["sector"], "sentiment").unionByName(market)


def _sentiment_docs(cat: Catalog, days: int, as_of: AsOf) -> DataFrame:
    recent = F.col("docdatetime") >= since_midnight(as_of, days)
    return R.docs_by_call(cat, F.col("sentiment").isNotNull() & recent).select("docid", "date", "sentiment", "n_copies")


def _monthly_sentiment(pairs: DataFrame, docs: DataFrame, keys: list[str], alias: str) -> DataFrame:
    per_call = pairs.groupBy(*keys, "docid").agg(F.count(F.lit(1)).alias("n_pairs"))
    w = F.col("n_pairs") * F.col("n_copies")
    daily = (
        per_call.join(docs, "docid")
        .groupBy(*keys, "date").agg((F.sum(w * F.col("sentiment")) / F.sum(w)).alias("daily"))
    )
    return daily.groupBy(*keys, month_label("date").alias("year_month")).agg(F.avg("daily").alias(alias))


def _market_sentiment(cat: Catalog, docs: DataFrame, as_of: AsOf, lag_days: int, alias: str) -> DataFrame:
    settled = docs.filter(midnight("date") <= days_before(as_of, lag_days)).select("docid")
    return _monthly_sentiment(R.semi(R.company_documents(cat), settled), docs, [], alias)


# ---------------------------------------------------------------- z-scores and centring


def _per_uri_topic_sentiment(cat: Catalog, pairs: DataFrame, keys: list[str], as_of: AsOf | None, days: int) -> DataFrame:
    """Per (keys, uri): mean call sentiment over pairs x docs x doc_topics rows."""
    window = None if as_of is None else F.col("docdatetime") >= since_midnight(as_of, days)
    calls = pairs.join(R.docs_by_call(cat, window).select("docid", "date", "sentiment", "n_copies"), "docid")
    topics = R.count_by_call(R.semi(cat.table("doc_topics"), R.call_keys(calls)), "n_topics")
    w = F.col("n_copies") * F.col("n_topics")
    return (
        calls.join(topics, "docid")
        .groupBy(*keys, "uri")
        .agg(F.try_divide(F.sum(w * F.col("sentiment")), F.sum(F.when(F.col("sentiment").isNotNull(), w))).alias("value"))
        .filter(F.col("value").isNotNull())
    )


def _per_uri_readability(cat: Catalog, pairs: DataFrame, keys: list[str], as_of: AsOf, days: int) -> DataFrame:
    """Per (keys, uri): mean parsed readability over pairs x docs x doc_scores rows.

    Scores are cut to the pairs' recent calls before they are aggregated.
    """
    docs = R.docs_by_call(cat, F.col("docdatetime") >= since_midnight(as_of, days)).select("docid", "date", "n_copies")
    calls = pairs.join(docs, "docid")
    scores = (
        R.semi(cat.table("doc_scores").filter(F.col("scoretype") == "readability"), R.call_keys(calls))
        .select("docid", parse_number("score").alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy("docid").agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("c"))
    )
    return (
        calls.join(scores, "docid")
        .groupBy(*keys, "uri")
        .agg((F.sum(F.col("n_copies") * F.col("s")) / F.sum(F.col("n_copies") * F.col("c"))).alias("value"))
    )


def _zscore(values: DataFrame, group: str) -> DataFrame:
    """z of ``value`` against the mean and sample std of its group (one row per company,
    so a group's window holds one row per company of a sector)."""
    w = Window.partitionBy(group)
    std = F.stddev_samp("value").over(w)
    mean = F.avg("value").over(w)
    return values.withColumn("z", F.when(std != 0, (F.col("value") - mean) / std))


def _selected(df: DataFrame, selected: Iterable[str] | None) -> DataFrame:
    return df if selected is None else df.filter(F.col("uri").isin(list(selected)))


def _sector_pairs(cat: Catalog, sector: str) -> DataFrame:
    return R.sector_representative_pairs(cat, sector).withColumn("sector", F.lit(sector))


def sector_sentiment_zscore(cat: Catalog, sector: str, selected: Iterable[str] | None = None) -> DataFrame:
    """Per company of a sector: mean sentiment over its calls-by-topics rows as a z-score
    against all sector companies; only ``selected`` uris are returned (all when None)."""
    values = _per_uri_topic_sentiment(cat, _sector_pairs(cat, sector), ["sector"], None, 0)
    z = _selected(_zscore(values, "sector"), selected)
    return z.select("uri", title_name("uri").alias("company_name"), F.col("value").alias("sentiment"), "z", _sign("z").alias("sign"))


def all_sector_sentiment_zscores(cat: Catalog) -> DataFrame:
    """sector_sentiment_zscore for every level-3 sector and company at once."""
    pairs = R.representative_pairs(cat).join(R.sector_pairs(cat), "uri")
    z = _zscore(_per_uri_topic_sentiment(cat, pairs, ["sector"], None, 0), "sector")
    return z.select("sector", "uri", F.col("value").alias("sentiment"), "z")


def sector_evasiveness_zscore(cat: Catalog, sector: str, as_of: AsOf, selected: Iterable[str] | None = None, days: int = 700) -> DataFrame:
    """Per company of a sector: mean readability of recent calls as a z-score."""
    values = _per_uri_readability(cat, _sector_pairs(cat, sector), ["sector"], as_of, days)
    z = _selected(_zscore(values, "sector"), selected)
    return z.select("uri", title_name("uri").alias("company_name"), F.col("value").alias("score"), "z", _sign("z").alias("sign"))


def all_sector_evasiveness_zscores(cat: Catalog, as_of: AsOf, days: int = 700) -> DataFrame:
    """sector_evasiveness_zscore for every level-3 sector at once."""
    pairs = R.representative_pairs(cat).join(R.sector_pairs(cat), "uri")
    z = _zscore(_per_uri_readability(cat, pairs, ["sector"], as_of, days), "sector")
    return z.select("sector", "uri", F.col("value").alias("score"), "z")


def _centred() -> Column:
    """``value`` minus the mean of its sector's values (one row per company)."""
    return F.col("value") - F.avg("value").over(Window.partitionBy("sector"))


def sector_mean_sentiment_centred(cat: Catalog, sector: str, as_of: AsOf, days: int = 700) -> DataFrame:
    """Per sector company: mean recent sentiment over calls-by-topics rows, raw and
    centred on the sector mean (centred values sum to zero)."""
    values = _per_uri_topic_sentiment(cat, _sector_pairs(cat, sector), ["sector"], as_of, days)
    out = values.withColumn("centred", _centred())
    return out.select("uri", cap_name("uri").alias("company_name"), F.col("value").alias("sentiment"), "centred", _sign("centred").alias("sign"))


def sector_inverse_readability_centred(cat: Catalog, sector: str, as_of: AsOf, days: int = 700) -> DataFrame:
    """Per sector company: mean recent readability, its inverse 100/score and the score
    centred on the sector mean."""
    values = _per_uri_readability(cat, _sector_pairs(cat, sector), ["sector"], as_of, days)
    out = values.withColumn("centred", _centred())
    return out.select(
        "uri", cap_name("uri").alias("company_name"), F.col("value").alias("score"),
        F.when(F.col("value") != 0, F.lit(100.0) / F.col("value")).alias("inverse"),
        "centred", _sign("centred").alias("sign"),
    )


# ---------------------------------------------------------------- screens


def company_quarter_sentiment(cat: Catalog) -> DataFrame:
    """Per company and calendar quarter: number of calls and mean call sentiment."""
    docs = R.docs_by_call(cat).filter(F.col("date").isNotNull()).select("docid", "date", "sentiment")
    return (
        R.representative_pairs(cat).join(docs, "docid")
        .groupBy("uri", quarter_label("date").alias("quarter"))
        .agg(F.count(F.lit(1)).alias("n_calls"), F.avg("sentiment").alias("sentiment"))
    )


def call_qa_md_gap(cat: Catalog) -> DataFrame:
    """Per call and company: Q&A section sentiment minus management discussion sentiment."""
    rows = R.section_rows_with_vader(cat)
    per_call = rows.groupBy("docid").agg(
        F.avg(F.when(F.col("category").isin("Q", "A"), F.col("vader"))).alias("qa"),
        F.avg(F.when(F.col("category") == "MD", F.col("vader"))).alias("md"),
    ).filter(F.col("qa").isNotNull() & F.col("md").isNotNull())
    docs = R.docs_by_call(cat).select("docid", "date")
    return (
        R.representative_pairs(cat).join(per_call, "docid").join(docs, "docid")
        .select("docid", "uri", "date", "qa", "md", (F.col("qa") - F.col("md")).alias("gap"))
    )


def sector_sentiment_quantiles(cat: Catalog, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of call sentiment per level-3 sector, with the exact count."""
    call_sectors = (
        R.representative_pairs(cat).join(R.sector_pairs(cat), "uri")
        .select("docid", "sector").distinct()
    )
    docs = R.docs_by_call(cat).filter(F.col("sentiment").isNotNull()).select("docid", "sentiment")
    q = F.percentile_approx("sentiment", [0.25, 0.5, 0.75], accuracy)
    return (
        call_sectors.join(docs, "docid")
        .groupBy("sector")
        .agg(F.count(F.lit(1)).alias("n_calls"), q.alias("q"))
        .select("sector", "n_calls", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )



def company_topic_sentiment_trend(cat: Catalog) -> DataFrame:
    """Per company, topic and calendar quarter: the calls of the company that discuss the
    topic, and their mean call sentiment (each call once, however many topic rows)."""
    docs = R.docs_by_call(cat).filter(F.col("date").isNotNull()).select("docid", "date", "sentiment")
    call_topics = cat.table("doc_topics").select("docid", "name").distinct()
    return (
        R.representative_pairs(cat).join(docs, "docid").join(call_topics, "docid")
        .groupBy("uri", "name", quarter_label("date").alias("quarter"))
        .agg(F.count(F.lit(1)).alias("n_calls"), F.avg("sentiment").alias("sentiment"))
    )


def sector_readability_trend(cat: Catalog) -> DataFrame:
    """Per level-3 sector and calendar quarter: calls of the sector's companies with a
    parseable readability score, and the mean of their per-call mean readability (a
    call counts once per sector)."""
    per_call = (
        cat.table("doc_scores").filter(F.col("scoretype") == "readability")
        .select("docid", parse_number("score").alias("v"))
        .groupBy("docid").agg(F.avg("v").alias("readability"))
        .filter(F.col("readability").isNotNull())
    )
    call_sectors = R.representative_pairs(cat).join(R.sector_pairs(cat), "uri").select("docid", "sector").distinct()
    docs = R.docs_by_call(cat).filter(F.col("date").isNotNull()).select("docid", "date")
    return (
        call_sectors.join(docs, "docid").join(per_call, "docid")
        .groupBy("sector", quarter_label("date").alias("quarter"))
        .agg(F.count(F.lit(1)).alias("n_calls"), F.avg("readability").alias("readability"))
    )
