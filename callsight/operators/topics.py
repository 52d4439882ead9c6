"""Topic analytics: Q&A versus management discussion, trends, rankings and spans.

Where a definition multiplies rows across several per-call tables, the tables are
aggregated per call first and the counts multiplied (see ``relations``); results equal
the literal product join without building it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsight.functions.dates import days_before, month_label, quarter_label, quarter_start, since_midnight
from callsight.functions.text import company_name
from callsight.operators import relations as R
from callsight.operators.spans import covering_spans
from callsight.sinks import store_and_read
from callsight.sources.catalog import Catalog

AsOf = str | _dt.datetime


def _direction(diff: str = "diff"):
    return F.when(F.col(diff) > 0, "positive").when(F.col(diff) < 0, "negative")


def _topic_stats(cat: Catalog, calls: DataFrame | None, name: str | None = None) -> DataFrame:
    """Per (docid, name): n rows, score sum s, non-null score count c."""
    t = cat.table("doc_topics")
    if name is not None:
        t = t.filter(F.col("name") == name)
    if calls is not None:
        t = R.semi(t, calls)
    return R.weighted_stats(t, ["name"], "score")


# ---------------------------------------------------------------- Q&A versus MD


def _section_leg(cat: Catalog, pairs: DataFrame, title: str, facts: DataFrame, keys: list[str],
                 calls: DataFrame | None, fan_out: bool = True) -> DataFrame:
    """Rows of pairs x docs x doc_scores x facts x sections(title), as per-call weights.

    ``facts`` holds per-(docid, *keys) stats n, s, c. Returns uri, date, keys, w (the
    number of product rows), ws (weighted value sum) and wc (weighted non-null count).
    ``calls`` (the pairs' call ids, see ``relations.call_keys``) cuts the per-call tables
    first; None skips that for all companies, where it would filter almost nothing.
    """
    mult = R.section_title_multiplicity(cat, title, calls, fan_out)
    return (
        pairs.join(mult, "docid")
        .join(facts, "docid")
        .select(
            "uri", "date", *keys,
            (F.col("m") * F.col("n")).alias("w"),
            R.weighted("m", "s").alias("ws"),
            (F.col("m") * F.col("c")).alias("wc"),
        )
    )


def _freq_by_name(leg: DataFrame, alias: str) -> DataFrame:
    daily = leg.groupBy("uri", "date", "name").agg(F.sum("w").alias("freq"))
    return daily.groupBy("uri", "name").agg(F.avg("freq").alias(alias))


def _topic_differences(cat: Catalog, pairs: DataFrame, restrict: bool, fan_out: bool = True) -> DataFrame:
    calls = R.call_keys(pairs) if restrict else None
    facts = _topic_stats(cat, calls)
    qa = _freq_by_name(_section_leg(cat, pairs, R.QA_TITLE, facts, ["name"], calls, fan_out), "qa_freq")
    md = _freq_by_name(_section_leg(cat, pairs, R.MD_TITLE, facts, ["name"], calls, fan_out), "md_freq")
    return (
        qa.join(md, ["uri", "name"])
        .withColumn("diff", F.col("qa_freq") - F.col("md_freq"))
        .withColumn("direction", _direction())
    )


def topic_difference_by_frequency(cat: Catalog, uri: str, fan_out: bool = True) -> DataFrame:
    """For one company: per topic, mean daily joined count in Q&A and in management
    discussion, their difference and its direction.

    Joined rows are docs x doc_scores x doc_topics x sections(title) of the company's
    calls, all on docid; every repeat multiplies. A null call date is its own date.
    ``fan_out=False`` counts each topic row once per call instead (a different
    measure: how many topic annotations, not how many joined rows).
    """
    out = _topic_differences(cat, R.representative_pairs(cat, uri), restrict=True, fan_out=fan_out)
    return out.select("name", "qa_freq", "md_freq", "diff", "direction")


def all_company_topic_differences(cat: Catalog) -> DataFrame:
    """topic_difference_by_frequency for every company at once, tagged with its uri."""
    out = _topic_differences(cat, R.representative_pairs(cat), restrict=False)
    return out.select("uri", "name", "qa_freq", "md_freq", "diff", "direction")


def topic_difference_by_score(cat: Catalog, uri: str, qa_title: str = R.QA_TITLE, md_title: str = R.MD_TITLE) -> DataFrame:
    """For one company: per topic, mean topic score over the Q&A joined rows and over the
    management-discussion joined rows, and the difference. Swapping titles negates diff.
    """
    pairs = R.representative_pairs(cat, uri)
    calls = R.call_keys(pairs)
    facts = _topic_stats(cat, calls)

    def leg(title: str, alias: str) -> DataFrame:
        rows = _section_leg(cat, pairs, title, facts, ["name"], calls)
        return rows.groupBy("name").agg(R.weighted_mean(None, "ws", "wc").alias(alias))

    return (
        leg(qa_title, "qa_score").join(leg(md_title, "md_score"), "name")
        .filter(F.col("qa_score").isNotNull() & F.col("md_score").isNotNull())
        .withColumn("diff", F.col("qa_score") - F.col("md_score"))
        .withColumn("direction", _direction())
        .select("name", "qa_score", "md_score", "diff", "direction")
    )


def _ranked(df: DataFrame, part: str, order: list, k: int) -> DataFrame:
    w = Window.partitionBy(part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def _relabel(col: str, labels: dict[str, str] | None):
    out = F.col(col)
    for long_name, short in (labels or {}).items():
        out = F.replace(out, F.lit(long_name), F.lit(short))
    return out


def top_topics_by_section_frequency(cat: Catalog, uri: str, k: int = 20) -> DataFrame:
    """For one company, the k topics with most joined rows in Q&A and in management
    discussion, with frequency relative to all joined rows of that section."""
    pairs = R.representative_pairs(cat, uri)
    calls = R.call_keys(pairs)
    facts = _topic_stats(cat, calls)
    legs = None
    for title in (R.QA_TITLE, R.MD_TITLE):
        leg = (
            _section_leg(cat, pairs, title, facts, ["name"], calls)
            .groupBy("name").agg(F.sum("w").alias("n"))
            .withColumn("section", F.lit(title))
        )
        legs = leg if legs is None else legs.unionByName(leg)
    total = F.sum("n").over(Window.partitionBy("section"))
    return (
        _ranked(legs.withColumn("rel_freq", F.col("n") / total), "section", [F.desc("n"), F.asc("name")], k)
        .select("section", "name", F.col("n").cast("bigint").alias("n"), "rel_freq", "rank")
    )


def top_topics_by_section_score(cat: Catalog, uri: str, labels: dict[str, str] | None = None, k: int = 20) -> DataFrame:
    """For one company, the k topics with the highest mean score in Q&A and in
    management discussion joins; ``labels`` maps long names to short display labels."""
    pairs = R.representative_pairs(cat, uri)
    calls = R.call_keys(pairs)
    facts = _topic_stats(cat, calls)
    legs = None
    for title in (R.QA_TITLE, R.MD_TITLE):
        leg = (
            _section_leg(cat, pairs, title, facts, ["name"], calls)
            .groupBy("name").agg(R.weighted_mean(None, "ws", "wc").alias("score"))
            .filter(F.col("score").isNotNull())
            .withColumn("section", F.lit(title))
        )
        legs = leg if legs is None else legs.unionByName(leg)
    return (
        _ranked(legs, "section", [F.desc("score"), F.asc("name")], k)
        .select("section", "name", _relabel("name", labels).alias("label"), "score", "rank")
    )


# ---------------------------------------------------------------- over time


def topic_importance_over_time(cat: Catalog, uri: str, topic: str, as_of: AsOf, days: int = 1600) -> DataFrame:
    """Mean score of one topic per (call title, call date) of a company's recent calls."""
    calls = R.calls_of(cat, uri)
    docs = R.semi(R.docs_by_call(cat, F.col("docdatetime") >= days_before(as_of, days)), calls)
    facts = _topic_stats(cat, calls, topic)
    return (
        docs.join(facts, "docid")
        .groupBy("title", "date", "name")
        .agg(R.weighted_mean("n_copies").alias("score"))
        .select("title", "date", "name", "score")
    )


def all_company_topic_importance(cat: Catalog, as_of: AsOf, days: int = 1600) -> DataFrame:
    """topic_importance_over_time for every company and topic in one pass, tagged with the uri."""
    docs = R.docs_by_call(cat, F.col("docdatetime") >= days_before(as_of, days)).select(
        "docid", "title", "date", "n_copies")
    calls = R.representative_pairs(cat).join(docs, "docid")
    return (
        calls.join(_topic_stats(cat, R.call_keys(calls)), "docid")
        .groupBy("uri", "title", "date", "name")
        .agg(R.weighted_mean("n_copies").alias("score"))
    )


CELL_KEY = ["uri", "date", "name"]


def topic_cells(cat: Catalog) -> DataFrame:
    """Per company, call date and topic: joined rows w, and sum ws and count wc of their scores.

    Cells add up over any stretch of days, so that trends need not go back to the calls.
    """
    return _company_topic_rows(cat, R.representative_pairs(cat), F.col("docdatetime").isNotNull())


def merge_cells(cells: DataFrame) -> DataFrame:
    """Cells of different calls added up."""
    scores = F.struct(F.sum("ws.exact").alias("exact"), F.sum("ws.rest").alias("rest"))
    return cells.groupBy(*CELL_KEY).agg(F.sum("w").alias("w"), scores.alias("ws"), F.sum("wc").alias("wc"))


def _company_topic_rows(cat: Catalog, pairs: DataFrame, where: Column, topic: str | None = None) -> DataFrame:
    """The cells of some companies' calls. Topics are cut to these calls before they are aggregated."""
    calls = pairs.join(R.docs_by_call(cat, where).select("docid", "date", "n_copies"), "docid")
    rows = calls.join(_topic_stats(cat, R.call_keys(calls), topic), "docid")
    return merge_cells(rows.select(
        *CELL_KEY, (F.col("n_copies") * F.col("n")).alias("w"), R.weighted("n_copies", "s").alias("ws"),
        (F.col("n_copies") * F.col("c")).alias("wc")))


def _recent_topic_rows(cat: Catalog, companies: DataFrame, as_of: AsOf, days: int, topic: str | None = None) -> DataFrame:
    """Topic cells of some companies (uri, ...) with call date (as midnight) >= as_of - days.

    A catalog with a stored table ``topic_cells`` is asked for these alone.
    """
    since = since_midnight(as_of, days)
    if cat.has_override("topic_cells"):
        cells = cat.table("topic_cells").where(F.col("date") >= F.to_date(since))
        cells = cells if topic is None else cells.where(F.col("name") == topic)
    else:
        pairs = R.of_companies(R.representative_pairs(cat), companies)
        cells = _company_topic_rows(cat, pairs, F.col("docdatetime") >= since, topic)
    return cells.join(companies, "uri")


def _trending(rows: DataFrame, keys: list[str], alias: str = "topic_frequency") -> DataFrame:
    daily = rows.groupBy(*keys, "name", "date").agg(F.sum("w").alias("cnt"))
    return daily.groupBy(*keys, "name").agg(F.avg("cnt").alias(alias))


def trending_topics(cat: Catalog, sector: str, days: int, as_of: AsOf) -> DataFrame:
    """Topics of a sector's recent calls by mean daily count over the days they occur."""
    rows = _recent_topic_rows(cat, R.sector_uris(cat, sector), as_of, days)
    return _trending(rows, []).select("name", "topic_frequency")


def all_sector_trending_topics(cat: Catalog, days: int, as_of: AsOf) -> DataFrame:
    """trending_topics for every level-3 sector in one pass, tagged with the sector."""
    rows = _recent_topic_rows(cat, R.sector_pairs(cat), as_of, days)
    return _trending(rows, ["sector"]).select("sector", "name", "topic_frequency")


def topic_change(cat: Catalog, sector: str, days: int, as_of: AsOf, recent_days: int = 100) -> DataFrame:
    """Per topic of a sector, mean daily count over the last ``recent_days`` next to the
    same over the last ``days`` (windows may overlap); topics present in both."""
    return _topic_changes(cat, R.sector_uris(cat, sector), [], days, as_of, recent_days)


def all_sector_topic_changes(cat: Catalog, days: int, as_of: AsOf, recent_days: int = 100) -> DataFrame:
    """topic_change for every level-3 sector in one pass, tagged with the sector."""
    return _topic_changes(cat, R.sector_pairs(cat), ["sector"], days, as_of, recent_days)


def _topic_changes(cat: Catalog, companies: DataFrame, keys: list[str], days: int, as_of: AsOf, recent_days: int) -> DataFrame:
    recent = _trending(_recent_topic_rows(cat, companies, as_of, recent_days), keys, "freq_recent")
    window = _trending(_recent_topic_rows(cat, companies, as_of, days), keys, "freq_window")
    return recent.join(window, [*keys, "name"]).select(*keys, "name", "freq_recent", "freq_window")


def topic_frequency_over_time(cat: Catalog, topic: str, sector: str, days: int, as_of: AsOf, top: int = 3) -> DataFrame:
    """Monthly frequency of one topic for a sector (mean of per-company daily counts in
    the month) plus monthly series of the ``top`` sector companies mentioning it most."""
    rows = _recent_topic_rows(cat, R.sector_uris(cat, sector), as_of, days, topic)
    # One small row per company and month serves all three results, so it is stored.
    months = store_and_read(
        rows.groupBy("uri", "date").agg(F.sum("w").alias("cnt"))
        .groupBy("uri", month_label("date").alias("year_month")).agg(F.sum("cnt").alias("total"), F.count("*").alias("days")),
        "topic-months")
    mean = (F.sum("total") / F.sum("days")).alias("topic_frequency")
    sector_series = months.groupBy("year_month").agg(mean).select(
        F.lit("sector").alias("series"), F.lit(None).cast("string").alias("uri"),
        F.lit(None).cast("string").alias("name"), "year_month", "topic_frequency",
    )
    leaders = months.groupBy("uri").agg(mean).orderBy(F.desc("topic_frequency"), F.asc("uri")).limit(top).select("uri")
    company_series = R.semi(months, leaders, "uri").select(
        F.lit("company").alias("series"), "uri", company_name("uri").alias("name"), "year_month",
        (F.col("total") / F.col("days")).alias("topic_frequency"))
    return sector_series.unionByName(company_series)


def all_sector_topic_frequencies(cat: Catalog, days: int, as_of: AsOf) -> DataFrame:
    """Monthly frequency of every topic for every level-3 sector and each of its companies.

    Means of per-company daily counts, as in topic_frequency_over_time; rows with a null
    uri are the sector's own series.
    """
    daily = (
        _recent_topic_rows(cat, R.sector_pairs(cat), as_of, days)
        .groupBy("sector", "name", "uri", "date").agg(F.sum("w").alias("cnt"))
        .withColumn("year_month", month_label("date"))
    )
    series = ["sector", "name", "year_month"]
    return daily.groupingSets([series, [*series, "uri"]], *series, "uri").agg(F.avg("cnt").alias("topic_frequency"))


def sector_top_topics_by_score(cat: Catalog, sector: str, as_of: AsOf, days: int = 700, k: int = 20) -> DataFrame:
    """The k topics with the highest mean score over a sector's recent calls-by-topics rows."""
    rows = _recent_topic_rows(cat, R.sector_uris(cat, sector), as_of, days)
    scores = (
        rows.groupBy("name").agg(R.weighted_mean(None, "ws", "wc").alias("score"))
        .filter(F.col("score").isNotNull())
    )
    order = [F.desc("score"), F.asc("name")]
    top = scores.orderBy(*order).limit(k)
    return top.select("name", "score", F.row_number().over(Window.orderBy(*order)).alias("rank"))


# ---------------------------------------------------------------- whole-table profiles


def topic_value_counts(cat: Catalog) -> DataFrame:
    """Per topic name: rows, distinct calls, and share of all topic rows."""
    per_call = cat.table("doc_topics").groupBy("name", "docid").agg(F.count(F.lit(1)).alias("k"))
    counts = per_call.groupBy("name").agg(
        F.sum("k").alias("n"), F.count(F.lit(1)).alias("n_calls")
    )
    # One row per distinct topic name reaches the window, so its single partition stays small.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("name", "n", "n_calls", (F.col("n") / total).alias("share"))


def daily_mentions(cat: Catalog) -> DataFrame:
    """Per call date and topic: topic rows and distinct calls."""
    dates = R.docs_by_call(cat).where("date is not null").select("docid", "date")
    per_call = cat.table("doc_topics").groupBy("docid", "name").agg(F.count("*").alias("k"))
    return per_call.join(dates, "docid").groupBy("date", "name").agg(F.sum("k").alias("n"), F.count("*").alias("n_calls"))


def merge_mentions(rows: DataFrame) -> DataFrame:
    """Daily mentions in different calls added up."""
    return rows.groupBy("date", "name").agg(F.sum("n").alias("n"), F.sum("n_calls").alias("n_calls"))


def approx_topic_company_reach(cat: Catalog) -> DataFrame:
    """Per topic: distinct companies whose calls carry it, and rows."""
    topic_calls = cat.table("doc_topics").groupBy("name", "docid").agg(F.count(F.lit(1)).alias("k"))
    reach = (
        topic_calls.join(R.representative_pairs(cat), "docid")
        .select("name", "uri").distinct()
        .groupBy("name").agg(F.count("*").cast("double").alias("n_companies_approx"))
    )
    rows = topic_calls.groupBy("name").agg(F.sum("k").alias("n_rows"))
    return rows.join(reach, "name", "left").select(
        "name", F.coalesce("n_companies_approx", F.lit(0.0)).alias("n_companies_approx"), "n_rows"
    )


# ---------------------------------------------------------------- span containment


def sentence_topic_spans(cat: Catalog) -> DataFrame:
    """Every sentence of every call with each topic whose span covers it (topic null
    when none), and the best non-null score among the covering rows of that topic."""
    sentences = cat.table("sentences").select("docid", "sectionid", "sentenceid").distinct()
    spans = cat.table("doc_topics").select("docid", "name", "score", "startsentenceid", "endsentenceid")
    matched = covering_spans(sentences, spans)
    return (
        matched.groupBy("docid", "sectionid", "sentenceid", F.col("t_name").alias("topic"))
        .agg(F.max("t_score").alias("topic_score"))
    )


def topic_section_score_side_by_side(cat: Catalog, uri: str, same_call: bool = False) -> DataFrame:
    """Per topic: mean topic score over the company's sentences in Q or A sections and
    in sections typed 'MD', where a sentence meets every span of any call whose
    sentence-id range contains its id (``same_call=True``: only spans of its own call).

    The span side has no call key, so equal spans and equal sentence ids are counted first:
    the work is linear in span coverage instead of sentences x spans.
    """
    if same_call:
        return _side_by_side_same_call(cat, uri)
    calls = R.calls_of(cat, uri)
    secs = R.semi(cat.table("sections"), calls).select(
        "docid", F.col("startoffsetmillis").alias("startoffset"), "type"
    )
    sents = R.semi(cat.table("sentences"), calls).select("docid", "startoffset", "sentenceid")
    any_call = F.lit(0).alias("docid")
    per_id = (
        secs.join(sents, ["docid", "startoffset"])
        .groupBy("sentenceid")
        .agg(
            F.count(F.lit(1)).alias("n_all"),
            F.sum(F.when(F.col("type").isin("Q", "A"), 1).otherwise(0)).alias("n_qa"),
            F.sum(F.when(F.col("type") == "MD", 1).otherwise(0)).alias("n_md"),
        )
        .select(any_call, "*")
    )
    span_stats = (
        cat.table("doc_topics")
        .groupBy("name", "startsentenceid", "endsentenceid")
        .agg(F.count(F.lit(1)).alias("k"), F.sum("score").alias("s"), F.count("score").alias("c"))
        .select(any_call, "*")
    )
    hits = covering_spans(per_id, span_stats, "inner").withColumnsRenamed({f"t_{c}": c for c in ("name", "k", "s", "c")})
    per_name = hits.groupBy("name").agg(
        F.sum(F.col("n_all") * F.col("k")).alias("n_all"),
        F.try_divide(F.sum(F.col("n_qa") * F.col("s")), F.sum(F.when(F.col("c") > 0, F.col("n_qa") * F.col("c")))).alias("qa_score"),
        F.try_divide(F.sum(F.col("n_md") * F.col("s")), F.sum(F.when(F.col("c") > 0, F.col("n_md") * F.col("c")))).alias("md_score"),
    )
    return per_name.filter(F.col("n_all") > 0).select(
        F.col("name").alias("topic_name"), "qa_score", "md_score"
    )


def _side_by_side_same_call(cat: Catalog, uri: str) -> DataFrame:
    """The side-by-side means with spans matched only within the sentence's own call."""
    calls = R.calls_of(cat, uri)
    secs = R.semi(cat.table("sections"), calls).select(
        "docid", F.col("startoffsetmillis").alias("startoffset"), "type"
    )
    sents = R.semi(cat.table("sentences"), calls).select("docid", "startoffset", "sentenceid")
    rows = secs.join(sents, ["docid", "startoffset"]).select("docid", "sentenceid", "type")
    spans = R.semi(cat.table("doc_topics"), calls).select("docid", "name", "score", "startsentenceid", "endsentenceid")
    matched = covering_spans(rows, spans, "inner")
    return matched.groupBy(F.col("t_name").alias("topic_name")).agg(
        F.avg(F.when(F.col("type").isin("Q", "A"), F.col("t_score"))).alias("qa_score"),
        F.avg(F.when(F.col("type") == "MD", F.col("t_score"))).alias("md_score"),
    )


def topic_sentence_sentiment(cat: Catalog, topic: str) -> DataFrame:
    """For one topic: mean sentence-sentiment score of the sentence id at each span start,
    per (call time, start sentence id); the score side matches any call with that id."""
    from callsight.functions.text import parse_number

    docs = cat.table("docs").select("docid", "docdatetime")
    spans = cat.table("doc_topics").filter(F.col("name") == topic).select("docid", "startsentenceid")
    weights = docs.join(spans, "docid").groupBy("docdatetime", "startsentenceid").agg(F.count(F.lit(1)).alias("w"))
    scores = (
        cat.table("sentence_scores").filter(F.col("scoretype") == R.VADER_SCORETYPE)
        .select(F.col("sentenceid").alias("startsentenceid"), parse_number("score").alias("v"))
        .groupBy("startsentenceid").agg(R.score_sum(F.col("v")).alias("s"), F.count("v").alias("c"))
    )
    return (
        weights.join(scores, "startsentenceid")
        .groupBy("docdatetime", "startsentenceid")
        .agg(R.weighted_mean("w").alias("sentencescore"))
        .select("docdatetime", "startsentenceid", "sentencescore")
    )


def sector_topic_share_shift(cat: Catalog) -> DataFrame:
    """Per level-3 sector, calendar quarter and topic: the topic's rows among the
    sector's topic rows that quarter, its share, and the share in the same quarter a
    year earlier (null when the topic was absent then).

    A call counts once per sector it belongs to (distinct (call, sector)); its topic
    rows are counted per call first, so the sector rows are one per (call, topic).
    """
    call_sectors = (
        R.representative_pairs(cat).join(R.sector_pairs(cat), "uri").select("docid", "sector").distinct()
    )
    docs = R.docs_by_call(cat).filter(F.col("date").isNotNull()).select("docid", quarter_start("date").alias("q"))
    per_call = cat.table("doc_topics").groupBy("docid", "name").agg(F.count(F.lit(1)).alias("k"))
    counts = (
        call_sectors.join(docs, "docid").join(per_call, "docid")
        .groupBy("sector", "q", "name").agg(F.sum("k").alias("n"))
    )
    # One row per (sector, quarter, topic) reaches this window: a sector-quarter's topics.
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("sector", "q")))
    prior = shares.select("sector", F.add_months("q", 12).alias("q"), "name", F.col("share").alias("prior_share"))
    return shares.join(prior, ["sector", "q", "name"], "left").select(
        "sector", quarter_label("q").alias("quarter"), "name", "n", "share", "prior_share",
        (F.col("share") - F.col("prior_share")).alias("share_change"),
    )
