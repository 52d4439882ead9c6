"""A company's calls set against its own earlier ones."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsight.functions.dates import days_before, ts_literal
from callsight.functions.text import parse_number
from callsight.operators.relations import docs_by_call, representative_pairs, semi
from callsight.sources.catalog import Catalog


def company_calls(cat: Catalog, where: Column | None = None) -> DataFrame:
    """(uri, docid, docdatetime, sentiment) of every represented company's calls; NaN sentiment is null."""
    calls = docs_by_call(cat, where).where("docdatetime is not null")
    sentiment = F.when(~F.isnan("sentiment"), F.col("sentiment")).alias("sentiment")
    return representative_pairs(cat).join(calls, "docid").select("uri", "docid", "docdatetime", sentiment)


def _z(value: str) -> Column:
    """The latest call's value in standard deviations from the earlier ones; null if they do not vary."""
    latest, earlier = F.max(F.when(F.col("latest"), F.col(value))), F.when(~F.col("latest"), F.col(value))
    return F.when(F.min(earlier) < F.max(earlier), (latest - F.avg(earlier)) / F.stddev_samp(earlier))


def earnings_watchlist(cat: Catalog, as_of: str | _dt.datetime, days: int = 100) -> DataFrame:
    """Companies with a call in the last ``days`` days: how far it departs from their earlier
    calls in sentiment and readability, and how many of its topics are new."""
    calls = company_calls(cat, F.col("docdatetime") < ts_literal(as_of))
    last = calls.groupBy("uri").agg(F.max(F.struct("docdatetime", "docid")).alias("last")).where(
        F.col("last.docdatetime") >= days_before(as_of, days))
    calls = calls.join(last, "uri").select(
        "uri", "docid", "sentiment", (F.col("docid") == F.col("last.docid")).alias("latest"))
    wanted = calls.select("docid").distinct()
    readability = semi(cat.table("doc_scores").where(F.col("scoretype") == "readability"), wanted).groupBy("docid").agg(
        F.avg(parse_number("score")).alias("readability"))
    measures = calls.join(readability, "docid", "left").groupBy("uri").agg(
        F.max(F.when(F.col("latest"), F.col("docid"))).alias("docid"), F.count_if(~F.col("latest")).alias("n_earlier"),
        _z("sentiment").alias("sentiment_z"), _z("readability").alias("readability_z"))
    topics = semi(cat.table("doc_topics").select("docid", "name"), wanted).distinct()
    new = (
        calls.join(topics, "docid").groupBy("uri", "name").agg(F.every("latest").alias("new"))
        .groupBy("uri").agg(F.count_if("new").alias("new_topics"))
    )
    return measures.join(new, "uri", "left").withColumn("new_topics", F.coalesce("new_topics", F.lit(0)))


def event_sentiment_study(cat: Catalog) -> DataFrame:
    """Per event class: the mean change of sentiment since the company's previous call, with and
    without such an event, their difference and its t value (unequal variances)."""
    order = Window.partitionBy("uri").orderBy("docdatetime", "docid")
    moves = (
        company_calls(cat).where("sentiment is not null")
        .select("docid", (F.col("sentiment") - F.lag("sentiment").over(order)).alias("change")).where("change is not null")
    )
    # Distances from the overall mean keep sums of squares small.
    mean = F.coalesce(moves.agg(F.avg("change")).scalar(), F.lit(0.0))
    moves = moves.withColumn("change", F.col("change") - mean)
    sums = [F.count("change").alias("n"), F.coalesce(F.sum("change"), F.lit(0.0)).alias("s"),
            F.coalesce(F.sum(F.col("change") * F.col("change")), F.lit(0.0)).alias("q")]
    events = cat.table("intrinsic_events").select("docid", "class").distinct()
    found = events.join(moves, "docid", "left").groupBy("class").agg(F.struct(*sums).alias("a"))
    found = found.withColumn("all", moves.agg(F.struct(*sums)).scalar()).withColumn(
        "b", F.struct(*((F.col(f"all.{c}") - F.col(f"a.{c}")).alias(c) for c in "nsq")))

    def error(side: str) -> Column:
        """Variance of the mean; a sum of squares too small to tell from rounding counts as 0."""
        n, s, q = (F.col(f"{side}.{c}") for c in "nsq")
        squares = q - s * s / n
        return F.when(n > 1, F.when(squares > 1e-12 * F.col("all.q"), squares).otherwise(0.0) / (n - 1) / n)

    with_event, without = F.try_divide("a.s", "a.n"), F.try_divide("b.s", "b.n")
    return found.select(
        "class", F.col("a.n").alias("n_with"), F.col("b.n").alias("n_without"),
        (with_event + mean).alias("change_with"), (without + mean).alias("change_without"),
        (with_event - without).alias("difference"),
        F.try_divide(with_event - without, F.sqrt(error("a") + error("b"))).alias("t"))


def _month_number(at: Column) -> Column:
    return F.year(at) * 12 + F.month(at) - 1


def company_month_history(cat: Catalog, first: str, last: str) -> DataFrame:
    """What was known about each company by the end of each month from ``first`` to ``last`` ('YYYY-MM').

    A call is known from when it was held and collected. Per company and month: the number of known calls,
    the latest of them with its sentiment, the change from the one before it, and its readability.
    """
    start, end = (int(m[:4]) * 12 + int(m[5:]) - 1 for m in (first, last))
    collected = docs_by_call(cat).select("docid", "collectdatetime")
    known = _month_number(F.greatest("docdatetime", "collectdatetime"))
    calls = company_calls(cat).join(collected, "docid").select(
        "uri", F.greatest(known, F.lit(start)).alias("m"), F.struct("docdatetime", "docid", "sentiment").alias("call")
    ).where(F.col("m") <= end)

    def last_two(found: Column) -> Column:
        return F.slice(F.sort_array(found, asc=False), 1, 2)

    # Calls are reduced to two per month before the months of a company are gone through in order.
    months = calls.groupBy("uri", "m").agg(F.count("*").alias("n"), last_two(F.collect_list("call")).alias("latest"))
    order = Window.partitionBy("uri").orderBy("m")
    months = months.select(
        "uri", "m", F.sum("n").over(order).alias("n_calls"), last_two(F.flatten(F.collect_list("latest").over(order))).alias("latest"),
        F.coalesce(F.lead("m").over(order) - 1, F.lit(end)).alias("until"))
    months = months.withColumn("docid", F.col("latest")[0]["docid"])
    scores = cat.table("doc_scores").where(F.col("scoretype") == "readability")
    readability = semi(scores, months.select("docid").distinct()).groupBy("docid").agg(F.avg(parse_number("score")).alias("readability"))
    sentiment = F.col("latest")[0]["sentiment"]
    found = months.join(readability, "docid", "left").withColumn("m", F.explode(F.sequence("m", "until")))
    return found.select(
        "uri", F.format_string("%04d-%02d", F.floor(F.col("m") / 12), F.col("m") % 12 + 1).alias("month"), "n_calls", "docid",
        sentiment.alias("sentiment"), (sentiment - F.get("latest", F.lit(1))["sentiment"]).alias("change"), "readability")
