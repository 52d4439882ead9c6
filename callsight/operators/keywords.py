"""Keyword and entity-label mention trends, and sentence highlighting flags."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.functions.dates import date_literal, effective_date, month_label, quarter_label, ts_literal
from callsight.functions.text import contains_any_ignore_case, ilike_contains, like_pattern
from callsight.operators import relations as R
from callsight.sources.catalog import Catalog

AsOf = str | _dt.datetime

# Phrases that make a sentence worth highlighting for fixed-income readers.
FIXED_INCOME_KEYWORDS = (
    "balance sheet", "cash", "rating", "interest", "debt", "distribution", "dividends", "buyback", "capital",
    "covenant", "liquidity", "equity", "leverage", "funding", "spending", "investment grade", "resilience",
    "ambitious", "transform", "diversify", "gearing",
)

# Boilerplate phrases whose sentences are ignored when highlighting.
BOILERPLATE_PHRASES = (
    "good day", "operator instructions", "safe harbor provisions", "forward-looking statements",
    "potential risks and uncertainties", "ability to protect patents", "good afternoon", "good morning",
    "redistribution, retransmission or rebroadcast", "call instructions",
)


def _as_of_date(as_of: AsOf):
    return F.to_date(ts_literal(as_of))


def entity_label_mentions_by_day(cat: Catalog, pattern: str, as_of: AsOf, cutoff: str = "2016-01-01") -> DataFrame:
    """Daily count of entity-label rows matching a LIKE pattern (whole label,
    case-sensitive) joined to their calls, from the cutoff date to before as_of's date.
    The date is the call date, or the collection date when the call time is missing."""
    per_call = (
        cat.table("doc_entities").filter(F.col("label").like(like_pattern(pattern)))
        .groupBy("docid").agg(F.count(F.lit(1)).alias("k"))
    )
    docs = cat.table("docs").select("docid", effective_date().alias("date"))
    return (
        docs.join(per_call, "docid")
        .filter((F.col("date") >= date_literal(cutoff)) & (F.col("date") < _as_of_date(as_of)))
        .groupBy("date").agg(F.sum("k").alias("mentions"))
    )


def _keyword_rows(cat: Catalog, matches: Column) -> DataFrame:
    """Per call: matching sentence rows (non-null text), joined to every docs row of the call,
    with the call month 'YYYY-MM'."""
    per_call = (
        cat.table("sentences").filter(matches)
        .groupBy("docid").agg(F.count("text").alias("k"))
    )
    docs = cat.table("docs").filter(F.col("docdatetime").isNotNull()).select(
        "docid", month_label("docdatetime").alias("month")
    )
    return docs.join(per_call, "docid")


def keyword_mentions_by_month(cat: Catalog, word: str, as_of: AsOf, cutoff: str = "2016-01-01") -> DataFrame:
    """Monthly sentences mentioning a word (ignoring case) divided by the number of calls
    mentioning it that month. Months compare with the cutoff as text, so with the
    default '2016-01-01' January 2016 itself is excluded; months starting on or after
    as_of's date are dropped."""
    rows = _keyword_rows(cat, ilike_contains("text", word)).filter(
        (F.col("month") >= F.lit(cutoff))
        & (F.to_date(F.concat(F.col("month"), F.lit("-01"))) < _as_of_date(as_of))
    )
    per_month = rows.groupBy("month").agg(
        F.sum("k").alias("n_mentions"), F.countDistinct("docid").alias("n_doc")
    )
    return per_month.select("month", (F.col("n_mentions") / F.col("n_doc")).alias("mentions"))


def approx_keyword_doc_counts(cat: Catalog, word: str) -> DataFrame:
    """Per month: distinct calls whose sentences contain a word (ignoring case, no wildcards), and mention rows.

    Matching sentences are first reduced to one row per call, so an exact count costs no
    more than an estimate would.
    """
    return (
        _keyword_rows(cat, contains_any_ignore_case("text", [word]))
        .groupBy("month", "docid").agg(F.sum("k").alias("k"))
        .groupBy("month").agg(F.count("*").cast("double").alias("n_doc_approx"), F.sum("k").alias("n_mentions"))
    )


def sentence_keyword_flags(
    cat: Catalog,
    include: Iterable[str] = FIXED_INCOME_KEYWORDS,
    exclude: Iterable[str] = BOILERPLATE_PHRASES,
) -> DataFrame:
    """Every sentence row flagged when it contains an include or an exclude phrase
    (substring, ignoring case; null text gives null flags)."""
    return cat.table("sentences").select(
        "docid", "sectionid", "sentenceid",
        contains_any_ignore_case("text", include).alias("include_hit"),
        contains_any_ignore_case("text", exclude).alias("exclude_hit"),
    )


# Phrases that mark forward-looking guidance in management's prepared remarks.
GUIDANCE_PHRASES = (
    "guidance", "outlook", "we expect", "we anticipate", "forecast", "next quarter", "full year", "going forward",
)


def company_guidance_mentions(cat: Catalog, phrases: Iterable[str] = GUIDANCE_PHRASES) -> DataFrame:
    """Per company and calendar quarter: management-discussion sentences of its calls, how
    many mention a guidance phrase (substring, ignoring case), and their share.

    Management-discussion sentences are those in sections whose type is neither Q nor A
    and whose title is 'Management Discussion'. Each distinct sentence counts once.
    """
    md_sections = (
        cat.table("sections")
        .filter((F.col("title") == R.MD_TITLE) & ~F.coalesce(F.col("type").isin("Q", "A"), F.lit(False)))
        .select("docid", "sectionid").distinct()
    )
    per_call = (
        cat.table("sentences").dropDuplicates(["docid", "sentenceid"])
        .join(md_sections, ["docid", "sectionid"])
        .groupBy("docid")
        .agg(
            F.count(F.lit(1)).alias("n_sentences"),
            F.sum(F.when(contains_any_ignore_case("text", phrases), 1).otherwise(0)).alias("n_guidance"),
        )
    )
    docs = R.docs_by_call(cat).filter(F.col("date").isNotNull()).select("docid", quarter_label("date").alias("quarter"))
    return (
        R.representative_pairs(cat).join(docs, "docid").join(per_call, "docid")
        .groupBy("uri", "quarter")
        .agg(F.sum("n_sentences").alias("n_sentences"), F.sum("n_guidance").cast("bigint").alias("n_guidance"))
        .withColumn("guidance_share", F.col("n_guidance") / F.col("n_sentences"))
    )
