"""Per-call tables: parsed scores, effective dates, section mix and annotation coverage."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.functions.dates import effective_date, month_label, quarter_label, quarter_start, ts_literal
from callsight.functions.text import parse_number
from callsight.operators import relations as R
from callsight.sources.catalog import Catalog

AsOf = str | _dt.datetime


def document_score_values(cat: Catalog) -> DataFrame:
    """Every doc_scores row with its text parsed to a number (null when unparseable)."""
    return cat.table("doc_scores").select(
        "docid", "scoretype", F.col("score").alias("score_text"),
        parse_number("score").alias("value"), parse_number("score").isNotNull().alias("is_valid"),
    )


def sentence_score_values(cat: Catalog) -> DataFrame:
    """One row per (docid, sentenceid, modelname, scoretype): row count, parsed-value
    count, their mean, and whether repeated rows disagree."""
    rows = cat.table("sentence_scores").select(
        "docid", "sentenceid", "modelname", "scoretype", parse_number("score").alias("v")
    )
    return rows.groupBy("docid", "sentenceid", "modelname", "scoretype").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("v").alias("n_values"),
        F.avg("v").alias("score"),
        F.coalesce(F.min("v") != F.max("v"), F.lit(False)).alias("conflicting"),
    )


def effective_call_dates(cat: Catalog, as_of: AsOf) -> DataFrame:
    """Per call: effective date (call date, else collection date), month and quarter
    labels, quarter start, post-dated flag and whole days from call to collection."""
    docs = R.docs_by_call(cat)
    date = effective_date()
    lag = F.timestamp_diff("MICROSECOND", F.col("docdatetime"), F.col("collectdatetime"))
    return docs.select(
        "docid",
        date.alias("date"),
        F.col("docdatetime").isNull().alias("from_collect"),
        month_label(date).alias("month"),
        quarter_label(date).alias("quarter"),
        quarter_start(date).alias("quarter_start"),
        (date >= F.to_date(ts_literal(as_of))).alias("post_dated"),
        F.floor(lag / F.lit(86_400_000_000)).cast("bigint").alias("collect_lag_days"),
    )


def call_section_mix(cat: Catalog) -> DataFrame:
    """Per call and category (Q, A, MD): distinct sections, distinct sentences in them,
    and the category's share of the call's sections."""
    secs = cat.table("sections").distinct().select("docid", "sectionid", R.category_expr().alias("category"))
    sents = cat.table("sentences").select("docid", "sectionid", "sentenceid")
    per_cat = secs.groupBy("docid", "category").agg(F.countDistinct("sectionid").alias("n_sections"))
    sent_cat = (
        sents.join(secs, ["docid", "sectionid"])
        .groupBy("docid", "category").agg(F.countDistinct("sentenceid").alias("n_sentences"))
    )
    per_call = secs.groupBy("docid").agg(F.countDistinct("sectionid").alias("n_all"))
    return (
        per_cat.join(sent_cat, ["docid", "category"], "left")
        .join(per_call, "docid")
        .select(
            "docid", "category", "n_sections",
            F.coalesce("n_sentences", F.lit(0)).cast("bigint").alias("n_sentences"),
            (F.col("n_sections") / F.col("n_all")).alias("section_share"),
        )
    )


def call_annotation_coverage(cat: Catalog) -> DataFrame:
    """Per call: how many representatives, sections, sentences, parseable vader scores
    and topic rows it has, and whether a parseable readability score exists."""
    calls = cat.table("docs").select("docid").distinct()
    reps = R.representative_pairs(cat).groupBy("docid").agg(F.countDistinct("uri").alias("n_reps"))
    secs = cat.table("sections").groupBy("docid").agg(F.countDistinct("sectionid").alias("n_sections"))
    sents = cat.table("sentences").groupBy("docid").agg(F.countDistinct("sentenceid").alias("n_sentences"))
    vader = (
        cat.table("sentence_scores")
        .filter((F.col("modelname") == R.VADER_MODEL) & (F.col("scoretype") == R.VADER_SCORETYPE)
                & parse_number("score").isNotNull())
        .groupBy("docid").agg(F.countDistinct("sentenceid").alias("n_vader"))
    )
    topics = R.count_by_call(cat.table("doc_topics"), "n_topics")
    readability = (
        cat.table("doc_scores").filter((F.col("scoretype") == "readability") & parse_number("score").isNotNull())
        .select("docid").distinct().withColumn("has_readability", F.lit(True))
    )
    out = calls
    for part in (reps, secs, sents, vader, topics, readability):
        out = out.join(part, "docid", "left")
    counts = ["n_reps", "n_sections", "n_sentences", "n_vader", "n_topics"]
    return out.select(
        "docid", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce("has_readability", F.lit(False)).alias("has_readability"),
    )


def call_answer_balance(cat: Catalog) -> DataFrame:
    """Per call: distinct sentences in question (Q) and answer (A) sections, and answers
    per question sentence (null without question sentences), to flag brief answers."""
    secs = cat.table("sections").filter(F.col("type").isin("Q", "A")).select("docid", "sectionid", "type").distinct()
    sents = cat.table("sentences").select("docid", "sectionid", "sentenceid")
    per_call = (
        sents.join(secs, ["docid", "sectionid"])
        .groupBy("docid")
        .agg(
            F.countDistinct(F.when(F.col("type") == "Q", F.col("sentenceid"))).alias("n_question"),
            F.countDistinct(F.when(F.col("type") == "A", F.col("sentenceid"))).alias("n_answer"),
        )
    )
    return per_call.select(
        "docid", "n_question", "n_answer",
        F.when(F.col("n_question") > 0, F.col("n_answer") / F.col("n_question")).alias("answer_balance"),
    )
