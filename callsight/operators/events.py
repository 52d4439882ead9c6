"""Detected-event analytics for one company or for whole sectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsight.functions.dates import month_label
from callsight.operators import relations as R
from callsight.operators.topics import _ranked, _relabel, _section_leg
from callsight.sources.catalog import Catalog


def company_top_events(cat: Catalog, uri: str, k: int = 30) -> DataFrame:
    """The k event labels of a company's calls with the highest mean confidence.

    Rows are docs rows of the company's calls joined to intrinsic_events; repeats count.
    Ties at the boundary go to the smaller label.
    """
    calls = R.calls_of(cat, uri)
    docs = R.semi(R.docs_by_call(cat).select("docid", "n_copies"), calls)
    events = R.weighted_stats(R.semi(cat.table("intrinsic_events"), calls), ["label"], "confidence")
    means = (
        docs.join(events, "docid")
        .groupBy("label").agg(R.weighted_mean("n_copies").alias("confidence"))
        .filter(F.col("confidence").isNotNull())
    )
    order = [F.desc("confidence"), F.asc("label")]
    top = means.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select("label", "confidence", rank.alias("rank"))


def all_company_top_events(cat: Catalog, k: int = 30) -> DataFrame:
    """company_top_events for every company in one pass, tagged with the uri."""
    pairs = R.representative_pairs(cat)
    events = R.weighted_stats(R.semi(cat.table("intrinsic_events"), R.call_keys(pairs)), ["label"], "confidence")
    means = (
        pairs.join(R.docs_by_call(cat).select("docid", "n_copies"), "docid").join(events, "docid")
        .groupBy("uri", "label").agg(R.weighted_mean("n_copies").alias("confidence"))
        .filter(F.col("confidence").isNotNull())
    )
    return _ranked(means, "uri", [F.desc("confidence"), F.asc("label")], k)


def top_event_classes_by_section(cat: Catalog, uri: str, labels: dict[str, str] | None = None, k: int = 20) -> DataFrame:
    """For one company, the k event classes with the highest mean confidence over the
    docs x doc_scores x intrinsic_events x sections(title) rows of Q&A and of
    management discussion; ``labels`` maps long class names to short labels."""
    pairs = R.representative_pairs(cat, uri)
    calls = R.call_keys(pairs)
    facts = R.weighted_stats(R.semi(cat.table("intrinsic_events"), calls), ["class"], "confidence")
    legs = None
    for title in (R.QA_TITLE, R.MD_TITLE):
        leg = (
            _section_leg(cat, pairs, title, facts, ["class"], calls)
            .groupBy("class").agg(R.weighted_mean(None, "ws", "wc").alias("confidence"))
            .filter(F.col("confidence").isNotNull())
            .withColumn("section", F.lit(title))
        )
        legs = leg if legs is None else legs.unionByName(leg)
    return (
        _ranked(legs, "section", [F.desc("confidence"), F.asc("class")], k)
        .select("section", "class", _relabel("class", labels).alias("label"), "confidence", "rank")
    )


def sector_event_class_share(cat: Catalog) -> DataFrame:
    """Per level-3 sector and event class: rows, share of the sector's rows, mean confidence."""
    pairs = R.company_documents(cat).join(R.sector_pairs(cat), "uri")
    events = R.weighted_stats(cat.table("intrinsic_events"), ["class"], "confidence")
    per_class = (
        pairs.join(events, "docid")
        .groupBy("sector", "class")
        .agg(F.sum("n").alias("n"), R.weighted_mean().alias("confidence"))
    )
    total = F.sum("n").over(Window.partitionBy("sector"))
    return per_class.select("sector", "class", "n", (F.col("n") / total).alias("share"), "confidence")


def company_event_timeline(cat: Catalog) -> DataFrame:
    """Per company, call month and event class: detected event rows, calls with such an
    event, and mean confidence, to line events up with sentiment moves."""
    docs = R.docs_by_call(cat).filter(F.col("date").isNotNull()).select("docid", month_label("date").alias("month"))
    events = R.weighted_stats(cat.table("intrinsic_events"), ["class"], "confidence")
    return (
        R.representative_pairs(cat).join(docs, "docid").join(events, "docid")
        .groupBy("uri", "month", "class")
        .agg(
            F.sum("n").alias("n_events"),
            F.count(F.lit(1)).alias("n_calls"),
            R.weighted_mean().alias("confidence"),
        )
    )
