"""Which companies stand at the centre of what other companies say."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.operators.relations import company_documents, representative_pairs
from callsight.sinks import store_and_read
from callsight.sources.catalog import Catalog


def company_mentions(cat: Catalog) -> DataFrame:
    """(docid, a, b): in this call of company a, company b is mentioned."""
    mentioned = company_documents(cat, predicate="mentions").select("docid", F.col("uri").alias("b"))
    return representative_pairs(cat).withColumnRenamed("uri", "a").join(mentioned, "docid").where("a != b")


def company_mention_rank(cat: Catalog, follow: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """Every company that mentions or is mentioned: distinct calls that mention it, and its score.

    The score is the share of visits of a reader who follows a mention with probability ``follow``
    (weighted by number of calls) and else, or where there is none, goes to any company. Steps repeat
    until all scores together are within ``tolerance`` of their limit.
    """
    mentions = store_and_read(company_mentions(cat), "mentions")
    links = mentions.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    totals = mentions.groupBy("a").agg(F.count(F.lit(1)).alias("total"))
    links = store_and_read(links.join(totals, "a").select("a", "b", (F.col("n") / F.col("total")).alias("share")), "mention-links")
    calls = mentions.groupBy(F.col("b").alias("uri")).agg(F.countDistinct("docid").alias("n_calls"))
    companies = links.select(F.explode(F.array("a", "b")).alias("uri")).distinct().join(calls, "uri", "left").select(
        "uri", F.coalesce("n_calls", F.lit(0)).alias("n_calls"))
    companies = store_and_read(companies, "mention-companies")
    n = companies.count()
    scores = companies.withColumn("score", F.lit(1.0 / max(n, 1)))
    distance = float(n > 0)
    while distance > tolerance:
        # Merged, not broadcast: a broadcast goes through the driver, again at each step.
        reached = links.join(scores.select(F.col("uri").alias("a"), "score").hint("merge"), "a").groupBy(F.col("b").alias("uri")).agg(
            F.sum(F.col("share") * F.col("score")).alias("reached"))
        step = scores.join(reached.hint("merge"), "uri", "left").select(
            "uri", "n_calls", F.col("score").alias("before"), F.coalesce("reached", F.lit(0.0)).alias("reached")).checkpoint()
        elsewhere = (1 - follow * step.agg(F.sum("reached")).first()[0]) / n
        scores = step.withColumn("score", follow * F.col("reached") + F.lit(elsewhere))
        moved = scores.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0]
        distance = moved * follow / (1 - follow)
        scores = scores.select("uri", "n_calls", "score")
    return scores
