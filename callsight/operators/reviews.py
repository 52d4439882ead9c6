"""Analyst sentence reviews: one current review per reviewer and sentence.

Merging is an idempotent upsert. Records are keyed by review_id, so a record merged
twice counts once; the winner per (user_email, doc_id, section_id, sentence_id) is the
greatest (reviewed_at, review_id), whatever the batches and their order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.sources.catalog import Catalog
from callsight.sources.schemas import SCHEMAS
from callsight.stored import MergedTable, StoredTables

REVIEW_KEY = ["user_email", "doc_id", "section_id", "sentence_id"]
LABELS = ("positive", "negative", "neutral")


def normalised_correction(col: str = "correction"):
    """Correction label trimmed and lower-cased (null stays null)."""
    return F.lower(F.trim(F.col(col)))


def merge_states(states: DataFrame) -> DataFrame:
    """One row per reviewer and sentence: the winning record and the ids of all its records."""
    ids = F.array_distinct(F.flatten(F.collect_list("review_ids")))
    return states.groupBy(*REVIEW_KEY).agg(F.max("last").alias("last"), ids.alias("review_ids"))


MERGED_REVIEWS = MergedTable("latest_sentence_reviews", REVIEW_KEY, merge_states)


def review_states(records: DataFrame) -> DataFrame:
    """Records as rows of the merged table. Field order decides the winner: latest reviewed_at, then greatest review_id."""
    last = F.struct("reviewed_at", "review_id", "user_name", "is_correct", normalised_correction().alias("correction"))
    return merge_states(records.select(*REVIEW_KEY, last.alias("last"), F.array("review_id").alias("review_ids")))


def current_reviews(states: DataFrame) -> DataFrame:
    return states.select(
        *REVIEW_KEY, "last.user_name", "last.review_id", "last.is_correct", "last.correction", "last.reviewed_at",
        F.size("review_ids").cast("bigint").alias("review_count"))


def latest_sentence_reviews(cat: Catalog) -> DataFrame:
    """The merged review table over every review record (each review_id once)."""
    return current_reviews(review_states(cat.table("sentence_reviews")))


class ReviewTable:
    """The merged review table under ``path``: one stored row per reviewer and sentence.

    A record that arrives again, in the same or another batch, counts once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.tables = spark, StoredTables(spark, path)

    def upsert(self, records: DataFrame, batch: str | None = None) -> None:
        """Merge records; a named ``batch`` that was merged before changes nothing."""
        self.tables.merge(MERGED_REVIEWS, review_states(records), batch or uuid.uuid4().hex)

    def current(self) -> DataFrame:
        stored = self.tables.read(MERGED_REVIEWS.name)
        if stored is None:
            return current_reviews(review_states(self.spark.createDataFrame([], SCHEMAS["sentence_reviews"])))
        return current_reviews(stored)


def review_agreement_by_user(cat: Catalog) -> DataFrame:
    """Per reviewer over current reviews: counts of confirmations, unknowns and
    corrections by label, and the share of confirmed among decided reviews."""
    current = latest_sentence_reviews(cat)
    label_counts = [
        F.sum(F.when(F.col("correction") == lab, 1).otherwise(0)).cast("bigint").alias(f"n_{lab}") for lab in LABELS
    ]
    per_user = current.groupBy("user_email").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(F.when(F.col("is_correct"), 1).otherwise(0)).cast("bigint").alias("n_correct"),
        F.sum(F.when(F.col("is_correct").isNull(), 1).otherwise(0)).cast("bigint").alias("n_unknown"),
        *label_counts,
    )
    decided = F.col("n_reviews") - F.col("n_unknown")
    return per_user.select(
        "user_email", "n_reviews", "n_correct", "n_unknown", "n_positive", "n_negative", "n_neutral",
        F.when(decided != 0, F.col("n_correct") / decided).alias("agreement"),
    )


def sentence_review_lookup(cat: Catalog, user_name: str, user_email: str, doc_id: int) -> DataFrame:
    """One reviewer's review records of one call, unchanged, review_id as record_id."""
    reviews = cat.table("sentence_reviews").filter(
        (F.col("user_name") == user_name) & (F.col("user_email") == user_email) & (F.col("doc_id") == doc_id)
    )
    return reviews.select(
        F.col("review_id").alias("record_id"), "user_name", "user_email", "doc_id", "section_id", "sentence_id",
        "is_correct", "correction", "reviewed_at",
    )
