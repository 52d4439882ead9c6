"""Default parameters for jobs run without explicit arguments.

Each default is derived from the tables by a fixed rule, so a job over any
delivery has something meaningful to show, and the rule can be restated in SQL.
Each rule reduces to one small aggregated row before anything reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from callsight.operators import relations as R
from callsight.sources.catalog import Catalog

# Reference instant of the default jobs: the day after the last regular call period.
DEFAULT_AS_OF = "2025-01-01 00:00:00"
DEFAULT_REGION = "US"
DEFAULT_RATING = "IG"
DEFAULT_CATEGORY = "Q"
DEFAULT_LEVEL = "vgi_sector_1"
DEFAULT_START_YEAR = 2016
DEFAULT_END_YEAR = 2024
DEFAULT_KEYWORD = "liquidity"
DEFAULT_LABEL_PATTERN = "%Holdings%"
DEFAULT_CUTOFF = "2016-01-01"


def _first(df, col: str):
    row = df.first()
    return None if row is None else row[col]


def busiest_company(cat: Catalog) -> str | None:
    """The company representing the most calls; ties go to the smaller uri."""
    counts = R.representative_pairs(cat).groupBy("uri").agg(F.countDistinct("docid").alias("n"))
    return _first(counts.orderBy(F.desc("n"), F.asc("uri")).limit(1), "uri")


def largest_sector(cat: Catalog, level: str = "vgi_sector_3") -> str | None:
    """The sector value listing the most companies; ties go to the smaller value."""
    counts = (
        cat.table("company_profiles").filter(F.col(level).isNotNull())
        .groupBy(level).agg(F.countDistinct("uri").alias("n"))
    )
    return _first(counts.orderBy(F.desc("n"), F.asc(level)).limit(1), level)


def largest_rated_sector(cat: Catalog, level: str, region: str, ig_hy: str) -> str | None:
    """The sector value with the most companies of the given region and rating class."""
    counts = (
        cat.table("company_profiles")
        .filter(F.col(level).isNotNull() & (F.col("region") == region) & (F.col("ig_hy") == ig_hy))
        .groupBy(level).agg(F.countDistinct("uri").alias("n"))
    )
    return _first(counts.orderBy(F.desc("n"), F.asc(level)).limit(1), level)


def commonest_topic(cat: Catalog) -> str | None:
    """The topic name with the most topic rows; ties go to the smaller name."""
    counts = cat.table("doc_topics").groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    return _first(counts.orderBy(F.desc("n"), F.asc("name")).limit(1), "name")


def longest_call(cat: Catalog) -> int | None:
    """The call with the most sentence rows; ties go to the smaller docid."""
    counts = cat.table("sentences").groupBy("docid").agg(F.count(F.lit(1)).alias("n"))
    return _first(counts.orderBy(F.desc("n"), F.asc("docid")).limit(1), "docid")


def latest_call(cat: Catalog) -> int:
    """The call with sentences and the greatest call time, then docid; 0 if there is none."""
    calls = R.semi(cat.table("docs"), cat.table("sentences").select("docid"))
    return calls.agg(F.max(F.struct("docdatetime", "docid"))["docid"]).first()[0] or 0


def first_section(cat: Catalog, docid: int) -> int | None:
    """The smallest section id with sentences in a call."""
    row = cat.table("sentences").filter(F.col("docid") == docid).agg(F.min("sectionid").alias("s")).first()
    return None if row is None else row["s"]


def busiest_reviewer(cat: Catalog, docid: int | None = None) -> tuple[str, str] | None:
    """(user_name, user_email) with the most review records of the call (of all calls when
    the call has none or none is given); ties by email, then name."""
    reviews = cat.table("sentence_reviews")
    for scope in ([reviews.filter(F.col("doc_id") == docid)] if docid is not None else []) + [reviews]:
        counts = scope.groupBy("user_name", "user_email").agg(F.count(F.lit(1)).alias("n"))
        row = counts.orderBy(F.desc("n"), F.asc("user_email"), F.asc("user_name")).limit(1).first()
        if row is not None:
            return row["user_name"], row["user_email"]
    return None


def company_prefix(uri: str) -> str:
    """The first word of a company's uri slug, as a user would start typing its name."""
    slug = uri.rstrip("/").split("/")[-1]
    return slug.split("_")[0]
