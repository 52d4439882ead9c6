"""Company lookups: typed-name resolution, display names, peers, calls and listings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsight.functions.dates import call_date
from callsight.functions.text import COMPANY_URI_PREFIX, cap_name, company_name, ilike_prefix, title_name
from callsight.operators import relations as R
from callsight.operators.components import connected_components
from callsight.sinks import store_and_read
from callsight.sources.catalog import Catalog

INDEX_MEMBERS = ("SPX", "RUA")
US_EXCHANGES = ("NASDAQ", "NYSE", "AMEX")


def company_label_candidates(cat: Catalog, prefix: str) -> DataFrame:
    """Entity labels starting with the typed prefix (ignoring case; '%' and '_' are
    wildcards) on company uris: one row per (lower-cased label, uri) with its row count."""
    rows = cat.table("doc_entities").filter(
        ilike_prefix("label", prefix) & F.col("uri").startswith(COMPANY_URI_PREFIX)
    )
    return rows.groupBy(F.lower("label").alias("label"), "uri").agg(F.count(F.lit(1)).alias("cnt"))


def resolve_company(cat: Catalog, prefix: str) -> DataFrame:
    """The company uri a typed name prefix most likely means: the uri with the most
    distinct matching labels, then the most mentions, then the smaller uri. Zero rows
    when nothing matches."""
    per_uri = company_label_candidates(cat, prefix).groupBy("uri").agg(
        F.count(F.lit(1)).alias("n_labels"), F.sum("cnt").alias("n_mentions")
    )
    return per_uri.orderBy(F.desc("n_labels"), F.desc("n_mentions"), F.asc("uri")).limit(1)


def company_names(cat: Catalog) -> DataFrame:
    """Every company uri with its display name, and per name the one uri a name lookup
    returns (the greatest uri sharing that name)."""
    uris = cat.table("company_profiles").select("uri").distinct().withColumn("name", company_name("uri"))
    lookup = uris.filter(F.col("name").isNotNull()).groupBy("name").agg(F.max("uri").alias("lookup_uri"))
    return uris.join(lookup, "name", "left").select("uri", "name", "lookup_uri")


def company_name_forms(cat: Catalog) -> DataFrame:
    """The three display forms of each company uri: name, title-cased and capitalised tail."""
    uris = cat.table("company_profiles").select("uri").distinct()
    return uris.select(
        "uri", company_name("uri").alias("name"), title_name("uri").alias("title_name"), cap_name("uri").alias("cap_name")
    )


def sector_peers(cat: Catalog, uri: str, level: str = "vgi_sector_3") -> DataFrame:
    """Every company sharing a level-3 sector with the given company, itself included."""
    profiles = cat.table("company_profiles")
    sectors = profiles.filter((F.col("uri") == uri) & F.col(level).isNotNull()).select(level).distinct()
    return (
        profiles.select(F.col("uri").alias("peer_uri"), level)
        .join(sectors, level, "left_semi")
        .distinct()
        .select("peer_uri", F.col(level).alias("vgi_sector_3"))
    )


def available_calls(cat: Catalog, uri: str) -> DataFrame:
    """The calls of one company with title and call date, newest first (docs rows as delivered)."""
    docs = cat.table("docs").join(R.calls_of(cat, uri), "docid", "left_semi")
    return docs.select("docid", "title", call_date("docdatetime").alias("date")).orderBy(
        F.desc_nulls_last("date"), F.asc("docid")
    )


def _listing_parts(listing: str = "listing"):
    parts = F.split(F.col(listing), ":")

    def part(i: int):
        return F.when(F.col(listing).isNotNull(), F.coalesce(F.try_element_at(parts, F.lit(i)), F.lit("")))

    return part(1).alias("country"), part(2).alias("exchange"), part(3).alias("ticker")


def company_listing_pairs(cat: Catalog) -> DataFrame:
    """Every index membership of a company paired with every exchange listing it has
    (one row per pair, repeats included; null or empty arrays give none)."""
    profiles = cat.table("company_profiles")
    pairs = (
        profiles.select("uri", F.explode("indices").alias("index_member"), "tickers")
        .select("uri", "index_member", F.explode("tickers").alias("listing"))
    )
    return pairs.select("uri", "index_member", "listing", *_listing_parts())


def company_index_membership(cat: Catalog) -> DataFrame:
    """US-listed (NASDAQ, NYSE, AMEX) companies in the SPX or RUA index, with exchange and ticker."""
    pairs = company_listing_pairs(cat)
    return (
        pairs.filter(
            F.col("index_member").isin(*INDEX_MEMBERS) & (F.col("country") == "US") & F.col("exchange").isin(*US_EXCHANGES)
        )
        .select("uri", "index_member", "country", "exchange", "ticker")
        .distinct()
    )


# ---------------------------------------------------------------- alias groups


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition (Spark has no built-in normaliser), Arrow-batched."""
    import unicodedata

    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def normalised_label(col: str = "label"):
    """Label trimmed, NFC-composed and lower-cased."""
    return F.lower(_nfc(F.trim(F.col(col))))


def company_alias_groups(cat: Catalog) -> DataFrame:
    """Connected components of the graph linking company uris and normalised labels that
    appear on the same doc_entities row; a group is named by its smallest uri.

    Uris and labels are told apart by a leading mark that sorts uris first.
    """
    edges = store_and_read(
        cat.table("doc_entities")
        .filter(F.col("uri").startswith(COMPANY_URI_PREFIX))
        .select("uri", normalised_label().alias("label"))
        .distinct(),
        "company-labels",
    )
    uri, label = F.concat(F.lit("0"), "uri"), F.concat(F.lit("1"), "label")
    comp = connected_components(edges.select(uri.alias("uri"), label.alias("label"))).where(F.col("node").startswith("0")).select(
        F.expr("substring(node, 2)").alias("uri"), F.expr("substring(component, 2)").alias("group_id"))
    labels = edges.join(comp, "uri").groupBy("group_id").agg(
        F.countDistinct("uri").alias("group_size"), F.countDistinct("label").alias("n_labels")
    )
    return comp.join(labels, "group_id").select("uri", "group_id", "group_size", "n_labels")

