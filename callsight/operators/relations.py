"""Shared relations every analytic builds on.

* ``company_documents``: which company represents each call.
* Per-call multiplicities, so analytics whose semantics multiply rows across
  several per-call tables (docs x doc_scores x doc_topics x sections ...) can
  aggregate each table by call first and multiply counts, instead of
  materialising the product. The result is identical to the product join
  (sums of counts, and sums weighted by counts), but the shuffle carries one
  row per call or per (call, key) instead of the fan-out.
* Section and call-category sentiment, the base of the heatmaps.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.functions.dates import call_date
from callsight.functions.text import parse_number
from callsight.sources.catalog import Catalog

REPRESENTATIVE_MODEL = "LINKER_V2"
REPRESENTATIVE_PREDICATE = "isCorporateRepresentative"
QA_TITLE = "Q&A"
MD_TITLE = "Management Discussion"
VADER_MODEL = "vader"
VADER_SCORETYPE = "sentence-sentiment"
SCORE_SCALE = 12
SALIENCE_MODEL = "salience"
SALIENCE_SCORETYPE = "document_salience_score"
STRETCH_BITS = 12  # sentence ids in a stretch of a call, as a power of two


def company_documents(
    cat: Catalog,
    model: str = REPRESENTATIVE_MODEL,
    predicate: str = REPRESENTATIVE_PREDICATE,
) -> DataFrame:
    """Distinct (docid, uri) of each call's corporate representative.

    Relationships rows of the given model and predicate, left-joined to doc_entities
    on (docid, entityid = objectentityid); uri is null when no entity row matches.
    Repeated rows and several labels per entity collapse. A filter on ``uri`` placed
    on the result is pushed through the distinct into the doc_entities scan and turns
    the left join into an inner join. Where the catalog has a table ``company_documents``, or a job has
    stored the relation for the present files, that is read instead.
    """
    if (model, predicate) == (REPRESENTATIVE_MODEL, REPRESENTATIVE_PREDICATE):
        known = cat.table("company_documents") if cat.has_override("company_documents") else cat.stored(
            "company_documents", "relationships", "doc_entities")
        if known is not None:
            return known.select("docid", "uri")
    reps = (
        cat.table("relationships")
        .filter((F.col("model") == model) & (F.col("predicatelabel") == predicate))
        .select("docid", F.col("objectentityid").alias("entityid"))
    )
    ents = cat.table("doc_entities").select("docid", "entityid", "uri")
    return reps.join(ents, ["docid", "entityid"], "left").select("docid", "uri").distinct()


def representative_pairs(cat: Catalog, uri: str | None = None) -> DataFrame:
    """company_documents restricted to non-null uris (and to one uri when given)."""
    co = company_documents(cat)
    co = co.filter(F.col("uri").isNotNull()) if uri is None else co.filter(F.col("uri") == uri)
    return co


def of_companies(pairs: DataFrame, companies: DataFrame | Iterable[str] | None) -> DataFrame:
    """Pairs of the given companies: a table with a column uri, some uris, or None for all."""
    if companies is None:
        return pairs
    if isinstance(companies, DataFrame):
        return semi(pairs, companies, "uri")
    return pairs.filter(F.col("uri").isin(list(companies)))


def call_keys(pairs: DataFrame) -> DataFrame:
    """The distinct call ids of some (docid, uri) pairs, to cut per-call tables with."""
    return pairs.select("docid").distinct()


def calls_of(cat: Catalog, uri: str) -> DataFrame:
    """Distinct docids the given company represents."""
    return call_keys(representative_pairs(cat, uri))


def sector_uris(cat: Catalog, sector: str, level: str = "vgi_sector_3") -> DataFrame:
    """Distinct uris listed under one sector value."""
    return cat.table("company_profiles").filter(F.col(level) == sector).select("uri").distinct()


def sector_pairs(cat: Catalog, level: str = "vgi_sector_3") -> DataFrame:
    """Distinct (uri, sector) for every non-null sector value at a level."""
    return (
        cat.table("company_profiles")
        .filter(F.col(level).isNotNull())
        .select("uri", F.col(level).alias("sector"))
        .distinct()
    )


def sector_representative_pairs(cat: Catalog, sector: str, level: str = "vgi_sector_3") -> DataFrame:
    """Representative (docid, uri) pairs whose uri is listed under the sector."""
    return representative_pairs(cat).join(sector_uris(cat, sector, level), "uri", "left_semi")


def semi(df: DataFrame, keys: DataFrame, on: str | list[str] = "docid") -> DataFrame:
    return df.join(keys, on, "left_semi")


def sentence_stretch() -> Column:
    """Which stretch of its call a sentence is in. Only a very long call has more than one."""
    return F.coalesce(F.shiftright("sentenceid", STRETCH_BITS), F.lit(0)).alias("stretch")


def sentences_by_call(cat: Catalog, by_stretch: bool = False) -> DataFrame:
    """(docid, sectionid, sentenceid, text), repeated rows once. The sentences of a call are in one partition,
    so that texts move once however a job goes on to group them within their call.

    With ``by_stretch``, which adds that column, only those of a stretch are, so that no task holds a very long call.
    """
    sentences = cat.table("sentences").select("docid", "sectionid", "sentenceid", "text")
    if by_stretch:
        return sentences.withColumn("stretch", sentence_stretch()).repartition("docid", "stretch").dropDuplicates(
            ["docid", "stretch", "sentenceid"])
    return sentences.repartition("docid").dropDuplicates(["docid", "sentenceid"])


def docs_by_call(cat: Catalog, where: Column | None = None) -> DataFrame:
    """One row per docid with the number of delivered copies (copies are identical).

    ``where`` filters the stored rows first, so that a date window reaches the scan.

    Columns: docid, title, docdatetime, collectdatetime, sentiment, date, n_copies.
    """
    docs = cat.table("docs")
    return (
        (docs if where is None else docs.filter(where))
        .groupBy("docid")
        .agg(
            F.first("title", ignorenulls=True).alias("title"),
            F.first("docdatetime", ignorenulls=True).alias("docdatetime"),
            F.first("collectdatetime", ignorenulls=True).alias("collectdatetime"),
            F.first("sentiment", ignorenulls=True).alias("sentiment"),
            F.count(F.lit(1)).alias("n_copies"),
        )
        .withColumn("date", call_date("docdatetime"))
    )


def count_by_call(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("docid").agg(F.count(F.lit(1)).alias(name))


def section_title_multiplicity(cat: Catalog, title: str, calls: DataFrame | None = None,
                               fan_out: bool = True) -> DataFrame:
    """Per call: n_copies x doc_scores rows x sections rows with the given title.

    This is how many times each topic (or event) row of the call is repeated in the
    product docs x doc_scores x topics x sections(title). With ``fan_out=False`` every
    call that has those rows weighs 1 instead (each topic row counted once per call).
    Columns: docid, date, m.
    """
    docs = docs_by_call(cat).select("docid", "date", "n_copies")
    scores = cat.table("doc_scores").select("docid")
    secs = cat.table("sections").filter(F.col("title") == title).select("docid")
    if calls is not None:
        docs, scores, secs = semi(docs, calls), semi(scores, calls), semi(secs, calls)
    return (
        docs.join(count_by_call(scores, "n_scores"), "docid")
        .join(count_by_call(secs, "n_sections"), "docid")
        .select(
            "docid", "date",
            (F.col("n_copies") * F.col("n_scores") * F.col("n_sections") if fan_out else F.lit(1).cast("bigint")).alias("m"),
        )
    )


def score_sum(score: Column) -> Column:
    """The sum of a score as (exact, rest), to be read by ``weighted_mean``.

    Scores with up to SCORE_SCALE decimal places are summed as decimals, so that a sum does not depend on
    the order of its rows and equal means come out equal; all others are summed as doubles.
    """
    exact = score.try_cast(f"decimal(17, {SCORE_SCALE})")
    fits = F.coalesce(exact.cast("double") == score, F.lit(False))
    return F.struct(F.sum(F.when(fits, exact)).alias("exact"), F.sum(F.when(~fits, score)).alias("rest"))


def weighted_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per (docid, keys): row count, sum and count of ``value``; null and NaN do not count."""
    score = F.when(~F.isnan(value), F.col(value))
    return df.groupBy("docid", *keys).agg(F.count(F.lit(1)).alias("n"), score_sum(score).alias("s"), F.count(score).alias("c"))


def weighted(weight: str, total: str) -> Column:
    """A sum of scores times a row count."""
    return F.struct(
        (F.col(weight).cast("decimal(10, 0)") * F.col(f"{total}.exact")).alias("exact"),
        (F.col(weight) * F.col(f"{total}.rest")).alias("rest"))


def weighted_mean(weight: str | None = None, s: str = "s", c: str = "c") -> Column:
    """Mean over repeated rows expressed by per-group sums: sum(w*s) / sum(w*c), null if no value.

    The quotient is taken in decimals, so means that are equal as fractions are equal.
    """
    total = F.col(s) if weight is None else weighted(weight, s)
    count = F.sum(F.when(F.col(c) > 0, F.col(c) if weight is None else F.col(weight) * F.col(c)))
    exact = F.try_divide(F.sum(total["exact"]).cast(f"decimal(32, {SCORE_SCALE})"), count.cast("decimal(12, 0)")).cast("double")
    rest = F.sum(total["rest"])
    return F.when(rest.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + rest / count)


def vader_by_section(cat: Catalog, calls: DataFrame | None = None) -> DataFrame:
    """Mean parseable vader sentence sentiment per (docid, sectionid); repeats each count.

    Only scores of the given calls are read into the aggregation (all when None).

    Partial aggregation runs before the shuffle, so each task sends one row per section.
    """
    scores = cat.table("sentence_scores")
    return (
        (scores if calls is None else semi(scores, calls))
        .filter((F.col("modelname") == VADER_MODEL) & (F.col("scoretype") == VADER_SCORETYPE))
        .select("docid", "sectionid", parse_number("score").alias("v"))
        .groupBy("docid", "sectionid")
        .agg(F.avg("v").alias("vader"))
    )


def section_sentiment(cat: Catalog) -> DataFrame:
    """Mean vader sentence sentiment per distinct section of every represented call.

    Columns: docid, sectionid, vader (null when no parseable score).
    """
    calls = company_documents(cat).select("docid").distinct()
    secs = semi(cat.table("sections").select("docid", "sectionid").distinct(), calls)
    return secs.join(vader_by_section(cat), ["docid", "sectionid"], "left").select("docid", "sectionid", "vader")


def category_expr() -> Column:
    return F.when(F.col("type").isin("Q", "A"), F.col("type")).otherwise(F.lit("MD"))


def section_rows_with_vader(cat: Catalog, calls: DataFrame | None = None) -> DataFrame:
    """Section rows of Q/A type or Q&A / Management Discussion title, with their
    category (the type when Q or A, else MD) and section vader mean.

    Repeated section rows are kept. Columns: docid, sectionid, category, vader.
    """
    secs = cat.table("sections").filter(
        F.col("type").isin("Q", "A") | F.col("title").isin(QA_TITLE, MD_TITLE)
    )
    if calls is not None:
        secs = semi(secs, calls)
    secs = secs.select("docid", "sectionid", category_expr().alias("category"))
    return secs.join(vader_by_section(cat, calls), ["docid", "sectionid"], "left")


def call_category_by_call(cat: Catalog, calls: DataFrame | None = None) -> DataFrame:
    """Per (docid, category): mean over section rows of the section vader means.

    A repeated section row counts twice. Computed per call before any company join,
    so a call with several companies is aggregated once.
    """
    return (
        section_rows_with_vader(cat, calls)
        .groupBy("docid", "category")
        .agg(F.avg("vader").alias("vader"))
    )


def call_category_sentiment(cat: Catalog, uri: str | None = None, pairs: DataFrame | None = None) -> DataFrame:
    """Per (docid, uri, category): vader, with call title and date.

    Pairs are distinct non-null representative (docid, uri) pairs whose call is in docs
    (or the given ``pairs``). Columns: docid, uri, category, title, date, vader.
    """
    restrict = pairs is not None or uri is not None
    if pairs is None:
        pairs = representative_pairs(cat, uri)
    # Cutting the per-call tables to the pairs' calls pays off for a subset of
    # companies; over all companies it would filter almost nothing.
    calls = call_keys(pairs) if restrict else None
    docs = docs_by_call(cat).select("docid", "title", "date")
    if calls is not None:
        docs = semi(docs, calls)
    return (
        pairs.join(docs, "docid")
        .join(call_category_by_call(cat, calls), "docid")
        .select("docid", "uri", "category", "title", "date", "vader")
    )
