"""Heatmaps of quarterly section sentiment and its year-over-year change.

Base rows are call rows: per (call, company, category) the mean of section vader
means (see ``relations.call_category_sentiment``). Everything is kept long
(entity, quarter, value); the wide matrix exists only as a display helper.

Year-over-year change compares a quarter with the value four positions earlier:
* per sector: positions are the sector's quarters with a value (a missing quarter
  shifts the comparison);
* per company: positions are the grid of quarters seen for any company of the view,
  each company's value carried forward into quarters it has no value for;
* strict: the same calendar quarter one year earlier, no carrying.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsight.functions.dates import midnight, quarter_label, quarter_start
from callsight.functions.text import company_name
from callsight.operators import relations as R
from callsight.operators.companies import company_index_membership
from callsight.sources.catalog import Catalog

SECTOR_LEVELS = ("vgi_sector_1", "vgi_sector_2", "vgi_sector_3")


def yoy_percent(value: Column | str, base: Column | str) -> Column:
    """100 * (value - base) / base; signed infinity for a zero base, null for 0/0 or a missing side."""
    v = F.col(value) if isinstance(value, str) else value
    b = F.col(base) if isinstance(base, str) else base
    inf = F.lit(float("inf"))
    return (
        F.when(v.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b == 0, F.when(v > 0, inf).when(v < 0, -inf))
        .otherwise(F.lit(100.0) * (v - b) / b)
    )


def _check_level(level: str) -> None:
    if level not in SECTOR_LEVELS:
        raise ValueError(f"level must be one of {SECTOR_LEVELS}, got {level!r}")


# ---------------------------------------------------------------- input tables


def index_call_sentiment(cat: Catalog) -> DataFrame:
    """Call-category sentiment rows of every US index-member listing (SPX or RUA),
    tagged with ticker and index; a company in both indices or with two tickers
    repeats its calls."""
    members = company_index_membership(cat).select("uri", "index_member", "ticker").distinct()
    pairs = R.representative_pairs(cat).join(members.select("uri").distinct(), "uri", "left_semi")
    calls = R.call_category_sentiment(cat, pairs=pairs)
    return calls.join(members, "uri").select(
        "uri", "ticker", "index_member", "docid", "title", "date", "category", "vader"
    )


def rated_call_rows(cat: Catalog) -> DataFrame:
    """The heatmap input table: index-member call rows without listing columns,
    deduplicated, joined to every profile row of the company, rated companies only,
    with the calendar quarter label."""
    rows = index_call_sentiment(cat).drop("ticker", "index_member", "docid").distinct()
    profiles = cat.table("company_profiles").filter(F.col("ig_hy").isNotNull()).select(
        "uri", "region", "ig_hy", *SECTOR_LEVELS, "ticker"
    )
    return rows.join(profiles, "uri").select(
        "uri", "title", "date", "category", "vader", "region", "ig_hy", *SECTOR_LEVELS, "ticker",
        quarter_label("date").alias("quarter"),
    )


def _quarter_rows(cat: Catalog, pairs: DataFrame, category: str, start_year: int, end_year: int) -> DataFrame:
    """Call rows of the given pairs and category with quarter start q in
    [start_year - 1 Q1, end_year Q4]; calls without a date drop."""
    first = _dt.date(start_year - 1, 1, 1)
    last = _dt.date(end_year, 12, 31)
    dated = cat.table("docs").filter(
        (F.col("docdatetime") >= midnight(F.lit(first))) & (F.col("docdatetime") < midnight(F.lit(last + _dt.timedelta(1))))
    ).select("docid")
    return (
        R.call_category_sentiment(cat, pairs=R.semi(pairs, dated))
        .filter((F.col("category") == category) & F.col("date").isNotNull())
        .withColumn("q", quarter_start("date"))
        .filter((F.col("q") >= F.lit(first)) & (F.col("q") <= F.lit(last)))
        .select("docid", "uri", "q", "vader")
    )


def heatmap_sector_row(cat: Catalog, companies: DataFrame | Iterable[str], category: str, start_year: int, end_year: int) -> DataFrame:
    """Per quarter (its first day): plain mean of non-null call-row vader over the
    given companies' calls of one category (a call with two listed companies counts twice)."""
    pairs = R.of_companies(R.representative_pairs(cat), companies)
    rows = _quarter_rows(cat, pairs, category, start_year, end_year)
    return rows.groupBy(F.col("q").alias("quarter")).agg(F.avg("vader").alias("vader"))


def _rated_uris(cat: Catalog, level: str, region: str, ig_hy: str) -> DataFrame:
    return (
        cat.table("company_profiles")
        .filter(F.col(level).isNotNull() & (F.col("region") == region) & (F.col("ig_hy") == ig_hy))
        .select("uri", F.col(level).alias("sector"))
        .distinct()
    )


def heatmap_by_sector(cat: Catalog, level: str, category: str, start_year: int, end_year: int,
                      region: str, ig_hy: str) -> DataFrame:
    """Per sector value at ``level`` (companies of one region and rating): year-over-year
    percent change of the quarterly mean call-row vader, comparing each quarter with the
    one four positions earlier among the sector's quarters that have a value.

    One plan for all sectors: call rows are computed once, joined to the (uri, sector)
    pairs, aggregated per (sector, quarter), and the lag runs per sector over at most
    4 x (years + 1) rows.
    """
    _check_level(level)
    members = _rated_uris(cat, level, region, ig_hy)
    pairs = R.representative_pairs(cat).join(members.select("uri").distinct(), "uri", "left_semi")
    rows = _quarter_rows(cat, pairs, category, start_year, end_year)
    cells = (
        rows.join(members, "uri")
        .groupBy("sector", "q").agg(F.avg("vader").alias("v"))
        .filter(F.col("v").isNotNull())
    )
    base = F.lag("v", 4).over(Window.partitionBy("sector").orderBy("q"))
    return (
        cells.withColumn("vader", yoy_percent(F.col("v"), base))
        .filter(F.col("vader").isNotNull())
        .select("sector", quarter_label("q").alias("quarter"), "vader")
    )


def _company_cells(cat: Catalog, level: str, sector_value: str, category: str, start_year: int, end_year: int,
                   region: str, ig_hy: str) -> DataFrame:
    """Per (uri, quarter start q): mean call-row vader of the view's companies; non-null only."""
    _check_level(level)
    members = _rated_uris(cat, level, region, ig_hy).filter(F.col("sector") == sector_value).select("uri").distinct()
    pairs = R.representative_pairs(cat).join(members, "uri", "left_semi")
    return (
        _quarter_rows(cat, pairs, category, start_year, end_year)
        .groupBy("uri", "q").agg(F.avg("vader").alias("v"))
        .filter(F.col("v").isNotNull())
    )


def heatmap_by_company(cat: Catalog, level: str, sector_value: str, category: str, start_year: int,
                       end_year: int, region: str, ig_hy: str) -> DataFrame:
    """Per company of one sector value, region and rating: year-over-year percent change
    over the grid of quarters seen for any of these companies, each company's last
    value carried forward into quarters it has none for.

    The grid is never built as companies x quarters: each observed value is spread over
    the grid positions up to the company's next observation (``sequence`` + ``explode``),
    so a company's rows are dense from its first value on and the lag of four rows is
    the grid position four quarters earlier.
    """
    cells = _company_cells(cat, level, sector_value, category, start_year, end_year, region, ig_hy)
    out = _carried_changes(cells.withColumnRenamed("q", "quarter"), [])
    return out.select("uri", company_name("uri").alias("name"), quarter_label("quarter").alias("quarter"), "vader")


def _carried_changes(cells: DataFrame, view: list[str]) -> DataFrame:
    """Year-over-year changes of the cells (view columns, uri, quarter, v) of one or many heatmaps.

    Each heatmap has its own grid: the quarters seen for any of its companies.
    """
    # At most a few dozen quarters of a heatmap reach these windows.
    grid = cells.select(*view, "quarter").distinct()
    grid = grid.withColumn("g", F.row_number().over(Window.partitionBy(*view).orderBy("quarter"))).withColumn(
        "n_grid", F.count(F.lit(1)).over(Window.partitionBy(*view)))
    per_company = Window.partitionBy(*view, "uri").orderBy("g")
    observed = cells.join(grid, [*view, "quarter"]).withColumn("next_g", F.lead("g").over(per_company))
    filled = observed.select(
        *view, "uri", F.col("v").alias("f"),
        F.explode(F.sequence(F.col("g"), F.coalesce(F.col("next_g") - 1, F.col("n_grid")))).alias("g"),
    )
    changes = filled.withColumn("vader", yoy_percent(F.col("f"), F.lag("f", 4).over(per_company)))
    return changes.where("vader is not null").join(grid.select(*view, "g", "quarter"), [*view, "g"]).drop("f", "g")


HEATMAP = ["level", "sector", "region", "ig_hy", "category"]


def all_company_heatmaps(cat: Catalog, cells: DataFrame | None = None) -> DataFrame:
    """heatmap_by_company for every sector value of every level, region, rating class and category, over all years.

    ``cells`` are base cells (uri, quarter, category, vader) that are already stored; by default they are computed.
    """
    cells = heatmap_base_cells(cat) if cells is None else cells
    levels = F.explode(F.array(*(F.struct(F.lit(x).alias("level"), F.col(x).alias("sector")) for x in SECTOR_LEVELS)))
    members = cat.table("company_profiles").select("uri", "region", "ig_hy", levels.alias("at")).select(
        "uri", "region", "ig_hy", "at.*").dropna().distinct()
    rows = cells.where("vader is not null").select("uri", "quarter", "category", F.col("vader").alias("v")).join(members, "uri")
    return _carried_changes(rows, HEATMAP).select(*HEATMAP, "uri", company_name("uri").alias("name"), "quarter", "vader")


def heatmap_yoy_strict(cat: Catalog, level: str, sector_value: str, category: str, start_year: int,
                       end_year: int, region: str, ig_hy: str) -> DataFrame:
    """Calendar-aligned year-over-year change per company: each quarter's mean against
    the same company's mean in the same quarter one year earlier, no carrying forward."""
    cells = _company_cells(cat, level, sector_value, category, start_year, end_year, region, ig_hy)
    prior = cells.select("uri", F.add_months("q", 12).alias("q"), F.col("v").alias("w"))
    return (
        cells.join(prior, ["uri", "q"])
        .withColumn("vader", yoy_percent("v", "w"))
        .filter(F.col("vader").isNotNull())
        .select("uri", quarter_label("q").alias("quarter"), "vader")
    )


def heatmap_view(cat: Catalog, level: str, category: str, start_year: int, end_year: int,
                 region: str, ig_hy: str, sector_value: str | None = None) -> DataFrame:
    """Heatmap entry point: company rows (with names) for a sector value, otherwise sector
    rows at the chosen level. A sector value with no company gives no rows."""
    if sector_value:
        rows = heatmap_by_company(cat, level, sector_value, category, start_year, end_year, region, ig_hy)
        return rows.select(F.col("uri").alias("entity"), "name", "quarter", "vader")
    rows = heatmap_by_sector(cat, level, category, start_year, end_year, region, ig_hy)
    return rows.select(F.col("sector").alias("entity"), F.lit(None).cast("string").alias("name"), "quarter", "vader")


CELL_KEY = ["uri", "quarter", "category"]


def cell_states(cat: Catalog) -> DataFrame:
    """Base cells as they are stored: with the sum of vader values, so that cells of other calls can be added."""
    rows = R.call_category_sentiment(cat).filter(F.col("date").isNotNull())
    return rows.groupBy("uri", quarter_label("date").alias("quarter"), "category").agg(
        F.count(F.lit(1)).alias("n_calls"), F.count("vader").alias("n_scored"), F.sum("vader").alias("total"))


def merge_cells(states: DataFrame) -> DataFrame:
    """Cells of different calls added up."""
    return states.groupBy(*CELL_KEY).agg(*(F.sum(c).alias(c) for c in ("n_calls", "n_scored", "total")))


def cell_means(states: DataFrame) -> DataFrame:
    return states.select(*CELL_KEY, "n_calls", "n_scored", F.try_divide("total", "n_scored").alias("vader"))


def heatmap_base_cells(cat: Catalog) -> DataFrame:
    """Per (company, calendar quarter, category): call rows, call rows with a vader value,
    and the mean of non-null call-row vader, for every company at once."""
    return cell_means(cell_states(cat))


# ---------------------------------------------------------------- display matrix


def pivot_wide(rows: DataFrame, index: str = "quarter", columns: str = "entity", values: str = "vader") -> DataFrame:
    """Quarter-by-entity matrix for display: one row per quarter, one column per entity.

    The column set is the distinct entities of one view (sectors at a level, or the
    companies of one sector value), which Spark collects to plan the pivot.
    """
    return rows.groupBy(index).pivot(columns).agg(F.first(values)).orderBy(index)


def melt_long(wide: DataFrame, index: str = "quarter", columns: str = "entity", values: str = "vader") -> DataFrame:
    """Back from the wide matrix to long rows, dropping empty cells."""
    entity_cols = [F.col(f"`{c}`") for c in wide.columns if c != index]
    if not entity_cols:
        empty = wide.select(index, F.lit(None).cast("string").alias(columns), F.lit(None).cast("double").alias(values))
        return empty.filter(F.lit(False))
    long = wide.unpivot([index], entity_cols, columns, values)
    return long.filter(F.col(values).isNotNull())
