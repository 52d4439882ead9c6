"""Year-over-year heatmap semantics on made-up series (values are section sentiment)."""

import math
from collections import defaultdict

from callsight.operators import heatmap
from callsight.plans import jobs
from callsight.sources.catalog import Catalog
from tests.conftest import data_dir
from tests.toy import PREFIX, call_catalog

ARGS = dict(level="vgi_sector_1", category="Q", start_year=2021, end_year=2023, region="US", ig_hy="IG")


def rows(df, key="uri"):
    return {(r[key].replace(PREFIX, ""), r["quarter"]): r["vader"] for r in df.collect()}


def test_sector_mode_missing_quarter_shifts_the_comparison(spark):
    # 2021Q3 has no usable value, so positions skip it.
    cat = call_catalog(spark, {"a": {
        "2021Q1": 1, "2021Q2": 2, "2021Q3": None, "2021Q4": 4, "2022Q1": 2, "2022Q2": 3, "2022Q4": 8}})
    got = {q: v for (_, q), v in rows(heatmap.heatmap_by_sector(cat, **ARGS), "sector").items()}
    assert got == {"2022Q2": 200.0, "2022Q4": 300.0}


def test_company_mode_fills_forward_over_the_shared_grid(spark):
    cat = call_catalog(spark, {
        "a": {"2021Q1": 1, "2021Q2": 2, "2021Q3": 3, "2021Q4": 4, "2022Q1": 5},
        "b": {"2021Q1": 10, "2022Q1": 20},
    })
    got = rows(heatmap.heatmap_by_company(cat, sector_value="S1", **ARGS))
    assert got == {("a", "2022Q1"): 400.0, ("b", "2022Q1"): 100.0}


def test_company_mode_stopped_company_keeps_rows(spark):
    cat = call_catalog(spark, {
        "a": {"2021Q1": 1, "2021Q2": 2, "2021Q3": 3, "2021Q4": 4, "2022Q1": 5},
        "b": {"2021Q1": 10, "2021Q2": 20},
    })
    got = rows(heatmap.heatmap_by_company(cat, sector_value="S1", **ARGS))
    assert got[("b", "2022Q1")] == 100.0
    assert ("b", "2021Q4") not in got


def test_zero_base_gives_infinity(spark):
    cat = call_catalog(spark, {"a": {"2021Q1": 0, "2021Q2": 1, "2021Q3": 1, "2021Q4": 1, "2022Q1": 5}})
    got = rows(heatmap.heatmap_by_company(cat, sector_value="S1", **ARGS))
    assert got == {("a", "2022Q1"): math.inf}


def test_strict_mode_uses_calendar_quarters_only(spark):
    cat = call_catalog(spark, {"a": {"2021Q1": 1, "2021Q3": 2, "2022Q1": 3, "2022Q2": 4, "2022Q3": 1}})
    got = rows(heatmap.heatmap_yoy_strict(cat, sector_value="S1", **ARGS))
    assert got == {("a", "2022Q1"): 200.0, ("a", "2022Q3"): -50.0}


def test_single_company_sector_equals_company_view_without_gaps(spark):
    series = {"a": {"2021Q1": 1, "2021Q2": 2, "2021Q3": 3, "2021Q4": 4, "2022Q1": 5, "2022Q2": 1}}
    cat = call_catalog(spark, series)
    by_sector = {q: v for (_, q), v in rows(heatmap.heatmap_by_sector(cat, **ARGS), "sector").items()}
    by_company = {q: v for (_, q), v in rows(heatmap.heatmap_by_company(cat, sector_value="S1", **ARGS)).items()}
    assert by_sector == by_company


def test_all_heatmaps_together_equal_single_ones(spark):
    root = data_dir("sf0.01")
    found = defaultdict(set)
    for r in jobs.all_company_heatmaps(spark, root).collect():
        found[r.level, r.sector, r.region, r.ig_hy, r.category].add((r.uri, r.name, r.quarter, round(r.vader, 6)))
    assert {key[0] for key in found} == {"vgi_sector_1", "vgi_sector_2", "vgi_sector_3"} and {key[4] for key in found} == {"Q", "A", "MD"}
    cat = Catalog(spark, root)
    for key in sorted(found, key=lambda k: -len(found[k]))[:3]:
        level, sector, region, ig_hy, category = key
        one = heatmap.heatmap_by_company(cat, level, sector, category, 2000, 2040, region, ig_hy).collect()
        assert {(r.uri, r.name, r.quarter, round(r.vader, 6)) for r in one} == found[key]
