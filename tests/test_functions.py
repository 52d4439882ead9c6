"""Goldens for the column helpers: number parsing, company names, period labels, YoY."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from callsight.functions.dates import quarter_label, quarter_start
from callsight.functions.text import cap_name, company_name, contains_any_ignore_case, parse_number, title_name
from callsight.operators.heatmap import yoy_percent


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(col(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("text,expected", [
    ("n/a", None), (" 1.5 ", 1.5), ("1e3", 1000.0), ("nan", None), ("NaN", None), ("1.5d", None),
    ("inf", None), ("Infinity", None), ("", None), (None, None), ("4.21e1", 42.1), ("-2", -2.0),
    (".5", 0.5), ("+3.", 3.0), ("1e999", None), ("1,5", None), (" 1.5", None),
])
def test_parse_number(spark, text, expected):
    got = one(spark, parse_number, text)
    assert got == expected or (got is not None and expected is not None and math.isclose(got, expected))


@pytest.mark.parametrize("uri,expected", [
    ("http://x/company/apple_inc", "Apple Inc "),
    ("http://kg.example.net/company/a_b", "A B "),
    ("http://kg.example.net/company/o'neil__x", "O'neil X "),
    ("http://kg.example.net/company/", ""),
    ("http://kg.example.net/firm/apple", None),
    ("http://kg.example.net/company", None),
    ("http://kg.example.net/company/zürich_ag/extra", "Zürich Ag "),
])
def test_company_name(spark, uri, expected):
    assert one(spark, company_name, uri) == expected


def test_title_and_cap_names(spark):
    uri = "http://kg.example.net/company/o'neil_health-care_3m"
    assert one(spark, title_name, uri) == "O'Neil Health-Care 3M"
    assert one(spark, cap_name, uri) == "O'neil health-care 3m"
    assert one(spark, title_name, "http://x/company/ÉCOLE_dU_lac") == "École Du Lac"


def test_quarter_labels(spark):
    d = dt.date(2021, 8, 15)
    assert one(spark, quarter_label, d, "date") == "2021Q3"
    assert one(spark, quarter_start, d, "date") == dt.date(2021, 7, 1)
    assert one(spark, quarter_label, None, "date") is None


def test_contains_any_ignores_case_not_spacing(spark):
    def f(c):
        return contains_any_ignore_case(c, ["balance sheet", "cash"])

    assert one(spark, f, "Strong BALANCE SHEET.") is True
    assert one(spark, f, "balance\u00a0sheet") is False  # a non-breaking space does not match
    assert one(spark, f, None) is None


@pytest.mark.parametrize("v,b,expected", [
    (5.0, 1.0, 400.0), (20.0, 10.0, 100.0), (5.0, 0.0, math.inf), (-1.0, 0.0, -math.inf),
    (0.0, 0.0, None), (None, 1.0, None), (1.0, None, None), (0.5, -0.5, -200.0),
])
def test_yoy_percent(spark, v, b, expected):
    df = spark.createDataFrame([(v, b)], "v double, b double")
    got = df.select(yoy_percent("v", "b").alias("y")).first()["y"]
    assert got == expected or (got is not None and math.isclose(got, expected))
