"""Random strings: the Spark column helpers agree with plain-Python statements of the
same rules (number parsing, title-casing, display names)."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from callsight.functions.text import cap_name, company_name, parse_number, title_name

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def py_parse(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def py_title(tail):
    out, prev_letter = [], False
    for ch in tail.replace("_", " "):
        if ch.isalpha():
            out.append(ch.lower() if prev_letter else ch.upper())
            prev_letter = True
        else:
            out.append(ch)
            prev_letter = False
    return "".join(out)


def py_name(uri):
    parts = uri.split("/")
    if "company" not in parts:
        return None
    i = parts.index("company") + 1
    if i >= len(parts):
        return None
    return "".join(p[0].upper() + p[1:] + " " for p in parts[i].split("_") if p)


numberish = st.one_of(
    st.from_regex(r"\A ?[+-]?[0-9]{0,4}\.?[0-9]{0,3}([eE][+-]?[0-9]{1,3})? ?\Z"),
    st.sampled_from(["n/a", "NaN", "nan", "inf", "-Infinity", "1.5d", "", "  ", "1e999", "0x10", "1_000"]),
    st.text(alphabet="0123456789.eE+- abc", max_size=8),
)
letters = st.text(alphabet="abcxyzABCéÉßİıo'-3 _.", min_size=0, max_size=12)


def _run(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r["y"] for r in df.select(fn("x").alias("y")).collect()]


@settings(max_examples=20, deadline=None)
@given(st.lists(numberish, min_size=1, max_size=40))
def test_parse_number_matches_python(spark, values):
    got = _run(spark, parse_number, values)
    for v, g in zip(values, got):
        e = py_parse(v)
        assert (g is None and e is None) or (g is not None and e is not None and math.isclose(g, e)), (v, g, e)


@settings(max_examples=20, deadline=None)
@given(st.lists(letters, min_size=1, max_size=30))
def test_title_and_cap_names_match_python(spark, tails):
    uris = ["http://kg.example.net/company/" + t.replace("/", "") for t in tails]
    got_title = _run(spark, title_name, uris)
    got_cap = _run(spark, cap_name, uris)
    for uri, t, c in zip(uris, got_title, got_cap):
        tail = uri.rsplit("/", 1)[-1]
        assert t == py_title(tail), (tail, t)
        spaced = tail.replace("_", " ")
        assert c == spaced[:1].upper() + spaced[1:].lower(), (tail, c)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["company", "x", "a_b", "_c_", "", "ÉCOLE_du", "kg"]), max_size=5), min_size=1, max_size=30))
def test_company_name_matches_python(spark, paths):
    uris = ["http://" + "/".join(p) for p in paths]
    for uri, got in zip(uris, _run(spark, company_name, uris)):
        assert got == py_name(uri), (uri, got)
