"""Executives' terms and monthly knowledge equal plain Python over small random tables."""

import datetime as dt
import random
from collections import defaultdict
from statistics import fmean

import pytest

from callsight.operators import history, speakers
from callsight.sources.catalog import Catalog
from callsight.sources.schemas import SCHEMAS

URIS = [f"http://kg.example.net/company/c_{i}" for i in range(4)]


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(8)
    found = defaultdict(list)
    for docid in range(60):
        when = dt.datetime(2020, 1, 1) + dt.timedelta(days=draw.randint(0, 40) * 20)
        collected = when + dt.timedelta(days=draw.choice([-1, 0, 3, 200]))
        doc = (docid, "T", None if docid % 17 == 3 else when, collected, draw.choice([None, float("nan"), 0.1, 0.2, 0.5, 0.5]))
        found["docs"] += [doc] * draw.choice([1, 2])
        for entity in draw.sample(range(4), draw.choice([1, 1, 2])):
            found["relationships"].append((docid, entity, "LINKER_V2", "isCorporateRepresentative"))
            found["doc_entities"] += [(docid, entity, label, URIS[entity] if docid % 11 else None) for label in "ab"]
        for section in range(5):
            person = draw.choice([None, 100, 101, 102, 103])
            role = draw.choice(["executive", "executive", "analyst", None])
            found["section_speakers"].append((docid, section, person, draw.choice([None, f"P {person}"]), role))
        found["doc_scores"] += [(docid, "readability", draw.choice(["1", " 2.5 ", "n/a", "4e1", None])) for _ in range(draw.randint(0, 3))]
    return found


def company_calls(tables):
    """{uri: [(time, docid)] in order}"""
    when = {d[0]: d[2] for d in tables["docs"]}
    pairs = {(e[3], when[e[0]], e[0]) for e in tables["doc_entities"] if e[3] and when[e[0]]}
    return {uri: sorted((t, d) for u, t, d in pairs if u == uri) for uri in URIS}


def catalog(spark, tables):
    return Catalog(spark, "/nonexistent", {n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in tables.items()})


def test_executive_moves(spark, tables):
    calls = company_calls(tables)
    said = {(r[0], r[2]) for r in tables["section_speakers"] if r[2] is not None and r[4] == "executive"}
    expected = {}
    for uri, own in calls.items():
        for person in {p for _, p in said}:
            at = [i for i, (_, d) in enumerate(own) if (d, person) in said]
            if at:
                earlier = [(c, u) for u, other in calls.items() for c in other if (c[1], person) in said and c < own[at[0]]]
                previous = min((u for c, u in earlier if c == max(earlier)[0]), default=None)
                expected[uri, person] = (len(at), own[at[0]][1], own[at[-1]][1], at[0], len(own) - 1 - at[-1], previous)
    found = speakers.executive_moves(catalog(spark, tables)).collect()
    assert {(r.uri, r.entityid): (r.n_calls, r.first_docid, r.last_docid, r.calls_before, r.calls_since, r.previous_uri) for r in found} == expected
    assert len(found) == len(expected) and all(r.name in (None, f"P {r.entityid}") for r in found)


def test_company_month_history(spark, tables):
    docs = {d[0]: d for d in tables["docs"]}
    number = {"1": 1.0, " 2.5 ": 2.5, "4e1": 40.0}
    expected = {}
    for uri, own in company_calls(tables).items():
        for month in range(2020 * 12 + 3, 2022 * 12 + 2):
            end = dt.datetime((month + 1) // 12, (month + 1) % 12 + 1, 1)
            known = [d for _, d in own if max(docs[d][2], docs[d][3]) < end]
            if known:
                mood = [docs[d][4] if docs[d][4] == docs[d][4] else None for d in known]
                change = mood[-1] - mood[-2] if len(known) > 1 and None not in mood[-2:] else None
                scores = [number[r[2]] for r in tables["doc_scores"] if r[0] == known[-1] and r[2] in number]
                expected[uri, f"{month // 12}-{month % 12 + 1:02d}"] = (len(known), known[-1], mood[-1], change, fmean(scores) if scores else None)
    found = history.company_month_history(catalog(spark, tables), "2020-04", "2022-02").collect()
    assert {(r.uri, r.month): (r.n_calls, r.docid, r.sentiment, r.change, r.readability) for r in found} == expected
    assert len(found) == len(expected)
