"""Topics and events by section equal the joined rows counted one by one in plain Python."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from callsight.operators import events, topics
from callsight.sources.catalog import Catalog
from callsight.sources.schemas import SCHEMAS

URIS = ["http://kg.example.net/company/a_1", "http://kg.example.net/company/b_2"]
TITLES = {"Q&A": "qa", "Management Discussion": "md"}


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(5)
    day = [dt.datetime(2024, 5, 1 + i, 9) for i in range(4)]
    found = defaultdict(list)
    for call in range(12):
        doc = (call, f"Call {call}", draw.choice([*day, None]), day[0], 0.1)
        found["docs"] += [doc] * draw.choice([1, 1, 2])
        found["relationships"].append((call, 10 + call % 3, "LINKER_V2", "isCorporateRepresentative"))
        found["doc_entities"].append((call, 10 + call % 3, "A", [*URIS, None][call % 3]))
        found["doc_scores"] += [(call, "fog", "1")] * draw.randint(0, 2)
        found["sections"] += [(call, s, draw.choice([*TITLES, "Other", None]), "Q", s) for s in range(5)]
        found["doc_topics"] += [(call, draw.choice("xyz"), draw.choice([None, 0.1, 0.2, 0.3, 7e-14]), 1, 2) for _ in range(5)]
        found["intrinsic_events"] += [(call, "l", draw.choice("xyz"), draw.choice([None, 0.1, 0.2, 1e6])) for _ in range(4)]
    return found


def joined_rows(tables, uri, facts, value):
    """{section: [(date, name, value)]} over every combination of a call's rows."""
    calls = {r[0] for r, e in zip(tables["relationships"], tables["doc_entities"]) if e[3] == uri}
    found = defaultdict(list)
    for call in calls:
        of = {t: [r for r in tables[t] if r[0] == call] for t in ("docs", "doc_scores", "sections", facts)}
        for doc, _, section, fact in itertools.product(*of.values()):
            if section[2] in TITLES:
                found[TITLES[section[2]]].append((doc[2] and doc[2].date(), *value(fact)))
    return found


def means(rows):
    by_name = defaultdict(list)
    for _, name, value in rows:
        if value is not None:
            by_name[name].append(value)
    return {name: fmean(v) for name, v in by_name.items()}


def top(rows):
    ranked = sorted(means(rows).items(), key=lambda r: (-round(r[1], 15), r[0]))
    return [(name, pytest.approx(v, rel=1e-12)) for name, v in ranked]


def test_topics_and_events_by_section(spark, tables):
    cat = Catalog(spark, "/nonexistent", {n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in tables.items()})
    every = defaultdict(dict)
    for r in topics.all_company_topic_differences(cat).collect():
        every[r.uri][r.name] = (r.qa_freq, r.md_freq, r.diff)
    for uri in URIS:
        rows = joined_rows(tables, uri, "doc_topics", lambda t: (t[1], t[2]))
        daily = {s: Counter((date, name) for date, name, _ in part) for s, part in rows.items()}
        frequency = {s: {n: fmean(c for (_, m), c in part.items() if m == n) for _, n in part} for s, part in daily.items()}
        expected = {n: (q, frequency["md"][n], q - frequency["md"][n]) for n, q in frequency["qa"].items() if n in frequency["md"]}
        assert every[uri] == expected and len(expected) == 3
        found = topics.topic_difference_by_frequency(cat, uri).collect()
        assert {r.name: (r.qa_freq, r.md_freq, r.diff) for r in found} == expected
        qa, md = means(rows["qa"]), means(rows["md"])
        found = {r.name: (r.qa_score, r.md_score) for r in topics.topic_difference_by_score(cat, uri).collect()}
        assert found == {n: (pytest.approx(qa[n]), pytest.approx(md[n])) for n in qa.keys() & md.keys()}
        counts = topics.top_topics_by_section_frequency(cat, uri).collect()
        for title, section in TITLES.items():
            n = Counter(name for _, name, _ in rows[section])
            ranked = sorted(n.items(), key=lambda r: (-r[1], r[0]))
            assert [(r.name, r.n, r.rel_freq) for r in sorted(counts, key=lambda r: r["rank"]) if r.section == title] == [
                (name, k, k / n.total()) for name, k in ranked]
        scored = topics.top_topics_by_section_score(cat, uri).collect()
        classes = events.top_event_classes_by_section(cat, uri).collect()
        detected = joined_rows(tables, uri, "intrinsic_events", lambda e: (e[2], e[3]))
        for title, section in TITLES.items():
            assert [(r.name, r.score) for r in sorted(scored, key=lambda r: r["rank"]) if r.section == title] == top(rows[section])
            assert [(r["class"], r.confidence) for r in sorted(classes, key=lambda r: r["rank"]) if r.section == title] == top(detected[section])
