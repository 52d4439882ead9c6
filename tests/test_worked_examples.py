"""Small made-up tables with results worked out by hand."""

import datetime as dt

import pytest

from callsight.functions.text import ilike_contains, parse_number
from callsight.operators import docview, events, history, keywords, scores, sentiment, topics
from callsight.sources.catalog import Catalog
from callsight.sources.schemas import SCHEMAS

URI = "http://kg.example.net/company/acme_0000001"


def catalog(spark, **tables):
    return Catalog(spark, "/nonexistent", {n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in tables.items()})


def call(docid, day, sentiment_value=0.1, collected=None):
    when = dt.datetime.fromisoformat(day)
    return (docid, f"Call {docid}", when, collected or when, sentiment_value)


def test_theme_view(spark):
    docs = [call(1, "2024-12-01", 0.5), call(2, "2024-12-20", 0.25), call(2, "2024-12-20", 0.25), call(3, "2024-08-01", 0.2),
            call(4, "2024-09-01", None), call(5, "2024-01-01", 0.9)]
    rows = [(1, "debt", 0.1, 1, 2), (2, "debt", 0.1, 1, 2), (3, "debt", 0.1, 1, 2), (3, "cash", 0.1, 1, 2),
            (4, "cash", None, 1, 2), (1, "tax", 0.1, 1, 2), (5, "tax", 0.1, 1, 2), (1, "tax", 0.2, 5, 6)]
    cat = catalog(spark, docs=docs, doc_topics=rows, subsidiary_paths=[(i, "acme_0000001") for i in range(1, 6)] + [(3, "other")])
    found = {r.past_name or r.present_name: tuple(r) for r in
             sentiment.company_theme_view(cat, URI, "2025-01-01 00:00:00").collect()}
    assert found["debt"] == ("debt", "debt", 0.2, 1.0, pytest.approx(4.0))  # call 2 was delivered twice
    assert found["cash"] == ("cash", None, 0.2, None, pytest.approx(-1.0))
    assert found["tax"] == (None, "tax", None, 1.0, pytest.approx(10.0))
    every = {(r.uripath, r.name): r.past_sentiment for r in
             sentiment.all_company_theme_views(cat, "2025-01-01 00:00:00").collect()}
    assert every[("other", "cash")] == 0.2 and len(every) == 5


def test_document_view(spark):
    at = dt.datetime(2024, 5, 1)
    vader = ("vader", "sentence-sentiment")
    cat = catalog(
        spark,
        sentences=[(7, 1, 1, "Cash rose.", 0), (7, 1, 1, "Cash rose.", 0), (7, 1, 2, "Unscored.", 5), (7, 2, 3, "Debt fell.", 9)],
        sentence_scores=[(7, 9, 1, *vader, "0.5"), (7, 1, 1, "salience", "document_salience_score", "0.9"), (7, 2, 3, *vader, "n/a"),
                         (7, 9, 3, "salience", "document_salience_score", "0.1"), (8, 1, 2, *vader, "0.3")],
        doc_topics=[(7, "cash", 0.5, 1, 1), (7, "money", 0.5, 0, 2), (8, "debt", 0.5, 1, 9)],
        sentence_reviews=[("a", "Ann", "ann@example.org", 7, 1, 1, True, None, at),
                          ("b", "Ann", "ann@example.org", 7, 1, 1, False, "neutral", at),
                          ("c", "Bob", "bob@example.org", 7, 2, 3, True, None, at)])
    found = sorted(map(tuple, docview.document_view(cat, 7, "Ann", "ann@example.org").collect()), key=str)
    assert found == [
        (1, 1, "Cash rose.", "0.5", "0.9", "cash", False, "neutral"),
        (1, 1, "Cash rose.", "0.5", "0.9", "money", False, "neutral"),
        (3, 2, "Debt fell.", "n/a", None, None, None, None)]


def score_differences(spark, qa, md):
    """One topic with the given scores in a call with only Q&A sections and one with only discussion."""
    cat = catalog(
        spark, docs=[call(1, "2024-05-01"), call(2, "2024-05-02")],
        relationships=[(i, 10, "LINKER_V2", "isCorporateRepresentative") for i in (1, 2)],
        doc_entities=[(i, 10, "Acme", URI) for i in (1, 2)], doc_scores=[(i, "fog", "1") for i in (1, 2)],
        sections=[(1, 1, "Q&A", "Q", 0), (2, 1, "Management Discussion", "presenter", 0)],
        doc_topics=[(1, "debt", s, 1, 2) for s in qa] + [(2, "debt", s, 1, 2) for s in md])
    return topics.topic_difference_by_score(cat, URI).first()


def test_small_differences_keep_their_direction(spark):
    assert score_differences(spark, [0.5000000001], [0.5]).direction == "positive"
    assert score_differences(spark, [0.5], [0.5000000001]).direction == "negative"


def test_equal_means_of_different_sums_have_no_direction(spark):
    row = score_differences(spark, [0.1, 0.2, 0.3], [0.2] * 7)
    assert (row.diff, row.direction) == (0.0, None)


def test_number_followed_by_a_new_line_is_no_number(spark):
    rows = spark.createDataFrame([("1.5\n",), (" 1.5 ",), ("1.5",)], "s string").select(parse_number("s").alias("v")).collect()
    assert [r.v for r in rows] == [None, 1.5, 1.5]


def test_typed_backslash_stands_for_itself(spark):
    rows = spark.createDataFrame([(r"net\debt",), ("net debt",)], "s string")
    assert [r.hit for r in rows.select(ilike_contains("s", r"T\D").alias("hit")).collect()] == [True, False]


def test_screening_takes_a_keyword_literally(spark):
    cat = catalog(spark, docs=[call(1, "2024-05-01"), call(2, "2024-05-02")],
                  sentences=[(1, 1, 1, "Up 5% NOW", 0), (1, 1, 2, "5% now", 0), (2, 1, 1, "5 points now", 0)])
    assert [tuple(r) for r in keywords.approx_keyword_doc_counts(cat, "5% n").collect()] == [("2024-05", 1.0, 2)]


def test_collection_just_before_the_call_is_a_day_early(spark):
    early = dt.datetime(2024, 4, 30, 23, 59, 59, 500000)
    cat = catalog(spark, docs=[call(1, "2024-05-01", collected=early)])
    assert scores.effective_call_dates(cat, "2025-01-01").first().collect_lag_days == -1


def test_span_with_a_distant_end(spark):
    cat = catalog(
        spark, relationships=[(1, 10, "LINKER_V2", "isCorporateRepresentative")], doc_entities=[(1, 10, "Acme", URI)],
        sections=[(1, 1, "Q&A", "Q", 0)], sentences=[(1, 1, 3, "Debt.", 0)], doc_topics=[(2, "debt", 0.5, -(1 << 45), 1 << 45)])
    assert [tuple(r) for r in topics.topic_section_score_side_by_side(cat, URI).collect()] == [("debt", 0.5, None)]


def company_catalog(spark, calls, **tables):
    """One company with the given calls."""
    return catalog(spark, docs=calls, relationships=[(c[0], 10, "LINKER_V2", "isCorporateRepresentative") for c in calls],
                   doc_entities=[(c[0], 10, "Acme", URI) for c in calls], **tables)


def test_scores_of_any_size_keep_their_value_and_rank(spark):
    scores_of = {"huge": 250000.0, "also huge": 250000.0, "mixed": 1e9, "plain": 0.5, "tiny": 4e-13, "none": None}
    cat = company_catalog(spark, [call(1, "2024-05-01")], intrinsic_events=[(1, k, "c", v) for k, v in scores_of.items()] + [(1, "mixed", "c", 0.5)])
    assert [tuple(r) for r in events.company_top_events(cat, URI).collect()] == [
        ("mixed", 500000000.25, 1), ("also huge", 250000.0, 2), ("huge", 250000.0, 3), ("plain", 0.5, 4), ("tiny", 4e-13, 5)]


def test_no_t_value_without_variance(spark):
    calls = [call(i, f"2024-01-{i:02d}", s) for i, s in enumerate([0.1, 0.3, 0.4, 0.6, 0.7, 0.9, 1.0], 1)]
    rows = [(i, "x", "event", 0.5) for i in (2, 4, 6)] + [(1, "x", "first call only", 0.5)]
    found = {r["class"]: r for r in history.event_sentiment_study(company_catalog(spark, calls, intrinsic_events=rows)).collect()}
    row = found["event"]
    assert (row.n_with, row.n_without, row.t) == (3, 3, None) and row.difference == pytest.approx(0.1)
    assert row.change_with == pytest.approx(0.2) and row.change_without == pytest.approx(0.1)
    assert (found["first call only"].n_with, found["first call only"].change_with) == (0, None)


def test_backslash_in_a_label_pattern_stands_for_itself(spark):
    cat = company_catalog(spark, [call(1, "2024-05-01")]).with_table(
        "doc_entities", spark.createDataFrame([(1, 10, t, URI) for t in (r"A\B Inc", "AB Inc", "a\\b")], SCHEMAS["doc_entities"]))
    assert [r.mentions for r in keywords.entity_label_mentions_by_day(cat, r"A\B%", "2025-01-01").collect()] == [1]
