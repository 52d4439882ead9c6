"""A very long call is spread over tasks, and comes out like any other."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callsight.operators import speakers
from callsight.sources.catalog import Catalog
from callsight.sources.schemas import SCHEMAS

NOW = dt.datetime(2024, 5, 2)
LONG, SHORT, UNKNOWN = 1, 2, 3
URI = "http://kg.example.net/company/x"
SECTIONS = [(LONG, s) for s in range(0, 20_000, 500)] + [(SHORT, 1), (SHORT, None), (UNKNOWN, 4), (UNKNOWN, 9_000)]


@pytest.fixture(scope="module")
def cat(spark):
    """Made-up calls, each row delivered twice; one is not in docs, and one has a section without an id."""
    rows = {
        "sections": [(d, s, "Q&A", "Q", 0) for d, s in SECTIONS],
        "sentences": [(d, s, 2 * (s or 0) + k, f"cash {s} {k}", 0) for d, s in SECTIONS for k in (1, 0)],
        "section_speakers": [(d, s, 7, f"Speaker {s}", "analyst") for d, s in SECTIONS],
        "docs": [(d, f"Call {d}", NOW, NOW, 0.1) for d in (LONG, SHORT)],
        "relationships": [(d, 5, "LINKER_V2", "isCorporateRepresentative") for d in (LONG, UNKNOWN)],
        "doc_entities": [(d, 5, "x", URI) for d in (LONG, UNKNOWN)],
        "doc_topics": [(LONG, "Cash", 0.5, 0, 20_000)],
    }
    return Catalog(spark, "/nonexistent", {n: spark.createDataFrame(r * 2, SCHEMAS[n]) for n, r in rows.items()})


@pytest.fixture
def all_partitions(spark):
    """Small partitions are not put together, so that one can see how rows are dealt."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def test_paragraphs_of_a_long_call(cat, all_partitions):
    found = speakers.paragraphs(cat).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in found if r.docid == LONG}) > 1
    known = {(r.docid, r.sectionid): (r.title, r.docdatetime, r.speaker, r.companies, r.topics, r.n_sentences, r.text) for r in found}
    assert len(found) == len(known)
    assert known == {
        (d, s): (
            None if d == UNKNOWN else f"Call {d}", None if d == UNKNOWN else NOW, f"Speaker {s}", [] if d == SHORT else [URI],
            ["Cash"] if d == LONG and s <= 10_000 else [], 2, f"cash {s} 0 cash {s} 1")
        for d, s in SECTIONS}
