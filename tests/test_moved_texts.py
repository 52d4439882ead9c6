"""Texts and their words move between partitions once, however they are grouped within their call."""

import datetime as dt

import pytest

from callsight.operators import relations, speakers
from callsight.sources.catalog import Catalog
from callsight.sources.schemas import SCHEMAS
from tests.plans import times_moved

NOW = dt.datetime(2024, 5, 2)
ROWS = {
    "sentences": (1, 1, 1, "Where is the cash?", 0), "sections": (1, 1, "Q&A", "Q", 0), "section_speakers": (1, 1, 7, "A. Nalyst", "analyst"),
    "docs": (1, "Call", NOW, NOW, 0.1), "relationships": (1, 5, "LINKER_V2", "isCorporateRepresentative"),
    "doc_entities": (1, 5, "x", "http://kg.example.net/company/x"), "doc_topics": (1, "Cash", 0.5, 1, 1),
}


@pytest.fixture(scope="module")
def cat(spark):
    return Catalog(spark, "/nonexistent", {name: spark.createDataFrame([row], SCHEMAS[name]) for name, row in ROWS.items()})


def test_sentences_by_call(cat, capsys):
    assert times_moved(relations.sentences_by_call(cat).groupBy("docid", "sectionid").count(), capsys, "docid") == 1


def test_paragraphs(cat, capsys):
    assert times_moved(speakers.paragraphs(cat), capsys, "text", "sentence", "sentences") == 1
