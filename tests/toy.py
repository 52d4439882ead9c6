"""Small made-up transcript tables for golden tests: one call per (company, quarter)
whose single Q&A section has one vader score equal to the given value."""

from __future__ import annotations

import datetime as dt

from callsight.sources.catalog import Catalog
from callsight.sources.schemas import SCHEMAS

PREFIX = "http://kg.example.net/company/"


def quarter_date(q: str) -> dt.datetime:
    year, n = int(q[:4]), int(q[-1])
    return dt.datetime(year, 3 * (n - 1) + 1, 10, 9, 0)


def call_catalog(spark, series: dict[str, dict[str, float | None]], sector: str = "S1") -> Catalog:
    """``series`` maps a company slug to {quarter label: vader value (None = unparseable)}."""
    docs, rels, ents, secs, scores, profiles = [], [], [], [], [], []
    docid = 100
    for i, (slug, values) in enumerate(sorted(series.items())):
        entity = 1000 + i
        uri = PREFIX + slug
        profiles.append((uri, entity, f"T{i}", "US", "IG", sector, sector + "-2", sector + "-3", ["SPX"], [f"US:NYSE:T{i}"]))
        for q, v in values.items():
            docid += 1
            when = quarter_date(q)
            docs.append((docid, f"Call {docid}", when, when, 0.1))
            rels.append((docid, entity, "LINKER_V2", "isCorporateRepresentative"))
            ents.append((docid, entity, slug.upper(), uri))
            secs.append((docid, 1, "Q&A", "Q", 0))
            scores.append((docid, 1, 1, "vader", "sentence-sentiment", "NaN" if v is None else repr(float(v))))
    tables = {
        "docs": docs, "relationships": rels, "doc_entities": ents, "sections": secs,
        "sentence_scores": scores, "company_profiles": profiles,
    }
    overrides = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()}
    return Catalog(spark, "/nonexistent", overrides)
