"""Curation quarantines bad rows with a reason and drops exact repeats; a second run takes
the place of the first, and a run that stopped half-way is never read."""

import datetime as dt
import tempfile

from callsight.sources.catalog import Catalog
from callsight.sources.curate import curate_table, curate_transcript_tables, curated_catalog, current_run
from callsight.sources.schemas import SCHEMAS
from tests.conftest import data_dir


def test_quarantine_and_idempotent_rerun(spark):
    base = Catalog(spark, data_dir("sf0.001"))
    t = dt.datetime(2020, 1, 1)
    # Made-up rows: a null docid, a null collection time, an exact repeat, and a section of an unknown call.
    docs = base.table("docs").unionByName(spark.createDataFrame(
        [(None, "x", t, t, 0.1), (7, "y", t, None, 0.2), (8, "z", t, t, 0.3), (8, "z", t, t, 0.3)], SCHEMAS["docs"]))
    sections = base.table("sections").unionByName(spark.createDataFrame(
        [(123456789, 1, "Q&A", "Q", 0)], SCHEMAS["sections"]))
    cat = base.with_table("docs", docs).with_table("sections", sections)
    out = tempfile.mkdtemp(prefix="curated-")
    first = {r["table_name"]: r.asDict() for r in curate_transcript_tables(cat, out).collect()}
    assert len(first) == 12
    assert first["docs"]["rows_quarantined"] == 2 + base.table("docs").filter("docid is null or collectdatetime is null").count()
    assert first["docs"]["rows_duplicate"] >= 1
    assert first["sections"]["rows_quarantined"] >= 1
    reasons = {r["reason"] for r in spark.read.parquet(f"{current_run(spark, out)}/quarantine/docs").collect()}
    assert {"null docid", "null collectdatetime"} <= reasons
    assert "call missing from docs" in {r["reason"] for r in spark.read.parquet(f"{current_run(spark, out)}/quarantine/sections").collect()}
    for r in first.values():
        assert r["rows_kept"] == r["rows_in"] - r["rows_quarantined"] - r["rows_duplicate"]
    before = current_run(spark, out)
    kept = sorted(map(tuple, curated_catalog(cat, out).table("docs").collect()))
    curate_table(base, "docs", f"{out}/runs/stopped")
    assert current_run(spark, out) == before
    again = {r["table_name"]: r.asDict() for r in curate_transcript_tables(cat, out).collect()}
    assert again == first
    assert current_run(spark, out) != before
    assert sorted(map(tuple, curated_catalog(cat, out).table("docs").collect())) == kept
