"""Stored tables after several deliveries equal tables built from all rows at once."""

import pytest
from pyspark.sql import functions as F

from callsight.operators import heatmap, relations, reviews, topics
from callsight.plans.defaults import DEFAULT_AS_OF as AS_OF, largest_sector
from callsight.plans.deliveries import KEPT, changed_rows, stored_rows, take_in, with_stored
from callsight.sources.catalog import Catalog
from callsight.stored import StoredTables
from tests.conftest import data_dir

CALL_TABLES = ["docs", "relationships", "doc_entities", "sections", "sentence_scores", "doc_topics"]


def part_of(cat, condition):
    tables = {name: cat.table(name).where(F.expr(condition)) for name in CALL_TABLES}
    return Catalog(cat.spark, cat.root, {**tables, "sentence_reviews": cat.table("sentence_reviews").where(
        F.expr(condition.replace("docid", "sentence_id")))})


def rows(df):
    # Sums of doubles may differ in the last bits.
    return sorted((tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_deliveries_one_after_the_other(spark, tmp_path):
    cat = Catalog(spark, data_dir("odd"))
    tables = StoredTables(spark, str(tmp_path / "stored"))
    with pytest.raises(ValueError, match="no delivery"):
        stored_rows(tables, "company_documents")
    take_in(tables, part_of(cat, "docid % 3 = 0"), "first")
    before = stored_rows(tables, "heatmap_base_cells")
    kept = rows(before)
    take_in(tables, part_of(cat, "docid % 3 != 0"), "second")
    assert rows(before) == kept  # what was read before an update stays as it was
    whole = {"company_documents": relations.company_documents(cat), "heatmap_base_cells": heatmap.heatmap_base_cells(cat),
             "latest_sentence_reviews": reviews.latest_sentence_reviews(cat), "daily_topic_mentions": topics.daily_mentions(cat)}
    for name, df in whole.items():
        assert rows(stored_rows(tables, name)) == rows(df), name
    kept_up = with_stored(cat, tables)
    for trend in (lambda c: topics.all_sector_trending_topics(c, 3000, AS_OF), lambda c: topics.all_sector_topic_changes(c, 3000, AS_OF, 900),
                  lambda c: topics.sector_top_topics_by_score(c, largest_sector(cat), AS_OF, 3000)):
        found = trend(kept_up)
        assert rows(found) == rows(trend(cat)) != []
        assert not any("doc_topics" in path or "relationships" in path for path in found.inputFiles())
    take_in(tables, part_of(cat, "docid % 3 != 0"), "second")
    commits = tables.spark.read.parquet(f"{tables.path}/commits")
    assert commits.agg(F.max("version")).first()[0] == 1
    old = {r[:3]: r[3:] for r in kept}
    expected = [r for r in rows(stored_rows(tables, "heatmap_base_cells")) if old.get(r[:3], r[3:]) != r[3:]]
    assert rows(changed_rows(before, stored_rows(tables, "heatmap_base_cells"), KEPT[1].merged.keys)) == expected


def test_an_update_rewrites_only_the_parts_it_touches(spark, tmp_path):
    cat = Catalog(spark, data_dir("odd"))
    tables = StoredTables(spark, str(tmp_path / "stored"))
    table = KEPT[0].merged
    pairs = relations.company_documents(cat)
    tables.merge(table, pairs, "all")
    first = tables._current(table.name)
    tables.merge(table, spark.createDataFrame([(7, "new")], pairs.schema), "one more")
    second = tables._current(table.name)
    assert sum(first.get(p) != folder for p, folder in second.items()) == 1
    assert tables.read(table.name).count() == pairs.count() + 1


def test_a_broken_write_changes_nothing(spark, tmp_path):
    tables = StoredTables(spark, str(tmp_path / "stored"))
    table = KEPT[0].merged
    good = spark.createDataFrame([(1, "a")], "docid long, uri string")
    tables.merge(table, good, "good")
    broken = good.withColumn("docid", F.raise_error(F.lit("broken on purpose")).cast("long"))
    with pytest.raises(Exception, match="broken on purpose"):
        tables.merge(table, broken, "broken")
    assert rows(tables.read(table.name)) == [(1, "a")] and not tables.holds(table.name, "broken")
