"""Review merging is an idempotent upsert whatever the batch split or arrival order."""

import tempfile

from pyspark.sql import functions as F

from callsight.operators.reviews import REVIEW_KEY, ReviewTable, latest_sentence_reviews
from callsight.sources.catalog import Catalog
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_upsert_in_batches_any_order_and_repeated(spark):
    cat = Catalog(spark, data_dir("odd"))
    recs = cat.table("sentence_reviews")
    table = ReviewTable(spark, tempfile.mkdtemp(prefix="reviews-"))
    assert table.current().collect() == []
    table.upsert(recs.limit(0))
    table.upsert(recs.filter(F.col("reviewed_at") >= "2021-01-01"))
    table.upsert(recs.filter(F.col("reviewed_at") < "2021-01-01"))
    table.upsert(recs)  # everything again: nothing may count twice
    assert _rows(table.current()) == _rows(latest_sentence_reviews(cat))
    stored = table.tables.read("latest_sentence_reviews")
    assert stored.count() == stored.select(REVIEW_KEY).distinct().count() == table.current().count()


def test_correction_normalised(spark):
    cat = Catalog(spark, data_dir("odd"))
    values = {r["correction"] for r in latest_sentence_reviews(cat).collect()}
    assert values <= {None, "positive", "negative", "neutral"}
