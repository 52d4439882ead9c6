"""Sentence labelling: lexicon classifier, pluggable model classifier, permutation."""


from pyspark.sql import functions as F

from callsight.operators.docview import (
    NEGATIVE_WORDS, POSITIVE_WORDS, document_view_relabelled, lexicon_label, permuted_label, sentence_sentiment_labels,
)
from callsight.sources.catalog import Catalog
from tests.conftest import data_dir


def _lexicon(text):
    if text is None:
        return None
    import re
    words = re.split(r"[^\w]+|_|\d", text.lower())
    pos = sum(w in POSITIVE_WORDS for w in words)
    neg = sum(w in NEGATIVE_WORDS for w in words)
    return "positive" if pos > neg else "negative" if neg > pos else "neutral"


def test_lexicon_matches_python(spark):
    texts = ["Strong growth and record gains.", "Losses and headwinds; a weak decline.", "Flat.", None,
             "Growth offset by decline", "GROWTH, growth... but risk"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r["y"] for r in df.select(lexicon_label("text").alias("y")).collect()]
    assert got == [_lexicon(t) for t in texts]


def test_permutation(spark):
    df = spark.createDataFrame([("positive",), ("negative",), ("neutral",), ("other",)], "l string")
    assert [r["p"] for r in df.select(permuted_label("l").alias("p")).collect()] == [
        "negative", "neutral", "positive", "positive"]


def test_pluggable_classifier(spark):
    cat = Catalog(spark, data_dir("sf0.001"))

    def factory():
        # A made-up stand-in for a model: question marks read as negative.
        return lambda s: s.fillna("").map(lambda t: "negative" if "?" in t else "positive")

    labels = sentence_sentiment_labels(cat, factory)
    rows = labels.join(cat.table("sentences").select("docid", "sentenceid", "text").dropDuplicates(["docid", "sentenceid"]),
                       ["docid", "sentenceid"]).collect()
    assert rows
    for r in rows:
        model = "negative" if "?" in (r["text"] or "") else "positive"
        assert r["model_label"] == model
        assert r["label"] == {"positive": "negative", "negative": "neutral"}[model]
        assert r["included"] == (r["label"] != "neutral")


def test_relabelled_view_overwrites_vader(spark):
    cat = Catalog(spark, data_dir("sf0.001"))
    docid = cat.table("sentences").groupBy("docid").count().orderBy(F.desc("count")).first()["docid"]
    rows = document_view_relabelled(cat, docid, "nobody", "nobody@example.org").collect()
    assert rows and {r["vader"] for r in rows} <= {"positive", "negative", "neutral"}
    assert all(r["included"] == (r["vader"] != "neutral") for r in rows)
    assert all(r["is_correct"] is None for r in rows)

