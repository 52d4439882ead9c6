"""The saved classifier beats the most frequent label on phrases that it has not seen."""

import tempfile
from collections import Counter

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from callsight.operators import classifier, docview
from callsight.operators.classifier import held_out_labels, labelled_phrases, predict_labels, train_and_save, train_classifier
from callsight.operators.docview import lexicon_label
from callsight.plans import jobs
from callsight.sources.catalog import Catalog
from callsight.sources.schemas import SCHEMAS
from tests.conftest import data_dir


def test_beats_the_word_list_and_the_most_frequent_label(spark):
    cat = Catalog(spark, data_dir("sf0.001"))
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    train_and_save(cat, path)
    found = held_out_labels(cat, path).collect()
    assert all(r["phrase_id"] % 5 == 0 for r in found)
    right = sum(r["label"] == r["predicted"] for r in found)
    words = cat.table("annotated_phrases").select("phrase_id", lexicon_label(F.coalesce("text", F.lit(""))).alias("said"))
    by_words = {r["phrase_id"]: r["said"] for r in words.collect()}
    assert right > max(Counter(r["label"] for r in found).values())
    assert right > sum(r["label"] == by_words[r["phrase_id"]] for r in found)


def test_transcripts_are_labelled_with_the_stored_model(spark):
    root = data_dir("odd")
    cat = Catalog(spark, root)
    predicted = {r["phrase_id"]: r["predicted"] for r in jobs.train_sentence_classifier(spark, root).collect()}
    phrases = cat.table("annotated_phrases").where(F.col("phrase_id").isin(*predicted)).select("phrase_id", "text").collect()
    sentences = spark.createDataFrame([(1, 1, r["phrase_id"], r["text"], 0) for r in phrases], SCHEMAS["sentences"])
    labels = docview.sentence_labels(cat.with_table("sentences", sentences), jobs._classifier(cat)).collect()
    assert {r["sentenceid"]: r["label"] for r in labels} == predicted
    calls = {r["docid"]: r for r in jobs.own_model_call_tone(spark, root).collect()}
    sizes = cat.table("sentences").groupBy("docid").agg(F.countDistinct("sentenceid").alias("n")).collect()
    assert {d: r["n_sentences"] for d, r in calls.items()} == {r["docid"]: r["n"] for r in sizes}
    for r in calls.values():
        assert r["n_positive"] + r["n_negative"] + r["n_neutral"] == r["n_sentences"]
        assert r["tone"] == (r["n_positive"] - r["n_negative"]) / r["n_sentences"]
    labelled = jobs.sentence_sentiment_labels(spark, root)
    assert {r["model_label"] for r in labelled.select("model_label").distinct().collect()} <= {"positive", "negative", "neutral"}


def test_label_needs_more_than_half(spark):
    # Made-up annotations, some padded, unknown or missing.
    rows = [(1, "a", ["Positive ", "positive", "neutral"]), (2, "b", ["positive", "neutral"]), (3, None, ["negative", None, "?"]),
            (4, "d", []), (5, "e", None)]
    cat = Catalog(spark, "/nonexistent", {"annotated_phrases": spark.createDataFrame(rows, SCHEMAS["annotated_phrases"])})
    assert sorted(map(tuple, labelled_phrases(cat).collect())) == [(1, "a", "positive"), (3, "", "negative")]


def test_labels_are_those_of_the_fitted_stage_without_running_it(spark, monkeypatch):
    said = [("profit rose", "positive"), ("profit fell", "negative"), ("the report is out", "neutral")]
    phrases = spark.createDataFrame(said * 4, "text string, label string")
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    fitted = train_classifier(phrases)
    fitted.save(path)
    texts = [(i, text) for i, text in enumerate(["profit rose", "it fell, fell", "rose", "out", "unheard of", "", None])]
    rows = spark.createDataFrame(texts, "id int, text string")
    expected = {r["id"]: r["predicted"] for r in fitted.transform(rows.fillna("")).collect()}

    def refuse(*_):
        raise AssertionError("goes through all weights for each text")

    monkeypatch.setattr(LogisticRegressionModel, "transform", refuse)
    assert {r["id"]: r["predicted"] for r in predict_labels(rows, path).collect()} == expected


def test_training_gathers_weights_from_few_partitions(spark, monkeypatch):
    rows = [(i, f"made-up phrase {i}", ["neutral"]) for i in range(40)]
    phrases = spark.createDataFrame(rows, SCHEMAS["annotated_phrases"]).repartition(7)
    used = []

    class Trained:
        def save(self, path):
            pass

    monkeypatch.setattr(classifier, "train_classifier", lambda learned: used.append(learned.rdd.getNumPartitions()) or Trained())
    train_and_save(Catalog(spark, "/nonexistent", {"annotated_phrases": phrases}), "unused")
    assert used == [1]


def test_phrases_and_calls_do_not_pass_through_the_driver(spark, capsys):
    rows = [(i, f"made-up phrase {i}", ["neutral"]) for i in range(9)]
    cat = Catalog(spark, "/nonexistent", {
        "annotated_phrases": spark.createDataFrame(rows, SCHEMAS["annotated_phrases"]),
        "sentence_scores": spark.createDataFrame([(1, 1, 1, "vader", "sentence-sentiment", "0.5")], SCHEMAS["sentence_scores"])})
    classifier._split_phrases(cat)[0].explain()
    docview.call_tone(cat, spark.createDataFrame([(1, "neutral")], "docid long, label string")).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "Broadcast" not in plans
