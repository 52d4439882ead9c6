"""Sentence-level views of calls: scores, covering topics, reviews and relabelling.

Sentence labels come from a classifier over the sentence text: the path of one trained on annotated
phrases (see ``classifier``), or any ``Callable[[pandas.Series], pandas.Series]`` returning 'positive',
'negative' or 'neutral', which runs in an Arrow-batched pandas UDF, built once per Python
worker through a factory. Without either, words of a small finance lexicon are counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsight.functions.text import parse_number
from callsight.operators import relations as R
from callsight.operators.classifier import predict_labels
from callsight.operators.spans import covering_spans
from callsight.sources.catalog import Catalog

# Finance words counted by the built-in lexicon classifier.
POSITIVE_WORDS = (
    "growth", "grew", "strong", "stronger", "record", "improved", "improvement", "increase", "increased",
    "exceeded", "outperformed", "gain", "gains", "profitable", "robust", "momentum", "expansion", "upside",
    "confident", "benefit", "resilient", "accelerate", "accelerated",
)
NEGATIVE_WORDS = (
    "decline", "declined", "weak", "weaker", "loss", "losses", "decrease", "decreased", "impairment",
    "headwind", "headwinds", "pressure", "challenging", "uncertainty", "risk", "risks", "downturn",
    "shortfall", "slowdown", "litigation", "default", "deteriorated", "volatile",
)

Classifier = Callable[[pd.Series], pd.Series]


def lexicon_label(text: Column | str) -> Column:
    """'positive' / 'negative' / 'neutral' by counting lexicon words in the lower-cased
    text (null text gives null)."""
    t = F.col(text) if isinstance(text, str) else text
    words = F.split(F.lower(t), r"[^\p{L}]+")
    pos = F.size(F.filter(words, lambda w: w.isin(*POSITIVE_WORDS)))
    neg = F.size(F.filter(words, lambda w: w.isin(*NEGATIVE_WORDS)))
    return F.when(t.isNull(), F.lit(None)).when(pos > neg, "positive").when(neg > pos, "negative").otherwise("neutral")


def model_label(factory: Callable[[], Classifier]):
    """A pandas UDF labelling text with the classifier ``factory()`` builds once per worker."""

    @F.pandas_udf(T.StringType())
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classify = factory()
        for texts in batches:
            yield classify(texts)

    return label


def permuted_label(label: Column | str) -> Column:
    """The project's label permutation: positive -> negative, negative -> neutral,
    anything else -> positive."""
    c = F.col(label) if isinstance(label, str) else label
    return F.when(c == "positive", "negative").when(c == "negative", "neutral").otherwise("positive")


def with_labels(rows: DataFrame, classifier: str | Callable[[], Classifier] | None) -> DataFrame:
    """``rows`` with the classifier's label of their ``text`` as ``model_label``."""
    if isinstance(classifier, str):
        return predict_labels(rows, classifier).withColumnRenamed("predicted", "model_label")
    label = lexicon_label("text") if classifier is None else model_label(classifier)(F.col("text"))
    return rows.withColumn("model_label", label)


def sentence_labels(cat: Catalog, classifier: str) -> DataFrame:
    """(docid, sectionid, sentenceid, label) of every sentence, repeated rows once."""
    rows = cat.table("sentences").select("docid", "sectionid", "sentenceid", "text").dropDuplicates(["docid", "sentenceid"])
    return with_labels(rows, classifier).select("docid", "sectionid", "sentenceid", F.col("model_label").alias("label"))


def call_tone(cat: Catalog, labels: DataFrame) -> DataFrame:
    """Per call: labelled sentences by label, their balance, and the mean of the vendor's sentence sentiment."""
    counts = labels.groupBy("docid").agg(
        F.count("*").alias("n_sentences"), *(F.count_if(F.col("label") == x).alias(f"n_{x}") for x in ("positive", "negative", "neutral")))
    scores = cat.table("sentence_scores").where(
        (F.col("modelname") == R.VADER_MODEL) & (F.col("scoretype") == R.VADER_SCORETYPE)
    ).groupBy("docid").agg(F.avg(parse_number("score")).alias("vader"))
    tone = (F.col("n_positive") - F.col("n_negative")) / F.col("n_sentences")
    return counts.withColumn("tone", tone).join(scores.hint("merge"), "docid", "left")


def sentence_sentiment_labels(cat: Catalog, classifier: str | Callable[[], Classifier] | None = None) -> DataFrame:
    """Every sentence of every call labelled by the classifier, the permuted label and
    whether the sentence is included (permuted label not neutral)."""
    sents = cat.table("sentences").select("docid", "sectionid", "sentenceid", "text").dropDuplicates(
        ["docid", "sectionid", "sentenceid"]
    )
    return with_labels(sents, classifier).select(
        "docid", "sectionid", "sentenceid", "model_label",
        permuted_label("model_label").alias("label"),
        (permuted_label("model_label") != "neutral").alias("included"),
    )


def latest_user_reviews(cat: Catalog, docid: int, user_name: str, user_email: str) -> DataFrame:
    """The reviewer's latest review per (section, sentence) of one call."""
    reviews = cat.table("sentence_reviews").filter(
        (F.col("doc_id") == docid) & (F.col("user_name") == user_name) & (F.col("user_email") == user_email)
    )
    w = Window.partitionBy("section_id", "sentence_id").orderBy(F.desc("reviewed_at"), F.desc("review_id"))
    return (
        reviews.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") == 1)
        .select(F.col("section_id").alias("sectionid"), F.col("sentence_id").alias("sentenceid"), "is_correct", "correction")
    )


def document_view(cat: Catalog, docid: int, user_name: str, user_email: str) -> DataFrame:
    """Sentence-by-sentence view of one call.

    Sentences joined to the call's vader scores on sentence id (inner), to topic spans
    containing the sentence id (left) and to salience scores on (section, sentence)
    (left); distinct rows of (sentenceid, sectionid, text, vader, salience, topic), where
    vader and salience are the stored score texts; then the reviewer's latest verdict.
    """
    scores = cat.table("sentence_scores").filter(F.col("docid") == docid)
    vader = scores.filter((F.col("modelname") == R.VADER_MODEL) & (F.col("scoretype") == R.VADER_SCORETYPE)).select(
        "sentenceid", F.col("score").alias("vader")
    )
    salience = scores.filter(
        (F.col("modelname") == R.SALIENCE_MODEL) & (F.col("scoretype") == R.SALIENCE_SCORETYPE)
    ).select("sectionid", "sentenceid", F.col("score").alias("salience"))
    sents = cat.table("sentences").filter(F.col("docid") == docid).select("docid", "sectionid", "sentenceid", "text")
    spans = cat.table("doc_topics").filter(F.col("docid") == docid).select(
        "docid", "name", "startsentenceid", "endsentenceid"
    )
    with_topics = covering_spans(sents, spans).withColumnRenamed("t_name", "topic")
    rows = (
        with_topics.join(vader, "sentenceid")
        .join(salience, ["sectionid", "sentenceid"], "left")
        .select("sentenceid", "sectionid", "text", "vader", "salience", "topic")
        .distinct()
    )
    reviews = latest_user_reviews(cat, docid, user_name, user_email)
    return rows.join(reviews, ["sectionid", "sentenceid"], "left").select(
        "sentenceid", "sectionid", "text", "vader", "salience", "topic", "is_correct", "correction"
    )


def document_view_relabelled(cat: Catalog, docid: int, user_name: str, user_email: str,
                             classifier: str | Callable[[], Classifier] | None = None) -> DataFrame:
    """The document view with ``vader`` replaced by the permuted classifier label of the
    sentence text, and ``included`` = that label is not neutral."""
    view = with_labels(document_view(cat, docid, user_name, user_email), classifier)
    return view.withColumn("vader", permuted_label("model_label")).withColumn("included", F.col("vader") != "neutral").select(
        "sentenceid", "sectionid", "text", "vader", "salience", "topic", "included", "is_correct", "correction"
    )
