"""The sentence sentiment classifier: trained on annotated phrases, saved, and loaded for labelling."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.sources.catalog import Catalog

LABELS = ["negative", "neutral", "positive"]
# Each of the training's many steps runs a task for every partition; smaller ones would cost more than they save.
PHRASES_PER_PARTITION = 20_000


def labelled_phrases(cat: Catalog) -> DataFrame:
    """(phrase_id, text, label) of phrases on whose label more than half of the annotators agree.

    Annotators' labels count trimmed and in lower case; other words and nulls do not count. A null text is empty.
    """
    said = F.filter(F.transform("labels", lambda x: F.lower(F.trim(x))), lambda x: x.isin(*LABELS))
    agreed = F.filter(F.array(*map(F.lit, LABELS)), lambda y: 2 * F.size(F.filter("said", lambda x: x == y)) > F.size("said"))
    return (
        cat.table("annotated_phrases").withColumn("said", said)
        .select("phrase_id", F.coalesce("text", F.lit("")).alias("text"), F.get(agreed, F.lit(0)).alias("label"))
        .where("label is not null")
    )


def train_classifier(phrases: DataFrame) -> PipelineModel:
    """Fit words and word pairs to the labels of (text, label) rows."""
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{M}\p{Nd}]+")
    pairs = NGram(inputCol="words", outputCol="pairs")
    both = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    counts = HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 16)
    fit = LogisticRegression(labelCol="target", predictionCol="answer", regParam=0.01, maxIter=60, family="multinomial")
    name = IndexToString(inputCol="answer", outputCol="predicted", labels=LABELS)
    target = (F.array_position(F.array(*map(F.lit, LABELS)), F.col("label")) - 1).cast("double")
    return Pipeline(stages=[words, pairs, both, counts, fit, name]).fit(phrases.withColumn("target", target))


def _best_label(weights: np.ndarray, intercepts: np.ndarray, labels: list[str]) -> Callable[[pa.Array], pa.Array]:
    """A function that labels feature vectors by the greatest sum of their terms' weights (terms x labels)."""

    def label(features: pa.Array) -> pa.Array:
        terms, counts = features.field("indices"), features.field("values").flatten().to_numpy()
        rows = np.repeat(np.arange(len(features)), pc.list_value_length(terms).to_numpy())
        found = weights[terms.flatten().to_numpy()] * counts[:, None]
        sums = [np.bincount(rows, x, len(features)) + start for x, start in zip(found.T, intercepts)]
        return pa.array(labels).take(pa.array(np.argmax(sums, axis=0)))

    return label


def predict_labels(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with the saved classifier's label for ``text`` as ``predicted`` (a null text counts as empty).

    The saved weights are looked up by term: the fitted stage itself would go through all of them for each text.
    """
    *features, fit, name = PipelineModel.load(path).stages
    found = PipelineModel(features).transform(rows.withColumn("text", F.coalesce("text", F.lit(""))))
    label = _best_label(fit.coefficientMatrix.toArray().T.copy(), fit.interceptVector.toArray(), name.getLabels())
    return found.select(*rows.columns, F.arrow_udf(label, "string")("features").alias("predicted"))


def _split_phrases(cat: Catalog) -> tuple[DataFrame, DataFrame]:
    """(learned, held out): ids divisible by 5 are held out, and phrases that repeat their text are not learned from."""
    phrases = labelled_phrases(cat).withColumn("plain", F.lower(F.trim("text")))
    held_out = phrases.where(F.col("phrase_id") % 5 == 0)
    learned = phrases.where(F.col("phrase_id") % 5 != 0).join(held_out.select("plain").hint("merge"), "plain", "left_anti")
    return learned, held_out


def train_and_save(cat: Catalog, path: str) -> None:
    """Train on four fifths of the phrases and save the model to ``path``."""
    learned = _split_phrases(cat)[0]
    train_classifier(learned.coalesce(learned.count() // PHRASES_PER_PARTITION + 1)).save(path)


def held_out_labels(cat: Catalog, path: str) -> DataFrame:
    """(phrase_id, label, predicted) of the phrases that the saved model has not seen."""
    return predict_labels(_split_phrases(cat)[1], path).select("phrase_id", "label", "predicted")
