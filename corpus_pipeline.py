"""The corpus pipeline: from raw documents to token ids for training, stage by stage.

Every stage takes (spark, docs, root) and works on all documents that the one before it kept. Up to the last,
stages return the columns of documents. Rows that repeat a doc_id count as one document
and stay or go together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.llm import bpe, jobs, language, mixing, near_copies, passages
from callsight.llm.tables import corpus_table
from callsight.sinks import store_and_read


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language can be found: those without any letters.

    Where no document has a known language to learn from, all with letters stay.
    """
    model = language.train(docs)
    if not model.names:
        model = language.LanguageModel(["any"], np.zeros((1, language.CELLS), np.float32))
    found = language.identify(docs, model)
    return docs.join(found.where(F.col("lang_pred") == language.UNKNOWN).select("doc_id"), "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest doc_id."""
    groups = near_copies.near_copy_groups(docs, words=3, radius=2)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that stand in an earlier document; documents left with no words go.

    A character of several bytes that a cut would split goes whole.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    left = passages.remove_repeats(docs, carry=others, whole_characters=True).withColumn("text", F.col("kept").cast("string"))
    left = left.where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast("long"))
    return left.select([F.col("carried")[c].alias(c) if c in others else c for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Choose documents so that each language and source has its target share of the text."""
    mixed = mixing.mix_documents(jobs.with_domain(docs), ["domain", "lang", "source"], jobs.MIX_WEIGHTS, epochs=2)
    return mixed.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    coded = bpe.encode_and_decode(docs, jobs.tokenizer_path("word_bpe_49k.json"))
    return coded.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; each result but the last is stored before the next stage."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = store_and_read(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
