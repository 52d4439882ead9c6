"""Who says what on a call: self-contained paragraphs, and answers set against questions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsight.operators.relations import category_expr, docs_by_call, representative_pairs
from callsight.operators.spans import covering_spans
from callsight.sources.catalog import Catalog

STRETCH_BITS = 10  # section ids of a call that are put together in one task, as a power of two


def section_speakers(cat: Catalog) -> DataFrame:
    """(docid, sectionid, entityid, name), one row per section with a known speaker entry."""
    return cat.table("section_speakers").dropDuplicates(["docid", "sectionid"]).drop("role")


def speaker_answer_balance(cat: Catalog) -> DataFrame:
    """Per call and speaker: answers, the questions they belong to, the sentences of both and their ratio.

    An answer belongs to the last question section before it. A question answered by
    several speakers counts for each; answers of unknown speakers share a null entityid.
    """
    size = cat.table("sentences").groupBy("docid", "sectionid").agg(F.countDistinct("sentenceid").alias("size"))
    turns = cat.table("sections").where(F.col("type").isin("Q", "A")).select("docid", "sectionid", "type").distinct()
    before = Window.partitionBy("docid").orderBy("sectionid").rowsBetween(Window.unboundedPreceding, -1)
    answers = (
        turns.withColumn("question", F.last(F.when(F.col("type") == "Q", F.col("sectionid")), ignorenulls=True).over(before))
        .where(F.col("type") == "A")
        .join(size, ["docid", "sectionid"], "left")
        .join(section_speakers(cat), ["docid", "sectionid"], "left")
    )
    by_question = answers.groupBy("docid", "entityid", "question").agg(
        F.min("name").alias("name"), F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    questions = size.select("docid", F.col("sectionid").alias("question"), F.col("size").alias("asked"))
    return (
        by_question.join(questions, ["docid", "question"], "left")
        .groupBy("docid", "entityid")
        .agg(
            F.min("name").alias("name"), F.sum("n").alias("n_answers"), F.count("question").alias("n_questions"),
            F.coalesce(F.sum("size"), F.lit(0)).alias("answer_sentences"),
            F.coalesce(F.sum("asked"), F.lit(0)).alias("question_sentences"),
        )
        .withColumn("balance", F.try_divide("answer_sentences", "question_sentences"))
    )


def paragraphs(cat: Catalog) -> DataFrame:
    """Every dialogue section as one record that can be read alone.

    Text in sentence order, call title and time, section category, speaker, the companies that
    the call represents and the topics whose spans meet the section; both lists in order, empty if there are none.
    """
    key = ["docid", "sectionid"]
    spans = cat.table("doc_topics").select("docid", "name", "startsentenceid", "endsentenceid").distinct()
    ids = cat.table("sentences").select(*key, "sentenceid").dropDuplicates(["docid", "sentenceid"])
    topics = covering_spans(ids, spans, "inner").groupBy(*key).agg(F.sort_array(F.collect_set("t_name")).alias("topics"))
    # What is known of a section meets in the partition of its stretch of the call, so that its text moves once.
    # A very long call has many stretches, so that no task holds all of its text.
    stretch = F.coalesce(F.shiftright("sectionid", STRETCH_BITS), F.lit(0)).alias("stretch")
    parts = [
        cat.table("sections").select(*key, category_expr().alias("category")),
        section_speakers(cat).select(*key, F.col("name").alias("speaker")), topics,
        cat.table("sentences").select(*key, F.struct("sentenceid", "text").alias("sentence")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    rows = rows.select("*", stretch).repartition("docid", "stretch")
    sections = rows.groupBy("stretch", *key).agg(
        *(F.first(c, ignorenulls=True).alias(c) for c in ("category", "speaker", "topics")),
        F.sort_array(F.collect_list("sentence")).alias("sentences")).where("category is not null")
    sections = sections.withColumn("sentences", F.filter(
        "sentences", lambda x, i: (i == 0) | (x["sentenceid"] != F.get("sentences", i - 1)["sentenceid"])))
    companies = representative_pairs(cat).groupBy("docid").agg(F.sort_array(F.collect_set("uri")).alias("companies"))
    calls = (
        cat.table("sections").select("docid", stretch).distinct()
        .join(docs_by_call(cat).select("docid", "title", "docdatetime"), "docid", "left").join(companies, "docid", "left")
    )
    none = F.array().cast("array<string>")
    return sections.join(calls, ["docid", "stretch"], "left").select(
        *key, "title", "docdatetime", "category", "speaker", F.coalesce("companies", none).alias("companies"),
        F.coalesce("topics", none).alias("topics"), F.size("sentences").cast("long").alias("n_sentences"),
        F.array_join("sentences.text", " ").alias("text"))


def executive_moves(cat: Catalog) -> DataFrame:
    """Per company and executive: the calls in which they speak for it, how many calls it had before the first
    and since the last of them, and the company for which they spoke just before.

    Calls are in order of their time, then docid. Persons are told apart by entityid.
    """
    dated = docs_by_call(cat).where("docdatetime is not null").select("docid", F.struct("docdatetime", "docid").alias("at"))
    order = Window.partitionBy("uri").orderBy("at")
    calls = representative_pairs(cat).join(dated, "docid").withColumn("place", F.row_number().over(order))
    sizes = calls.groupBy("uri").agg(F.max("place").alias("size"))
    spoke = cat.table("section_speakers").where("role = 'executive' and entityid is not null").groupBy("docid", "entityid").agg(
        F.min("name").alias("name"))
    served = calls.join(spoke, "docid")
    terms = served.groupBy("uri", "entityid").agg(
        F.min("name").alias("name"), F.count("*").alias("n_calls"),
        F.min(F.struct("at", "place")).alias("first"), F.max(F.struct("at", "place")).alias("last"))
    # The companies of a person's calls, call by call.
    career = served.groupBy("entityid", "at").agg(F.min("uri").alias("served"))
    before = F.lag("served").over(Window.partitionBy("entityid").orderBy("at"))
    career = career.select("entityid", F.col("at.docid").alias("first_docid"), before.alias("previous_uri"))
    return terms.join(sizes, "uri").withColumn("first_docid", F.col("first.at.docid")).join(career, ["entityid", "first_docid"]).select(
        "uri", "entityid", "name", "n_calls", "first_docid", F.col("last.at.docid").alias("last_docid"),
        (F.col("first.place") - 1).cast("long").alias("calls_before"),
        (F.col("size") - F.col("last.place")).cast("long").alias("calls_since"), "previous_uri")
