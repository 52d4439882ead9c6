import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(draw, n=60):
    return " ".join("".join(draw.choices("abcdefghiklmnoprstu", k=draw.randint(2, 9))) for _ in range(n))


def test_documents_without_any_known_language_stay(spark):
    draw = random.Random(3)
    rows = [(i, made_up_text(draw), None, "src1", 0) for i in range(30)] + [(30, "123 ... !", None, "src1", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert sorted(r.doc_id for r in docs.collect()) == list(range(30)), name
    assert sorted(r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, "").collect()) == list(range(30))


def test_passages_keep_rows_without_id_and_replacement_characters(spark):
    draw = random.Random(4)
    a, b, c = (made_up_text(draw) for _ in range(3))
    repeat = "\u00a9" + "r" * 60  # shares its last byte, but not its first, with the next one
    rows = [(None, a, "en", "src1", 0), (None, b, "de", "src2", 0), (1, f"{c} \ufffd end", "fr", "src3", 0),
            (2, f"{repeat} x", None, "src4", 0), (3, "\u00e9 \u0169" + "r" * 60, "en", None, 0)]
    found = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA).withColumn("kept", F.lit(1)), "").drop("kept").collect()
    expected = [(i, t, lang, source, len(t)) for i, t, lang, source, _ in rows[:4]] + [(3, "\u00e9 ", "en", None, 2)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
