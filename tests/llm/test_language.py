import random

from callsight.llm.language import identify, train

# made-up languages: words over letters with different habits
LETTERS = {"aa": "aeioukptk", "bb": "aeiouszrl", "cc": "äöüschtn"}


def sentence(draw, lang, n):
    return " ".join("".join(draw.choices(LETTERS[lang], k=draw.randint(2, 8))) for _ in range(n))


def test_held_out_accuracy_mixtures_and_odd_rows(spark):
    draw = random.Random(6)
    rows = [(i, sentence(draw, lang, draw.randint(20, 200)), lang) for i, lang in enumerate(draw.choices(list(LETTERS), k=600))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "0.5 as score")
    model = train(docs.where("doc_id < 300"), per_language=60)
    found = {r.doc_id: r for r in identify(docs, model).collect()}
    held_out = [(found[i].lang_pred, lang) for i, _, lang in rows if i >= 300]
    assert sum(a == b for a, b in held_out) >= 0.98 * len(held_out)
    mixed = [(1, sentence(draw, "aa", 300) + " " + sentence(draw, "cc", 100), None), (2, None, None), (3, "", None),
             (4, "123 ... !", None), (5, "a", None), (2, None, None), (6, "½ ² ① Ⅷ 7_", None)]
    found = {r.doc_id: r for r in identify(spark.createDataFrame(mixed, "doc_id long, text string, lang string"), model).collect()}
    assert found[1].lang_pred == "aa" and set(found[1].languages) == {"aa", "cc"} and 0.65 < found[1].score < 0.85
    assert [(found[i].lang_pred, found[i].score) for i in (2, 3, 4, 6)] == [("und", 0.0)] * 4 and found[5].lang_pred != "und"
    nothing = train(docs.limit(0))
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}
    assert identify(docs.limit(0), model).collect() == []
