import random

from callsight.llm.passages import LENGTH, remove_repeats


def expected(docs):
    """The rule itself, string by string; documents in order of (doc_id, text)."""
    seen, out = set(), []
    for doc_id, text in sorted(((i, t or "") for i, t in docs)):
        data = text.encode()
        strings = [data[i:i + LENGTH] for i in range(len(data) - LENGTH + 1)]
        gone = [False] * len(data)
        for i, s in enumerate(strings):
            if s in seen:
                gone[i:i + LENGTH] = [True] * LENGTH
        seen.update(strings)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans))
    return out


def corpus():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(400)]
    passages = [" ".join(draw.choices(words, k=k)) for k in (9, 14, 30, 120)]
    docs = []
    for i in range(120):
        parts = [" ".join(draw.choices(words, k=draw.randint(0, 60)))]
        for _ in range(draw.randint(0, 3)):
            passage = draw.choice(passages)
            cut = draw.randint(0, 10)
            parts += [passage[cut:], " ".join(draw.choices(words, k=draw.randint(0, 20)))]
        docs.append((i * 3, " ".join(parts)))
    docs += [(1000 + i, docs[i][1]) for i in range(20)]  # exact copies
    docs += [(2000 + i, docs[i][1][:200] + "x" + docs[i][1][200:]) for i in range(20)]  # near copies
    return docs + [(3000, None), (3001, ""), (3002, "z" * 500), (3003, "z" * 49), (3004, "z" * 50), (3005, "ab" * 3000),
                   (3006, docs[5][1]), (3006, docs[5][1]), (3007, "é" * 60), (3008, "xé" * 20 + "é" * 40)]


def rows(df):
    return sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in df.collect())


def test_removes_what_the_rule_says_over_many_blocks(spark):
    docs = corpus()
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert rows(remove_repeats(df, block_bytes=3000)) == sorted(expected(docs))


def test_removes_the_same_in_one_block(spark):
    docs = corpus()
    assert rows(remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"))) == sorted(expected(docs))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string, kept string")).collect() == []
