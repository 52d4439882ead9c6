import random

import numpy as np
from pyspark.sql import functions as F

from callsight.llm import repetitions
from callsight.llm.repetitions import collapse_runs, find_runs


def plain_runs(words):
    """All maximal runs of at least 12 words and two periods, by trying every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i + period - start >= max(12, 2 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((s, e - s, p) for (s, e), p in found.items())


def repetitive_words(draw, most):
    words = []
    while len(words) < draw.randint(0, most):
        part = [draw.randint(0, draw.choice([1, 2, 30])) for _ in range(draw.randint(1, 9))]
        words += (part * draw.randint(1, 8))[: draw.randint(1, 40)]
        if draw.random() < 0.2:
            words += words[-draw.randint(1, len(words)):]
    return words


def test_runs_equal_trying_every_period():
    draw = random.Random(1)
    for trial in range(600):
        texts = [repetitive_words(draw, draw.choice([3, 120])) for _ in range(draw.randint(1, 6))]
        sizes = np.array([len(t) for t in texts])
        runs = find_runs(np.array(sum(texts, []), np.int64), np.repeat(np.arange(len(texts)), sizes))
        expected = [(s + at, n, p) for t, at in zip(texts, np.cumsum(sizes) - sizes) for s, n, p in plain_runs(t)]
        assert list(zip(runs.start, runs.end - runs.start, runs.period)) == sorted(expected, key=lambda r: (r[0], r[2])), trial


def test_many_texts_of_one_word():
    words = np.array([1] * 7 + [2] + [1] * 7 + [2], np.int64)
    texts = np.array([0, 1, 1, 2, 3, 3, 4, 5, 6, 7, 7, 8, 9, 9, 10, 11])
    assert len(find_runs(words, texts).start) == 0


def test_only_words_that_may_be_in_a_run_are_compressed(monkeypatch):
    compressed, pair_symbols = [], repetitions.pair_symbols
    monkeypatch.setattr(repetitions, "pair_symbols", lambda words, texts: compressed.append(len(words)) or pair_symbols(words, texts))
    once = list(range(100, 600))
    texts = [once + [1, 2, 3] * 5 + [7] + [4, 5] * 5, once, [1, 2, 3] * 3]
    words, numbers = np.array(sum(texts, [])), np.repeat(np.arange(3), list(map(len, texts)))
    runs = find_runs(words, numbers)
    assert list(zip(runs.start, runs.end, runs.period)) == [(500, 515, 3)]
    assert compressed == [15]
    assert len(find_runs(np.array(once), np.zeros(500, int)).start) == 0


def test_documents(spark):
    draw = random.Random(2)
    texts = [" \n".join(map(str, repetitive_words(draw, 300))) for _ in range(40)]
    texts += [None, "", " \t\x0b\x0c\r", "a b \x1c", "no runs  here", "x " * 30000, texts[0], texts[0]]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "y " * 12, 0), (3, texts[3], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    expected = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 5000 else [(0, len(words), 1)]
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        runs.sort(key=lambda r: (r[0], r[2]))
        expected.append((doc_id, runs, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()))
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert collapse_runs(docs.where(F.lit(False))).collect() == []
