"""The span join equals comparing every sentence with every span."""

import random
from collections import Counter

import pytest

from callsight.operators.spans import covering_spans

FAR = 1 << 62


@pytest.mark.parametrize("seed", range(3))
def test_equals_brute_force(spark, seed):
    draw = random.Random(seed)
    ids = [[draw.randint(0, 3000) for _ in range(200)], [draw.choice([-1, 1]) * draw.randint(0, 1 << draw.randint(1, 62)) for _ in range(150)], [5]]
    sentences = [(call, i) for call, some in enumerate(ids) for i in some]
    spans = [(draw.randint(0, 3), n, *(draw.choice([draw.randint(-5, 3000), draw.choice([-FAR, FAR]) >> draw.randint(0, 60), draw.choice(ids[1])])
                                       for _ in range(2))) for n in range(250)]
    spans += [(0, 900, -FAR * 2, FAR * 2 - 1), (1, 901, -FAR * 2, FAR * 2 - 1)]
    found = covering_spans(spark.createDataFrame(sentences, "docid long, sentenceid long").repartition(3),
                           spark.createDataFrame(spans, "docid long, name int, startsentenceid long, endsentenceid long"))
    expected = Counter()
    for call, i in sentences:
        names = [n for c, n, start, end in spans if c == call and start <= i <= end]
        expected.update((call, i, n) for n in names or [None])
    assert Counter(map(tuple, found.collect())) == expected
