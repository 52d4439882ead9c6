import random

from callsight.llm import near_copies as N


def groups_by_pairs(prints, radius):
    """Smallest id that links reach, comparing all pairs."""
    low = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if low[j] < low[i] and ((a ^ b) & (1 << 64) - 1).bit_count() <= radius:
                    low[i], changed = low[j], True
    return low


def close_values(draw, n):
    """Fingerprints in crowds: a few centres with some bits flipped."""
    centres = [draw.getrandbits(64) for _ in range(6)]
    values = {draw.choice(centres) ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for _ in range(n)}
    return [(i, N._signed(v)) for i, v in enumerate(sorted(values))]


def check_links(spark, radius, crowd):
    prints = close_values(random.Random(radius), 300)
    classes = spark.createDataFrame(prints, "first long, fingerprint long")
    links = N.linked_classes(classes, radius, crowd=crowd)
    value = dict(prints)
    pairs = [(r.a, r.b) for r in links.collect()]
    if crowd > 300:
        assert set(pairs) == {(i, j) for i, a in prints for j, b in prints
                              if i < j and ((a ^ b) & (1 << 64) - 1).bit_count() <= radius}
    assert all(((value[a] ^ value[b]) & (1 << 64) - 1).bit_count() <= radius for a, b in pairs)
    found = {r.node: r.component for r in N.connected_components(links).collect()}
    assert {i: found.get(i, i) for i in value} == groups_by_pairs(prints, radius)


def test_links_are_complete(spark):
    check_links(spark, 2, 1000)
    check_links(spark, 3, 1000)


def test_crowded_values_lose_no_group(spark):
    check_links(spark, 2, 3)
    check_links(spark, 3, 3)


def test_thresholds_cover_the_radius_at_the_lowest_cost():
    assert N.allocate([[0, 5, 50], [0, 1, 9], [0, 1, 90]], 1) == [-1, 0, 0]
    assert sum(e + 1 for e in N.allocate([[0, 1, 2, 3]] * 3, 2)) == 3


def test_documents(spark):
    text = " ".join(f"w{i}" for i in range(400))
    docs = [(5, text), (3, text.upper()), (9, text + " end"), (7, None), (8, ""), (2, " \t\n"), (4, "one two"),
            (6, "One  two"), (1, "something else altogether"), (11, text), (11, text)]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as fingerprint", "'x' as component_id")
    found = N.near_copy_groups(df, words=3, radius=8).collect()
    assert len(found) == len(docs)
    group = {r.doc_id: r.component_id for r in found}
    assert group[5] == group[3] == group[9] == group[11] == 3
    assert group[7] == group[8] == group[2] == 2 and group[4] == group[6] == 4 and group[1] == 1
    assert N.near_copy_groups(df.limit(0)).collect() == []
