import pytest

from callsight.llm.mixing import leaf_shares, mix_documents


def fill(budget, nodes):
    """Raise all nodes by weight, bit by bit: give each its part of what is left until nothing changes."""
    given = {n: 0.0 for n in nodes}
    for _ in range(200):
        open_nodes = {n: w for n, (room, w) in nodes.items() if w > 0 and given[n] < room - 1e-9}
        left = budget - sum(given.values())
        if left < 1e-9 or not open_nodes:
            break
        for n, w in open_nodes.items():
            given[n] = min(nodes[n][0], given[n] + left * w / sum(open_nodes.values()))
    return given


def test_shortages_go_to_siblings_before_other_families(spark):
    sizes = {("a", "x", "1"): 10, ("a", "x", "2"): 400, ("a", "y", "1"): 30, ("b", "x", "1"): 50, ("b", "x", "2"): 5, ("c", "z", "9"): 70,
             ("a", "y", "0"): 25}
    weights = {("a",): 3.0, ("a", "y"): 2.0, ("c",): 0.0, ("a", "y", "0"): 0.0}
    leaves = spark.createDataFrame([("\x1f".join(k), v) for k, v in sizes.items()], "leaf string, size long")
    for share in (0.1, 0.5, 0.9, 3.0):
        found = {tuple(r.leaf.split("\x1f")): r.share for r in leaf_shares(leaves, 3, weights, share, 2).collect()}

        def give(prefix, budget, out):
            level = len(prefix) + 1
            nodes = {}
            for k, size in sizes.items():
                if k[:level - 1] == prefix:
                    used = all(weights.get(k[:i], 1.0) > 0 for i in range(1, 4))
                    room = nodes.get(k[:level], (0, 0))[0] + (2 * size if used else 0)
                    nodes[k[:level]] = (room, weights.get(k[:level], 1.0))
            for n, got in fill(budget, nodes).items():
                if level == 3:
                    out[n] = got
                else:
                    give(n, got, out)
            return out

        expected = give((), share * sum(sizes.values()), {})
        assert found == {k: pytest.approx(v, abs=1) for k, v in expected.items()}


def test_documents_fill_their_share_in_whole_rounds_and_a_prefix(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), "en" if i % 3 else "de", "big" if i % 5 else None) for i in range(600)]
    rows += [(1000, None, "en", "big"), (1001, "", "en", "big"), (1002, "w", None, None), (1002, "w", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 as leaf", "2 as cut")
    for share in (0.3, 1.0, 1.7):
        found = mix_documents(docs, ["lang", "source"], {("en",): 2.0}, share, epochs=3).collect()
        size = sum(len((r.text or "").encode()) for r in found)
        goal = share * sum(len((t or "").encode()) for _, t, _, _ in rows)
        assert goal - 5 * 13 <= size <= goal
        assert len({(r.doc_id, r.epoch) for r in found if r.doc_id != 1002}) == len([r for r in found if r.doc_id != 1002])
        assert found[0].leaf == 1 and found[0].cut == 2
    again = mix_documents(docs.repartition(7), ["lang", "source"], {("en",): 2.0}, 1.7, epochs=3)
    assert sorted((r.doc_id, r.epoch) for r in again.collect()) == sorted((r.doc_id, r.epoch) for r in found)
    assert mix_documents(docs.limit(0), ["lang", "source"], {}).collect() == []


def test_texts_without_white_space_use_their_share(spark):
    rows = [(i, "\u8a9e" * 20 if i % 2 else "word " * 12, "ja" if i % 2 else "en") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = mix_documents(docs, ["lang"], {}, 0.5, epochs=1).groupBy("lang").count().collect()
    assert {r["lang"]: r["count"] for r in found} == {"ja": 100, "en": 100}
