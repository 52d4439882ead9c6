import hashlib

import pytest

from callsight.llm import manifest
from callsight.llm.manifest import check_rows, write_manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def proofs(leaves):
    """(root, siblings of each leaf as (digest, stands left)) by the plain definition."""
    found, level = [[] for _ in leaves], list(leaves)
    at = list(range(len(leaves)))
    while len(level) > 1:
        for i, place in enumerate(at):
            if place ^ 1 < len(level):
                found[i].append((level[place ^ 1], place % 2 == 1))
            else:
                found[i].append(("", False))
        at = [place // 2 for place in at]
        level = [sha(*level[i: i + 2]) for i in range(0, len(level), 2)]
    return level[0], found


def expected(rows, present):
    groups = {}
    for row in sorted(rows, key=lambda r: (r["lang"] is not None, (r["lang"] or "").encode(), r["doc_id"])):
        groups.setdefault(row["lang"], []).append(row)
    parts = {lang: proofs(list(map(leaf, group))) for lang, group in groups.items()}
    root, above = proofs([r for r, _ in parts.values()])
    found = set()
    for (lang, (subroot, paths)), upper in zip(parts.items(), above):
        for row, path in zip(groups[lang], paths):
            now = leaf(present[row["doc_id"]])
            for digest, left in path + upper:
                now = sha(digest, now) if left else sha(now, digest)
            found.add((row["doc_id"], leaf(row), subroot, root, sha(*(d for d, _ in path + upper)), now, now == root))
    return found


@pytest.mark.parametrize("height", [2, 12])
def test_digests_and_proofs_by_definition(spark, tmp_path, monkeypatch, height):
    monkeypatch.setattr(manifest, "BLOCK_HEIGHT", height)
    rows = [{"doc_id": i * 7 % 1000, "text": None if i % 9 == 0 else "é\n" * (i % 5), "source": None if i % 4 == 0 else f"s{i}",
             "lang": [None, "", "en", "en", "en", "de", "zz" if i < 7 else "É"][i % 7], "n_chars": None if i % 5 == 0 else i} for i in range(130)]
    docs = spark.createDataFrame([tuple(r[c.split()[0]] for c in SCHEMA.split(", ")) for r in rows], SCHEMA).repartition(5)
    path = str(tmp_path / "manifest")
    write_manifest(docs, COLUMNS, path)
    changed = {r["doc_id"]: {**r, "n_chars": r["n_chars"] and r["n_chars"] + (r["doc_id"] % 3 == 0)} for r in rows}
    now = spark.createDataFrame([tuple(r[c.split()[0]] for c in SCHEMA.split(", ")) for r in changed.values()], SCHEMA)
    found = {tuple(r) for r in check_rows(now, COLUMNS, path).collect()}
    assert found == expected(rows, changed)
    assert {r[6] for r in found} == {True, False}


def test_repeated_missing_and_new_rows(spark, tmp_path):
    rows = [(1, "a", "en", "s", 1), (1, "a", "en", "s", 1), (None, None, None, None, None), (None, "b", "en", "s", 1), (2, "c", "de", "s", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as key", "2 as digest", "3 as tree")
    path = str(tmp_path / "manifest")
    write_manifest(docs, COLUMNS, path)
    assert [r.verified for r in check_rows(docs, COLUMNS, path).collect()] == [True] * 5
    other = spark.createDataFrame(rows[:4] + [(3, "new", "en", "s", 1)], SCHEMA)
    found = check_rows(other, COLUMNS, path).collect()
    assert sorted((r.doc_id or 0, r.leaf is None, r.folded_root is None, r.verified) for r in found) == [
        (0, False, False, True), (0, False, False, True), (1, False, False, True), (1, False, False, True),
        (2, False, True, False), (3, True, True, False)]


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    write_manifest(docs, COLUMNS, str(tmp_path / "manifest"))
    assert check_rows(docs, COLUMNS, str(tmp_path / "manifest")).collect() == []
