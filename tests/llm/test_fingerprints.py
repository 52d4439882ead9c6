import hashlib
import random

import xxhash

from callsight.llm.fingerprints import BITS, compare_versions, fingerprint, fingerprint_documents, within_radius


def bits_apart(a, b):
    return (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()


def test_similar_texts_have_similar_fingerprints():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(3000)]
    for _ in range(50):
        text, other = (draw.choices(words, k=300) for _ in range(2))
        near, half = [*text[:280], *other[:20]], [*text[:150], *other[:150]]
        base = fingerprint(" ".join(text))
        assert bits_apart(base, fingerprint(" ".join(near))) < bits_apart(base, fingerprint(" ".join(half))) < BITS * 0.45
    assert fingerprint("One two") == fingerprint("one  TWO") != fingerprint("two one")
    assert fingerprint("") == fingerprint(" \n") == bytes(16)


def test_search_finds_all_within_the_radius(spark):
    draw = random.Random(4)
    centres = [draw.getrandbits(128) for _ in range(5)]
    values = [draw.choice(centres) ^ sum(1 << b for b in draw.sample(range(128), draw.randint(0, 4))) for _ in range(200)]
    halves = [((v >> 64) - (v >> 127 << 64), (v & (1 << 64) - 1) - ((v >> 63 & 1) << 64)) for v in values]
    prints = spark.createDataFrame([(h,) for h in halves], "fingerprint struct<high: long, low: long>")
    found = {(tuple(r.query), tuple(r.fingerprint)) for r in within_radius(prints, prints.limit(40), 3).collect()}
    asked = {tuple(r.fingerprint) for r in prints.limit(40).collect()}
    assert found == {(h, k) for h, a in zip(halves, values) for k, b in zip(halves, values)
                     if h in asked and (a ^ b).bit_count() <= 3}


def test_documents_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, None, None), (2, None, None), (3, "word " * 30000, "y")],
                                 "doc_id long, text string, high string")
    found = {r.doc_id: (tuple(r.text), r.high) for r in fingerprint_documents(docs).collect()}
    assert found[2] == ((0, 0), None) and found[1][1] == "x" and len(found) == 3
    assert fingerprint_documents(docs.limit(0)).collect() == []


def plain_fingerprint(text):
    """The definition, one pair of words and one bit at a time."""
    words = text.lower().split()
    hashes = [(xxhash.xxh64_intdigest(w.encode()), len(w)) for w in words]
    if len(words) > 1:
        hashes = [((a * 0x9E3779B97F4A7C15 + b) % 2**64, n + m) for (a, n), (b, m) in zip(hashes, hashes[1:])]
    votes = [0] * 128
    for h, size in hashes:
        for half, by in enumerate((0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)):
            x = (h ^ (h >> 31)) * by % 2**64
            x = (x ^ (x >> 29)) * 0x165667B19E3779F9 % 2**64
            for bit in range(64):
                votes[64 * half + bit] += size if x >> (63 - bit) & 1 else -size
    return "".join("1" if v > 0 else "0" for v in votes)


def test_versions_of_documents(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["Red", "green", "blue", "a", "longer"], k=draw.randint(0, 60))) for _ in range(40)] + [None, "", "one"]
    rows = [(i, (i + 1) % len(texts), t, (t or "")[: len(t or "") // 2] + " cut") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in compare_versions(spark.createDataFrame(rows, "doc_id long, next_id long, text string, edited string")).collect()}
    prints = [plain_fingerprint(t or "") for t in texts]

    def alike(a, b):
        return sum(x == y for x, y in zip(a, b)) / 128

    assert len(found) == len(texts)
    for i, following, text, edited in rows:
        r, own = found[i], prints[i]
        assert (r.n_chars, r.edited_sha256) == (len(text or ""), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == f"{int(own, 2):032x}" and r.near_next == alike(own, prints[following])
        assert r.near_edited == alike(own, plain_fingerprint(edited))
        assert r.n_near == (None if i % 20 else sum(alike(own, p) >= 125 / 128 for p in prints) - 1)
