from collections import Counter, defaultdict

from callsight.llm.sharding import assign_shards, write_shards


def split(rows, limit, prefix=""):
    """Extendible hashing, one bit at a time."""
    if sum(n for _, n in rows) <= limit or len({h for h, _ in rows}) < 2:
        return {prefix: rows} if rows else {}
    return {k: v for bit in "01" for k, v in split([r for r in rows if r[0][len(prefix)] == bit], limit, prefix + bit).items()}


def corpus(spark):
    rows = [(i, "x" * (i * 37 % 90)) for i in range(900)] + [(2000, "y" * 5000), (2001, None), (2002, "")]
    rows += [(3000, "same" * 40)] * 30  # no bit tells these apart
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'s' as shard", "0 as hash"), rows


def test_only_full_shards_split(spark):
    docs, rows = corpus(spark)
    found = defaultdict(list)
    bits = []
    for r in assign_shards(docs, 1000).collect():
        text = format(r.hash & (1 << 64) - 1, "064b")
        assert text.startswith(r.shard) and len(r.shard) == r.depth
        found[r.shard].append((text, r.n_bytes))
        bits.append((text, r.n_bytes))
    assert len(bits) == len(rows)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in split(bits, 1000).items()}
    assert [r.shard for r in assign_shards(docs, 10**9).select("shard").distinct().collect()] == [""]
    assert assign_shards(docs.limit(0), 10).collect() == []


def test_written_shards_hold_every_row_once(spark, tmp_path):
    docs, rows = corpus(spark)
    write_shards(docs, 1000, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards")).select("row.doc_id", "row.text", "row.shard").collect()
    assert Counter((r.doc_id, r.text) for r in back) == Counter(rows) and back[0].shard == "s"
