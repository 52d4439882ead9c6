"""Shards of bounded size by extendible hashing.

A shard is a prefix of the bits of a document's hash. The directory starts with one shard for everything;
a shard over the byte limit, and no other, splits on its next bit until each fits.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.sinks import store_and_read

HASH_BITS = 64


def assign_shards(docs: DataFrame, limit: int) -> DataFrame:
    """(doc_id, hash, n_bytes, depth, shard) of every row; ``shard`` is its first ``depth`` hash bits as text.

    ``n_bytes`` is the size of the text in UTF-8, 0 for null. No shard has more than
    ``limit`` bytes unless it holds one document only, or rows equal in doc_id and text,
    which no bit can tell apart.
    """
    rows = store_and_read(docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")), "shard-sizes")
    total = rows.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    step = min(24, ceil(log2(max(1, total / limit))) + 4)
    done, open_rows, placed = 0, rows, []
    while True:
        width = min(step, HASH_BITS - done)
        found = _split(open_rows, done, width, limit)
        placed.append(found.where("not full").drop("full"))
        done += width
        rest = found.where("full").select("doc_id", "hash", "n_bytes")
        if done == HASH_BITS or rest.isEmpty():
            break
        open_rows = store_and_read(rest, "shard-rest")
    bits = F.lpad(F.bin("hash"), HASH_BITS, "0")
    return reduce(DataFrame.unionByName, placed).withColumn("shard", F.substring(bits, F.lit(1), F.col("depth")))


def _split(rows: DataFrame, done: int, width: int, limit: int) -> DataFrame:
    """Rows with the depth of their shard among the next ``width`` bits; ``full`` if that is not enough.

    Bytes are summed by all bits so far once, then by each shorter prefix down to the ``done`` bits. A row's shard
    lies one bit below the last of its prefixes that is over the limit.
    """
    cell = F.shiftrightunsigned("hash", HASH_BITS - done - width)
    rows = rows.withColumn("cell", cell)
    cells = rows.groupBy("cell").agg(F.sum("n_bytes").alias("n"), F.min("hash").alias("low"), F.max("hash").alias("high"))
    prefixes = cells.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(width)))).withColumn(
        "prefix", F.expr(f"shiftright(cell, {width} - bits)"))
    over = prefixes.groupBy("bits", "prefix").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")
    ).where((F.col("n") > limit) & (F.col("low") < F.col("high"))).select("bits", "prefix")
    depths = prefixes.join(over, ["bits", "prefix"]).groupBy("cell").agg(F.count("*").alias("splits"))
    splits = F.coalesce("splits", F.lit(0))
    return rows.join(depths, "cell", "left").select(
        "doc_id", "hash", "n_bytes", (F.least(splits, F.lit(width)) + done).cast("int").alias("depth"),
        ((splits > width) & F.lit(done + width < HASH_BITS)).alias("full"))


def write_shards(docs: DataFrame, limit: int, path: str) -> None:
    """Write ``docs`` to a new folder with one sub-folder per shard, named ``shard=b`` and the shard's bits.

    The directory lists the shards below each choice of the leading bits that all shards
    have. It is small beside the texts, which therefore move once, to their shards.
    """
    shards = store_and_read(assign_shards(docs, limit).select("shard", "depth").distinct(), "shards")
    common = shards.agg(F.coalesce(F.min("depth"), F.lit(0))).first()[0]
    directory = shards.groupBy(F.substring("shard", 1, common).alias("leading")).agg(F.collect_list("shard").alias("below"))
    bits = F.lpad(F.bin(F.xxhash64("doc_id", "text")), HASH_BITS, "0")
    rows = docs.select(F.struct("*").alias("row"), bits.alias("bits")).withColumn("leading", F.substring("bits", 1, common))
    own = F.filter("below", lambda shard: F.startswith(F.col("bits"), shard))[0]
    placed = rows.join(store_and_read(directory, "shard-directory"), "leading").select("row", F.concat(F.lit("b"), own).alias("shard"))
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
