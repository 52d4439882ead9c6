"""Document fingerprints by SimHash, and the search for fingerprints within a few bits.

Terms are pairs of adjacent words. Each term's hash votes on every bit of the
fingerprint, for or against, with a weight of as many votes as the term has letters, so that
short and common words count for less. Similar texts have fingerprints that differ in few bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsight.llm.bpe import Remembered
from callsight.llm.tables import limit_batches
from callsight.sinks import store_and_read

BITS = 128
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0x165667B19E3779F9], np.uint64)
_ROWS = 8192
HALVES = T.StructType([T.StructField("high", T.LongType()), T.StructField("low", T.LongType())])


def _word(word: str) -> tuple[int, int]:
    return xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")), len(word)


_WORDS = Remembered(_word, 300_000)


def fingerprint(text: str) -> bytes:
    """128-bit fingerprint of a text, letter case aside; all zero for a text without words."""
    words = text.lower().split()
    if not words:
        return bytes(BITS // 8)
    hashes, sizes = zip(*map(_WORDS.__getitem__, words))
    hashes, sizes = np.array(hashes, np.uint64), np.array(sizes)
    if len(words) > 1:
        hashes, sizes = hashes[:-1] * _MIX[0] + hashes[1:], sizes[:-1] + sizes[1:]
    votes = np.zeros(BITS)
    for at in range(0, len(hashes), _ROWS):
        part = hashes[at: at + _ROWS, None]
        both = (part ^ (part >> np.uint64(31))) * _MIX[1:3]
        both ^= both >> np.uint64(29)
        bits = np.unpackbits((both * _MIX[3]).astype(">u8").view(np.uint8).reshape(-1, BITS // 8), axis=1)
        votes += sizes[at: at + _ROWS].astype(np.float32) @ bits.astype(np.float32)
    return np.packbits(2 * votes > sizes.sum()).tobytes()


def fingerprint_documents(docs: DataFrame, texts: tuple[str, ...] = ("text",)) -> DataFrame:
    """``docs`` with each column of ``texts`` replaced by its fingerprint, a struct of two longs.

    A null text counts as empty. Other columns are passed on as they are.
    """
    limit_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c not in texts]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(c, HALVES) for c in texts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in kept]
            for c in texts:
                prints = np.frombuffer(b"".join(fingerprint(t or "") for t in batch.column(c).to_pylist()), ">i8")
                halves = prints.astype(np.int64).reshape(-1, 2).T
                columns.append(pa.StructArray.from_arrays([pa.array(h) for h in halves], ["high", "low"]))
            yield pa.RecordBatch.from_arrays(columns, [*kept, *texts])

    return docs.mapInArrow(run, schema)


def as_hex(fingerprint: str) -> Column:
    """A fingerprint column as 32 lower-case hex digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(f"{fingerprint}.{half}"), 16, "0") for half in ("high", "low"))))


def differing_bits(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(f"{a}.{h}").bitwiseXOR(F.col(f"{b}.{h}"))) for h in ("high", "low")), F.lit(0))


def likeness(a: str, b: str) -> Column:
    """Share of equal bits of two fingerprint columns."""
    return 1 - differing_bits(a, b) / BITS


def within_radius(prints: DataFrame, queries: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """(query, fingerprint, bits): all distinct fingerprints within ``radius`` bits of each distinct query.

    Both tables have a column ``fingerprint``. The bits are cut into ``blocks``; of two fingerprints within the radius,
    at least ``blocks - radius`` blocks agree. There is one table for each choice of that
    many blocks, with those blocks in front as its key, and each query is looked up in all of them.
    """
    if blocks <= radius:
        raise ValueError("blocks must exceed radius")
    cuts = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(blocks)]
    fronts = [sum(masks[i] for i in chosen) for chosen in combinations(range(blocks), blocks - radius)]

    def tables(of: DataFrame, name: str) -> DataFrame:
        keys = F.array(*(F.struct(
            F.lit(i).alias("table"),
            F.col("fingerprint.high").bitwiseAND(F.lit(_signed(front >> 64))).alias("high"),
            F.col("fingerprint.low").bitwiseAND(F.lit(_signed(front & (1 << 64) - 1))).alias("low"),
        ) for i, front in enumerate(fronts)))
        return of.select("fingerprint").distinct().select(F.explode(keys).alias("key"), F.col("fingerprint").alias(name))

    met = tables(prints, "fingerprint").join(tables(queries, "query"), "key")
    return met.withColumn("bits", differing_bits("query", "fingerprint")).where(F.col("bits") <= radius).select(
        "query", "fingerprint", "bits").distinct()


def compare_versions(pairs: DataFrame, every: int = 20) -> DataFrame:
    """Fingerprints of documents (doc_id, text) and their ``edited`` texts, compared with each other and with
    the document ``next_id``, all by share of equal bits.

    For every document whose doc_id is divisible by ``every``, ``n_near`` counts the other documents with a fingerprint
    within 3 bits. Null texts count as empty. Of rows that share a doc_id each is compared with each next one.
    """
    pairs = pairs.select("doc_id", "next_id", "text", "edited").withColumns({
        "n_chars": F.coalesce(F.length("text"), F.lit(0)).cast("long"), "edited_sha256": F.sha2(F.coalesce("edited", F.lit("")), 256)})
    prints = store_and_read(fingerprint_documents(pairs, ("text", "edited")), "fingerprints")
    others = prints.select(F.col("doc_id").alias("next_id"), F.col("text").alias("next"))
    sizes = prints.groupBy(F.col("text").alias("fingerprint")).agg(F.count("*").alias("n"))
    asked = F.col("doc_id") % every == 0
    near = within_radius(prints.select(F.col("text").alias("fingerprint")), prints.where(asked).select(F.col("text").alias("fingerprint")))
    near = near.join(sizes, "fingerprint").groupBy("query").agg(F.sum("n").alias("n"))
    return prints.join(others, "next_id").join(near, F.col("text") == F.col("query"), "left").select(
        "doc_id", "n_chars", "edited_sha256", as_hex("text").alias("fingerprint"), as_hex("edited").alias("edited_fingerprint"),
        likeness("text", "edited").alias("near_edited"), likeness("text", "next").alias("near_next"),
        F.when(asked, F.col("n") - 1).alias("n_near"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value
