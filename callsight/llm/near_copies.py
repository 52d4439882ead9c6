"""Near copies of documents by SimHash: link fingerprints within a few differing bits.

Candidates come from the general pigeonhole principle. The 64 bits are split into parts of
correlated bits. If two fingerprints differ in at most r bits, then for any thresholds
e_1 .. e_m with sum(e_i + 1) = r + 1 there is a part i in which they differ in at most e_i
bits (a part with e_i = -1 is never probed). The thresholds are chosen by dynamic programming on the number of
candidates that each part is expected to give, and every candidate is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import prod

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.llm.tables import limit_batches
from callsight.operators.components import connected_components
from callsight.sinks import store_and_read

BITS = 64
SEED = 42


def simhash(text: str | None, words: int) -> int:
    """64-bit SimHash of the ``words``-word shingles of a text, A-Z lower-cased.

    Words are runs of characters other than space and U+0009 to U+000D. A text with fewer
    words is one shingle; a text with none (or null) has fingerprint zero.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    rows = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(row), SEED) for row in rows], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def simhash_documents(docs: DataFrame, words: int = 5) -> DataFrame:
    """(doc_id, fingerprint long) of every row."""
    limit_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([simhash(t.as_py(), words) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def near_copy_groups(docs: DataFrame, words: int = 5, radius: int = 3, parts: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): groups of documents joined by links.

    Two documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest doc_id that links reach. Null texts count as empty.
    Rows with a null doc_id take part but never name a group (their component is null if
    no other row is in it). Repeated rows stay repeated.
    """
    prints = store_and_read(simhash_documents(docs, words), "simhash")
    classes = store_and_read(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-classes")
    groups = connected_components(linked_classes(classes, radius, parts))
    named = classes.join(groups, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def linked_classes(classes: DataFrame, radius: int, parts: int = 3, crowd: int = 1000) -> DataFrame:
    """Pairs (a, b) of ``first`` ids whose distinct fingerprints differ in at most ``radius`` bits.

    Part values that more than ``crowd`` fingerprints share would give all pairs of the
    crowd; fingerprints that meet in such a place are linked through common neighbours
    instead, which is just as complete and grows in proportion to the crowd.
    """
    total, ones, both = bit_counts(classes)
    groups = correlated_parts(total, ones, both, parts)
    counts = store_and_read(
        classes.select(F.explode(F.array(*(_part(i, _mask(g)) for i, g in enumerate(groups)))).alias("at"))
        .groupBy("at").count(), "simhash-parts")
    same = {r["part"]: r["pairs"] for r in counts.groupBy("at.part").agg(
        F.sum(F.col("count").cast("double") * F.col("count")).alias("pairs")).collect()}
    costs = [expected_candidates(same.get(i, 0), ones[g] / max(total, 1), radius) for i, g in enumerate(groups)]
    thresholds = allocate(costs, radius)

    stored = classes.select("first", "fingerprint", F.explode(F.array(*(
        _part(i, _mask(g)) for i, g in enumerate(groups) if thresholds[i] >= 0))).alias("at"))
    probes = classes.select("first", "fingerprint", F.explode(F.array(*(
        _part(i, _mask(g), flip) for i, g in enumerate(groups) if thresholds[i] >= 0
        for flip in flips(g, thresholds[i])))).alias("at"))
    crowded = counts.where(F.col("count") > crowd).select("at")
    met = None
    if not crowded.isEmpty():
        met = stored.join(crowded, "at", "left_semi").unionByName(probes.join(crowded, "at", "left_semi"))
        stored = stored.join(crowded, "at", "left_anti")
    s, p = stored.alias("s"), probes.alias("p")
    links = s.join(p, F.col("s.at") == F.col("p.at")).where(
        (F.col("s.first") < F.col("p.first"))
        & (F.bit_count(F.col("s.fingerprint").bitwiseXOR(F.col("p.fingerprint"))) <= radius)
    ).select(F.col("s.first").alias("a"), F.col("p.first").alias("b"))
    if met is not None:
        links = links.unionByName(_through_neighbours(met.select("first", "fingerprint").distinct(), radius))
    return links


def _through_neighbours(classes: DataFrame, radius: int) -> DataFrame:
    """Links among fingerprints without comparing pairs of a crowd.

    Two fingerprints within an even radius share a value within half of it of both. Each
    fingerprint is listed under all such values, and those under one value are chained to
    the smallest. For an odd radius the next smaller even one is covered this way; the
    remaining pairs share a value within half of it of one and one bit more of the other.
    """
    listed = classes.withColumn("flip", F.explode(F.lit(flips(range(BITS), (radius + 1) // 2)))).select(
        "first", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"),
        (F.bit_count("flip") <= radius // 2).alias("near"))
    centre = listed.where("near").groupBy("value").agg(F.min("first").alias("b"))
    return listed.join(centre, "value").where("first != b").select(F.col("first").alias("a"), "b").distinct()


def _part(i: int, mask: int, flip: int = 0):
    return F.struct(F.lit(i).alias("part"),
                    F.col("fingerprint").bitwiseAND(F.lit(mask)).bitwiseXOR(F.lit(flip)).alias("value"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _mask(bits: list[int]) -> int:
    return _signed(sum(1 << int(b) for b in bits))


def flips(bits, most: int) -> list[int]:
    """Every way to flip at most ``most`` of the given bits, as a value to XOR with."""
    return [_signed(sum(1 << int(b) for b in chosen)) for n in range(most + 1) for chosen in combinations(bits, n)]


def bit_counts(classes: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of fingerprints, how many have each bit set, and each pair of bits; over all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total, both = total + len(bits), both + bits.T @ bits
        rows = np.append(both.ravel(), total).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(rows)], ["cell", "n"])

    cells = classes.select("fingerprint").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for cell, n in cells:
        flat[cell] = n
    both = flat[:-1].reshape(BITS, BITS)
    return int(flat[-1]), np.diag(both).copy(), both


def correlated_parts(total: int, ones: np.ndarray, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of nearly equal width, the most correlated bits together."""
    share = ones / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, out = set(range(BITS)), []
    for i in range(parts):
        width = BITS // parts + (i < BITS % parts)
        part = [max(sorted(free), key=lambda b: related[b, sorted(free)].max())]
        free.remove(part[0])
        while len(part) < width:
            part.append(max(sorted(free), key=lambda b: related[b, part].mean()))
            free.remove(part[-1])
        out.append(sorted(part))
    return out


def expected_candidates(same: float, share: np.ndarray, radius: int) -> list[float]:
    """Expected candidates of a part for thresholds -1, 0 .. ``radius``.

    ``same`` pairs agree in the whole part, as counted. The number that differ in k of its
    bits is carried on from there as if bits differed independently.
    """
    differ = np.clip(2 * share * (1 - share), 1e-6, 0.5)
    odds = differ / (1 - differ)
    by_count = [float(sum(prod(odds[list(c)]) for c in combinations(range(len(odds)), k))) for k in range(min(radius, 2) + 1)]
    by_count += [by_count[-1] * len(odds)] * (radius + 1 - len(by_count))
    return [0.0, *(same * sum(by_count[: k + 1]) for k in range(radius + 1))]


def allocate(costs: list[list[float]], radius: int) -> list[int]:
    """Thresholds with sum(e_i + 1) = radius + 1 and the fewest expected candidates."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for take in range(radius + 2 - used):
                option = (cost + part[take], [*chosen, take - 1])
                if used + take not in step or option < step[used + take]:
                    step[used + take] = option
        best = step
    return best[radius + 1][1]
