"""Removal of passages that repeat across documents, byte for byte.

A byte goes if a string of LENGTH bytes that covers it also starts in an earlier document.
Strings are compared by polynomial hashes taken from prefix sums, sorted by hash:

1. Documents in order are packed into blocks. Every string of LENGTH bytes belongs to the
   smallest hash among the shorter grams in it, so equal strings always have the same one,
   and neighbouring strings mostly share one. Such a run of strings is one entry: the gram's hash and the hash of the
   whole run. Blocks exchange entries; a run seen in an earlier block is removed whole.
2. If runs with the same gram differ, only some of their strings may repeat. Just for
   these the hashes of the single strings are exchanged in the same way.
3. Each block removes what was seen before it, and what repeats between its own documents.

An entry agrees in two 64-bit hashes. Blocks list an entry once however often it occurs, so
a passage that stands in a third of all documents stays small on its way.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from callsight.llm.tables import limit_batches, runs_of_equal
from callsight.sinks import store_and_read

LENGTH = 50
GRAM = 26
BLOCK_BYTES = 1024 * 1024
BUCKET_BYTES = 16 * 1024 * 1024
_BASE = 0x9E3779B97F4A7C15
_PACKED = "block long, ids array<long>, ends array<long>, data binary"
_KEPT = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"


def _with_carried(schema: str, carried: DataType | None) -> StructType:
    fields = StructType.fromDDL(schema)
    return fields.add("carried", carried) if carried else fields


def pack_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES, carry: list[str] | None = None) -> DataFrame:
    """Blocks of whole documents by ascending (doc_id, text): ids, where each text ends, and all texts compressed.

    A block ends once it holds ``block_bytes``; a longer document is a block of its own. The columns
    in ``carry`` are packed along, as ``carried``.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text", *([F.struct(*carry).alias("carried")] if carry else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        ids: list[int | None] = []
        texts: list[bytes] = []
        others: list[pa.Array] = []
        size = 0

        def packed() -> pa.RecordBatch:
            ends = np.cumsum([len(t) for t in texts])
            data = zstandard.ZstdCompressor(level=3).compress(b"".join(texts))
            columns = [pa.array([block]), pa.array([ids], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())),
                       pa.array([data], pa.binary())]
            if carry:
                columns.append(pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.concat_arrays(others)))
            return pa.RecordBatch.from_arrays(columns, ["block", "ids", "ends", "data", "carried"][: len(columns)])

        for batch in batches:
            for i, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist())):
                ids.append(doc_id)
                texts.append(text or b"")
                if carry:
                    others.append(batch.column(2).slice(i, 1))
                size += len(texts[-1])
                if size >= block_bytes:
                    yield packed()
                    block, ids, texts, others, size = block + 1, [], [], [], 0
        if ids:
            yield packed()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(run, _with_carried(_PACKED, ArrayType(docs.schema["carried"].dataType) if carry else None))


class Runs(NamedTuple):
    """Runs of strings with one smallest gram: first start, end, both hashes, and the text's prefix sums."""

    start: np.ndarray
    end: np.ndarray
    gram: np.ndarray
    whole: np.ndarray
    sums: np.ndarray


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to n."""
    if not _powers or len(_powers[0]) < n:
        factors = np.empty(max(n, BLOCK_BYTES + BLOCK_BYTES // 4), np.uint64)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors[:] = base
            factors[0] = 1
            tables.append(np.cumprod(factors, dtype=np.uint64))
        _powers[:] = tables
    return _powers


def _mixed(x: np.ndarray, by: int) -> np.ndarray:
    """Spreads every bit of a hash over all bits, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(by)
    return x ^ (x >> np.uint64(29))


def find_runs(data: np.ndarray, ends: np.ndarray) -> Runs:
    n = len(data)
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[:n], out=sums[1:])
    none = np.empty(0, np.int64)
    if n < LENGTH:
        return Runs(none, none, none.astype(np.uint64), none.astype(np.uint64), sums)
    low = _mixed((sums[GRAM:] - sums[:-GRAM]) * down[: n - GRAM + 1], 0xD6E8FEB86659FD93)
    reach, span = 1, LENGTH - GRAM + 1
    while reach < span:
        step = min(reach, span - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    starts = np.concatenate([[0], ends[:-1]])
    edge = np.zeros(n + 1, np.int32)
    np.add.at(edge, np.maximum(starts, ends - LENGTH + 1), 1)  # strings from here on reach into the next text
    np.add.at(edge, ends, -1)
    inside = np.cumsum(edge)[: len(low)] == 0
    cut = low[1:] != low[:-1]
    first = inside.copy()
    first[1:] &= cut | ~inside[:-1]
    last = inside.copy()
    last[:-1] &= cut | ~inside[1:]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    whole = (sums[end + LENGTH - 1] - sums[start]) * down[start] + (end - start).astype(np.uint64) * np.uint64(_BASE)
    return Runs(start, end, _mixed(low[start], 0xC2B2AE3D27D4EB4F), _mixed(whole, 0x165667B19E3779F9), sums)


def strings_of(runs: Runs, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all strings of the chosen runs: start, the run's gram, own hash."""
    sizes = runs.end[chosen] - runs.start[chosen]
    before = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(runs.start[chosen] - before, sizes)
    own = (runs.sums[at + LENGTH] - runs.sums[at]) * _power_tables(len(runs.sums))[1][at]
    return at, np.repeat(runs.gram[chosen], sizes), _mixed(own, 0x27D4EB2F165667C5)


def numbered(gram: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order, and the number of each given pair among them."""
    order = np.lexsort((other, gram))
    g, o = gram[order], other[order]
    new = np.ones(len(g), bool)
    new[1:] = (g[1:] != g[:-1]) | (o[1:] != o[:-1])
    number = np.empty(len(g), np.int64)
    number[order] = np.cumsum(new) - 1
    return g[new], o[new], number


def _by_bucket(block: int, gram: np.ndarray, other: np.ndarray, bits: int) -> pa.RecordBatch | None:
    """A block's entries, cut by the leading bits of the gram's hash."""
    bucket = (gram >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(gram), np.int64)
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]]) if len(bucket) else [0]
    pieces = list(zip(cuts[:-1], cuts[1:]))
    return pa.RecordBatch.from_arrays(
        [pa.array([int(bucket[a]) for a, _ in pieces], pa.int64()), pa.array([block] * len(pieces), pa.int64()),
         pa.array([int(a) for a, _ in pieces], pa.int64()),
         pa.array([gram[a:b].tobytes() for a, b in pieces], pa.binary()),
         pa.array([other[a:b].tobytes() for a, b in pieces], pa.binary())],
        ["bucket", "block", "first", "grams", "others"])


_ENTRIES = "bucket long, block long, first long, grams binary, others binary"


def compare_blocks(entries: DataFrame) -> DataFrame:
    """(block, seen, open): numbers of a block's entries that an earlier block has too, and of
    those it has first although other entries share the gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of_equal(batches, 1):
            grams, others = ([np.frombuffer(b, np.uint64) for b in rows.column(i).to_pylist()] for i in (3, 4))
            sizes = [len(g) for g in grams]
            block = np.repeat(rows.column(1).to_numpy(), sizes)
            number = np.concatenate([np.arange(n) + f for n, f in zip(sizes, rows.column(2).to_pylist())])
            gram, other = np.concatenate(grams), np.concatenate(others)
            order = np.lexsort((block, other, gram))
            gram, other, block, number = gram[order], other[order], block[order], number[order]
            same_gram = np.concatenate([[False], gram[1:] == gram[:-1]])
            seen = same_gram & np.concatenate([[False], other[1:] == other[:-1]])
            group = np.cumsum(~same_gram) - 1
            kinds = np.bincount(group, weights=~seen)
            unsure = ~seen & (kinds[group] > 1)
            out = np.flatnonzero(seen | unsure)
            out = out[np.argsort(block[out], kind="stable")]
            cuts = np.flatnonzero(np.diff(block[out])) + 1
            found = [(int(block[part[0]]), number[part[seen[part]]].astype(np.int32).tobytes(),
                      number[part[unsure[part]]].astype(np.int32).tobytes()) for part in np.split(out, cuts) if len(part)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.binary(), pa.binary()))],
                    ["block", "seen", "open"])

    marks = entries.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "block long, seen binary, open binary")
    return marks.groupBy("block").agg(F.collect_list("seen").alias("seen"), F.collect_list("open").alias("open"))


def _flags(parts: list[bytes] | None, n: int) -> np.ndarray:
    """True at the listed numbers."""
    flags = np.zeros(n, bool)
    flags[np.frombuffer(b"".join(parts or []), np.int32)] = True
    return flags


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray, Runs]]:
    """Each block's row, bytes, ends of texts and runs."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name != "carried"}
            if "carried" in batch.schema.names:
                row["carried"] = batch.column("carried")[i].values
            data = np.frombuffer(zstandard.ZstdDecompressor().decompress(row.pop("data")), np.uint8)
            ends = np.array(row["ends"], np.int64)
            yield row, data, ends, find_runs(data, ends)


def remove_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES, carry: list[str] | None = None,
                   whole_characters: bool = False) -> DataFrame:
    """(doc_id, kept binary, n_bytes, n_removed, n_spans) of every row, and as ``carried`` its columns named in ``carry``.

    ``kept`` holds the bytes that stay, ``n_spans`` counts the runs of removed bytes. Null texts count as empty. Rows
    that share a doc_id are in order of their texts, so that the first of equal rows stays. With
    ``whole_characters`` a UTF-8 character goes if any byte of it does.
    """
    packed = store_and_read(pack_documents(docs, block_bytes, carry), "text-blocks")
    blocks = packed.drop("carried")
    total = blocks.agg(F.coalesce(F.sum(F.element_at("ends", -1)), F.lit(0))).first()[0]
    bits = max(0, ceil(log2(max(1, total / BUCKET_BYTES))))

    def run_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, _, runs in _opened(batches):
            yield _by_bucket(row["block"], *numbered(runs.gram, runs.whole)[:2], bits)

    def string_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, _, runs in _opened(batches):
            yield _by_bucket(row["block"], *_open_strings(runs, row["open"])[1:3], bits)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, data, ends, runs in _opened(batches):
            gone = np.zeros(len(data) + 1, np.int32)
            for start, end in _repeated(row, ends, runs):
                np.add.at(gone, start, 1)
                np.add.at(gone, end, -1)
            cut = np.cumsum(gone[:-1]) > 0
            kept = _kept(row["ids"], data, ends, _whole_characters(data, ends, cut) if whole_characters else cut)
            yield kept.append_column("carried", row["carried"]) if carry else kept

    marks = store_and_read(compare_blocks(blocks.mapInArrow(run_entries, _ENTRIES)), "passage-runs")
    unsure = blocks.join(marks.select("block", "open"), "block")
    strings = store_and_read(compare_blocks(unsure.mapInArrow(string_entries, _ENTRIES)), "passage-strings")
    marked = packed.join(marks, "block", "left").join(strings.select("block", F.col("seen").alias("seen_strings")), "block", "left")
    return marked.mapInArrow(remove, _with_carried(_KEPT, packed.schema["carried"].dataType.elementType if carry else None))


def _open_strings(runs: Runs, marked: list[bytes] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Strings of the runs marked open: their starts, distinct entries, and each string's entry number."""
    grams, _, number = numbered(runs.gram, runs.whole)
    at, gram, own = strings_of(runs, np.flatnonzero(_flags(marked, len(grams))[number]))
    return at, *numbered(gram, own)


def _repeated(row: dict, ends: np.ndarray, runs: Runs) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First and last bytes (exclusive) of what repeats an earlier document."""
    grams, _, number = numbered(runs.gram, runs.whole)
    seen = _flags(row["seen"], len(grams))[number]
    yield runs.start[seen], runs.end[seen] + LENGTH - 1
    at, known, _, string = _open_strings(runs, row["open"])
    at = at[_flags(row["seen_strings"], len(known))[string]]
    yield at, at + LENGTH
    # between the block's own documents: only grams that stand in several of them
    doc = np.searchsorted(ends, runs.start, side="right")
    order = np.lexsort((doc, runs.gram))
    gram, sorted_doc = runs.gram[order], doc[order]
    new = np.concatenate([[True], gram[1:] != gram[:-1]]) if len(gram) else np.empty(0, bool)
    group = np.cumsum(new) - 1
    several = np.bincount(group, weights=sorted_doc != sorted_doc[new][group]) > 0 if len(gram) else new
    at, _, own = strings_of(runs, np.sort(order[several[group]]) if len(gram) else order)
    by_hash = np.argsort(own, kind="stable")  # equal strings in order of their documents
    own, at = own[by_hash], at[by_hash]
    doc = np.searchsorted(ends, at, side="right")
    new = np.concatenate([[True], own[1:] != own[:-1]]) if len(own) else np.empty(0, bool)
    at = at[doc > doc[new][np.cumsum(new) - 1]]
    yield at, at + LENGTH


def _whole_characters(data: np.ndarray, ends: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Marks all bytes of the characters that have a marked byte."""
    first = (data & 0xC0) != 0x80
    first[np.concatenate([[0], ends])[:-1][np.diff(ends, prepend=0) > 0]] = True
    character = np.cumsum(first) - 1
    return np.bincount(character, weights=gone)[character] > 0 if len(data) else gone


def _kept(ids: list[int | None], data: np.ndarray, ends: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
    starts = np.concatenate([[0], ends[:-1]])
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    begins[starts[starts < ends]] = gone[starts[starts < ends]]  # a span never crosses into the next text
    removed, spans = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, begins))
    kept = [data[a:b][~gone[a:b]].tobytes() if removed[b] > removed[a] else data[a:b].tobytes() for a, b in zip(starts, ends)]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(kept, pa.binary()), pa.array(ends - starts),
         pa.array(removed[ends] - removed[starts]), pa.array(spans[ends] - spans[starts])],
        ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])
