"""Token-id files: documents encoded once and kept as Parquet lists in document order.

Each row holds doc_id, n_tokens and the list of ids, end id included. Ids are dictionary
encoded, ids of documents delta encoded. Row groups and pages are kept small and carry page indexes, so
that a reader can fetch some documents, or only their lengths, without reading the rest.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callsight.llm.bpe import LATIN_END, Remembered, byte_text
from callsight.llm.tables import limit_batches

END_ID = 0
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 * 1024 * 1024),
    "parquet.page.size": str(256 * 1024),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
}
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBER = 700_000


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each frequent piece once.

    The tokenizer never merges across a space between two non-spaces, so a text is cut
    there and the ids of its pieces are remembered. A text in which a space follows other
    white space, or that holds a special token, is encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = regex.compile(PATTERN)
        self.model = self.tokenizer.model
        self.known = Remembered(self._encode_piece, _REMEMBER)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if not any(s in text for s in self.special):
            first, *rest = text.split(" ")
            try:
                return b"".join([self._encode_words(first), *map(self.known.__getitem__, rest)])
            except _WhiteSpaceRun:
                pass
        return self._encode_whole(text)

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of a space and the piece after it."""
        return self._encode_words(" " + piece)

    def _encode_words(self, piece: str) -> bytes:
        if piece[-1:].isspace():
            raise _WhiteSpaceRun
        if max(piece, default="") >= LATIN_END:
            return self._encode_whole(piece)
        words = [piece] if piece.removeprefix(" ").isalpha() else self.words.findall(piece)
        return array("I", [t.id for w in words for t in self.model.tokenize(byte_text(w))]).tobytes()

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class _WhiteSpaceRun(Exception):
    """White space before a space, where pieces are not independent."""


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens, tokens) in ascending doc_id order over the partitions.

    ``tokenizer`` is the path of a byte-level tokenizer definition on every executor. Every document
    ends with END_ID; a null or empty text is that id alone.
    """
    limit_batches(docs.sparkSession)
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            rows = [r + end for r in map(encoder.encode, (t or "" for t in batch.column(1).to_pylist()))]
            sizes = np.array([len(r) // 4 for r in rows], np.int32)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(rows), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.ListArray.from_arrays(pa.array(offsets), ids)],
                ["doc_id", "n_tokens", "tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(run, "doc_id long, n_tokens int, tokens array<int>")


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode ``docs`` into a new folder of token files."""
    encode_documents(docs, tokenizer).write.options(**FILE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, n_tokens, tokens) of every document; filters on doc_id skip row groups and pages."""
    return spark.read.schema("doc_id long, n_tokens int, tokens array<int>").parquet(path)


def row_places(tokens: DataFrame) -> list[Column]:
    """The file of each row of token files and its number in there, which tell rows of one doc_id apart."""
    return [tokens["_metadata.file_name"].alias("file"), tokens["_metadata.row_index"].alias("row")]


def document_starts(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, n_tokens, start, file, row): how many ids stand before each document, read from the
    lengths alone. Totals per file are added up first, then rows within each file.
    """
    tokens = read_tokens(spark, path)
    lengths = tokens.select("doc_id", "n_tokens", *row_places(tokens))
    files = lengths.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("size"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    return lengths.join(files, "file").select("doc_id", "n_tokens", start.alias("start"), "file", "row")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """(file, row, ids_crc32): crc32 of the ids in each row of token files as little-endian 32-bit integers."""
    limit_batches(tokens.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ids, offsets = lists.values.to_numpy().astype("<i4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sums, pa.int64())], ["file", "row", "ids_crc32"])

    return tokens.select(*row_places(tokens), "tokens").mapInArrow(run, "file string, row long, ids_crc32 long")
