"""SentencePiece encoding for merge-type vocabularies, by an agenda of symbol pairs.

A text starts as single characters. All adjacent pairs that together form a piece of the vocabulary
wait in an agenda, best score first and then from left to right. The best pair merges into one symbol, which
brings its own pairs with both neighbours; pairs whose symbols have merged otherwise are
passed over. Characters that end up outside the vocabulary become their UTF-8 bytes.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from callsight.llm.bpe import Remembered
from callsight.llm.tables import limit_batches

SPACE = "▁"
_UNKNOWN = " ⁇ "
_REMEMBER = 400_000
_BORDER = rf"[^{SPACE}]{SPACE}|\p{{L}}[^\p{{L}}]|[^\p{{L}}{SPACE}]\p{{L}}"
_PARTS = regex.compile(rf"{SPACE}*\p{{L}}+|{SPACE}*[^{SPACE}\p{{L}}]+|{SPACE}+")


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("callsight-each-byte", _each_byte)


class AgendaEncoder:
    """Encoder and decoder for a merge-type model with byte fallback.

    Nothing merges across a place where no piece has such characters side by side: before a space mark,
    and between letters and other characters. Texts are encoded in parts between such
    places, and frequent parts and words are remembered.
    """

    def __init__(self, path: str):
        self.library = model = SentencePieceProcessor(model_file=path)
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(model))]
        if any(map(model.is_unused, range(len(model)))) or not any(map(model.is_byte, range(len(model)))):
            raise ValueError("only models with byte fallback and without unused pieces are supported")
        self.pieces = {model.id_to_piece(i): (-model.get_score(i), i) for i in range(len(model)) if not special[i]}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surfaces = pa.array(map(self._surface, range(len(model))), pa.binary())
        if any(regex.search(_BORDER, piece) for piece in self.pieces):
            raise ValueError("only models whose pieces keep words, and letters and other characters, apart are supported")
        self.merged = Remembered(self.merge, _REMEMBER)
        self.words = Remembered(self._encode_word, _REMEMBER)
        self.unchecked: dict[str, list[int]] = {}

    def _surface(self, token: int) -> bytes:
        if self.library.is_byte(token):
            return bytes([self.byte_ids.index(token)])
        if self.library.is_unknown(token):
            return _UNKNOWN.encode()
        return b"" if self.library.is_control(token) else self.library.id_to_piece(token).replace(SPACE, " ").encode()

    def merge(self, text: str) -> list[int]:
        """Ids of a normalised text, merged best pair first."""
        pieces, symbols = self.pieces, list(text)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda = []
        for left, pair in enumerate(map("".join, zip(symbols, symbols[1:]))):
            if pair in pieces:
                agenda.append((pieces[pair][0], left, left + 1, pair))
        heapify(agenda)
        while agenda:
            _, left, right, merged = heappop(agenda)
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != len(merged):
                continue
            symbols[left], symbols[right] = merged, ""
            follower = after[left] = after[right]
            if follower < len(symbols):
                before[follower] = left
                pair = merged + symbols[follower]
                if pair in pieces:
                    heappush(agenda, (pieces[pair][0], left, follower, pair))
            if before[left] >= 0:
                pair = symbols[before[left]] + merged
                if pair in pieces:
                    heappush(agenda, (pieces[pair][0], before[left], left, pair))
        ids = []
        for symbol in filter(None, symbols):
            if symbol in pieces:
                ids.append(pieces[symbol][1])
            else:
                ids += map(self.byte_ids.__getitem__, symbol.encode())
        return ids

    def _encode_parts(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.merged.__getitem__, _PARTS.findall(text))))

    def _encode_word(self, word: str) -> list[int]:
        ids = self.unchecked[word] = self._encode_parts(SPACE + word)
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without begin or end ids."""
        text = self.library.normalize(text)
        first, *words = text.split(SPACE)
        if first or "" in words:  # marks in a row merge with each other
            ids = self.unchecked[text.removeprefix(SPACE)] = self._encode_parts(text)
            return ids
        return list(chain.from_iterable(map(self.words.__getitem__, words)))

    def check(self) -> None:
        """Compare what was encoded since the last check, each word once, with the sentencepiece library."""
        for text, ids in zip(self.unchecked, self.library.encode(list(self.unchecked), num_threads=1)):
            if self.unchecked[text] != ids:
                raise ValueError(f"the sentencepiece library encodes {text!r} otherwise")
        self.unchecked.clear()

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids; bytes that form no character become U+FFFD."""
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.surfaces.take(ids.values)), b"")
        return [t.removeprefix(b" ").decode("utf-8", "callsight-each-byte") for t in joined.to_pylist()]


@lru_cache(maxsize=2)
def load_pieces(path: str) -> AgendaEncoder:
    return AgendaEncoder(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids array<int>, decoded string) of every row.

    ``model`` is the path of a SentencePiece model on every executor. The words that are new in a
    batch are encoded by the sentencepiece library too; a difference is an error. A null
    or empty text has no ids and decodes to an empty text.
    """
    limit_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_pieces(model)
        for batch in batches:
            ids = pa.array([encoder.encode(t or "") for t in batch.column(1).to_pylist()], pa.list_(pa.int32()))
            encoder.check()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), ids, pa.array(encoder.decode(ids), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
