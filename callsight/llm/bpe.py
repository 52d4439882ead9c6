"""Byte-pair encoding by dynamic programming over prefixes.

The encoding of a text is the one sequence of tokens in which every two neighbours are
compatible, that is, in which merging would never have joined symbols across their
border. Therefore each prefix of a word has exactly one possible last token. An automaton
with suffix links reports all tokens that end at a position; the one that is compatible with the last
token of the prefix before it is stored, and following these back gives the encoding.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from callsight.llm.tables import limit_batches

LATIN_END = "\u0250"
_WORD_END = "\n"  # never a byte symbol
_REMEMBER = 400_000
# Python's str.split also cuts at these four, which no tokenizer takes for white space.
_SEPARATOR = re.compile("[\x1c-\x1f]")
_CHUNK = re.compile("(?:[\x1c-\x1f]|\\S)+")


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte: itself, or the next free one from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    free = iter(range(256, 512))
    return {b: chr(b) if b in plain else chr(next(free)) for b in range(256)}


_SYMBOLS = byte_symbols()


def byte_text(text: str) -> str:
    """A text's UTF-8 bytes as byte symbols."""
    return text.encode("utf-8").decode("latin-1").translate(_SYMBOLS)


class Remembered(dict):
    """Results of a function by key; the first ``limit`` of them are kept."""

    def __init__(self, compute: Callable, limit: int = _REMEMBER):
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        found = self.compute(key)
        if len(self) < self.limit:
            self[key] = found
        return found


class PrefixEncoder:
    """Encoder and decoder for a lower-casing BPE tokenizer with word ends.

    Reads the vocabulary, merges, word-end mark, split pattern and special tokens from a
    tokenizer definition in JSON. Its special tokens are found in the text as they stand.
    """

    def __init__(self, definition: dict):
        model = definition["model"]
        self.suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        names = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            merged = model["vocab"][left + right]
            key = (model["vocab"][left], model["vocab"][right])
            self.merge_rank[key] = rank
            self.made_of[merged] = (*key, rank)
        self.automaton = ahocorasick.Automaton()
        for token, i in model["vocab"].items():
            if token not in self.special and self._reachable(i):
                symbols = token.removesuffix(self.suffix) + _WORD_END if token.endswith(self.suffix) else token
                self.automaton.add_word(symbols, (i, len(symbols)))
        self.automaton.make_automaton()
        split = next(p["pattern"]["Regex"] for p in definition["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split)
        self.library = Tokenizer.from_str(json.dumps(definition))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.agreed: dict[int, bool] = {}
        self.known = Remembered(self._encode_chunk)

    def _reachable(self, token: int) -> bool:
        """Whether merging the token's own symbols gives the token."""
        if token not in self.made_of:
            return True
        left, right, rank = self.made_of[token]
        return self._reachable(left) and self._reachable(right) and self._apart(left, right, rank)

    def _apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether no merge before time ``until`` joins symbols across the border of two tokens.

        Goes back in time: undoes the later of the two merges that made the tokens at the
        border, and asks each time whether the pair seen there would have merged before.
        Of equal merges the left one comes first.
        """
        while True:
            if self.merge_rank.get((left, right), until) < until:
                return False
            made_left, made_right = self.made_of.get(left), self.made_of.get(right)
            if made_left is None and made_right is None:
                return True
            if made_right is None or made_left is not None and made_left[2] > made_right[2]:
                left, until = made_left[1], made_left[2]
            else:
                right, until = made_right[0], made_right[2] + 1

    def encode_symbols(self, word: str) -> list[int]:
        """Ids of one word, given as byte symbols."""
        text = word + _WORD_END
        last, starts = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        agreed = self.agreed
        for end, (token, length) in self.automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            start = end - length
            if start:
                before = last[start]
                if before < 0:
                    continue
                pair = before << 32 | token
                fits = agreed.get(pair)
                if fits is None:
                    fits = agreed[pair] = self._apart(before, token)
                if not fits:
                    continue
            last[end], starts[end] = token, start
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at = starts[at]
        ids.reverse()
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        parts = self.specials.split(text) if self.specials and any(s in text for s in self.special) else [text]
        found = []
        for part in parts:
            if part in self.special:
                found.append(np.array([self.special[part]], "<i4").tobytes())
            else:
                part = part.lower() if part.isascii() else part
                found += map(self.known.__getitem__, _CHUNK.findall(part) if _SEPARATOR.search(part) else part.split())
        if len(self.agreed) > 4 * _REMEMBER:
            self.agreed.clear()
        return np.frombuffer(b"".join(found), "<i4")

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a run of characters without white space.

        Up to U+024F, lower-casing and the split pattern need no Unicode tables of a certain version;
        other characters are normalised and split by the tokenizer's own.
        """
        if max(chunk) < LATIN_END:
            chunk = chunk.lower()
            words = map(byte_text, [chunk] if chunk.isalpha() else self.words.findall(chunk))
        else:
            words = [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(chunk))]
        return array("i", [i for w in words for i in self.encode_symbols(w)]).tobytes()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Each list's tokens with a space between them, special tokens included."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values)), " ")


def list_array(rows: list[np.ndarray]) -> pa.ListArray:
    """Arrow lists of 32-bit integers."""
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))


@lru_cache(maxsize=2)
def load_encoder(path: str) -> PrefixEncoder:
    with open(path, encoding="utf-8") as f:
        return PrefixEncoder(json.load(f))


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids array<int>, decoded string) of every row.

    ``tokenizer`` is the path of a tokenizer definition on every executor. A null or empty
    text, or one of white space only, has no ids and decodes to an empty text.
    """
    limit_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            ids = list_array([encoder.encode(t or "") for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, encoder.decode(ids)], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
