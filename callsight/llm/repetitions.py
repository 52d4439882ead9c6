"""Periodic runs in texts: stretches of words that repeat with a period at least twice.

Words that cannot be in a run are set aside. The others of a batch of texts are compressed by Re-Pair: pairs of neighbouring symbols that occur more
than once become a symbol of their own, frequent pairs first, until none repeats; what is left of each
text is then paired off as it stands. Every run of words crosses the border between the two parts of some
symbol. So runs are searched once for each symbol, around that border, and then carried
over to all places where the symbol stands. Pieces of longer runs are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from callsight.llm.tables import limit_batches

LEAST = 12  # words in a run
_GRAM = 3  # of two stretches with at least 6 equal words around a border, one side has 3
_SLICE = 1 << 20
_PRIMES = (2147483629, 2147483647)
_BASES = (1103515245, 1664525013)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs by text, start and period; ends are exclusive."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


class _Symbols(NamedTuple):
    """Symbols made in one pass: where each first stands, where its second part begins and where it
    ends; and all places of symbols, with the number of the symbol at each."""

    start: np.ndarray
    border: np.ndarray
    end: np.ndarray
    places: np.ndarray
    which: np.ndarray


def pair_symbols(words: np.ndarray, texts: np.ndarray) -> Iterator[_Symbols]:
    """Compress the texts (numbers of words, and the text of each) pass by pass."""
    symbols, starts = words.astype(np.int64), np.arange(len(words) + 1)
    unsure = np.ones(len(words) - 1, bool)  # pairs that may occur elsewhere too
    while True:
        joined = texts[1:] == texts[:-1]
        if not joined.any():
            return
        looked = np.flatnonzero(unsure & joined)
        pairs = symbols[looked] * (symbols.max() + 1) + symbols[looked + 1]
        _, pair, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) and counts.max() > 1:
            unsure[looked] = counts[pair] > 1
            chosen = _frequent(joined & (symbols[1:] == symbols[:-1]), looked, pair, counts)
            at, pair = looked[chosen], pair[chosen]
            begin = np.full(len(counts), -1)
            begin[pair[::-1]] = at[::-1]  # the first place is written last
            which = np.cumsum(begin >= 0)[pair] - 1
            begin = begin[begin >= 0]
        else:
            unsure[:] = False
            begin = at = np.flatnonzero(joined & ~_odd_in_stretch(joined))
            which = np.arange(len(at))
        yield _Symbols(starts[begin], starts[begin + 1], starts[begin + 2], starts[at], which)
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        new = np.zeros(len(symbols), bool)
        new[at] = len(begin) < len(at)
        symbols[at] = symbols.max() + 1 + which
        symbols, texts, new = symbols[left], texts[left], new[left]
        starts = starts[np.append(left, True)]
        unsure = np.append(unsure, False)[left][:-1] | new[1:] | new[:-1]
        # Small numbers again, so that a pair fits in 64 bits.
        used = np.zeros(symbols.max() + 1, bool)
        used[symbols] = True
        symbols = (np.cumsum(used) - 1)[symbols]


def _odd_in_stretch(same: np.ndarray) -> np.ndarray:
    """Which pairs have an odd place in their stretch, a pair being the same as the one before or not."""
    new = np.flatnonzero(~np.append(False, same[:-1]))
    return (np.arange(len(same)) - np.repeat(new, np.diff(np.append(new, len(same))))) % 2 == 1


def _frequent(doubled: np.ndarray, looked: np.ndarray, pair: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which of the places ``looked`` at hold a repeated pair that is more frequent than those it overlaps.

    ``doubled`` tells for every place whether its pair is twice the same symbol.
    """
    # The class of frequency, then a fixed shuffle: chains of ever more frequent pairs stay short.
    shuffled = (np.arange(1, len(counts) + 1, dtype=np.uint64) * _MIX) >> np.uint64(8)
    order = np.where(counts > 1, (np.frexp(counts)[1].astype(np.uint64) << np.uint64(57)) | shuffled, 0)
    rank = np.zeros(len(doubled) + 2, np.uint64)  # one place on, so that the first has a neighbour
    rank[looked + 1] = order[pair]
    # In a stretch of one symbol only every second pair counts.
    rank[1:-1][doubled & _odd_in_stretch(doubled)] = 0
    own = rank[looked + 1]
    return (own > 0) & (own > rank[looked]) & (own > rank[looked + 2])


class _Matcher:
    """Lengths of equal stretches of words, by prefix hashes and binary search."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.powers, self.sums = [], []
        for prime, base in zip(_PRIMES, _BASES):
            power = np.ones(len(words) + 1, np.uint64)
            have, step = 1, base
            while have < len(power):  # doubling: base^(have + i) = base^have * base^i
                more = min(have, len(power) - have)
                power[have: have + more] = power[:more] * np.uint64(step) % np.uint64(prime)
                have, step = have + more, step * step % prime
            sums = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(power[:-1] * (words.astype(np.uint64) + np.uint64(1)) % np.uint64(prime), out=sums[1:])
            self.powers.append(power)
            self.sums.append(sums % np.uint64(prime))

    def _equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from a on, and from b > a on, have equal hashes."""
        same = np.ones(len(a), bool)
        for prime, power, sums in zip(map(np.uint64, _PRIMES), self.powers, self.sums):
            left, right = sums[a + size] + prime - sums[a], sums[b + size] + prime - sums[b]
            same &= left % prime * power[b - a] % prime == right % prime
        return same

    def ahead(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words from a on equal those from b on, up to ``most``."""
        low, high = np.zeros_like(most), most
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self._equal(a, b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def behind(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words before a equal those before b, up to ``most``."""
        low, high = np.zeros_like(most), most
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self._equal(a - middle, b - middle, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers start, start + 1, ... of each range, and the range of each."""
    which = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[which], which


def _crossing(grams: np.ndarray, matcher: _Matcher, start: np.ndarray, border: np.ndarray, end: np.ndarray,
              ) -> tuple[np.ndarray, Runs]:
    """Runs in each symbol's words that reach over its border: (number of the symbol, runs).

    A run of period q with q words after the border has words that agree with those q later, right before
    and after the border; one with q words before it has words that agree with those q earlier.
    """
    found = []
    for sign, room in ((1, end - border), (-1, border - start)):
        period, which = _ranges(np.ones_like(room), room)
        middle = border[which]
        other = middle + sign * period
        near = (grams[middle] == grams[other]) | (grams[np.maximum(middle - _GRAM, 0)] == grams[np.maximum(other - _GRAM, 0)])
        which, period = which[near], period[near]
        a = border[which] - (sign < 0) * period
        b = a + period
        first = a - matcher.behind(a, b, a - start[which])
        last = b + matcher.ahead(a, b, end[which] - b)
        long = last - first >= np.maximum(LEAST, 2 * period)
        found.append((which[long], first[long], last[long], period[long]))
    which, first, last, period = map(np.concatenate, zip(*found))
    # A run also has the multiples of its period: keep the smallest.
    order = np.lexsort((period, last, first, which))
    which, first, last, period = which[order], first[order], last[order], period[order]
    new = np.ones(len(which), bool)
    new[1:] = (which[1:] != which[:-1]) | (first[1:] != first[:-1]) | (last[1:] != last[:-1])
    return which[new], Runs(first[new], last[new], period[new])


def _repeating(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words that may be in a run, and the number of the stretch each is in.

    Every word of a run occurs again in it, so none reaches over a word that its text has once.
    What is left between such words is looked at again as long as that sets much aside.
    """
    at, stretch = np.arange(len(words)), texts
    while True:
        before = len(at)
        _, word, counts = np.unique(stretch * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)
        again = counts[word] > 1
        at, stretch = at[again], stretch[again]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(stretch) != 0)
        stretch = np.cumsum(new) - 1
        long = (np.bincount(stretch) >= LEAST)[stretch]
        at, stretch = at[long], stretch[long]
        if len(at) > before / 2 or not len(at):
            return at, stretch


def find_runs(words: np.ndarray, texts: np.ndarray) -> Runs:
    """All maximal runs of at least LEAST words and two periods, by start and period.

    ``words`` are the numbers of the words of all texts, one text after the other, ``texts``
    the number of each word's text. No run reaches over the end of a text.
    """
    if len(words) < LEAST:
        return Runs(*(np.zeros(0, np.int64) for _ in range(3)))
    words = np.asarray(words, np.int64)
    place, texts = _repeating(words, texts)
    words = words[place]
    if not len(words):
        return find_runs(words, texts)
    padded = np.concatenate([words, np.full(_GRAM, -1)])
    grams = np.unique(padded[:-1] * (words.max() + 2) + padded[1:], return_inverse=True)[1]
    grams = grams[:-1] * (words.max() + 2) + padded[2:]
    matcher = _Matcher(words)
    found = []
    for made in pair_symbols(words, texts):
        large = np.flatnonzero(made.end - made.start >= LEAST)
        wanted = np.flatnonzero((made.end - made.start >= LEAST)[made.which])
        wanted = wanted[np.argsort(made.which[wanted], kind="stable")]
        bounds = np.searchsorted(made.which[wanted], np.arange(len(made.start) + 1))
        parts = np.cumsum(made.end[large] - made.start[large]) // _SLICE
        for some in np.split(large, np.flatnonzero(np.diff(parts)) + 1):
            if not len(some):
                continue
            which, runs = _crossing(grams, matcher, made.start[some], made.border[some], made.end[some])
            symbol = some[which]
            at, run = _ranges(bounds[symbol], bounds[symbol + 1] - bounds[symbol])
            moved = made.places[wanted[at]] - made.start[symbol[run]]
            found.append((runs.start[run] + moved, runs.end[run] + moved, runs.period[run]))
    if not found:
        return find_runs(words[:0], texts[:0])
    start, end, period = map(np.concatenate, zip(*found))
    # A piece of a run lies within a longer one of the same period.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * (len(words) + 1))
    whole = np.ones(len(start), bool)
    whole[1:] = reach[1:] > reach[:-1]
    start, end, period = start[whole], end[whole], period[whole]
    for s, e, q in zip(start, end, period):
        if not np.array_equal(words[s: e - q], words[s + q: e]):
            raise ArithmeticError("two different stretches of words have equal hashes")
    order = np.lexsort((period, start))
    return Runs(place[start[order]], place[end[order] - 1] + 1, period[order])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs array<start, length, period>, collapsed string) of every row.

    Words are separated by ASCII white space and numbered from 0. Runs come by start, then period;
    ``collapsed`` is the text with one period left of each run and one space between words. A
    null or empty text has no runs and stays empty. Memory grows with the longest text.
    """
    limit_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.ascii_trim_whitespace(batch.column(1))
            split = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), None, texts))
            sizes = pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            first = np.cumsum(sizes) - sizes
            said = split.flatten()
            words = said.dictionary_encode().indices.to_numpy()
            runs = find_runs(words, np.repeat(np.arange(len(sizes)), sizes))
            covered = np.zeros(len(words) + 1, np.int64)
            np.add.at(covered, runs.start + runs.period, 1)
            np.add.at(covered, runs.end, -1)
            kept = np.cumsum(covered)[:-1] == 0
            text = np.searchsorted(first, runs.start, side="right") - 1
            fields = [runs.start - first[text], runs.end - runs.start, runs.period]
            found = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(text, np.arange(len(sizes) + 1)).astype(np.int32)),
                pa.StructArray.from_arrays(list(map(pa.array, fields)), ["start", "length", "period"]))
            n_kept = np.append(0, np.cumsum(kept))[np.append(first, len(words))]
            left = pa.ListArray.from_arrays(pa.array(n_kept, pa.int32()), said.filter(pa.array(kept)))
            collapsed = pc.binary_join(left, " ").cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), found, collapsed], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
