"""Language identification by mixture inference.

Each language has a model of byte trigrams, learned from labelled documents. A document
is a mixture: expectation-maximisation finds the share of each language that explains its
trigrams best. A language stays in the set only if leaving it out lowers the log-likelihood
by more than a penalty that grows with the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.llm.tables import limit_batches

UNKNOWN = "und"
CELLS = 1 << 16
SPAN = 48  # trigrams that are taken to come from one language together
STEPS = 8
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each trigram cell in each language, languages in order of name."""

    names: list[str]
    scores: np.ndarray  # languages x CELLS


def trigram_cells(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all texts' trigrams, one after the other, and where each text starts.

    Texts are lower-cased and have a space added at either end, so that each gives one trigram or more.
    """
    coded = [f" {t.lower()} ".encode("utf-8", "surrogatepass") for t in texts]
    coded = [c if len(c) > 2 else b"   " for c in coded]
    raw = np.frombuffer(b"".join(coded), np.uint8).astype(np.uint32)
    cells = ((raw[:-2] * 0x9E3779B1 + raw[1:-1] * 0x85EBCA6B + raw[2:] * 0xC2B2AE35) >> 16).astype(np.uint16)
    sizes = np.array([len(c) for c in coded])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    inside = np.ones(len(raw), bool)
    inside[starts + sizes - 1] = inside[starts + sizes - 2] = False  # these reach into the next text
    return cells[inside[: len(cells)]], np.concatenate([[0], np.cumsum(sizes - 2)])


def train(docs: DataFrame, per_language: int = 2000) -> LanguageModel:
    """Learn from rows with a text and a lang: all of a language, or about ``per_language`` documents
    of a larger one, those with the smallest hashes of doc_id."""
    limit_batches(docs.sparkSession)
    labelled = docs.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count().collect()  # one row per language
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], per_language / r["count"])))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.where(place < F.try_element_at(share, F.col("lang"))) if sizes else labelled

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            cells, starts = trigram_cells(batch.column(1).to_pylist())
            of = np.repeat(langs, np.diff(starts))
            for lang in set(langs):
                totals[lang] = totals.get(lang, 0) + np.bincount(cells[of == lang], minlength=CELLS)
        for lang, n in totals.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(n[at])], ["lang", "cell", "n"])

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, cell long, n long")
    rows = counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["lang"].unique())
    table = np.full((len(names), CELLS), 0.1)
    for k, name in enumerate(names):
        own = rows[rows["lang"] == name]
        table[k, own["cell"]] += own["n"]
    return LanguageModel(names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32) if names else table)


def language_shares(model: LanguageModel, texts: list[str], penalty: float = 2.0) -> np.ndarray:
    """Share of each language in each text (rows sum to 1)."""
    cells, starts = trigram_cells(texts)
    sizes = np.diff(starts)
    spans = -(-sizes // SPAN)
    first = np.concatenate([[0], np.cumsum(spans)])
    of = np.repeat(np.arange(len(texts)), spans)
    at = starts[of] + SPAN * (np.arange(len(of)) - first[of])
    fit = np.stack([np.add.reduceat(scores[cells], at, dtype=np.float64) for scores in model.scores], axis=1)
    weight = np.minimum(starts[of + 1] - at, SPAN).astype(np.float64)
    top = fit.max(axis=1)
    likely = np.exp(np.maximum(fit - top[:, None], -200))

    def mixture(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares over the allowed languages and the log-likelihood, for all texts at once."""
        share = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(STEPS):
            part = share[of] * likely
            part *= (weight / np.maximum(part.sum(axis=1), 1e-300))[:, None]
            share = np.add.reduceat(part, first[:-1], axis=0) / sizes[:, None]
            share = np.where(allowed, np.maximum(share, 1e-12), 0)
            share /= share.sum(axis=1, keepdims=True)
        fitted = np.log(np.maximum((share[of] * likely).sum(axis=1), 1e-300)) + top
        return share, np.add.reduceat(fitted, first[:-1])

    allowed = np.ones((len(texts), len(model.names)), bool)
    share, fitted = mixture(allowed)
    cost = penalty * np.log(sizes + 1)
    rows = np.arange(len(texts))
    for _ in range(len(model.names) - 1):
        fewer = allowed.copy()
        fewer[rows, np.where(allowed, share, np.inf).argmin(axis=1)] = False
        fewer = np.where(fewer.any(axis=1, keepdims=True), fewer, allowed)
        new_share, new_fitted = mixture(fewer)
        simpler = new_fitted + cost >= fitted
        if not (simpler & (fewer != allowed).any(axis=1)).any():
            break
        allowed = np.where(simpler[:, None], fewer, allowed)
        share = np.where(simpler[:, None], new_share, share)
        fitted = np.where(simpler, new_fitted, fitted)
    return share


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, languages) of every row.

    ``lang_pred`` is the language with the largest share (of equal ones the first by name) and ``score``
    that share; ``languages`` holds all languages found and their shares. A null text, one
    without letters, or any text if nothing was learned gives ``und`` with score 0.
    """
    limit_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            known = [i for i, t in enumerate(texts) if model.names and t and _LETTER.search(t)]
            names, scores, found = [UNKNOWN] * len(texts), np.zeros(len(texts)), [[] for _ in texts]
            if known:
                shares = language_shares(model, [texts[i] for i in known])
                for i, row, best in zip(known, shares, shares.argmax(axis=1)):
                    names[i], scores[i] = model.names[best], min(row[best], 1.0)
                    found[i] = [(name, float(s)) for name, s in zip(model.names, row) if s > 0]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names), pa.array(scores), pa.array(found, pa.map_(pa.string(), pa.float64()))],
                ["doc_id", "lang_pred", "score", "languages"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, languages map<string, double>")
