"""The mention rank equals the stationary shares of the reader's walk, worked out with a dense matrix."""

import numpy as np
import pytest

from callsight.operators.mentions import company_mention_rank
from callsight.sources.catalog import Catalog
from callsight.sources.schemas import SCHEMAS

# Made-up calls: docid, representing company, mentioned companies.
CALLS = [(1, "a", "bc"), (2, "a", "b"), (3, "b", "ca"), (4, "c", "c"), (5, "d", "abc"), (6, "d", "c"), (7, "e", "")]


def _catalog(spark, calls):
    rels = [(d, ord(c), "LINKER_V2", p) for d, a, ms in calls
            for c, p in [(a, "isCorporateRepresentative"), *((m, "mentions") for m in ms)]]
    ents = [(d, ord(c), label, c) for d, a, ms in calls for c in {a, *ms} for label in ("x", "y")]
    return Catalog(spark, "/nonexistent", {
        "relationships": spark.createDataFrame(rels * 2, SCHEMAS["relationships"]),
        "doc_entities": spark.createDataFrame(ents, SCHEMAS["doc_entities"])})


def test_scores(spark):
    names, n = "abcd", 4
    weight = np.zeros((n, n))
    for _, a, mentioned in CALLS[:-1]:
        for m in mentioned:
            weight[names.index(a), names.index(m)] += a != m
    totals = weight.sum(axis=1, keepdims=True)
    walk = 0.85 * np.where(totals > 0, weight / np.maximum(totals, 1), 1 / n) + 0.15 / n
    shares = np.linalg.matrix_power(walk, 500)[0]
    got = {r["uri"]: (r["n_calls"], r["score"]) for r in company_mention_rank(_catalog(spark, CALLS)).collect()}
    assert {k: v[0] for k, v in got.items()} == {"a": 2, "b": 3, "c": 4, "d": 0}
    assert [got[c][1] for c in names] == pytest.approx(shares, abs=1e-9)


def test_no_mentions(spark):
    assert company_mention_rank(_catalog(spark, [(7, "e", "e")])).collect() == []


def test_steps_send_nothing_through_the_driver(spark, monkeypatch, capsys):
    plans = []
    keep = type(spark.range(1)).checkpoint

    def seen(self, *args):
        self.explain()
        plans.append(capsys.readouterr().out)
        return keep(self, *args)

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", seen)
    company_mention_rank(_catalog(spark, CALLS)).collect()
    assert plans and not any("Broadcast" in plan for plan in plans)
