"""A table of batches shows complete writes only, each batch once, folded or not."""

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsight.streaming.batches import BatchTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])


def _total(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def _sums(table):
    return {r["k"]: r["n"] for r in _total(table.read()).collect()}


@pytest.mark.parametrize("fold_every", [1, 2, 100])
def test_broken_and_repeated_writes(spark, fold_every):
    path = tempfile.mkdtemp(prefix="batches-")
    table = BatchTable(spark, path, SCHEMA, _total, fold_every)

    def rows(*values):
        return spark.createDataFrame(list(values), SCHEMA)

    assert _sums(table) == {}
    # Left by a first write that stopped after some of its files were in place.
    rows(("a", 1)).write.parquet(f"{path}/data/batch=0/attempt=zzz")
    assert _sums(table) == {}
    table.append(rows(("a", 1), ("b", 2)), 0)
    table.append(rows(), 1)
    table.append(rows(("a", 10)), 2)
    table.append(rows(("a", 10)), 2)  # replayed after a restart
    # Left by a replay of an earlier batch and by a new batch, neither complete.
    rows(("b", 2)).write.parquet(f"{path}/data/batch=0/attempt=zzzz")
    rows(("b", 50)).write.parquet(f"{path}/data/batch=3/attempt=zzz")
    assert _sums(table) == {"a": 11, "b": 2}
    table.append(rows(("b", 50), ("c", 5)), 3)
    assert _sums(table) == {"a": 11, "b": 52, "c": 5}


def test_write_that_stops_before_its_commit(spark, monkeypatch):
    table = BatchTable(spark, tempfile.mkdtemp(prefix="batches-"), SCHEMA, _total)
    rows = spark.createDataFrame([("a", 1)], SCHEMA)
    with monkeypatch.context() as broken:
        broken.setattr(spark, "range", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.append(rows, 0)
    assert _sums(table) == {}
    table.append(rows, 0)
    assert _sums(table) == {"a": 1}
