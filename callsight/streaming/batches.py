"""Tables that grow batch by batch and stay right when a write stops half-way.

Every write goes to a folder of its own, ``data/batch=<n>/attempt=<id>``. Only when it is complete
does a one-row file in ``commits`` name it, and readers see named writes alone: a broken
write is never read, and a batch written again after a restart counts once. Nothing is
replaced or removed. Now and then all batches so far are folded into one, from which
readers then start. One job at a time may write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = "batch long, attempt string, folded boolean"


class BatchTable:
    """The table under ``path`` with columns ``schema``.

    ``fold`` turns all rows so far (with their ``batch`` number) into fewer rows that mean the same; it is
    applied after every ``fold_every``-th batch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 fold: Callable[[DataFrame], DataFrame], fold_every: int = 100):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.fold = fold
        self.fold_every = fold_every

    def _stored(self, name: str, schema: T.StructType | str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def commits(self) -> DataFrame:
        """(batch, attempt, folded) of every complete write."""
        return self._stored("commits", _COMMITS)

    def next_batch(self) -> int:
        return self.commits().agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]

    def append(self, rows: DataFrame, batch: int) -> None:
        """Add a batch; adding it again under the same number changes nothing."""
        self._write(rows, batch, folded=False)
        if (batch + 1) % self.fold_every == 0:
            self._write(self.fold(self.read()), batch, folded=True)

    def _write(self, rows: DataFrame, batch: int, folded: bool) -> None:
        attempt = f"a{uuid.uuid4().hex}"
        rows.select(self.schema.fieldNames()).write.parquet(f"{self.path}/data/batch={batch}/attempt={attempt}")
        commit = self.spark.range(0, 1, 1, 1).select(
            F.lit(batch).cast("long").alias("batch"), F.lit(attempt).alias("attempt"), F.lit(folded).alias("folded"))
        commit.write.mode("append").parquet(f"{self.path}/commits")

    def read(self) -> DataFrame:
        """All rows, each batch once, with their ``batch`` number."""
        commits = self.commits()
        start = commits.where("folded").agg(F.max("batch")).first()[0] or 0
        chosen = (
            commits.where(F.col("batch") >= start)
            .groupBy("batch").agg(F.max(F.struct("folded", "attempt")).alias("last")).select("batch", "last.attempt")
        )
        stored = T.StructType([*self.schema, T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
        rows = self._stored("data", stored).where(F.col("batch") >= start)
        return rows.join(chosen, ["batch", "attempt"], "left_semi").select(*self.schema.fieldNames(), "batch")
