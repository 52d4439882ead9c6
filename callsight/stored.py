"""Tables that a job stores once and later jobs find by name.

A table is kept in parts. An update writes the parts it touches to a new folder, and one small file then
names that folder for all of them: until it is complete readers see the old parts, afterwards
the new ones. Nothing is replaced or removed, so a broken write changes nothing. Every update notes
which source it took in, so that the same source is not taken in twice.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.session import checkpoint_root
from callsight.sinks import store_and_read

PARTS = 64
_COMMITS = "name string, source string, version long, part int, folder string"


class MergedTable(NamedTuple):
    """A table that grows by merging: ``combine`` turns rows that may share a key into one row for each key."""

    name: str
    keys: list[str]
    combine: Callable[[DataFrame], DataFrame]


def source_files(spark: SparkSession, *paths: str) -> str:
    """A digest of the files under some paths: their names, sizes and times of change."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    mark = F.xxhash64("path", "length", "modificationTime")
    return "-".join(map(str, files.agg(F.count("*"), F.sum("length"), F.bit_xor(mark), F.sum(F.shiftright(mark, 32))).first()))


def shared_tables(spark: SparkSession, source_root: str) -> StoredTables:
    """The stored tables that all jobs over ``source_root`` share, under spark.checkpoint.dir."""
    tag = hashlib.sha256(source_root.rstrip("/").encode()).hexdigest()[:16]
    return StoredTables(spark, f"{checkpoint_root(spark).rstrip('/')}/shared/{tag}")


class StoredTables:
    """The stored tables under ``path``. One job at a time may update a table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _commits(self, name: str) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMITS).parquet(f"{self.path}/commits").where(F.col("name") == name)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _COMMITS)

    def _current(self, name: str) -> dict[int, str]:
        """The folder of each part that has rows."""
        latest = self._commits(name).groupBy("part").agg(F.max_by("folder", "version").alias("folder"))
        return {row["part"]: row["folder"] for row in latest.where("folder is not null").collect()}

    def sources(self, name: str) -> DataFrame:
        """The sources that a table has taken in."""
        return self._commits(name).select("source").distinct()

    def holds(self, name: str, source: str) -> bool:
        return not self.sources(name).where(F.col("source") == source).isEmpty()

    def read(self, name: str) -> DataFrame | None:
        """The table as it is now; later updates do not change what was read. None if there is none."""
        folders = self._current(name)
        return self.spark.read.parquet(*sorted(set(folders.values()))) if folders else None

    def _commit(self, name: str, source: str, folders: dict[int, str | None]) -> None:
        version = self._commits(name).agg(F.coalesce(F.max("version") + 1, F.lit(0))).first()[0]
        rows = [(name, source, version, part, folder) for part, folder in folders.items()]
        self.spark.createDataFrame(rows, _COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def put(self, name: str, folder: str, source: str) -> None:
        """Name a folder that is complete now: a table, or a saved model. It takes the place of the one before."""
        self._commit(name, source, {0: folder})

    def folder(self, name: str, source: Callable[[], str]) -> str | None:
        """The folder last stored under a name, if it was made from ``source``; this is asked only if there is one."""
        last = self._commits(name).agg(F.max(F.struct("version", "source", "folder")).alias("last")).first()["last"]
        return last["folder"] if last and last["source"] == source() else None

    def merge(self, table: MergedTable, rows: DataFrame, source: str) -> None:
        """Merge rows into a table by key, rewriting only the parts that they touch.

        A ``source`` that was merged before changes nothing.
        """
        if self.holds(table.name, source):
            return
        part = F.pmod(F.xxhash64(*table.keys), F.lit(PARTS)).cast("int")
        new = store_and_read(rows.withColumn("part", part), f"{table.name}-new")
        touched = [row["part"] for row in new.select("part").distinct().collect()]
        before = self._current(table.name)
        old = [before[p] for p in touched if p in before]
        if old:
            new = new.unionByName(self.spark.read.schema(rows.schema).parquet(*old).withColumn("part", part))
        merged = table.combine(new.drop("part")).withColumn("part", part)
        folder = f"{self.path}/data/{table.name}-{uuid.uuid4().hex}"
        merged.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        # A source without rows is noted too, under a part that does not exist.
        self._commit(table.name, source, {p: f"{folder}/part={p}" for p in touched} or {-1: None})
