"""Catalog: name -> DataFrame over a folder of Parquet tables, read with declared schemas."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from callsight.sources.schemas import SCHEMAS
from callsight.stored import shared_tables, source_files


class Catalog:
    """Resolves table names to DataFrames under one root folder (local path or URI).

    Each table is ``<root>/<name>.parquet`` (a file or a folder of part files) and is
    read with its declared schema, so column types never depend on inference.
    ``overrides`` lets a caller substitute any table with a DataFrame, for example a
    curated copy or a streaming micro-batch.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._overrides: dict[str, DataFrame] = dict(overrides or {})
        self._tables: dict[str, DataFrame] = dict(self._overrides)
        self._stored: dict[str, DataFrame | None] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._tables[name] = reader.parquet(self.path(name))
        return self._tables[name]

    def with_table(self, name: str, df: DataFrame) -> "Catalog":
        """A copy of this catalog where ``name`` resolves to ``df``."""
        tables = dict(self._overrides)
        tables[name] = df
        return Catalog(self.spark, self.root, tables)

    def sql(self, statement: str, **parameters) -> DataFrame:
        """The result of a SQL statement over the catalog's tables, column names in lower case.

        Tables go by their plain names and become temporary views of the session;
        ``:name`` in the statement stands for the parameter of that name.
        """
        for name in {*SCHEMAS, *self._overrides}:
            if re.search(rf"\b{name}\b", statement, re.IGNORECASE):
                self.table(name).createOrReplaceTempView(name)
        found = self.spark.sql(statement, args=parameters)
        return found.toDF(*(c.lower() for c in found.columns))

    def source(self, *names: str) -> str:
        """A digest that changes whenever the files of some tables change."""
        return source_files(self.spark, *map(self.path, names))

    def stored(self, name: str, *made_from: str) -> DataFrame | None:
        """A table that an earlier job stored for all, if the files it was made from are still the same."""
        if not self.spark.conf.get("spark.checkpoint.dir", None) or any(map(self.has_override, made_from)):
            return None
        if name not in self._stored:
            folder = shared_tables(self.spark, self.root).folder(name, lambda: self.source(*made_from))
            self._stored[name] = folder and self.spark.read.parquet(folder)
        return self._stored[name]

    def has_override(self, name: str) -> bool:
        """True when ``name`` was substituted with a DataFrame."""
        return name in self._overrides
