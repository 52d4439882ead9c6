"""Stored tables kept up to date with the vendor's deliveries.

A delivery is a catalog of raw tables in which every call comes whole. Its calls are reduced to rows of
the stored tables, and these are merged by key: only the parts of a table that the delivery touches are
written again, and nothing is read from calls delivered earlier.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.operators import heatmap, relations, reviews, topics
from callsight.sources.catalog import Catalog
from callsight.stored import MergedTable, StoredTables


class KeptTable(NamedTuple):
    """How a stored table is made from a delivery and how its stored rows read."""

    merged: MergedTable
    states: Callable[[Catalog], DataFrame]
    rows: Callable[[DataFrame], DataFrame]


KEPT = [
    KeptTable(MergedTable("company_documents", ["docid", "uri"], DataFrame.distinct), relations.company_documents, lambda rows: rows),
    KeptTable(MergedTable("heatmap_base_cells", heatmap.CELL_KEY, heatmap.merge_cells), heatmap.cell_states, heatmap.cell_means),
    KeptTable(reviews.MERGED_REVIEWS, lambda cat: reviews.review_states(cat.table("sentence_reviews")), reviews.current_reviews),
    KeptTable(MergedTable("daily_topic_mentions", ["date", "name"], topics.merge_mentions), topics.daily_mentions, lambda rows: rows),
    KeptTable(MergedTable("topic_cells", topics.CELL_KEY, topics.merge_cells), topics.topic_cells, lambda rows: rows),
]


def take_in(tables: StoredTables, delivery: Catalog, name: str, kept: list[KeptTable] = KEPT) -> None:
    """Bring stored tables up to date with a delivery; one taken in before under this name changes nothing."""
    for table in kept:
        if not tables.holds(table.merged.name, name):
            tables.merge(table.merged, table.states(delivery), name)


def with_stored(cat: Catalog, tables: StoredTables) -> Catalog:
    """``cat`` with the stored company relation and topic cells, which topic trends then read instead of the raw tables."""
    for name in ("company_documents", "topic_cells"):
        cat = cat.with_table(name, stored_rows(tables, name))
    return cat


def stored_rows(tables: StoredTables, name: str) -> DataFrame:
    """A stored table by its name, as later jobs read it."""
    kept = next(k for k in KEPT if k.merged.name == name)
    stored = tables.read(name)
    if stored is None:
        raise ValueError(f"no delivery has been taken in for {name}")
    return kept.rows(stored)


def changed_rows(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``after`` whose key stands in ``before`` with other values."""
    values = [c for c in before.columns if c not in keys]
    if not values:
        return after.limit(0)
    old = before.select(*[F.col(k).alias(f"old_{k}") for k in keys], F.struct(*values).alias("old"))
    same_key = [F.col(k).eqNullSafe(F.col(f"old_{k}")) for k in keys]
    return after.join(old, same_key).where(~F.struct(*values).eqNullSafe(F.col("old"))).select(after.columns)
