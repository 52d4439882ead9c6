"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from functools import lru_cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from callsight.sources.schemas import SCHEMAS


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SCHEMAS:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.register("company_documents", company_documents(root))
    return con


@lru_cache
def company_documents(root: str) -> pa.Table:
    """The stored relation (docid, uri), row by row: the uris under which each call's representatives are listed."""
    listed = defaultdict(set)
    for row in pq.read_table(os.path.join(root, "doc_entities.parquet")).to_pylist():
        listed[row["docid"], row["entityid"]].add(row["uri"])
    found = set()
    for row in pq.read_table(os.path.join(root, "relationships.parquet")).to_pylist():
        if (row["model"], row["predicatelabel"]) == ("LINKER_V2", "isCorporateRepresentative"):
            found |= {(row["docid"], uri) for uri in listed.get((row["docid"], row["objectentityid"]), {None})}
    docids, uris = zip(*found) if found else ((), ())
    return pa.table({"docid": pa.array(docids, pa.int64()), "uri": pa.array(uris, pa.string())})


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same(df, sql: str, root: str) -> int:
    """Spark rows == SQL rows as multisets (doubles to 6 places); returns the row count."""
    con = duck(root)
    cols, expected = rows_of_sql(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of_spark(df)
    cg, ce = Counter(got), Counter(expected)
    if cg == ce:
        return len(got)
    # Values on either side of a rounding boundary: match the leftovers with a tolerance.
    missing = sorted((ce - cg).elements(), key=_key)
    extra = sorted((cg - ce).elements(), key=_key)
    if len(missing) == len(extra) and all(_close(a, b) for a, b in zip(missing, extra)):
        return len(got)
    raise AssertionError(f"{len(got)} vs {len(expected)} rows; missing={missing[:5]} extra={extra[:5]}")


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (2, round(v, 4)) for v in row)


def _close(a, b) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-7, abs_tol=2e-6):
                return False
        elif x != y:
            return False
    return True
