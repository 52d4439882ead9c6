"""Date helpers: explicit reference instants, trailing windows and period labels.

Call times are timestamps without time zone, so every reference instant is built as
TIMESTAMP_NTZ and no result depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsight.functions.text import col_of


def _text(value: str | _dt.datetime | _dt.date) -> str:
    if isinstance(value, _dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, _dt.date):
        return value.strftime("%Y-%m-%d 00:00:00")
    return str(value)


def ts_literal(value: str | _dt.datetime | _dt.date) -> Column:
    """A TIMESTAMP_NTZ literal from text or a naive datetime."""
    return F.to_timestamp_ntz(F.lit(_text(value)))


def date_literal(value: str | _dt.date) -> Column:
    return F.to_date(F.lit(str(value)[:10]))


def days_before(as_of: str | _dt.datetime, days: int) -> Column:
    """The instant ``days`` whole days before ``as_of``."""
    return ts_literal(as_of) - F.make_dt_interval(F.lit(int(days)))


def since_midnight(as_of: str | _dt.datetime, days: int) -> Column:
    """The first midnight at or after ``days`` days before ``as_of``.

    A call's date, as midnight, is at or after that instant exactly if its time is at or after this midnight; comparing
    the stored time lets the filter reach the scan.
    """
    instant = days_before(as_of, days)
    day = F.to_date(instant)
    return F.when(midnight(day) == instant, midnight(day)).otherwise(midnight(F.date_add(day, 1)))


def midnight(date_col: Column | str) -> Column:
    """A date as the TIMESTAMP_NTZ of its midnight, for comparison with an instant."""
    return col_of(date_col).cast("timestamp_ntz")


def call_date(ts: Column | str = "docdatetime") -> Column:
    """Calendar date of a call time (null stays null)."""
    return F.to_date(col_of(ts))


def effective_date(doc_ts: Column | str = "docdatetime", collect_ts: Column | str = "collectdatetime") -> Column:
    """Date of the call time, or of the collection time when the call time is missing."""
    return F.to_date(F.coalesce(col_of(doc_ts), col_of(collect_ts)))


def month_label(date_col: Column | str) -> Column:
    """'YYYY-MM'."""
    return F.date_format(col_of(date_col), "yyyy-MM")


def quarter_label(date_col: Column | str) -> Column:
    """'YYYYQn' (e.g. '2021Q3'); null for a null date."""
    d = col_of(date_col)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def quarter_start(date_col: Column | str) -> Column:
    """First day of the calendar quarter."""
    return F.trunc(col_of(date_col), "quarter")
