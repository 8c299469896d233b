"""Date arithmetic shared by the reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

AsOf = "_dt.date | str | Column | None"


def as_of_column(as_of: _dt.date | str | Column | None = None) -> Column:
    """The reporting date as a Column: a given date, or today when None.

    Reports that speak of "open" or backfill missing dates depend on this
    date, so callers who need repeatable results pass it explicitly.
    """
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def month_start(d: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(d, "month")


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from `earlier` to `later` (0 on the same day)."""
    return F.datediff(later, earlier)


def round_half_away(x: Column) -> Column:
    """Round to the nearest integer, halves away from zero (2.5 gives 3)."""
    return F.round(x, 0).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_add(F.lit(_dt.date(1970, 1, 1)), F.floor(F.unix_seconds(ts) / 86400).cast("int"))
