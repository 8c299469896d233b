"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["posting_history", "posting_current", "feed_responses", "history_csv_records", "job_boards"]


def norm(v):
    if v is None:
        return "<NULL>"
    if isinstance(v, float):
        return "<NULL>" if math.isnan(v) else f"{v:.9g}"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return str(v)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def multiset(rows):
    return sorted(tuple(norm(v) for v in r) for r in rows)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def pin_as_of(sql: str, as_of: str) -> str:
    """Reference SQL uses current_date as the reporting date; pin it."""
    return sql.replace("current_date", f"DATE '{as_of}'")
