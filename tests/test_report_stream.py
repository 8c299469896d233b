"""Streamed gold reports: late, repeated and restarted input against the reports over all rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from helpers import duck_rows, multiset, pin_as_of, rows_of
from hirelake.schema import POSTING_SCHEMA
from hirelake.streaming import report_stream
from hirelake.streaming.report_stream import GOLD_REPORTS_SQL

AS_OF = "2026-03-15"


def land(spark, folder, table, rows):
    df = spark.createDataFrame(rows, POSTING_SCHEMA).coalesce(1)
    df.write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


def posting(job, opened=None, closed=None, department="Sales"):
    # a made-up posting
    return (job, 1, "u", "t", department, "Oslo", "Acme", opened, closed)


def activity(reports):
    rows = reports.where("report = 'monthly_activity'").collect()
    return {(r.month_start.isoformat()[:7], r.measure): r.value for r in rows}


def duck_rows_of_folders(folder):
    import duckdb

    con = duckdb.connect()
    for table in ("posting_history", "posting_current"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet/*.parquet')")
    cur = con.execute(pin_as_of(GOLD_REPORTS_SQL, AS_OF))
    return [d[0] for d in cur.description], cur.fetchall()


def test_no_function_is_called_per_job(spark):
    new = spark.createDataFrame([(1, dt.date(2025, 5, 1), True)], "job_id long, month_start date, closed boolean")
    plan = report_stream.monthly_changes(new.limit(0), new)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
