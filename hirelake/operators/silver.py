"""Silver views built on the clean postings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import as_of_column, days_between, month_start
from hirelake.operators.cleaning import SILVER_CTES_SQL
from hirelake.schema import POSTING_COLUMNS


def open_postings(filled: DataFrame, as_of: _dt.date | str | Column | None = None) -> DataFrame:
    """Postings open on `as_of`: no close date, or closing that day or later.

    Takes backfilled rows (so an open row may already have borrowed a date
    from a closed sibling) and reports the filled date as `open_date`.
    """
    cutoff = as_of_column(as_of)
    kept = filled.where(F.col("close_date").isNull() | (F.col("close_date") >= cutoff))
    return kept.select(
        *[F.col("open_date_filled").alias("open_date") if c == "open_date" else F.col(c) for c in POSTING_COLUMNS]
    )


def filling_time_detail(clean: DataFrame) -> DataFrame:
    """Days from opening to closing for each posting with both dates, closed on or
    after opening; no backfill."""
    return clean.where(
        F.col("open_date").isNotNull() & F.col("close_date").isNotNull() & (F.col("close_date") >= F.col("open_date"))
    ).select(
        "job_id",
        "title",
        "department",
        "location",
        "open_date",
        "close_date",
        days_between(F.col("close_date"), F.col("open_date")).cast("int").alias("days_to_fill"),
    )


def monthly_openings_by_group(filled: DataFrame) -> DataFrame:
    """Distinct jobs opened per month (of the filled open date), department and location.

    NULL department or location is its own unlabelled group; a group holding
    only NULL job_ids reports 0.  The distinct count is planned as a two-level
    aggregation, so a hot job_id is collapsed map-side before any shuffle.
    """
    return filled.groupBy(
        month_start(F.col("open_date_filled")).alias("month_start"), "department", "location"
    ).agg(F.count_distinct("job_id").alias("jobs_opened"))


OPEN_POSTINGS_SQL = SILVER_CTES_SQL + (
    "SELECT job_id, internal_job_id, absolute_url, title, department, location, company_name, "
    "open_date_filled AS open_date, close_date FROM filled "
    "WHERE close_date IS NULL OR close_date >= current_date"
)

FILLING_TIME_DETAIL_SQL = SILVER_CTES_SQL + (
    "SELECT job_id, title, department, location, open_date, close_date, "
    "CAST(close_date - open_date AS INTEGER) AS days_to_fill FROM clean "
    "WHERE open_date IS NOT NULL AND close_date IS NOT NULL AND close_date >= open_date"
)

MONTHLY_OPENINGS_BY_GROUP_SQL = SILVER_CTES_SQL + (
    "SELECT CAST(date_trunc('month', open_date_filled) AS DATE) AS month_start, department, location, "
    "CAST(COUNT(DISTINCT job_id) AS BIGINT) AS jobs_opened FROM filled GROUP BY 1, 2, 3"
)
