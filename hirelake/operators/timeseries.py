"""Daily series of open postings, computed from interval events.

Each clean posting is open over one interval of days.  Instead of expanding
postings into one row per open day, every interval contributes a +1 on its
first day and a -1 after its last, and a running sum over the (short) series
of days gives the count.  Distinct open jobs use the same idea per job: a
job's events are first summed per (job, day), so even a job with a large
share of all rows has at most two rows per day, and the job is counted open
on the days its own running sum is positive.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.cleaning import SILVER_CTES_SQL, backfill_open_date
from hirelake.session import state_root


def _as_date(value: _dt.date | str) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def default_range(postings: DataFrame) -> tuple[_dt.date, _dt.date] | None:
    """Earliest open date to latest open or close date, from one small aggregate."""
    row = postings.agg(
        F.min("open_date").alias("first_day"),
        F.greatest(F.max("open_date"), F.max("close_date")).alias("last_day"),
    ).first()
    if row is None or row["first_day"] is None or row["last_day"] is None:
        return None
    return row["first_day"], row["last_day"]


def open_roles_daily_series(
    clean: DataFrame,
    start_date: _dt.date | str | None = None,
    end_date: _dt.date | str | None = None,
    siblings: DataFrame | None = None,
) -> DataFrame:
    """For each day of [start_date, end_date]: postings open in the silver sense
    (`open_rows`) and their distinct non-NULL job ids (`open_jobs`).

    A posting is open on day d when its filled open date (own, else earliest
    sibling, else d itself) is on or before d and it has no close date before
    d.  A missing bound defaults to the earliest open date or the latest open
    or close date of `siblings` (or `clean`), which carry the same dates.
    """
    spark = clean.sparkSession
    if start_date is None or end_date is None:
        found = default_range(clean if siblings is None else siblings)
        if found is None:
            found = (_dt.date.today(), _dt.date.today())
        start_date = found[0] if start_date is None else start_date
        end_date = found[1] if end_date is None else end_date
    first_day, last_day = _as_date(start_date), _as_date(end_date)
    start, end = F.lit(first_day), F.lit(last_day)
    n_days = max((last_day - first_day).days + 1, 0)
    days = spark.range(n_days).select(F.date_add(start, F.col("id").cast("int")).alias("day"))

    no_date = F.lit(None).cast("date")
    filled = backfill_open_date(clean, no_date, siblings)  # NULL: no usable date anywhere
    clipped = filled.select(
        "job_id",
        F.greatest(F.coalesce("open_date_filled", start), start).alias("first"),
        F.least(F.coalesce("close_date", end), end).alias("last"),
    ).where(F.col("first") <= F.col("last"))
    events = (
        clipped.select(
            "job_id",
            F.explode(
                F.array(
                    F.struct(F.col("first").alias("day"), F.lit(1).alias("delta")),
                    F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("delta")),
                )
            ).alias("e"),
        )
        .select("job_id", "e.day", "e.delta")
        .where(F.col("day") <= end)
    )

    # both counts follow from the events of each job and day, which are computed once
    state_root(spark)
    per_job = events.groupBy("job_id", "day").agg(F.sum("delta").alias("delta")).checkpoint()
    row_deltas = per_job.groupBy("day").agg(F.sum("delta").alias("row_delta"))
    job_window = Window.partitionBy("job_id").orderBy("day")
    running = per_job.where(F.col("job_id").isNotNull()).select(
        "job_id", "day", F.sum("delta").over(job_window.rowsBetween(Window.unboundedPreceding, 0)).alias("open_spans")
    )
    previous = F.coalesce(F.lag("open_spans").over(job_window), F.lit(0))
    transitions = running.select(
        "day",
        F.when((F.col("open_spans") > 0) & (previous == 0), F.lit(1))
        .when((F.col("open_spans") == 0) & (previous > 0), F.lit(-1))
        .otherwise(F.lit(0))
        .alias("job_delta"),
    )
    job_deltas = transitions.groupBy("day").agg(F.sum("job_delta").alias("job_delta"))

    # the day series is short (one row per day of the range), so one ordered
    # window over it is cheap whatever the data size
    series = days.join(row_deltas, "day", "left").join(job_deltas, "day", "left")
    ordered = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return series.select(
        "day",
        F.sum(F.coalesce("row_delta", F.lit(0))).over(ordered).cast("long").alias("open_rows"),
        F.sum(F.coalesce("job_delta", F.lit(0))).over(ordered).cast("long").alias("open_jobs"),
    )


# Reference SQL (DuckDB): the definition applied day by day over the default range.
OPEN_ROLES_DAILY_SERIES_SQL = (
    SILVER_CTES_SQL.rstrip()
    + ", sib AS (SELECT c.*, MIN(open_date) OVER (PARTITION BY job_id) AS sibling_open FROM clean c), "
    "bounds AS (SELECT MIN(open_date) AS s, greatest(MAX(open_date), MAX(close_date)) AS e FROM clean), "
    "days AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds) "
    "SELECT day, CAST(count(sib.job_id IS NOT NULL OR sib.job_id IS NULL) AS BIGINT) AS open_rows, "
    "CAST(COUNT(DISTINCT sib.job_id) AS BIGINT) AS open_jobs FROM days LEFT JOIN sib "
    "ON COALESCE(sib.open_date, sib.sibling_open, days.day) <= days.day "
    "AND (sib.close_date IS NULL OR sib.close_date >= days.day) GROUP BY day"
)
