"""Reports on whole jobs and on how long roles stay open."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import as_of_column
from hirelake.operators.cleaning import SILVER_CTES_SQL, normalize_rows
from hirelake.schema import POSTING_COLUMNS, TEXT_COLUMNS, UNKNOWN_DEPARTMENT

# Columns of a master record taken from the job's latest row that has a value.
_LATEST_COLUMNS = ["internal_job_id", *TEXT_COLUMNS]


def job_master_records(history: DataFrame, current: DataFrame) -> DataFrame:
    """One record per job_id over both landing tables.

    A job is open when the current table lists it or when one of its latest
    openings has no close date, so a job that the history closed and the live
    feed still shows counts once, as open.  Every descriptive column takes the
    value of the latest-opened row that has one (ties to the smallest value).
    Rows without a job_id are left out.

    Rows are combined per (job, open date) and then per job.  Both steps are
    plain aggregations with partial results, so a job_id with a large share of
    all rows is never gathered in one task.
    """
    tagged = history.select(*POSTING_COLUMNS, F.lit(False).alias("listed")).unionByName(
        current.select(*POSTING_COLUMNS, F.lit(True).alias("listed"))
    )
    rows = normalize_rows(tagged, keep=("listed",)).where(F.col("job_id").isNotNull())
    clean = rows.groupBy(*POSTING_COLUMNS).agg(F.bool_or("listed").alias("listed"))
    openings = clean.groupBy("job_id", "open_date").agg(
        F.bool_or("listed").alias("listed"),
        F.bool_or(F.col("close_date").isNull()).alias("any_open"),
        F.max("close_date").alias("last_close"),
        F.count(F.lit(1)).alias("postings"),
        *[F.min(c).alias(c) for c in _LATEST_COLUMNS],
    )
    # rows without an open date rank before all others
    day = F.coalesce(F.unix_date("open_date"), F.lit(-(1 << 31)))
    jobs = openings.groupBy("job_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), day)).alias(c) for c in _LATEST_COLUMNS],
        F.bool_or("listed").alias("listed"),
        F.min("open_date").alias("first_opened"),
        F.max("open_date").alias("last_opened"),
        F.max_by(F.struct("any_open", "last_close"), day).alias("last"),
        F.sum("postings").alias("postings"),
    )
    is_open = F.col("listed") | F.col("last.any_open")
    return jobs.select(
        "job_id",
        *_LATEST_COLUMNS,
        F.when(is_open, "open").otherwise("closed").alias("status"),
        "listed",
        "first_opened",
        "last_opened",
        F.when(~is_open, F.col("last.last_close")).alias("closed_on"),
        "postings",
    )


def time_to_fill_survival(clean: DataFrame, as_of: _dt.date | str | Column | None = None) -> DataFrame:
    """Share of roles still open after each number of days, per department.

    The Kaplan-Meier estimate over postings opened by `as_of`: those not closed
    by then count as open for as long as they were seen, where an average over
    closed roles would leave them out.  One row per department and number of
    days after which a role closed.
    """
    cutoff = as_of_column(as_of)
    closed = F.coalesce(F.col("close_date") <= cutoff, F.lit(False))
    seen = clean.where(F.col("open_date") <= cutoff).select(
        F.coalesce("department", F.lit(UNKNOWN_DEPARTMENT)).alias("department"),
        F.datediff(F.when(closed, F.col("close_date")).otherwise(cutoff), "open_date").alias("days"),
        closed.alias("closed"),
    )
    ends = seen.groupBy("department", "days").agg(
        F.count(F.lit(1)).alias("ended"), F.count_if(F.col("closed")).alias("closed")
    )
    # the windows run over one row per department and number of days
    longer = Window.partitionBy("department").orderBy(F.desc("days"))
    shorter = Window.partitionBy("department").orderBy("days")
    steps = ends.withColumn("at_risk", F.sum("ended").over(longer)).where(F.col("closed") > 0)
    share = F.product(F.lit(1.0) - F.col("closed") / F.col("at_risk")).over(shorter)
    return steps.select("department", "days", "at_risk", "closed", share.alias("open_share"))


def _latest_value_sql(column: str) -> str:
    return (
        f"(list({column} ORDER BY open_date DESC NULLS LAST, {column}) FILTER (WHERE {column} IS NOT NULL))[1] AS {column}"
    )


JOB_MASTER_RECORDS_SQL = SILVER_CTES_SQL + (
    ", latest AS (SELECT job_id, MIN(open_date) AS first_opened, MAX(open_date) AS last_opened, "
    f"{', '.join(map(_latest_value_sql, _LATEST_COLUMNS))}, COUNT(*) AS postings "
    "FROM clean WHERE job_id IS NOT NULL GROUP BY job_id), "
    "deciding AS (SELECT c.job_id, bool_or(c.close_date IS NULL) AS any_open, MAX(c.close_date) AS last_close "
    "FROM clean c JOIN latest l ON c.job_id = l.job_id "
    "WHERE l.last_opened IS NULL OR c.open_date = l.last_opened GROUP BY c.job_id), "
    "judged AS (SELECT l.*, d.*EXCLUDE (job_id), l.job_id IN "
    "(SELECT job_id FROM posting_current WHERE job_id IS NOT NULL) AS listed "
    "FROM latest l JOIN deciding d ON l.job_id = d.job_id) "
    f"SELECT job_id, {', '.join(_LATEST_COLUMNS)}, CASE WHEN listed OR any_open THEN 'open' ELSE 'closed' END AS status, "
    "listed, first_opened, last_opened, CASE WHEN NOT (listed OR any_open) THEN last_close END AS closed_on, postings "
    "FROM judged"
)

TIME_TO_FILL_SURVIVAL_SQL = SILVER_CTES_SQL + (
    f", seen AS (SELECT COALESCE(department, '{UNKNOWN_DEPARTMENT}') AS department, "
    "COALESCE(close_date <= current_date, FALSE) AS is_closed, "
    "CAST(CASE WHEN close_date <= current_date THEN close_date ELSE current_date END - open_date AS INTEGER) AS days "
    "FROM clean WHERE open_date <= current_date), "
    "steps AS (SELECT s.department, s.days, (SELECT COUNT(*) FROM seen r WHERE r.department = s.department "
    "AND r.days >= s.days) AS at_risk, COUNT(*) AS closed FROM seen s WHERE is_closed GROUP BY 1, 2) "
    "SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY department ORDER BY days) AS open_share FROM steps"
)
