"""Gold reports: role counts, monthly activity, time to fill and open roles."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import as_of_column, days_between, month_start, round_half_away
from hirelake.operators.cleaning import SILVER_CTES_SQL, backfill_open_date
from hirelake.schema import UNKNOWN_DEPARTMENT, UNKNOWN_LOCATION, UNTITLED_ROLE


def labelled_department() -> Column:
    """The department, with NULL shown as 'Unknown Department'."""
    return F.coalesce(F.col("department"), F.lit(UNKNOWN_DEPARTMENT))


def labelled_location() -> Column:
    """The location, with NULL shown as 'Unknown Location'."""
    return F.coalesce(F.col("location"), F.lit(UNKNOWN_LOCATION))


def _role_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_roles"),
        F.count_if(F.col("close_date").isNull()).alias("currently_open"),
        F.count_if(F.col("close_date").isNotNull()).alias("closed_roles"),
    ]


def roles_overview(clean: DataFrame, sort: bool = True) -> DataFrame:
    """Posting rows per labelled department and location: total, open (no close
    date) and closed (any close date, even a future one).

    NULLs are labelled before grouping, so they merge with a literal
    'Unknown Department' or 'Unknown Location'.  Ordered by department, then
    location, in binary string order.
    """
    out = clean.groupBy(labelled_department().alias("department"), labelled_location().alias("location")).agg(
        *_role_counts()
    )
    return out.orderBy("department", "location") if sort else out


def roles_overview_by_company(clean: DataFrame) -> DataFrame:
    """roles_overview with company_name (NULL its own group) as an extra key."""
    return clean.groupBy(
        "company_name", labelled_department().alias("department"), labelled_location().alias("location")
    ).agg(*_role_counts())


def roles_overview_rollup(clean: DataFrame) -> DataFrame:
    """roles_overview plus a subtotal per department and a grand total.

    Labels replace NULLs first, so a NULL in the output always marks a
    subtotal (location NULL) or the total (both NULL).  One ROLLUP aggregation.
    """
    return (
        clean.select(labelled_department().alias("department"), labelled_location().alias("location"), "close_date")
        .rollup("department", "location")
        .agg(*_role_counts())
    )


def _closed_flags_by_job(filled: DataFrame, keys: list[Column | str]) -> DataFrame:
    """One row per (keys, job_id) telling whether any of its rows has a close date.

    Replaces two COUNT(DISTINCT)s (which Spark would plan with an Expand that
    doubles the rows) by one grouped pass; partial aggregation collapses hot
    jobs map-side.
    """
    return filled.groupBy(*keys, "job_id").agg(F.bool_or(F.col("close_date").isNotNull()).alias("has_close"))


def _activity(filled: DataFrame, extra_keys: list[Column]) -> DataFrame:
    keys = [month_start(F.col("open_date_filled")).alias("month_start"), *extra_keys]
    per_job = _closed_flags_by_job(filled, keys)
    names = [k for k in per_job.columns if k not in ("job_id", "has_close")]
    return per_job.groupBy(*names).agg(
        F.count("job_id").alias("roles_opened"),
        F.count_if(F.col("job_id").isNotNull() & F.col("has_close")).alias("roles_closed"),
    )


def monthly_activity(filled: DataFrame, sort: bool = True) -> DataFrame:
    """Distinct jobs opened per month of the filled open date, and how many of
    those have a close date (wherever it falls).  Newest month first."""
    out = _activity(filled, [])
    return out.orderBy(F.desc("month_start")) if sort else out


def monthly_activity_by_department(filled: DataFrame, sort: bool = True) -> DataFrame:
    """monthly_activity per labelled department; newest month first, then department."""
    out = _activity(filled, [labelled_department().alias("department")])
    return out.orderBy(F.desc("month_start"), F.asc("department")) if sort else out


def company_monthly_activity(filled: DataFrame) -> DataFrame:
    """monthly_activity per company (NULL its own group)."""
    return _activity(filled, [F.col("company_name")])


def monthly_closures(clean: DataFrame) -> DataFrame:
    """Rows and distinct jobs closed per calendar month of the close date."""
    return (
        clean.where(F.col("close_date").isNotNull())
        .groupBy(month_start(F.col("close_date")).alias("month_start"))
        .agg(F.count(F.lit(1)).alias("closed_rows"), F.count_distinct("job_id").alias("closed_jobs"))
    )


def _fill_time_stats(detail: DataFrame, key: Column) -> DataFrame:
    return detail.groupBy(key).agg(
        round_half_away(F.avg("days_to_fill")).alias("avg_days_to_fill"),
        F.count(F.lit(1)).alias("roles_closed"),
    )


def time_to_fill_by_department(clean: DataFrame, sort: bool = True) -> DataFrame:
    """Mean days to fill per labelled department over postings with both dates,
    rounded half away from zero; fastest department first."""
    both = clean.where(F.col("open_date").isNotNull() & F.col("close_date").isNotNull())
    out = both.groupBy(labelled_department().alias("department")).agg(
        round_half_away(F.avg(days_between(F.col("close_date"), F.col("open_date")))).alias("avg_days_to_fill"),
        F.count(F.lit(1)).alias("roles_closed"),
    )
    return out.orderBy("avg_days_to_fill") if sort else out


def time_to_fill_by_month(detail: DataFrame) -> DataFrame:
    """Mean days to fill per opening month, over filling_time_detail rows."""
    return _fill_time_stats(detail, month_start(F.col("open_date")).alias("month_start"))


def time_to_fill_by_location(detail: DataFrame) -> DataFrame:
    """Mean days to fill per labelled location, over filling_time_detail rows."""
    return _fill_time_stats(detail, labelled_location().alias("location"))


def time_to_fill_by_company(clean: DataFrame) -> DataFrame:
    """Mean days to fill per company (NULL its own group)."""
    kept = clean.where(
        F.col("open_date").isNotNull() & F.col("close_date").isNotNull() & (F.col("close_date") >= F.col("open_date"))
    ).select("company_name", days_between(F.col("close_date"), F.col("open_date")).alias("days_to_fill"))
    return _fill_time_stats(kept, F.col("company_name"))


def never_closed_backfilled(
    clean: DataFrame, as_of: _dt.date | str | Column | None = None, siblings: DataFrame | None = None
) -> DataFrame:
    """Clean rows with no close date, backfilled among themselves only, so a
    closed sibling never lends its date."""
    kept = clean.where(F.col("close_date").isNull())
    sib = None if siblings is None else siblings.where(F.col("close_date").isNull())
    return backfill_open_date(kept, as_of, sib)


def open_roles_detail(
    clean: DataFrame,
    as_of: _dt.date | str | Column | None = None,
    siblings: DataFrame | None = None,
    sort: bool = True,
) -> DataFrame:
    """Never-closed postings with display labels and a backfilled open date,
    newest first.  Its row count equals the sum of roles_overview.currently_open."""
    filled = never_closed_backfilled(clean, as_of, siblings)
    out = filled.select(
        "job_id",
        F.coalesce(F.col("title"), F.lit(UNTITLED_ROLE)).alias("title"),
        labelled_department().alias("department"),
        labelled_location().alias("location"),
        "company_name",
        F.col("open_date_filled").alias("open_date"),
    )
    # ties in any order; the extra keys let the range-partitioned sort split a
    # date shared by many rows (such as the as-of fallback) across tasks
    tie_breakers = ["job_id", "company_name", "title", "department", "location"]
    return out.orderBy(F.desc("open_date"), *tie_breakers) if sort else out


def open_roles_by_company(open_roles: DataFrame) -> DataFrame:
    """Never-closed rows, distinct open jobs and oldest/newest open date per company."""
    return open_roles.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("open_rows"),
        F.count_distinct("job_id").alias("open_jobs"),
        F.min("open_date").alias("oldest_open"),
        F.max("open_date").alias("newest_open"),
    )


# Age buckets of open roles: (upper bound in days, inclusive, label); below 0 is 'future'.
AGE_BUCKETS = [(30, "0-30"), (90, "31-90"), (180, "91-180"), (365, "181-365")]
OLDEST_BUCKET = "over 365"


def open_roles_aging(open_roles: DataFrame, as_of: _dt.date | str | Column | None = None) -> DataFrame:
    """Never-closed rows per labelled department and age bucket on `as_of`."""
    age = F.datediff(as_of_column(as_of), F.col("open_date"))
    bucket = F.when(age < 0, F.lit("future"))
    for upper, label in AGE_BUCKETS:
        bucket = bucket.when(age <= upper, F.lit(label))
    bucket = bucket.otherwise(F.lit(OLDEST_BUCKET))
    return open_roles.groupBy("department", bucket.alias("age_bucket")).agg(F.count(F.lit(1)).alias("open_rows"))


def open_date_backfill_sources(
    clean: DataFrame, as_of: _dt.date | str | Column | None = None, siblings: DataFrame | None = None
) -> DataFrame:
    """Postings per month of the filled open date and where that date came from:
    'own', 'sibling' (borrowed from a row with the same job_id) or 'as_of'."""
    filled = backfill_open_date(clean, as_of, siblings, source_column="source")
    return filled.groupBy(month_start(F.col("open_date_filled")).alias("month_start"), "source").agg(
        F.count(F.lit(1)).alias("rows")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_DEPT = f"COALESCE(department, '{UNKNOWN_DEPARTMENT}')"
_LOC = f"COALESCE(location, '{UNKNOWN_LOCATION}')"
_COUNTS = (
    "CAST(COUNT(*) AS BIGINT) AS total_roles, CAST(count_if(close_date IS NULL) AS BIGINT) AS currently_open, "
    "CAST(count_if(close_date IS NOT NULL) AS BIGINT) AS closed_roles"
)
_MONTH = "CAST(date_trunc('month', open_date_filled) AS DATE)"

ROLES_OVERVIEW_SQL = SILVER_CTES_SQL + (
    f"SELECT {_DEPT} AS department, {_LOC} AS location, {_COUNTS} FROM clean GROUP BY 1, 2 ORDER BY 1, 2"
)

ROLES_OVERVIEW_BY_COMPANY_SQL = SILVER_CTES_SQL + (
    f"SELECT company_name, {_DEPT} AS department, {_LOC} AS location, {_COUNTS} FROM clean GROUP BY 1, 2, 3"
)

ROLES_OVERVIEW_ROLLUP_SQL = SILVER_CTES_SQL + (
    f"SELECT department, location, {_COUNTS} FROM (SELECT {_DEPT} AS department, {_LOC} AS location, close_date "
    "FROM clean) l GROUP BY ROLLUP (department, location)"
)


def _activity_sql(extra: str) -> str:
    keys = f"{_MONTH} AS month_start" + (f", {extra}" if extra else "")
    names = "month_start" + (", " + extra.split(" AS ")[-1] if extra else "")
    return SILVER_CTES_SQL + (
        f"SELECT {names}, CAST(COUNT(DISTINCT job_id) AS BIGINT) AS roles_opened, "
        "CAST(COUNT(DISTINCT CASE WHEN close_date IS NOT NULL THEN job_id END) AS BIGINT) AS roles_closed "
        f"FROM (SELECT {keys}, job_id, close_date FROM filled) f GROUP BY ALL"
    )


MONTHLY_ACTIVITY_SQL = _activity_sql("") + " ORDER BY month_start DESC"
MONTHLY_ACTIVITY_BY_DEPARTMENT_SQL = _activity_sql(f"{_DEPT} AS department") + " ORDER BY month_start DESC, department"
COMPANY_MONTHLY_ACTIVITY_SQL = _activity_sql("company_name AS company_name")

MONTHLY_CLOSURES_SQL = SILVER_CTES_SQL + (
    "SELECT CAST(date_trunc('month', close_date) AS DATE) AS month_start, CAST(COUNT(*) AS BIGINT) AS closed_rows, "
    "CAST(COUNT(DISTINCT job_id) AS BIGINT) AS closed_jobs FROM clean WHERE close_date IS NOT NULL GROUP BY 1"
)

_AVG = "CAST(round(AVG(close_date - open_date)) AS INTEGER) AS avg_days_to_fill, CAST(COUNT(*) AS BIGINT) AS roles_closed"
_FILLED_ROWS = "FROM clean WHERE open_date IS NOT NULL AND close_date IS NOT NULL AND close_date >= open_date"

TIME_TO_FILL_BY_DEPARTMENT_SQL = SILVER_CTES_SQL + (
    f"SELECT {_DEPT} AS department, {_AVG} FROM clean WHERE open_date IS NOT NULL AND close_date IS NOT NULL "
    "GROUP BY 1 ORDER BY avg_days_to_fill"
)
TIME_TO_FILL_BY_MONTH_SQL = SILVER_CTES_SQL + (
    f"SELECT CAST(date_trunc('month', open_date) AS DATE) AS month_start, {_AVG} {_FILLED_ROWS} GROUP BY 1"
)
TIME_TO_FILL_BY_LOCATION_SQL = SILVER_CTES_SQL + f"SELECT {_LOC} AS location, {_AVG} {_FILLED_ROWS} GROUP BY 1"
TIME_TO_FILL_BY_COMPANY_SQL = SILVER_CTES_SQL + f"SELECT company_name, {_AVG} {_FILLED_ROWS} GROUP BY 1"

_OPEN_ROLES_CTE = (
    "open_kept AS (SELECT * FROM clean WHERE close_date IS NULL), "
    "open_filled AS (SELECT o.*, COALESCE(o.open_date, MIN(o.open_date) OVER (PARTITION BY o.job_id), current_date) "
    "AS open_date_filled FROM open_kept o), "
    f"open_roles AS (SELECT job_id, COALESCE(title, '{UNTITLED_ROLE}') AS title, {_DEPT} AS department, {_LOC} AS location, "
    "company_name, open_date_filled AS open_date FROM open_filled) "
)
_WITH_OPEN_ROLES = SILVER_CTES_SQL.rstrip() + ", " + _OPEN_ROLES_CTE

OPEN_ROLES_DETAIL_SQL = _WITH_OPEN_ROLES + "SELECT * FROM open_roles ORDER BY open_date DESC"

OPEN_ROLES_BY_COMPANY_SQL = _WITH_OPEN_ROLES + (
    "SELECT company_name, CAST(COUNT(*) AS BIGINT) AS open_rows, CAST(COUNT(DISTINCT job_id) AS BIGINT) AS open_jobs, "
    "MIN(open_date) AS oldest_open, MAX(open_date) AS newest_open FROM open_roles GROUP BY 1"
)

OPEN_ROLES_AGING_SQL = _WITH_OPEN_ROLES + (
    "SELECT department, CASE WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' "
    "WHEN age <= 180 THEN '91-180' WHEN age <= 365 THEN '181-365' ELSE 'over 365' END AS age_bucket, "
    "CAST(COUNT(*) AS BIGINT) AS open_rows FROM (SELECT department, current_date - open_date AS age FROM open_roles) a "
    "GROUP BY 1, 2"
)

OPEN_DATE_BACKFILL_SOURCES_SQL = SILVER_CTES_SQL + (
    f"SELECT {_MONTH} AS month_start, CASE WHEN open_date IS NOT NULL THEN 'own' "
    "WHEN sib IS NOT NULL THEN 'sibling' ELSE 'as_of' END AS source, CAST(COUNT(*) AS BIGINT) AS rows "
    "FROM (SELECT *, MIN(open_date) OVER (PARTITION BY job_id) AS sib FROM filled) f GROUP BY 1, 2"
)
