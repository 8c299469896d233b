"""The silver and gold views as Spark SQL over the bronze catalog tables.

Catalog views are analysed again each time they are read, from any session of
the catalog, so they follow the landing tables: after a load repoints
`bronze.posting_history` or `bronze.posting_current` at a new snapshot, the
next read of any view sees it, and `current_date()` is the reading day.
The text mirrors the DataFrame operators, including the open-date backfill
that joins only undated rows to the per-job minimum instead of a window over
job_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from hirelake.schema import (
    DEPARTMENT_RULES,
    FLAG_NAMES,
    LOCATION_RULES,
    POSTING_COLUMNS,
    QUALITY_FLAGS,
    UNKNOWN_DEPARTMENT,
    UNKNOWN_LOCATION,
    UNTITLED_ROLE,
)

HISTORY_TABLE = "bronze.posting_history"
CURRENT_TABLE = "bronze.posting_current"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_COLS = ", ".join(POSTING_COLUMNS)


def _blank_to_null(col: str) -> str:
    return f"NULLIF(trim({col}), '')"


def _rules(raw: str, rules, test: str) -> str:
    folded = f"translate({raw}, '{_UPPER}', '{_LOWER}')"
    whens = " ".join(f"WHEN {test}({folded}, '{w}') THEN '{label}'" for w, label in rules)
    return f"CASE {whens} ELSE {raw} END"


def silver_ctes(history: str = HISTORY_TABLE, current: str = CURRENT_TABLE) -> str:
    """WITH clause defining normalized, clean, sibling minima and filled rows."""
    normalized = (
        "SELECT CAST(job_id AS BIGINT) AS job_id, CAST(internal_job_id AS BIGINT) AS internal_job_id, "
        f"{_blank_to_null('absolute_url')} AS absolute_url, {_blank_to_null('title')} AS title, "
        f"{_rules(_blank_to_null('department'), DEPARTMENT_RULES, 'startswith')} AS department, "
        f"{_rules(_blank_to_null('location'), LOCATION_RULES, 'contains')} AS location, "
        f"{_blank_to_null('company_name')} AS company_name, open_date, "
        "CASE WHEN close_date < open_date THEN NULL ELSE close_date END AS close_date "
        f"FROM (SELECT {_COLS} FROM {history} UNION ALL SELECT {_COLS} FROM {current}) landing"
    )
    return (
        f"WITH normalized AS ({normalized}), "
        "clean AS (SELECT DISTINCT * FROM normalized), "
        "siblings AS (SELECT job_id, MIN(open_date) AS sibling_open FROM normalized "
        "WHERE open_date IS NOT NULL GROUP BY job_id), "
        "filled AS (SELECT c.*, c.open_date AS open_date_filled FROM clean c WHERE c.open_date IS NOT NULL "
        "UNION ALL SELECT c.*, COALESCE(s.sibling_open, current_date()) AS open_date_filled FROM clean c "
        "LEFT JOIN siblings s ON c.job_id <=> s.job_id WHERE c.open_date IS NULL) "
    )


def _flags() -> str:
    def blank(c: str) -> str:
        return f"COALESCE(trim({c}) = '', TRUE)"

    exprs = {
        "is_missing_job_id": "job_id IS NULL",
        "is_missing_internal_id": "internal_job_id IS NULL",
        "is_missing_absolute_url": blank("absolute_url"),
        "is_missing_title": blank("title"),
        "is_missing_department": blank("department"),
        "is_missing_location": blank("location"),
        "is_missing_company_name": blank("company_name"),
        "is_missing_both_dates": "open_date IS NULL AND close_date IS NULL",
        "is_close_before_open": "COALESCE(close_date < open_date, FALSE)",
        "is_missing_open": "open_date IS NULL AND close_date IS NOT NULL",
        "is_negative_job_id": "COALESCE(job_id < 0, FALSE)",
        "is_negative_internal_id": "COALESCE(internal_job_id < 0, FALSE)",
    }
    return ", ".join(f"({exprs[n]}) AS {n}" for n in FLAG_NAMES)


_ISSUES = "concat_ws(', ', " + ", ".join(f"CASE WHEN {n} THEN '{label}' END" for n, label in QUALITY_FLAGS) + ")"
_DEPT = f"COALESCE(department, '{UNKNOWN_DEPARTMENT}')"
_LOC = f"COALESCE(location, '{UNKNOWN_LOCATION}')"


def view_bodies() -> dict[tuple[str, str], str]:
    """SELECT statements (after the silver WITH clause) of the nine views."""
    return {
        ("silver", "clean_postings"): "SELECT * FROM clean",
        ("silver", "open_postings"): (
            "SELECT job_id, internal_job_id, absolute_url, title, department, location, company_name, "
            "open_date_filled AS open_date, close_date FROM filled "
            "WHERE close_date IS NULL OR close_date >= current_date()"
        ),
        ("silver", "filling_time_detail"): (
            "SELECT job_id, title, department, location, open_date, close_date, "
            "datediff(close_date, open_date) AS days_to_fill FROM clean "
            "WHERE open_date IS NOT NULL AND close_date IS NOT NULL AND close_date >= open_date"
        ),
        ("silver", "monthly_openings_by_group"): (
            "SELECT trunc(open_date_filled, 'MM') AS month_start, department, location, "
            "COUNT(DISTINCT job_id) AS jobs_opened FROM filled GROUP BY 1, 2, 3"
        ),
        ("silver", "quality_anomalies"): (
            f"SELECT {_COLS}, open_date_filled, {', '.join(FLAG_NAMES)}, {_ISSUES} AS issues "
            f"FROM (SELECT *, {_flags()} FROM filled) f WHERE " + " OR ".join(FLAG_NAMES)
        ),
        ("gold", "roles_overview"): (
            f"SELECT {_DEPT} AS department, {_LOC} AS location, COUNT(*) AS total_roles, "
            "count_if(close_date IS NULL) AS currently_open, count_if(close_date IS NOT NULL) AS closed_roles "
            "FROM clean GROUP BY 1, 2 ORDER BY 1, 2"
        ),
        ("gold", "monthly_activity"): (
            "SELECT month_start, COUNT(job_id) AS roles_opened, count_if(job_id IS NOT NULL AND has_close) "
            "AS roles_closed FROM (SELECT trunc(open_date_filled, 'MM') AS month_start, job_id, "
            "bool_or(close_date IS NOT NULL) AS has_close FROM filled GROUP BY 1, 2) j "
            "GROUP BY month_start ORDER BY month_start DESC"
        ),
        ("gold", "time_to_fill_by_department"): (
            f"SELECT {_DEPT} AS department, CAST(round(AVG(datediff(close_date, open_date))) AS INT) "
            "AS avg_days_to_fill, COUNT(*) AS roles_closed FROM clean "
            "WHERE open_date IS NOT NULL AND close_date IS NOT NULL GROUP BY 1 ORDER BY avg_days_to_fill"
        ),
        ("gold", "open_roles_detail"): (
            f"SELECT job_id, COALESCE(title, '{UNTITLED_ROLE}') AS title, {_DEPT} AS department, {_LOC} AS location, "
            "company_name, open_date FROM ("
            "SELECT job_id, title, department, location, company_name, open_date FROM clean "
            "WHERE close_date IS NULL AND open_date IS NOT NULL "
            "UNION ALL SELECT o.job_id, o.title, o.department, o.location, o.company_name, "
            "COALESCE(s.sibling_open, current_date()) AS open_date "
            "FROM (SELECT * FROM clean WHERE close_date IS NULL AND open_date IS NULL) o "
            "LEFT JOIN (SELECT job_id, MIN(open_date) AS sibling_open FROM normalized "
            "WHERE close_date IS NULL AND open_date IS NOT NULL GROUP BY job_id) s ON o.job_id <=> s.job_id) r "
            "ORDER BY open_date DESC, job_id, company_name, title, department, location"
        ),
    }


def publish_sql_views(
    spark: SparkSession, history: str = HISTORY_TABLE, current: str = CURRENT_TABLE
) -> DataFrame:
    """Create or replace the nine views as `<layer>.<name>` over the catalog tables
    `history` and `current`; one row per view with its layer, name and column count."""
    ctes = silver_ctes(history, current)
    published = []
    for (layer, name), body in view_bodies().items():
        spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {ctes}{body}")
        published.append((layer, name, len(spark.table(f"{layer}.{name}").columns)))
    schema = StructType(
        [StructField("layer", StringType()), StructField("view_name", StringType()), StructField("column_count", IntegerType())]
    )
    return spark.createDataFrame(published, schema)


# Reference SQL (DuckDB): the published views and their column counts.
VIEW_COLUMN_COUNTS = {
    ("silver", "clean_postings"): 9,
    ("silver", "open_postings"): 9,
    ("silver", "filling_time_detail"): 7,
    ("silver", "monthly_openings_by_group"): 4,
    ("silver", "quality_anomalies"): 23,
    ("gold", "roles_overview"): 5,
    ("gold", "monthly_activity"): 3,
    ("gold", "time_to_fill_by_department"): 3,
    ("gold", "open_roles_detail"): 6,
}
VIEW_PUBLICATION_SQL = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{name}' AS view_name, CAST({n} AS INTEGER) AS column_count"
    for (layer, name), n in VIEW_COLUMN_COUNTS.items()
)
