"""Data-quality audits: per-row flags, anomaly listings and source profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.flags import any_flag, issues_column, quality_flag_columns
from hirelake.functions.text import canonical_department, canonical_location, trim_spaces
from hirelake.operators.cleaning import (
    LANDING_UNION_SQL,
    SILVER_CTES_SQL,
    normalized_select_sql,
    _sql_department,
    _sql_location,
    normalize_rows,
    union_landing,
)
from hirelake.schema import (
    FLAG_NAMES,
    POSTING_COLUMNS,
    QUALITY_FLAGS,
    TEXT_COLUMNS,
)


def with_quality_flags(rows: DataFrame) -> DataFrame:
    """Append the twelve flags and the `issues` summary to any posting frame.

    Works on unrepaired rows too, so an inverted date pair can be caught
    before the clean layer drops its close date.
    """
    return rows.withColumns(quality_flag_columns()).withColumn("issues", issues_column())


def quality_flags_bronze(history: DataFrame, current: DataFrame) -> DataFrame:
    """Flag every landing row (repeats kept) on its normalised values with the
    original close date, before repair and de-duplication."""
    rows = normalize_rows(union_landing(history, current), repair_dates=False)
    return with_quality_flags(rows)


def quality_anomalies(filled: DataFrame) -> DataFrame:
    """Backfilled clean postings failing at least one check, with flags and summary.

    Flags test the unfilled dates; on clean rows `is_close_before_open` is
    always false because the clean layer already dropped such close dates.
    """
    flagged = with_quality_flags(filled).where(any_flag())
    return flagged.select(*POSTING_COLUMNS, "open_date_filled", *FLAG_NAMES, "issues")


def dq_issue_counts(anomalies: DataFrame) -> DataFrame:
    """Anomalous postings per flag, every flag listed (0 when it never fires).

    One pass with twelve conditional counts; the result has a fixed twelve rows.
    """
    counts = anomalies.agg(*[F.count_if(F.col(name)).alias(name) for name in FLAG_NAMES])
    stack = ", ".join(f"'{name}', '{label}', `{name}`" for name, label in QUALITY_FLAGS)
    return counts.selectExpr(f"stack({len(QUALITY_FLAGS)}, {stack}) AS (flag, label, rows)").select(
        "flag", "label", F.col("rows").cast("long")
    )


def dq_issue_counts_by_company(anomalies: DataFrame) -> DataFrame:
    """Anomalous postings per company and true flag (NULL company its own group).

    Partial aggregation by (company, flag) runs before the shuffle, so a
    company that sends most of the bad rows still yields one row per map task.
    """
    stack = ", ".join(f"'{name}', `{name}`" for name in FLAG_NAMES)
    exploded = anomalies.selectExpr("company_name", f"stack({len(FLAG_NAMES)}, {stack}) AS (flag, is_set)")
    return (
        exploded.where(F.col("is_set"))
        .groupBy("company_name", "flag")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def bronze_column_profile(history: DataFrame, current: DataFrame) -> DataFrame:
    """NULL, blank and exact distinct counts for each column of both landing tables.

    Row, NULL and blank counts come from one pass per table.  Each column's
    distinct count is its own single-column aggregation (reading only that
    column), rather than one aggregation over all nine, which Spark would plan
    by copying every row once per column before aggregating.  Nothing is
    collected to the driver.
    """

    def profile(df: DataFrame, table: str) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in POSTING_COLUMNS:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
            if c in TEXT_COLUMNS:
                aggs.append(F.count_if(F.col(c).isNotNull() & (trim_spaces(F.col(c)) == "")).alias(f"{c}__blanks"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"{c}__blanks"))
        stack = ", ".join(f"'{c}', `{c}__nulls`, `{c}__blanks`" for c in POSTING_COLUMNS)
        counts = df.agg(*aggs).selectExpr(
            "rows", f"stack({len(POSTING_COLUMNS)}, {stack}) AS (column_name, nulls, blanks)"
        )
        distinct = None
        for c in POSTING_COLUMNS:
            one = (
                df.where(F.col(c).isNotNull())
                .select(c)
                .distinct()
                .agg(F.count(F.lit(1)).alias("distinct_values"))
                .select(F.lit(c).alias("column_name"), "distinct_values")
            )
            distinct = one if distinct is None else distinct.unionByName(one)
        # both sides hold exactly one row per posting column
        joined = counts.join(F.broadcast(distinct), "column_name")
        return joined.select(
            F.lit(table).alias("table_name"),
            "column_name",
            F.col("rows").cast("long"),
            F.col("nulls").cast("long"),
            F.col("blanks").cast("long"),
            F.col("distinct_values").cast("long"),
        )

    return profile(history, "posting_history").unionByName(profile(current, "posting_current"))


def department_mapping_report(history: DataFrame, current: DataFrame) -> DataFrame:
    """Each trimmed department spelling, its canonical department and its row count."""
    raw = F.nullif(trim_spaces(F.col("department")), F.lit(""))
    return (
        union_landing(history, current)
        .select(raw.alias("raw_department"))
        .groupBy("raw_department")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_department", canonical_department(F.col("raw_department")).alias("department"), "rows")
    )


def location_mapping_report(history: DataFrame, current: DataFrame) -> DataFrame:
    """Each trimmed location spelling, its canonical location and its row count."""
    raw = F.nullif(trim_spaces(F.col("location")), F.lit(""))
    return (
        union_landing(history, current)
        .select(raw.alias("raw_location"))
        .groupBy("raw_location")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_location", canonical_location(F.col("raw_location")).alias("location"), "rows")
    )


def posting_duplicate_groups(history: DataFrame, current: DataFrame) -> DataFrame:
    """Clean postings produced by two or more landing rows, with copies per table.

    One aggregation over the nine columns (NULLs group together) with
    map-side combining, so heavily repeated rows collapse before the shuffle.
    """
    tagged = (
        history.select(*POSTING_COLUMNS)
        .withColumn("from_history_table", F.lit(True))
        .unionByName(current.select(*POSTING_COLUMNS).withColumn("from_history_table", F.lit(False)))
    )
    normalized = normalize_rows(tagged, keep=("from_history_table",))
    grouped = normalized.groupBy(*POSTING_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("from_history_table")).alias("from_history"),
        F.count_if(~F.col("from_history_table")).alias("from_current"),
    )
    return grouped.where(F.col("copies") >= 2)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_NO_REPAIR_NORMALIZED = f"WITH normalized AS ({normalized_select_sql(LANDING_UNION_SQL, repair_dates=False)}) "


def _sql_flags(prefix: str = "") -> str:
    def blank(c: str) -> str:
        return f"COALESCE(trim({prefix}{c}, ' ') = '', TRUE)"

    p = prefix
    exprs = {
        "is_missing_job_id": f"{p}job_id IS NULL",
        "is_missing_internal_id": f"{p}internal_job_id IS NULL",
        "is_missing_absolute_url": blank("absolute_url"),
        "is_missing_title": blank("title"),
        "is_missing_department": blank("department"),
        "is_missing_location": blank("location"),
        "is_missing_company_name": blank("company_name"),
        "is_missing_both_dates": f"{p}open_date IS NULL AND {p}close_date IS NULL",
        "is_close_before_open": f"COALESCE({p}close_date < {p}open_date, FALSE)",
        "is_missing_open": f"{p}open_date IS NULL AND {p}close_date IS NOT NULL",
        "is_negative_job_id": f"COALESCE({p}job_id < 0, FALSE)",
        "is_negative_internal_id": f"COALESCE({p}internal_job_id < 0, FALSE)",
    }
    return ", ".join(f"({exprs[n]}) AS {n}" for n in FLAG_NAMES)


_SQL_ISSUES = "concat_ws(', ', " + ", ".join(
    f"CASE WHEN {name} THEN '{label}' END" for name, label in QUALITY_FLAGS
) + ")"

QUALITY_FLAGS_BRONZE_SQL = _NO_REPAIR_NORMALIZED + (
    f"SELECT *, {_SQL_ISSUES} AS issues FROM (SELECT *, {_sql_flags()} FROM normalized) f"
)

QUALITY_ANOMALIES_SQL = SILVER_CTES_SQL + (
    f"SELECT *, {_SQL_ISSUES} AS issues FROM (SELECT *, {_sql_flags()} FROM filled) f WHERE "
    + " OR ".join(FLAG_NAMES)
)

DQ_ISSUE_COUNTS_SQL = (
    f"WITH a AS ({QUALITY_ANOMALIES_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS flag, '{label}' AS label, CAST(count_if({name}) AS BIGINT) AS rows FROM a"
        for name, label in QUALITY_FLAGS
    )
)

DQ_ISSUE_COUNTS_BY_COMPANY_SQL = (
    f"WITH a AS ({QUALITY_ANOMALIES_SQL}) "
    + " UNION ALL ".join(
        f"SELECT company_name, '{name}' AS flag, CAST(COUNT(*) AS BIGINT) AS rows FROM a WHERE {name} GROUP BY company_name"
        for name in FLAG_NAMES
    )
)


def _profile_sql(table: str) -> str:
    parts = []
    for c in POSTING_COLUMNS:
        blanks = (
            f"CAST(count_if({c} IS NOT NULL AND trim({c}, ' ') = '') AS BIGINT)" if c in TEXT_COLUMNS else "CAST(0 AS BIGINT)"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, "
            f"CAST(count_if({c} IS NULL) AS BIGINT) AS nulls, {blanks} AS blanks, "
            f"CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct_values FROM {table}"
        )
    return " UNION ALL ".join(parts)


BRONZE_COLUMN_PROFILE_SQL = _profile_sql("posting_history") + " UNION ALL " + _profile_sql("posting_current")

_COLS = ", ".join(POSTING_COLUMNS)

DEPARTMENT_MAPPING_REPORT_SQL = (
    f"SELECT NULLIF(trim(department, ' '), '') AS raw_department, {_sql_department('department')} AS department, "
    f"CAST(COUNT(*) AS BIGINT) AS rows FROM (SELECT {_COLS} FROM posting_history UNION ALL SELECT {_COLS} FROM posting_current) u "
    "GROUP BY 1, 2"
)

LOCATION_MAPPING_REPORT_SQL = (
    f"SELECT NULLIF(trim(location, ' '), '') AS raw_location, {_sql_location('location')} AS location, "
    f"CAST(COUNT(*) AS BIGINT) AS rows FROM (SELECT {_COLS} FROM posting_history UNION ALL SELECT {_COLS} FROM posting_current) u "
    "GROUP BY 1, 2"
)

_TAGGED_LANDING_SQL = (
    f"SELECT {_COLS}, TRUE AS h FROM posting_history UNION ALL SELECT {_COLS}, FALSE AS h FROM posting_current"
)
POSTING_DUPLICATE_GROUPS_SQL = (
    f"WITH normalized AS ({normalized_select_sql(_TAGGED_LANDING_SQL, extra=', h')}) "
    f"SELECT {_COLS}, CAST(COUNT(*) AS BIGINT) AS copies, CAST(count_if(h) AS BIGINT) AS from_history, "
    f"CAST(count_if(NOT h) AS BIGINT) AS from_current FROM normalized GROUP BY ALL HAVING COUNT(*) >= 2"
)
