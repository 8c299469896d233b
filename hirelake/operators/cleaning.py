"""Silver base: normalise, de-duplicate and backfill postings.

`normalize_postings` unions the two landing tables and cleans each row,
`clean_postings` removes whole-row duplicates, and `backfill_open_date` gives
every posting a usable open date.  All reports are built on these three.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import as_of_column
from hirelake.functions.text import ascii_lower, blank_to_null, rule_based_department, rule_based_location
from hirelake.schema import DEPARTMENT_RULES, LOCATION_RULES, POSTING_COLUMNS, TEXT_COLUMNS


def normalize_rows(
    rows: DataFrame,
    department_rules=DEPARTMENT_RULES,
    location_rules=LOCATION_RULES,
    repair_dates: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The nine posting columns, cleaned: blanks to NULL, canonical department
    and location, and (when `repair_dates`) a close date before the open date
    dropped.  Columns named in `keep` are carried through unchanged.

    Built as three projections (trim, then case-fold, then map) so each
    trimmed and folded value is computed once per row even though the
    ordered rules test it several times; Catalyst keeps the stages apart
    because the shared values are not trivially cheap.
    """
    trimmed = rows.select(
        F.col("job_id").cast("long").alias("job_id"),
        F.col("internal_job_id").cast("long").alias("internal_job_id"),
        *[blank_to_null(F.col(c)).alias(c) for c in TEXT_COLUMNS],
        "open_date",
        "close_date",
        *keep,
    )
    folded = trimmed.select(
        "*",
        ascii_lower(F.col("department")).alias("_department_folded"),
        ascii_lower(F.col("location")).alias("_location_folded"),
    )
    close = F.col("close_date")
    if repair_dates:
        close = F.when(close < F.col("open_date"), F.lit(None).cast("date")).otherwise(close)
    return folded.select(
        "job_id",
        "internal_job_id",
        "absolute_url",
        "title",
        rule_based_department(F.col("department"), F.col("_department_folded"), department_rules).alias("department"),
        rule_based_location(F.col("location"), F.col("_location_folded"), location_rules).alias("location"),
        "company_name",
        "open_date",
        close.alias("close_date"),
        *keep,
    )


def union_landing(history: DataFrame, current: DataFrame) -> DataFrame:
    """History rows followed by current rows, matched by column name; no source tag."""
    return history.select(*POSTING_COLUMNS).unionByName(current.select(*POSTING_COLUMNS))


def normalize_postings(
    history: DataFrame,
    current: DataFrame,
    department_rules=DEPARTMENT_RULES,
    location_rules=LOCATION_RULES,
) -> DataFrame:
    """One cleaned row per landing row, repeats kept.

    Text is trimmed of spaces and blanks become NULL; departments and
    locations are mapped to canonical names by ordered rules; a close date
    earlier than the open date becomes NULL.  Narrow projections: no shuffle.
    """
    return normalize_rows(union_landing(history, current), department_rules, location_rules)


def clean_postings(normalized: DataFrame) -> DataFrame:
    """Distinct normalised rows over all nine columns, NULLs comparing equal.

    De-duplication is by whole row on purpose: rows of one job that differ in
    any column all stay.  Spark removes duplicates map-side before the one
    shuffle, so repeated rows never travel.
    """
    return normalized.distinct()


def earliest_open_by_job(siblings: DataFrame) -> DataFrame:
    """Earliest non-NULL open_date per job_id (NULL job_ids form one group).

    A plain grouped MIN: partial aggregation runs before the shuffle, so even
    a job_id holding a large share of all rows sends one row per map task.
    """
    return (
        siblings.where(F.col("open_date").isNotNull())
        .groupBy("job_id")
        .agg(F.min("open_date").alias("sibling_open_date"))
    )


def backfill_open_date(
    rows: DataFrame,
    as_of: _dt.date | str | Column | None = None,
    siblings: DataFrame | None = None,
    source_column: str | None = None,
) -> DataFrame:
    """Add `open_date_filled`: the own open date, else the earliest open date
    among `siblings` rows with the same job_id, else `as_of`.

    `siblings` defaults to `rows`; any frame with the same (job_id, open_date)
    pairs gives the same result, so callers may pass the cheaper
    pre-de-duplication rows.  Rows that already have an open date pass
    through without a shuffle; only rows lacking one are joined (null-safe, so
    NULL job_ids borrow from each other) to the per-job minimum.  Unlike a
    window over job_id, a hot job_id never lands whole in one task: the join is
    a plain equi-join that adaptive execution can split when skewed.

    With `source_column`, also add that column telling where the date came
    from: 'own', 'sibling' or 'as_of'.
    """
    fallback = as_of_column(as_of)
    siblings = rows if siblings is None else siblings
    columns = rows.columns
    dated = rows.where(F.col("open_date").isNotNull()).withColumn("open_date_filled", F.col("open_date"))
    undated = rows.where(F.col("open_date").isNull()).alias("u")
    earliest = earliest_open_by_job(siblings).alias("e")
    extra_dated, extra_borrowed = [], []
    if source_column:
        extra_dated = [F.lit("own").alias(source_column)]
        extra_borrowed = [
            F.when(F.col("e.sibling_open_date").isNotNull(), F.lit("sibling")).otherwise(F.lit("as_of")).alias(source_column)
        ]
    borrowed = undated.join(earliest, F.col("u.job_id").eqNullSafe(F.col("e.job_id")), "left").select(
        *[F.col(f"u.{c}").alias(c) for c in columns],
        F.coalesce(F.col("e.sibling_open_date"), fallback).alias("open_date_filled"),
        *extra_borrowed,
    )
    return dated.select("*", *extra_dated).unionByName(borrowed)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, over tables named
# posting_history and posting_current.  Reports compose these fragments.

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _sql_blank_to_null(col: str) -> str:
    return f"NULLIF(trim({col}, ' '), '')"


def _sql_department(col: str) -> str:
    raw = _sql_blank_to_null(col)
    folded = f"translate({raw}, '{_UPPER}', '{_LOWER}')"
    whens = " ".join(f"WHEN starts_with({folded}, '{w}') THEN '{label}'" for w, label in DEPARTMENT_RULES)
    return f"CASE {whens} ELSE {raw} END"


def _sql_location(col: str) -> str:
    raw = _sql_blank_to_null(col)
    folded = f"translate({raw}, '{_UPPER}', '{_LOWER}')"
    whens = " ".join(f"WHEN contains({folded}, '{p}') THEN '{label}'" for p, label in LOCATION_RULES)
    return f"CASE {whens} ELSE {raw} END"


_COLS = ", ".join(POSTING_COLUMNS)

LANDING_UNION_SQL = f"SELECT {_COLS} FROM posting_history UNION ALL SELECT {_COLS} FROM posting_current"


def normalized_select_sql(source: str, repair_dates: bool = True, extra: str = "") -> str:
    """Normalising SELECT over `source`; `extra` is appended to the column list."""
    close = "CASE WHEN close_date < open_date THEN NULL ELSE close_date END" if repair_dates else "close_date"
    return (
        "SELECT CAST(job_id AS BIGINT) AS job_id, CAST(internal_job_id AS BIGINT) AS internal_job_id, "
        f"{_sql_blank_to_null('absolute_url')} AS absolute_url, {_sql_blank_to_null('title')} AS title, "
        f"{_sql_department('department')} AS department, {_sql_location('location')} AS location, "
        f"{_sql_blank_to_null('company_name')} AS company_name, open_date, {close} AS close_date{extra} "
        f"FROM ({source}) landing"
    )


NORMALIZE_POSTINGS_SQL = normalized_select_sql(LANDING_UNION_SQL)

# CTEs every report starts from: normalized, clean and (backfilled) filled.
SILVER_CTES_SQL = (
    f"WITH normalized AS ({NORMALIZE_POSTINGS_SQL}), "
    "clean AS (SELECT DISTINCT * FROM normalized), "
    "filled AS (SELECT c.*, COALESCE(c.open_date, MIN(c.open_date) OVER (PARTITION BY c.job_id), "
    "current_date) AS open_date_filled FROM clean c) "
)

CLEAN_POSTINGS_SQL = SILVER_CTES_SQL + "SELECT * FROM clean"
BACKFILL_OPEN_DATE_SQL = SILVER_CTES_SQL + "SELECT * FROM filled"
