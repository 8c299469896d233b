"""Distinct jobs for every mix of company, department, location and opening month.

Distinct counts do not add up, sets of jobs do.  Each combination of values
keeps its jobs as bits: one 64-bit word for 64 neighbouring ids.  Words of
several combinations join with a bitwise OR, and their set bits are the exact
number of distinct jobs, so any question is answered from the stored words.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import month_start
from hirelake.operators.cleaning import SILVER_CTES_SQL
from hirelake.operators.reports import labelled_department, labelled_location

ATTRIBUTES = ["company_name", "department", "location", "month_start"]


def job_words(filled: DataFrame) -> DataFrame:
    """One row per combination of attributes and word of job ids: word (NULL for postings without an id) and bits.

    Repeated rows change nothing, and a job with a large share of them is one bit
    before any row is shuffled.
    """
    cells = filled.select(
        "company_name",
        labelled_department().alias("department"),
        labelled_location().alias("location"),
        month_start(F.col("open_date_filled")).alias("month_start"),
        F.shiftright("job_id", 6).alias("word"),
        F.coalesce(F.expr("shiftleft(1L, cast(job_id & 63 as int))"), F.lit(0)).alias("bits"),
    )
    return cells.groupBy(*ATTRIBUTES, "word").agg(F.bit_or("bits").alias("bits"))


def count_jobs(words: DataFrame, by: list[str]) -> DataFrame:
    """Distinct jobs per combination of the attributes `by`, from stored words (filter them to slice)."""
    merged = words.groupBy(*by, "word").agg(F.bit_or("bits").alias("bits"))
    return merged.groupBy(*by).agg(F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).cast("long").alias("jobs"))


def job_count_cube(words: DataFrame) -> DataFrame:
    """Distinct jobs for all sixteen choices of attributes; those not chosen are NULL.

    `by_company` tells a missing company from all companies.  An empty table
    gives no rows.
    """
    choices = [[*chosen, "word"] for n in range(len(ATTRIBUTES) + 1) for chosen in combinations(ATTRIBUTES, n)]
    columns = [F.col(c) for c in (*ATTRIBUTES, "word")]
    sets = [[F.col(c) for c in choice] for choice in choices]
    merged = words.groupingSets(sets, *columns).agg(F.bit_or("bits").alias("bits"), F.grouping_id().alias("choice"))
    counted = merged.groupBy("choice", *ATTRIBUTES).agg(F.sum(F.bit_count("bits")).cast("long").alias("jobs"))
    # the first attribute is the highest of the bits that mark what a row is not grouped by
    by_company = F.col("choice").bitwiseAND(1 << len(ATTRIBUTES)) == 0
    return counted.select(by_company.alias("by_company"), *ATTRIBUTES, "jobs")


# Reference SQL (DuckDB)
JOB_COUNT_CUBE_SQL = SILVER_CTES_SQL.rstrip() + (
    ", cells AS (SELECT job_id, company_name, COALESCE(department, 'Unknown Department') AS department, "
    "COALESCE(location, 'Unknown Location') AS location, CAST(date_trunc('month', open_date_filled) AS DATE) AS month_start "
    "FROM filled) SELECT GROUPING(company_name) = 0 AS by_company, company_name, department, location, month_start, "
    "COUNT(DISTINCT job_id) AS jobs FROM cells GROUP BY CUBE (company_name, department, location, month_start)"
)
