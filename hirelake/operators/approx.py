"""Approximate distinct counts and quantiles for very large histories.

HyperLogLog sketches merge map-side, so a group of
any size costs one small sketch per task instead of a shuffle of its distinct
ids; percentiles use Spark's mergeable quantile summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import month_start
from hirelake.operators.reports import labelled_department

# Size of the distinct-count sketches (logarithm): 14 keeps the standard error
# under 1%, and small groups are counted exactly.
SKETCH_SIZE = 14
# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _distinct(column: Column | str, size: int) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, size)), F.lit(0)).cast("long")


def monthly_activity_approx(filled: DataFrame, size: int = SKETCH_SIZE, sort: bool = True) -> DataFrame:
    """Estimated distinct jobs opened and closed per month of the filled open date."""
    out = filled.groupBy(month_start(F.col("open_date_filled")).alias("month_start")).agg(
        _distinct("job_id", size).alias("roles_opened"),
        _distinct(F.when(F.col("close_date").isNotNull(), F.col("job_id")), size).alias("roles_closed"),
    )
    return out.orderBy(F.desc("month_start")) if sort else out


def openings_by_group_approx(filled: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct jobs opened per month, department and location."""
    return filled.groupBy(
        month_start(F.col("open_date_filled")).alias("month_start"), "department", "location"
    ).agg(_distinct("job_id", size).alias("jobs_opened"))


def time_to_fill_quantiles_approx(detail: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of days to fill per labelled department."""
    q = F.percentile_approx("days_to_fill", [0.5, 0.9], accuracy)
    return (
        detail.groupBy(labelled_department().alias("department"))
        .agg(q.alias("q"), F.count(F.lit(1)).alias("roles_closed"))
        .select(
            "department",
            F.col("q")[0].cast("int").alias("p50_days"),
            F.col("q")[1].cast("int").alias("p90_days"),
            "roles_closed",
        )
    )
