"""Titles that make up a notable share of all postings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.cleaning import SILVER_CTES_SQL
from hirelake.session import state_root


def frequent_titles(clean: DataFrame, min_share: str | float = "0.001") -> DataFrame:
    """Titles carried by at least `min_share` of the postings that have one, with exact counts.

    Postings are counted per title with partial counts before the shuffle, so a
    mass-posted title sends one row per task.  The share is compared in whole
    numbers: a title exactly at the threshold is returned.
    """
    share, scale = Decimal(str(min_share)).as_integer_ratio()
    if not 0 < share <= scale:
        raise ValueError("min_share must be above 0 and at most 1")
    state_root(clean.sparkSession)
    # one row per title, read for the total and for the result
    counts = clean.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("postings")).checkpoint()
    total = counts.agg(F.sum("postings")).first()[0] or 0
    least = -(-total * share // scale)
    return counts.where(F.col("postings") >= least).withColumn("share", F.col("postings") / F.lit(float(total)))


# Reference SQL (DuckDB)
FREQUENT_TITLES_SQL = SILVER_CTES_SQL.rstrip() + (
    ", titled AS (SELECT title, COUNT(*) AS postings FROM clean WHERE title IS NOT NULL GROUP BY title), "
    "whole AS (SELECT SUM(postings) AS total FROM titled) SELECT title, postings, "
    "CAST(postings AS DOUBLE) / CAST(total AS DOUBLE) AS share FROM titled, whole WHERE postings * 1000 >= total"
)
