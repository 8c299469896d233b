"""As-of joins: to each row, what was known on its day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import utc_date
from hirelake.schema import POSTING_COLUMNS


def latest_by_day(asked: DataFrame, known: DataFrame, key: str, rank: Column, values: list[str]) -> DataFrame:
    """For each distinct (key, day) of `asked`, the values of the best row of `known` up to that day.

    Both have the columns `key` and `day`; among a key's rows of one day the one
    with the greatest `rank` counts, and a later day beats an earlier one.  Both
    sides are reduced to one row per key and day before they are put in order,
    so a key holds at most two rows per calendar day however many rows it has.
    Returns key, day and the struct `known`, without (key, day) that have none.
    """
    days = asked.where(F.col(key).isNotNull() & F.col("day").isNotNull()).select(key, "day").distinct()
    best = (
        known.where(F.col(key).isNotNull() & F.col("day").isNotNull())
        .groupBy(key, "day")
        .agg(F.max_by(F.struct(*values), rank).alias("known"))
    )
    both = days.withColumn("known", F.lit(None).cast(best.schema["known"].dataType)).withColumn("_asked", F.lit(1))
    both = both.unionByName(best.withColumn("_asked", F.lit(0)))
    so_far = Window.partitionBy(key).orderBy("day", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("known", F.last("known", ignorenulls=True).over(so_far))
    return found.where((F.col("_asked") == 1) & F.col("known").isNotNull()).drop("_asked")


def postings_as_of_feed(postings: DataFrame, versions: DataFrame) -> DataFrame:
    """Each posting with the version of its job that a board's feed showed on its open date.

    `versions` are the rows of `feed_job_versions`.  Of the versions of any board
    that had begun by the open date (UTC), the latest counts; ties go to the
    smaller board_id, then to the later version.  `in_force` tells whether it was
    still shown on that day.  Postings without job_id, open date or such a
    version keep their row, with no version and `in_force` false.

    The versions are found per job and day and joined back by both, so a job
    with a large share of all postings can be split over tasks.
    """
    shown = versions.select(
        "job_id",
        utc_date(F.col("valid_from")).alias("day"),
        "valid_from",
        "board_id",
        "version_no",
        F.col("title").alias("feed_title"),
        F.col("department").alias("feed_department"),
        F.col("location").alias("feed_location"),
        utc_date(F.col("valid_to")).alias("ended_on"),
    )
    rank = F.struct("valid_from", -F.col("board_id"), "version_no")
    columns = ["board_id", "version_no", "feed_title", "feed_department", "feed_location"]
    asked = postings.select("job_id", F.col("open_date").alias("day"))
    found = latest_by_day(asked, shown, "job_id", rank, [*columns, "ended_on"]).withColumnRenamed("day", "open_date")
    in_force = F.col("known").isNotNull() & (F.col("known.ended_on").isNull() | (F.col("known.ended_on") > F.col("open_date")))
    return postings.join(found, ["job_id", "open_date"], "left").select(
        *POSTING_COLUMNS, *[f"known.{c}" for c in columns], in_force.alias("in_force")
    )


# Reference SQL (DuckDB) over the views clean (postings) and versions.
POSTINGS_AS_OF_FEED_SQL = (
    "WITH matched AS (SELECT c.*, v.board_id, v.version_no, v.title AS feed_title, v.department AS feed_department, "
    "v.location AS feed_location, v.board_id IS NOT NULL AND (v.valid_to IS NULL OR CAST(v.valid_to AS DATE) > c.open_date) "
    "AS in_force, ROW_NUMBER() OVER (PARTITION BY c.n ORDER BY v.valid_from DESC, v.board_id, v.version_no DESC) AS place "
    "FROM (SELECT *, ROW_NUMBER() OVER () AS n FROM clean) c LEFT JOIN versions v "
    "ON v.job_id = c.job_id AND CAST(v.valid_from AS DATE) <= c.open_date) "
    "SELECT * EXCLUDE (n, place) FROM matched WHERE place = 1"
)
