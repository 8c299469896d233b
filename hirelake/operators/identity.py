"""Job identity: id conflicts, reopened jobs, linked requisitions and reposts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.cleaning import SILVER_CTES_SQL
from hirelake.operators.components import connected_components
from hirelake.schema import POSTING_COLUMNS


def feed_history_diff(history: DataFrame, current: DataFrame) -> DataFrame:
    """Per non-NULL job_id: whether it is in the history and/or current landing
    table, whether history holds it open, and a status: 'listed' (both), 'new'
    (current only), 'unlisted' (history only and open there) or 'closed'."""
    tagged = (
        history.select("job_id", F.lit(True).alias("h"), F.col("close_date").isNull().alias("open_h"))
        .unionByName(current.select("job_id", F.lit(False).alias("h"), F.lit(False).alias("open_h")))
        .where(F.col("job_id").isNotNull())
    )
    per_job = tagged.groupBy("job_id").agg(
        F.bool_or("h").alias("in_history"),
        F.bool_or(~F.col("h")).alias("in_current"),
        F.bool_or("open_h").alias("open_in_history"),
    )
    status = (
        F.when(F.col("in_history") & F.col("in_current"), F.lit("listed"))
        .when(F.col("in_current"), F.lit("new"))
        .when(F.col("open_in_history"), F.lit("unlisted"))
        .otherwise(F.lit("closed"))
    )
    return per_job.select("job_id", "in_history", "in_current", "open_in_history", status.alias("status"))


def job_id_conflicts(clean: DataFrame) -> DataFrame:
    """Job ids whose clean rows carry more than one requisition id, URL or company."""
    per_job = clean.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.count_distinct("internal_job_id").alias("internal_ids"),
        F.count_distinct("absolute_url").alias("urls"),
        F.count_distinct("company_name").alias("companies"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_job.where((F.col("internal_ids") > 1) | (F.col("urls") > 1) | (F.col("companies") > 1))


def frequently_reopened_jobs(clean: DataFrame, min_openings: int = 3) -> DataFrame:
    """Job ids opened on at least `min_openings` distinct dates, with the first
    and last open date and the job's clean row count."""
    per_job = clean.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.count_distinct("open_date").alias("openings"),
        F.min("open_date").alias("first_open"),
        F.max("open_date").alias("last_open"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_job.where(F.col("openings") >= min_openings)


def job_identity_components(clean: DataFrame) -> DataFrame:
    """Connected components of job ids linked through shared requisition ids.

    Each job id is linked to the smallest one of its requisition, so a
    requisition with many jobs adds as many links; rounds grow with the
    logarithm of the longest chain.
    """
    jobs = clean.where(F.col("job_id").isNotNull()).select("job_id").distinct()
    edges = clean.where(F.col("job_id").isNotNull() & F.col("internal_job_id").isNotNull())
    edges = edges.select("job_id", "internal_job_id").distinct()
    smallest = edges.groupBy("internal_job_id").agg(F.min("job_id").alias("first_job"))
    components = connected_components(edges.join(smallest, "internal_job_id").select("job_id", "first_job"))
    labels = jobs.join(components.withColumnRenamed("node", "job_id"), "job_id", "left").select(
        "job_id", F.coalesce("component", "job_id").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_jobs"))
    return labels.join(sizes, "label").select("job_id", F.col("label").alias("component_id"), "component_jobs")


def repost_candidates(clean: DataFrame, window_days: int = 30) -> DataFrame:
    """Pairs of different job ids at one company with the same lower-cased title
    and location (NULLs match) whose open dates are at most `window_days` apart.

    A band join, not a cross product: rows are first reduced to distinct
    (company, title_key, location, job_id, open_date); each is put in the
    `window_days`-wide bucket of its open date, and joined only with rows of
    the same group in its own or a neighbouring bucket; two dates at most
    `window_days` apart always lie in such buckets, and each pair meets once.
    """
    if window_days < 0:
        raise ValueError("window_days must be non-negative")
    width = max(window_days, 1)
    base = (
        clean.where(
            F.col("job_id").isNotNull()
            & F.col("company_name").isNotNull()
            & F.col("title").isNotNull()
            & F.col("open_date").isNotNull()
        )
        .select(
            "company_name",
            F.lower("title").alias("title_key"),
            "location",
            "job_id",
            "open_date",
        )
        .distinct()
        .withColumn("day", F.datediff("open_date", F.lit("1970-01-01").cast("date")))
        .withColumn("bucket", F.floor(F.col("day") / width))
    )
    left = base.select(
        F.col("company_name").alias("c"),
        F.col("title_key").alias("t"),
        F.col("location").alias("l"),
        F.col("job_id").alias("job_id_a"),
        F.col("day").alias("day_a"),
        F.col("bucket").alias("bucket_a"),
    )
    right = base.select(
        F.col("company_name").alias("c2"),
        F.col("title_key").alias("t2"),
        F.col("location").alias("l2"),
        F.col("job_id").alias("job_id_b"),
        F.col("day").alias("day_b"),
        F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1)).alias("bucket_b"),
    )
    pairs = left.join(
        right,
        (F.col("c") == F.col("c2"))
        & (F.col("t") == F.col("t2"))
        & F.col("l").eqNullSafe(F.col("l2"))
        & (F.col("bucket_a") == F.col("bucket_b"))
        & (F.col("job_id_a") < F.col("job_id_b"))
        & (F.abs(F.col("day_a") - F.col("day_b")) <= window_days),
    )
    return pairs.groupBy(
        "job_id_a", "job_id_b", F.col("c").alias("company_name"), F.col("t").alias("title_key"), F.col("l").alias("location")
    ).agg(F.min(F.abs(F.col("day_a") - F.col("day_b"))).cast("int").alias("gap_days"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_COLS = ", ".join(POSTING_COLUMNS)

FEED_HISTORY_DIFF_SQL = (
    "SELECT job_id, bool_or(h) AS in_history, bool_or(NOT h) AS in_current, bool_or(open_h) AS open_in_history, "
    "CASE WHEN bool_or(h) AND bool_or(NOT h) THEN 'listed' WHEN bool_or(NOT h) THEN 'new' "
    "WHEN bool_or(open_h) THEN 'unlisted' ELSE 'closed' END AS status FROM ("
    "SELECT job_id, TRUE AS h, close_date IS NULL AS open_h FROM posting_history UNION ALL "
    "SELECT job_id, FALSE AS h, FALSE AS open_h FROM posting_current) t WHERE job_id IS NOT NULL GROUP BY job_id"
)

JOB_ID_CONFLICTS_SQL = SILVER_CTES_SQL + (
    "SELECT job_id, CAST(COUNT(DISTINCT internal_job_id) AS BIGINT) AS internal_ids, "
    "CAST(COUNT(DISTINCT absolute_url) AS BIGINT) AS urls, CAST(COUNT(DISTINCT company_name) AS BIGINT) AS companies, "
    "CAST(COUNT(*) AS BIGINT) AS rows FROM clean WHERE job_id IS NOT NULL GROUP BY job_id "
    "HAVING COUNT(DISTINCT internal_job_id) > 1 OR COUNT(DISTINCT absolute_url) > 1 OR COUNT(DISTINCT company_name) > 1"
)

FREQUENTLY_REOPENED_JOBS_SQL = SILVER_CTES_SQL + (
    "SELECT job_id, CAST(COUNT(DISTINCT open_date) AS BIGINT) AS openings, MIN(open_date) AS first_open, "
    "MAX(open_date) AS last_open, CAST(COUNT(*) AS BIGINT) AS rows FROM clean WHERE job_id IS NOT NULL "
    "GROUP BY job_id HAVING COUNT(DISTINCT open_date) >= 3"
)

REPOST_CANDIDATES_SQL = SILVER_CTES_SQL.rstrip() + (
    ", r AS (SELECT DISTINCT company_name, lower(title) AS title_key, location, job_id, open_date FROM clean "
    "WHERE job_id IS NOT NULL AND company_name IS NOT NULL AND title IS NOT NULL AND open_date IS NOT NULL) "
    "SELECT a.job_id AS job_id_a, b.job_id AS job_id_b, a.company_name, a.title_key, a.location, "
    "CAST(MIN(abs(a.open_date - b.open_date)) AS INTEGER) AS gap_days FROM r a JOIN r b "
    "ON a.company_name = b.company_name AND a.title_key = b.title_key AND a.location IS NOT DISTINCT FROM b.location "
    "AND a.job_id < b.job_id AND abs(a.open_date - b.open_date) <= 30 GROUP BY 1, 2, 3, 4, 5"
)


def requisition_time_to_fill(clean: DataFrame, components: DataFrame) -> DataFrame:
    """Days to fill per role identity rather than per posting row.

    Over clean postings with a job_id and both dates (closed on or after
    opening), grouped by the requisition-linked component of their job_id:
    how many job ids and posting rows it has, its first opening, its last
    closing, and the days between them — reposts of one role count once.
    """
    closed = clean.where(
        F.col("job_id").isNotNull()
        & F.col("open_date").isNotNull()
        & F.col("close_date").isNotNull()
        & (F.col("close_date") >= F.col("open_date"))
    ).select("job_id", "open_date", "close_date")
    per_component = (
        closed.join(components.select("job_id", "component_id"), "job_id")
        .groupBy("component_id")
        .agg(
            F.count_distinct("job_id").alias("jobs"),
            F.count(F.lit(1)).alias("postings"),
            F.min("open_date").alias("first_open"),
            F.max("close_date").alias("last_close"),
        )
    )
    return per_component.withColumn("days_to_fill", F.datediff("last_close", "first_open"))
