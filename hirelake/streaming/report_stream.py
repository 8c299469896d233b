"""Gold reports kept as stored tables that follow the landing rows as they arrive.

One stream maintains them.  It passes every distinct clean posting on once and
adds it to the counts and sums behind `roles_overview` and
`time_to_fill_by_department`.  For `monthly_activity` it also stores the months
each job opened in; when a late row moves the job's undated postings to another
month, they are taken back from the old month and added to the new one.

Each micro-batch reads the small tables the last one wrote, adds its own changes
and writes them whole under its batch id.  A replayed micro-batch starts from
the same tables and the same stream state, so no row is lost or counted twice.
Undated jobs without any dated posting open in the month of the reading day, so
they are stored without a month.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import as_of_column, days_between, month_start, round_half_away
from hirelake.operators.cleaning import SILVER_CTES_SQL
from hirelake.operators.reports import labelled_department, labelled_location
from hirelake.plans.storage import SnapshotStore
from hirelake.streaming.clean_stream import clean_postings_stream
from hirelake.streaming.common import run_available, use_rocksdb_state

OVERVIEW, ACTIVITY, FILL_TIME = "roles_overview", "monthly_activity", "time_to_fill_by_department"
JOB_MONTHS = "job_months"
_JOB_MONTHS_SCHEMA = "job_id long, month_start date, closed boolean"
# micro-batches between two that write the months of all jobs, not only those they add
MERGE_EVERY = 10

_KEYS = {OVERVIEW: ["department", "location"], ACTIVITY: ["month_start"], FILL_TIME: ["department"]}
# totals that micro-batches add to; `jobs` counts jobs of any kind, those without an id as one
_TOTALS = {
    OVERVIEW: ["total_roles", "currently_open", "closed_roles"],
    ACTIVITY: ["jobs", "roles_opened", "roles_closed"],
    FILL_TIME: ["days_to_fill", "roles_closed"],
}


def _schema(report: str) -> str:
    keys = [f"{k} {'date' if k == 'month_start' else 'string'}" for k in _KEYS[report]]
    return ", ".join(keys + [f"{t} long" for t in _TOTALS[report]])


def _add(store: SnapshotStore, report: str, batch_id: int, changes: DataFrame) -> None:
    """Store the totals of `report` after this micro-batch; groups that came to nothing disappear."""
    totals = _TOTALS[report]
    both = store.batch_state(report, batch_id, _schema(report)).unionByName(changes)
    added = both.groupBy(*_KEYS[report]).agg(*[F.sum(t).cast("long").alias(t) for t in totals])
    store.write_batch(report, batch_id, added.where(F.col(totals[0 if report != FILL_TIME else 1]) != 0))


def _add_postings(store: SnapshotStore, new: DataFrame, batch_id: int) -> None:
    """Add postings that have not been seen before to the overview and the fill times."""
    closed = F.col("close_date").isNotNull()
    rows = new.select(
        labelled_department().alias("department"),
        labelled_location().alias("location"),
        F.lit(1).alias("total_roles"),
        (~closed).cast("int").alias("currently_open"),
        closed.cast("int").alias("closed_roles"),
        days_between(F.col("close_date"), F.col("open_date")).alias("days_to_fill"),
    )
    sums = [F.sum(c).cast("long").alias(c) for c in (*_TOTALS[OVERVIEW], "days_to_fill")]
    filled = F.count("days_to_fill").alias("roles_closed")
    groups = rows.groupBy("department", "location").agg(*sums, filled).persist()  # one small row per group, written twice
    _add(store, OVERVIEW, batch_id, groups.select(*_KEYS[OVERVIEW], *_TOTALS[OVERVIEW]))
    fill_times = groups.where("roles_closed > 0").select(*_KEYS[FILL_TIME], *_TOTALS[FILL_TIME])
    _add(store, FILL_TIME, batch_id, fill_times)
    groups.unpersist()


def _stored_months(store: SnapshotStore, batch_id: int) -> DataFrame:
    """The months of all jobs before this micro-batch: the last merged ones and what was added since."""
    first = max(batch_id - 1, 0) // MERGE_EVERY * MERGE_EVERY
    parts = [store.batch_state(JOB_MONTHS, i + 1, _JOB_MONTHS_SCHEMA) for i in range(first, batch_id)]
    return reduce(DataFrame.unionByName, parts) if parts else store.batch_state(JOB_MONTHS, 0, _JOB_MONTHS_SCHEMA)


def _merged(months: DataFrame) -> DataFrame:
    """One row per job and month (NULL for undated postings), closed if any posting is."""
    return months.groupBy("job_id", "month_start").agg(F.max("closed").alias("closed"))


def monthly_changes(before: DataFrame, new: DataFrame) -> DataFrame:
    """What `new` months of jobs add to and take from the monthly activity, given those stored `before`.

    A job's undated postings count in its first month, or without a month if it has none.
    """
    touched = new.select(F.col("job_id").alias("touched")).distinct()
    known = before.join(touched, F.col("job_id").eqNullSafe(F.col("touched")), "left_semi")
    rows = known.withColumn("known", F.lit(True)).unionByName(new.withColumn("known", F.lit(False)))
    months = rows.groupBy("job_id", "month_start").agg(
        F.max("known").alias("known"), F.max(F.col("known") & F.col("closed")).alias("known_closed"), F.max("closed").alias("closed")
    )
    job = Window.partitionBy("job_id")
    month, undated = F.col("month_start"), F.col("month_start").isNull()

    def counted(present: Column, closed: Column) -> tuple[Column, Column]:
        home = F.min(F.when(present, month)).over(job)
        undated_closed = F.coalesce(F.max(undated & present & closed).over(job), F.lit(False))
        opened = present & (~undated | home.isNull())
        return opened.cast("int"), (opened & (closed | (month.eqNullSafe(home) & undated_closed))).cast("int")

    (jobs_before, closed_before), (jobs, closed) = counted(F.col("known"), F.col("known_closed")), counted(F.lit(True), F.col("closed"))
    has_id = F.col("job_id").isNotNull().cast("int")
    changes = months.select("month_start", has_id.alias("has_id"), (jobs - jobs_before).alias("jobs"), (closed - closed_before).alias("closed"))
    return changes.groupBy("month_start").agg(
        F.sum("jobs").alias("jobs"),
        F.sum(F.col("has_id") * F.col("jobs")).alias("roles_opened"),
        F.sum(F.col("has_id") * F.col("closed")).alias("roles_closed"),
    )


def _add_months(store: SnapshotStore, new: DataFrame, batch_id: int) -> None:
    """Add postings that have not been seen before to the months of their jobs and to the monthly activity."""
    months = new.select("job_id", month_start(F.col("open_date")).alias("month_start"), F.col("close_date").isNotNull().alias("closed"))
    before = _stored_months(store, batch_id)
    merge = batch_id > 0 and batch_id % MERGE_EVERY == 0
    store.write_batch(JOB_MONTHS, batch_id, _merged(before.unionByName(months) if merge else months))
    _add(store, ACTIVITY, batch_id, monthly_changes(before, _merged(months)))


def maintain_gold_reports(history: DataFrame, current: DataFrame, store: SnapshotStore, name: str = "gold_reports") -> None:
    """Bring the stored reports up to date with all landing rows that have arrived."""
    use_rocksdb_state(history.sparkSession)

    def add_postings(batch: DataFrame, batch_id: int) -> None:
        # read for each report, but taken from the stream's state once
        new = batch.select("job_id", "department", "location", "open_date", "close_date").persist()
        _add_postings(store, new, batch_id)
        _add_months(store, new, batch_id)
        new.unpersist()

    postings = clean_postings_stream(history, current).writeStream.foreachBatch(add_postings)
    run_available(postings, store.append_folder(f"{name}/postings_checkpoint"))


def read_gold_reports(store: SnapshotStore, as_of: _dt.date | str | Column | None = None) -> DataFrame:
    """The stored reports, one row per report row and measure.

    Columns: report, department, location, month_start (NULL where the report
    has no such column), measure and value.
    """

    def measures(report: str, rows: DataFrame, names: list[str]) -> DataFrame:
        stack = ", ".join(f"'{n}', cast({n} as long)" for n in names)
        keys = [
            (F.col(k) if k in _KEYS[report] else F.lit(None).cast("date" if k == "month_start" else "string")).alias(k)
            for k in ("department", "location", "month_start")
        ]
        stacked = F.expr(f"stack({len(names)}, {stack})").alias("measure", "value")
        return rows.select(F.lit(report).alias("report"), *keys, stacked)

    overview, activity, fill_time = (store.latest_state(r, _schema(r)) for r in (OVERVIEW, ACTIVITY, FILL_TIME))
    month = F.coalesce("month_start", month_start(as_of_column(as_of)))
    activity = activity.groupBy(month.alias("month_start")).agg(*[F.sum(t).alias(t) for t in _TOTALS[ACTIVITY]])
    average = round_half_away(F.col("days_to_fill") / F.col("roles_closed")).alias("avg_days_to_fill")
    return (
        measures(OVERVIEW, overview, _TOTALS[OVERVIEW])
        .unionByName(measures(ACTIVITY, activity, ["roles_opened", "roles_closed"]))
        .unionByName(measures(FILL_TIME, fill_time.select("department", "roles_closed", average), ["avg_days_to_fill", "roles_closed"]))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_DEPARTMENT = "COALESCE(department, 'Unknown Department')"
_MEASURED = "SELECT '{}' AS report, {} AS department, {} AS location, {} AS month_start, '{}' AS measure, CAST({} AS BIGINT) AS value FROM {}"
_PARTS = [
    (OVERVIEW, "department", "location", "CAST(NULL AS DATE)", "overview", ["total_roles", "currently_open", "closed_roles"]),
    (ACTIVITY, "NULL", "NULL", "month_start", "activity", ["roles_opened", "roles_closed"]),
    (FILL_TIME, "department", "NULL", "CAST(NULL AS DATE)", "fill_time", ["avg_days_to_fill", "roles_closed"]),
]

GOLD_REPORTS_SQL = (
    SILVER_CTES_SQL.rstrip()
    + f", overview AS (SELECT {_DEPARTMENT} AS department, COALESCE(location, 'Unknown Location') AS location, "
    "COUNT(*) AS total_roles, COUNT(*) FILTER (close_date IS NULL) AS currently_open, COUNT(close_date) AS closed_roles "
    "FROM clean GROUP BY 1, 2), activity AS (SELECT CAST(date_trunc('month', open_date_filled) AS DATE) AS month_start, "
    "COUNT(DISTINCT job_id) AS roles_opened, COUNT(DISTINCT job_id) FILTER (close_date IS NOT NULL) AS roles_closed "
    f"FROM filled GROUP BY 1), fill_time AS (SELECT {_DEPARTMENT} AS department, ROUND(AVG(close_date - open_date)) "
    "AS avg_days_to_fill, COUNT(*) AS roles_closed FROM clean WHERE open_date IS NOT NULL AND close_date IS NOT NULL GROUP BY 1) "
    + " UNION ALL ".join(
        _MEASURED.format(report, department, location, month, measure, measure, source)
        for report, department, location, month, source, names in _PARTS
        for measure in names
    )
)
