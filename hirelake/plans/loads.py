"""Landing loads, view publication and the full refresh.

The history load replaces `posting_history` with the typed rows of every
accepted CSV export and quarantines rejected files with their reason.  The
current load rebuilds `posting_current` per board from the latest readable
feed response.  Both write a new snapshot (see plans.storage), so a failed load
leaves the previous table in place and a rerun over the same input gives the
same table.  After the loads, the silver and gold views are republished over
the new snapshots.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hirelake.operators import cleaning, quality, reports, silver
from hirelake.operators.sizing import broadcast_if_bounded
from hirelake.plans import views
from hirelake.plans.silver import SilverBase
from hirelake.plans.storage import SnapshotStore
from hirelake.schema import POSTING_SCHEMA
from hirelake.session import state_root
from hirelake.sources import csv_exports, feeds
from hirelake.sources.fetch import land_board_feeds
from hirelake.sources.landing import read_table, table_path

LAYERS = ["bronze", "silver", "gold"]
LANDING_TABLES = ["posting_history", "posting_current"]


@dataclass
class LoadReport:
    table_name: str
    rows_loaded: int
    status: str
    detail: str = ""


def missing_layers(spark: SparkSession) -> list[str]:
    """Layers (namespaces) not yet in the catalog."""
    return [layer for layer in LAYERS if not spark.catalog.databaseExists(layer)]


def ensure_layers(spark: SparkSession) -> None:
    """Create the bronze, silver and gold namespaces when absent."""
    for layer in LAYERS:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make catalog table `name` read the Parquet data at `path`.

    An existing external table is repointed (its old files stay where they
    are); a missing one is created as an external table.  A managed table of
    that name is left alone and reported, since replacing it would delete data.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} exists as a {kind} table; expected an external landing table")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.catalog.createTable(name, path=path, source="parquet", schema=POSTING_SCHEMA)


def register_landing(spark: SparkSession, store: SnapshotStore) -> None:
    """Point bronze.posting_history / bronze.posting_current at their newest snapshots."""
    ensure_layers(spark)
    for table in LANDING_TABLES:
        path = store.latest(table)
        if path is not None:
            point_table(spark, f"bronze.{table}", path)


def load_history(spark: SparkSession, records: DataFrame, store: SnapshotStore) -> LoadReport:
    """Replace the history landing table from CSV export records.

    Rejected files (a header naming an unknown column) are written with their
    reason and raw records to a quarantine folder of this run first; then the
    typed rows of all other files become the new snapshot.
    """
    headers = csv_exports.file_headers(records)
    rejected = headers.where(F.col("rejected")).select(
        "file_id", F.concat(F.lit("unknown columns: "), F.array_join("unknown_columns", ", ")).alias("reason")
    )
    quarantine = records.join(rejected, "file_id").select("file_id", "file_name", "landed_at", "line_no", "record", "reason")
    run = store.append_folder(f"quarantine/history_csv_records/run={SnapshotStore.run_id()}")
    quarantine.write.mode("errorifexists").parquet(run)
    rows = csv_exports.bound_records(records, headers).select(*csv_exports.typed_posting_columns())
    result = store.replace("posting_history", rows)
    return LoadReport("posting_history", result.rows, "loaded")


AUDIT_TABLE = "feed_response_audit"
_AUDIT_SCHEMA = (
    "response_id long, board_id long, fetched_at timestamp, status_code int, outcome string, job_count int, object_jobs long"
)


def stored_audit(responses: DataFrame, store: SnapshotStore) -> DataFrame:
    """The response audit of `responses`, parsing only those the store has not seen.

    Each load adds the audit of its new responses to the store, so the work of
    a refresh follows what has landed since the last one.  Bodies are read for
    new responses only; everything else needs their ids.
    """
    earlier = store.batch_paths(AUDIT_TABLE)
    new = responses
    if earlier:
        known = store.read_batches(AUDIT_TABLE, _AUDIT_SCHEMA).select("response_id")
        state_root(responses.sparkSession)
        new_ids = responses.select("response_id").distinct().join(known, "response_id", "left_anti").checkpoint()
        new = responses.join(broadcast_if_bounded(new_ids, new_ids.count()), "response_id", "left_semi")
    store.write_batch(AUDIT_TABLE, len(earlier), feeds.feed_response_audit(new))
    audit = store.read_batches(AUDIT_TABLE, _AUDIT_SCHEMA)
    return audit.join(responses.select("response_id"), "response_id", "left_semi") if earlier else audit


def load_current(
    spark: SparkSession, responses: DataFrame, boards: DataFrame, store: SnapshotStore
) -> LoadReport:
    """Rebuild the current landing table from board responses.

    Each board with a readable response carrying jobs gets the jobs of its
    latest such response; every other board keeps its previous rows.  With no
    such board at all, nothing is written and the old snapshot stays.
    """
    board_count = boards.count()
    audit = stored_audit(responses, store)
    chosen = feeds.chosen_responses(audit, boards)
    chosen_boards = chosen.count()
    previous = store.read("posting_current", POSTING_SCHEMA)
    if chosen_boards == 0:
        return LoadReport("posting_current", previous.count(), "skipped", f"{board_count} boards skipped")
    rows, _ = feeds.feed_snapshot(responses, boards, previous, audit, board_count)
    result = store.replace("posting_current", rows)
    return LoadReport("posting_current", result.rows, "loaded", f"{board_count - chosen_boards} boards skipped")


def publish_views(spark: SparkSession) -> DataFrame:
    """Create or replace the five silver and four gold views over the bronze
    landing tables (see plans.views); one row per view."""
    return views.publish_sql_views(spark)


def register_input_tables(spark: SparkSession, base_dir: str) -> None:
    """Point bronze.posting_history / bronze.posting_current at the landing
    tables stored in `base_dir`."""
    ensure_layers(spark)
    for table in LANDING_TABLES:
        point_table(spark, f"bronze.{table}", table_path(base_dir, table))


def full_refresh(
    spark: SparkSession,
    records: DataFrame,
    responses: DataFrame | Callable[[], DataFrame],
    boards: DataFrame,
    store: SnapshotStore,
    initial_current: DataFrame | None = None,
) -> list[LoadReport]:
    """Ensure the layers, load history, then current, then republish the views.

    Stops at the first failure: if the history load raises, the current table
    is not touched and the exception propagates.  `responses` may be a function
    that fetches them, called once the history is loaded.  `initial_current`
    seeds the current table the first time (the feed load keeps rows of boards
    without a fresh response).
    """
    ensure_layers(spark)
    if not store.has("posting_current"):
        seed = initial_current if initial_current is not None else spark.createDataFrame([], POSTING_SCHEMA)
        store.replace("posting_current", seed)
    history_report = load_history(spark, records, store)
    current_report = load_current(spark, responses() if callable(responses) else responses, boards, store)
    publish_store(spark, store)
    return [history_report, current_report]


def publish_store(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """Register the newest landing tables of `store` and publish the views over them.

    A refresh does this itself.  Call it in a later application whose catalog
    does not outlive the process, to read what an earlier one loaded.
    """
    register_landing(spark, store)
    return publish_views(spark)


def refresh_from_sources(
    spark: SparkSession,
    csv_path: str,
    boards: DataFrame,
    store: SnapshotStore,
    initial_current: DataFrame | None = None,
) -> tuple[list[LoadReport], DataFrame]:
    """Full refresh from the CSV exports under `csv_path` and the feeds of all active boards.

    Raw responses are kept in the store's `feed_responses` folder, one run
    each.  Returns the load reports and the boards whose fetch failed
    (board_id, company_name, status_code, reason); those keep their rows.
    """
    landed: list[DataFrame] = []

    def fetched() -> DataFrame:
        landed.append(land_board_feeds(boards, store.append_folder("feed_responses")))
        return landed[0]

    records = csv_exports.records_from_files(spark, csv_path)
    loaded = full_refresh(spark, records, fetched, boards, store, initial_current)
    failed = landed[0].where(F.col("status_code") != 200).join(boards.select("board_id", "company_name"), "board_id")
    return loaded, failed.select("board_id", "company_name", "status_code", F.col("body").alias("reason"))


_REPORT_SCHEMA = StructType(
    [StructField("table_name", StringType()), StructField("rows_loaded", LongType()), StructField("status", StringType())]
)


def refresh_report_frame(spark: SparkSession, loads: list[LoadReport]) -> DataFrame:
    """Load reports as rows of (table_name, rows_loaded, status)."""
    return spark.createDataFrame([(r.table_name, r.rows_loaded, r.status) for r in loads], _REPORT_SCHEMA)


def new_store(spark: SparkSession, name: str = "warehouse") -> SnapshotStore:
    """A fresh store under the session's shared state folder."""
    return SnapshotStore(spark, f"{state_root(spark)}/{name}-{uuid.uuid4().hex[:12]}")


# ---------------------------------------------------------------------------
# post-load validation


def refresh_validation_report(
    base: SilverBase, as_of: _dt.date | str | Column | None = None
) -> DataFrame:
    """Row counts of both landing tables and the checked views, in one job.

    Each relation contributes one aggregated row; the union runs as a single
    Spark job instead of eight separate counts.
    """

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("relation"), "row_count")

    filled = base.filled(as_of)
    parts = [
        counted("posting_history", base.history),
        counted("posting_current", base.current),
        counted("clean_postings", base.clean),
        counted("quality_anomalies", quality.quality_anomalies(filled)),
        counted("roles_overview", reports.roles_overview(base.clean, sort=False)),
        counted("monthly_activity", reports.monthly_activity(base.filled_rows(as_of), sort=False)),
        counted("time_to_fill_by_department", reports.time_to_fill_by_department(base.clean, sort=False)),
        counted("open_roles_detail", reports.open_roles_detail(base.clean, as_of, base.normalized, sort=False)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_consistency_checks(
    base: SilverBase, as_of: _dt.date | str | Column | None = None
) -> DataFrame:
    """Cross-report invariants after a refresh, one boolean per check.

    Every check compares aggregates of the reports; the aggregates are
    unioned as named metrics and folded into one row, so the whole gate is one
    Spark job.
    """
    overview = reports.roles_overview(base.clean, sort=False)
    detail = silver.filling_time_detail(base.clean)
    fill_time = reports.time_to_fill_by_department(base.clean, sort=False)
    activity = reports.monthly_activity(base.filled_rows(as_of), sort=False)
    open_roles = reports.open_roles_detail(base.clean, as_of, base.normalized, sort=False)

    def metric(name: str, df: DataFrame, value: Column) -> DataFrame:
        return df.agg(F.coalesce(value, F.lit(0)).cast("long").alias("value")).select(
            F.lit(name).alias("metric"), "value"
        )

    metrics = [
        metric("overview_bad_totals", overview, F.count_if(F.col("total_roles") != F.col("currently_open") + F.col("closed_roles"))),
        metric("overview_total", overview, F.sum("total_roles")),
        metric("overview_open", overview, F.sum("currently_open")),
        metric("clean_rows", base.clean, F.count(F.lit(1))),
        metric("inverted", base.clean, F.count_if(F.col("close_date") < F.col("open_date"))),
        metric("open_rows", open_roles, F.count(F.lit(1))),
        metric("detail_rows", detail, F.count(F.lit(1))),
        metric("fill_closed", fill_time, F.sum("roles_closed")),
        metric("over_closed", activity, F.count_if(F.col("roles_closed") > F.col("roles_opened"))),
    ]
    union = metrics[0]
    for m in metrics[1:]:
        union = union.unionByName(m)
    names = ["overview_bad_totals", "overview_total", "overview_open", "clean_rows", "inverted", "open_rows",
             "detail_rows", "fill_closed", "over_closed"]
    wide = union.agg(*[F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n) for n in names])
    checks = {
        "overview_totals": F.col("overview_bad_totals") == 0,
        "overview_sum": F.col("overview_total") == F.col("clean_rows"),
        "open_roles_sum": F.col("open_rows") == F.col("overview_open"),
        "fill_time_sum": F.col("fill_closed") == F.col("detail_rows"),
        "closed_within_opened": F.col("over_closed") == 0,
        "no_inverted_dates": F.col("inverted") == 0,
    }
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    return wide.select(*[c.alias(n) for n, c in checks.items()]).selectExpr(
        f"stack({len(checks)}, {stack}) AS (check_name, passed)"
    )


# ---------------------------------------------------------------------------
# jobs over a folder of input tables


def run_full_refresh(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Full refresh from the raw inputs in `base_dir`; returns one row per landing table.

    `store` is the folder that keeps the landing tables; a later run builds on
    what it finds there.  By default, a fresh one under the session's state folder.
    """
    target = SnapshotStore(spark, store) if store else new_store(spark)
    loads = full_refresh(
        spark,
        read_table(spark, base_dir, "history_csv_records"),
        read_table(spark, base_dir, "feed_responses"),
        read_table(spark, base_dir, "job_boards"),
        target,
        initial_current=read_table(spark, base_dir, "posting_current"),
    )
    return refresh_report_frame(spark, loads)


def run_refresh_from_sources(spark: SparkSession, base_dir: str, csv_path: str | None = None, store: str | None = None) -> DataFrame:
    """Full refresh from CSV files (default: `history_csv` in `base_dir`) and the feed
    addresses in `job_boards`; returns one row per landing table."""
    target = SnapshotStore(spark, store) if store else new_store(spark)
    boards = read_table(spark, base_dir, "job_boards")
    loaded, failed = refresh_from_sources(spark, csv_path or f"{base_dir}/history_csv", boards, target)
    failed.write.mode("errorifexists").parquet(target.append_folder(f"failed_fetches/run={SnapshotStore.run_id()}"))
    return refresh_report_frame(spark, loaded)


def published_tables(spark: SparkSession) -> SilverBase:
    """The silver frames over the bronze tables of the session's catalog."""
    return SilverBase.from_frames(spark.table(views.HISTORY_TABLE), spark.table(views.CURRENT_TABLE))


def run_view_publication(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point the bronze tables at `base_dir` and publish the nine views."""
    register_input_tables(spark, base_dir)
    return publish_views(spark)


def run_refresh_validation_report(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Row counts of both landing tables and the checked reports in `base_dir`."""
    state_root(spark)
    return refresh_validation_report(SilverBase.read(spark, base_dir).materialized(), as_of)


def run_report_consistency_checks(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Cross-report consistency checks over the landing tables in `base_dir`."""
    state_root(spark)
    return report_consistency_checks(SilverBase.read(spark, base_dir).materialized(), as_of)


# Reference SQL (DuckDB): the validation report's counts, from the reports' own SQL.
def _refresh_validation_sql() -> str:
    parts = [
        ("posting_history", "SELECT * FROM posting_history"),
        ("posting_current", "SELECT * FROM posting_current"),
        ("clean_postings", cleaning.CLEAN_POSTINGS_SQL),
        ("quality_anomalies", quality.QUALITY_ANOMALIES_SQL),
        ("roles_overview", reports.ROLES_OVERVIEW_SQL),
        ("monthly_activity", reports.MONTHLY_ACTIVITY_SQL),
        ("time_to_fill_by_department", reports.TIME_TO_FILL_BY_DEPARTMENT_SQL),
        ("open_roles_detail", reports.OPEN_ROLES_DETAIL_SQL),
    ]
    return " UNION ALL ".join(
        f"SELECT '{name}' AS relation, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({sql}) r" for name, sql in parts
    )


REFRESH_VALIDATION_REPORT_SQL = _refresh_validation_sql()


def _consistency_sql() -> str:
    ro = f"({reports.ROLES_OVERVIEW_SQL})"
    checks = {
        "overview_totals": f"(SELECT COALESCE(bool_and(total_roles = currently_open + closed_roles), TRUE) FROM {ro} a)",
        "overview_sum": f"(SELECT COALESCE(SUM(total_roles), 0) FROM {ro} a) = (SELECT COUNT(*) FROM ({cleaning.CLEAN_POSTINGS_SQL}) b)",
        "open_roles_sum": f"(SELECT COUNT(*) FROM ({reports.OPEN_ROLES_DETAIL_SQL}) a) = (SELECT COALESCE(SUM(currently_open), 0) FROM {ro} b)",
        "fill_time_sum": f"(SELECT COALESCE(SUM(roles_closed), 0) FROM ({reports.TIME_TO_FILL_BY_DEPARTMENT_SQL}) a) "
        f"= (SELECT COUNT(*) FROM ({silver.FILLING_TIME_DETAIL_SQL}) b)",
        "closed_within_opened": f"(SELECT COUNT(*) FROM ({reports.MONTHLY_ACTIVITY_SQL}) a WHERE roles_closed > roles_opened) = 0",
        "no_inverted_dates": f"(SELECT COUNT(*) FROM ({cleaning.CLEAN_POSTINGS_SQL}) a WHERE close_date < open_date) = 0",
    }
    return " UNION ALL ".join(f"SELECT '{name}' AS check_name, {expr} AS passed" for name, expr in checks.items())


REPORT_CONSISTENCY_CHECKS_SQL = _consistency_sql()
