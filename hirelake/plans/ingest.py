"""Ingest reports and row builders over the raw inputs in a folder.

Each function takes a SparkSession and the folder holding the raw tables
(`history_csv_records`, `feed_responses`, `job_boards`, `posting_current`)
and returns a lazy DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.asof import postings_as_of_feed as with_feed_versions
from hirelake.operators.cleaning import clean_postings, normalize_rows
from hirelake.operators.closures import feed_closures
from hirelake.operators.differences import snapshot_differences as differing_rows
from hirelake.plans import loads
from hirelake.plans.storage import SnapshotStore
from hirelake.schema import POSTING_COLUMNS, POSTING_SCHEMA
from hirelake.session import state_root
from hirelake.sources import csv_exports, feeds, fetch
from hirelake.sources.landing import read_table


def history_csv_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the history load from the CSV records in `base_dir` into a fresh
    store under the session's state folder (rejected files quarantined, the
    table replaced as one snapshot) and return the table as written."""
    store = loads.new_store(spark, "history-load")
    loads.load_history(spark, read_table(spark, base_dir, "history_csv_records"), store)
    return store.read("posting_history", POSTING_SCHEMA)


def history_csv_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed history rows the load writes, as a lazy frame (nothing written)."""
    return csv_exports.history_rows(read_table(spark, base_dir, "history_csv_records"))


def csv_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file: record count, missing and unknown columns, and load status."""
    return csv_exports.csv_file_audit(read_table(spark, base_dir, "history_csv_records"))


def csv_rejected_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id and date cells of accepted files that are present but cannot be coerced."""
    return csv_exports.rejected_values(read_table(spark, base_dir, "history_csv_records"))


def feed_response_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed response classified as http_error, malformed, empty or jobs."""
    return feeds.feed_response_audit(read_table(spark, base_dir, "feed_responses")).drop("object_jobs")


def feed_job_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posting rows of every job object in every readable board response."""
    return feeds.feed_job_flatten(read_table(spark, base_dir, "feed_responses"), read_table(spark, base_dir, "job_boards"))


def feed_snapshot_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the current-table load: seed a fresh store with `posting_current`
    from `base_dir`, replace each board that has a readable response with jobs,
    and return the table as written (the seed when no board had one)."""
    store = loads.new_store(spark, "feed-load")
    store.replace("posting_current", read_table(spark, base_dir, "posting_current"))
    loads.load_current(
        spark, read_table(spark, base_dir, "feed_responses"), read_table(spark, base_dir, "job_boards"), store
    )
    return store.read("posting_current", POSTING_SCHEMA)


def feed_snapshot_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the rebuilt current landing table, as a lazy frame (nothing written)."""
    rows, _ = feeds.feed_snapshot(
        read_table(spark, base_dir, "feed_responses"),
        read_table(spark, base_dir, "job_boards"),
        read_table(spark, base_dir, "posting_current"),
    )
    return rows


def feed_board_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per board: loaded or skipped, chosen response, jobs loaded, responses and last fetch."""
    return feeds.feed_board_status(read_table(spark, base_dir, "feed_responses"), read_table(spark, base_dir, "job_boards"))


def feed_job_lifespans(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last listing time and listing count of each board job."""
    return feeds.feed_job_lifespans(feed_job_flatten(spark, base_dir))


def feed_shape_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per board, how often departments and offices take each JSON shape."""
    return feeds.feed_shape_profile(read_table(spark, base_dir, "feed_responses"))


def board_feed_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch every active board in `job_boards` and land the raw responses once,
    in a fresh folder under the session's state folder; returns the landed rows."""
    boards = read_table(spark, base_dir, "job_boards")
    folder = f"{state_root(spark)}/feed-landing-{uuid.uuid4().hex[:12]}"
    return fetch.land_board_feeds(boards, folder, parallelism=spark.sparkContext.defaultParallelism)


def feed_fetch_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per board and month: fetches by outcome and the share that carried jobs."""
    audit = feeds.feed_response_audit(read_table(spark, base_dir, "feed_responses"))
    return feeds.feed_fetch_health(audit, read_table(spark, base_dir, "job_boards"))


def board_snapshot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job ids added, removed and kept between consecutive readable responses of each board."""
    responses = read_table(spark, base_dir, "feed_responses")
    boards = read_table(spark, base_dir, "job_boards")
    return feeds.board_snapshot_changes(feeds.feed_response_audit(responses), feeds.feed_job_flatten(responses, boards))


def feed_job_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each board job, with the time from which and until which it was listed."""
    responses = read_table(spark, base_dir, "feed_responses")
    return feeds.feed_job_versions(feeds.feed_response_audit(responses), feeds.extracted_jobs(responses))


def postings_as_of_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean history posting with the job version its board's feed showed on the open date."""
    postings = clean_postings(normalize_rows(read_table(spark, base_dir, "posting_history")))
    return with_feed_versions(postings, feed_job_versions(spark, base_dir))


def close_departed_jobs(responses: DataFrame, boards: DataFrame, store: SnapshotStore) -> DataFrame:
    """Append jobs that have left their board's feed to the store's history table, and return them.

    The table is replaced as one snapshot, so a failure leaves it as it was; ids
    that it holds are not closed again, so a second run appends nothing.
    """
    history = store.read("posting_history", POSTING_SCHEMA)
    closed = feed_closures(feeds.feed_response_audit(responses), feeds.extracted_jobs(responses), boards, history)
    written = store.replace("feed_closures", closed)
    closed = responses.sparkSession.read.schema(closed.schema).parquet(written.path)
    if written.rows:
        store.replace("posting_history", history.unionByName(closed.select(*POSTING_COLUMNS)))
    return closed


def feed_closures_to_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close the jobs that have left their board's feed in a fresh copy of the history table."""
    store = loads.new_store(spark, "feed-closures")
    store.replace("posting_history", read_table(spark, base_dir, "posting_history"))
    return close_departed_jobs(
        read_table(spark, base_dir, "feed_responses"), read_table(spark, base_dir, "job_boards"), store
    )


def snapshot_differences(spark: SparkSession, base_dir: str, days: float = 30) -> DataFrame:
    """Rows that the responses of the last `days` changed in the current landing table.

    Both snapshots start from `posting_current`; the old one leaves out responses
    fetched within `days` of the latest one.
    """
    responses, boards = read_table(spark, base_dir, "feed_responses"), read_table(spark, base_dir, "job_boards")
    current = read_table(spark, base_dir, "posting_current")
    audit = feeds.settled_audit(responses)
    latest = audit.agg(F.unix_micros(F.max("fetched_at"))).first()[0] or 0
    before = F.unix_micros("fetched_at") < latest - int(days * 86_400_000_000)
    new, _ = feeds.feed_snapshot(responses, boards, current, audit)
    old, _ = feeds.feed_snapshot(responses, boards, current, audit.where(before))
    store = loads.new_store(spark, "compared-snapshots")  # each is read twice
    store.replace("old", old)
    store.replace("new", new)
    return differing_rows(store.read("old", POSTING_SCHEMA), store.read("new", POSTING_SCHEMA))
