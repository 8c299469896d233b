"""Landing loads: reruns change nothing, failures and empty feeds keep the old
snapshot, and the full refresh reports what it loaded."""

from __future__ import annotations

import datetime as dt
import os
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import multiset, rows_of
from hirelake.plans import loads
from hirelake.plans.storage import SnapshotStore
from hirelake.schema import CSV_RECORD_SCHEMA, FEED_RESPONSE_SCHEMA, JOB_BOARD_SCHEMA, POSTING_SCHEMA
from hirelake.sources.landing import read_table

T0 = dt.datetime(2026, 1, 1)
HEADER = "job_id,internal_job_id,absolute_url,title,department,location,company_name,open_date,close_date"


def fresh_store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="hirelake-test-store-"))


def csv_records(spark, lines, file_id=1):
    return spark.createDataFrame([(file_id, "f.csv", T0, i, rec) for i, rec in enumerate(lines)], CSV_RECORD_SCHEMA)


def test_history_rerun_gives_same_table(spark):
    store = fresh_store(spark)
    recs = csv_records(spark, [HEADER, "1,2,u,t,d,l,c,2024-01-01,", "1,2,u,t,d,l,c,2024-01-01,"])
    first = loads.load_history(spark, recs, store)
    table1 = rows_of(store.read("posting_history"))
    second = loads.load_history(spark, recs, store)
    assert first.rows_loaded == second.rows_loaded == 2
    assert multiset(rows_of(store.read("posting_history"))) == multiset(table1)
    assert len(store.snapshots("posting_history")) == 2


def test_failed_load_keeps_previous_snapshot(spark):
    store = fresh_store(spark)
    good = csv_records(spark, [HEADER, "1,2,u,t,d,l,c,2024-01-01,"])
    loads.load_history(spark, good, store)
    before = rows_of(store.read("posting_history"))

    def explode(x):
        raise RuntimeError("made-up failure inside a task")

    failing = good.withColumn("record", F.udf(explode, "string")("record"))
    with pytest.raises(Exception):
        loads.load_history(spark, failing, store)
    assert rows_of(store.read("posting_history")) == before


def test_rejected_files_are_quarantined(spark):
    store = fresh_store(spark)
    recs = csv_records(spark, [HEADER + ",salary_band", "1,2,u,t,d,l,c,2024-01-01,,B"])
    report = loads.load_history(spark, recs, store)
    assert report.rows_loaded == 0
    quarantined = spark.read.parquet(store.append_folder("quarantine/history_csv_records")).collect()
    assert {r.reason for r in quarantined} == {"unknown columns: salary_band"}
    assert len(quarantined) == 2


def test_empty_feed_keeps_old_current_rows(spark):
    store = fresh_store(spark)
    old = spark.createDataFrame([(5, 5, "u", "t", "d", "l", "Acme", None, None)], POSTING_SCHEMA)
    store.replace("posting_current", old)
    boards = spark.createDataFrame([(1, "a", "Acme", "file:///x", True, T0)], JOB_BOARD_SCHEMA)
    responses = spark.createDataFrame([(1, 1, T0, 200, '{"jobs": []}'), (2, 1, T0, 429, "rate limited")], FEED_RESPONSE_SCHEMA)
    report = loads.load_current(spark, responses, boards, store)
    assert (report.status, report.rows_loaded) == ("skipped", 1)
    assert len(store.snapshots("posting_current")) == 1

    responses = spark.createDataFrame([(3, 1, T0, 200, json.dumps({"jobs": [{"id": 9}]}))], FEED_RESPONSE_SCHEMA)
    report = loads.load_current(spark, responses, boards, store)
    assert (report.status, report.rows_loaded) == ("loaded", 1)
    assert [r.job_id for r in store.read("posting_current").collect()] == [9]


def test_full_refresh_and_views(spark, small_dir):
    report = {r.table_name: (r.rows_loaded, r.status) for r in loads.run_full_refresh(spark, small_dir).collect()}
    from hirelake.sources import csv_exports, feeds

    expected_history = csv_exports.history_rows(read_table(spark, small_dir, "history_csv_records")).count()
    expected_current, _ = feeds.feed_snapshot(
        read_table(spark, small_dir, "feed_responses"),
        read_table(spark, small_dir, "job_boards"),
        read_table(spark, small_dir, "posting_current"),
    )
    assert report["posting_history"] == (expected_history, "loaded")
    assert report["posting_current"] == (expected_current.count(), "loaded")
    assert loads.missing_layers(spark) == []
    assert spark.table("gold.roles_overview").count() > 0
    assert spark.table("bronze.posting_history").count() == expected_history


def test_view_publication_lists_nine_views(spark, small_dir):
    published = {(r.layer, r.view_name): r.column_count for r in loads.run_view_publication(spark, small_dir).collect()}
    assert len(published) == 9
    assert published[("silver", "quality_anomalies")] == 23
    assert published[("gold", "roles_overview")] == 5
    assert spark.table("silver.clean_postings").count() > 0


def test_validation_and_consistency(spark, small_dir):
    counts = {r.relation: r.row_count for r in loads.run_refresh_validation_report(spark, small_dir, "2026-03-15").collect()}
    assert counts["posting_history"] == read_table(spark, small_dir, "posting_history").count()
    assert len(counts) == 8
    checks = {r.check_name: r.passed for r in loads.run_report_consistency_checks(spark, small_dir, "2026-03-15").collect()}
    assert len(checks) == 6 and all(checks.values())


def test_newest_snapshot_wins_even_back_to_back(spark):
    store = fresh_store(spark)
    for value in range(5):
        store.replace("t", spark.createDataFrame([(value,)], "v int"))
    assert store.read("t").first().v == 4
    assert len(store.snapshots("t")) == 5


def test_replayed_batch_is_read_once(spark):
    store = fresh_store(spark)
    store.write_batch("out", 0, spark.createDataFrame([(1,)], "v int"))
    store.write_batch("out", 0, spark.createDataFrame([(2,)], "v int"))  # a replay of batch 0
    store.write_batch("out", 1, spark.createDataFrame([(3,)], "v int"))
    assert sorted(r.v for r in store.read_batches("out", "v int").collect()) == [2, 3]


def test_refresh_stops_at_a_failing_history_load(spark, small_dir):
    store = fresh_store(spark)
    records = read_table(spark, small_dir, "history_csv_records")

    def explode(x):
        raise RuntimeError("made-up failure inside a task")

    failing = records.withColumn("record", F.udf(explode, "string")("record"))
    with pytest.raises(Exception):
        loads.full_refresh(
            spark,
            failing,
            read_table(spark, small_dir, "feed_responses"),
            read_table(spark, small_dir, "job_boards"),
            store,
            initial_current=read_table(spark, small_dir, "posting_current"),
        )
    assert store.snapshots("posting_history") == []
    assert len(store.snapshots("posting_current")) == 1  # only the seed
    assert store.read("posting_current").count() == read_table(spark, small_dir, "posting_current").count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_validation_report_matches_reference_sql(spark, data_root, folder):
    from helpers import duck_rows, pin_as_of

    base = os.path.join(data_root, folder)
    got = loads.run_refresh_validation_report(spark, base, "2026-03-15")
    columns, expected = duck_rows(base, pin_as_of(loads.REFRESH_VALIDATION_REPORT_SQL, "2026-03-15"))
    assert got.columns == columns
    assert multiset(rows_of(got)) == multiset(expected)


def test_consistency_checks_match_reference_sql(spark, odd_dir):
    from helpers import duck_rows, pin_as_of

    got = loads.run_report_consistency_checks(spark, odd_dir, "2026-03-15")
    columns, expected = duck_rows(odd_dir, pin_as_of(loads.REPORT_CONSISTENCY_CHECKS_SQL, "2026-03-15"))
    assert got.columns == columns
    assert multiset(rows_of(got)) == multiset(expected)


def test_managed_tables_are_never_replaced(spark, small_dir):
    import uuid

    name = f"scratch_layer.kept_{uuid.uuid4().hex[:8]}"
    spark.sql("CREATE NAMESPACE IF NOT EXISTS scratch_layer")
    spark.sql(f"CREATE TABLE {name} (v INT) USING parquet")
    spark.sql(f"INSERT INTO {name} VALUES (1)")
    with pytest.raises(ValueError):
        loads.point_table(spark, name, os.path.join(small_dir, "posting_history.parquet"))
    assert spark.table(name).count() == 1


def test_refresh_from_files_and_feeds_outlives_the_session(spark):
    # made-up exports and board feeds in local files; the second board has no feed
    folder = tempfile.mkdtemp(prefix="hirelake-test-sources-")
    os.mkdir(f"{folder}/history_csv")
    with open(f"{folder}/history_csv/a.csv", "w") as f:
        f.write(HEADER + '\n1,2,u,"Clerk, night",d,l,Acme,2024-01-01,2024-02-01\n')
    with open(f"{folder}/history_csv/b.csv", "w") as f:
        f.write(HEADER + ",salary_band\n1,2,u,t,d,l,c,2024-01-01,,B\n")
    with open(f"{folder}/acme.json", "w") as f:
        f.write('{"jobs": [{"id": 7, "title": "Cook"}]}')
    boards = spark.createDataFrame(
        [(1, "a", "Acme", f"file://{folder}/acme.json", True, T0), (2, "b", "Beta", f"file://{folder}/none", True, T0)],
        JOB_BOARD_SCHEMA,
    )
    boards.write.parquet(f"{folder}/job_boards.parquet")
    for _ in range(2):
        report = loads.run_refresh_from_sources(spark, folder, store=f"{folder}/lake")
        assert {tuple(r) for r in report.collect()} == {("posting_history", 1, "loaded"), ("posting_current", 1, "loaded")}
        other = spark.newSession()
        assert {r.title for r in other.table("silver.clean_postings").collect()} == {"Clerk, night", "Cook"}
    store = SnapshotStore(spark, f"{folder}/lake")
    assert spark.read.parquet(f"{folder}/lake/failed_fetches").select("board_id").distinct().collect() == [(2,)]
    assert store.read("posting_history").count() == 1
    assert loads.publish_store(spark, store).count() == 9


def test_a_second_load_parses_new_responses_only(spark):
    store = fresh_store(spark)
    store.replace("posting_current", spark.createDataFrame([], POSTING_SCHEMA))
    boards = spark.createDataFrame([(1, "a", "Acme", "http://a.example", True, T0)], JOB_BOARD_SCHEMA)
    first = (1, 1, T0, 200, json.dumps({"jobs": [{"id": 1}]}))
    second = (2, 1, T0 + dt.timedelta(days=1), 200, json.dumps({"jobs": [{"id": 2}, {"id": 3}]}))
    landed = spark.createDataFrame([first], FEED_RESPONSE_SCHEMA)
    assert loads.load_current(spark, landed, boards, store).rows_loaded == 1
    more = spark.createDataFrame([first, second, second], FEED_RESPONSE_SCHEMA)
    assert loads.load_current(spark, more, boards, store).rows_loaded == 2
    paths = store.batch_paths(loads.AUDIT_TABLE)
    assert sorted(tuple(r.response_id for r in spark.read.parquet(p).collect()) for p in paths) == [(1,), (2,)]
    # a load of earlier responses does not look at later ones
    assert loads.load_current(spark, landed, boards, store).rows_loaded == 1
