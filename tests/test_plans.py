"""Physical-plan properties the reports rely on to scale."""

from __future__ import annotations

import inspect

import pytest

from hirelake.plans import reports as jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def report_jobs():
    return [
        (name, fn)
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
    ]


@pytest.mark.parametrize("name", ["backfill_open_date", "open_postings", "quality_anomalies", "open_roles_detail", "monthly_activity"])
def test_backfill_uses_no_window_over_job_id(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir, as_of="2026-03-15"))
    assert "Window" not in plan


@pytest.mark.parametrize("name", ["monthly_activity", "monthly_activity_by_department", "bronze_column_profile"])
def test_no_row_expanding_distinct_counts(spark, small_dir, name):
    fn = getattr(jobs, name)
    df = fn(spark, small_dir, as_of="2026-03-15") if "as_of" in inspect.signature(fn).parameters else fn(spark, small_dir)
    assert "Expand" not in plan_of(df)


def test_no_report_uses_a_cross_join(spark, small_dir):
    for name, fn in report_jobs():
        if name in ("job_identity_components", "time_to_fill_model", "department_from_title_model"):
            continue  # these run Spark jobs while they are built
        plan = plan_of(fn(spark, small_dir))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(jobs.feed_history_diff(spark, small_dir))
    assert "ReadSchema: struct<job_id:bigint,close_date:date>" in plan
    assert "ReadSchema: struct<job_id:bigint>" in plan


@pytest.mark.parametrize("name", ["title_near_duplicates", "open_roles_daily_series", "department_from_title_model"])
def test_shared_inputs_are_read_once(spark, small_dir, name):
    # what the report reads several times is already written, so the landing tables are not scanned again
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert "FileScan" not in plan
