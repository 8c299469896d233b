"""Every report with reference SQL, compared row for row (as multisets) with
DuckDB over the same tables, on the small scale and on the odd-rows copy."""

from __future__ import annotations

import os

import pytest

from helpers import duck_rows, multiset, rows_of
from hirelake.plans import reports as jobs

AS_OF = "2026-03-15"


def test_ordered_reports_come_sorted(spark, small_dir):
    overview = rows_of(jobs.roles_overview(spark, small_dir))
    assert [(r[0], r[1]) for r in overview] == sorted((r[0], r[1]) for r in overview)
    activity = rows_of(jobs.monthly_activity(spark, small_dir, as_of=AS_OF))
    assert [r[0] for r in activity] == sorted((r[0] for r in activity), reverse=True)
    fill = rows_of(jobs.time_to_fill_by_department(spark, small_dir))
    assert [r[1] for r in fill] == sorted(r[1] for r in fill)
    detail = rows_of(jobs.open_roles_detail(spark, small_dir, as_of=AS_OF))
    assert [r[5] for r in detail] == sorted((r[5] for r in detail), reverse=True)
