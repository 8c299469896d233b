"""The command-line job runner."""

from __future__ import annotations

import os
import tempfile

from hirelake.__main__ import jobs, main


def test_runs_a_job_to_parquet(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="hirelake-test-cli-"), "monthly")
    assert main(["monthly_activity", small_dir, "--as-of", "2026-03-15", "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["month_start", "roles_opened", "roles_closed"]
    assert written.count() > 0
