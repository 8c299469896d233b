"""Streaming jobs: out-of-order and repeated arrival, restarts, and equality
with the batch jobs once all input has arrived."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import multiset, rows_of
from hirelake.operators.cleaning import clean_postings, normalize_postings
from hirelake.plans.storage import SnapshotStore
from hirelake.sources.landing import read_table
from hirelake.streaming import csv_stream


def land_in_chunks(df, folder, name, chunks, order_col):
    """Write `df` as several files of table `name` under `folder`, one chunk each."""
    target = os.path.join(folder, f"{name}.parquet")
    bucketed = df.withColumn("_chunk", F.abs(F.xxhash64(order_col)) % chunks)
    for i in range(chunks):
        bucketed.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(target)
    return target


@pytest.fixture()
def store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="hirelake-test-stream-"))


def test_a_micro_batch_reads_only_the_state_of_the_last_one(spark, small_dir, store):
    records = read_table(spark, small_dir, "history_csv_records")
    router = csv_stream.CsvRouter(store, "history")
    routed = 0
    for batch_id in range(5):
        rows = router.route(records.where(F.col("line_no") % 5 == 4 - batch_id), batch_id)
        read = {f.split("batch_id=")[1].split("/")[0] for f in rows.inputFiles() if "batch_id=" in f}
        assert read <= {str(batch_id), str(batch_id - 1)}
        routed += rows.count()
    assert routed == records.join(records.where("line_no = 0").select("file_id"), "file_id", "left_semi").count()
