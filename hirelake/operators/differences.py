"""Which rows differ between two snapshots of a landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.schema import POSTING_COLUMNS
from hirelake.session import state_root

RANGES = 4096


def _with_range(rows: DataFrame, ranges: int) -> DataFrame:
    """Rows with the range that their job falls into and a hash of all columns; NULLs hash by column."""
    present = [F.col(c).isNull() for c in POSTING_COLUMNS]
    return rows.select(
        *POSTING_COLUMNS, F.pmod(F.xxhash64("job_id"), F.lit(ranges)).alias("range"), F.xxhash64(*POSTING_COLUMNS, *present).alias("hash")
    )


def range_digests(rows: DataFrame, ranges: int = RANGES) -> DataFrame:
    """Number of rows and two sums over their hashes, per range of jobs: equal for equal rows in any order."""
    wide = F.col("hash").cast("decimal(38,0)")
    return _with_range(rows, ranges).groupBy("range").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(wide).alias("sum"),
        F.sum(F.xxhash64("hash").cast("decimal(38,0)")).alias("second_sum"),
    )


def snapshot_differences(old: DataFrame, new: DataFrame, ranges: int = RANGES) -> DataFrame:
    """Distinct rows whose number of copies differs, with old_copies and new_copies.

    Jobs are dealt into ranges, and each snapshot is first reduced to a digest per
    range.  Only rows of ranges whose digests differ are compared in full, so a
    small change between large snapshots shuffles few rows.
    """
    state_root(new.sparkSession)
    both = range_digests(old, ranges).unionByName(range_digests(new, ranges))
    agree = (F.count(F.lit(1)) == 2) & (F.count_distinct("rows", "sum", "second_sum") == 1)
    changed = both.groupBy("range").agg(agree.alias("agree")).where("not agree").select("range").checkpoint()  # at most `ranges` rows

    def rows_of(snapshot: DataFrame, old_copies: int) -> DataFrame:
        found = _with_range(snapshot, ranges).join(F.broadcast(changed), "range", "left_semi")
        return found.select(*POSTING_COLUMNS, F.lit(old_copies).alias("old"), F.lit(1 - old_copies).alias("new"))

    counted = rows_of(old, 1).unionByName(rows_of(new, 0)).groupBy(*POSTING_COLUMNS).agg(
        F.sum("old").alias("old_copies"), F.sum("new").alias("new_copies")
    )
    return counted.where("old_copies != new_copies")
