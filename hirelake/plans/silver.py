"""The silver base frames read from a folder of landing tables."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from hirelake.operators.cleaning import backfill_open_date, clean_postings, normalize_postings
from hirelake.session import state_root
from hirelake.sources.landing import read_landing


@dataclass
class SilverBase:
    """Landing tables and the silver frames every report starts from."""

    history: DataFrame
    current: DataFrame
    normalized: DataFrame
    clean: DataFrame

    @classmethod
    def from_frames(cls, history: DataFrame, current: DataFrame) -> "SilverBase":
        normalized = normalize_postings(history, current)
        return cls(history, current, normalized, clean_postings(normalized))

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "SilverBase":
        history, current = read_landing(spark, base_dir)
        return cls.from_frames(history, current)

    def materialized(self) -> "SilverBase":
        """The same frames with the clean postings checkpointed to the shared
        checkpoint folder, for jobs that read them several times: the
        de-duplication shuffle then runs once instead of once per report."""
        state_root(self.clean.sparkSession)
        return SilverBase(self.history, self.current, self.normalized, self.clean.checkpoint())

    def filled_rows(self, as_of: _dt.date | str | Column | None = None) -> DataFrame:
        """Normalised rows (repeats kept) with `open_date_filled`.

        For reports whose result cannot change with repeated rows (distinct
        counts, any/all flags, minimum and maximum, distinct pairs): they skip
        the whole-row de-duplication, a shuffle of every column of every row,
        and aggregate the raw rows directly with map-side combining.
        """
        return backfill_open_date(self.normalized, as_of, siblings=self.normalized)

    def filled(self, as_of: _dt.date | str | Column | None = None, source_column: str | None = None) -> DataFrame:
        """Clean rows with `open_date_filled`; sibling dates come from the
        normalised rows, which carry the same (job_id, open_date) pairs and
        spare the per-job minimum a second pass over the de-duplication."""
        return backfill_open_date(self.clean, as_of, siblings=self.normalized, source_column=source_column)
