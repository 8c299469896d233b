"""Clean postings maintained from streaming landing rows.

Both landing tables are read as streams, normalised row by row, and passed
through a streaming de-duplication over all nine columns (NULLs equal), whose
state lives in the state store (RocksDB, so it can exceed memory).  The file
sink only ever gains rows, and its log together with the checkpoint makes a
restart neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirelake.operators.cleaning import normalize_postings
from hirelake.plans.storage import SnapshotStore
from hirelake.schema import POSTING_COLUMNS
from hirelake.streaming.common import run_available, use_rocksdb_state


def clean_postings_stream(history: DataFrame, current: DataFrame) -> DataFrame:
    """Streaming clean postings: normalised, each distinct row emitted once."""
    return normalize_postings(history, current).dropDuplicates(POSTING_COLUMNS)


def maintain_clean_postings(
    history: DataFrame, current: DataFrame, store: SnapshotStore, name: str = "clean_postings_stream"
) -> str:
    """Run the stream over all available landing rows; returns the sink folder."""
    use_rocksdb_state(history.sparkSession)
    sink = store.append_folder(f"{name}/rows")
    writer = clean_postings_stream(history, current).writeStream.format("parquet").option("path", sink).outputMode("append")
    run_available(writer, store.append_folder(f"{name}/checkpoint"))
    return sink
