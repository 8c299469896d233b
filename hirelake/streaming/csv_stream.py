"""CSV export records as a stream: typed history rows and landing-quality totals.

Records of one file may arrive before their header.  Each micro-batch is
routed with plain joins against two small tables kept in the store: the
headers seen so far (one row per file) and the records still waiting for
their header.  Both are written whole by each micro-batch, which reads only
what the last one wrote, so the number of earlier batches does not matter.  A
record whose header is known passes straight through; a waiting record leaves
the table in the one micro-batch that brings its file's header.  Nothing is
grouped by file, so a file holding a large share of all records is spread over
many tasks like any other rows.  Headers are split into fields, and records
split and typed, with the same expressions as the batch load, so both give the
same rows.

Every table a micro-batch writes sits under its batch id as a new attempt
folder; readers take the newest committed attempt of each batch, so a
micro-batch replayed after a failure counts once and nothing is deleted;
with the checkpoint, every record is loaded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import utc_date
from hirelake.plans.storage import SnapshotStore
from hirelake.schema import POSTING_COLUMNS, POSTING_SCHEMA
from hirelake.sources import csv_exports
from hirelake.streaming.common import run_available

_HEADER_SCHEMA = "file_id long, header string, rejected boolean, reason string"
_WAITING_SCHEMA = "file_id long, line_no int, record string, landed_at timestamp"
_QUARANTINE_SCHEMA = "file_id long, line_no int, record string, landed_at timestamp, reason string"


class CsvRouter:
    """Routes micro-batches of CSV records to the header of their file."""

    def __init__(self, store: SnapshotStore, name: str):
        self.store = store
        self.headers = f"{name}/headers"
        self.waiting = f"{name}/waiting"

    def route(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Records of this micro-batch and released waiting records, each with
        its file's header (JSON array of fields), rejected flag and reason."""
        fields = csv_exports.split_record(F.col("record"))
        unknown = F.array_join(csv_exports.unknown_header_columns(fields), ", ")
        new_headers = batch.where(F.col("line_no") == 0).select(
            "file_id",
            F.to_json(fields).alias("header"),
            (unknown != "").alias("rejected"),
            F.when(unknown != "", F.concat(F.lit("unknown columns: "), unknown)).alias("reason"),
        )
        headers = self.store.batch_state(self.headers, batch_id, _HEADER_SCHEMA).unionByName(new_headers)
        path = self.store.write_batch(self.headers, batch_id, headers.dropDuplicates(["file_id"]))
        known = batch.sparkSession.read.schema(_HEADER_SCHEMA).parquet(path)
        records = batch.select("file_id", "line_no", "record", "landed_at").unionByName(
            self.store.batch_state(self.waiting, batch_id, _WAITING_SCHEMA)
        )
        self.store.write_batch(self.waiting, batch_id, records.join(known, "file_id", "left_anti"))
        return records.join(known, "file_id")


def bound_routed(routed: DataFrame) -> DataFrame:
    """Data records of accepted files, bound to their header (see csv_exports.bind_cells)."""
    data = routed.where((F.col("line_no") > 0) & ~F.col("rejected"))
    fields = csv_exports.split_record(F.col("record"))
    header = F.from_json(F.col("header"), "array<string>")
    return data.select("file_id", "line_no", "landed_at", *csv_exports.bind_cells(fields, header))


def ingest_history_stream(records: DataFrame, store: SnapshotStore, name: str = "history_stream") -> str:
    """Run the CSV stream to the end of the available input; returns the name
    under which the typed history rows are stored (see `read_stream_output`).  Rejected files' records go to a quarantine folder
    with their reason as soon as their header arrives."""
    router = CsvRouter(store, name)

    def write(batch: DataFrame, batch_id: int) -> None:
        # feeds two writes; kept for the batch so routing runs once
        routed = router.route(batch, batch_id).persist()
        typed = bound_routed(routed).select(*csv_exports.typed_posting_columns())
        store.write_batch(f"{name}/rows", batch_id, typed)
        quarantine = routed.where(F.col("rejected")).select("file_id", "line_no", "record", "landed_at", "reason")
        store.write_batch(f"{name}/quarantine", batch_id, quarantine)
        routed.unpersist()

    run_available(records.writeStream.foreachBatch(write), store.append_folder(f"{name}/checkpoint"))
    return f"{name}/rows"


def read_stream_output(store: SnapshotStore, name: str) -> DataFrame:
    """Typed history rows of every micro-batch written under `name`, each batch once."""
    return store.read_batches(name, POSTING_SCHEMA).select(*POSTING_COLUMNS)


def read_quarantine(store: SnapshotStore, name: str = "history_stream") -> DataFrame:
    """Records of rejected files with their reason, each batch once."""
    return store.read_batches(f"{name}/quarantine", _QUARANTINE_SCHEMA)


def landing_quality_stream(records: DataFrame, store: SnapshotStore, name: str = "landing_quality") -> None:
    """Keep per-landing-day totals of files, data records, rejected files and
    rejected values up to date as records stream in.

    Each micro-batch adds its contributions to the stored totals (a table of
    one row per day) and records the batch id with them, so a replayed batch
    is recognised and not counted twice.  A late file adds to its own day.
    """
    table = f"{name}_totals"
    router = CsvRouter(store, name)

    def write(raw: DataFrame, batch_id: int) -> None:
        previous = store.read(table) if store.has(table) else None
        if previous is not None and previous.where(F.col("last_batch") >= batch_id).limit(1).count() > 0:
            return
        batch = router.route(raw, batch_id).persist()
        day = utc_date(F.col("landed_at"))
        headers = batch.where(F.col("line_no") == 0).select(
            day.alias("landed_day"),
            F.lit(1).alias("files"),
            F.lit(0).alias("data_records"),
            F.col("rejected").cast("int").alias("rejected_files"),
            F.lit(0).alias("rejected_values"),
        )
        data = batch.where(F.col("line_no") > 0).select(
            day.alias("landed_day"),
            F.lit(0).alias("files"),
            F.lit(1).alias("data_records"),
            F.lit(0).alias("rejected_files"),
            F.lit(0).alias("rejected_values"),
        )
        bad_by_day = bound_routed(batch).select(
            day.alias("landed_day"),
            F.lit(0).alias("files"),
            F.lit(0).alias("data_records"),
            F.lit(0).alias("rejected_files"),
            csv_exports.rejected_cell_count().alias("rejected_values"),
        )
        parts = headers.unionByName(data).unionByName(bad_by_day)
        if previous is not None:
            parts = parts.unionByName(previous.drop("last_batch"))
        totals = parts.groupBy("landed_day").agg(
            *[F.sum(c).cast("long").alias(c) for c in ("files", "data_records", "rejected_files", "rejected_values")]
        )
        store.replace(table, totals.withColumn("last_batch", F.lit(batch_id).cast("long")))
        batch.unpersist()

    run_available(records.writeStream.foreachBatch(write), store.append_folder(f"{name}/checkpoint"))


def read_quality_totals(store: SnapshotStore, name: str = "landing_quality") -> DataFrame:
    """The per-landing-day quality totals kept by `landing_quality_stream`."""
    return store.read(f"{name}_totals").select("landed_day", "files", "data_records", "rejected_files", "rejected_values")
