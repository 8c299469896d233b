"""Landing tables kept as immutable snapshots, so a load never leaves a table
empty or half-written.

Each load writes a new snapshot folder under `<root>/<table>/`.  The
`_SUCCESS` marker appears only once every task has committed, so a reader
takes the newest snapshot that has it; a load that fails part-way leaves no
marker and readers keep seeing the previous snapshot.  Snapshot names sort
by creation time (nanoseconds).  Old snapshots are kept; retention is left to the operator.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PREFIX = "snapshot="


@dataclass
class WriteResult:
    table: str
    path: str
    rows: int


class SnapshotStore:
    """Versioned Parquet tables under one root folder (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Hadoop FileSystem access through the session's JVM, so the same code works
    # on local disk, HDFS or object stores.
    def _fs_and_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_and_path(path)
        return fs.exists(p)

    def snapshots(self, table: str) -> list[str]:
        """Committed snapshot folders of `table`, oldest first."""
        base = f"{self.root}/{table}"
        fs, p = self._fs_and_path(base)
        if not fs.exists(p):
            return []
        names = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX) and self._exists(f"{base}/{name}/_SUCCESS"):
                names.append(name)
        return [f"{base}/{n}" for n in sorted(names)]

    def latest(self, table: str) -> str | None:
        found = self.snapshots(table)
        return found[-1] if found else None

    def has(self, table: str) -> bool:
        return self.latest(table) is not None

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        path = self.latest(table)
        if path is None:
            raise FileNotFoundError(f"no committed snapshot of {table} under {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def replace(self, table: str, df: DataFrame) -> WriteResult:
        """Write `df` as the new snapshot of `table` and report its row count.

        The count is observed during the write itself (no second pass).
        """
        name = f"{_PREFIX}{self.run_id()}"
        path = f"{self.root}/{table}/{name}"
        observation = Observation(f"rows_{table}_{uuid.uuid4().hex[:6]}")
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        # the write has committed; mark it complete even where the cluster's
        # committer is configured not to write the marker itself
        marker = f"{path}/_SUCCESS"
        if not self._exists(marker):
            fs, p = self._fs_and_path(marker)
            fs.create(p, False).close()
        return WriteResult(table, path, int(observation.get["rows"]))

    @staticmethod
    def run_id() -> str:
        """A unique folder name that sorts by creation time (nanoseconds since
        the epoch, zero-padded), so the newest snapshot or attempt sorts last."""
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def write_batch(self, name: str, batch_id: int, df: DataFrame) -> str:
        """Write one micro-batch's output as a new attempt folder of `name`.

        A replayed micro-batch writes a second attempt instead of replacing the
        first; `read_batches` reads only the newest committed attempt of each
        batch, so the output counts every batch once and nothing is deleted.
        """
        path = f"{self.root}/{name}/batch_id={batch_id}/attempt={self.run_id()}"
        df.write.mode("errorifexists").parquet(path)
        marker = f"{path}/_SUCCESS"
        if not self._exists(marker):
            fs, p = self._fs_and_path(marker)
            fs.create(p, False).close()
        return path

    def _newest_attempt(self, batch: str) -> str | None:
        """The newest committed attempt in one batch's folder."""
        fs, p = self._fs_and_path(batch)
        if not fs.exists(p):
            return None
        names = [a.getPath().getName() for a in fs.listStatus(p) if a.isDirectory()]
        done = sorted(n for n in names if self._exists(f"{batch}/{n}/_SUCCESS"))
        return f"{batch}/{done[-1]}" if done else None

    def batch_state(self, name: str, batch_id: int, schema: StructType | str) -> DataFrame:
        """What the micro-batch before `batch_id` wrote under `name`; no rows before the first.

        For tables that every micro-batch writes whole.  Micro-batches are
        numbered without gaps, so no other folder is looked at, and a replayed
        batch starts from the same state as its first attempt.
        """
        path = self._newest_attempt(f"{self.root}/{name}/batch_id={batch_id - 1}")
        if path is not None:
            return self.spark.read.schema(schema).parquet(path)
        if batch_id > 0:
            raise FileNotFoundError(f"no committed state of {name} before micro-batch {batch_id}")
        return self.spark.createDataFrame([], schema)

    def latest_state(self, name: str, schema: StructType | str) -> DataFrame:
        """What the last committed micro-batch wrote under `name`, for tables that
        every micro-batch writes whole; no rows before the first."""
        base = f"{self.root}/{name}"
        fs, p = self._fs_and_path(base)
        folders = [b.getPath().getName() for b in fs.listStatus(p) if b.isDirectory()] if fs.exists(p) else []
        for batch in sorted((int(f.removeprefix("batch_id=")) for f in folders if f.startswith("batch_id=")), reverse=True):
            path = self._newest_attempt(f"{base}/batch_id={batch}")
            if path is not None:
                return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def batch_paths(self, name: str) -> list[str]:
        """The newest committed attempt folder of every batch written under `name`."""
        base = f"{self.root}/{name}"
        fs, p = self._fs_and_path(base)
        if not fs.exists(p):
            return []
        names = [b.getPath().getName() for b in fs.listStatus(p) if b.isDirectory()]
        found = [self._newest_attempt(f"{base}/{n}") for n in names if n.startswith("batch_id=")]
        return [path for path in found if path is not None]

    def read_batches(self, name: str, schema: StructType | str) -> DataFrame:
        """All batches written under `name` (see `write_batch`), each once."""
        paths = self.batch_paths(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def append_folder(self, name: str) -> str:
        """A fresh folder for append-only outputs (quarantine, stream sinks)."""
        return f"{self.root}/{name}"
