"""Spark session defaults and the shared state folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the library's jobs are tuned for.  Adaptive execution coalesces
# small shuffle partitions, splits skewed join partitions and turns joins
# into broadcasts only when the side measured at run time is small; the
# planner's own size estimates (which can be far off after filters and
# aggregations) never trigger a broadcast.  Sides with a proven bound are
# broadcast explicitly by the jobs themselves.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "hirelake", **conf: str) -> SparkSession:
    """A session with the recommended settings; `conf` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stream progress.

    Uses `spark.checkpoint.dir` as the cluster names it (and makes sure the
    SparkContext checkpoints there).  Only a local session without that
    setting gets a fresh temporary folder of its own; on a cluster the setting
    is required, since every executor must reach the folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="hirelake-state-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder
