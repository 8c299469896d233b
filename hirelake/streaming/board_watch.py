"""Boards that have stopped delivering jobs, watched over a stream of responses.

A board shows life with its first response and with every response that carries
jobs.  Times of life at most `silence` apart form a span, and what lies between
two spans is a silence.  Spans merge in any order: a late response widens,
joins or adds a span and so shortens, withdraws or splits a silence.  Only the
spans are kept, a handful per board, and each micro-batch writes them whole
under its batch id, so a replayed one changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.plans.storage import SnapshotStore
from hirelake.sources import feeds
from hirelake.streaming.common import run_available

SPANS, FETCHES, SILENCES = "board_spans", "board_fetches", "silent_boards"

_SPAN_SCHEMA = "board_id long, alive_from timestamp, alive_to timestamp"
_FETCH_SCHEMA = "board_id long, first_fetched timestamp, last_fetched timestamp"
_SILENCE_SCHEMA = "board_id long, silent_since timestamp, resumed_at timestamp"


def merge_spans(spans: DataFrame, silence: _dt.timedelta) -> DataFrame:
    """Join spans of a board that lie at most `silence` apart.

    Spans that begin in the same stretch of that length always join, so they are
    reduced to one before a board's spans are put in order: the window holds a
    row per stretch, however many responses the board has.
    """
    longest = int(silence.total_seconds() * 1_000_000)
    micros = F.unix_micros("alive_from")
    stretches = spans.groupBy("board_id", F.floor(micros / longest if longest else micros).alias("stretch")).agg(
        F.min("alive_from").alias("alive_from"), F.max("alive_to").alias("alive_to")
    )
    board = Window.partitionBy("board_id").orderBy("alive_from")
    reached = F.max("alive_to").over(board.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("alive_from") - F.unix_micros(reached) > longest
    numbered = stretches.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "span", F.sum("starts").over(board)
    )
    return numbered.groupBy("board_id", "span").agg(
        F.min("alive_from").alias("alive_from"), F.max("alive_to").alias("alive_to")
    ).drop("span")


def silences(spans: DataFrame, fetches: DataFrame, silence: _dt.timedelta) -> DataFrame:
    """Silences between the spans of every board, its first response and the latest fetch of any board."""
    first = fetches.select("board_id", F.col("first_fetched").alias("alive_from"), F.col("first_fetched").alias("alive_to"))
    alive = merge_spans(spans.unionByName(first), silence)
    latest = fetches.agg(F.unix_micros(F.max("last_fetched"))).first()[0]
    resumed = F.lead("alive_from").over(Window.partitionBy("board_id").orderBy("alive_from"))
    until = F.coalesce(F.unix_micros("resumed_at"), F.lit(latest)) - F.unix_micros("silent_since")
    ended = alive.select("board_id", F.col("alive_to").alias("silent_since"), resumed.alias("resumed_at"))
    return ended.where(until > int(silence.total_seconds() * 1_000_000))


def watch_boards(responses: DataFrame, store: SnapshotStore, silence_days: float = 14, name: str = "board_watch") -> None:
    """Bring the stored silences of all boards up to date with the responses that have arrived.

    Keep to one `silence_days` per store: spans joined under a longer one stay joined.
    """
    silence = _dt.timedelta(days=silence_days)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        audit = feeds.settled_audit(batch)
        alive = audit.where(F.col("outcome") == feeds.OUTCOME_JOBS).select(
            "board_id", F.col("fetched_at").alias("alive_from"), F.col("fetched_at").alias("alive_to")
        )
        spans = merge_spans(store.batch_state(SPANS, batch_id, _SPAN_SCHEMA).unionByName(alive), silence)
        spans = spark.read.schema(_SPAN_SCHEMA).parquet(store.write_batch(SPANS, batch_id, spans))
        fetched = audit.select("board_id", F.col("fetched_at").alias("first_fetched"), F.col("fetched_at").alias("last_fetched"))
        fetches = store.batch_state(FETCHES, batch_id, _FETCH_SCHEMA).unionByName(fetched)
        fetches = fetches.groupBy("board_id").agg(
            F.min("first_fetched").alias("first_fetched"), F.max("last_fetched").alias("last_fetched")
        )
        fetches = spark.read.schema(_FETCH_SCHEMA).parquet(store.write_batch(FETCHES, batch_id, fetches))
        store.write_batch(SILENCES, batch_id, silences(spans, fetches, silence))

    run_available(responses.writeStream.foreachBatch(write), store.append_folder(f"{name}/checkpoint"))


def read_silent_boards(store: SnapshotStore, boards: DataFrame) -> DataFrame:
    """The stored silences of active boards: board_id, silent_since and resumed_at (NULL while silent)."""
    return store.latest_state(SILENCES, _SILENCE_SCHEMA).join(boards.where("active").select("board_id"), "board_id", "left_semi")
