"""Broadcast decisions backed by a proven bound on the row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row bound for which a side of a join is broadcast explicitly.
# Above it, the join shuffles and adaptive execution decides at run time.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, bound_rows: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for broadcast when it is known to hold at most `bound_rows`
    rows and that bound is within `max_rows`; otherwise leave it to a shuffle."""
    return F.broadcast(df) if bound_rows <= max_rows else df
