"""Copy the landing tables into an external relational database over JDBC.

Rows go out in 1,000-row batched inserts from every task in parallel, with
the number of concurrent connections capped.  The target table is truncated
rather than dropped, so its definition, indexes and grants stay in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirelake.schema import POSTING_COLUMNS

BATCH_SIZE = 1000


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    max_connections: int = 8,
    batch_size: int = BATCH_SIZE,
) -> None:
    """Replace the rows of `table` with `df` in `batch_size`-row insert batches."""
    options = {"batchsize": str(batch_size), "truncate": "true", "numPartitions": str(max_connections)}
    options.update(properties or {})
    df.select(*POSTING_COLUMNS).write.mode("overwrite").options(**options).jdbc(url, table)


def copy_landing_tables(
    history: DataFrame,
    current: DataFrame,
    url: str,
    properties: dict[str, str] | None = None,
    schema: str = "bronze",
) -> None:
    """Copy both landing tables to `<schema>.posting_history` and `<schema>.posting_current`."""
    write_table(history, url, f"{schema}.posting_history", properties)
    write_table(current, url, f"{schema}.posting_current", properties)
