"""Intermediate tables and global row positions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.session import state_root


def save(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage and computes the plan once; a lost executor costs nothing,
    since the files lie where every executor reaches them.
    """
    spark: SparkSession = df.sparkSession
    path = f"{state_root(spark)}/llm-{uuid.uuid4().hex}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_positions(df: DataFrame, order: list, name: str, column: str = "position") -> DataFrame:
    """Number all rows from 0 in the order of the expressions `order`.

    Rows are sorted by range, so no task holds more than its share; each row's
    number is its place in its partition plus the rows of earlier partitions.
    `order` should end in columns that tell rows apart, else a large tie stays
    in one partition.
    """
    local = F.monotonically_increasing_id()
    df = save(df, f"{name}_unsorted")  # finding the ranges reads the rows once more
    rows = save(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_local", local), name)
    part = F.shiftright("_local", 33).alias("_part")
    # one row per partition of the sort, so the unpartitioned window and the broadcast stay small
    sizes = rows.groupBy(part).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    joined = rows.withColumn("_part", F.shiftright("_local", 33)).join(F.broadcast(starts), "_part")
    return joined.withColumn(column, F.col("_before") + F.col("_local").bitwiseAND((1 << 33) - 1)).drop(
        "_part", "_local", "_before"
    )


def take_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of `docs` as often as `chosen` (doc_id, text_key, times) says, with their own columns.

    `text_key` is `xxhash64(text)`.  Rows that agree in both are
    interchangeable, so their times are added up and one of them is repeated.
    """
    times = chosen.groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).agg(
        F.sum("times").cast("int").alias("_times"), F.count("*").alias("_rows")
    )
    times = save(times, "chosen_rows")
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    if not times.where("_rows > 1").isEmpty():
        keyed = keyed.dropDuplicates(["doc_id", "_text_key"])
    found = keyed.join(times.where("_times > 0"), F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text_key") == F.col("_key")))
    # copies are made after the join, so they are never shuffled
    copied = found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return copied.select(*(f"`{c}`" for c in docs.columns))
