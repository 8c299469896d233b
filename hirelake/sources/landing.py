"""Reading the landing tables and raw inputs from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hirelake.schema import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` under `base_dir` (`<base_dir>/<name>.parquet`)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; the schema is never inferred.

    Columns are selected by name, so a file with extra or reordered columns
    still yields the declared layout.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is None:
        return reader.parquet(table_path(base_dir, name))
    df = reader.schema(schema).parquet(table_path(base_dir, name))
    return df.select(*schema.fieldNames())


def read_landing(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The history and current posting landing tables."""
    return read_table(spark, base_dir, "posting_history"), read_table(spark, base_dir, "posting_current")
