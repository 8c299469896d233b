"""The gold layer's star schema: postings as facts, with department, location and month as dimensions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.dates import as_of_column, month_start
from hirelake.operators.cleaning import SILVER_CTES_SQL
from hirelake.plans.loads import new_store
from hirelake.plans.silver import SilverBase
from hirelake.plans.storage import SnapshotStore
from hirelake.schema import UNKNOWN_DEPARTMENT, UNKNOWN_LOCATION

FACT_TABLE = "fact_postings"
DIMENSIONS = ["department", "location", "month"]


def _members() -> dict[str, Column]:
    """The label by which a backfilled posting refers to each dimension; never NULL."""
    return {
        "department": F.coalesce("department", F.lit(UNKNOWN_DEPARTMENT)),
        "location": F.coalesce("location", F.lit(UNKNOWN_LOCATION)),
        "month": F.date_format(month_start(F.col("open_date_filled")), "yyyy-MM-dd"),
    }


def write_star_schema(base: SilverBase, store: SnapshotStore, as_of: _dt.date | str | Column | None = None) -> None:
    """Write `fact_postings` and the three `dim_<name>` tables as new snapshots of `store`.

    A member's key is the MD5 of its label.  Facts therefore get their keys
    without a join, and a member keeps its key in every later run.
    """
    # today's date is read once, so that all four tables agree around midnight
    as_of = base.clean.sparkSession.range(1).select(as_of_column(as_of)).first()[0]
    members = _members()
    # repeated postings have the same labels, so the dimensions need no de-duplicated rows
    labels = base.filled_rows(as_of).select(*[label.alias(name) for name, label in members.items()])
    labels = labels.distinct().checkpoint()
    for name in DIMENSIONS:
        dimension = labels.select(F.md5(name).alias(f"{name}_key"), F.col(name).alias("member")).distinct()
        store.replace(f"dim_{name}", dimension)
    facts = base.filled(as_of)
    keys = [F.md5(label).alias(f"{name}_key") for name, label in members.items()]
    store.replace(FACT_TABLE, facts.select(*keys, *[c for c in facts.columns if c not in DIMENSIONS]))


def member_counts(store: SnapshotStore) -> DataFrame:
    """Postings and open postings of every dimension member, read through the keys."""
    facts = store.read(FACT_TABLE)
    counts = []
    for name in DIMENSIONS:
        key = f"{name}_key"
        per_key = facts.groupBy(key).agg(
            F.count(F.lit(1)).alias("postings"), F.count_if(F.col("close_date").isNull()).alias("open_postings")
        )
        named = store.read(f"dim_{name}").join(per_key, key)
        counts.append(named.select(F.lit(name).alias("dimension"), "member", "postings", "open_postings"))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def gold_star_schema(
    spark: SparkSession, base_dir: str, as_of: _dt.date | str | Column | None = None, store: str | None = None
) -> DataFrame:
    """Write the star schema of the postings in `base_dir` to the folder `store` (default: a new
    one under the session's state folder) and count the postings of each member."""
    target = SnapshotStore(spark, store) if store else new_store(spark, "star-schema")
    write_star_schema(SilverBase.read(spark, base_dir), target, as_of)
    return member_counts(target)


# Reference SQL (DuckDB): each member with its postings, straight from the backfilled rows.
GOLD_STAR_SCHEMA_SQL = SILVER_CTES_SQL + " UNION ALL ".join(
    f"SELECT '{name}' AS dimension, {label} AS member, COUNT(*) AS postings, "
    "COUNT(*) FILTER (WHERE close_date IS NULL) AS open_postings FROM filled GROUP BY 2"
    for name, label in {
        "department": f"COALESCE(department, '{UNKNOWN_DEPARTMENT}')",
        "location": f"COALESCE(location, '{UNKNOWN_LOCATION}')",
        "month": "strftime(date_trunc('month', open_date_filled), '%Y-%m-%d')",
    }.items()
)
