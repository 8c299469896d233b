"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import state_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: columns node and component.

    `links` has two columns of one orderable type; their order does not matter,
    and nodes without a link are absent from the result.  Large-star and
    small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) alternate until every component is a star around its
    smallest node; their number grows with the logarithm of the longest chain.
    Each round is written to the shared checkpoint folder.  Minima are taken
    with partial aggregation and joined back, so a node with very many links
    does not meet in one task.
    """
    spark = links.sparkSession
    folder = f"{state_root(spark)}/components-{uuid.uuid4().hex}"

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.where(a.isNotNull() & b.isNotNull() & (a != b))
    edges = written(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "0")
    step = 0
    while True:
        step += 1
        # large star: link every larger neighbour of a node to the smallest node around it
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("_min"))
        smallest = written(smallest.select(F.col("high").alias("_node"), F.least("_min", "high").alias("_min")), f"{step}-near")
        # only nodes that are someone's smaller end have larger neighbours
        large = edges.join(smallest, F.col("low") == F.col("_node")).select("high", F.col("_min").alias("low"))
        large = written(large.distinct(), f"{step}-large")
        # small star: link every smaller neighbour of a node, and the node, to the smallest of them
        least = written(large.groupBy(F.col("high").alias("_node")).agg(F.min("low").alias("_min"), F.count("*").alias("_n")), f"{step}-least")
        several = large.join(least.where("_n > 1").drop("_n"), F.col("high") == F.col("_node"))
        moved = several.where("low != _min").select(F.col("low").alias("high"), F.col("_min").alias("low"))
        stars = least.select(F.col("_node").alias("high"), F.col("_min").alias("low"))
        edges = written(stars.unionByName(moved).distinct(), f"{step}")
        # done once no centre hangs on another node and no node on two centres
        inner = edges.select(F.col("low").alias("high")).distinct()
        if moved.isEmpty() and edges.join(inner, "high", "left_semi").isEmpty():
            break
    centres = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(centres)
