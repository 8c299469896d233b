"""Near-duplicate embeddings by counting collisions of one-dimensional projections."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.blocks import chunk_pairs, summarize
from hirelake.llm.store import save
from hirelake.operators.components import connected_components

CELL = 512
MIN_COLLISIONS = 2
RECALL = 0.9999


def plan_projections(largest_label: int, cosine: float, recall: float = RECALL) -> tuple[int, int, float]:
    """Sign bits per cell, number of projections and half the window's width.

    Windows over plain projections grow with the table, so each projection is
    sorted inside cells of about `CELL` vectors, cut by random hyperplanes, and
    cut into slices as wide as the window reaches to either side.  The
    number of projections makes a pair at the threshold collide in at least
    `MIN_COLLISIONS` of them with probability `recall`.
    """
    bits = max(0, round(math.log2(max(1, largest_label) / CELL)))
    distance = math.sqrt(2 - 2 * cosine)
    window = 2 * distance
    chance = (1 - math.acos(cosine) / math.pi) ** bits * math.erf(window / distance / math.sqrt(2))
    count = MIN_COLLISIONS
    while sum(math.comb(count, k) * chance**k * (1 - chance) ** (count - k) for k in range(MIN_COLLISIONS)) > 1 - recall:
        count += 1
    return bits, count, window


def _projected(vectors: np.ndarray, bits: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Cell number and place of each vector in every projection."""
    rng = np.random.default_rng(11)
    lines = rng.standard_normal((vectors.shape[1], count))
    planes = rng.standard_normal((vectors.shape[1], count * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), count, bits)
    return signs @ (1 << np.arange(bits, dtype="i8")), vectors @ lines


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors in double precision, scaled to length one."""
    rows = np.array(column.to_pylist(), "f8")
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of very large or small numbers finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def embedding_links(vectors: DataFrame, cosine: float = 0.98, recall: float = RECALL) -> DataFrame:
    """Link rows of `vectors` (vec_id, embedding, label) of one label whose cosine reaches the threshold.

    Pairs that fall into each other's window in enough projections are verified
    in double precision.  Equal vectors are compared once, with their count.

    Returns one row per input row: vec_id, n_links (other rows linked
    directly), component_id (the smallest vec_id reachable) and kept (vec_id =
    component_id).  Rows with a null label, or a vector that is null, empty,
    zero or has null or non-finite components, link with nothing; so do vectors
    of different lengths with each other.  Rows that repeat a vec_id are rows
    of their own; an empty table gives no rows.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    rows = save(
        vectors.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("label").cast("string").alias("label"),
            F.when(usable, F.col("embedding")).alias("embedding"),
        ),
        "vectors",
    )
    distinct = rows.where("embedding is not null").groupBy("label", "embedding").agg(
        F.min("row").alias("id"), F.count("*").alias("copies")
    )
    distinct = save(distinct.withColumn("length", F.size("embedding")), "distinct_vectors")
    largest = distinct.groupBy("label", "length").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    bits, count, window = plan_projections(largest, cosine, recall)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, slices = np.zeros((2, len(batch), count), "i8")
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                found[at], place = _projected(_units(batch["embedding"].take(pa.array(at))), bits, count)
                slices[at] = np.floor(place / window)
            columns = {n: batch[n] for n in batch.schema.names}
            lists = {n: pa.array(list(v), pa.list_(pa.int64())) for n, v in (("cells", found), ("slices", slices))}
            yield pa.RecordBatch.from_pydict(columns | lists)

    layout = distinct.select("*", *(F.array(F.lit(0).cast("long")).alias(c) for c in ("cells", "slices"))).schema
    placed = distinct.mapInArrow(cells, layout).withColumn("lines", F.arrays_zip("cells", "slices"))
    placed = save(placed.drop("cells", "slices"), "cells")
    # a vector's neighbours within the window lie in its own slice or the ones beside it,
    # so each slice meets the vectors of the next one, which are `ahead`
    group = ["label", "length", "line", "cell", "slice"]
    lines = placed.select("id", "label", "length", F.posexplode("lines").alias("line", "at"))
    ahead = F.explode(F.array(F.lit(0), F.lit(1))).alias("ahead")
    members = lines.select("id", "label", "length", "line", F.col("at.cells").alias("cell"), F.col("at.slices").alias("slice"), ahead)
    members = members.withColumn("slice", F.col("slice") - F.col("ahead"))
    sizes = members.groupBy(*group).agg(F.count("*").alias("_rows"), F.min("ahead").alias("_least"))
    sizes = save(sizes.where("_rows > 1 and _least = 0").drop("_least"), "slice_sizes")

    def compare(table: pa.Table) -> pa.Table:
        line = table["line"][0].as_py()
        units = _units(table["embedding"])
        cell, place = _projected(units, bits, count)
        order = np.argsort(place[:, line], kind="stable")
        units, cell, place = units[order], cell[order], place[order]
        ids, copies, side, ahead = (table[c].to_numpy()[order] for c in ("id", "copies", "_side", "ahead"))
        # each vector with those that follow it within the window
        ends = np.searchsorted(place[:, line], place[:, line] + window, side="right")
        n = ends - np.arange(len(ids)) - 1
        a = np.repeat(np.arange(len(ids)), n)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        own = ahead[a] + ahead[b] < 2  # two vectors ahead meet in their own slice
        if table["_i"][0] != table["_j"][0]:
            own &= side[a] != side[b]
        a, b = a[own], b[own]
        hits = (cell[a] == cell[b]) & (np.abs(place[a] - place[b]) <= window)
        # a pair that meets in several projections counts in the first
        near = (hits.sum(axis=1) >= MIN_COLLISIONS) & (hits.argmax(axis=1) == line)
        a, b = a[near], b[near]
        alike = np.einsum("ij,ij->i", units[a], units[b]) >= cosine
        linked = np.zeros((len(ids), len(ids)), bool)
        linked[a[alike], b[alike]] = linked[b[alike], a[alike]] = True
        links, root = summarize(linked, ids, copies)
        some = np.flatnonzero(links)
        return pa.table({"id": ids[some], "links": links[some], "root": root[some]})

    vectors_of = placed.select("id", "copies", "embedding")
    chunks = chunk_pairs(members, sizes, group, "id").join(vectors_of, "id").groupBy(*group, "_i", "_j")
    found = save(chunks.applyInArrow(compare, "id long, links long, root long"), "vector_links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(found.where("id != root").select("id", "root"))
    facts = distinct.join(links, "id", "left").join(classes.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("label").alias("_label"),
        F.col("embedding").alias("_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("_class"),
    )
    facts = save(facts.where("n_links > 0"), "linked_vectors")
    same = (rows["label"] == facts["_label"]) & (rows["embedding"] == facts["_embedding"])
    linked = save(rows.join(facts, same).select("row", "vec_id", "n_links", "_class"), "linked_rows")
    smallest = save(linked.groupBy("_class").agg(F.min("vec_id").alias("component_id")), "components")
    placed = linked.join(smallest, "_class").select("row", "n_links", "component_id")
    return rows.select("row", "vec_id").join(placed, "row", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id"))).alias("kept"),
    )
