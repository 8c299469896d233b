"""Exact similarity links inside candidate groups, in blocks of bounded size.

A group of near copies can hold a large share of all rows, and any two of them
may be linked.  Pairs are therefore never rows of a table: each task compares
two chunks of a group as a matrix and returns a row per member, with its number
of links and one link that connects it to the rest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 128


def chunk_pairs(members: DataFrame, sizes: DataFrame, group: list[str], key: str, chunk: int = CHUNK) -> DataFrame:
    """Copy each member to the tasks that compare its chunk with the others.

    `sizes` has the rows per group in `_rows`.  A task is named by the group
    and two chunk numbers, `_i` and `_j`; `_side` says to which of the two a row belongs.
    """
    spread = members.join(sizes, group).withColumn("_chunks", F.ceil(F.col("_rows") / chunk).cast("int"))
    own = F.pmod(F.xxhash64(key), F.col("_chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))
    pairs = spread.withColumn("_own", own).withColumn("_other", other)
    return pairs.select(
        "*",
        F.least("_own", "_other").alias("_i"),
        F.greatest("_own", "_other").alias("_j"),
        (F.col("_own") > F.col("_other")).cast("int").alias("_side"),
    ).drop("_rows", "_chunks", "_own", "_other")


def summarize(linked: np.ndarray, ids: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row of a symmetric matrix of links: links to other rows, counting their copies,
    and the smallest id that it reaches inside the matrix."""
    links = linked @ copies
    root = ids.copy()
    while True:
        reached = np.where(linked, root[None, :], root[:, None]).min(axis=1, initial=np.iinfo("i8").max)
        reached = np.minimum(reached, root)
        if (reached == root).all():
            return links, root
        root = reached


def overlap_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many elements each two sets share, by products of slices of the membership matrix."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(counts > 1)  # elements of a single set add nothing
    renamed = np.full(len(values), -1)
    renamed[shared] = np.arange(len(shared))
    place = renamed[place]
    rows, place = rows[place >= 0], place[place >= 0]
    order = np.argsort(place, kind="stable")
    rows, place = rows[order], place[order]
    total = np.zeros((len(sets), len(sets)), "f4")
    for a in range(0, len(shared), columns):
        at = slice(*np.searchsorted(place, [a, a + columns]))
        member = np.zeros((len(sets), columns), "f4")
        member[rows[at], place[at] - a] = 1
        total += member @ member.T
    return total
