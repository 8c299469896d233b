"""Whitened embeddings: uncorrelated coordinates of unit variance along the leading components.

Vectors are turned into integers first, so sums and products over all rows come
out the same in any order of partitions.  Each pass returns sums of a size set by
the vectors' length; only those reach the session's own process, where the
components are found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.eigen import leading_eigenpairs

SCALE, SHIFT = 64, 1_000_000  # a vector's entry c becomes floor(SCALE * c) + SHIFT

# components that hold a smaller part of the variance are rounding errors
_LEAST_SHARE = 1e-12

_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def usable_vectors(embeddings: DataFrame, column: str) -> DataFrame:
    """vec_id and vector of the rows whose vector is neither null nor empty and holds finite numbers only."""
    vector = F.col(column).cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))))
    return embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(
        (F.size("vector") > 0) & finite
    )


def _integers(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, all of one length, as rows of integers."""
    flat = batch["vector"].flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * flat.reshape(batch.num_rows, -1)).astype("i8") + SHIFT


def _added_up(vectors: DataFrame, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of `products`, a matrix for each batch of integer vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = products(_integers(batch))
                total = own if total is None else total + own
        for i, row in enumerate([] if total is None else total):
            yield pa.RecordBatch.from_pydict({"i": pa.array([i]), "row": pa.array([row.tolist()], pa.list_(pa.float64()))})

    parts = vectors.mapInArrow(run, "i long, row array<double>").select("i", F.posexplode("row").alias("j", "value"))
    cells = parts.groupBy("i", "j").agg(F.sum("value")).collect()
    total = np.zeros((max(c[0] for c in cells) + 1, max(c[1] for c in cells) + 1))
    for i, j, value in cells:
        total[i, j] = value
    return total


def whiten_embeddings(embeddings: DataFrame, column: str = "embedding", components: int = 32) -> DataFrame:
    """One row per usable vector and component, with the vector's whitened coordinate.

    Returns vec_id, component (from 1, by falling variance), n (vectors fitted
    on), deviation (squared distance from the mean of n times the integer
    vector, null beyond a long), whitened, explained (the component's share of
    all variance) and identity_error (largest entry of the whitened vectors'
    covariance minus the identity).

    Vectors that are null, empty or hold null or non-finite entries are left
    out, as are those of any length but the most frequent (the longest of
    several).  Equal vectors all count.  Components without variance are left
    out, so an empty table, a single vector or equal vectors give no rows.
    """
    usable = usable_vectors(embeddings, column)
    sizes = usable.select(F.size("vector").alias("size"), F.posexplode("vector").alias("place", "value"))
    whole = F.floor(SCALE * F.col("value")).cast("long") + SHIFT
    sums = sizes.groupBy("size", "place").agg(F.count("*").alias("n"), F.sum(whole).alias("total"))
    # one row per dimension of the most frequent length
    most = sums.where("place = 0").orderBy(F.desc("n"), F.desc("size")).limit(1).select("size")
    fitted = sums.join(F.broadcast(most), "size").orderBy("place").collect()
    nothing = embeddings.sparkSession.createDataFrame([], _RESULT)
    if not fitted:
        return nothing
    n, size, total = fitted[0]["n"], fitted[0]["size"], np.array([r["total"] for r in fitted], "i8")
    vectors = usable.where(F.size("vector") == size)

    # products of integers near the mean stay exact; what the mean differs from an integer is taken off after
    centre = np.rint(total / n).astype("i8")
    rest = (total - n * centre) / n
    near = _added_up(vectors, lambda x: (x - centre).astype("f8").T @ (x - centre).astype("f8"))
    covariance = near / n - np.outer(rest, rest)
    variances, directions = leading_eigenpairs(covariance, components)
    kept = variances > _LEAST_SHARE * np.trace(covariance)
    if not kept.any():
        return nothing
    variances, directions = variances[kept], directions[:, kept]
    explained = variances / np.trace(covariance)

    def whitened(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest) @ directions / np.sqrt(variances)

    def with_sums(x: np.ndarray) -> np.ndarray:
        coordinates = whitened(x)
        return np.vstack([coordinates.T @ coordinates, coordinates.sum(axis=0)])

    measured = _added_up(vectors, with_sums) / n
    measured = measured[:-1] - np.outer(measured[-1], measured[-1])
    error = float(np.abs(measured - np.eye(len(variances))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(variances)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _integers(batch)
            away = n * x - total
            deviation = (away * away).sum(axis=1)  # right as long as the true sum fits
            fits = (away.astype("f8") ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            rows = batch.num_rows
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch["vec_id"].take(pa.array(np.repeat(np.arange(rows), count))),
                    "component": pa.array(np.tile(np.arange(1, count + 1, dtype="i4"), rows)),
                    "n": pa.array(np.full(rows * count, n)),
                    "deviation": pa.array(np.repeat(deviation, count), mask=~np.repeat(fits, count)),
                    "whitened": pa.array(whitened(x).ravel()),
                    "explained": pa.array(np.tile(explained, rows)),
                    "identity_error": pa.array(np.full(rows * count, error)),
                }
            )

    return vectors.mapInArrow(run, _RESULT)
