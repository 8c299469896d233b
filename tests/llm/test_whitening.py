"""Whitening against a plain eigendecomposition, and its eigensolver on hard matrices."""

from __future__ import annotations

import numpy as np
import pytest

from hirelake.llm.eigen import leading_eigenpairs
from hirelake.llm.whitening import whiten_embeddings


def matrices():
    random = np.random.default_rng(5)
    turned = np.linalg.qr(random.standard_normal((40, 40)))[0]
    few = random.standard_normal((7, 40))
    yield "one", np.array([[3.0]])
    yield "equal eigenvalues", np.eye(40)
    yield "groups of equal eigenvalues", turned @ np.diag([5.0] * 20 + [1.0] * 15 + [0.5] * 5) @ turned.T
    yield "close eigenvalues", turned @ np.diag(1 + np.arange(40) * 1e-9) @ turned.T
    yield "low rank", few.T @ few
    yield "falling fast", turned @ np.diag(2.0 ** -np.arange(40)) @ turned.T


@pytest.mark.parametrize("name, matrix", list(matrices()), ids=lambda v: v if isinstance(v, str) else "")
def test_leading_eigenpairs(name, matrix):
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_eigenpairs(matrix, 32)
    expected = np.linalg.eigvalsh(matrix)[::-1][:32]
    assert np.allclose(values, expected, atol=1e-13 * expected[0])
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * expected[0]
    assert np.abs(np.linalg.norm(vectors, axis=0) - 1).max() < 1e-12


def test_whitened_vectors_equal_a_plain_computation(spark):
    random = np.random.default_rng(1)
    vectors = (random.standard_normal((300, 6)) @ random.standard_normal((6, 6))).astype("f4")
    vectors[7] = vectors[8]
    odd = [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v.tolist(), "a") for i, v in enumerate(vectors)] + [(900 + i, v, "b") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").repartition(5)
    got = whiten_embeddings(table, components=4).toPandas()

    x = np.floor(64 * vectors.astype("f8")) + 1_000_000
    away = x - x.mean(axis=0)
    covariance = away.T @ away / len(x)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    assert len(got) == 300 * 4 and set(got["n"]) == {300}
    wide = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = away @ directions / np.sqrt(values)
    assert np.allclose(wide * np.sign(wide[0]), expected * np.sign(expected[0]), atol=1e-9)
    exact = ((300 * x.astype("i8") - x.astype("i8").sum(axis=0)) ** 2).sum(axis=1)
    assert got.groupby("vec_id")["deviation"].first().tolist() == exact.tolist()
    assert np.allclose(got.groupby("component")["explained"].first(), values / np.trace(covariance), rtol=1e-12)
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-10


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 0.25])], [(1, [0.5, 0.25]), (2, [0.5, 0.25])]])
def test_tables_without_variance_give_no_rows(spark, rows):
    assert whiten_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0
