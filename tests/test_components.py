"""Connected components against a union-find."""

from __future__ import annotations

import random

import pytest

from hirelake.operators.components import connected_components


def union_find(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in list(parent)}


def graphs():
    rng = random.Random(5)
    ids = rng.sample(range(100_000), 300)
    yield "chain", list(zip(ids, ids[1:], strict=False))
    yield "random", [tuple(rng.sample(range(400), 2)) for _ in range(250)]
    yield "star", [(7, i) for i in range(8, 200)]
    yield "repeats", [(1, 2), (2, 1), (1, 2)]
    yield "empty", []


@pytest.mark.parametrize(("name", "links"), list(graphs()))
def test_components_equal_union_find(spark, name, links):
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == union_find(links)
    assert len(got) == len({r.node for r in got})


def test_loops_and_missing_ends_link_nothing(spark):
    links = spark.createDataFrame([(1, 1), (None, 2), (3, None)], "a long, b long")
    assert connected_components(links).collect() == []
