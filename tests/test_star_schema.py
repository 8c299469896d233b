"""The star schema: members, keys and reruns."""

from __future__ import annotations

import os
import tempfile

import pytest

from helpers import duck_rows, multiset, pin_as_of, rows_of
from hirelake.plans import star_schema
from hirelake.plans.storage import SnapshotStore

AS_OF = "2026-03-15"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_members_match_reference_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = star_schema.gold_star_schema(spark, base, as_of=AS_OF)
    columns, expected = duck_rows(base, pin_as_of(star_schema.GOLD_STAR_SCHEMA_SQL, AS_OF))
    assert got.columns == columns
    assert multiset(rows_of(got)) == multiset(expected)


def test_every_fact_has_its_members_and_reruns_agree(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="hirelake-test-star-")
    store = SnapshotStore(spark, folder)
    runs = []
    for _ in range(2):
        star_schema.gold_star_schema(spark, small_dir, as_of=AS_OF, store=folder)
        tables = [star_schema.FACT_TABLE, *[f"dim_{d}" for d in star_schema.DIMENSIONS]]
        runs.append([multiset(rows_of(store.read(t))) for t in tables])
    assert runs[0] == runs[1]
    facts = store.read(star_schema.FACT_TABLE)
    for name in star_schema.DIMENSIONS:
        dimension = store.read(f"dim_{name}")
        assert dimension.count() == dimension.select(f"{name}_key").distinct().count()
        assert facts.join(dimension, f"{name}_key", "left_anti").isEmpty()
