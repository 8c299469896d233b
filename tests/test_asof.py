"""Postings with the feed's version of their day, against SQL over all pairs of posting and version."""

from __future__ import annotations

import os

import duckdb
import pytest

from helpers import multiset, rows_of
from hirelake.operators.asof import POSTINGS_AS_OF_FEED_SQL
from hirelake.operators.cleaning import clean_postings, normalize_rows
from hirelake.plans import ingest
from hirelake.sources.landing import read_table


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_versions_of_the_open_date(spark, data_root, name, tmp_path):
    base = os.path.join(data_root, name)
    got = ingest.postings_as_of_feed(spark, base)
    clean_postings(normalize_rows(read_table(spark, base, "posting_history"))).write.parquet(f"{tmp_path}/clean")
    ingest.feed_job_versions(spark, base).write.parquet(f"{tmp_path}/versions")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for view in ("clean", "versions"):
        con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{tmp_path}/{view}/*.parquet')")
    expected = con.execute(POSTINGS_AS_OF_FEED_SQL)
    assert [d[0] for d in expected.description] == got.columns
    rows = rows_of(got)
    assert multiset(rows) == multiset(expected.fetchall())
    assert name == "sf0.001" or any(r[-1] for r in rows)
