"""Change points, the cube of distinct jobs and frequent titles, against plain computations."""

from __future__ import annotations

import datetime as dt
import os
from itertools import combinations
from math import log

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import duck_rows, multiset, pin_as_of, rows_of
from hirelake.operators import change_points, cube, frequent
from hirelake.plans import reports
from hirelake.plans.storage import SnapshotStore
from hirelake.schema import POSTING_SCHEMA

AS_OF = "2026-03-15"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 12), min_size=1, max_size=9))
def test_stretches_are_the_cheapest_of_all(openings):
    n = len(openings)

    def cost(cuts):
        ends = [0, *cuts, n]
        parts = [(b - a, sum(openings[a:b])) for a, b in zip(ends, ends[1:])]
        return sum(2 * log(n) - (2 * s * log(s / length) if s else 0) for length, s in parts)

    ways = [cuts for k in range(n) for cuts in combinations(range(1, n), k)]
    least = min(map(cost, ways))
    expected = min((len(cuts), cuts) for cuts in ways if cost(cuts) <= least + 1e-9)[1]
    found = change_points.steady_stretches(np.array(openings))
    assert tuple(a for a, _ in found[1:]) == expected


def test_company_series_include_months_without_openings(spark):
    # made-up postings: 20 jobs a month in early 2025, none in summer, one in September
    rows = [(100 * m + i, dt.date(2025, m, 1 + i)) for m in range(1, 6) for i in range(20)] + [(999, dt.date(2025, 9, 3))] * 3
    postings = spark.createDataFrame(
        [(job, None, None, None, None, None, "Acme", day, None) for job, day in rows] + [(1, None, None, None, None, None, None, rows[0][1], None)],
        POSTING_SCHEMA,
    )
    got = [tuple(r) for r in change_points.opening_change_points(postings).orderBy("start_month").collect()]
    assert got == [
        ("Acme", dt.date(2025, 1, 1), dt.date(2025, 5, 1), 20.0),
        ("Acme", dt.date(2025, 6, 1), dt.date(2025, 9, 1), 0.25),
    ]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_cube_and_titles_equal_sql(spark, data_root, tmp_path, name):
    base = os.path.join(data_root, name)
    _, expected = duck_rows(base, pin_as_of(cube.JOB_COUNT_CUBE_SQL, AS_OF))
    got = reports.job_count_cube(spark, base, AS_OF, str(tmp_path))
    assert multiset(rows_of(got)) == multiset(expected)
    # a slice answered from the stored words alone
    words = SnapshotStore(spark, str(tmp_path)).read("job_words")
    months = got.where("by_company and department is null and location is null and month_start is not null")
    assert multiset(rows_of(cube.count_jobs(words, ["company_name", "month_start"]))) == multiset(
        rows_of(months.select("company_name", "month_start", "jobs"))
    )
    _, titles = duck_rows(base, frequent.FREQUENT_TITLES_SQL)
    assert multiset(rows_of(reports.frequent_titles(spark, base))) == multiset(titles) and titles


def test_titles_exactly_at_the_threshold(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 30, "A").when(F.col("id") < 59, "B").otherwise(F.col("id").cast("string")).alias("title"))
    found = frequent.frequent_titles(rows, 0.03).collect()
    assert [(r.title, r.postings, r.share) for r in found] == [("A", 30, 0.03)]
    assert frequent.frequent_titles(rows.limit(0)).count() == 0
