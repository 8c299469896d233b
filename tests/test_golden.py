"""Expected results of every silver and gold view on the thirteen-row edge fixture."""

from __future__ import annotations

import datetime as dt

import pytest

from golden import AS_OF, frames
from helpers import rows_of
from hirelake.operators import quality, reports, silver
from hirelake.plans.silver import SilverBase


def d(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def base(spark):
    history, current = frames(spark)
    return SilverBase.from_frames(history, current)


def test_clean_postings_merges_equal_rows(base):
    rows = rows_of(base.clean)
    assert len(rows) == 11
    # h2 merges into h1 once trimmed and canonicalised; c2 into h4 once repaired
    assert sum(1 for r in rows if r[0] == 1) == 1
    assert sum(1 for r in rows if r[0] == 3) == 1
    dev = [r for r in rows if r[0] == 3][0]
    assert dev[8] is None


def test_open_postings(base):
    out = silver.open_postings(base.filled(AS_OF), AS_OF)
    got = sorted(((r.job_id, r.title, r.open_date, r.close_date) for r in out.collect()), key=str)
    expected = sorted(
        [
            (3, "Dev", d("2024-02-05"), None),
            (4, "PM", d("2024-03-01"), None),
            (5, "Rep", d("2024-05-01"), d("2024-06-15")),
            (None, None, d("2023-12-01"), None),
            (None, "Clerk", d("2023-12-01"), None),
            (2, "Scientist", d("2024-06-01"), None),
        ],
        key=str,
    )
    assert got == expected


def test_filling_time_detail(base):
    got = sorted((r.job_id, r.days_to_fill) for r in silver.filling_time_detail(base.clean).collect())
    assert got == sorted([(1, 2), (2, 3), (4, 30), (5, 45), (-7, 0)])


def test_monthly_openings_by_group(base):
    got = sorted(rows_of(silver.monthly_openings_by_group(base.filled(AS_OF))), key=str)
    expected = sorted(
        [
            (d("2023-12-01"), None, None, 0),
            (d("2023-12-01"), "Operations", "Berlin", 0),
            (d("2024-01-01"), "Data", "South Africa", 2),
            (d("2024-02-01"), "Big Data", "Berlin", 1),
            (d("2024-02-01"), "Engineering", "Netherlands", 1),
            (d("2024-03-01"), "Product", "Berlin", 1),
            (d("2024-05-01"), "Sales", "Berlin", 1),
            (d("2024-06-01"), "Data", "South Africa", 1),
            (d("2024-06-01"), "Marketing", "Berlin", 1),
        ],
        key=str,
    )
    assert got == expected


def test_quality_anomalies(base):
    out = quality.quality_anomalies(base.filled(AS_OF))
    got = sorted(((r.job_id, r.open_date_filled, r.issues) for r in out.collect()), key=str)
    expected = sorted(
        [
            (4, d("2024-03-01"), "missing both dates"),
            (6, d("2024-06-15"), "missing open date (has close date)"),
            (
                None,
                d("2023-12-01"),
                "missing job_id, missing internal_job_id, missing absolute_url, missing title, "
                "missing department, missing location, missing company_name",
            ),
            (None, d("2023-12-01"), "missing job_id, missing both dates"),
            (-7, d("2024-02-29"), "negative job_id, negative internal_job_id"),
        ],
        key=str,
    )
    assert got == expected


def test_roles_overview_in_order(base):
    got = rows_of(reports.roles_overview(base.clean))
    assert got == [
        ("Big Data", "Berlin", 1, 0, 1),
        ("Data", "South Africa", 3, 1, 2),
        ("Engineering", "Netherlands", 1, 1, 0),
        ("Marketing", "Berlin", 1, 0, 1),
        ("Operations", "Berlin", 1, 1, 0),
        ("Product", "Berlin", 2, 1, 1),
        ("Sales", "Berlin", 1, 0, 1),
        ("Unknown Department", "Unknown Location", 1, 1, 0),
    ]


def test_monthly_activity_in_order(base):
    got = rows_of(reports.monthly_activity(base.filled(AS_OF)))
    assert got == [
        (d("2024-06-01"), 2, 1),
        (d("2024-05-01"), 1, 1),
        (d("2024-03-01"), 1, 1),
        (d("2024-02-01"), 2, 1),
        (d("2024-01-01"), 2, 2),
        (d("2023-12-01"), 0, 0),
    ]


def test_time_to_fill_by_department_in_order(base):
    got = rows_of(reports.time_to_fill_by_department(base.clean))
    assert got == [("Big Data", 0, 1), ("Data", 3, 2), ("Product", 30, 1), ("Sales", 45, 1)]


def test_open_roles_detail_does_not_borrow_from_closed_rows(base):
    got = rows_of(reports.open_roles_detail(base.clean, AS_OF, base.normalized))
    assert got[:3] == [
        (4, "PM", "Product", "Berlin", "Acme", d("2024-06-15")),
        (2, "Scientist", "Data", "South Africa", "Acme", d("2024-06-01")),
        (3, "Dev", "Engineering", "Netherlands", "Acme", d("2024-02-05")),
    ]
    assert sorted(got[3:], key=str) == sorted(
        [
            (None, "Clerk", "Operations", "Berlin", "Acme", d("2023-12-01")),
            (None, "Untitled Role", "Unknown Department", "Unknown Location", None, d("2023-12-01")),
        ],
        key=str,
    )


def test_tab_and_no_break_space_survive_trimming(spark):
    from hirelake.operators.cleaning import clean_postings, normalize_postings
    from hirelake.schema import POSTING_SCHEMA

    rows = [(1, 1, " a\t", " t ", "  ", "x", "c", None, None)]
    df = spark.createDataFrame(rows, POSTING_SCHEMA)
    out = clean_postings(normalize_postings(df, df.limit(0))).first()
    assert out.absolute_url == "a\t"
    assert out.title == " t"
    assert out.department is None


def test_literal_unknown_department_merges_with_null(spark):
    from hirelake.schema import POSTING_SCHEMA

    rows = [
        (1, 1, "u", "t", "Unknown Department", "Berlin", "c", dt.date(2024, 1, 1), dt.date(2024, 1, 3)),
        (2, 2, "u", "t", None, "Berlin", "c", dt.date(2024, 1, 1), dt.date(2024, 1, 5)),
    ]
    df = spark.createDataFrame(rows, POSTING_SCHEMA)
    base = SilverBase.from_frames(df, df.limit(0))
    assert rows_of(reports.roles_overview(base.clean)) == [("Unknown Department", "Berlin", 2, 0, 2)]
    assert rows_of(reports.time_to_fill_by_department(base.clean)) == [("Unknown Department", 3, 2)]


def test_inverted_dates_flagged_before_repair(spark):
    from golden import HISTORY
    from hirelake.schema import POSTING_SCHEMA

    history = spark.createDataFrame(HISTORY, POSTING_SCHEMA)
    flagged = quality.quality_flags_bronze(history, history.limit(0))
    inverted = [r for r in flagged.collect() if r.is_close_before_open]
    assert [(r.job_id, r.issues) for r in inverted] == [(3, "close before open")]


def test_daily_series_with_explicit_range_matches_day_by_day_count(base):
    from hirelake.operators.timeseries import open_roles_daily_series

    rows = base.clean.collect()
    earliest = {}
    for r in rows:
        if r.open_date is not None:
            earliest[r.job_id] = min(earliest.get(r.job_id, r.open_date), r.open_date)
    start, end = dt.date(2023, 11, 28), dt.date(2024, 7, 3)
    got = {r.day: (r.open_rows, r.open_jobs) for r in open_roles_daily_series(base.clean, start, end, base.normalized).collect()}
    assert len(got) == (end - start).days + 1
    day = start
    while day <= end:
        open_rows = [
            r
            for r in rows
            if (r.open_date or earliest.get(r.job_id) or day) <= day and (r.close_date is None or r.close_date >= day)
        ]
        jobs = {r.job_id for r in open_rows if r.job_id is not None}
        assert got[day] == (len(open_rows), len(jobs)), day
        day += dt.timedelta(days=1)
