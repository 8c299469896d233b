"""Property tests on generated postings with nulls, blanks, repeats and odd
spellings: laws of the clean layer, report invariants, and agreement with the
reference SQL on every generated table."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import multiset, pin_as_of, rows_of
from hirelake.operators import cleaning, reports, silver
from hirelake.operators.cleaning import clean_postings, normalize_postings
from hirelake.plans.silver import SilverBase
from hirelake.schema import POSTING_COLUMNS, POSTING_SCHEMA

AS_OF = dt.date(2024, 6, 15)

# made-up spellings, including blanks, tabs, no-break spaces and mixed case
TEXTS = ["", " ", "  a ", "a", "A", "\ta", "a ", "Data Science", "DATABASES", "big data", "sales", "Unknown Department"]
PLACES = [None, "", "Berlin", " berlin", "Cape Town, South Africa", "NETHERLANDS", "Netherlands or South Africa"]
DATES = st.one_of(st.none(), st.dates(dt.date(2023, 11, 1), dt.date(2024, 8, 1)))
IDS = st.one_of(st.none(), st.integers(-3, 6))

row = st.tuples(
    IDS,
    IDS,
    st.sampled_from([None, *TEXTS[:4]]),
    st.sampled_from([None, *TEXTS]),
    st.sampled_from([None, *TEXTS]),
    st.sampled_from(PLACES),
    st.sampled_from([None, "", "Acme", "acme"]),
    DATES,
    DATES,
)
tables = st.tuples(st.lists(row, max_size=25), st.lists(row, max_size=8)).map(
    # repeat some history rows so whole-row duplicates occur
    lambda t: (t[0] + t[0][: len(t[0]) // 3], t[1])
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frames(spark, history, current):
    return spark.createDataFrame(history, POSTING_SCHEMA), spark.createDataFrame(current, POSTING_SCHEMA)


@SETTINGS
@given(tables)
def test_clean_is_idempotent_and_order_free(spark, data):
    history, current = data
    h, c = frames(spark, history, current)
    clean = rows_of(clean_postings(normalize_postings(h, c)))
    again = spark.createDataFrame(clean, POSTING_SCHEMA)
    assert multiset(rows_of(clean_postings(normalize_postings(again, again.limit(0))))) == multiset(clean)
    shuffled = list(history)
    random.Random(1).shuffle(shuffled)
    h2, c2 = frames(spark, shuffled, current)
    assert multiset(rows_of(clean_postings(normalize_postings(h2, c2)))) == multiset(clean)
    assert all(r[8] is None or r[7] is None or r[8] >= r[7] for r in clean)


@SETTINGS
@given(tables)
def test_report_invariants(spark, data):
    h, c = frames(spark, *data)
    base = SilverBase.from_frames(h, c)
    clean_rows = base.clean.count()
    overview = rows_of(reports.roles_overview(base.clean))
    assert all(r[2] == r[3] + r[4] for r in overview)
    assert sum(r[2] for r in overview) == clean_rows
    assert reports.open_roles_detail(base.clean, AS_OF, base.normalized).count() == sum(r[3] for r in overview)
    detail = silver.filling_time_detail(base.clean).count()
    assert sum(r[2] for r in rows_of(reports.time_to_fill_by_department(base.clean))) == detail
    assert all(r[2] <= r[1] for r in rows_of(reports.monthly_activity(base.filled_rows(AS_OF))))


@SETTINGS
@given(tables)
def test_reports_agree_with_reference_sql(spark, data):
    history, current = data
    h, c = frames(spark, history, current)
    base = SilverBase.from_frames(h, c)
    con = duckdb.connect()
    for name, rows in (("posting_history", history), ("posting_current", current)):
        cols = ", ".join(f"{c} {t}" for c, t in zip(POSTING_COLUMNS, ["BIGINT", "BIGINT"] + ["VARCHAR"] * 5 + ["DATE"] * 2))
        con.execute(f"CREATE TABLE {name} ({cols})")
        if rows:
            con.executemany(f"INSERT INTO {name} VALUES ({', '.join('?' * 9)})", rows)
    checks = {
        cleaning.CLEAN_POSTINGS_SQL: base.clean,
        pin_as_of(cleaning.BACKFILL_OPEN_DATE_SQL, AS_OF.isoformat()): base.filled(AS_OF),
        reports.ROLES_OVERVIEW_SQL: reports.roles_overview(base.clean),
        pin_as_of(reports.MONTHLY_ACTIVITY_SQL, AS_OF.isoformat()): reports.monthly_activity(base.filled_rows(AS_OF)),
        reports.TIME_TO_FILL_BY_DEPARTMENT_SQL: reports.time_to_fill_by_department(base.clean),
        pin_as_of(reports.OPEN_ROLES_DETAIL_SQL, AS_OF.isoformat()): reports.open_roles_detail(base.clean, AS_OF, base.normalized),
    }
    for sql, df in checks.items():
        assert multiset(rows_of(df)) == multiset(con.execute(sql).fetchall()), sql[-80:]
