"""Board feed responses: shape cases built here, and a differential check of
flattening against a plain-Python reading of the same bodies."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
import pytest

import plain_feeds
from helpers import multiset, rows_of
from hirelake.schema import FEED_RESPONSE_SCHEMA, JOB_BOARD_SCHEMA, POSTING_SCHEMA
from hirelake.sources import feeds
from hirelake.sources.landing import read_table

T0 = dt.datetime(2026, 1, 1)


def boards(spark):
    # made-up boards; the feed bodies in these tests are made up as well
    return spark.createDataFrame(
        [(1, "a", "Acme", "file:///nowhere/a", True, T0), (2, "b", "Beta", "file:///nowhere/b", True, T0)],
        JOB_BOARD_SCHEMA,
    )


def responses(spark, rows):
    return spark.createDataFrame(rows, FEED_RESPONSE_SCHEMA)


DEPARTMENT_CASES = [
    ([{"name": "A"}, {"name": "B"}], "A"),
    (["A"], "A"),
    ([7], "7"),
    ("A", "A"),
    ([{"id": 1}], ""),
    ([], ""),
    ({"name": "A"}, ""),
    ([None], ""),
]
OFFICE_CASES = [
    ([{"location": {"name": "L"}}], "L"),
    ([{"location": "L"}, {"location": "M"}], "L"),
    (["L"], "L"),
    ("L", "L"),
    ([{"name": "HQ"}], ""),
    ([{"location": {"id": 1}}], ""),
    ([{"location": 7}], ""),
    ([], ""),
]


def test_department_and_location_shapes(spark):
    jobs = [{"id": i, "departments": d, "offices": "x"} for i, (d, _) in enumerate(DEPARTMENT_CASES)]
    jobs += [{"id": 100 + i, "departments": "x", "offices": o} for i, (o, _) in enumerate(OFFICE_CASES)]
    body = json.dumps({"jobs": jobs})
    out = {r.job_id: r for r in feeds.feed_job_flatten(responses(spark, [(1, 1, T0, 200, body)]), boards(spark)).collect()}
    for i, (_, expected) in enumerate(DEPARTMENT_CASES):
        assert out[i].department == expected, DEPARTMENT_CASES[i]
    for i, (_, expected) in enumerate(OFFICE_CASES):
        assert out[100 + i].location == expected, OFFICE_CASES[i]


def test_fields_ids_and_dates(spark):
    job = {
        "id": "12.0",
        "internal_job_id": 1e3,
        "absolute_url": 5,
        "title": "T",
        "updated_at": "2024-06-01T23:30:00-04:00",
    }
    body = json.dumps({"jobs": [job, 3, "x", job]})
    out = rows_of(feeds.feed_job_flatten(responses(spark, [(9, 2, T0, 200, body)]), boards(spark)))
    assert out == [(9, 2, T0, 12, 1000, "", "T", "", "", "Beta", dt.date(2024, 6, 1))] * 2


def test_outcomes_and_snapshot(spark):
    job = json.dumps({"jobs": [{"id": 1, "title": "new"}]})
    old_job = json.dumps({"jobs": [{"id": 2, "title": "older"}]})
    rows = [
        (1, 1, T0, 200, old_job),
        (2, 1, T0 + dt.timedelta(days=1), 200, job),
        (2, 1, T0 + dt.timedelta(days=1), 200, job),  # the same fetch landed twice
        (3, 1, T0 + dt.timedelta(days=2), 503, "<html>busy</html>"),
        (4, 1, T0 + dt.timedelta(days=3), 200, '{"jobs": ['),
        (5, 1, T0 + dt.timedelta(days=4), 200, '{"jobs": []}'),
        (6, 2, T0, 200, "{}"),
        (7, 2, T0, 200, '{"jobs": null}'),
        (8, 2, T0, 200, "[1, 2]"),
        (9, 2, T0, 200, '{"jobs": [{"id": 3}]} trailing text'),
    ]
    resp = responses(spark, rows)
    audit = {r.response_id: (r.outcome, r.job_count) for r in feeds.feed_response_audit(resp).collect()}
    assert audit == {
        1: ("jobs", 1),
        2: ("jobs", 1),
        3: ("http_error", 0),
        4: ("malformed", 0),
        5: ("empty", 0),
        6: ("empty", 0),
        7: ("empty", 0),
        8: ("malformed", 0),
        9: ("malformed", 0),
    }
    current = spark.createDataFrame(
        [(50, 1, "u", "stale", "d", "l", "Acme", None, None), (60, 2, "u", "kept", "d", "l", "Beta", None, None)],
        POSTING_SCHEMA,
    )
    snapshot, _ = feeds.feed_snapshot(resp, boards(spark), current)
    got = sorted((r.job_id, r.title, r.company_name) for r in snapshot.collect())
    assert got == [(1, "new", "Acme"), (60, "kept", "Beta")]
    status = {r.board_id: (r.status, r.chosen_response_id, r.jobs_loaded, r.responses) for r in feeds.feed_board_status(resp, boards(spark)).collect()}
    assert status == {1: ("loaded", 2, 1, 5), 2: ("skipped", None, 0, 4)}


def test_the_last_value_of_a_repeated_key_counts(spark):
    # made-up bodies; a plain JSON parser reads all of them
    bodies = [
        '{"jobs": [{"id": 1, "id": 2, "departments": [{"name": "a", "name": "b"}]}]}',
        '{"jobs": [{"id": 1}], "jobs": [{"id": 3}, {"id": 4}]}',
        '{"jobs": [{"id": 1}], "jobs": null}',
        '{"jobs": [{"id": 1}], "jobs": {}}',
        '{"jobs": {}, "meta": {"a": 1, "a": 2}, "jobs": [{"id": 5}]}',
    ]
    resp = responses(spark, [(i, 1, T0, 200, body) for i, body in enumerate(bodies)])
    counts = {r.response_id: (r.outcome, r.job_count) for r in feeds.feed_response_audit(resp).collect()}
    read = [json.loads(body)["jobs"] or [] for body in bodies]
    assert counts == {i: ("jobs" if jobs else "empty", len(jobs)) for i, jobs in enumerate(read)}
    rows = feeds.feed_job_flatten(resp, boards(spark)).collect()
    assert sorted((r.response_id, r.job_id, r.department) for r in rows) == [(0, 2, "b"), (1, 3, ""), (1, 4, ""), (4, 5, "")]


def test_late_response_does_not_win(spark):
    newer = json.dumps({"jobs": [{"id": 1}]})
    older = json.dumps({"jobs": [{"id": 2}]})
    # the older fetch has the larger id and arrives last
    rows = [(1, 1, T0 + dt.timedelta(hours=5), 200, newer), (2, 1, T0, 200, older)]
    snapshot, _ = feeds.feed_snapshot(responses(spark, rows), boards(spark), spark.createDataFrame([], POSTING_SCHEMA))
    assert [r.job_id for r in snapshot.collect()] == [1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_flatten_matches_python_reader(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    raw = con.execute(
        f"SELECT response_id, board_id, fetched_at::TIMESTAMP, status_code, body FROM read_parquet('{base}/feed_responses.parquet')"
    ).fetchall()
    companies = dict(con.execute(f"SELECT board_id, company_name FROM read_parquet('{base}/job_boards.parquet')").fetchall())
    expected = plain_feeds.flatten(raw, companies)
    got = feeds.feed_job_flatten(read_table(spark, base, "feed_responses"), read_table(spark, base, "job_boards"))
    assert multiset(rows_of(got)) == multiset(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_and_fetch_health_match_python_reader(spark, data_root, folder):
    from collections import Counter

    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    raw = con.execute(
        f"SELECT response_id, board_id, fetched_at::TIMESTAMP, status_code, body FROM read_parquet('{base}/feed_responses.parquet')"
    ).fetchall()
    expected, seen = {}, set()
    health = Counter()
    for rid, board, fetched, status, body in raw:
        if rid in seen:
            continue
        seen.add(rid)
        outcome, jobs = plain_feeds.outcome(status, body)
        expected[rid] = (outcome, len(jobs) if jobs else 0)
        health[(board, fetched.date().replace(day=1), outcome)] += 1
    audit = feeds.feed_response_audit(read_table(spark, base, "feed_responses"))
    assert {r.response_id: (r.outcome, r.job_count) for r in audit.collect()} == expected
    got = feeds.feed_fetch_health(audit, read_table(spark, base, "job_boards")).collect()
    for r in got:
        assert r.fetches == sum(v for (b, m, _), v in health.items() if (b, m) == (r.board_id, r.month_start))
        assert r.with_jobs == health[(r.board_id, r.month_start, "jobs")]
        assert r.http_errors == health[(r.board_id, r.month_start, "http_error")]
    assert sum(r.fetches for r in got) == len(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_board_status_and_snapshot_match_python_reader(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    raw = con.execute(
        f"SELECT response_id, board_id, fetched_at::TIMESTAMP, status_code, body FROM read_parquet('{base}/feed_responses.parquet')"
    ).fetchall()
    boards_raw = con.execute(f"SELECT board_id, company_name FROM read_parquet('{base}/job_boards.parquet')").fetchall()
    companies = dict(boards_raw)
    current_raw = con.execute(f"SELECT * FROM read_parquet('{base}/posting_current.parquet')").fetchall()

    seen, per_board, chosen = set(), {}, {}
    for rid, board, fetched, status, body in raw:
        if rid in seen:
            continue
        seen.add(rid)
        per_board.setdefault(board, []).append(fetched)
        outcome, _ = plain_feeds.outcome(status, body)
        if outcome == "jobs" and board in companies and (board not in chosen or (fetched, rid) > chosen[board]):
            chosen[board] = (fetched, rid)
    flat = plain_feeds.flatten(raw, companies)
    chosen_ids = {rid for _, rid in chosen.values()}
    jobs_loaded = {}
    for row in flat:
        if row[0] in chosen_ids:
            jobs_loaded[row[0]] = jobs_loaded.get(row[0], 0) + 1

    status = feeds.feed_board_status(read_table(spark, base, "feed_responses"), read_table(spark, base, "job_boards"))
    for r in status.collect():
        pick = chosen.get(r.board_id)
        assert r.status == ("loaded" if pick else "skipped")
        assert r.chosen_response_id == (pick[1] if pick else None)
        assert r.jobs_loaded == (jobs_loaded.get(pick[1], 0) if pick else 0)
        assert r.responses == len(per_board.get(r.board_id, []))

    replaced = {companies[b] for b in chosen}
    # posting columns of the chosen responses' jobs, close_date NULL
    expected = [row[3:11] + (None,) for row in flat if row[0] in chosen_ids]
    expected += [tuple(r) for r in current_raw if r[6] not in replaced]
    snapshot, _ = feeds.feed_snapshot(
        read_table(spark, base, "feed_responses"), read_table(spark, base, "job_boards"), read_table(spark, base, "posting_current")
    )
    assert multiset(rows_of(snapshot)) == multiset(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lifespans_and_shapes_match_python_reader(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    raw = con.execute(
        f"SELECT response_id, board_id, fetched_at::TIMESTAMP, status_code, body FROM read_parquet('{base}/feed_responses.parquet')"
    ).fetchall()
    companies = dict(con.execute(f"SELECT board_id, company_name FROM read_parquet('{base}/job_boards.parquet')").fetchall())
    spans = {}
    for row in plain_feeds.flatten(raw, companies):
        rid, board, fetched, job_id = row[0], row[1], row[2], row[3]
        if job_id is None:
            continue
        first, last, ids = spans.get((board, job_id), (fetched, fetched, set()))
        spans[(board, job_id)] = (min(first, fetched), max(last, fetched), ids | {rid})
    responses = read_table(spark, base, "feed_responses")
    jobs = feeds.feed_job_flatten(responses, read_table(spark, base, "job_boards"))
    got = {(r.board_id, r.job_id): (r.first_seen, r.last_seen, r.listings) for r in feeds.feed_job_lifespans(jobs).collect()}
    assert got == {k: (f, l, len(ids)) for k, (f, l, ids) in spans.items()}
    shapes = {(r.board_id, r.field, r.shape): r.jobs for r in feeds.feed_shape_profile(responses).collect()}
    assert shapes == plain_feeds.shape_profile(raw)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshot_changes_match_python_reader(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    raw = con.execute(
        f"SELECT response_id, board_id, fetched_at::TIMESTAMP, status_code, body FROM read_parquet('{base}/feed_responses.parquet')"
    ).fetchall()
    companies = dict(con.execute(f"SELECT board_id, company_name FROM read_parquet('{base}/job_boards.parquet')").fetchall())
    seen, readable = set(), {}
    for rid, board, fetched, status, body in raw:
        if rid in seen:
            continue
        seen.add(rid)
        if plain_feeds.outcome(status, body)[0] == "jobs":
            readable.setdefault(board, []).append((fetched, rid))
    ids = {}
    for row in plain_feeds.flatten(raw, companies):
        if row[3] is not None:
            ids.setdefault(row[0], set()).add(row[3])
    expected = {}
    for board, items in readable.items():
        items.sort()
        for (_, prev), (_, cur) in zip(items, items[1:]):
            now, then = ids.get(cur, set()), ids.get(prev, set())
            expected[cur] = (board, prev, len(now - then), len(then - now), len(now & then))
    responses = read_table(spark, base, "feed_responses")
    audit = feeds.feed_response_audit(responses)
    got = feeds.board_snapshot_changes(audit, feeds.feed_job_flatten(responses, read_table(spark, base, "job_boards")))
    assert {
        r.response_id: (r.board_id, r.previous_response_id, r.jobs_added, r.jobs_removed, r.jobs_kept) for r in got.collect()
    } == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_versions_match_python_reader(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    raw = con.execute(
        f"SELECT response_id, board_id, fetched_at::TIMESTAMP, status_code, body FROM read_parquet('{base}/feed_responses.parquet')"
    ).fetchall()
    snapshots, listed = {}, {}
    for rid, board, fetched, status, body in {r[0]: r for r in raw}.values():
        if plain_feeds.outcome(status, body)[0] == "jobs":
            snapshots.setdefault(board, []).append((fetched, rid))
    for row in plain_feeds.flatten(raw, {}):
        if row[3] is not None:
            listed.setdefault(row[0], {}).setdefault(row[3], row[4:9])
    expected = []
    for board, items in snapshots.items():
        items.sort()
        states = [listed.get(rid, {}) for _, rid in items]
        for job in {j for s in states for j in s}:
            number = 0
            for i, (fetched, _) in enumerate(items):
                values = states[i].get(job)
                if values is None or (i and states[i - 1].get(job) == values):
                    continue
                end = next((k for k in range(i, len(items)) if states[k].get(job) != values), None)
                number += 1
                closing = (None, None) if end is None else (items[end][0], "change" if job in states[end] else "removal")
                expected.append((board, job, number, *values, fetched, *closing))
    responses = read_table(spark, base, "feed_responses")
    got = feeds.feed_job_versions(feeds.feed_response_audit(responses), feeds.extracted_jobs(responses))
    assert multiset(rows_of(got)) == multiset(expected)
    assert folder == "odd" or {r[-1] for r in expected} >= {"change", "removal", None}
