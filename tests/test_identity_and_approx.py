"""Identity, repost and approximate reports against brute-force versions."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest

from hirelake.operators import approx, identity, reports, silver
from hirelake.plans.silver import SilverBase
from hirelake.schema import POSTING_SCHEMA

AS_OF = "2026-03-15"


def components_brute_force(pairs, jobs):
    parent = {j: j for j in jobs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_req = {}
    for j, r in pairs:
        by_req.setdefault(r, []).append(j)
    for members in by_req.values():
        for a, b in zip(members, members[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for j in jobs:
        groups.setdefault(find(j), []).append(j)
    out = {}
    for members in groups.values():
        for j in members:
            out[j] = (min(members), len(members))
    return out


def test_components_on_a_chain(spark):
    # 1-r10-2-r11-3 is one chain; 4 stands alone; 5-r12-6 another pair; 7 has no requisition
    rows = [(1, 10), (2, 10), (2, 11), (3, 11), (4, 13), (5, 12), (6, 12), (7, None), (-1, 13)]
    df = spark.createDataFrame(
        [(j, r, "u", "t", "d", "l", "c", None, None) for j, r in rows], POSTING_SCHEMA
    )
    got = {r.job_id: (r.component_id, r.component_jobs) for r in identity.job_identity_components(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (-1, 2), -1: (-1, 2), 5: (5, 2), 6: (5, 2), 7: (7, 1)}


def test_components_match_union_find(spark, small_dir):
    clean = SilverBase.read(spark, small_dir).clean
    rows = clean.select("job_id", "internal_job_id").collect()
    jobs = {r.job_id for r in rows if r.job_id is not None}
    pairs = {(r.job_id, r.internal_job_id) for r in rows if r.job_id is not None and r.internal_job_id is not None}
    expected = components_brute_force(sorted(pairs), jobs)
    got = {r.job_id: (r.component_id, r.component_jobs) for r in identity.job_identity_components(clean).collect()}
    assert got == expected


def test_reposts_match_all_pairs_check(spark):
    base = dt.date(2024, 1, 1)
    rows = []
    # jobs 1..6 at one company, same title (different case), dates spread across bucket edges
    for job, offset in [(1, 0), (2, 29), (3, 30), (4, 31), (5, 61), (6, 95)]:
        rows.append((job, job, "u", "Data Engineer" if job % 2 else "data engineer", "d", None, "Acme", base + dt.timedelta(days=offset), None))
    rows.append((7, 7, "u", "Data Engineer", "d", "Berlin", "Acme", base, None))  # other location
    rows.append((8, 8, "u", "Data Engineer", "d", None, "Beta", base, None))  # other company
    df = spark.createDataFrame(rows, POSTING_SCHEMA)
    got = sorted((r.job_id_a, r.job_id_b, r.gap_days) for r in identity.repost_candidates(df, 30).collect())
    expected = []
    same = [(r[0], r[7]) for r in rows if r[6] == "Acme" and r[5] is None]
    for (a, da), (b, db) in itertools.combinations(sorted(same), 2):
        gap = abs((da - db).days)
        if gap <= 30:
            expected.append((a, b, gap))
    assert got == sorted(expected)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_approximate_counts_within_tolerance(spark, data_root, folder):
    base = SilverBase.read(spark, os.path.join(data_root, folder))
    filled = base.filled(AS_OF)
    exact = {r.month_start: (r.roles_opened, r.roles_closed) for r in reports.monthly_activity(filled, sort=False).collect()}
    est = {r.month_start: (r.roles_opened, r.roles_closed) for r in approx.monthly_activity_approx(filled, sort=False).collect()}
    assert exact.keys() == est.keys()
    for month, (opened, closed) in exact.items():
        for e, a in zip((opened, closed), est[month]):
            assert (e == 0 and a == 0) or abs(a - e) <= 0.1 * e
    groups_exact = {(r[0], r[1], r[2]): r[3] for r in silver.monthly_openings_by_group(filled).collect()}
    groups_est = {(r[0], r[1], r[2]): r[3] for r in approx.openings_by_group_approx(filled).collect()}
    assert groups_exact.keys() == groups_est.keys()
    off = sum(1 for k, e in groups_exact.items() if abs(groups_est[k] - e) > 0.05 * e)
    assert off <= 0.01 * len(groups_exact)


def test_quantiles_rank_within_tolerance(spark, small_dir):
    import math

    detail = silver.filling_time_detail(SilverBase.read(spark, small_dir).clean)
    by_dept = {}
    for r in detail.select(reports.labelled_department().alias("d"), "days_to_fill").collect():
        by_dept.setdefault(r.d, []).append(r.days_to_fill)
    for r in approx.time_to_fill_quantiles_approx(detail).collect():
        values = sorted(by_dept[r.department])
        n = len(values)
        assert r.roles_closed == n
        tol = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - target) <= tol for k in ranks)


def test_requisition_time_to_fill_matches_brute_force(spark, small_dir):
    base = SilverBase.read(spark, small_dir)
    rows = base.clean.collect()
    jobs = {r.job_id for r in rows if r.job_id is not None}
    pairs = {(r.job_id, r.internal_job_id) for r in rows if r.job_id is not None and r.internal_job_id is not None}
    component = {j: c for j, (c, _) in components_brute_force(sorted(pairs), jobs).items()}
    expected = {}
    for r in rows:
        if r.job_id is None or r.open_date is None or r.close_date is None or r.close_date < r.open_date:
            continue
        e = expected.setdefault(component[r.job_id], [set(), 0, r.open_date, r.close_date])
        e[0].add(r.job_id)
        e[1] += 1
        e[2], e[3] = min(e[2], r.open_date), max(e[3], r.close_date)
    got = identity.requisition_time_to_fill(base.clean, identity.job_identity_components(base.normalized)).collect()
    assert {r.component_id: (r.jobs, r.postings, r.first_open, r.last_close, r.days_to_fill) for r in got} == {
        c: (len(e[0]), e[1], e[2], e[3], (e[3] - e[2]).days) for c, e in expected.items()
    }
