"""Record linkage against a plain fit over all candidate pairs."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from hirelake.operators import linkage
from hirelake.plans import reports
from hirelake.plans.storage import SnapshotStore


def plain_candidates(jobs):
    """(a, b, results) of every pair: True, False or None per comparison."""
    titles = defaultdict(list)
    for job in jobs:
        words = frozenset(re.findall(r"[^\W_]+", (job.title or "").lower()))
        if words and job.first_opened:
            titles[words].append(job)
    for group in titles.values():
        for a, b in combinations(sorted(group, key=lambda j: j.job_id), 2):
            days = abs((a.first_opened - b.first_opened).days)
            if days <= 30:
                both = [(getattr(a, c), getattr(b, c)) for c in linkage.ATTRIBUTES]
                yield a.job_id, b.job_id, (*(None if None in p else p[0] == p[1] for p in both), days <= 7)


def plain_fit(pairs):
    share, chances = 0.1, [[0.9] * 5, [0.1] * 5]

    def match(results):
        odds = [share, 1 - share]
        for i, agrees in enumerate(results):
            for k in (0, 1):
                odds[k] *= 1 if agrees is None else chances[k][i] if agrees else 1 - chances[k][i]
        return odds[0] / sum(odds)

    moved = 1
    while moved > 1e-9:
        weights = [(n, match(results), results) for results, n in pairs.items()]
        total = sum(n for n, _, _ in weights)
        new_share = sum(n * p for n, p, _ in weights) / total
        new = [[], []]
        for k in (0, 1):
            for i in range(5):
                seen = [(n * (1 - p if k else p), r[i]) for n, p, r in weights if r[i] is not None]
                whole = sum(w for w, _ in seen)
                new[k].append(sum(w for w, agrees in seen if agrees) / whole if whole else chances[k][i])
        moved = max(abs(new_share - share), *(abs(x - y) for k in (0, 1) for x, y in zip(new[k], chances[k])))
        share, chances = new_share, new
    return match


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pairs_equal_a_plain_fit(spark, data_root, tmp_path, name):
    base = os.path.join(data_root, name)
    pairs = list(plain_candidates(reports.job_master_records(spark, base).collect()))
    match = plain_fit(Counter(results for _, _, results in pairs))
    expected = {(a, b): match(results) for a, b, results in pairs if match(results) >= 0.5}
    found = reports.job_record_linkage(spark, base, str(tmp_path))
    got = {(r.job_id_a, r.job_id_b): r.match_probability for r in found.collect()}
    assert got.keys() == expected.keys() and len(got) == found.count()
    assert all(abs(got[k] - expected[k]) < 1e-6 for k in got)
    table = SnapshotStore(spark, str(tmp_path)).read("job_linkage_model").collect()
    assert {r.comparison for r in table} == {*linkage.COMPARISONS, "all candidates"}


def test_one_title_for_all_jobs_is_counted_by_day(spark):
    # made-up jobs: 3,000 of one title on two days would make 4.5 million pairs
    jobs = spark.range(3000).selectExpr(
        "id job_id", "'General application' title", "date_add(date'2025-01-01', int(id % 2) * 20) first_opened",
        "concat('Company ', id % 2) company_name", "cast(null as string) department", "'Oslo' location", "id internal_job_id",
    )
    counts = linkage.pattern_counts(linkage.linkage_records(jobs))
    assert counts == {(1, -1, 1, 0, 1): 1500 * 1499, (0, -1, 1, 0, 0): 1500 * 1500}


def test_no_candidates(spark):
    empty = spark.createDataFrame(
        [], "job_id long, title string, first_opened date, company_name string, department string, location string, internal_job_id long"
    )
    assert linkage.link_job_records(empty)[0].count() == 0


def test_jobs_are_shuffled_by_hashes_and_only_where_they_can_agree(spark):
    # made-up jobs: 1 and 2 share a requisition, 3 has its own, 4 has none
    jobs = spark.sql(
        "select id job_id, 'Data engineer' title, date'2025-01-01' first_opened, 'Acme' company_name, 'Sales' department, "
        "'Oslo' location, case id when 1 then 7 when 2 then 7 when 3 then 8 end internal_job_id from range(1, 5)"
    )
    records = linkage.linkage_records(jobs)
    assert "string" not in dict(records.dtypes).values()
    assert {r.job_id: r["count"] for r in linkage._keyed(records, list(range(16))).groupBy("job_id").count().collect()} == {1: 16, 2: 16, 3: 8, 4: 8}
    assert linkage.pattern_counts(records) == {(1, 1, 1, 1, 1): 1, (1, 1, 1, 0, 1): 2, (1, 1, 1, -1, 1): 3}
