"""Title word patterns and snapshot differences, against plain computations."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter
from itertools import combinations

import pytest

from hirelake.operators.differences import snapshot_differences
from hirelake.operators.word_patterns import title_word_patterns
from hirelake.plans import ingest, reports
from hirelake.schema import POSTING_COLUMNS, POSTING_SCHEMA
from hirelake.sources import feeds
from hirelake.sources.landing import read_table


def plain_patterns(titles, least):
    rows = [frozenset(re.findall(r"[^\W_]+", t.lower())) for t in titles]
    counts = Counter(frozenset(c) for words in rows for n in range(1, len(words) + 1) for c in combinations(sorted(words), n))
    frequent = {s: n for s, n in counts.items() if n >= least}
    return {
        (" ".join(sorted(s)), len(s), n) for s, n in frequent.items() if not any(s < o and m == n for o, m in frequent.items())
    }


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_patterns_of_all_titles(spark, data_root, name):
    base = os.path.join(data_root, name)
    titles = [r.title for r in reports.clean_postings(spark, base).where("title is not null").select("title").collect()]
    titles = [t for t in titles if len(t) < 120]  # all subsets of a long title would not fit
    clean = spark.createDataFrame([(t,) for t in titles], "title string")
    got = {tuple(r) for r in title_word_patterns(clean).collect()}
    assert got == plain_patterns(titles, len(titles) / 50) and got


def test_patterns_at_the_threshold(spark):
    clean = spark.createDataFrame([(t,) for t in ["Data lead", "lead, DATA", "data!", "--", "x"] + [None] * 9], "title string")
    assert {tuple(r) for r in title_word_patterns(clean, 0.4).collect()} == {("data lead", 2, 2), ("data", 1, 3)}
    assert title_word_patterns(clean.where("title is null")).count() == 0


def posting(job, title, day=1):
    return (job, None, "u", title, None, "Oslo", "Acme", dt.date(2025, 1, day), None)


@pytest.mark.parametrize("ranges", [1, 7, 4096])
def test_copies_of_each_row_are_compared(spark, ranges):
    old = [posting(1, "A"), posting(1, "A"), posting(2, "B"), posting(None, None), posting(4, "D")]
    new = [posting(1, "A"), posting(2, "b"), posting(4, "D"), posting(None, None), posting(None, None)]
    frames = [spark.createDataFrame(rows, POSTING_SCHEMA) for rows in (old, new)]
    a, b = Counter(old), Counter(new)
    expected = {(*row, a[row], b[row]) for row in a | b if a[row] != b[row]}
    assert {tuple(r) for r in snapshot_differences(*frames, ranges).collect()} == expected
    swapped = {tuple(r) for r in snapshot_differences(*frames[::-1], ranges).collect()}
    assert swapped == {(*r[:-2], r[-1], r[-2]) for r in expected}
    assert snapshot_differences(frames[0], frames[0].repartition(3), ranges).count() == 0


def test_a_month_of_loads(spark, small_dir):
    responses, boards = read_table(spark, small_dir, "feed_responses"), read_table(spark, small_dir, "job_boards")
    current = read_table(spark, small_dir, "posting_current")
    cut = max(r.fetched_at for r in responses.select("fetched_at").collect()) - dt.timedelta(days=30)
    counts = [
        Counter(map(tuple, feeds.feed_snapshot(taken, boards, current)[0].select(*POSTING_COLUMNS).collect()))
        for taken in (responses.where(responses.fetched_at < cut), responses)
    ]
    expected = {(*row, counts[0][row], counts[1][row]) for row in counts[0] | counts[1] if counts[0][row] != counts[1][row]}
    assert {tuple(r) for r in ingest.snapshot_differences(spark, small_dir).collect()} == expected and expected
