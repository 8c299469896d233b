"""Models judged on held-out rows, and the board fetch on local file URLs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import multiset, rows_of
from hirelake.operators import models
from hirelake.operators.cleaning import clean_postings, normalize_rows
from hirelake.plans import reports
from hirelake.plans.silver import SilverBase
from hirelake.schema import CANONICAL_DEPARTMENTS
from hirelake.sources.landing import read_table


def test_department_model_agrees_with_majorities(spark, data_root):
    clean = SilverBase.read(spark, os.path.join(data_root, "sf0.01")).clean
    predicted = {r.title: r.predicted_department for r in models.department_from_title(clean).collect()}
    titles = {r.title for r in clean.where(F.col("title").isNotNull()).select("title").distinct().collect()}
    assert set(predicted) == titles
    assert set(predicted.values()) <= set(CANONICAL_DEPARTMENTS)
    counts = defaultdict(Counter)
    for r in clean.where(F.col("department").isin(CANONICAL_DEPARTMENTS)).select("title", "department").collect():
        if r.title is not None:
            counts[r.title][r.department] += 1
    decided = [(t, c.most_common(1)[0][0]) for t, c in counts.items() if len(c) == 1 or c.most_common(2)[0][1] > c.most_common(2)[1][1]]
    agree = sum(predicted[t] == d for t, d in decided)
    assert agree >= 0.8 * len(decided)


def test_department_model_generalises_to_unseen_titles(spark, data_root):
    clean = SilverBase.read(spark, os.path.join(data_root, "sf0.01")).clean
    labelled = clean.where(F.col("department").isin(CANONICAL_DEPARTMENTS) & F.col("title").isNotNull())
    titles = labelled.select("title").distinct()
    held_out = titles.where(F.abs(F.xxhash64("title")) % 5 == 0)
    train = labelled.join(held_out, "title", "left_anti")
    truth = labelled.join(held_out, "title").groupBy("title").agg(F.mode("department").alias("truth"))
    # predictions for held-out titles come from the word model only
    predicted = models.department_from_title(train.unionByName(held_out.select("title").join(clean, "title").withColumn("department", F.lit(None).cast("string")).select(*clean.columns)))
    joined = truth.join(predicted, "title").collect()
    accuracy = sum(r.truth == r.predicted_department for r in joined) / len(joined)
    baseline = max(Counter(r.truth for r in joined).values()) / len(joined)
    assert accuracy > baseline


def _held_out_errors(train, test):
    model = models.fit_time_to_fill(train)
    scored = models.predict_days_to_fill(model, test)
    mean = train.agg(F.avg("days_to_fill")).first()[0]
    return scored.agg(
        F.avg(F.abs(F.col("predicted_days_to_fill") - F.col("days_to_fill"))).alias("mae"),
        F.avg(F.abs(F.lit(mean) - F.col("days_to_fill"))).alias("mean_mae"),
        F.sqrt(F.avg(F.pow(F.col("predicted_days_to_fill") - F.col("days_to_fill"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("days_to_fill"), 2))).alias("mean_rmse"),
    ).first()


def test_time_to_fill_model_learns_a_department_effect(spark):
    import random

    from hirelake.schema import POSTING_SCHEMA

    # made-up postings: engineering roles fill in about 10 days, sales in about 60
    rng = random.Random(7)
    rows = []
    for i in range(2000):
        dept = ["Engineering", "Sales", "Data"][i % 3]
        days = {"Engineering": 10, "Sales": 60, "Data": 30}[dept] + rng.randint(-5, 5)
        opened = dt.date(2024, 1, 1) + dt.timedelta(days=i % 300)
        rows.append((i, i, "u", f"Role {i % 17}", dept, "Berlin", "Acme", opened, opened + dt.timedelta(days=days)))
    closed = models.closed_postings(spark.createDataFrame(rows, POSTING_SCHEMA))
    train, test = closed.where(F.col("job_id") % 5 != 0), closed.where(F.col("job_id") % 5 == 0)
    errors = _held_out_errors(train, test)
    assert errors.mae < 0.3 * errors.mean_mae


def test_time_to_fill_model_beats_the_mean_on_held_out_rows(spark, data_root):
    archive = read_table(spark, os.path.join(data_root, "sf0.01"), "posting_archive")
    closed = models.closed_postings(clean_postings(normalize_rows(archive)))
    closed = closed.withColumn("fold", F.abs(F.xxhash64("job_id", "title", "open_date")) % 10)
    train, test = closed.where(F.col("fold") != 0).drop("fold"), closed.where(F.col("fold") == 0).drop("fold")
    errors = _held_out_errors(train, test)
    assert errors.rmse**2 <= 0.8 * errors.mean_rmse**2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_open_posting_gets_a_forecast(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = reports.time_to_fill_model(spark, base).collect()
    clean = SilverBase.read(spark, base).clean.where("close_date is null").drop("close_date")
    assert multiset(tuple(r)[:8] for r in rows) == multiset(rows_of(clean))
    assert all(r.predicted_days_to_fill >= 0 for r in rows)
    assert all((r.predicted_close_date is None) == (r.open_date is None) for r in rows)
    close = [r.open_date + dt.timedelta(days=int(r.predicted_days_to_fill + 0.5)) for r in rows if r.open_date]
    assert close == [r.predicted_close_date for r in rows if r.open_date]


def test_forecast_without_anything_to_learn_from(spark, small_dir):
    clean = SilverBase.read(spark, small_dir).clean
    out = models.time_to_fill_forecast(clean, clean.limit(0))
    assert {r[0] for r in out.select("predicted_days_to_fill").distinct().collect()} == {0.0}


def test_department_model_without_labels(spark):
    from hirelake.schema import POSTING_SCHEMA

    # made-up postings whose departments match no canonical rule
    rows = [(1, 1, "u", "Clerk", "Finance", "Berlin", "Acme", None, None), (2, 2, "u", "Clerk", None, None, None, None, None)]
    out = models.department_from_title(spark.createDataFrame(rows, POSTING_SCHEMA)).collect()
    assert [(r.title, r.predicted_department) for r in out] == [("Clerk", CANONICAL_DEPARTMENTS[0])]
