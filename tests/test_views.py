"""Published views: each equals the report it names, and they follow the
landing tables without being published again."""

from __future__ import annotations

import os
import tempfile

import pytest

from helpers import multiset, rows_of
from hirelake.plans import loads
from hirelake.plans import reports as jobs
from hirelake.schema import POSTING_SCHEMA

VIEWS = {
    "silver.clean_postings": jobs.clean_postings,
    "silver.open_postings": jobs.open_postings,
    "silver.filling_time_detail": jobs.filling_time_detail,
    "silver.monthly_openings_by_group": jobs.monthly_openings_by_group,
    "silver.quality_anomalies": jobs.quality_anomalies,
    "gold.roles_overview": jobs.roles_overview,
    "gold.monthly_activity": jobs.monthly_activity,
    "gold.time_to_fill_by_department": jobs.time_to_fill_by_department,
    "gold.open_roles_detail": jobs.open_roles_detail,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_views_equal_their_reports(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    loads.run_view_publication(spark, base)
    for view, report in VIEWS.items():
        got, expected = spark.table(view), report(spark, base)
        assert got.schema.simpleString() == expected.schema.simpleString(), view
        assert multiset(rows_of(got)) == multiset(rows_of(expected)), view


def test_ordered_views_keep_their_order(spark, small_dir):
    loads.run_view_publication(spark, small_dir)
    months = [r.month_start for r in spark.table("gold.monthly_activity").collect()]
    assert months == sorted(months, reverse=True)
    dates = [r.open_date for r in spark.table("gold.open_roles_detail").collect()]
    assert dates == sorted(dates, reverse=True)


def test_views_follow_the_landing_tables(spark, small_dir):
    loads.run_view_publication(spark, small_dir)
    before = spark.table("silver.clean_postings").count()
    empty = os.path.join(tempfile.mkdtemp(prefix="hirelake-test-empty-"), "posting_current")
    spark.createDataFrame([], POSTING_SCHEMA).write.parquet(empty)
    loads.point_table(spark, "bronze.posting_current", empty)
    after = spark.table("silver.clean_postings").count()
    history_only = jobs.SilverBase.from_frames(
        spark.table("bronze.posting_history"), spark.table("bronze.posting_current")
    ).clean.count()
    assert after == history_only < before


def test_publication_matches_reference_sql(spark, small_dir):
    from helpers import duck_rows
    from hirelake.plans.views import VIEW_PUBLICATION_SQL

    got = loads.run_view_publication(spark, small_dir)
    columns, expected = duck_rows(small_dir, VIEW_PUBLICATION_SQL)
    assert got.columns == columns
    assert multiset(rows_of(got)) == multiset(expected)
