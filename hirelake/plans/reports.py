"""Report jobs over a folder of landing tables.

Each function takes a SparkSession and the folder holding
`posting_history.parquet` and `posting_current.parquet`, and returns the
report as a lazy DataFrame.  `as_of` defaults to today, as when a view is read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession

from hirelake.operators import approx, change_points, cube, frequent, identity, jobs, linkage, models, quality, reports
from hirelake.operators import silver, similarity, timeseries, word_patterns
from hirelake.operators.cleaning import clean_postings as clean_rows
from hirelake.operators.cleaning import normalize_rows
from hirelake.plans.loads import new_store
from hirelake.plans.silver import SilverBase
from hirelake.plans.storage import SnapshotStore
from hirelake.session import state_root
from hirelake.sources.landing import read_landing, read_table

AsOf = _dt.date | str | Column | None


def normalize_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landing row, cleaned: trimmed text, blanks to NULL, canonical department and location, inverted close dates dropped."""
    return SilverBase.read(spark, base_dir).normalized


def clean_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct normalised postings over all nine columns: the silver base."""
    return SilverBase.read(spark, base_dir).clean


def backfill_open_date(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Clean postings with open_date_filled: own date, else earliest sibling with the same job_id, else as_of."""
    return SilverBase.read(spark, base_dir).filled(as_of)


def open_postings(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Postings open on as_of (no close date, or closing that day or later), open date backfilled."""
    return silver.open_postings(SilverBase.read(spark, base_dir).filled(as_of), as_of)


def filling_time_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from opening to closing for each clean posting with both dates."""
    return silver.filling_time_detail(SilverBase.read(spark, base_dir).clean)


def monthly_openings_by_group(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Distinct jobs opened per month, department and location."""
    return silver.monthly_openings_by_group(SilverBase.read(spark, base_dir).filled_rows(as_of))


def quality_flags_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve data-quality flags on every landing row, before date repair and de-duplication."""
    base = SilverBase.read(spark, base_dir)
    return quality.quality_flags_bronze(base.history, base.current)


def quality_anomalies(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Clean postings failing any check, with flags and a readable issue summary."""
    return quality.quality_anomalies(SilverBase.read(spark, base_dir).filled(as_of))


def dq_issue_counts(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Anomalous clean postings per flag, including flags that never fire."""
    return quality.dq_issue_counts(quality_anomalies(spark, base_dir, as_of))


def dq_issue_counts_by_company(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Anomalous clean postings per company and flag."""
    return quality.dq_issue_counts_by_company(quality_anomalies(spark, base_dir, as_of))


def bronze_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL, blank and distinct counts per column of both landing tables."""
    base = SilverBase.read(spark, base_dir)
    return quality.bronze_column_profile(base.history, base.current)


def department_mapping_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trimmed department spelling, its canonical department and row count."""
    base = SilverBase.read(spark, base_dir)
    return quality.department_mapping_report(base.history, base.current)


def location_mapping_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trimmed location spelling, its canonical location and row count."""
    base = SilverBase.read(spark, base_dir)
    return quality.location_mapping_report(base.history, base.current)


def posting_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean postings produced by two or more landing rows, with copies per table."""
    base = SilverBase.read(spark, base_dir)
    return quality.posting_duplicate_groups(base.history, base.current)


def roles_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, open and closed posting rows per labelled department and location."""
    return reports.roles_overview(SilverBase.read(spark, base_dir).clean)


def roles_overview_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """roles_overview per company as well."""
    return reports.roles_overview_by_company(SilverBase.read(spark, base_dir).clean)


def roles_overview_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """roles_overview with department subtotals and a grand total."""
    return reports.roles_overview_rollup(SilverBase.read(spark, base_dir).clean)


def monthly_activity(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Distinct jobs opened per opening month and how many of them closed, newest first."""
    return reports.monthly_activity(SilverBase.read(spark, base_dir).filled_rows(as_of))


def monthly_activity_by_department(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """monthly_activity per labelled department."""
    return reports.monthly_activity_by_department(SilverBase.read(spark, base_dir).filled_rows(as_of))


def company_monthly_activity(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """monthly_activity per company."""
    return reports.company_monthly_activity(SilverBase.read(spark, base_dir).filled_rows(as_of))


def monthly_closures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct jobs closed per month of the close date."""
    return reports.monthly_closures(SilverBase.read(spark, base_dir).clean)


def time_to_fill_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean days to fill per labelled department, fastest first."""
    return reports.time_to_fill_by_department(SilverBase.read(spark, base_dir).clean)


def time_to_fill_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean days to fill per opening month."""
    return reports.time_to_fill_by_month(silver.filling_time_detail(SilverBase.read(spark, base_dir).clean))


def time_to_fill_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean days to fill per labelled location."""
    return reports.time_to_fill_by_location(silver.filling_time_detail(SilverBase.read(spark, base_dir).clean))


def time_to_fill_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean days to fill per company."""
    return reports.time_to_fill_by_company(SilverBase.read(spark, base_dir).clean)


def open_roles_detail(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Never-closed postings with display labels and a backfilled open date, newest first."""
    base = SilverBase.read(spark, base_dir)
    return reports.open_roles_detail(base.clean, as_of, siblings=base.normalized)


def open_roles_by_company(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Never-closed rows, distinct open jobs and oldest/newest open date per company."""
    base = SilverBase.read(spark, base_dir)
    return reports.open_roles_by_company(reports.open_roles_detail(base.clean, as_of, base.normalized, sort=False))


def open_roles_aging(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Never-closed rows per labelled department and age bucket on as_of."""
    base = SilverBase.read(spark, base_dir)
    detail = reports.open_roles_detail(base.clean, as_of, base.normalized, sort=False)
    return reports.open_roles_aging(detail, as_of)


def open_date_backfill_sources(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Postings per month by where their filled open date came from."""
    base = SilverBase.read(spark, base_dir)
    return reports.open_date_backfill_sources(base.clean, as_of, siblings=base.normalized)


def feed_history_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each job id's presence in the history and current tables, and its listing status."""
    base = SilverBase.read(spark, base_dir)
    return identity.feed_history_diff(base.history, base.current)


def job_id_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job ids whose clean postings disagree on requisition id, URL or company."""
    return identity.job_id_conflicts(SilverBase.read(spark, base_dir).clean)


def frequently_reopened_jobs(spark: SparkSession, base_dir: str, min_openings: int = 3) -> DataFrame:
    """Job ids opened on at least min_openings distinct dates."""
    return identity.frequently_reopened_jobs(SilverBase.read(spark, base_dir).clean, min_openings)


def job_identity_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job ids grouped into role identities through shared requisition ids."""
    state_root(spark)
    # distinct (job_id, internal_job_id) links: repeated rows change nothing
    return identity.job_identity_components(SilverBase.read(spark, base_dir).normalized)


def repost_candidates(spark: SparkSession, base_dir: str, window_days: int = 30) -> DataFrame:
    """Pairs of job ids at one company with the same title and location opened within window_days."""
    # built from distinct (company, title, location, job, date) tuples
    return identity.repost_candidates(SilverBase.read(spark, base_dir).normalized, window_days)


def monthly_activity_approx(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Approximate monthly_activity from mergeable distinct-count sketches."""
    return approx.monthly_activity_approx(SilverBase.read(spark, base_dir).filled_rows(as_of))


def openings_by_group_approx(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Approximate monthly_openings_by_group from distinct-count sketches."""
    return approx.openings_by_group_approx(SilverBase.read(spark, base_dir).filled_rows(as_of))


def time_to_fill_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile days to fill per labelled department."""
    return approx.time_to_fill_quantiles_approx(silver.filling_time_detail(SilverBase.read(spark, base_dir).clean))


def open_roles_daily_series(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Open postings and distinct open jobs for each day of a date range."""
    base = SilverBase.read(spark, base_dir)
    return timeseries.open_roles_daily_series(base.clean, start_date, end_date, siblings=base.normalized)


def title_near_duplicates(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Differently written titles at one company whose word sets are at least 80% alike."""
    # built from distinct (company, title) pairs
    return similarity.title_near_duplicates(SilverBase.read(spark, base_dir).normalized, threshold)


def department_from_title_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """A canonical department predicted for every distinct title."""
    return models.department_from_title(SilverBase.read(spark, base_dir).clean)


def time_to_fill_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected days to fill and close date for every never-closed posting, learned from the archive of closed ones."""
    archive = clean_rows(normalize_rows(read_table(spark, base_dir, "posting_archive")))
    return models.time_to_fill_forecast(SilverBase.read(spark, base_dir).clean, archive)


def requisition_time_to_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """First opening, last closing and days between per requisition identity."""
    state_root(spark)
    base = SilverBase.read(spark, base_dir)
    components = identity.job_identity_components(base.normalized)
    return identity.requisition_time_to_fill(base.clean, components)


def job_master_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per job across history and live feed, open when either says so."""
    return jobs.job_master_records(*read_landing(spark, base_dir))


def time_to_fill_survival(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Share of roles still open after each number of days per department, roles still open included."""
    return jobs.time_to_fill_survival(SilverBase.read(spark, base_dir).clean, as_of)


def job_record_linkage(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Pairs of job ids that probably stand for one role, with the chance of a match.

    The fitted chances are kept as table `job_linkage_model` in `store` (a new
    folder by default), for review.
    """
    found, model = linkage.link_job_records(job_master_records(spark, base_dir))
    kept = SnapshotStore(spark, store) if store else new_store(spark, "job-linkage")
    kept.replace("job_linkage_model", linkage.model_table(spark, model))
    return found


def opening_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of steady hiring per company, from its monthly openings."""
    return change_points.opening_change_points(SilverBase.read(spark, base_dir).normalized)


def job_count_cube(spark: SparkSession, base_dir: str, as_of: AsOf = None, store: str | None = None) -> DataFrame:
    """Distinct jobs for every mix of company, department, location and opening month.

    The sets of jobs behind them are kept as table `job_words` in `store` (a new
    folder by default); `cube.count_jobs` answers further questions from it.
    """
    kept = SnapshotStore(spark, store) if store else new_store(spark, "job-words")
    kept.replace("job_words", cube.job_words(SilverBase.read(spark, base_dir).filled_rows(as_of)))
    return cube.job_count_cube(kept.read("job_words"))


def frequent_titles(spark: SparkSession, base_dir: str, min_share: str | float = "0.001") -> DataFrame:
    """Titles that make up at least `min_share` of all titled postings."""
    return frequent.frequent_titles(SilverBase.read(spark, base_dir).clean, min_share)


def title_word_patterns(spark: SparkSession, base_dir: str, min_share: str | float = "0.02") -> DataFrame:
    """Word combinations found in at least `min_share` of all titled postings."""
    return word_patterns.title_word_patterns(SilverBase.read(spark, base_dir).clean, min_share)
