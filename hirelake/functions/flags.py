"""Data-quality flags over posting columns and their readable summary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.text import is_blank
from hirelake.schema import QUALITY_FLAGS


def quality_flag_columns() -> dict[str, Column]:
    """The twelve flags, in report order; each is a boolean that is never NULL."""
    job_id, internal_id = F.col("job_id"), F.col("internal_job_id")
    open_d, close_d = F.col("open_date"), F.col("close_date")
    false = F.lit(False)
    return {
        "is_missing_job_id": job_id.isNull(),
        "is_missing_internal_id": internal_id.isNull(),
        "is_missing_absolute_url": is_blank(F.col("absolute_url")),
        "is_missing_title": is_blank(F.col("title")),
        "is_missing_department": is_blank(F.col("department")),
        "is_missing_location": is_blank(F.col("location")),
        "is_missing_company_name": is_blank(F.col("company_name")),
        "is_missing_both_dates": open_d.isNull() & close_d.isNull(),
        "is_close_before_open": F.coalesce(close_d < open_d, false),
        "is_missing_open": open_d.isNull() & close_d.isNotNull(),
        "is_negative_job_id": F.coalesce(job_id < 0, false),
        "is_negative_internal_id": F.coalesce(internal_id < 0, false),
    }


def issues_column() -> Column:
    """Labels of the true flags joined by ', ' in flag order; '' when none."""
    return F.concat_ws(", ", *[F.when(F.col(name), F.lit(label)) for name, label in QUALITY_FLAGS])


def any_flag() -> Column:
    """True when at least one of the twelve flag columns is true."""
    out = None
    for name, _ in QUALITY_FLAGS:
        out = F.col(name) if out is None else (out | F.col(name))
    return out
