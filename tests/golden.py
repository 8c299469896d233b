"""The thirteen-row edge fixture: invented postings covering every cleaning rule."""

from __future__ import annotations

import datetime as dt

from hirelake.schema import POSTING_SCHEMA

AS_OF = dt.date(2024, 6, 15)


def d(s):
    return None if s is None else dt.date.fromisoformat(s)


# (job_id, internal_job_id, absolute_url, title, department, location, company_name, open_date, close_date)
HISTORY = [
    (1, 101, "u1", " Analyst ", "Data Science", "Cape Town, South Africa", "Acme", d("2024-01-10"), d("2024-01-12")),
    (1, 101, "u1", "Analyst", "DATABASES", "remote SOUTH AFRICA", "Acme", d("2024-01-10"), d("2024-01-12")),
    (2, 102, "u2", "Scientist", "data", "Netherlands or South Africa", "Acme", d("2024-01-20"), d("2024-01-23")),
    (3, 103, "u3", "Dev", "Engineering - Core", "Amsterdam, Netherlands", "Acme", d("2024-02-05"), d("2024-02-01")),
    (4, 104, "u4", "PM", "Product Design", "Berlin", "Acme", d("2024-03-01"), d("2024-03-31")),
    (4, 104, "u4", "PM", "Product Design", "Berlin", "Acme", None, None),
    (5, 105, "u5", "Rep", "sales EMEA", "Berlin", "Acme", d("2024-05-01"), d("2024-06-15")),
    (6, 106, "u6", "Lead", "Marketing Ops", "Berlin", "Acme", None, d("2024-04-01")),
    (None, None, "", "  ", "", "", "", d("2023-12-01"), None),
    (None, 108, "u8", "Clerk", "operations", "Berlin", "Acme", None, None),
    (-7, -107, "u7", "Eng", "Big Data", "Berlin", "Acme", d("2024-02-29"), d("2024-02-29")),
]
CURRENT = [
    (2, 102, "u2", "Scientist", "Data", "South Africa", "Acme", d("2024-06-01"), None),
    (3, 103, "u3", "Dev", "Engineering", "Netherlands", "Acme", d("2024-02-05"), None),
]


def frames(spark):
    return spark.createDataFrame(HISTORY, POSTING_SCHEMA), spark.createDataFrame(CURRENT, POSTING_SCHEMA)
