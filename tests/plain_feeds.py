"""Plain-Python re-implementation of the feed rules, for differential tests."""

from __future__ import annotations

import datetime as dt
import json
import re

from plain_csv import parse_long

_ISO = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?\s?(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?)?"
)
_ABSENT = object()


def kind(v):
    if v is _ABSENT:
        return "absent"
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, dict):
        return "object"
    return "array"


def num_text(v):
    return json.dumps(v)


def scalar_text(v):
    k = kind(v)
    return v if k == "string" else (num_text(v) if k == "number" else None)


def department(job):
    d = job.get("departments", _ABSENT)
    if kind(d) == "array":
        if not d:
            return None
        f = d[0]
        k = kind(f)
        if k == "object":
            return scalar_text(f.get("name", _ABSENT))
        if k == "string":
            return f
        if k == "number":
            return num_text(f)
        return None
    return d if kind(d) == "string" else None


def location(job):
    o = job.get("offices", _ABSENT)
    if kind(o) == "array":
        if not o:
            return None
        f = o[0]
        k = kind(f)
        if k == "object":
            loc = f.get("location", _ABSENT)
            if kind(loc) == "string":
                return loc
            if kind(loc) == "object":
                return scalar_text(loc.get("name", _ABSENT))
            return None
        if k == "string":
            return f
        if k == "number":
            return num_text(f)
        return None
    return o if kind(o) == "string" else None


def iso_date(v):
    if not isinstance(v, str):
        return None
    m = _ISO.fullmatch(v)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def outcome(status, body):
    if status != 200:
        return "http_error", None
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict):
        return "malformed", None
    jobs = doc.get("jobs")
    if not isinstance(jobs, list) or not jobs:
        return "empty", None
    return "jobs", jobs


def flatten(responses, companies):
    """responses: (response_id, board_id, fetched_at, status, body), copies allowed."""
    seen, rows = set(), []
    for rid, board, fetched, status, body in responses:
        if rid in seen:
            continue
        seen.add(rid)
        out, jobs = outcome(status, body)
        if out != "jobs":
            continue
        for job in jobs:
            if not isinstance(job, dict):
                continue
            idv = scalar_text(job.get("id", _ABSENT))
            iid = scalar_text(job.get("internal_job_id", _ABSENT))
            url = job.get("absolute_url", _ABSENT)
            title = job.get("title", _ABSENT)
            rows.append(
                (
                    rid,
                    board,
                    fetched,
                    parse_long(idv),
                    parse_long(iid),
                    url if isinstance(url, str) else "",
                    title if isinstance(title, str) else "",
                    department(job) or ("" if department(job) is None else department(job)),
                    location(job) if location(job) is not None else "",
                    companies.get(board),
                    iso_date(job.get("updated_at")),
                )
            )
    return rows


def shape(job, field):
    v = job.get(field, _ABSENT)
    k = kind(v)
    if k != "array":
        return k
    return "empty_array" if not v else "array_of_" + kind(v[0])


def shape_profile(responses):
    """{(board_id, field, shape): jobs} over job objects of readable responses."""
    seen, out = set(), {}
    for rid, board, _fetched, status, body in responses:
        if rid in seen:
            continue
        seen.add(rid)
        result, jobs = outcome(status, body)
        if result != "jobs":
            continue
        for job in jobs:
            if isinstance(job, dict):
                for field in ("departments", "offices"):
                    key = (board, field, shape(job, field))
                    out[key] = out.get(key, 0) + 1
    return out
