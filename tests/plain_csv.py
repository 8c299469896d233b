"""Plain-Python re-implementation of the CSV history load, for differential tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from decimal import Decimal, InvalidOperation

from hirelake.schema import MISSING_VALUE_TOKENS, POSTING_COLUMNS

_NUM = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
_ISO = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?\s?(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?)?"
)
_MDY = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4})")
_YMD = re.compile(r"(\d{4})/(\d{1,2})/(\d{1,2})")


def parse_long(s):
    if s is None or not _NUM.fullmatch(s):
        return None
    try:
        d = Decimal(s)
    except InvalidOperation:
        return None
    if d != d.to_integral_value():
        return None
    v = int(d)
    return v if -(2**63) <= v < 2**63 else None


def parse_date(s):
    if s is None:
        return None
    for pat, order in ((_ISO, (1, 2, 3)), (_MDY, (3, 1, 2)), (_YMD, (1, 2, 3))):
        m = pat.fullmatch(s)
        if m:
            y, mo, d = (int(m.group(i)) for i in order)
            try:
                return dt.date(y, mo, d)
            except ValueError:
                return None
    return None


def split(record):
    if record == "":
        return []
    return next(csv.reader(io.StringIO(record, newline=""), strict=False))


def load(records):
    """records: iterable of (file_id, line_no, record) -> (rows, rejected_cells, audit)."""
    files = {}
    for fid, line, rec in records:
        files.setdefault(fid, {})[line] = rec
    rows, bad = [], []
    for fid, lines in files.items():
        header = split(lines[0]) if 0 in lines else []
        if any(h not in POSTING_COLUMNS for h in header):
            continue
        for line in sorted(k for k in lines if k > 0):
            fields = split(lines[line])
            raw = {}
            for c in POSTING_COLUMNS:
                if c not in header:
                    raw[c] = None
                else:
                    i = header.index(c)
                    raw[c] = fields[i] if i < len(fields) else ""
            row = []
            for c in POSTING_COLUMNS:
                v = raw[c]
                if c in ("job_id", "internal_job_id"):
                    out = parse_long(v)
                elif c in ("open_date", "close_date"):
                    out = parse_date(v)
                else:
                    out = None if v is None else ("" if v in MISSING_VALUE_TOKENS else v)
                row.append(out)
                if c in ("job_id", "internal_job_id", "open_date", "close_date"):
                    present = c in header and header.index(c) < len(fields)
                    if present and v not in MISSING_VALUE_TOKENS and out is None:
                        bad.append((fid, line, c, v))
            rows.append(tuple(row))
    return rows, bad


def audit(records):
    """records: (file_id, line_no, record) -> {file_id: (data_records, missing, unknown, status)}."""
    files = {}
    for fid, line, rec in records:
        files.setdefault(fid, {})[line] = rec
    out = {}
    for fid, lines in files.items():
        header = split(lines[0]) if 0 in lines else []
        data = sum(1 for k in lines if k > 0)
        missing = ", ".join(c for c in POSTING_COLUMNS if c not in header)
        unknown = ", ".join(h for h in header if h not in POSTING_COLUMNS)
        status = "rejected" if unknown else ("empty" if data == 0 else "loaded")
        out[fid] = (data, missing, unknown, status)
    return out
