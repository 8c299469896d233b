"""CSV history exports: file-level cases built here, and a differential check
of the whole load against a plain-Python reading of the same records."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import duckdb
import pytest

import plain_csv
from helpers import multiset, rows_of
from hirelake.schema import CSV_RECORD_SCHEMA
from hirelake.sources import csv_exports
from hirelake.sources.landing import read_table

LANDED = dt.datetime(2026, 1, 2, 3, 4, 5)
HEADER = "job_id,internal_job_id,absolute_url,title,department,location,company_name,open_date,close_date"


def records(spark, files):
    rows = []
    for file_id, lines in files.items():
        for line_no, rec in enumerate(lines):
            rows.append((file_id, f"f{file_id}.csv", LANDED, line_no, rec))
    return spark.createDataFrame(rows, CSV_RECORD_SCHEMA)


def test_quoting_and_binding(spark):
    # made-up export files covering quoting, binding and coercion cases
    files = {
        1: [
            HEADER,
            '1,2,u,"Dev, Senior","He said ""hi""","multi\nline",Acme,2024-01-05,',
            "12.0,1e3,NA,None,,x,y,1/5/2024,2024/01/07",
            "5",
        ],
        # reordered columns and an absent one
        2: ["title,job_id,open_date", "Analyst,7,2024-02-30"],
        # an unknown column rejects the whole file
        3: [HEADER + ",salary_band", "1,2,u,t,d,l,c,2024-01-01,2024-01-02,B"],
        # header only
        4: [HEADER],
    }
    df = records(spark, files)
    got = sorted(rows_of(csv_exports.history_rows(df)), key=str)
    expected = sorted(
        [
            (1, 2, "u", "Dev, Senior", 'He said "hi"', "multi\nline", "Acme", dt.date(2024, 1, 5), None),
            (12, 1000, "", "", "", "x", "y", dt.date(2024, 1, 5), dt.date(2024, 1, 7)),
            (5, None, "", "", "", "", "", None, None),
            (7, None, None, "Analyst", None, None, None, None, None),
        ],
        key=str,
    )
    assert got == expected

    audit = {r.file_id: r for r in csv_exports.csv_file_audit(df).collect()}
    assert audit[1].status == "loaded" and audit[1].data_records == 3
    assert audit[2].missing_columns == "internal_job_id, absolute_url, department, location, company_name, close_date"
    assert audit[3].status == "rejected" and audit[3].unknown_columns == "salary_band"
    assert audit[4].status == "empty" and audit[4].data_records == 0

    bad = sorted(rows_of(csv_exports.rejected_values(df)))
    assert bad == [(2, 1, "open_date", "2024-02-30")]


def test_repeated_records_all_load(spark):
    df = records(spark, {1: [HEADER, "1,1,u,t,d,l,c,,", "1,1,u,t,d,l,c,,"]})
    assert csv_exports.history_rows(df).count() == 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_matches_python_reader(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    df = read_table(spark, base, "history_csv_records")
    raw = duckdb.sql(
        f"SELECT file_id, line_no, record FROM read_parquet('{base}/history_csv_records.parquet')"
    ).fetchall()
    expected_rows, expected_bad = plain_csv.load(raw)
    assert multiset(rows_of(csv_exports.history_rows(df))) == multiset(expected_rows)
    assert multiset(rows_of(csv_exports.rejected_values(df))) == multiset(expected_bad)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_file_audit_matches_python_reader(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    raw = duckdb.sql(
        f"SELECT file_id, line_no, record FROM read_parquet('{base}/history_csv_records.parquet')"
    ).fetchall()
    expected = plain_csv.audit(raw)
    got = csv_exports.csv_file_audit(read_table(spark, base, "history_csv_records")).collect()
    assert {r.file_id: (r.data_records, r.missing_columns, r.unknown_columns, r.status) for r in got} == expected


def test_records_from_files(spark):
    import tempfile

    folder = tempfile.mkdtemp(prefix="hirelake-test-csv-")
    # made-up export file with a quoted newline, a blank line and CRLF endings
    with open(os.path.join(folder, "export_1.csv"), "w", newline="") as f:
        f.write(HEADER + "\r\n" + '1,2,u,"multi\nline, title",d,l,c,2024-01-05,\r\n' + "\r\n" + "3,4,u,t,d,l,c,,\r\n")
    records = csv_exports.records_from_files(spark, folder)
    got = sorted((r.line_no, r.record) for r in records.collect())
    assert got == [
        (0, HEADER),
        (1, '1,2,u,"multi\nline, title",d,l,c,2024-01-05,'),
        (2, "3,4,u,t,d,l,c,,"),
    ]
    rows = sorted(rows_of(csv_exports.history_rows(records)), key=str)
    assert [r[:4] for r in rows] == [(1, 2, "u", "multi\nline, title"), (3, 4, "u", "t")]


# made-up export text with quotes in every place a writer may leave them
STRAY_QUOTES = "\n".join(
    [
        HEADER,
        '1,1,u,19" monitor tester,Sales,Oslo,Acme,2024-01-05,',
        '2,2,u,20" pipe fitter,"Sales, ""B2B""",Oslo,Acme,2024-01-05,',
        '3,3,u,"two\nlines",Sales,Oslo,Acme,2024-01-05,',
        "",
        "  ",
        '4,4,u,"Lead" engineer "A",Sales,"",Acme,2024-01-05,',
        '5,5,u,5" and 6",Sales,Oslo,"Acme"" ",2024-01-05,',
        '6,6,u,"",""" ""","a,b"c"d,Acme,2024-01-05,',
    ]
)


def test_files_with_stray_quotes_keep_every_record(spark, tmp_path):
    (tmp_path / "export.csv").write_text(STRAY_QUOTES + "\n")
    landed = csv_exports.records_from_files(spark, str(tmp_path))
    got = landed.orderBy("line_no").select(csv_exports.split_record(landed.record)).collect()
    expected = [row for row in csv.reader(io.StringIO(STRAY_QUOTES)) if "".join(row).strip()]
    assert [r[0] for r in got] == expected
    assert csv_exports.history_rows(landed).count() == 6


def test_an_unclosed_quote_costs_no_other_record(spark, tmp_path):
    (tmp_path / "export.csv").write_text(f'{HEADER}\r\n1,1,u,"open,d,l,c,,\r\n2,2,u,t,d,l,c,,\r\n')
    rows = csv_exports.history_rows(csv_exports.records_from_files(spark, str(tmp_path))).collect()
    assert sorted((r.job_id, r.title) for r in rows) == [(1, '"open'), (2, "t")]
