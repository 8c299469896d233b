"""Cells, records and bodies that loads must survive; all invented for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirelake.functions.coerce import lenient_date, lenient_long
from hirelake.sources.csv_exports import records_from_files, split_record
from hirelake.sources.feeds import parsed_responses


def column(spark, values, expression):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in rows.orderBy("i").select(expression(F.col("s"))).collect()]


def test_fields_of_any_length_split(spark):
    records = ['a,"' + "x" * 200_000 + '",b', "y" * 3_000 + ",", '"' + '""' * 20_000 + '",z']
    got = column(spark, records, split_record)
    assert [[len(f) for f in r] for r in got] == [[1, 200_000, 1], [3_000, 0], [20_000, 1]]


def test_files_with_long_lines_are_read(spark, tmp_path):
    record = 'a,"' + "x\n" * 50_000 + '",' + "y" * 5_000
    (tmp_path / "export.csv").write_text("job_id,title,department\n" + record + "\n")
    assert [r.record for r in records_from_files(spark, str(tmp_path)).orderBy("line_no").collect()][1] == record


def test_ids_out_of_reach_or_with_a_line_end_are_null(spark):
    cells = ["1e2147483647", "1e-2147483648", "12\n", "0e99999999999", "123456789012345678e1", "12"]
    assert column(spark, cells, lenient_long) == [None, None, None, 0, 1234567890123456780, 12]


def test_dates_with_a_line_end_are_null(spark):
    assert column(spark, ["2024-01-05\n", "1/5/2024\n", "2024/1/5\n"], lenient_date) == [None] * 3


@pytest.mark.parametrize(
    ("body", "outcome"),
    [
        ('{"jobs":[{"id":1}]}{"a":1}', "malformed"),
        ('{"jobs":[{"id":1}]},{"a":1}', "malformed"),
        ("{'jobs':[{'id':1}]}", "malformed"),
        ("{'error':'busy'}", "malformed"),
        ('{"jobs":[]} }', "malformed"),
        ('{"jobs":[{"id":NaN}]}', "malformed"),
        ('{"jobs":3}', "empty"),
        ('{"jobs":[{"id":1}]}', "jobs"),
    ],
)
def test_only_one_strict_json_object_is_readable(spark, body, outcome):
    layout = "response_id long, board_id long, fetched_at timestamp, status_code int, body string"
    assert parsed_responses(spark.createDataFrame([(1, 1, None, 200, body)], layout)).first().outcome == outcome
