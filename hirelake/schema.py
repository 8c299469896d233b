"""Record layouts, canonicalisation rules, labels and tokens shared by all layers."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine-column posting record of both landing tables and the clean view.
POSTING_COLUMNS = [
    "job_id",
    "internal_job_id",
    "absolute_url",
    "title",
    "department",
    "location",
    "company_name",
    "open_date",
    "close_date",
]
ID_COLUMNS = ["job_id", "internal_job_id"]
TEXT_COLUMNS = ["absolute_url", "title", "department", "location", "company_name"]
DATE_COLUMNS = ["open_date", "close_date"]

POSTING_SCHEMA = StructType(
    [
        StructField("job_id", LongType()),
        StructField("internal_job_id", LongType()),
        StructField("absolute_url", StringType()),
        StructField("title", StringType()),
        StructField("department", StringType()),
        StructField("location", StringType()),
        StructField("company_name", StringType()),
        StructField("open_date", DateType()),
        StructField("close_date", DateType()),
    ]
)

FEED_RESPONSE_SCHEMA = StructType(
    [
        StructField("response_id", LongType()),
        StructField("board_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("status_code", IntegerType()),
        StructField("body", StringType()),
    ]
)

CSV_RECORD_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("line_no", IntegerType()),
        StructField("record", StringType()),
    ]
)

JOB_BOARD_SCHEMA = StructType(
    [
        StructField("board_id", LongType()),
        StructField("board_token", StringType()),
        StructField("company_name", StringType()),
        StructField("api_url", StringType()),
        StructField("active", BooleanType()),
        StructField("created_at", TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "posting_history": POSTING_SCHEMA,
    "posting_current": POSTING_SCHEMA,
    "posting_archive": POSTING_SCHEMA,
    "feed_responses": FEED_RESPONSE_SCHEMA,
    "history_csv_records": CSV_RECORD_SCHEMA,
    "job_boards": JOB_BOARD_SCHEMA,
}

# Department canonicalisation: the first rule whose word is a prefix of the
# trimmed value wins (ASCII case ignored); unmatched values stay as they are.
DEPARTMENT_RULES = [
    ("data", "Data"),
    ("engineering", "Engineering"),
    ("product", "Product"),
    ("marketing", "Marketing"),
    ("sales", "Sales"),
    ("operations", "Operations"),
]
CANONICAL_DEPARTMENTS = [label for _, label in DEPARTMENT_RULES]

# Location canonicalisation: the first rule whose phrase occurs anywhere in the
# trimmed value wins (ASCII case ignored).
LOCATION_RULES = [
    ("south africa", "South Africa"),
    ("netherlands", "Netherlands"),
]

# Display labels the gold layer puts in place of NULL.
UNKNOWN_DEPARTMENT = "Unknown Department"
UNKNOWN_LOCATION = "Unknown Location"
UNTITLED_ROLE = "Untitled Role"

# CSV cells that the history load treats as missing (exact, case-sensitive);
# these are the default missing-value markers of the pandas CSV reader.
MISSING_VALUE_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Data-quality flags, in report order, with the label each contributes to `issues`.
QUALITY_FLAGS = [
    ("is_missing_job_id", "missing job_id"),
    ("is_missing_internal_id", "missing internal_job_id"),
    ("is_missing_absolute_url", "missing absolute_url"),
    ("is_missing_title", "missing title"),
    ("is_missing_department", "missing department"),
    ("is_missing_location", "missing location"),
    ("is_missing_company_name", "missing company_name"),
    ("is_missing_both_dates", "missing both dates"),
    ("is_close_before_open", "close before open"),
    ("is_missing_open", "missing open date (has close date)"),
    ("is_negative_job_id", "negative job_id"),
    ("is_negative_internal_id", "negative internal_job_id"),
]
FLAG_NAMES = [name for name, _ in QUALITY_FLAGS]
