"""CSV history exports landed one record per row.

Each export file arrives as rows of (file_id, line_no, record); line 0 is the
header.  Every record is a complete CSV record (a quoted field may hold a
newline), so records are split and bound to their file's header where they
lie, in parallel, without ever reassembling a file.  Header binding is a join
on file_id against one header row per file; adaptive execution broadcasts the
header side when it is measured small and splits a file that dominates the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.coerce import is_missing_token, lenient_date, lenient_long, missing_to_empty
from hirelake.schema import DATE_COLUMNS, ID_COLUMNS, MISSING_VALUE_TOKENS, POSTING_COLUMNS

# a double-quoted run ("" escapes a quote); only the start of a field opens one,
# so quotes anywhere else, as in 19" monitor, are plain text.  All patterns are
# possessive, so a field of any length needs no stack
_QUOTED_RUN = r'"([^"]*+(?:""[^"]*+)*+)"'
# one field, starting at the record start or right after a comma
_FIELD = rf"(?<=^|,)((?:{_QUOTED_RUN})?+[^,]*+)"
_QUOTED_FIELD = rf"(?s)^{_QUOTED_RUN}(.*+)$"

STATUS_LOADED = "loaded"
STATUS_EMPTY = "empty"
STATUS_REJECTED = "rejected"


def split_record(record: Column) -> Column:
    """Split one CSV record into its unquoted fields (array<string>).

    Quoted fields may contain commas, newlines and doubled quotes; text between
    the closing quote and the next comma belongs to the field.  An opening quote
    that is never closed is plain text.  An empty record is one empty field;
    cells missing at the end are read as ''.
    """
    raw = F.regexp_extract_all(record, F.lit(_FIELD), 1)

    def unquoted(field: Column) -> Column:
        inside = F.replace(F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
        return F.concat(inside, F.regexp_extract(field, _QUOTED_FIELD, 2))

    return F.transform(
        raw, lambda f: F.when(f.startswith('"') & f.rlike(_QUOTED_FIELD), unquoted(f)).otherwise(f)
    )


def unknown_header_columns(header: Column, columns: Sequence[str] = POSTING_COLUMNS) -> Column:
    """Header fields that are not posting columns, in header order."""
    allowed = F.array(*[F.lit(c) for c in columns])
    return F.filter(header, lambda h: ~F.array_contains(allowed, h))


def missing_header_columns(header: Column, columns: Sequence[str] = POSTING_COLUMNS) -> Column:
    """Posting columns the header lacks, in posting-column order."""
    wanted = F.array(*[F.lit(c) for c in columns])
    return F.filter(wanted, lambda c: ~F.coalesce(F.array_contains(header, c), F.lit(False)))


def file_headers(records: DataFrame) -> DataFrame:
    """One row per file that has a header record: file_id, header (array<string>),
    unknown_columns (array) and rejected (boolean)."""
    return (
        records.where(F.col("line_no") == 0)
        .select("file_id", split_record(F.col("record")).alias("header"))
        .dropDuplicates(["file_id"])
        .withColumn("unknown_columns", unknown_header_columns(F.col("header")))
        .withColumn("rejected", F.size("unknown_columns") > 0)
    )


def csv_file_audit(records: DataFrame) -> DataFrame:
    """Per export file: record count, missing and unknown columns, and whether the
    history load accepts ('loaded'), empties ('empty') or rejects ('rejected') it.

    Record counts read only the key columns; headers read only line 0.
    """
    per_file = records.groupBy("file_id").agg(
        F.min("file_name").alias("file_name"),
        F.min("landed_at").alias("landed_at"),
        F.count_if(F.col("line_no") > 0).alias("data_records"),
    )
    headers = file_headers(records)
    joined = per_file.join(headers, "file_id", "left")
    unknown = F.coalesce(F.array_join("unknown_columns", ", "), F.lit(""))
    missing = F.array_join(missing_header_columns(F.coalesce(F.col("header"), F.array().cast("array<string>"))), ", ")
    status = (
        F.when(unknown != "", F.lit(STATUS_REJECTED))
        .when(F.col("data_records") == 0, F.lit(STATUS_EMPTY))
        .otherwise(F.lit(STATUS_LOADED))
    )
    return joined.select(
        "file_id",
        "file_name",
        "landed_at",
        F.col("data_records").cast("long"),
        missing.alias("missing_columns"),
        unknown.alias("unknown_columns"),
        status.alias("status"),
    )


def bind_cells(fields: Column, header: Column) -> list[Column]:
    """Each posting column's raw cell from a record's fields and its file's header.

    A cell is NULL when its column is absent from the header, '' when the
    record ends before it, else the unquoted text.  Also gives
    `<column>__present` flags telling whether the record carries the column.
    """
    cells = []
    for c in POSTING_COLUMNS:
        pos = F.array_position(header, F.lit(c))
        cell = (
            F.when(pos == 0, F.lit(None).cast("string"))
            .when(pos > F.size(fields), F.lit(""))
            .otherwise(F.element_at(fields, pos.cast("int")))
        )
        cells.append(cell.alias(c))
        cells.append(((pos > 0) & (pos <= F.size(fields))).alias(f"{c}__present"))
    return cells


def bound_records(records: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data records of accepted files with each posting column's raw cell
    (see `bind_cells`)."""
    headers = file_headers(records) if headers is None else headers
    data = records.where(F.col("line_no") > 0).select("file_id", "line_no", split_record(F.col("record")).alias("fields"))
    accepted = headers.where(~F.col("rejected")).select("file_id", "header")
    joined = data.join(accepted, "file_id")
    return joined.select("file_id", "line_no", *bind_cells(F.col("fields"), F.col("header")))


def _bad_cell_flags(tokens: Sequence[str]) -> dict[str, Column]:
    flags = {}
    for c in ID_COLUMNS + DATE_COLUMNS:
        coerced = lenient_long(F.col(c)) if c in ID_COLUMNS else lenient_date(F.col(c))
        flags[c] = F.col(f"{c}__present") & ~is_missing_token(F.col(c), tokens) & coerced.isNull()
    return flags


def rejected_cells(bound: DataFrame, tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> DataFrame:
    """(file_id, line_no, column_name, raw_value) of present id and date cells that
    are not missing-value tokens and still coerce to NULL."""
    checks = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), bad.alias("bad"))
        for c, bad in _bad_cell_flags(tokens).items()
    ]
    return (
        bound.select("file_id", "line_no", F.inline(F.array(*checks)))
        .where(F.col("bad"))
        .select("file_id", "line_no", "column_name", "raw_value")
    )


def rejected_cell_count(tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> Column:
    """Number of rejected id and date cells in a bound record (0 to 4)."""
    out = F.lit(0)
    for bad in _bad_cell_flags(tokens).values():
        out = out + bad.cast("int")
    return out


def typed_posting_columns(tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> list[Column]:
    """Coerce raw cells to the posting record: missing-value tokens become '' in
    text columns, ids and dates are parsed leniently; absent columns stay NULL."""
    out = []
    for c in POSTING_COLUMNS:
        cell = F.col(c)
        if c in ID_COLUMNS:
            out.append(lenient_long(cell).alias(c))
        elif c in DATE_COLUMNS:
            out.append(lenient_date(cell).alias(c))
        else:
            out.append(F.when(cell.isNotNull(), missing_to_empty(cell, tokens)).alias(c))
    return out


def history_rows(records: DataFrame, tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> DataFrame:
    """Typed history landing rows from every accepted export file.

    One row per data record, repeats and re-delivered files included; files
    whose header names an unknown column contribute nothing.
    """
    return bound_records(records).select(*typed_posting_columns(tokens))


def rejected_values(records: DataFrame, tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> DataFrame:
    """Id and date cells of accepted files that are present, not a missing-value
    token, and still coerce to NULL: the values a load would silently lose."""
    return rejected_cells(bound_records(records), tokens)


# one CSV record: fields up to a line break outside quoted runs; blank lines
# hold no record
_CELL = rf"(?:{_QUOTED_RUN})?+[^,\r\n]*+"
_RECORD = rf"(?![ \t]*+(?:[\r\n]|\z)){_CELL}(?:,{_CELL})*+"


def records_from_files(spark, path: str) -> DataFrame:
    """Read CSV export files into the landed-record layout (file_id, file_name,
    landed_at, line_no, record), ready for the history load.

    Each file is read whole and cut into records where a line break falls
    outside quoted fields; line 0 is the header.  file_id is a stable hash of the
    file's path and landed_at its modification time.  A file is one task, so
    very large single exports should be split before landing.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        "value",
    )
    return files.select(
        F.abs(F.xxhash64("file_path") % F.lit(0x7FFFFFFFFFFFFFFF)).alias("file_id"),
        "file_name",
        "landed_at",
        F.posexplode(F.regexp_extract_all("value", F.lit(_RECORD), 0)).alias("line_no", "record"),
    ).select("file_id", "file_name", "landed_at", F.col("line_no").cast("int"), "record")
