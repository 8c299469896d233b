"""Lenient coercion of source text to typed values.

Sources deliver ids and dates as text in many spellings.  These expressions
turn the acceptable spellings into exact values and everything else into
NULL, without ever raising, so one bad cell cannot fail a load.  All of them
are built from Spark's own string functions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.schema import MISSING_VALUE_TOKENS

# sign, integer digits, fraction digits, exponent
_DECIMAL = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\z"
_PLAIN_INT = r"^[+-]?[0-9]{1,18}\z"
_MAX_LONG_DIGITS = 19

# an optional time of day and UTC offset after an ISO date; only the date counts
_TIME = (
    r"(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?"
    r"\s?(?:Z|[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9])?)?)?"
)
ISO_DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})" + _TIME + r"\z"
MONTH_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
YEAR_FIRST_PATTERN = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z"


def lenient_long(text: Column) -> Column:
    """Parse a decimal number (sign, fraction and exponent allowed) to its exact
    64-bit value when that value is whole and fits; otherwise NULL.

    `12`, `12.0`, `1e3` and `-7` parse; `12.5`, `abc`, spaces around the
    number and values beyond the signed 64-bit range give NULL.  The value is
    built from the digits, so no precision is lost on the way.
    """
    s = text.cast("string")
    sign = F.regexp_extract(s, _DECIMAL, 1)
    int_part = F.regexp_extract(s, _DECIMAL, 2)
    frac_part = F.regexp_extract(s, _DECIMAL, 3)
    exp_text = F.regexp_extract(s, _DECIMAL, 4)
    digits = F.concat(int_part, frac_part)
    n_digits = F.length(digits)
    significant = F.regexp_replace(digits, "^0+", "")
    # beyond a million digits either way the outcome no longer changes
    bounded = F.least(F.greatest(exp_text.try_cast("int"), F.lit(-1_000_000)), F.lit(1_000_000))
    exponent = F.when(exp_text == "", F.lit(0)).when(exp_text.try_cast("int").isNotNull(), bounded)
    # digits right of the decimal point once the exponent is applied
    scale = F.length(frac_part) - exponent
    null_long = F.lit(None).cast("long")

    widened = F.when(
        F.length(significant) - scale > _MAX_LONG_DIGITS, null_long
    ).otherwise(F.concat(sign, significant, F.repeat(F.lit("0"), -scale)).try_cast("long"))

    head = digits.substr(F.lit(1), n_digits - scale)
    tail = digits.substr(n_digits - scale + 1, scale)
    narrowed = F.when(
        (scale < n_digits) & tail.rlike(r"^0*\z")
        & (F.length(F.regexp_replace(head, "^0+", "")) <= _MAX_LONG_DIGITS),
        F.concat(sign, head).try_cast("long"),
    ).otherwise(null_long)

    general = (
        F.when(~s.rlike(_DECIMAL) | (digits == ""), null_long)
        .when(significant == "", F.lit(0).cast("long"))
        .when(exponent.isNull(), null_long)
        .when(scale <= 0, widened)
        .otherwise(narrowed)
    )
    return F.when(s.rlike(_PLAIN_INT), s.try_cast("long")).otherwise(general)


def _ymd(y: Column, m: Column, d: Column) -> Column:
    iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return iso.try_cast("date")


def iso_calendar_date(text: Column) -> Column:
    """The calendar date written at the start of an ISO date or date-time.

    A time and UTC offset may follow; the written date counts, so
    `2024-03-31T23:30:00-04:00` is 31 March whatever the session time zone.
    Impossible dates and anything that is not ISO give NULL.
    """
    s = text.cast("string")
    return F.when(
        s.rlike(ISO_DATE_PATTERN),
        _ymd(
            F.regexp_extract(s, ISO_DATE_PATTERN, 1),
            F.regexp_extract(s, ISO_DATE_PATTERN, 2),
            F.regexp_extract(s, ISO_DATE_PATTERN, 3),
        ),
    )


def lenient_date(text: Column) -> Column:
    """Parse `yyyy-MM-dd` (optionally with time and offset), `M/d/yyyy` or
    `yyyy/M/d`, each row on its own; anything else, impossible dates included,
    gives NULL."""
    s = text.cast("string")
    return (
        F.when(s.rlike(ISO_DATE_PATTERN), iso_calendar_date(s))
        .when(
            s.rlike(MONTH_FIRST_PATTERN),
            _ymd(
                F.regexp_extract(s, MONTH_FIRST_PATTERN, 3),
                F.regexp_extract(s, MONTH_FIRST_PATTERN, 1),
                F.regexp_extract(s, MONTH_FIRST_PATTERN, 2),
            ),
        )
        .when(
            s.rlike(YEAR_FIRST_PATTERN),
            _ymd(
                F.regexp_extract(s, YEAR_FIRST_PATTERN, 1),
                F.regexp_extract(s, YEAR_FIRST_PATTERN, 2),
                F.regexp_extract(s, YEAR_FIRST_PATTERN, 3),
            ),
        )
    )


def is_missing_token(text: Column, tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> Column:
    """True when the cell is NULL or exactly one of the missing-value tokens."""
    return text.isNull() | text.isin(list(tokens))


def missing_to_empty(text: Column, tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> Column:
    """Missing-value tokens and NULL become ''; any other text stays verbatim."""
    return F.when(is_missing_token(text, tokens), F.lit("")).otherwise(text)
