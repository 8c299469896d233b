"""Text cleaning and canonicalisation expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.schema import DEPARTMENT_RULES, LOCATION_RULES

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay.

    Spark's one-argument trim removes exactly the ASCII space, and is much
    faster than trimming a given character set.
    """
    return F.trim(c)


def blank_to_null(c: Column) -> Column:
    """Trimmed text, or NULL when nothing but spaces is left."""
    return F.nullif(trim_spaces(c), F.lit(""))


def is_blank(c: Column) -> Column:
    """True for NULL, empty or spaces-only text; never NULL."""
    return F.coalesce(trim_spaces(c) == F.lit(""), F.lit(True))


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z only, so matching ignores ASCII case and nothing else."""
    return F.translate(c, _UPPER, _LOWER)


def canonical_department(
    c: Column, rules: Sequence[tuple[str, str]] = DEPARTMENT_RULES
) -> Column:
    """First rule whose word prefixes the value (ASCII case ignored), else the value."""
    return rule_based_department(c, ascii_lower(c), rules)


def canonical_location(
    c: Column, rules: Sequence[tuple[str, str]] = LOCATION_RULES
) -> Column:
    """First rule whose phrase occurs in the value (ASCII case ignored), else the value."""
    return rule_based_location(c, ascii_lower(c), rules)


def rule_based_department(
    value: Column, folded: Column, rules: Sequence[tuple[str, str]] = DEPARTMENT_RULES
) -> Column:
    """canonical_department over an already case-folded copy of the value."""
    out = None
    for word, label in rules:
        cond = folded.startswith(word.lower())
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return value if out is None else out.otherwise(value)


def rule_based_location(
    value: Column, folded: Column, rules: Sequence[tuple[str, str]] = LOCATION_RULES
) -> Column:
    """canonical_location over an already case-folded copy of the value."""
    out = None
    for phrase, label in rules:
        cond = folded.contains(phrase.lower())
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return value if out is None else out.otherwise(value)
