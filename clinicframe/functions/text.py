"""Column expressions for dirty text: comparison forms, sentinels and numbers in text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def norm(col: str | Column) -> Column:
    """Comparison form of a label: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(_c(col)))


def report_label(col: str | Column) -> Column:
    """Reporting form of a label: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(_c(col)))


def norm_in(col: str | Column, values: Iterable[str]) -> Column:
    """Label membership, ignoring case and trailing spaces."""
    return norm(col).isin([v.lower().rstrip(" ") for v in values])


def norm_eq(col: str | Column, value: str) -> Column:
    return norm(col) == F.lit(value.lower().rstrip(" "))


def is_null_text(col: str | Column) -> Column:
    """True where the value is the text NULL, ignoring case and trailing spaces."""
    return F.upper(F.rtrim(_c(col))) == F.lit("NULL")


def is_blank(col: str | Column) -> Column:
    """True for empty or whitespace-only text."""
    return _c(col).rlike(r"^\s*$")


def is_missing_key(col: str | Column) -> Column:
    """A key that is null, blank or the text NULL."""
    c = _c(col)
    return c.isNull() | is_blank(c) | is_null_text(c)


def null_text_to_null(col: str | Column) -> Column:
    """Replace the text NULL by a real null, keep every other value."""
    c = _c(col)
    return F.when(is_null_text(c), F.lit(None).cast("string")).otherwise(c)


def strip_float_suffix(col: str | Column) -> Column:
    """Remove every occurrence of '.0' (so '123.0' -> '123' and '10.05' -> '105')."""
    return F.replace(_c(col), F.lit(".0"), F.lit(""))


def read_int(col: str | Column) -> Column:
    """Text read as an integer after trimming; empty or non-integer text gives null."""
    trimmed = F.trim(_c(col))
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))


def read_plain_decimal(col: str | Column) -> Column:
    """Trimmed text that is a plain unsigned decimal number (digits, at most one point), as double."""
    t = F.trim(_c(col))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def read_plain_int(col: str | Column) -> Column:
    """A plain decimal number with a whole value, as int; a fractional value gives null."""
    t = F.trim(_c(col))
    d = F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("decimal(38,10)"))
    return F.when(d == F.floor(d), d.try_cast("int"))


# Digits with at most one decimal point and no sign, e.g. 98, 98.6, 98. or .5
PLAIN_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
