"""Exact decimal ratios rounded half-up to a fixed scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio(numerator: str | Column, denominator: str | Column, scale: int, precision: int = 18) -> Column:
    """numerator / denominator as decimal(precision, scale), rounded half-up; null on a null or zero divisor.

    Both operands are whole numbers; dividing them as decimal(20,0) keeps 18 fractional digits,
    far more than the largest scale used, so the single half-up rounding is exact.
    """
    n = _c(numerator).cast("decimal(20,0)")
    d = _c(denominator).cast("decimal(20,0)")
    q = F.when(d != 0, n / d)
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def decimal_mean(values: str | Column, scale: int, precision: int = 18) -> Column:
    """Aggregate mean of a decimal column, rounded half-up once to the given scale."""
    v = _c(values)
    s = F.sum(v)
    n = F.count(v).cast("decimal(20,0)")
    return F.round(F.when(n != 0, s / n), scale).cast(f"decimal({precision},{scale})")


def round_to(value: str | Column, scale: int, precision: int = 18) -> Column:
    return F.round(_c(value), scale).cast(f"decimal({precision},{scale})")
