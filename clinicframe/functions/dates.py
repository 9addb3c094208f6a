"""Date and instant expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_date_lit(value: _dt.date | str) -> Column:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def age_in_years(birth: str | Column, on: str | Column) -> Column:
    """Completed years: year difference, minus one before the birthday (Feb 29 is reached on Mar 1)."""
    b, d = _c(birth), _c(on)
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b))
    )
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    c = _c(d)
    return F.date_sub(c, (F.dayofweek(c) + 5) % 7)


def month_start(d: str | Column) -> Column:
    """First day of the month of a date or instant, as a date."""
    return F.trunc(F.to_date(_c(d)), "month")


def file_date(name: str | Column) -> Column:
    """The YYYYMMDD date embedded in a daily file name, e.g. appt_feed_20240701.txt."""
    digits = F.regexp_extract(_c(name), r"(\d{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def ceil_day(ts: str | Column) -> Column:
    """First midnight at or after an instant, as a date."""
    c = _c(ts)
    d = F.to_date(c)
    return F.when(c.cast("timestamp_ntz") == d.cast("timestamp_ntz"), d).otherwise(F.date_add(d, 1))


def floor_day(ts: str | Column) -> Column:
    """Last midnight at or before an instant, as a date."""
    return F.to_date(_c(ts))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minutes from start to end, fractional; null unless both are present and end is not before start."""
    s, e = _c(start), _c(end)
    # Wall-clock difference: no session time zone (and so no daylight-saving shift) is involved.
    micros = F.timestamp_diff("MICROSECOND", s, e)
    return F.when(s.isNotNull() & e.isNotNull() & (e >= s), micros / F.lit(60_000_000.0))
