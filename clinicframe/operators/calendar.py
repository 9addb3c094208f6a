"""Calendar operators: business-day counts, interval expansion and calendar checks.

The date dimension has one row per day and a fixed size (a few thousand rows
for a decade), so it is broadcast to the fact side. Business days between two
instants are a difference of prefix sums looked up at both ends: two broadcast
hash joins and no shuffle of the fact table, instead of one range scan of the
calendar per fact row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicframe.functions.dates import ceil_day, floor_day


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def calendar_prefix(calendar: DataFrame) -> DataFrame:
    """Dense day table over the calendar's span with running day and business-day counts.

    Columns: ``day``, ``days_before`` / ``days_through`` (calendar rows strictly
    before / up to and including the day) and the same for business days. Days
    missing from the calendar count as no row, repeated dates count each time.
    """
    per_day = calendar.groupBy(F.col("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("isbusinessday")).alias("n_business"),
    )
    bounds = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    dense = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    dense = dense.join(per_day, "day", "left").fillna(0, ["n_rows", "n_business"])
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dense.select(
        "day",
        (F.sum("n_rows").over(w) - F.col("n_rows")).alias("days_before"),
        F.sum("n_rows").over(w).alias("days_through"),
        (F.sum("n_business").over(w) - F.col("n_business")).alias("business_before"),
        F.sum("n_business").over(w).alias("business_through"),
    )


def count_business_days(df: DataFrame, calendar: DataFrame, first_day: Column, last_day: Column,
                        out: str) -> DataFrame:
    """Add ``out`` = business days among calendar days in [first_day, last_day] (dates).

    Null when no calendar day lies in the range (a null bound, an empty or
    reversed range, or a range outside the calendar); 0 when calendar days lie
    in it but none is a business day.
    """
    prefix = calendar_prefix(calendar)
    lo_b = prefix.agg(F.min("day")).scalar()
    hi_b = prefix.agg(F.max("day")).scalar()
    lo = F.when(first_day.isNotNull(), F.greatest(first_day, lo_b))
    hi = F.when(last_day.isNotNull(), F.least(last_day, hi_b))
    work = df.withColumn("__lo", lo).withColumn("__hi", hi)
    a = F.broadcast(prefix.select(
        F.col("day").alias("__lo"), F.col("days_before").alias("__d0"), F.col("business_before").alias("__b0")
    ))
    b = F.broadcast(prefix.select(
        F.col("day").alias("__hi"), F.col("days_through").alias("__d1"), F.col("business_through").alias("__b1")
    ))
    work = work.join(a, "__lo", "left").join(b, "__hi", "left")
    n_days = F.col("__d1") - F.col("__d0")
    value = F.when((F.col("__lo") <= F.col("__hi")) & (n_days > 0), F.col("__b1") - F.col("__b0"))
    return work.withColumn(out, value.cast("int")).drop("__lo", "__hi", "__d0", "__b0", "__d1", "__b1")


def business_days_between(df: DataFrame, calendar: DataFrame, start: str | Column, end: str | Column,
                          mode: str | None = "inc", out: str = "business_days") -> DataFrame:
    """Business days d of the calendar, as midnights, with start <= d and d <= end ('inc') or d < end ('exc').

    A null mode means 'inc'; only the first three characters of the mode count,
    compared ignoring case and trailing spaces; any other mode gives null.
    Bounds are instants (timestamps) or dates.
    """
    s, e = _c(start), _c(end)
    m = "inc" if mode is None else mode[:3].rstrip(" ").lower()
    first = ceil_day(s)
    if m == "inc":
        last = floor_day(e)
    elif m == "exc":
        last = F.date_sub(ceil_day(e), 1)
    else:
        last = F.lit(None).cast("date")
    return count_business_days(df, calendar, first, last, out)


def expand_to_days(df: DataFrame, calendar: DataFrame, start: str | Column, end: str | Column,
                   out: str = "date") -> DataFrame:
    """One row per calendar day in [start, end] for each input row (a left range join to the calendar).

    A row whose range holds no calendar day gives one row with a null day. Days that
    the calendar lacks are left out.
    """
    s, e = _c(start), _c(end)
    lo_b = calendar.agg(F.min("date")).scalar()
    hi_b = calendar.agg(F.max("date")).scalar()
    lo = F.when(s.isNotNull(), F.greatest(s, lo_b))
    hi = F.when(e.isNotNull(), F.least(e, hi_b))
    days = F.when(lo <= hi, F.sequence(lo, hi))
    missing = calendar.agg(F.array_except(F.sequence(F.min("date"), F.max("date")), F.collect_set("date"))).scalar()
    days = F.when(F.size(missing) > 0, F.array_except(days, missing)).otherwise(days)
    return df.withColumn(out, F.explode_outer(days))


def calendar_integrity(calendar: DataFrame) -> DataFrame:
    """One-row check that the date dimension has one row per day, no gaps and valid month starts."""
    return calendar.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("n_distinct"),
        F.count_if(F.col("isbusinessday")).alias("n_business_days"),
        F.count_if(~F.col("month_start").eqNullSafe(F.trunc("date", "month"))).alias("n_bad_month_start"),
    ).select(
        F.col("n_rows").cast("long"),
        "first_date",
        "last_date",
        (F.date_diff("last_date", "first_date") + 1 - F.col("n_distinct")).cast("long").alias("n_missing_days"),
        (F.col("n_rows") - F.col("n_distinct")).cast("long").alias("n_repeated_dates"),
        F.col("n_business_days").cast("long"),
        F.col("n_bad_month_start").cast("long"),
    )
