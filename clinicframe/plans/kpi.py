"""Fiscal volume KPIs: monthly history per specialty and current-year targets.

Both reports start from one aggregate of the appointment table to
(fiscal_year, month_start, specialty) with a completed-visit count. That
aggregate is small (specialties x months), so the latest fiscal year, the
yearly totals, shares, year-over-year changes and running figures are all
computed on it with windows, and the fact table is scanned once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicframe import config
from clinicframe.functions.decimals import ratio, round_to
from clinicframe.functions.text import norm_eq, report_label

SPEC = "dept_specialty_name"


def monthly_specialty_volume(appointments: DataFrame) -> DataFrame:
    """Completed visits per (fiscal_year, month_start, specialty), over every status's groups.

    The latest fiscal year of the whole table (any status) rides along as
    ``latest_fiscal_year``; it is taken over the small aggregate, not by a
    second scan.
    """
    grouped = (
        appointments
        .select(
            "fiscal_year", "month_start",
            report_label(SPEC).alias(SPEC),
            F.month("fiscal_yearmonth").alias("fiscal_period"),
            norm_eq("appt_status", config.COMPLETED).alias("is_completed"),
        )
        .groupBy("fiscal_year", "month_start", SPEC)
        .agg(
            F.count_if(F.col("is_completed")).alias("visits"),
            F.max("fiscal_period").alias("fiscal_period"),
        )
    )
    return grouped.withColumn("latest_fiscal_year", F.max("fiscal_year").over(Window.partitionBy()))


def kpi_history_from_volume(volume: DataFrame, years: int = 3) -> DataFrame:
    """History rows from the monthly aggregate, using windows only (no self-joins).

    The same month a year earlier is a range frame of exactly -12 months over
    the month number; the previous fiscal year with rows is the largest
    (year, total) pair among strictly earlier years of the specialty.
    """
    m = volume.filter(
        (F.col("visits") > 0)
        & (F.col("fiscal_year") >= F.col("latest_fiscal_year") - years)
        & (F.col("fiscal_year") <= F.col("latest_fiscal_year") - 1)
    ).select("fiscal_year", "month_start", SPEC, F.col("visits").alias("specialty_monthly_total"))

    month_no = F.year("month_start") * 12 + F.month("month_start")
    m = m.withColumn(
        "specialty_fy_total", F.sum("specialty_monthly_total").over(Window.partitionBy(SPEC, "fiscal_year"))
    )
    year_ago = Window.partitionBy(SPEC).orderBy(month_no).rangeBetween(-12, -12)
    earlier_years = Window.partitionBy(SPEC).orderBy("fiscal_year").rangeBetween(Window.unboundedPreceding, -1)
    m = m.withColumn(
        "previous_year_monthly_total",
        F.when(F.col("month_start").isNotNull(), F.sum("specialty_monthly_total").over(year_ago)),
    ).withColumn(
        "prior_fy_total",
        F.max(F.struct("fiscal_year", "specialty_fy_total")).over(earlier_years)["specialty_fy_total"],
    )
    has_spec = F.col(SPEC).isNotNull()
    prevm = F.col("previous_year_monthly_total")
    return m.select(
        "fiscal_year",
        "month_start",
        SPEC,
        F.col("specialty_monthly_total").cast("long").alias("specialty_monthly_total"),
        F.when(has_spec, prevm).cast("long").alias("previous_year_monthly_total"),
        F.when(has_spec, ratio(F.col("specialty_monthly_total") - prevm, prevm, 4)).alias("fiscal_period_variance"),
        F.col("specialty_fy_total").cast("long").alias("specialty_fy_total"),
        ratio("specialty_fy_total", F.lit(12), 6).alias("avg_monthly_volume"),
        F.when(
            has_spec, ratio(F.col("specialty_fy_total") - F.col("prior_fy_total"), "prior_fy_total", 4)
        ).alias("fiscal_year_variance"),
        ratio("specialty_monthly_total", "specialty_fy_total", 4).alias("annualized_weighted_avg"),
    )


def kpi_history(appointments: DataFrame, years: int = 3) -> DataFrame:
    """Monthly completed visits per specialty over the fiscal years before the latest one.

    Output per (fiscal_year, month_start, specialty): month and fiscal-year totals,
    the same month a year earlier, period and year-over-year variances (4 places),
    the monthly mean of the year (total / 12) and the month's share of its year.
    """
    return kpi_history_from_volume(monthly_specialty_volume(appointments), years)


def kpi_current(appointments: DataFrame, years: int = 3, growth: str = config.TARGET_GROWTH) -> DataFrame:
    """Seasonal monthly targets for the current fiscal year beside year-to-date actuals.

    Targets: for each month of the last historical year moved one year on, the
    mean share of that calendar month across the history times the specialty's
    best year grown by ``growth``. Actuals: completed visits of the latest fiscal
    year with running totals; months without a target are dropped from the output
    but still count in the running figures.

    Everything is computed in one pass over the monthly aggregate: windows give
    each row its history and running figures, each row then emits its target
    part (moved a year on) and/or its actual part, and a small aggregate on
    (specialty, month) pairs them, which is the left join of targets to actuals.
    """
    v = monthly_specialty_volume(appointments)
    latest = F.col("latest_fiscal_year")
    is_hist = (F.col("visits") > 0) & (F.col("fiscal_year") >= latest - years) & (F.col("fiscal_year") <= latest - 1)
    hist_visits = F.when(is_hist, F.col("visits"))
    v = v.withColumn("fy_total", F.sum(hist_visits).over(Window.partitionBy(SPEC, "fiscal_year")))
    v = v.withColumn("share", F.when(is_hist, ratio("visits", "fy_total", 4)))
    seasonal = Window.partitionBy(SPEC, F.month("month_start"))
    v = (
        v.withColumn("share_sum", F.sum("share").over(seasonal))
        .withColumn("share_n", F.count("share").over(seasonal))
        .withColumn("best_year", F.max(F.when(is_hist, F.col("fy_total"))).over(Window.partitionBy(SPEC)))
        .withColumn("last_year", F.max(F.when(is_hist, F.col("fiscal_year"))).over(Window.partitionBy()))
    )
    is_actual = (F.col("fiscal_year") == latest) & (F.col("visits") > 0)
    running = (
        Window.partitionBy(SPEC, "fiscal_year").orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    v = (
        v.withColumn("visits_ytd", F.sum(F.when(is_actual, F.col("visits"))).over(running))
        .withColumn("months_so_far", F.count(F.when(is_actual, F.lit(1))).over(running))
    )

    mean_share = round_to(
        F.when(F.col("share_n") > 0, F.col("share_sum") / F.col("share_n").cast("decimal(20,0)")), 6
    )
    fy_target = F.when(
        F.col(SPEC).isNotNull(), F.col("best_year").cast("decimal(20,0)") * F.lit(Decimal(str(growth)))
    ).cast("decimal(18,2)")
    target = F.when(is_hist & (F.col("fiscal_year") == F.col("last_year")), F.struct(
        mean_share.alias("target_weighted_average"),
        fy_target.alias("fiscal_year_target"),
        round_to(mean_share * fy_target, 6).alias("target_average_monthly_volume"),
    ))
    pairs_with_target = is_actual & F.col(SPEC).isNotNull() & F.col("month_start").isNotNull()
    actual = F.when(pairs_with_target, F.struct(
        F.col("fiscal_year").alias("fiscal_year"),
        F.col("fiscal_period").alias("fiscal_period"),
        F.col("visits").cast("long").alias("visits"),
        F.col("visits_ytd").cast("long").alias("visits_ytd"),
        F.col("months_so_far").cast("long").alias("months_so_far"),
        ratio("visits_ytd", "months_so_far", 6).alias("annual_volume_projection"),
    ))
    parts = v.select(
        SPEC,
        F.explode(F.array(
            F.struct(F.add_months("month_start", 12).alias("m"), target.alias("t"),
                     F.lit(None).cast(_type_of(actual, v)).alias("a")),
            F.struct(F.col("month_start").alias("m"), F.lit(None).cast(_type_of(target, v)).alias("t"),
                     actual.alias("a")),
        )).alias("p"),
    ).filter(F.col("p.t").isNotNull() | F.col("p.a").isNotNull())
    # Targets are unique per (specialty, month), nulls included; actual parts are only emitted for
    # non-null keys, so a null specialty or month never pairs, as with an equi-join.
    merged = parts.groupBy(SPEC, F.col("p.m").alias("month_start")).agg(
        F.max("p.t").alias("t"), F.max("p.a").alias("a")
    ).filter(F.col("t").isNotNull())
    return merged.select(
        "month_start", SPEC, "t.target_weighted_average", "t.fiscal_year_target", "t.target_average_monthly_volume",
        "a.fiscal_year", "a.fiscal_period", "a.visits", "a.visits_ytd", "a.months_so_far",
        "a.annual_volume_projection",
    )


def _type_of(col, df: DataFrame):
    """The data type an expression has over ``df`` (resolved by analysis, no job runs)."""
    return df.select(col.alias("x")).schema["x"].dataType


def specialty_target_attainment(appointments: DataFrame, years: int = 3,
                                growth: str = config.TARGET_GROWTH) -> DataFrame:
    """Per specialty and target month of the current fiscal year: visits against the seasonal target.

    attainment = visits / monthly target (4 places; null without visits);
    cumulative target and visits run over the specialty's target months in
    order, and cumulative_gap = cumulative visits - cumulative target.
    """
    cur = kpi_current(appointments, years, growth)
    running = Window.partitionBy(SPEC).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    target = F.col("target_average_monthly_volume")
    visits = F.coalesce(F.col("visits"), F.lit(0)).cast("decimal(20,0)")
    attainment = F.when(F.col("visits").isNotNull() & (target > 0), F.round(F.col("visits") / target, 4))
    return cur.select(
        "month_start", SPEC, "target_average_monthly_volume", "visits",
        attainment.cast("decimal(18,4)").alias("attainment"),
        F.sum(target).over(running).cast("decimal(18,6)").alias("cumulative_target"),
        F.sum(F.coalesce(F.col("visits"), F.lit(0))).over(running).cast("long").alias("cumulative_visits"),
        (F.sum(visits).over(running) - F.sum(target).over(running)).cast("decimal(18,6)").alias("cumulative_gap"),
    )
