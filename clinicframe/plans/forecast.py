"""Monthly completed-visit forecast per specialty for the next fiscal year.

A seasonal level-and-growth model over the monthly history, computed on the
small (specialty x month) aggregate:

* level: completed visits of the latest full fiscal year with data;
* growth: that year over the year before, when both exist (else 1);
* seasonality: each fiscal period's mean share of its year over the full years.

forecast(period) = level x growth ^ (years ahead) x share(period). By default
the full years are those before the latest (still running) fiscal year and the
forecast is for the year after it; ``last_full_year`` instead takes the full
years up to that year and forecasts the next one, which is how the model is
checked against a year that has already happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicframe import config
from clinicframe.functions.text import norm_eq, report_label

SPEC = "dept_specialty_name"


def visit_volume_forecast(appointments: DataFrame, last_full_year: int | None = None) -> DataFrame:
    done = appointments.filter(norm_eq("appt_status", config.COMPLETED) & F.col("fiscal_year").isNotNull()
                               & F.col("fiscal_yearmonth").isNotNull())
    if last_full_year is not None:
        done = done.filter(F.col("fiscal_year") <= last_full_year)
    # The name is wrapped so that joins match the group without one.
    monthly = done.groupBy(F.struct(report_label(SPEC).alias("name")).alias(SPEC), "fiscal_year",
                           F.month("fiscal_yearmonth").alias("fiscal_period")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    latest = F.max("fiscal_year").over(Window.partitionBy())
    monthly = monthly.withColumn("latest_year", latest)
    if last_full_year is None:
        # A year is full when it is not the latest (still running) year of the table.
        full = monthly.filter(F.col("fiscal_year") < F.col("latest_year"))
        target_year = monthly.agg(F.max("latest_year")).scalar() + 1
    else:
        full = monthly
        target_year = F.lit(last_full_year + 1)
    yearly = full.groupBy(SPEC, "fiscal_year").agg(F.sum("visits").alias("year_total"))
    shares = (
        full.join(yearly, [SPEC, "fiscal_year"])
        .groupBy(SPEC, "fiscal_period")
        .agg(F.avg(F.col("visits") / F.col("year_total")).alias("share"))
    )
    share_total = F.sum("share").over(Window.partitionBy(SPEC))
    shares = shares.withColumn("share", F.col("share") / share_total)
    w = Window.partitionBy(SPEC).orderBy(F.desc("fiscal_year"))
    ranked = yearly.withColumn("r", F.row_number().over(w))
    last = ranked.filter(F.col("r") == 1).select(SPEC, F.col("fiscal_year").alias("base_year"),
                                                 F.col("year_total").alias("level"))
    prev = ranked.filter(F.col("r") == 2).select(SPEC, F.col("year_total").alias("prev_total"))
    basis = last.join(prev, SPEC, "left").withColumn(
        "growth",
        F.coalesce(F.col("level") / F.col("prev_total"), F.lit(1.0)),
    )
    out = basis.join(shares, SPEC)
    month_of_period = ((F.col("fiscal_period") + 5) % 12) + 1
    calendar_year = F.when(F.col("fiscal_period") <= 6, target_year - 1).otherwise(target_year)
    return out.select(
        F.col(f"{SPEC}.name").alias(SPEC),
        target_year.cast("int").alias("fiscal_year"),
        F.col("fiscal_period").cast("int"),
        F.make_date(calendar_year, month_of_period, F.lit(1)).alias("month_start"),
        F.round(F.col("level") * F.pow("growth", target_year - F.col("base_year")) * F.col("share"), 2)
        .cast("double").alias("forecast_visits"),
        F.col("base_year").cast("int"),
        F.col("level").cast("long").alias("base_year_visits"),
        F.round("growth", 4).cast("double").alias("growth"),
        F.round("share", 6).cast("double").alias("seasonal_share"),
    )
