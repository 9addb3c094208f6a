"""What orders led to: referrals that were completed, and how widely order sets are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicframe import config
from clinicframe.functions.decimals import ratio
from clinicframe.functions.text import norm_eq

REFERRAL = "REFERRAL TO "


def referral_completion(orders: DataFrame, appointments: DataFrame) -> DataFrame:
    """Per specialty referred to and month: referrals, how many led to a completed visit there, and median days.

    Referrals and visits are first reduced to one row per patient, specialty and day, which
    bounds the window of a placeholder patient by the number of days.
    """
    said = F.upper(F.rtrim("order_description"))
    target = F.when(said.startswith(REFERRAL), F.nullif(F.rtrim(F.substring(said, len(REFERRAL) + 1, 1 << 20)), F.lit("")))
    referrals = orders.filter(norm_eq("order_type", "Referral")).select("order_id", "mrn", target.alias("target_specialty"), F.col("order_date").alias("day"))
    referrals = referrals.dropDuplicates(["order_id"]).groupBy("mrn", "target_specialty", "day").agg(F.count(F.lit(1)).alias("n"))
    visits = appointments.filter(norm_eq("appt_status", config.COMPLETED) & F.col("mrn").isNotNull() & F.col("dept_specialty_name").isNotNull())
    visits = visits.select("mrn", F.upper(F.rtrim("dept_specialty_name")).alias("target_specialty"), F.col("appt_date").alias("day")).distinct()
    later = Window.partitionBy("mrn", "target_specialty").orderBy(F.unix_date("day")).rangeBetween(1, Window.unboundedFollowing)
    both = referrals.withColumn("visit", F.lit(None).cast("date")).unionByName(visits.filter("day is not null").select("*", F.lit(0).cast("long").alias("n"), F.col("day").alias("visit")))
    found = both.withColumn("days", F.date_diff(F.min("visit").over(later), "day")).filter("n > 0")
    out = found.groupBy("target_specialty", F.trunc("day", "month").alias("order_month")).agg(
        F.sum("n").alias("referrals"), F.coalesce(F.sum(F.when(F.col("days").isNotNull(), F.col("n"))), F.lit(0)).alias("completed"),
        F.percentile("days", 0.5, F.col("n")).alias("median_days"))
    return out.select("target_specialty", "order_month", "referrals", "completed", ratio("completed", "referrals", 3, 5).alias("completion_rate"), "median_days")


def order_set_adoption(appointments: DataFrame, orders: DataFrame, providers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Share of completed visits with an order from an order set, per provider specialty and fiscal month."""
    visits = appointments.filter(norm_eq("appt_status", config.COMPLETED)).select("csn", "visit_prov_id", "appt_date")
    used = orders.select("pat_enc_csn_id", "order_id").distinct().groupBy(F.col("pat_enc_csn_id").alias("csn")).agg(F.count(F.lit(1)).alias("n"))
    rows = visits.join(used, "csn", "left").join(
        providers.select(F.col("provider_id").alias("visit_prov_id"), "provider_specialty"), "visit_prov_id", "left").join(
        calendar.select(F.col("date").alias("appt_date"), "fiscal_year", "fiscal_period"), "appt_date", "left")
    sums = rows.groupBy("provider_specialty", "fiscal_year", "fiscal_period").agg(
        F.count(F.lit(1)).alias("completed_visits"), F.count("n").alias("visits_with_order_set"), F.coalesce(F.sum("n"), F.lit(0)).alias("orders"))
    return sums.withColumn("adoption_rate", ratio("visits_with_order_set", "completed_visits", 3, 5))
