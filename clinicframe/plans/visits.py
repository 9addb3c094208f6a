"""Appointment volume, outcome and patient-level reports over the reporting appointment table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicframe import config
from clinicframe.functions.dates import age_in_years, week_start
from clinicframe.functions.decimals import ratio
from clinicframe.functions.text import norm, norm_eq, read_int, report_label
from clinicframe.operators.calendar import business_days_between
from clinicframe.operators.joins import spread_left_join

SPEC = "dept_specialty_name"


def _completed(appointments: DataFrame) -> DataFrame:
    return appointments.filter(norm_eq("appt_status", config.COMPLETED))


def approx_distinct_patients_monthly(appointments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct patients per specialty and month (HyperLogLog++, ~1% error)."""
    return appointments.groupBy(report_label(SPEC).alias(SPEC), "month_start").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.approx_count_distinct("mrn", rsd).cast("long").alias("approx_patients"),
    )


def future_booking_load(appointments: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Scheduled appointments after ``as_of`` per department and week (Monday start)."""
    placeholder = F.rtrim("pcp_prov_id")
    booked = appointments.filter(
        (F.col("appt_date") > F.lit(as_of)) & norm_eq("appt_status", config.SCHEDULED)
    )
    return booked.groupBy("department_name", week_start("appt_date").alias("week_start")).agg(
        F.count(F.lit(1)).cast("long").alias("n_scheduled"),
        F.count_distinct("mrn").cast("long").alias("n_patients"),
        F.count_if(placeholder.isNull() | placeholder.isin(list(config.PLACEHOLDER_PCP_IDS))).cast("long").alias(
            "n_placeholder_pcp"),
    )


def provider_daily_load(appointments: DataFrame) -> DataFrame:
    """Booked, completed, no-show and canceled appointments per visit provider and day."""
    s = norm("appt_status")
    return appointments.filter(F.col("visit_prov_id").isNotNull()).groupBy("visit_prov_id", "appt_date").agg(
        F.count_if(s.isNull() | (s != config.CANCELED)).cast("long").alias("n_booked"),
        F.count_if(s == config.COMPLETED).cast("long").alias("n_completed"),
        F.count_if(s == config.NO_SHOW).cast("long").alias("n_no_show"),
        F.count_if(s == config.CANCELED).cast("long").alias("n_canceled"),
    )


def department_status_monthly(appointments: DataFrame) -> DataFrame:
    """Appointments per department and month by status, one count column per status."""
    s = norm("appt_status")
    named = [config.COMPLETED, config.CANCELED, config.NO_SHOW, config.LEFT_WITHOUT_BEING_SEEN, config.SCHEDULED]
    cols = ["n_completed", "n_canceled", "n_no_show", "n_left_without_being_seen", "n_scheduled"]
    return appointments.groupBy("department_name", "month_start").agg(
        *[F.count_if(s == v).cast("long").alias(c) for v, c in zip(named, cols)],
        F.count_if(s.isNull() | ~s.isin(named)).cast("long").alias("n_other"),
        F.count(F.lit(1)).cast("long").alias("n_total"),
    )


def no_show_rate_monthly(appointments: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """No-show share of completed plus no-show appointments per specialty and month up to ``as_of``."""
    s = norm("appt_status")
    agg = appointments.filter(F.col("appt_date") <= F.lit(as_of)).groupBy(
        report_label(SPEC).alias(SPEC), "month_start"
    ).agg(
        F.count_if(s == config.COMPLETED).alias("c"),
        F.count_if(s == config.NO_SHOW).alias("n"),
    ).filter((F.col("c") + F.col("n")) > 0)
    return agg.select(
        SPEC, "month_start",
        F.col("c").cast("long").alias("n_completed"),
        F.col("n").cast("long").alias("n_no_show"),
        ratio("n", F.col("c") + F.col("n"), 4, 6).alias("no_show_rate"),
    )


def rolling_12_month_volume(appointments: DataFrame) -> DataFrame:
    """Completed visits per specialty and month with the trailing twelve calendar months' total."""
    monthly = _completed(appointments).groupBy(report_label(SPEC).alias(SPEC), "month_start").agg(
        F.count(F.lit(1)).alias("monthly_visits")
    )
    month_no = F.year("month_start") * 12 + F.month("month_start")
    w = Window.partitionBy(SPEC).orderBy(month_no).rangeBetween(-11, 0)
    return monthly.select(
        SPEC, "month_start",
        F.col("monthly_visits").cast("long"),
        F.when(F.col("month_start").isNotNull(), F.sum("monthly_visits").over(w)).cast("long").alias(
            "rolling_12_visits"),
    )


def return_visit_within_30_days(appointments: DataFrame, days: int = 30) -> DataFrame:
    """Share of completed visits followed by another completed visit of the patient within ``days`` days.

    A visit returns when a later visit (by time) of the same patient has a date
    at most ``days`` after it. Visits are first reduced to (patient, day) with the
    day's latest time; a range window over those days gives, per day D, the
    latest visit time among days up to D + ``days``, and a visit returns when
    that time is later than its own. No pairs of visits are formed.
    """
    visits = _completed(appointments).filter(F.col("mrn").isNotNull()).select(
        "mrn", "appt_date", "appt_time", report_label(SPEC).alias(SPEC), "month_start"
    )
    daily = visits.filter(F.col("appt_date").isNotNull()).groupBy("mrn", "appt_date").agg(
        F.max("appt_time").alias("day_latest")
    )
    reach = Window.partitionBy("mrn").orderBy(F.unix_date("appt_date")).rangeBetween(Window.unboundedPreceding, days)
    horizon = daily.select("mrn", "appt_date", F.max("day_latest").over(reach).alias("latest_within"))
    flagged = visits.join(horizon, ["mrn", "appt_date"], "left").withColumn(
        "returned", F.coalesce(F.col("latest_within") > F.col("appt_time"), F.lit(False))
    )
    agg = flagged.groupBy(SPEC, "month_start").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.count_if("returned").alias("n_returned"),
    )
    return agg.select(
        SPEC, "month_start",
        F.col("n_visits").cast("long"),
        F.col("n_returned").cast("long"),
        ratio("n_returned", "n_visits", 4, 6).alias("return_rate"),
    )


def patient_encounter_summary(appointments: DataFrame) -> DataFrame:
    """Per patient: appointments by outcome, first and last completed visit, specialties seen."""
    s = norm("appt_status")
    done = s == config.COMPLETED
    return appointments.filter(F.col("mrn").isNotNull()).groupBy("mrn").agg(
        F.count(F.lit(1)).cast("long").alias("n_appointments"),
        F.count_if(done).cast("long").alias("n_completed"),
        F.count_if(s == config.CANCELED).cast("long").alias("n_canceled"),
        F.count_if(s == config.NO_SHOW).cast("long").alias("n_no_show"),
        F.min(F.when(done, F.col("appt_date"))).alias("first_completed_date"),
        F.max(F.when(done, F.col("appt_date"))).alias("last_completed_date"),
        F.count_distinct(F.when(done, report_label(SPEC))).cast("long").alias("n_specialties"),
    )


def first_specialty_visit(appointments: DataFrame) -> DataFrame:
    """Earliest completed visit (ties to the smaller csn) of each patient in each specialty."""
    kept = _completed(appointments).filter(F.col("mrn").isNotNull() & F.col(SPEC).isNotNull())
    first = kept.groupBy("mrn", report_label(SPEC).alias(SPEC)).agg(
        F.min(F.struct(F.col("appt_time").isNull().alias("k"), "appt_time", "csn", "department_name")).alias("f")
    )
    return first.select("mrn", SPEC, F.col("f.csn").alias("csn"), F.col("f.appt_time").alias("appt_time"),
                        F.col("f.department_name").alias("department_name"))


def department_monthly_wait(appointments: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of booking lead days per department and month."""
    lead = read_int("days_to_appt")
    return appointments.groupBy("department_name", "month_start").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count(lead).cast("long").alias("n_with_lead"),
        F.percentile(lead, 0.5).cast("double").alias("median_lead"),
        F.percentile(lead, 0.9).cast("double").alias("p90_lead"),
    )


def age_at_visit(appointments: DataFrame, patients: DataFrame) -> DataFrame:
    """Patient age in completed years on each appointment day (Feb 29 birthdays reached on Mar 1)."""
    people = patients.filter(F.col("birth_date").isNotNull()).select("mrn", "birth_date")
    return appointments.select("csn", "mrn", "appt_date").join(people, "mrn").select(
        "csn", "mrn", "birth_date", "appt_date", age_in_years("birth_date", "appt_date").alias("age_years")
    )


AGE_BANDS = ((0, 17, "0-17"), (18, 34, "18-34"), (35, 49, "35-49"), (50, 64, "50-64"))


def patient_age_band_visits(appointments: DataFrame, patients: DataFrame) -> DataFrame:
    """Completed visits per specialty and age band at the visit; unknown or negative ages form 'unknown'."""
    people = patients.select("mrn", "birth_date")
    visits = _completed(appointments).select("mrn", "appt_date", report_label(SPEC).alias(SPEC))
    joined = spread_left_join(visits, people, "mrn")
    age = age_in_years("birth_date", "appt_date")
    band = F.when(age.isNull() | (age < 0), "unknown")
    for lo, hi, label in AGE_BANDS:
        band = band.when(age <= hi, label)
    band = band.otherwise("65+")
    return joined.groupBy(SPEC, band.alias("age_band")).agg(F.count(F.lit(1)).cast("long").alias("n_visits"))


def business_days_booking_lead(appointments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Business days from booking to appointment, counting the appointment day and not."""
    base = appointments.select(F.col("csn").cast("long"), "appt_made_date", "appt_time")
    inc = business_days_between(base, calendar, "appt_made_date", "appt_time", "inc", out="lead_business_days_inc")
    both = business_days_between(inc, calendar, "appt_made_date", "appt_time", "exc",
                                 out="lead_business_days_exc")
    return both.select("csn", "appt_made_date", "appt_time", "lead_business_days_inc", "lead_business_days_exc")


def provider_no_show_rate(appointments: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """No-show share per visit provider and fiscal quarter, over outcomes up to ``as_of``.

    fiscal_quarter = 1 + (fiscal period - 1) / 3, the period being the month of fiscal_yearmonth.
    """
    s = norm("appt_status")
    quarter = ((F.month("fiscal_yearmonth") - 1) / 3).cast("int") + 1
    agg = appointments.filter(
        (F.col("appt_date") <= F.lit(as_of)) & F.col("visit_prov_id").isNotNull()
        & s.isin(config.COMPLETED, config.NO_SHOW)
    ).groupBy("visit_prov_id", "fiscal_year", quarter.alias("fiscal_quarter")).agg(
        F.count_if(s == config.COMPLETED).alias("c"),
        F.count_if(s == config.NO_SHOW).alias("n"),
    )
    return agg.select(
        "visit_prov_id", F.col("fiscal_year").cast("int"), F.col("fiscal_quarter").cast("int"),
        F.col("c").cast("long").alias("n_completed"), F.col("n").cast("long").alias("n_no_show"),
        ratio("n", F.col("c") + F.col("n"), 4, 6).alias("no_show_rate"),
    )
