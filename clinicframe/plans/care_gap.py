"""Primary-care gap cohorts: patients seen without a real PCP, their unassigned days and census.

The forward as-of lookup (first real-PCP appointment after the last unassigned
visit) first reduces appointments to one row per (patient, day) with a ``min``
over (time, csn, provider) structs. A patient's rows are thereby bounded by the
number of days, so even a placeholder patient holding a large share of all
appointments joins and aggregates without one oversized task.

The daily census does not expand intervals: each patient's unassigned days form
one interval, so the count of patients per day is a running sum of +1 / -1
events over the (small, fixed) calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicframe import config
from clinicframe.functions.dates import age_in_years
from clinicframe.functions.text import norm_eq, norm_in
from clinicframe.operators.calendar import expand_to_days


def lookback_start(as_of: dt.date, months: int = 36) -> dt.date:
    """First day of the month ``months`` months before ``as_of``."""
    y, m = divmod(as_of.year * 12 + (as_of.month - 1) - months, 12)
    return dt.date(y, m + 1, 1)


def _placeholder(col: str):
    c = F.rtrim(F.col(col))
    return c.isNull() | c.isin(list(config.PLACEHOLDER_PCP_IDS))


def unassigned_patients(appointments: DataFrame, pcp_snapshot: DataFrame, patients: DataFrame,
                        nurse_only: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF,
                        lookback_months: int = 36) -> DataFrame:
    """Patients with completed primary-care visits without a real PCP since the lookback start.

    For each: first and last such visit; the PCP later assigned (snapshot first,
    else the first later appointment with a real PCP) and when (appointment
    first, else the snapshot date); whether the patient had only nurse visits;
    age at ``as_of``. Matching snapshot and nurse-only rows multiply the output.
    """
    start = lookback_start(as_of, lookback_months)
    cohort = (
        appointments
        .filter(
            norm_eq("appt_status", config.COMPLETED)
            & F.col("mrn").isNotNull()
            & _placeholder("pcp_prov_id")
            & norm_in("dept_specialty_name", config.PRIMARY_CARE_SPECIALTIES)
            & (F.col("appt_date") >= F.lit(start))
        )
        .groupBy("mrn")
        .agg(F.min("appt_date").alias("earliest_no_pcp_appt_date"),
             F.max("appt_date").alias("latest_no_pcp_appt_date"))
    )

    real_daily = (
        appointments
        .filter(F.col("mrn").isNotNull() & ~_placeholder("pcp_prov_id") & (F.col("appt_date") > F.lit(start)))
        .groupBy("mrn", "appt_date")
        .agg(F.min(F.struct(
            F.col("appt_time").isNull().alias("k0"), "appt_time", "csn", "pcp_prov_id", "pcp_name", "appt_date"
        )).alias("first_of_day"))
        .withColumnRenamed("appt_date", "r_date")
    )
    resolution = (
        cohort.select("mrn", "latest_no_pcp_appt_date")
        .join(real_daily, "mrn")
        .filter(F.col("r_date") > F.col("latest_no_pcp_appt_date"))
        .groupBy("mrn")
        .agg(F.min("first_of_day").alias("r"))
        .select("mrn", F.col("r.pcp_prov_id").alias("res_pcp_prov_id"),
                F.col("r.pcp_name").alias("res_pcp_name"), F.col("r.appt_date").alias("res_date"))
    )
    snap = pcp_snapshot.filter(norm_eq("pcp_status", "has pcp")).select(
        F.col("pat_mrn_id").alias("mrn"),
        F.col("cur_pcp_prov_id").alias("snap_pcp_prov_id"),
        F.col("pcp_name").alias("snap_pcp_name"),
        F.col("pcp_report_date").alias("snap_date"),
    )
    nurse = nurse_only.select("mrn", F.lit("Yes").alias("only_nurse_encs"))
    people = patients.select("mrn", "birth_date")
    out = (
        cohort.join(resolution, "mrn", "left")
        .join(snap, "mrn", "left")
        .join(nurse, "mrn", "left")
        .join(people, "mrn", "inner")
    )
    return out.select(
        "mrn",
        "earliest_no_pcp_appt_date",
        "latest_no_pcp_appt_date",
        F.coalesce("only_nurse_encs", F.lit("No")).alias("only_nurse_encs"),
        F.coalesce("snap_pcp_prov_id", "res_pcp_prov_id").alias("pcp_prov_id"),
        F.coalesce("snap_pcp_name", "res_pcp_name").alias("pcp_name"),
        F.coalesce("res_date", "snap_date").alias("pcp_update_date"),
        age_in_years("birth_date", F.lit(as_of)).alias("current_pt_age"),
    )


def _interval_end(unassigned: DataFrame, as_of: dt.date):
    return F.least(F.col("pcp_update_date"), F.lit(as_of))


def unassigned_patient_days(unassigned: DataFrame, calendar: DataFrame,
                            as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """(date, mrn) for each calendar day from the first unassigned visit to assignment or ``as_of``.

    An empty range gives one row with a null date.
    """
    rows = unassigned.select("mrn", "earliest_no_pcp_appt_date", _interval_end(unassigned, as_of).alias("end"))
    days = expand_to_days(rows, calendar, "earliest_no_pcp_appt_date", "end", out="date")
    return days.select("date", "mrn")


def unassigned_daily_census(unassigned: DataFrame, calendar: DataFrame,
                            as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Distinct patients without a PCP on each calendar day (days with none give no row).

    A patient's rows share the start date, so their union of days is one
    interval ending at the latest end; the census is a running sum of interval
    starts and ends over the calendar.
    """
    lo_b = calendar.agg(F.min("date")).scalar()
    hi_b = calendar.agg(F.max("date")).scalar()
    per_patient = (
        unassigned.select("mrn", F.col("earliest_no_pcp_appt_date").alias("s"),
                          _interval_end(unassigned, as_of).alias("e"))
        .withColumn("s", F.greatest("s", lo_b))
        .withColumn("e", F.least("e", hi_b))
        .filter(F.col("s") <= F.col("e"))
        .groupBy("mrn").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    )
    events = per_patient.select(F.col("s").alias("day"), F.lit(1).alias("delta")).unionByName(
        per_patient.select(F.date_add("e", 1).alias("day"), F.lit(-1).alias("delta"))
    )
    # A start or end on a day that the calendar lacks still counts for the days after it.
    days = events.withColumn("listed", F.lit(False)).unionByName(
        calendar.select(F.col("date").alias("day"), F.lit(0).alias("delta"), F.lit(True).alias("listed"))
    ).groupBy("day").agg(F.sum("delta").alias("delta"), F.max("listed").alias("listed"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    census = days.select(F.col("day").alias("date"), "listed", F.sum("delta").over(w).alias("n"))
    return census.filter(F.col("listed") & (F.col("n") > 0)).select("date", F.col("n").cast("long").alias("n_patients"))


def pcp_gap_closure_rate(unassigned: DataFrame) -> DataFrame:
    """Per month of last unassigned visit: patients, how many were assigned later, median days to assignment."""
    per_patient = unassigned.groupBy("mrn").agg(
        F.max("latest_no_pcp_appt_date").alias("latest"),
        F.min("pcp_update_date").alias("updated"),
    )
    return per_patient.groupBy(F.trunc("latest", "month").alias("month_start")).agg(
        F.count(F.lit(1)).cast("long").alias("n_patients"),
        F.count("updated").cast("long").alias("n_assigned"),
        F.percentile(F.date_diff("updated", "latest"), 0.5).cast("double").alias("median_days_to_assignment"),
    )
