"""New-patient access: billed visit encounters classed new or follow-up, and monthly access metrics.

Charges are reduced to one row per encounter before any join: a ``min`` over a
struct whose fields encode the preference (new-patient code first, then the
smaller code, then the smaller procedure name, nulls last). That reduction is a
partial aggregate, so an encounter with very many charge lines is combined
map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicframe import config
from clinicframe.functions.decimals import ratio
from clinicframe.functions.text import read_int
from clinicframe.operators.calendar import business_days_between

NEW = "new_patient"
FOLLOW = "follow_up"


def classify_visit_codes(charges: DataFrame, new_codes=config.NEW_PATIENT_CODES,
                         follow_codes=config.FOLLOW_UP_CODES) -> DataFrame:
    """Charges whose trimmed code is a visit code, labelled ``patient_status``."""
    code = F.rtrim("cpt_code")
    return (
        charges.withColumn("cpt_code", code)
        .filter(F.col("cpt_code").isin(list(new_codes) + list(follow_codes)))
        .withColumn("patient_status", F.when(F.col("cpt_code").isin(list(new_codes)), NEW).otherwise(FOLLOW))
    )


def eligible_encounters(appointments: DataFrame, charges: DataFrame, procedures: DataFrame,
                        calendar: DataFrame, after_year: int = 2021,
                        threshold: int = config.WAIT_THRESHOLD_DAYS) -> DataFrame:
    """One row per billed visit encounter serviced after ``after_year``, classed by its visit code.

    The appointment and calendar joins are inner; appointment status is not
    filtered. ``appt_tat`` buckets the booking lead (a null or unreadable lead
    counts as within the threshold).
    """
    import datetime as dt

    first_day = dt.date(after_year + 1, 1, 1)
    visit_charges = classify_visit_codes(
        charges.select("pat_enc_csn_id", "cpt_code", "proc_id", "orig_service_date")
        .filter(F.col("orig_service_date") >= F.lit(first_day))
    )
    named = visit_charges.join(
        procedures.select("proc_id", F.col("proc_name").alias("procedure")), "proc_id", "left"
    )
    best = named.groupBy("pat_enc_csn_id").agg(
        F.min(F.struct(
            (F.col("patient_status") != NEW).alias("k0"),
            F.col("cpt_code").alias("cpt_code"),
            F.col("procedure").isNull().alias("k2"),
            F.col("procedure").alias("procedure"),
            F.col("patient_status").alias("patient_status"),
        )).alias("b")
    ).select("pat_enc_csn_id", "b.patient_status", "b.cpt_code", "b.procedure")

    appts = appointments.select(
        F.col("csn").alias("pat_enc_csn_id"), "mrn", "department_name", "activity_name", "subdivision_name",
        "provider_specialty", "appt_made_date", "appt_time", "appt_date", "days_to_appt",
    )
    cal = F.broadcast(calendar.select(
        F.col("date").alias("appt_date"),
        F.col("month_start").alias("cal_month_start"),
        F.col("calendar_year").alias("cal_year"),
        F.col("calendar_quarter_of_year").alias("cal_quarter"),
    ))
    joined = best.join(appts, "pat_enc_csn_id", "inner").join(cal, "appt_date", "inner")
    lead = read_int("days_to_appt")
    return joined.select(
        F.col("pat_enc_csn_id").cast("long").alias("pat_enc_csn_id"),
        "mrn", "patient_status", "cpt_code", "procedure", "department_name", "activity_name",
        "subdivision_name", "provider_specialty",
        F.col("cal_month_start").alias("month_start"),
        F.year("appt_time").alias("calendar_year"),
        F.concat(F.col("cal_year").cast("string"), F.lit("_Q"), F.col("cal_quarter").cast("string")).alias(
            "year_quarter"),
        "appt_made_date", "appt_time", "appt_date",
        F.date_format("cal_month_start", "yyyy_MM").alias("year_month"),
        "days_to_appt",
        F.when(lead > threshold, config.OVER_LABEL).otherwise(config.WITHIN_LABEL).alias("appt_tat"),
    )


def access_monthly(encounters: DataFrame) -> DataFrame:
    """Monthly new-patient access from eligible encounters, for months with a new patient.

    Empty buckets are null rather than 0, which makes their totals and ratios null.
    """
    is_new = F.col("patient_status") == NEW
    agg = encounters.groupBy("year_month").agg(
        F.min("month_start").alias("month_end"),
        F.count_if(is_new & (F.col("appt_tat") == config.WITHIN_LABEL)).alias("w"),
        F.count_if(is_new & (F.col("appt_tat") == config.OVER_LABEL)).alias("o"),
        F.count_if(is_new).alias("n"),
        F.count_if(F.col("patient_status") == FOLLOW).alias("f"),
        F.percentile(F.when(is_new, read_int("days_to_appt")), 0.5).alias("median_new_pt_days_to_appt"),
    ).filter(F.col("n") > 0)
    w, o, n, f = (F.nullif(F.col(c), F.lit(0)) for c in ("w", "o", "n", "f"))
    return agg.select(
        "year_month",
        "month_end",
        w.cast("long").alias("within_10"),
        o.cast("long").alias("over_10"),
        (w + o).cast("long").alias("new_pt_total"),
        ratio(w, w + o, 3, 5).alias("new_pt_within_ten"),
        n.cast("long").alias("new_patient"),
        f.cast("long").alias("follow_up"),
        (n + f).cast("long").alias("pt_total"),
        ratio(n, n + f, 3, 5).alias("new_pt_ratio"),
        F.col("median_new_pt_days_to_appt").cast("double"),
    )


def new_patient_access_by(encounters: DataFrame, group: str) -> DataFrame:
    """New-patient count, share seen within the threshold and median wait per month and value of ``group``."""
    new = encounters.filter(F.col("patient_status") == NEW)
    agg = new.groupBy("year_month", group).agg(
        F.count(F.lit(1)).alias("new_patients"),
        F.count_if(F.col("appt_tat") == config.WITHIN_LABEL).alias("within_10"),
        F.percentile(read_int("days_to_appt"), 0.5).alias("median_days_to_appt"),
    )
    return agg.select(
        "year_month", group,
        F.col("new_patients").cast("long"),
        F.col("within_10").cast("long"),
        ratio("within_10", "new_patients", 3, 5).alias("share_within_10"),
        F.col("median_days_to_appt").cast("double"),
    )


def new_patient_business_day_wait(encounters: DataFrame, calendar: DataFrame) -> DataFrame:
    """Median and largest business days from booking to visit (end day counted) per month, new patients."""
    new = encounters.filter(F.col("patient_status") == NEW).select("year_month", "appt_made_date", "appt_time")
    waits = business_days_between(new, calendar, "appt_made_date", "appt_time", "inc", out="wait")
    return waits.groupBy("year_month").agg(
        F.count(F.lit(1)).cast("long").alias("new_patients"),
        F.count("wait").cast("long").alias("n_with_wait"),
        F.percentile("wait", 0.5).cast("double").alias("median_business_days"),
        F.max("wait").cast("int").alias("max_business_days"),
    )


def approx_wait_quantiles(encounters: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of readable new-patient waits per month.

    ``percentile_approx`` keeps a bounded-size summary per group (rank error at
    most n / accuracy), so a month of any size aggregates in fixed memory.
    """
    lead = read_int("days_to_appt")
    new = encounters.filter((F.col("patient_status") == NEW) & lead.isNotNull()).select(
        "year_month", lead.alias("wait")
    )
    agg = new.groupBy("year_month").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("wait", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("year_month", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
