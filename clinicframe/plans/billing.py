"""Charge (billing line) reports.

Charge lines can be repeated exactly; reports that count lines first take one
row per ``charge_line_id`` (a partial aggregate on the line id), then aggregate
by their own key with map-side combine, so a very busy encounter or code is
never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicframe import config
from clinicframe.functions.text import norm_eq
from clinicframe.operators.joins import spread_left_join


def distinct_lines(charges: DataFrame) -> DataFrame:
    """One row per charge_line_id (rows sharing an id are copies)."""
    return charges.dropDuplicates(["charge_line_id"])


def encounter_charge_totals(charges: DataFrame) -> DataFrame:
    """Lines, amount, units, distinct codes and first service date per encounter."""
    return distinct_lines(charges).groupBy("pat_enc_csn_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.sum("charge_amount").cast("decimal(22,2)").alias("total_amount"),
        F.sum("units").cast("long").alias("total_units"),
        F.count_distinct(F.rtrim("cpt_code")).cast("long").alias("n_codes"),
        F.min("orig_service_date").alias("first_service_date"),
    )


def code_class(col: str = "cpt_code"):
    c = F.rtrim(F.col(col))
    return (
        F.when(c.isin(list(config.NEW_PATIENT_CODES)), "new_patient")
        .when(c.isin(list(config.FOLLOW_UP_CODES)), "follow_up")
        .otherwise("other")
    )


def charge_revenue_monthly(charges: DataFrame) -> DataFrame:
    """Lines, encounters and amount per service month and visit-code class."""
    lines = distinct_lines(charges).filter(F.col("orig_service_date").isNotNull())
    return lines.groupBy(F.trunc("orig_service_date", "month").alias("service_month"),
                         code_class().alias("code_class")).agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.count_distinct("pat_enc_csn_id").cast("long").alias("n_encounters"),
        F.sum("charge_amount").cast("decimal(22,2)").alias("total_amount"),
    )


def em_level_distribution(charges: DataFrame, appointments: DataFrame) -> DataFrame:
    """Office E/M code levels 1-5 billed per visit provider and service year."""
    code = F.rtrim("cpt_code")
    lines = distinct_lines(charges).filter(code.isin(list(config.OFFICE_EM_CODES))).select(
        "pat_enc_csn_id", F.substring(code, 5, 1).cast("int").alias("level"),
        F.year("orig_service_date").alias("service_year"),
    )
    provider = appointments.select(F.col("csn").alias("pat_enc_csn_id"), "visit_prov_id")
    joined = spread_left_join(lines, provider, "pat_enc_csn_id")
    counts = [F.count_if(F.col("level") == i).cast("long").alias(f"level_{i}") for i in range(1, 6)]
    return joined.groupBy("visit_prov_id", "service_year").agg(
        *counts, F.count(F.lit(1)).cast("long").alias("n_lines")
    )


def orphan_charges(charges: DataFrame, appointments: DataFrame) -> DataFrame:
    """Charge lines whose encounter is not in the appointment table."""
    known = appointments.select(F.col("csn").alias("pat_enc_csn_id"))
    lines = distinct_lines(charges).select(
        "charge_line_id", "pat_enc_csn_id", "cpt_code", "orig_service_date", "charge_amount")
    return spread_left_join(lines, known, "pat_enc_csn_id", "left_anti").select(*lines.columns)


def charges_missing_procedure(charges: DataFrame, procedures: DataFrame) -> DataFrame:
    """Procedure ids billed but absent from the (small, fixed) procedure catalog, with their volume."""
    lines = distinct_lines(charges).join(procedures.select("proc_id"), "proc_id", "left_anti")
    return lines.groupBy("proc_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.sum("charge_amount").cast("decimal(22,2)").alias("total_amount"),
        F.min("orig_service_date").alias("first_service_date"),
    )


def duplicate_charge_lines(charges: DataFrame) -> DataFrame:
    """Line ids that occur more than once, with copies and distinct versions."""
    versions = charges.groupBy(*charges.columns).agg(F.count(F.lit(1)).alias("n"))
    return versions.groupBy("charge_line_id").agg(
        F.sum("n").cast("long").alias("n_copies"),
        F.count(F.lit(1)).cast("long").alias("n_variants"),
    ).filter(F.col("n_copies") > 1)


def unbilled_completed_encounters(appointments: DataFrame, charges: DataFrame,
                                  as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Completed visits up to ``as_of`` without a visit-level charge code, with their other line count."""
    visit_codes = list(config.NEW_PATIENT_CODES) + list(config.FOLLOW_UP_CODES)
    per_enc = charges.groupBy(F.col("pat_enc_csn_id").alias("csn")).agg(
        F.count_distinct("charge_line_id").alias("n_other_lines"),
        F.max(F.rtrim("cpt_code").isin(visit_codes)).alias("has_visit_code"),
    )
    visits = appointments.filter(norm_eq("appt_status", config.COMPLETED) & (F.col("appt_date") <= F.lit(as_of)))
    joined = visits.select("csn", "mrn", "appt_date", "department_name").join(per_enc, "csn", "left")
    return joined.filter(~F.coalesce("has_visit_code", F.lit(False))).select(
        F.col("csn").cast("long"), "mrn", "appt_date", "department_name",
        F.coalesce("n_other_lines", F.lit(0)).cast("long").alias("n_other_lines"),
    )


def top_cpt_codes(charges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most billed codes per service year with their line counts.

    Counts per (year, code) are exact: the number of distinct codes is small,
    so the aggregate is combined map-side and costs no more than a sketch.
    """
    lines = distinct_lines(charges).filter(
        F.col("orig_service_date").isNotNull() & F.col("cpt_code").isNotNull()
    )
    counts = lines.groupBy(F.year("orig_service_date").alias("service_year"),
                           F.rtrim("cpt_code").alias("cpt_code")).agg(F.count(F.lit(1)).alias("approx_lines"))
    w = Window.partitionBy("service_year").orderBy(F.desc("approx_lines"), "cpt_code")
    return (
        counts.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= k)
        .select(F.col("service_year").cast("int"), "cpt_code", F.col("approx_lines").cast("long"))
    )
