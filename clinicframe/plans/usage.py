"""Order-set usage and patient visit matrices.

Wide tables are built with conditional counts in one aggregate (one column per
listed value) rather than ``pivot``, which would first scan for distinct values
and give null instead of 0 for absent cells.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicframe import config
from clinicframe.functions.text import norm, norm_eq

ORDER_SET_KEYS = (
    "patient_name", "mrn", "pat_enc_csn_id", "auth_md_name", "auth_prov_id", "protocol_name",
    "subdivision_name", "fiscal_period", "fiscal_year", "calendar_month_and_year",
)


def order_set_usage(order_set_events: DataFrame, order_types=config.ORDER_TYPES) -> DataFrame:
    """Orders with a description, by type, per encounter and order set; one count column per listed type."""
    t = norm("order_type")
    described = F.col("order_description").isNotNull()
    counts = [
        F.count_if(described & (t == F.lit(label.lower()))).cast("long").alias(column)
        for label, column in order_types
    ]
    return order_set_events.groupBy(*ORDER_SET_KEYS).agg(*counts)


def order_type_monthly(order_set_events: DataFrame, order_types=config.ORDER_TYPES) -> DataFrame:
    """Distinct orders per fiscal month by type, with the remaining types and the total."""
    orders = order_set_events.dropDuplicates(["order_id"])
    t = norm("order_type")
    listed = [label.lower() for label, _ in order_types]
    counts = [F.count_if(t == F.lit(label.lower())).cast("long").alias(column) for label, column in order_types]
    return orders.groupBy("fiscal_year", "fiscal_period").agg(
        *counts,
        F.count_if(t.isNull() | ~t.isin(listed)).cast("long").alias("other_types"),
        F.count(F.lit(1)).cast("long").alias("n_orders"),
    )


def protocol_usage_by_provider(order_set_events: DataFrame) -> DataFrame:
    """Encounters, orders, patients and date range per ordering provider and protocol."""
    orders = order_set_events.filter(F.col("auth_prov_id").isNotNull()).dropDuplicates(["order_id"])
    return orders.groupBy("auth_prov_id", "protocol_name").agg(
        F.count_distinct("pat_enc_csn_id").cast("long").alias("n_encounters"),
        F.count(F.lit(1)).cast("long").alias("n_orders"),
        F.count_distinct("mrn").cast("long").alias("n_patients"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def top_protocols_by_subdivision(order_set_events: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` protocols with most distinct encounters in each subdivision (ties by name, nulls last)."""
    per = (
        order_set_events.filter(F.col("subdivision_name").isNotNull())
        .select("subdivision_name", "protocol_name", "pat_enc_csn_id")
        .distinct()
        .groupBy("subdivision_name", "protocol_name")
        .agg(F.count(F.lit(1)).alias("n_encounters"))
    )
    w = Window.partitionBy("subdivision_name").orderBy(
        F.desc("n_encounters"), F.asc_nulls_last("protocol_name")
    )
    return (
        per.withColumn("protocol_rank", F.row_number().over(w))
        .filter(F.col("protocol_rank") <= k)
        .select("subdivision_name", F.col("protocol_rank").cast("int"), "protocol_name",
                F.col("n_encounters").cast("long"))
    )


def visits_by_year(appointments: DataFrame, years=(2021, 2022, 2023, 2024), after_year: int = 2020) -> DataFrame:
    """Patient-by-year matrix of completed visits; each cell is the count with the busiest provider that year."""
    kept = appointments.filter(
        norm_eq("appt_status", config.COMPLETED)
        & F.col("mrn").isNotNull()
        & F.col("visit_prov_id").isNotNull()
        & (F.length(F.rtrim("visit_prov_id")) < 7)
        & (F.col("appt_date") >= F.lit(dt.date(after_year + 1, 1, 1)))
    )
    per_provider = kept.groupBy(
        "mrn", "visit_prov_id", "visit_provider_name", F.year("appt_date").alias("year")
    ).agg(F.count(F.lit(1)).alias("n"))
    cells = [F.max(F.when(F.col("year") == y, F.col("n"))).cast("long").alias(f"y{y}") for y in years]
    return per_provider.groupBy("mrn").agg(*cells)


def patient_yearly_visits(appointments: DataFrame) -> DataFrame:
    """Completed visits and distinct visit providers per patient and calendar year."""
    kept = appointments.filter(norm_eq("appt_status", config.COMPLETED) & F.col("mrn").isNotNull())
    return kept.groupBy("mrn", F.year("appt_date").alias("calendar_year")).agg(
        F.count(F.lit(1)).cast("long").alias("n_visits"),
        F.count_distinct("visit_prov_id").cast("long").alias("n_providers"),
    )
