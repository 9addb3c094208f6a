"""The reporting appointment table derived from the ingested raw appointment table.

Adds the fiscal and calendar columns from the date dimension by the appointment day, the
organisation columns from the department directory and the provider specialty from the
provider directory. What a directory lacks is null. The encounter key becomes a long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_reporting_appointments(table: DataFrame, calendar: DataFrame, departments: DataFrame,
                                 providers: DataFrame) -> DataFrame:
    cal = F.broadcast(calendar.select(
        F.col("date").alias("appt_date"), "month_start", "fiscal_year", "fiscal_period"
    ))
    rows = table.withColumn("appt_date", F.to_date("appt_time"))
    joined = rows.join(cal, "appt_date", "left").join(
        departments.select("department_name", "activity_name", "subdivision_name"), "department_name", "left").join(
        providers.select(F.col("provider_id").alias("visit_prov_id"), "provider_specialty"), "visit_prov_id", "left")
    month = F.coalesce(F.col("month_start"), F.trunc("appt_date", "month"))
    fiscal_month = F.when(
        F.col("fiscal_year").isNotNull() & F.col("fiscal_period").isNotNull(),
        F.make_date(F.col("fiscal_year"), F.col("fiscal_period"), F.lit(1)),
    )
    return joined.select(
        F.when(F.trim("csn").rlike(r"^[0-9]+$"), F.trim("csn").try_cast("long")).alias("csn"),
        "mrn", "appt_status", "dept_specialty_name", "department_name",
        "activity_name", "subdivision_name", "provider_specialty",
        "visit_prov_id", "visit_provider_name", "pcp_prov_id", "pcp_name", "days_to_appt",
        "appt_time", "appt_date", "appt_made_date",
        month.alias("month_start"),
        fiscal_month.alias("fiscal_yearmonth"),
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
    )
