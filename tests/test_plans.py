"""Physical plans: no Python row evaluation, no cartesian or nested-loop joins, pruned scans."""

from __future__ import annotations

import pytest

from clinicframe import jobs

from warehouse_dirs import scale_dir

REPORTS = [
    "kpi_history", "kpi_current", "eligible_encounters", "access_monthly", "business_days_booking_lead",
    "unassigned_patients", "unassigned_patient_days", "unassigned_daily_census", "order_set_usage",
    "visits_by_year", "return_visit_within_30_days", "encounter_charge_totals", "vital_signs_parse",
    "age_at_visit", "pcp_assignment_episodes", "drop_file_profile", "payer_mix_by_fiscal_year",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_stays_in_the_jvm(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, scale_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_kpi_reports_read_appointments_once(spark):
    for name in ("kpi_history", "kpi_current"):
        df = getattr(jobs, name)(spark, scale_dir("sf0.001"))
        df.write.format("noop").mode("overwrite").save()
        final = df._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[0]
        assert final.count("FileScan parquet") == 1, name


def test_scans_prune_columns_and_push_filters(spark):
    plan = jobs.eligible_encounters(spark, scale_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(orig_service_date), GreaterThanOrEqual(orig_service_date,2022-01-01)" in plan
    assert "ReadSchema: struct<pat_enc_csn_id:bigint,cpt_code:string,proc_id:bigint,orig_service_date:date>" in plan
