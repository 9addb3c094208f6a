"""Laws the reports must satisfy on any data: totals partition, shares sum to one, keys are unique."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clinicframe import jobs
from clinicframe.schemas import APPOINTMENT_TEXT_COLUMNS
from clinicframe.sources.tables import read_table

from warehouse_dirs import scale_dir

SCALES = ["sf0.01", "odd"]


def _unique(df, keys):
    return df.groupBy(*keys).count().filter("count > 1").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_status_counts_partition_the_total(spark, scale):
    df = jobs.department_status_monthly(spark, scale_dir(scale))
    parts = sum(F.col(c) for c in ("n_completed", "n_canceled", "n_no_show", "n_left_without_being_seen",
                                   "n_scheduled", "n_other"))
    assert df.filter(parts != F.col("n_total")).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_shares_of_a_year_sum_to_one(spark, scale):
    kpi = jobs.kpi_history(spark, scale_dir(scale))
    sums = kpi.groupBy("fiscal_year", "dept_specialty_name").agg(F.sum("annualized_weighted_avg").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > F.lit(0.0001) * 12).count() == 0
    mix = jobs.payer_mix_by_fiscal_year(spark, scale_dir(scale))
    sums = mix.groupBy("fiscal_year").agg(F.sum("share").alias("s"), F.count(F.lit(1)).alias("n"))
    assert sums.filter(F.abs(F.col("s") - 1) > F.lit(0.00005) * F.col("n")).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_load_log_and_change_capture_agree(spark, scale):
    base = scale_dir(scale)
    store = jobs.run_appointment_ingest(spark, base)
    table, log, changes = store.table(), store.log(), store.changes()
    assert log.agg(F.sum("rows_inserted")).first()[0] == table.count()
    per_file = changes.groupBy("file_name").agg(
        F.nullif(F.count_if(F.col("action") == "INSERT"), F.lit(0)).alias("i"),
        F.nullif(F.count_if(F.col("action") == "UPDATE"), F.lit(0)).alias("u"),
    )
    joined = per_file.join(log, "file_name", "full")
    assert joined.filter(~F.col("i").eqNullSafe(F.col("rows_inserted"))
                         | ~F.col("u").eqNullSafe(F.col("rows_updated"))).count() == 0
    inserts = changes.filter(F.col("action") == "INSERT")
    assert _unique(inserts, ["src_csn"]) and inserts.count() == table.count()
    first = changes.groupBy("src_csn").agg(F.min("file_name").alias("f"))
    assert inserts.join(first, (inserts.src_csn == first.src_csn) & (inserts.file_name != first.f)).count() == 0
    assert _unique(table, ["csn"])


@pytest.mark.parametrize("scale", SCALES)
def test_cleaned_text_keeps_rows_and_has_no_null_text(spark, scale):
    base = scale_dir(scale)
    df = jobs.clean_appointment_text(spark, base)
    assert df.count() == read_table(spark, base, "appointment_drops").count()
    any_null_text = None
    for c in APPOINTMENT_TEXT_COLUMNS:
        cond = F.upper(F.rtrim(F.col(c))) == "NULL"
        any_null_text = cond if any_null_text is None else any_null_text | cond
    assert df.filter(any_null_text).count() == 0


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,keys", [
    ("eligible_encounters", ["pat_enc_csn_id"]),
    ("access_monthly", ["year_month"]),
    ("kpi_current", ["month_start", "dept_specialty_name"]),
    ("pcp_latest_snapshot", ["pat_mrn_id"]),
    ("first_specialty_visit", ["mrn", "dept_specialty_name"]),
    ("encounter_status_timeline", ["csn"]),
    ("visits_by_year", ["mrn"]),
    ("top_protocols_by_subdivision", ["subdivision_name", "protocol_rank"]),
])
def test_report_keys_are_unique(spark, scale, name, keys):
    assert _unique(getattr(jobs, name)(spark, scale_dir(scale)), keys)
