"""The visit forecast, checked on a fiscal year that has already happened."""

from __future__ import annotations

from pyspark.sql import functions as F

from clinicframe.functions.text import norm_eq, report_label
from clinicframe.plans.forecast import visit_volume_forecast
from clinicframe.sources.tables import read_table

from warehouse_dirs import scale_dir


def test_held_out_year_beats_last_year_baseline(spark):
    appts = read_table(spark, scale_dir("sf0.1"), "appointments")
    fc = {(r.dept_specialty_name, r.fiscal_period): r.forecast_visits
          for r in visit_volume_forecast(appts, last_full_year=2024).collect()}
    done = appts.filter(norm_eq("appt_status", "completed"))
    counts = done.groupBy(report_label("dept_specialty_name").alias("s"), "fiscal_year",
                          F.month("fiscal_yearmonth").alias("p")).count().collect()
    actual = {(r.s, r.p): r["count"] for r in counts if r.fiscal_year == 2025}
    last = {(r.s, r.p): r["count"] for r in counts if r.fiscal_year == 2024}
    keys = [k for k in actual if k[0] is not None]
    assert keys and all(k in fc for k in keys)
    err = sum(abs(fc[k] - actual[k]) for k in keys)
    naive = sum(abs(last.get(k, 0) - actual[k]) for k in keys)
    assert err <= naive, (err, naive)
    assert abs(sum(fc[k] for k in keys) - sum(actual[k] for k in keys)) <= 0.1 * sum(actual[k] for k in keys)
