"""The command line lists reports and writes one report as Parquet."""

from __future__ import annotations

from clinicframe.__main__ import main, report_names
from clinicframe.session import new_work_dir

from warehouse_dirs import scale_dir


def test_list_and_run(spark, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "kpi_history" in listed and listed == report_names()
    out = new_work_dir(spark, "cli")
    assert main(["calendar_integrity_check", scale_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == 1
