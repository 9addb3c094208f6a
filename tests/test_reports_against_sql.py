"""Every report that has a SQL formulation must agree with it, on clean and on dirty data."""

from __future__ import annotations

import pytest

from clinicframe import jobs
from clinicframe.plans import sql

from compare import assert_same
from warehouse_dirs import scale_dir

NAMES = sql.available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, scale):
    base = scale_dir(scale)
    df = getattr(jobs, name)(spark, base)
    assert_same(df, base, sql.load(name))
