"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import duckdb
import pytest

from clinicframe import jobs

from compare import duckdb_rows
from warehouse_dirs import scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_patients_within_tolerance(spark, scale):
    base = scale_dir(scale)
    _, exact = duckdb_rows(base, """
        SELECT upper(rtrim(dept_specialty_name)), month_start, count(*), count(DISTINCT mrn)
        FROM appointments GROUP BY ALL""")
    want = {(s, m): (n, d) for s, m, n, d in exact}
    got = {(r.dept_specialty_name, r.month_start): (r.n_rows, r.approx_patients)
           for r in jobs.approx_distinct_patients_monthly(spark, base).collect()}
    assert set(got) == set(want)
    for k, (n, d) in want.items():
        gn, gd = got[k]
        assert gn == n
        assert abs(gd - d) <= (2 if d < 40 else 0.05 * d), (k, gd, d)


def test_approx_wait_quantiles_rank_tolerance(spark):
    base = scale_dir("sf0.1")
    enc = jobs.eligible_encounters(spark, base)
    waits: dict[str, list[int]] = {}
    for r in enc.filter("patient_status = 'new_patient'").select("year_month", "days_to_appt").collect():
        t = (r.days_to_appt or "").strip()
        if t.lstrip("+-").isdigit():
            waits.setdefault(r.year_month, []).append(int(t))
    got = {r.year_month: r for r in jobs.approx_new_patient_wait_quantiles(spark, base).collect()}
    assert set(got) == set(waits)
    for ym, vals in waits.items():
        vals.sort()
        n = len(vals)
        r = got[ym]
        assert r.n == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= tol + 1, (ym, q, v)


def test_top_codes_cover_heavy_hitters(spark):
    base = scale_dir("sf0.1")
    con = duckdb.connect()
    exact = con.execute(f"""
        WITH l AS (SELECT DISTINCT ON (charge_line_id) * FROM read_parquet('{base}/charges.parquet')
                   WHERE orig_service_date IS NOT NULL AND cpt_code IS NOT NULL)
        SELECT year(orig_service_date)::INT, rtrim(cpt_code), count(*) FROM l GROUP BY ALL""").fetchall()
    by_year: dict[int, dict[str, int]] = {}
    for y, c, n in exact:
        by_year.setdefault(y, {})[c] = n
    got: dict[int, dict[str, int]] = {}
    for r in jobs.approx_top_cpt_codes(spark, base).collect():
        assert r.cpt_code not in got.setdefault(r.service_year, {})
        got[r.service_year][r.cpt_code] = r.approx_lines
    for y, counts in by_year.items():
        total = sum(counts.values())
        tenth = sorted(counts.values(), reverse=True)[:10][-1]
        assert len(got[y]) <= 10
        for c, est in got[y].items():
            assert abs(est - counts[c]) <= 0.005 * total
        for c, n in counts.items():
            if n > tenth + 0.01 * total:
                assert c in got[y]
