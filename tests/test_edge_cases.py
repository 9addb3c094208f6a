"""Hand-computed cases for the rules that are easy to get wrong (NULLs, rounding, ties, bounds).

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicframe.operators.calendar import business_days_between, expand_to_days
from clinicframe.plans import access, care_gap, kpi, usage
from clinicframe.sources.tables import read_table

from warehouse_dirs import scale_dir

D = dt.date
TS = dt.datetime


def january_2024(spark):
    rows = []
    for day in range(1, 32):
        d = D(2024, 1, day)
        rows.append((d, d.weekday() < 5 and day != 1, D(2024, 1, 1), 2024, 1))
    return spark.createDataFrame(
        rows, "date date, isbusinessday boolean, month_start date, calendar_year int, calendar_quarter_of_year int"
    )


@pytest.mark.parametrize("start,end,mode,expected", [
    (TS(2024, 1, 1), TS(2024, 1, 5), "inc", 4),
    (TS(2024, 1, 1), TS(2024, 1, 5), None, 4),
    (TS(2024, 1, 1), TS(2024, 1, 5), "exc", 3),
    (TS(2024, 1, 1), TS(2024, 1, 5), "exclusive", 3),
    (TS(2024, 1, 6), TS(2024, 1, 7), "inc", 0),
    (TS(2024, 1, 5), TS(2024, 1, 2), "inc", None),
    (TS(2024, 1, 2), TS(2024, 1, 2), "exc", None),
    (TS(2024, 1, 2, 9), TS(2024, 1, 5), "inc", 3),
    (TS(2024, 1, 2), TS(2024, 1, 5, 9), "exc", 4),
    (TS(2024, 1, 2), TS(2024, 1, 5), "foo", None),
    (None, TS(2024, 1, 5), "inc", None),
    (TS(2023, 12, 20), TS(2024, 1, 3), "inc", 2),
    (TS(2024, 3, 1), TS(2024, 3, 5), "inc", None),
])
def test_business_days(spark, start, end, mode, expected):
    df = spark.createDataFrame([(start, end)], "s timestamp_ntz, e timestamp_ntz")
    out = business_days_between(df, january_2024(spark), "s", "e", mode, out="n").first()["n"]
    assert out == expected


def test_business_days_match_brute_force(spark):
    cal = read_table(spark, scale_dir("sf0.001"), "dim_date")
    days = [(r.date, r.isbusinessday) for r in cal.collect()]
    import random
    rnd = random.Random(5)
    cases = []
    for _ in range(400):
        a = TS(2018, 6, 1) + dt.timedelta(minutes=rnd.randrange(0, 11 * 365 * 24 * 60 // 15) * 15)
        b = a + dt.timedelta(minutes=rnd.randrange(-20, 60 * 24 * 40, 30))
        if rnd.random() < 0.3:
            b = TS(b.year, b.month, b.day)
        cases.append((a, b))
    df = spark.createDataFrame(cases, "s timestamp_ntz, e timestamp_ntz")
    inc = business_days_between(df, cal, "s", "e", "inc", out="inc")
    both = business_days_between(inc, cal, "s", "e", "exc", out="exc").collect()

    def brute(s, e, exc):
        hits = [b for d, b in days if TS(d.year, d.month, d.day) >= s and (
            TS(d.year, d.month, d.day) < e if exc else TS(d.year, d.month, d.day) <= e)]
        return sum(hits) if hits else None

    for r in both:
        assert r.inc == brute(r.s, r.e, False), r
        assert r.exc == brute(r.s, r.e, True), r


def test_expand_to_days(spark):
    cal = january_2024(spark)
    df = spark.createDataFrame([
        ("a", D(2024, 1, 2), D(2024, 1, 4)),
        ("b", D(2024, 1, 30), D(2024, 2, 10)),
        ("c", D(2024, 1, 5), D(2024, 1, 2)),
    ], "k string, s date, e date")
    rows = sorted((r.k, r.date) for r in expand_to_days(df, cal, "s", "e").collect())
    assert rows == [("a", D(2024, 1, 2)), ("a", D(2024, 1, 3)), ("a", D(2024, 1, 4)),
                    ("b", D(2024, 1, 30)), ("b", D(2024, 1, 31)), ("c", None)]
    gap = cal.filter(~F.col("date").isin(D(2024, 1, 2), D(2024, 1, 31)))
    rows = sorted((r.k, r.date) for r in expand_to_days(df, gap, "s", "e").collect())
    assert rows == [("a", D(2024, 1, 3)), ("a", D(2024, 1, 4)), ("b", D(2024, 1, 30)), ("c", None)]


APPT_SCHEMA = T.StructType([
    T.StructField("csn", T.LongType()), T.StructField("mrn", T.StringType()),
    T.StructField("appt_status", T.StringType()), T.StructField("dept_specialty_name", T.StringType()),
    T.StructField("department_name", T.StringType()), T.StructField("activity_name", T.StringType()),
    T.StructField("subdivision_name", T.StringType()), T.StructField("provider_specialty", T.StringType()),
    T.StructField("visit_prov_id", T.StringType()), T.StructField("visit_provider_name", T.StringType()),
    T.StructField("pcp_prov_id", T.StringType()), T.StructField("pcp_name", T.StringType()),
    T.StructField("days_to_appt", T.StringType()), T.StructField("appt_time", T.TimestampNTZType()),
    T.StructField("appt_date", T.DateType()), T.StructField("appt_made_date", T.DateType()),
    T.StructField("month_start", T.DateType()), T.StructField("fiscal_yearmonth", T.DateType()),
    T.StructField("fiscal_year", T.IntegerType()),
])


def appointments(spark, rows: list[dict]):
    full = []
    for i, r in enumerate(rows):
        d = r.get("appt_date", D(2024, 1, 10))
        base = {
            "csn": 1000 + i, "mrn": "m1", "appt_status": "Completed", "dept_specialty_name": "FAMILY MEDICINE",
            "appt_time": TS(d.year, d.month, d.day, 9), "appt_date": d, "month_start": d.replace(day=1),
            "fiscal_yearmonth": d.replace(day=1), "fiscal_year": d.year,
        }
        base.update(r)
        full.append(tuple(base.get(f.name) for f in APPT_SCHEMA.fields))
    return spark.createDataFrame(full, APPT_SCHEMA)


def kpi_rows(spark):
    visits = {(2021, 1): 10, (2021, 2): 30, (2022, 1): 20, (2023, 1): 10, (2023, 2): 10, (2023, 4): 5,
              (2024, 1): 8, (2024, 3): 4, (2024, 4): 9}
    rows = []
    for (y, m), n in visits.items():
        rows += [{"appt_date": D(y, m, 10), "dept_specialty_name": "CARDIOLOGY"} for _ in range(n)]
    return appointments(spark, rows)


def test_kpi_history_worked_example(spark):
    out = {(r.month_start.year, r.month_start.month): r for r in kpi.kpi_history(kpi_rows(spark)).collect()}
    assert sorted(out) == [(2021, 1), (2021, 2), (2022, 1), (2023, 1), (2023, 2), (2023, 4)]
    r = out[(2022, 1)]
    assert (r.specialty_monthly_total, r.previous_year_monthly_total, float(r.fiscal_period_variance)) == (20, 10, 1.0)
    assert (r.specialty_fy_total, float(r.avg_monthly_volume), float(r.fiscal_year_variance)) == (20, 1.666667, -0.5)
    r = out[(2023, 1)]
    assert (float(r.fiscal_period_variance), float(r.fiscal_year_variance), float(r.annualized_weighted_avg)) == (
        -0.5, 0.25, 0.4)
    assert out[(2021, 1)].fiscal_year_variance is None and out[(2023, 4)].previous_year_monthly_total is None
    assert float(out[(2021, 1)].avg_monthly_volume) == 3.333333


def test_kpi_current_worked_example(spark):
    out = {(r.month_start.year, r.month_start.month): r for r in kpi.kpi_current(kpi_rows(spark)).collect()}
    assert sorted(out) == [(2024, 1), (2024, 2), (2024, 4)]
    jan, feb, apr = out[(2024, 1)], out[(2024, 2)], out[(2024, 4)]
    assert (float(jan.target_weighted_average), float(jan.fiscal_year_target),
            float(jan.target_average_monthly_volume)) == (0.55, 42.0, 23.1)
    assert (jan.visits, jan.visits_ytd, jan.months_so_far, float(jan.annual_volume_projection)) == (8, 8, 1, 8.0)
    assert float(feb.target_weighted_average) == 0.575 and feb.visits is None and feb.visits_ytd is None
    assert (apr.visits, apr.visits_ytd, apr.months_so_far, float(apr.annual_volume_projection)) == (9, 21, 3, 7.0)


def _charges(spark, rows):
    return spark.createDataFrame(
        [(i, enc, None, code, 1, d, d, 10, 1) for i, (enc, code, d) in enumerate(rows)],
        "charge_line_id long, pat_enc_csn_id long, pat_id string, cpt_code string, proc_id long, "
        "orig_service_date date, post_date date, charge_amount int, units int",
    ).withColumn("charge_amount", F.col("charge_amount").cast("decimal(12,2)"))


def _calendar(spark):
    return read_table(spark, scale_dir("sf0.001"), "dim_date")


def _procs(spark):
    return spark.createDataFrame([(1, "Visit")], "proc_id long, proc_name string")


def test_eligible_encounter_prefers_new_patient_code(spark):
    appts = appointments(spark, [{"csn": 1}, {"csn": 2}, {"csn": 3}])
    ch = _charges(spark, [(1, "99213", D(2024, 1, 10)), (1, "99203 ", D(2024, 1, 10)),
                          (2, "36415", D(2024, 1, 10)), (3, "99213", D(2021, 5, 1))])
    rows = access.eligible_encounters(appts, ch, _procs(spark), _calendar(spark)).collect()
    assert [(r.pat_enc_csn_id, r.patient_status, r.cpt_code, r.year_quarter, r.year_month) for r in rows] == [
        (1, "new_patient", "99203", "2024_Q1", "2024_01")]


def test_wait_buckets_and_access_rates(spark):
    waits = ["10", "11", None, " 2", "5", "12", "20", "x"]
    appts = appointments(spark, [{"csn": i, "days_to_appt": w} for i, w in enumerate(waits)]
                         + [{"csn": 100 + i} for i in range(3)])
    ch = _charges(spark, [(i, "99203", D(2024, 1, 10)) for i in range(len(waits))]
                  + [(100 + i, "99213", D(2024, 1, 10)) for i in range(3)])
    enc = access.eligible_encounters(appts, ch, _procs(spark), _calendar(spark))
    tat = {r.pat_enc_csn_id: r.appt_tat for r in enc.collect()}
    assert (tat[0], tat[1], tat[2], tat[7]) == ("10 or less", "over 10", "10 or less", "10 or less")
    m = access.access_monthly(enc).first()
    assert (m.within_10, m.over_10, m.new_pt_total, m.new_patient, m.follow_up, m.pt_total) == (5, 3, 8, 8, 3, 11)
    assert float(m.new_pt_within_ten) == 0.625 and float(m.new_pt_ratio) == 0.727
    assert m.median_new_pt_days_to_appt == 10.5
    assert m.month_end == D(2024, 1, 1)


def test_access_empty_bucket_gives_nulls(spark):
    appts = appointments(spark, [{"csn": 1, "days_to_appt": "1"}, {"csn": 2, "days_to_appt": "3"}])
    ch = _charges(spark, [(1, "99203", D(2024, 1, 10)), (2, "99204", D(2024, 1, 10))])
    m = access.access_monthly(access.eligible_encounters(appts, ch, _procs(spark), _calendar(spark))).first()
    assert (m.within_10, m.over_10, m.new_pt_total, m.new_pt_within_ten) == (2, None, None, None)
    assert (m.follow_up, m.pt_total, m.new_pt_ratio, m.median_new_pt_days_to_appt) == (None, None, None, 2.0)


def test_follow_up_only_month_gives_no_row(spark):
    appts = appointments(spark, [{"csn": 1}])
    ch = _charges(spark, [(1, "99213", D(2024, 1, 10))])
    assert access.access_monthly(access.eligible_encounters(appts, ch, _procs(spark), _calendar(spark))).count() == 0


def _people(spark, rows):
    return spark.createDataFrame(rows, "mrn string, patient_name string, birth_date date, sex string")


def _snap(spark, rows):
    return spark.createDataFrame(rows, "pat_mrn_id string, cur_pcp_prov_id string, pcp_name string, "
                                       "pcp_status string, pcp_report_date date")


def _nurse(spark, rows):
    return spark.createDataFrame(rows, "mrn string, last_nurse_visit_date date")


def test_unassigned_lookback_resolution_and_age(spark):
    appts = appointments(spark, [
        {"mrn": "p1", "appt_date": D(2021, 5, 31), "pcp_prov_id": None},
        {"mrn": "p1", "appt_date": D(2021, 6, 1), "pcp_prov_id": "55555"},
        {"mrn": "p2", "appt_date": D(2024, 3, 1), "pcp_prov_id": None, "dept_specialty_name": "primary care "},
        {"mrn": "p2", "appt_date": D(2024, 3, 1), "pcp_prov_id": "A", "appt_status": "Scheduled"},
        {"mrn": "p2", "appt_date": D(2024, 3, 5), "pcp_prov_id": "B", "pcp_name": "Dr B", "appt_status": "Canceled",
         "dept_specialty_name": "CARDIOLOGY"},
        {"mrn": "p2", "appt_date": D(2024, 3, 5), "pcp_prov_id": "C2", "appt_status": "Canceled",
         "appt_time": TS(2024, 3, 5, 11)},
    ])
    snap = _snap(spark, [("p2", "C", "Dr C", "has pcp", D(2024, 4, 1)), ("p2", "Z", "Dr Z", "no pcp", D(2024, 4, 2))])
    people = _people(spark, [("p1", "x", D(2020, 2, 29), "F"), ("p2", "y", D(1990, 6, 16), "M")])
    out = care_gap.unassigned_patients(appts, snap, people, _nurse(spark, [("p2", D(2024, 1, 1))]),
                                       as_of=D(2024, 6, 15)).collect()
    by = {r.mrn: r for r in out}
    assert by["p1"].earliest_no_pcp_appt_date == D(2021, 6, 1) and by["p1"].current_pt_age == 4
    p2 = by["p2"]
    assert (p2.pcp_prov_id, p2.pcp_name, p2.pcp_update_date, p2.only_nurse_encs, p2.current_pt_age) == (
        "C", "Dr C", D(2024, 3, 5), "Yes", 33)


def test_age_on_feb_29_birthday(spark):
    from clinicframe.functions.dates import age_in_years
    df = spark.createDataFrame([(D(2020, 2, 29), D(2023, 2, 28)), (D(2020, 2, 29), D(2023, 3, 1))], "b date, d date")
    assert [r.a for r in df.select(age_in_years("b", "d").alias("a")).collect()] == [2, 3]


def test_unassigned_days_and_census(spark):
    cal = _calendar(spark)
    un = spark.createDataFrame([
        ("a", D(2024, 1, 2), D(2024, 1, 2), D(2024, 1, 4)),
        ("b", D(2025, 10, 30), D(2025, 10, 30), None),
        ("b", D(2025, 10, 30), D(2025, 10, 30), D(2025, 12, 1)),
        ("c", D(2024, 1, 5), D(2024, 1, 5), D(2024, 1, 2)),
    ], "mrn string, earliest_no_pcp_appt_date date, latest_no_pcp_appt_date date, pcp_update_date date")
    days = sorted((r.mrn, r.date) for r in care_gap.unassigned_patient_days(un, cal).collect())
    assert days == [("a", D(2024, 1, 2)), ("a", D(2024, 1, 3)), ("a", D(2024, 1, 4)),
                    ("b", D(2025, 10, 30)), ("b", D(2025, 10, 30)), ("b", D(2025, 10, 31)),
                    ("b", D(2025, 10, 31)), ("c", None)]
    census = sorted((r.date, r.n_patients) for r in care_gap.unassigned_daily_census(un, cal).collect())
    assert census == [(D(2024, 1, 2), 1), (D(2024, 1, 3), 1), (D(2024, 1, 4), 1),
                      (D(2025, 10, 30), 1), (D(2025, 10, 31), 1)]
    gap = cal.filter(~F.col("date").isin(D(2024, 1, 2), D(2024, 1, 5)))  # a start and the day after an end
    census = sorted((r.date, r.n_patients) for r in care_gap.unassigned_daily_census(un, gap).collect())
    assert census == [(D(2024, 1, 3), 1), (D(2024, 1, 4), 1), (D(2025, 10, 30), 1), (D(2025, 10, 31), 1)]


def test_order_set_counts(spark):
    keys = ("Pat", "m1", 1, "Dr", "p1", "Proto", "Sub", 1, 2024, "JAN 2024")
    rows = [(*keys, "Lab", "x"), (*keys, "lab ", None), (*keys, "Other", "y")]
    other = [(*keys[:2], 2, *keys[3:], "Other", "z")]
    df = spark.createDataFrame(rows + other, "patient_name string, mrn string, pat_enc_csn_id long, "
                                             "auth_md_name string, auth_prov_id string, protocol_name string, "
                                             "subdivision_name string, fiscal_period int, fiscal_year int, "
                                             "calendar_month_and_year string, order_type string, "
                                             "order_description string")
    out = {r.pat_enc_csn_id: r for r in usage.order_set_usage(df).collect()}
    assert out[1].lab == 1 and out[1].imaging == 0
    assert [out[2][c] for c in ("back_office_lab", "imaging", "lab", "medications", "micro", "procedures",
                                "referral")] == [0] * 7


def test_visits_by_year_busiest_provider(spark):
    rows = [{"mrn": "a", "appt_date": D(2022, 3, 1), "visit_prov_id": "100"} for _ in range(3)]
    rows += [{"mrn": "a", "appt_date": D(2022, 4, 1), "visit_prov_id": "200"} for _ in range(2)]
    rows += [{"mrn": "b", "appt_date": D(2025, 1, 1), "visit_prov_id": "100"}]
    rows += [{"mrn": "c", "appt_date": D(2022, 1, 1), "visit_prov_id": None},
             {"mrn": "c", "appt_date": D(2022, 1, 1), "visit_prov_id": "9000001"}]
    out = {r.mrn: r for r in usage.visits_by_year(appointments(spark, rows)).collect()}
    assert (out["a"].y2021, out["a"].y2022, out["a"].y2023) == (None, 3, None)
    assert (out["b"].y2021, out["b"].y2022, out["b"].y2023, out["b"].y2024) == (None, None, None, None)
    assert "c" not in out


def test_ordered_reports(spark):
    from clinicframe import jobs
    base = scale_dir("odd")
    rows = jobs.kpi_current(spark, base).select("dept_specialty_name", "month_start").collect()
    keys = [((r[0] is not None, r[0] or ""), (r[1] is not None, r[1] or D(1, 1, 1))) for r in rows]
    assert keys == sorted(keys)
    months = [r.year_month for r in jobs.access_monthly(spark, base).collect()]
    assert months == sorted(months)


def test_target_attainment_worked_example(spark):
    out = {(r.month_start.year, r.month_start.month): r
           for r in kpi.specialty_target_attainment(kpi_rows(spark)).collect()}
    jan, feb, apr = out[(2024, 1)], out[(2024, 2)], out[(2024, 4)]
    assert (float(jan.attainment), float(jan.cumulative_target), jan.cumulative_visits) == (0.3463, 23.1, 8)
    assert feb.attainment is None and float(feb.cumulative_target) == 47.25 and float(feb.cumulative_gap) == -39.25
    assert (float(apr.attainment), float(apr.cumulative_target), apr.cumulative_visits,
            float(apr.cumulative_gap)) == (1.0714, 55.65, 17, -38.65)
