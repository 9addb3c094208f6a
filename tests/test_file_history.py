"""Versions, late files, malformed lines and counts that follow from single daily files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clinicframe import jobs
from clinicframe.operators.appointment_tables import AppointmentTables, load_new_files
from clinicframe.plans.feed_history import provider_overbooking
from clinicframe.plans.order_outcomes import referral_completion
from clinicframe.schemas import APPOINTMENT_FILE_COLUMNS
from clinicframe.session import new_work_dir
from clinicframe.sources.delimited import parse_lines
from clinicframe.sources.tables import read_table


def rows(df):
    return sorted(map(str, df.collect()))


def test_files_in_any_order_give_the_same_table(spark, odd):
    drops = read_table(spark, odd, "appointment_drops")
    files = sorted(r[0] for r in drops.select("source_file").distinct().collect())
    third = len(files) // 3
    late = AppointmentTables(spark, new_work_dir(spark, "late"))
    for part in (files[2 * third:], files[:third], files[third:2 * third]):
        late.load(drops, part)
    plain = load_new_files(AppointmentTables(spark, new_work_dir(spark, "plain")), drops)
    assert rows(late.table()) == rows(plain.table()) and rows(late.log()) == rows(plain.log())
    assert rows(late.changes()) == rows(plain.changes())


def test_changed_and_withdrawn_files_leave_no_trace(spark, odd):
    drops = read_table(spark, odd, "appointment_drops")
    files = sorted(r[0] for r in drops.select("source_file").distinct().collect())[::12]
    drops = drops.filter(F.col("source_file").isin(files))
    some = F.col("source_file").isin(files[1::3])
    tables = load_new_files(AppointmentTables(spark, new_work_dir(spark, "changed")), drops.filter(~some | (F.xxhash64("csn") % 2 == 0)))
    whole = load_new_files(AppointmentTables(spark, new_work_dir(spark, "whole")), drops)
    load_new_files(tables, drops)  # every third file now holds more rows than before
    for name in ("table", "log", "changes", "quarantine"):
        assert rows(getattr(tables, name)()) == rows(getattr(whole, name)())
    tables.withdraw(files[1::3])
    others = load_new_files(AppointmentTables(spark, new_work_dir(spark, "others")), drops.filter(~some))
    assert tables.applied_files() == others.applied_files()
    for name in ("table", "log", "changes", "quarantine"):
        assert rows(getattr(tables, name)()) == rows(getattr(others, name)())


def test_malformed_lines_are_rejected_whole(spark):
    good = {"csn": "1", "appt_time": "2025-01-31 08:00:00.000000", "appt_made_date": "2025-01-01", "cancel_reason_cmt": 'a "b" '}
    line = lambda **x: "|".join((good | x).get(c, "") for c in APPOINTMENT_FILE_COLUMNS)
    lines = [line(), line() + "|", "1|2|3", "", line(appt_made_date="2025-02-30"), line(appt_time="NULL"), line(cancel_reason_cmt="a|b")]
    found = parse_lines(spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id long, line string")).orderBy("line_id").collect()
    assert [r.reject_reason for r in found] == [None, *["field_count"] * 3, "bad_date", "bad_date", "field_count"]
    assert found[0].appt_time == dt.datetime(2025, 1, 31, 8) and found[0].cancel_reason_cmt == 'a "b" ' and found[0].mrn is None
    assert all(r[c] is None for r in found[1:] for c in APPOINTMENT_FILE_COLUMNS)


def test_last_versions_are_the_table_and_restatements_add_up(spark, odd):
    table = jobs.ingest_appointment_drops(spark, odd)
    history = jobs.appointment_version_history(spark, odd)
    last = history.filter("valid_to is null").select(*APPOINTMENT_FILE_COLUMNS)
    assert rows(last.drop("data_import_date")) == rows(table.drop("data_import_date"))
    changed = jobs.completed_visit_restatements(spark, odd)
    done = table.filter("lower(rtrim(appt_status)) = 'completed'").count()
    assert changed.agg(F.sum(F.col("visits_added") - F.col("visits_removed"))).first()[0] == done
    newest = changed.groupBy("dept_specialty_name", "month_start").agg(F.max_by("visits_after", "file_name").alias("n"))
    assert newest.agg(F.sum("n")).first()[0] == done


def test_one_daily_file(spark, sf0001):
    log = {r.file_name: tuple(r) for r in jobs.appointment_load_log(spark, sf0001).collect()}
    assert tuple(jobs.ingest_daily_file(spark, sf0001).first()) == log[max(log)]


def test_overbooking_by_hand(spark):
    at = lambda h, m: dt.datetime(2025, 3, 3, h, m)
    data = [("p", at(9, 0), "30", None), ("p", at(9, 15), " 30 ", "Completed"), ("p", at(9, 20), "5", "x"), ("p", at(9, 45), "10", "x"),
            ("p", at(9, 0), "60", "canceled "), ("p", at(23, 50), "20", "x"), ("q", at(9, 0), "0", "x"), (None, at(9, 0), "9", "x"), ("r", at(9, 0), "9", "x")]
    found = provider_overbooking(spark.createDataFrame(data, "visit_prov_id string, appt_time timestamp_ntz, appt_length string, appt_status string"))
    assert {tuple(r) for r in found.collect()} == {("p", dt.date(2025, 3, 3), 5, 3, 15.0), ("r", dt.date(2025, 3, 3), 1, 1, 0.0)}


def test_referrals_by_hand(spark):
    day = lambda d: dt.date(2025, 5, d)
    orders = [(1, "a", "referral ", "Referral to Cardiology ", day(1)), (1, "a", "referral ", "Referral to Cardiology ", day(1)),
              (2, "a", "Referral", "REFERRAL TO CARDIOLOGY", day(4)), (3, "b", "Referral", "REFERRAL TO CARDIOLOGY", day(4)),
              (4, None, "Referral", None, day(2)), (5, "a", "Lab", "REFERRAL TO CARDIOLOGY", day(1))]
    visits = [("a", "cardiology", "Completed", day(4)), ("a", "Cardiology ", "completed", day(9)), ("b", "Cardiology", "No Show", day(9)), (None, None, "Completed", day(9))]
    found = referral_completion(spark.createDataFrame(orders, "order_id long, mrn string, order_type string, order_description string, order_date date"),
                                spark.createDataFrame(visits, "mrn string, dept_specialty_name string, appt_status string, appt_date date"))
    assert {(r.target_specialty, r.referrals, r.completed, float(r.completion_rate), r.median_days) for r in found.collect()} == {
        ("CARDIOLOGY", 3, 2, 0.667, 4.0), (None, 1, 0, 0.0, None)}


def test_laws_of_new_reports(spark, odd):
    assert jobs.order_set_adoption(spark, odd).agg(F.sum("completed_visits")).first()[0] == read_table(spark, odd, "appointments").filter(
        "lower(rtrim(appt_status)) = 'completed'").count()
    by_month = {r.year_month: r.new_patient for r in jobs.access_monthly(spark, odd).collect()}
    sums = jobs.access_monthly_by_department(spark, odd).groupBy("year_month").agg(F.sum("new_patients").alias("n"))
    assert {r.year_month: r.n for r in sums.collect()} == by_month


def test_null_specialty_has_a_forecast(spark, odd):
    found = jobs.visit_volume_forecast(spark, odd)
    assert found.filter("dept_specialty_name is null").count() > 0 and found.filter("month_start is null").count() == 0
