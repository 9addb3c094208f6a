"""Pipe-delimited daily files round-trip exactly; the streams equal their batch counterparts across restarts."""

from __future__ import annotations

import datetime as dt
import decimal
import time
from collections import Counter

from pyspark.sql import functions as F

from clinicframe.operators import ingest
from clinicframe.plans import kpi
from clinicframe.operators.appointment_tables import AppointmentTables, load_new_files
from clinicframe.schemas import APPOINTMENT_FILE_COLUMNS, SOURCE_FILE
from clinicframe.session import new_work_dir
from clinicframe.sources.delimited import read_appointment_files, write_daily_files
from clinicframe.sources.tables import read_table
from clinicframe.streaming import counters
from clinicframe.streaming.ingest_stream import drop_status_counts_stream, run_ingest_stream

from warehouse_dirs import scale_dir

D1 = dt.date(2024, 1, 5)
D2 = dt.date(2024, 1, 6)


def _rows(df):
    return Counter(tuple(r) for r in df.select(*APPOINTMENT_FILE_COLUMNS, SOURCE_FILE).collect())


def test_pipe_files_round_trip_exactly(spark):
    drops = read_table(spark, scale_dir("odd"), "appointment_drops")
    out = new_work_dir(spark, "roundtrip")
    names = write_daily_files(drops, out)
    assert names == ingest.file_names(drops)
    back = read_appointment_files(spark, out)
    types = lambda df: [(f.name, f.dataType) for f in df.schema.fields]
    assert back.filter("reject_reason is not null").count() == 0
    assert types(back.drop("reject_reason", "line")) == types(drops.select(*APPOINTMENT_FILE_COLUMNS, SOURCE_FILE))
    assert _rows(back) == _rows(drops)


def test_quotes_and_padding_survive(spark):
    # made-up row: a comment starting with a double quote, a height with a quote, padded status
    schema = read_table(spark, scale_dir("sf0.001"), "appointment_drops").schema
    base = {c: None for c in schema.names}
    base.update(csn="1", mrn="2", height="5' 7\"", cancel_reason_cmt='"called, will rebook', appt_status="Completed ",
                payor_id="", source_file="appt_feed_20240701.txt")
    df = spark.createDataFrame([tuple(base[c] for c in schema.names)], schema)
    out = new_work_dir(spark, "quotes")
    write_daily_files(df, out)
    r = read_appointment_files(spark, out).first()
    assert (r.height, r.cancel_reason_cmt, r.appt_status, r.payor_id) == (
        "5' 7\"", '"called, will rebook', "Completed ", None)


def test_ingest_stream_with_restart_equals_batch(spark):
    drops = read_table(spark, scale_dir("sf0.001"), "appointment_drops")
    files = ingest.file_names(drops)
    work = new_work_dir(spark, "ingest-stream")
    now = int(time.time() * 1000)
    write_daily_files(drops.filter(F.col(SOURCE_FILE).isin(files[:200])), f"{work}/inbox", first_mtime_ms=now)
    run_ingest_stream(spark, f"{work}/inbox", f"{work}/store", f"{work}/ck", max_files_per_trigger=100)
    assert AppointmentTables(spark, f"{work}/store").applied_files() == files[:200]
    write_daily_files(drops.filter(F.col(SOURCE_FILE).isin(files[200:])), f"{work}/inbox",
                      first_mtime_ms=now + 10_000_000)
    store = run_ingest_stream(spark, f"{work}/inbox", f"{work}/store", f"{work}/ck")
    assert store.applied_files() == files
    batch = load_new_files(AppointmentTables(spark, new_work_dir(spark, "batch")), drops)
    assert Counter(map(tuple, store.table().collect())) == Counter(map(tuple, batch.table().collect()))
    key = lambda r: r.file_name
    assert sorted(store.log().collect(), key=key) == sorted(batch.log().collect(), key=key)
    # a third run with nothing new applies nothing
    applied = sorted(store.files().collect())
    run_ingest_stream(spark, f"{work}/inbox", f"{work}/store", f"{work}/ck")
    assert sorted(store.files().collect()) == applied


def test_drop_status_stream_counts_each_file_once(spark):
    drops = read_table(spark, scale_dir("sf0.001"), "appointment_drops")
    files = ingest.file_names(drops)
    work = new_work_dir(spark, "status-stream")
    for part in (files[:250], files[250:]):
        write_daily_files(drops.filter(F.col(SOURCE_FILE).isin(part)), f"{work}/inbox")
        drop_status_counts_stream(spark, f"{work}/inbox", f"{work}/sink", f"{work}/ck")
    drop_status_counts_stream(spark, f"{work}/inbox", f"{work}/sink", f"{work}/ck")
    got = {(r.source_file, r.status): r.n_rows for r in counters.drop_status_counts(spark, f"{work}/sink").collect()}
    s = F.lower(F.trim("appt_status"))
    want = {(r.source_file, r.status): r.n for r in drops.groupBy(
        SOURCE_FILE, F.when(s == "null", None).otherwise(s).alias("status")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


def test_charge_postings_stream_dedupes_late_copies(spark):
    # made-up charge lines; line 1 arrives again in a later file, line 3 is posted on an old date late
    row = lambda i, d, amt: (i, 10, None, "99213", 1, d, d, decimal.Decimal(amt), 1)
    first = [row(1, D1, 5), row(2, D2, 7)]
    later = [row(1, D1, 5), row(3, D1, 2)]
    work = new_work_dir(spark, "charge-stream")
    for k, rows in enumerate((first, later)):
        df = spark.createDataFrame(rows, counters.CHARGE_SCHEMA)
        df.coalesce(1).write.parquet(f"{work}/inbox/arrival-{k}")
        counters.charge_postings_stream(spark, f"{work}/inbox/*", f"{work}/sink", f"{work}/ck")
    got = {r.post_date: (r.n_lines, float(r.total_amount)) for r in counters.charge_postings(spark, f"{work}/sink").collect()}
    assert got == {D1: (2, 7.0), D2: (1, 7.0)}


def test_order_stream_matches_batch(spark):
    orders = read_table(spark, scale_dir("odd"), "order_set_events")
    work = new_work_dir(spark, "order-stream")
    tagged = orders.withColumn("__p", (F.rand(3) * 3).cast("int"))
    for k in range(3):
        tagged.filter(F.col("__p") == k).drop("__p").write.parquet(f"{work}/inbox/arrival-{k}")
        counters.order_type_counts_stream(spark, f"{work}/inbox/*", f"{work}/sink", f"{work}/ck")
    got = {(r.order_date, r.order_type): r.n_orders for r in counters.order_type_counts(spark, f"{work}/sink").collect()}
    want = {(r.order_date, r.t): r.n for r in orders.groupBy(
        "order_date", F.lower(F.trim("order_type")).alias("t")).agg(F.count_distinct("order_id").alias("n")).collect()}
    assert got == want



def test_daily_refresh_twice_over_one_folder(spark):
    from clinicframe import jobs
    out = new_work_dir(spark, "refresh")
    first = jobs.refresh_clinic_reports(spark, scale_dir("sf0.001"), out).collect()
    store = AppointmentTables(spark, f"{out}/appointment-tables")
    applied = sorted(store.files().collect())
    second = jobs.refresh_clinic_reports(spark, scale_dir("sf0.001"), out).collect()
    assert sorted(store.files().collect()) == applied
    assert sorted((r.report, r.n_rows) for r in first) == sorted((r.report, r.n_rows) for r in second)
    assert {r.path for r in first}.isdisjoint({r.path for r in second})
    written = {r.report: spark.read.parquet(r.path) for r in second}
    same = lambda a, b: Counter(map(str, a.collect())) == Counter(map(str, b.collect()))
    assert same(written["appointment_load_log"], store.log())
    assert same(written["kpi_history"], kpi.kpi_history(written["reporting_appointments"]))
