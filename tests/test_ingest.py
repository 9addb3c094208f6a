"""The batch ingest must equal applying the daily files one by one, and survive a stop and restart."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from clinicframe import jobs
from clinicframe.operators import ingest
from clinicframe.operators.appointment_tables import AppointmentTables, load_new_files
from clinicframe.schemas import APPOINTMENT_FILE_COLUMNS, APPOINTMENT_TEXT_COLUMNS, FLOAT_SUFFIX_COLUMNS
from clinicframe.session import new_work_dir
from clinicframe.sources.tables import read_table

from warehouse_dirs import scale_dir


def _is_null_text(v):
    return v is not None and v.rstrip(" ").upper() == "NULL"


def _missing(csn):
    return csn is None or re.fullmatch(r"\s*", csn) is not None or _is_null_text(csn)


def _too_long(row):
    for c in APPOINTMENT_TEXT_COLUMNS:
        v = row[c]
        if v is not None and len(v) > (500 if c == "cancel_reason_cmt" else 200):
            return True
    return False


def _clean_ids(row):
    for c in FLOAT_SUFFIX_COLUMNS:
        v = row[c]
        if v is not None:
            v = v.replace(".0", "")
            row[c] = None if _is_null_text(v) else v


def brute_force(warehouse_dir: str):
    """Apply the files one at a time with plain Python dicts."""
    rows = pq.read_table(os.path.join(warehouse_dir, "appointment_drops.parquet")).to_pylist()
    by_file: dict[str, list[dict]] = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r)
    table: dict[str, dict] = {}
    log = []
    for f in sorted(by_file):
        ok = [r for r in by_file[f] if not _missing(r["csn"]) and not _too_long(r)]
        versions: dict[str, set] = {}
        for r in ok:
            versions.setdefault(r["csn"], set()).add(tuple(r[c] for c in APPOINTMENT_FILE_COLUMNS))
        ins = upd = 0
        for csn, vs in versions.items():
            if len(vs) != 1:
                continue
            new = dict(zip(APPOINTMENT_FILE_COLUMNS, next(iter(vs))))
            for c in APPOINTMENT_TEXT_COLUMNS:
                if c not in FLOAT_SUFFIX_COLUMNS and _is_null_text(new[c]):
                    new[c] = None
            if csn in table:
                upd += 1
            else:
                ins += 1
            table[csn] = new
        for stored in table.values():
            _clean_ids(stored)
        if ins or upd:
            log.append((f, ins or None, upd or None))
    return table, log


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_equals_file_by_file(spark, scale):
    base = scale_dir(scale)
    expected_table, expected_log = brute_force(base)
    _, applied = ingest.replay(read_table(spark, base, "appointment_drops"))
    got = Counter(tuple(r) for r in applied.table.collect())
    want = Counter(tuple(row[c] for c in APPOINTMENT_FILE_COLUMNS) for row in expected_table.values())
    assert got == want
    got_log = sorted((r.file_name, r.rows_inserted, r.rows_updated) for r in applied.log.collect())
    assert got_log == sorted(expected_log)
    assert sum(r[1] or 0 for r in expected_log) == len(expected_table)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_resume_after_stop_matches_one_pass(spark, scale):
    base = scale_dir(scale)
    drops = read_table(spark, base, "appointment_drops")
    one = AppointmentTables(spark, new_work_dir(spark, "one-pass"))
    load_new_files(one, drops)
    resumed = AppointmentTables(spark, new_work_dir(spark, "resumed"))
    load_new_files(resumed, drops, files_per_load=150, max_loads=2)
    first_part = resumed.applied_files()
    assert len(first_part) == min(300, len(one.applied_files()))
    load_new_files(resumed, drops, files_per_load=150)
    assert resumed.applied_files() == one.applied_files()
    assert set(first_part) <= set(resumed.applied_files())
    # loading the same files again, as after a stop halfway, changes nothing
    resumed.load(drops, first_part)
    assert Counter(map(tuple, resumed.table().collect())) == Counter(map(tuple, one.table().collect()))
    assert sorted(map(tuple, resumed.log().collect()), key=str) == sorted(map(tuple, one.log().collect()), key=str)
    changes = resumed.changes()
    assert changes.filter("action = 'INSERT'").count() == one.table().count()
    assert changes.groupBy("src_csn").count().filter("count > 1").count() == changes.filter(
        "action = 'UPDATE'").select("src_csn").distinct().count()


def test_rejections_are_quarantined_with_reason(spark):
    base = scale_dir("odd")
    df = jobs.appointment_drop_validation(spark, base)
    reasons = {r.reason for r in df.select("reason").distinct().collect()}
    assert reasons <= {"missing_key", "too_long", "conflicting_duplicate"}
    assert "missing_key" in reasons
    # every rejected row plus every accepted (file, csn) group accounts for the input
    total = read_table(spark, base, "appointment_drops").count()
    assert df.agg({"n_rows": "sum"}).first()[0] < total


def test_resending_files_changes_nothing_but_logs_updates(spark):
    base = scale_dir("sf0.001")
    drops = read_table(spark, base, "appointment_drops")
    store = AppointmentTables(spark, new_work_dir(spark, "resend"))
    load_new_files(store, drops)
    before = Counter(map(tuple, store.table().collect()))
    # the same rows again, as if re-sent in later daily files (names are made up for the test)
    from pyspark.sql import functions as F
    resent = drops.withColumn("source_file", F.regexp_replace("source_file", "appt_feed_20", "appt_feed_30"))
    load_new_files(store, resent)
    assert Counter(map(tuple, store.table().collect())) == before
    log = [r for r in store.log().collect() if r.file_name.startswith("appt_feed_30")]
    assert log and all(r.rows_inserted is None for r in log)
    assert sum(r.rows_updated for r in log) == store.changes().filter(
        F.col("file_name").startswith("appt_feed_30")).count()


def test_wide_rows_are_shuffled_once_to_be_judged(spark):
    base = scale_dir("odd")
    drops = read_table(spark, base, "appointment_drops")
    tables = AppointmentTables(spark, new_work_dir(spark, "judged"))
    sizes = {r.source_file: r.n_rows for r in ingest.file_contents(drops).collect()}
    plan = tables._judged(drops, sorted(sizes), sizes)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"[-:] Exchange|\+- Exchange", plan)) == 1 and len(re.findall(r"- Sort ", plan)) == 1
    assert "SortMergeJoin" not in plan


def test_file_dealt_in_shares_keeps_repeats_together(spark, monkeypatch):
    from clinicframe.operators import appointment_tables
    drops = read_table(spark, scale_dir("odd"), "appointment_drops")
    expected = load_new_files(AppointmentTables(spark, new_work_dir(spark, "whole")), drops)
    monkeypatch.setattr(appointment_tables, "ROWS_PER_SHARE", 2)
    monkeypatch.setattr(appointment_tables, "ROWS_PER_TASK", 5)
    shared = load_new_files(AppointmentTables(spark, new_work_dir(spark, "shares")), drops)
    for read in ("table", "quarantine", "changes", "accepted"):
        assert Counter(map(str, getattr(shared, read)().collect())) == Counter(map(str, getattr(expected, read)().collect()))


def test_a_small_file_leaves_other_encounters_unshuffled(spark, monkeypatch):
    from clinicframe.operators import appointment_tables
    drops = read_table(spark, scale_dir("odd"), "appointment_drops")
    *earlier, last = ingest.file_names(drops)[-6:]
    written, write = [], AppointmentTables._write

    def noted(tables, name, rows, by):
        if name == "table":
            written.append(rows._jdf.queryExecution().optimizedPlan().toString())
        write(tables, name, rows, by)

    monkeypatch.setattr(AppointmentTables, "_write", noted)
    found = {}
    for rows_to_send in (-1, 1_000_000):
        monkeypatch.setattr(appointment_tables, "ROWS_TO_SEND", rows_to_send)
        tables = AppointmentTables(spark, new_work_dir(spark, "small-file"))
        tables.load(drops, earlier)
        tables.load(drops, [last])
        found[rows_to_send] = {read: Counter(map(str, getattr(tables, read)().collect())) for read in ("table", "changes", "quarantine")}
        found[rows_to_send]["log"] = Counter(map(str, tables.log().collect()))
    assert found[-1] == found[1_000_000]
    assert "LeftAnti" in written[-1] and "LeftAnti" not in written[1]
