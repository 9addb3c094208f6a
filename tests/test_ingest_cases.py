"""Hand-computed cases of the daily ingest, through real pipe-delimited files.

All rows and file names here are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clinicframe.operators.appointment_tables import AppointmentTables, load_new_files
from clinicframe.schemas import APPOINTMENT_FILE_COLUMNS
from clinicframe.session import new_work_dir
from clinicframe.sources.delimited import read_appointment_files

HEADER = "|".join(APPOINTMENT_FILE_COLUMNS)


def line(csn, **values):
    row = {c: "" for c in APPOINTMENT_FILE_COLUMNS}
    row.update(csn=csn, mrn="100", appt_status="Scheduled", appt_time="2024-07-01 09:00:00.000000")
    row.update(values)
    return "|".join(row[c] for c in APPOINTMENT_FILE_COLUMNS)


def write_file(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join([HEADER, *lines]) + "\n")
    return path


def ingest(spark, files: dict[str, list[str]]):
    work = new_work_dir(spark, "cases")
    local = work.replace("file:", "")
    for name, lines in files.items():
        write_file(f"{local}/inbox", name, lines)
    store = AppointmentTables(spark, f"{work}/store")
    load_new_files(store, read_appointment_files(spark, f"{work}/inbox"), files_per_load=1)
    return store


def test_upsert_replaces_whole_row_and_logs_counts(spark):
    store = ingest(spark, {
        "appt_feed_20240701.txt": [line("1", payor_name="A"), line("2", payor_name="B", pulse="70")],
        "appt_feed_20240702.txt": [line("2", appt_status="Completed"), line("3")],
    })
    rows = {r.csn: r for r in store.table().collect()}
    assert sorted(rows) == ["1", "2", "3"]
    assert rows["2"].appt_status == "Completed" and rows["2"].payor_name is None and rows["2"].pulse is None
    log = {r.file_name: (r.rows_inserted, r.rows_updated) for r in store.log().collect()}
    assert log == {"appt_feed_20240701.txt": (2, None), "appt_feed_20240702.txt": (1, 1)}
    actions = {(r.file_name, r.src_csn): r.action for r in store.changes().collect()}
    assert actions[("appt_feed_20240702.txt", "2")] == "UPDATE" and actions[("appt_feed_20240702.txt", "3")] == "INSERT"


def test_header_only_file_logs_nothing(spark):
    store = ingest(spark, {"appt_feed_20240701.txt": [line("1")], "appt_feed_20240702.txt": []})
    assert [r.file_name for r in store.log().collect()] == ["appt_feed_20240701.txt"]


def test_repeats_once_conflicts_rejected(spark):
    store = ingest(spark, {
        "appt_feed_20240701.txt": [line("1"), line("1"), line("2", pulse="60"), line("2", pulse="61"),
                                   line("NULL "), line(""), line("4", cancel_reason_cmt="x" * 501)],
    })
    assert [r.csn for r in store.table().collect()] == ["1"]
    q = sorted(((r.csn or ""), r.reason) for r in store.quarantine().collect())
    assert q == [("", "missing_key"), ("2", "conflicting_duplicate"), ("2", "conflicting_duplicate"),
                 ("4", "too_long"), ("NULL ", "missing_key")]


def test_id_cleaning_and_literal_quotes(spark):
    store = ingest(spark, {
        "appt_feed_20240701.txt": [
            line("1", payor_id="123.0", benefit_plan_id="10.05"),
            line("2", payor_id="NULL", cancel_reason="null ", cancel_reason_cmt='"will call back', height="5' 7\""),
        ],
    })
    rows = {r.csn: r for r in store.table().collect()}
    assert (rows["1"].payor_id, rows["1"].benefit_plan_id) == ("123", "105")
    assert rows["2"].payor_id is None and rows["2"].cancel_reason is None
    assert rows["2"].cancel_reason_cmt == '"will call back' and rows["2"].height == "5' 7\""


def test_file_names_with_special_characters(spark):
    work = new_work_dir(spark, "names")
    write_file(f"{work}/inbox".replace("file:", ""), "a.txt", [line("1"), line("2")])
    store = AppointmentTables(spark, f"{work}/store")
    names = ["1 July: 50% {é}=[x]?.txt", "2 July %20+.txt"]
    for pulse, loads in (("60", names), ("61", names[:1])):  # the first file comes again, with other rows
        drops = read_appointment_files(spark, f"{work}/inbox").withColumn("pulse", F.lit(pulse))
        for name in loads:
            store.load(drops.withColumn("source_file", F.lit(name)), [name])
    assert store.applied_files() == names
    assert {(r.csn, r.pulse) for r in store.table().collect()} == {("1", "60"), ("2", "60")}
    assert {(r.source_file, r.row.pulse) for r in store.accepted().collect()} == {(names[0], "61"), (names[1], "60")}
    assert {(r.file_name, r.rows_inserted, r.rows_updated) for r in store.log().collect()} == {(names[0], 2, None), (names[1], None, 2)}
