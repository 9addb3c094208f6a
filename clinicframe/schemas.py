"""Declared schema of the daily pipe-delimited appointment file."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DateType()

# The 51 columns of the appointment file, in file order, with declared types.
APPOINTMENT_FILE_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("mrn", _S), ("csn", _S), ("prc_name", _S), ("department_name", _S),
    ("dept_specialty_name", _S), ("center_name", _S), ("enc_type_c", _S), ("enc_type_title", _S),
    ("age", _S), ("pcp_prov_id", _S), ("pcp_name", _S), ("pcp_type", _S),
    ("visit_provider_name", _S), ("visit_provider_type", _S), ("visit_prov_id", _S),
    ("bp_systolic", _S), ("bp_diastolic", _S), ("temperature", _S), ("pulse", _S), ("weight", _S),
    ("height", _S), ("respirations", _S), ("bmi", _S), ("appt_status", _S), ("days_to_appt", _S),
    ("appt_time", _TS),
    ("appt_length", _S),
    ("appt_made_date", _D),
    ("cancel_reason", _S), ("benefit_plan_id", _S), ("benefit_plan_name", _S), ("payor_id", _S),
    ("payor_name", _S), ("fin_class_c", _S), ("fin_class_name", _S),
    ("appt_conf_inst", _TS),
    ("cancel_reason_cmt", _S),
    ("appt_canc_dttm", _TS),
    ("data_import_date", _D),
    ("signin_dttm", _TS), ("begin_checkin_dttm", _TS), ("checkin_dttm", _TS), ("roomed_dttm", _TS),
    ("nurse_leave_dttm", _TS), ("phys_enter_dttm", _TS), ("visit_end_dttm", _TS),
    ("checkout_dttm", _TS), ("appt_conf_dttm", _TS), ("appt_arrival_dttm", _TS),
    ("enc_closed_yn", _S),
    ("enc_close_date", _TS),
)

APPOINTMENT_FILE_COLUMNS: tuple[str, ...] = tuple(n for n, _ in APPOINTMENT_FILE_FIELDS)

# The 35 text columns of the file, in file order.
APPOINTMENT_TEXT_COLUMNS: tuple[str, ...] = tuple(
    n for n, t in APPOINTMENT_FILE_FIELDS if isinstance(t, T.StringType)
)

# Id columns whose '.0' float suffix is removed on load.
FLOAT_SUFFIX_COLUMNS: tuple[str, ...] = ("benefit_plan_id", "payor_id")

APPOINTMENT_FILE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in APPOINTMENT_FILE_FIELDS]
)

# Name of the column that carries the daily file's name next to the 51 file columns.
SOURCE_FILE = "source_file"
