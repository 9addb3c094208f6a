"""Business constants used as parameter defaults by the reports."""

from __future__ import annotations

import datetime as _dt

# Visit codes that mark a new-patient encounter (office, consult, preventive
# new-patient and new ophthalmology exams).
NEW_PATIENT_CODES: tuple[str, ...] = (
    "99201", "99202", "99203", "99204", "99205",
    "99241", "99242", "99243", "99244", "99245",
    "99381", "99382", "99383", "99384", "99385", "99386", "99387",
    "92002", "92004",
)

# Visit codes that mark a follow-up (established patient) encounter.
FOLLOW_UP_CODES: tuple[str, ...] = (
    "99211", "99212", "99213", "99214", "99215",
    "99391", "99392", "99393", "99394", "99395", "99396", "99397",
    "99421", "99422", "99423",
    "99441", "99442", "99443",
    "99495", "99496",
    "99024",
    "92012", "92014",
)

# Office visit E/M codes, new (99201-99205) and established (99211-99215).
OFFICE_EM_CODES: tuple[str, ...] = (
    "99201", "99202", "99203", "99204", "99205",
    "99211", "99212", "99213", "99214", "99215",
)

# Primary-care provider ids that stand for "no real provider assigned".
PLACEHOLDER_PCP_IDS: tuple[str, ...] = ("55555", "80355555", "44444", "88888")

# Department specialties that count as primary care (compared lower case).
PRIMARY_CARE_SPECIALTIES: tuple[str, ...] = (
    "FAMILY MEDICINE", "PEDIATRICS SPECIALTIES", "INTERNAL MEDICINE", "PRIMARY CARE",
)

# Order types reported as their own count column, and the column names.
ORDER_TYPES: tuple[tuple[str, str], ...] = (
    ("Back Office Lab", "back_office_lab"),
    ("Imaging", "imaging"),
    ("Lab", "lab"),
    ("Medications", "medications"),
    ("Micro", "micro"),
    ("Procedures", "procedures"),
    ("Referral", "referral"),
)

# Appointment statuses, as compared after lower-casing and right-trimming.
COMPLETED = "completed"
CANCELED = "canceled"
NO_SHOW = "no show"
LEFT_WITHOUT_BEING_SEEN = "left without being seen"
SCHEDULED = "scheduled"
OUTCOME_STATUSES: tuple[str, ...] = (COMPLETED, CANCELED, NO_SHOW, LEFT_WITHOUT_BEING_SEEN)

# Default reporting date: the last day with known outcomes.
DEFAULT_AS_OF = _dt.date(2025, 10, 31)

# New-patient wait threshold in days for the access buckets.
WAIT_THRESHOLD_DAYS = 10
WITHIN_LABEL = "10 or less"
OVER_LABEL = "over 10"

# Growth applied to the best historical year to set the current-year target.
TARGET_GROWTH = "1.05"

# Longest accepted text value in the raw appointment file, and the one wider column.
MAX_TEXT_LENGTH = 200
WIDE_TEXT_COLUMNS: dict[str, int] = {"cancel_reason_cmt": 500}
