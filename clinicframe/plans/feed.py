"""Reports on the raw daily appointment feed and on the ingested appointment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicframe import config
from clinicframe.functions.dates import file_date, minutes_between, month_start
from clinicframe.functions.decimals import ratio
from clinicframe.functions.text import is_missing_key, is_null_text, norm, norm_eq, read_plain_decimal, \
    read_plain_int
from clinicframe.operators import ingest
from clinicframe.operators.calendar import business_days_between
from clinicframe.schemas import APPOINTMENT_FILE_COLUMNS, APPOINTMENT_TEXT_COLUMNS, SOURCE_FILE

# -- raw feed -------------------------------------------------------------------


def clean_appointment_text(drops: DataFrame) -> DataFrame:
    """Every raw row with '.0' stripped from the plan and payer ids and text NULL turned into null."""
    return ingest.clean_text(drops).select(*APPOINTMENT_FILE_COLUMNS, SOURCE_FILE)


def drop_file_profile(drops: DataFrame) -> DataFrame:
    """Per daily file: rows, distinct rows, missing keys, distinct keys and rows imported before the file date."""
    all_cols = [*APPOINTMENT_FILE_COLUMNS, SOURCE_FILE]
    per_row = drops.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("n"))
    missing = is_missing_key("csn")
    fdate = file_date(SOURCE_FILE)
    late = F.coalesce(F.col("data_import_date") < fdate, F.lit(False))
    return per_row.groupBy(SOURCE_FILE).agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct_rows"),
        F.sum(F.when(missing, F.col("n")).otherwise(0)).cast("long").alias("n_missing_key"),
        F.count_distinct(F.when(~missing, F.col("csn"))).cast("long").alias("n_distinct_csn"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).cast("long").alias("n_late_rows"),
    ).select(SOURCE_FILE, fdate.alias("file_date"), "n_rows", "n_distinct_rows", "n_missing_key",
             "n_distinct_csn", "n_late_rows")


def null_text_profile(drops: DataFrame) -> DataFrame:
    """Per text column of the feed: null, text NULL, blank and filled value counts."""
    aggs = []
    for c in APPOINTMENT_TEXT_COLUMNS:
        v = F.col(c)
        null_text = F.upper(F.trim(v)) == F.lit("NULL")
        blank = v.rlike(r"^\s*$")
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__null"),
            F.count_if(null_text).alias(f"{c}__nulltext"),
            F.count_if(blank).alias(f"{c}__blank"),
        ]
    wide = drops.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    stack = ", ".join(f"'{c}', `{c}__null`, `{c}__nulltext`, `{c}__blank`" for c in APPOINTMENT_TEXT_COLUMNS)
    long = wide.selectExpr(
        "n_rows", f"stack({len(APPOINTMENT_TEXT_COLUMNS)}, {stack}) AS (column_name, n_null, n_null_text, n_blank)"
    )
    return long.select(
        "column_name",
        F.col("n_rows").cast("long"),
        F.col("n_null").cast("long"),
        F.col("n_null_text").cast("long"),
        F.col("n_blank").cast("long"),
        (F.col("n_rows") - F.col("n_null") - F.col("n_null_text") - F.col("n_blank")).cast("long").alias("n_filled"),
    )


def late_arriving_drop_rows(drops: DataFrame) -> DataFrame:
    """Raw rows whose import date is before the date of the file that carried them."""
    fdate = file_date(SOURCE_FILE)
    return drops.filter(F.col("data_import_date") < fdate).select(
        SOURCE_FILE, "csn", "data_import_date", fdate.alias("file_date"),
        F.date_diff(fdate, "data_import_date").cast("int").alias("days_late"),
    )


# -- accepted versions across files ------------------------------------------------


def encounter_status_timeline(accepted: DataFrame) -> DataFrame:
    """Per encounter: first and last file, number of versions, first and final status, status changes.

    ``accepted`` holds one validated row per (file, csn), as produced by the ingest's validation.
    """
    status = F.col("row.appt_status")
    versions = accepted.select(
        "csn", SOURCE_FILE,
        F.when(is_null_text(status), F.lit(None).cast("string")).otherwise(status).alias("status"),
    )
    w = Window.partitionBy("csn").orderBy(SOURCE_FILE)
    prev = F.lag("status").over(w)
    first_row = F.row_number().over(w) == 1
    changed = ~first_row & ~norm("status").eqNullSafe(norm(prev))
    marked = versions.withColumn("changed", F.when(changed, 1).otherwise(0))
    return marked.groupBy("csn").agg(
        F.min(SOURCE_FILE).alias("first_file"),
        F.max(SOURCE_FILE).alias("last_file"),
        F.count(F.lit(1)).cast("long").alias("n_versions"),
        F.min_by("status", SOURCE_FILE).alias("first_status"),
        F.max_by("status", SOURCE_FILE).alias("final_status"),
        F.sum("changed").cast("long").alias("n_status_changes"),
    )


def stale_version_overwrites(accepted: DataFrame) -> DataFrame:
    """Encounters whose last file set them back to Scheduled after an earlier file recorded an outcome."""
    status = F.col("row.appt_status")
    s = norm(status)
    versions = accepted.select("csn", SOURCE_FILE, status.alias("status"), s.alias("s"))
    per = versions.groupBy("csn").agg(
        F.max_by(F.struct("s", SOURCE_FILE), SOURCE_FILE).alias("last"),
        F.max(F.when(F.col("s").isin(list(config.OUTCOME_STATUSES)), F.struct(SOURCE_FILE, "status"))).alias(
            "outcome"),
    )
    return per.filter(
        (F.col("last.s") == config.SCHEDULED)
        & F.col("outcome").isNotNull()
        & (F.col(f"outcome.{SOURCE_FILE}") < F.col(f"last.{SOURCE_FILE}"))
    ).select(
        "csn",
        F.col(f"last.{SOURCE_FILE}").alias("final_file"),
        F.col(f"outcome.{SOURCE_FILE}").alias("last_outcome_file"),
        F.col("outcome.status").alias("last_outcome_status"),
    )


# -- the ingested table -------------------------------------------------------------


def last_accepted_file(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("csn").agg(F.max(SOURCE_FILE).alias("last_file"))


def drop_vs_reporting_status_mismatch(table: DataFrame, accepted: DataFrame, appointments: DataFrame) -> DataFrame:
    """Encounters whose ingested status differs from the reporting table's (case and trailing spaces ignored)."""
    ing = table.select(F.col("csn").alias("csn_text"), F.col("appt_status").alias("ingested_status"))
    rep = appointments.select(F.col("csn").cast("long").alias("csn"),
                              F.col("appt_status").alias("reporting_status"))
    joined = ing.join(rep, F.col("csn_text") == F.col("csn").cast("string"))
    differ = ~norm("ingested_status").eqNullSafe(norm("reporting_status"))
    last = last_accepted_file(accepted).withColumnRenamed("csn", "csn_text")
    return joined.filter(differ).join(last, "csn_text", "left").select(
        "csn", "ingested_status", "reporting_status", "last_file"
    )


CYCLE_INTERVALS = (
    ("checkin_to_roomed", "checkin_dttm", "roomed_dttm"),
    ("roomed_to_provider", "roomed_dttm", "phys_enter_dttm"),
    ("provider_to_visit_end", "phys_enter_dttm", "visit_end_dttm"),
    ("checkin_to_checkout", "checkin_dttm", "checkout_dttm"),
)


def visit_cycle_times(table: DataFrame) -> DataFrame:
    """Median clinic cycle times in minutes per department and month of completed encounters."""
    done = table.filter(norm_eq("appt_status", config.COMPLETED))
    return done.groupBy("department_name", month_start("appt_time").alias("month_start")).agg(
        F.count(F.lit(1)).cast("long").alias("n_completed"),
        *[F.percentile(minutes_between(s, e), 0.5).cast("double").alias(name) for name, s, e in CYCLE_INTERVALS],
    )


HEIGHT = r"^\s*([0-9]+)'\s?([0-9]+)\"\s*$"


def vital_signs_parse(table: DataFrame) -> DataFrame:
    """Typed vital signs of completed encounters parsed from their text columns."""
    done = table.filter(norm_eq("appt_status", config.COMPLETED))
    h = F.col("height")
    feet = F.regexp_extract(h, HEIGHT, 1)
    inches = F.regexp_extract(h, HEIGHT, 2)
    height = F.when(h.rlike(HEIGHT), feet.try_cast("int") * 12 + inches.try_cast("int"))
    return done.select(
        "csn", "mrn", "appt_time",
        read_plain_int("bp_systolic").alias("bp_systolic"),
        read_plain_int("bp_diastolic").alias("bp_diastolic"),
        read_plain_decimal("temperature").alias("temperature_f"),
        read_plain_int("pulse").alias("pulse"),
        read_plain_decimal("weight").alias("weight_lb"),
        height.cast("int").alias("height_in"),
        read_plain_int("respirations").alias("respirations"),
        read_plain_decimal("bmi").alias("bmi"),
    )


def payer_mix_by_fiscal_year(table: DataFrame, calendar: DataFrame) -> DataFrame:
    """Completed encounters per fiscal year and financial class with the class's share of the year."""
    done = table.filter(norm_eq("appt_status", config.COMPLETED) & F.col("appt_time").isNotNull())
    fy = F.broadcast(calendar.select(F.col("date").alias("d"), "fiscal_year"))
    joined = done.select(F.to_date("appt_time").alias("d"), "fin_class_name").join(fy, "d")
    per = joined.groupBy("fiscal_year", "fin_class_name").agg(F.count(F.lit(1)).alias("n"))
    year_total = F.sum("n").over(Window.partitionBy("fiscal_year"))
    return per.select(
        F.col("fiscal_year").cast("int"), "fin_class_name", F.col("n").cast("long").alias("n_encounters"),
        ratio("n", year_total, 4, 6).alias("share"),
    )


def business_days_cancel_notice(table: DataFrame, calendar: DataFrame) -> DataFrame:
    """Business days d (midnights) with cancellation <= d < appointment, per canceled encounter."""
    canceled = table.filter(norm_eq("appt_status", config.CANCELED)).select("csn", "appt_canc_dttm", "appt_time")
    return business_days_between(canceled, calendar, "appt_canc_dttm", "appt_time", "exc",
                                 out="notice_business_days")


def cancellation_reasons_monthly(table: DataFrame, calendar: DataFrame) -> DataFrame:
    """Cancellations per month and reason with the median business days of notice."""
    canceled = table.filter(norm_eq("appt_status", config.CANCELED)).select(
        "appt_canc_dttm", "appt_time", F.trim("cancel_reason").alias("cancel_reason")
    )
    notice = business_days_between(canceled, calendar, "appt_canc_dttm", "appt_time", "exc", out="notice")
    return notice.groupBy(month_start("appt_time").alias("month_start"), "cancel_reason").agg(
        F.count(F.lit(1)).cast("long").alias("n_canceled"),
        F.percentile("notice", 0.5).cast("double").alias("median_notice_business_days"),
    )
