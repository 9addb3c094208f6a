"""How the appointment table came about, file by file: versions of each encounter and restated counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicframe import config
from clinicframe.functions.dates import file_date
from clinicframe.functions.text import norm_eq
from clinicframe.operators.ingest import clean_columns, file_index, hashed
from clinicframe.schemas import APPOINTMENT_FILE_COLUMNS, SOURCE_FILE


def _cleaned(accepted: DataFrame, files: list[str]) -> DataFrame:
    """Accepted rows flat, cleaned once for each file applied from their own on."""
    placed = accepted.join(F.broadcast(file_index(accepted.sparkSession, files)), SOURCE_FILE)
    times = F.lit(len(files) + 1) - F.col("idx")
    return clean_columns(placed.select(SOURCE_FILE, "row.*", times.alias("__times")), F.col("__times")).drop("__times")


def appointment_version_history(accepted: DataFrame, files: list[str]) -> DataFrame:
    """One row per version of an encounter with the file dates between which it held."""
    order = Window.partitionBy("csn").orderBy(SOURCE_FILE)
    rows = hashed(_cleaned(accepted, files), tuple(c for c in APPOINTMENT_FILE_COLUMNS if c != "data_import_date"))
    rows = rows.withColumns({f"{h}_before": F.lag(h).over(order) for h in ("hash", "hash2")})
    began = rows.filter("hash_before is null or hash != hash_before or hash2 != hash2_before")
    start = file_date(SOURCE_FILE)
    return began.select(*APPOINTMENT_FILE_COLUMNS, F.row_number().over(order).cast("int").alias("version"),
                        start.alias("valid_from"), F.lead(start).over(order).alias("valid_to"))


def completed_visit_restatements(accepted: DataFrame, files: list[str]) -> DataFrame:
    """Completed visits that each file adds to and removes from each specialty and month."""
    group = F.when(norm_eq("appt_status", config.COMPLETED), F.struct(
        F.upper(F.rtrim("dept_specialty_name")).alias("dept_specialty_name"),
        F.trunc("appt_time", "month").alias("month_start")))
    rows = _cleaned(accepted, files).select(SOURCE_FILE, "csn", group.alias("now"))
    rows = rows.withColumn("before", F.lag("now").over(Window.partitionBy("csn").orderBy(SOURCE_FILE)))
    moved = rows.filter(~F.col("now").eqNullSafe(F.col("before"))).select(SOURCE_FILE, F.explode(F.array(
        F.struct(F.col("now").alias("g"), F.lit(1).alias("n")), F.struct(F.col("before").alias("g"), F.lit(-1).alias("n")))).alias("m"))
    sums = moved.filter("m.g is not null").groupBy(F.col(SOURCE_FILE).alias("file_name"), "m.g.dept_specialty_name", "m.g.month_start").agg(
        F.count_if(F.col("m.n") > 0).alias("visits_added"), F.count_if(F.col("m.n") < 0).alias("visits_removed"))
    so_far = Window.partitionBy("dept_specialty_name", "month_start").orderBy("file_name")
    return sums.withColumn("visits_after", F.sum(F.col("visits_added") - F.col("visits_removed")).over(so_far))


def provider_overbooking(table: DataFrame) -> DataFrame:
    """Per visit provider and day: appointments, the most at one moment and the minutes with two or more."""
    minutes = F.when(F.trim("appt_length").rlike("^[0-9]+$"), F.trim("appt_length").try_cast("int"))
    booked = table.select("visit_prov_id", "appt_time", minutes.alias("minutes"), "appt_status").filter(
        (F.col("minutes") > 0) & F.col("visit_prov_id").isNotNull() & F.col("appt_time").isNotNull()
        & ~F.coalesce(norm_eq("appt_status", config.CANCELED), F.lit(False)))
    ends = booked.select("visit_prov_id", F.to_date("appt_time").alias("appt_date"), F.explode(F.array(
        F.struct(F.col("appt_time").alias("at"), F.lit(1).alias("n")),
        F.struct(F.expr("timestampadd(MINUTE, minutes, appt_time)").alias("at"), F.lit(-1).alias("n")))).alias("e"))
    day = ["visit_prov_id", "appt_date"]
    moments = ends.groupBy(*day, "e.at").agg(F.sum("e.n").alias("change"), F.count_if(F.col("e.n") > 0).alias("starts"))
    order = Window.partitionBy(*day).orderBy("at")
    open_now = moments.select(*day, "starts", F.sum("change").over(order).alias("open"), F.expr(
        "timestampdiff(MICROSECOND, at, lead(at) over (partition by visit_prov_id, appt_date order by at))").alias("micros"))
    return open_now.groupBy(*day).agg(
        F.sum("starts").alias("booked"), F.max("open").alias("peak_overlap"),
        (F.coalesce(F.sum(F.when(F.col("open") > 1, F.col("micros"))), F.lit(0)) / 60e6).alias("overbooked_minutes"))
