"""Daily appointment files applied as a stream, with restart.

Files arriving in an inbox are read by Structured Streaming's file source with the declared
schema. Each micro-batch is loaded into the appointment tables, which validate, apply (in name
order), clean and log its files. The stream's checkpoint keeps which files were offered. If a
batch is repeated after a failure, its load replaces what it wrote before, so no file is
applied or logged twice and none is skipped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicframe.operators.appointment_tables import AppointmentTables
from clinicframe.operators.ingest import file_contents
from clinicframe.schemas import SOURCE_FILE
from clinicframe.sources.delimited import stream_appointment_files


def apply_batch(tables: AppointmentTables):
    """foreachBatch handler: load the batch's files; the batch is kept for the load's several writes."""
    def _apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            contents = sorted(tuple(r) for r in file_contents(rows).collect())
            tables.load(rows, [r[0] for r in contents], contents)
        finally:
            rows.unpersist()
    return _apply


def run_ingest_stream(spark: SparkSession, inbox: str, root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> AppointmentTables:
    """Apply every file that has arrived in ``inbox`` and not been applied yet, then stop.

    Runs with an available-now trigger, so a scheduled daily run processes what
    arrived and exits; calling it again later resumes from the checkpoint.
    """
    tables = AppointmentTables(spark, root)
    rows = stream_appointment_files(spark, inbox, max_files_per_trigger)
    query = (
        rows.writeStream.foreachBatch(apply_batch(tables))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables


def _status_label():
    s = F.lower(F.trim(F.col("appt_status")))
    return F.when(s == "null", F.lit(None).cast("string")).otherwise(s)


def drop_status_counts_stream(spark: SparkSession, inbox: str, sink_root: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> None:
    """Rows per (daily file, status) maintained as daily files arrive in ``inbox``."""
    from clinicframe.streaming.counters import run_counter

    rows = stream_appointment_files(spark, inbox, max_files_per_trigger)
    counts = rows.groupBy(SOURCE_FILE, _status_label().alias("status")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows")
    )
    run_counter(counts, sink_root, checkpoint)
