"""Counts maintained over streams of rows that may arrive late, out of order or repeated.

A streaming aggregate runs in update mode: each micro-batch emits the new
totals of the keys it changed. The sink keeps every emitted batch under its own
batch id, each attempt in a new folder (a replayed batch emits the same totals
again, so duplicates are harmless), and the current result is the most recent
emission per key. Deduplication state and aggregate state live
in the stream checkpoint, so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _sink(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(
            f"{root}/updates/batch={batch_id}/attempt={attempt}"
        )
    return write


def run_counter(counts: DataFrame, sink_root: str, checkpoint: str) -> None:
    """Run a streaming aggregate until the available input is consumed, emitting changed keys.

    The ids seen grow with the stream, so its state is kept on disk, not in executor memory.
    """
    conf = counts.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ON_DISK)
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_sink(sink_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    conf.set(STATE_STORE, before)
    query.awaitTermination()


def current_counts(spark: SparkSession, sink_root: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The latest emitted totals per key."""
    updates = spark.read.option("basePath", f"{sink_root}/updates").parquet(f"{sink_root}/updates/*/*")
    value_cols = [f.name for f in schema.fields if f.name not in keys]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), "batch_id").alias("v")
    )
    return latest.select(*[F.col(k).cast(schema[k].dataType) for k in keys],
                         *[F.col(f"v.{c}").cast(schema[c].dataType).alias(c) for c in value_cols])


CHARGE_SCHEMA = T.StructType([
    T.StructField("charge_line_id", T.LongType()),
    T.StructField("pat_enc_csn_id", T.LongType()),
    T.StructField("pat_id", T.StringType()),
    T.StructField("cpt_code", T.StringType()),
    T.StructField("proc_id", T.LongType()),
    T.StructField("orig_service_date", T.DateType()),
    T.StructField("post_date", T.DateType()),
    T.StructField("charge_amount", T.DecimalType(12, 2)),
    T.StructField("units", T.IntegerType()),
])

POSTINGS_SCHEMA = T.StructType([
    T.StructField("post_date", T.DateType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField("total_amount", T.DecimalType(22, 2)),
])


def charge_postings_stream(spark: SparkSession, inbox: str, sink_root: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Distinct charge lines and their amount per posting day, as charge files arrive in ``inbox``.

    A repeated line counts once however late it arrives (the line ids seen are
    kept in the deduplication state); an old posting date is updated like any other.
    """
    reader = spark.readStream.schema(CHARGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.parquet(inbox).dropDuplicates(["charge_line_id"])
    counts = lines.groupBy("post_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.sum("charge_amount").cast("decimal(22,2)").alias("total_amount"),
    )
    run_counter(counts, sink_root, checkpoint)


def charge_postings(spark: SparkSession, sink_root: str) -> DataFrame:
    return current_counts(spark, sink_root, ["post_date"], POSTINGS_SCHEMA)


ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("patient_name", T.StringType()),
    T.StructField("mrn", T.StringType()),
    T.StructField("pat_enc_csn_id", T.LongType()),
    T.StructField("auth_md_name", T.StringType()),
    T.StructField("auth_prov_id", T.StringType()),
    T.StructField("subdivision_name", T.StringType()),
    T.StructField("fiscal_period", T.IntegerType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("calendar_month_and_year", T.StringType()),
    T.StructField("smartset_id", T.StringType()),
    T.StructField("protocol_name", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("order_description", T.StringType()),
    T.StructField("order_type", T.StringType()),
])

ORDER_COUNTS_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("order_type", T.StringType()),
    T.StructField("n_orders", T.LongType()),
])


def order_type_counts_stream(spark: SparkSession, inbox: str, sink_root: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Distinct orders per order date and (trimmed, lower-cased) order type, as order files arrive."""
    reader = spark.readStream.schema(ORDER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    orders = reader.parquet(inbox).dropDuplicates(["order_id"])
    counts = orders.groupBy("order_date", F.lower(F.trim("order_type")).alias("order_type")).agg(
        F.count(F.lit(1)).cast("long").alias("n_orders")
    )
    run_counter(counts, sink_root, checkpoint)


def order_type_counts(spark: SparkSession, sink_root: str) -> DataFrame:
    return current_counts(spark, sink_root, ["order_date", "order_type"], ORDER_COUNTS_SCHEMA)


DROP_STATUS_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_rows", T.LongType()),
])


def drop_status_counts(spark: SparkSession, sink_root: str) -> DataFrame:
    return current_counts(spark, sink_root, ["source_file", "status"], DROP_STATUS_SCHEMA)

