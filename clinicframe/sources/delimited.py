"""Pipe-delimited daily appointment files: reading with the declared schema, and writing them.

Files have one header line, fields separated by '|', no quoting or escaping
(a '"' inside a value is literal), an empty field for null, dates as
yyyy-MM-dd and timestamps as yyyy-MM-dd HH:mm:ss.ffffff. Columns are matched by
position against the declared 51-column schema. A line with another number of fields or an
unreadable date is not guessed at: it keeps its text in ``line`` and a reason in
``reject_reason``, and all its columns are null.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicframe.schemas import APPOINTMENT_FILE_COLUMNS, APPOINTMENT_FILE_SCHEMA, SOURCE_FILE

WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}$"
HEADER = "|".join(APPOINTMENT_FILE_COLUMNS)
FIELD_COUNT = "field_count"
BAD_DATE = "bad_date"

WRITE_OPTIONS: dict[str, str] = {
    "sep": "|",
    "header": "true",
    "quote": "",
    "escapeQuotes": "false",
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": DATE_FORMAT,
    "timestampNTZFormat": WRITE_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """The columns of ``lines`` (one is ``line``), reject_reason and the 51 typed columns, null where rejected."""
    fields = F.split("line", r"\|", -1)
    values, unreadable = [], F.lit(False)
    for i, field in enumerate(APPOINTMENT_FILE_SCHEMA.fields):
        text = F.nullif(F.get(F.col("__fields"), F.lit(i)), F.lit(""))
        kind = field.dataType.simpleString()
        if kind != "string":
            read = F.when(text.rlike(DATE_PATTERN if kind == "date" else TIMESTAMP_PATTERN), text.try_cast(kind))
            unreadable = unreadable | (text.isNotNull() & read.isNull())
            text = read
        values.append(text.alias(field.name))
    reason = F.when(F.size("__fields") != len(values), FIELD_COUNT).when(unreadable, BAD_DATE)
    # A generator, unlike a projection, is not repeated inside the filters that follow.
    row = F.inline(F.array(F.struct(reason.alias("reject_reason"), *values)))
    typed = lines.withColumn("__fields", fields).select(*lines.columns, row)
    return typed.select(*lines.columns, "reject_reason", *[
        F.when(F.col("reject_reason").isNull(), F.col(c)).alias(c) for c in APPOINTMENT_FILE_COLUMNS])


def _parsed_files(text: DataFrame) -> DataFrame:
    lines = text.select(F.col("value").alias("line"), F.col("_metadata.file_name").alias(SOURCE_FILE))
    parsed = parse_lines(lines.filter(F.lower("line") != HEADER))
    return parsed.select(*APPOINTMENT_FILE_COLUMNS, SOURCE_FILE, "reject_reason",
                         F.when(F.col("reject_reason").isNotNull(), F.col("line")).alias("line"))


def read_appointment_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read daily appointment files: the declared columns, ``source_file``, ``reject_reason`` and a rejected ``line``."""
    return _parsed_files(spark.read.text(paths))


def stream_appointment_files(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same files as a stream: each file arriving in ``inbox`` is read once."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _parsed_files(reader.text(inbox))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_daily_files(df: DataFrame, out_dir: str, first_mtime_ms: int | None = None) -> list[str]:
    """Write one pipe-delimited file per ``source_file`` value, named by it, into ``out_dir``.

    Rows of one daily file go to one task (the file must be a single text file);
    Spark writes them under a staging folder made here, and each file is then
    moved to its name. With ``first_mtime_ms`` the files get increasing
    modification times in name order, as if they had arrived one by one.
    Returns the written file names in name order.
    """
    spark = df.sparkSession
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    (
        df.select(*APPOINTMENT_FILE_COLUMNS, SOURCE_FILE)
        .repartition(SOURCE_FILE)
        .write.partitionBy(SOURCE_FILE)
        .options(**WRITE_OPTIONS)
        .csv(staging)
    )
    fs, root = _fs(spark, staging)
    jvm = spark.sparkContext._jvm
    moved = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(f"{SOURCE_FILE}="):
            continue
        target_name = unquote(name[len(SOURCE_FILE) + 1:])
        parts = [s.getPath() for s in fs.listStatus(status.getPath()) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {target_name}, found {len(parts)}")
        target = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{target_name}")
        if not fs.rename(parts[0], target):
            raise RuntimeError(f"could not move {parts[0]} to {target}")
        moved.append((target_name, target))
    fs.delete(root, True)
    moved.sort()
    if first_mtime_ms is not None:
        for i, (_, target) in enumerate(moved):
            fs.setTimes(target, first_mtime_ms + 1000 * i, -1)
    return [n for n, _ in moved]
