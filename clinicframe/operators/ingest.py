"""Audited upsert of daily appointment files into the appointment table.

Semantics, per daily file in ascending name order:

* rows with a missing key (csn null, blank or the text NULL) or an over-long
  text value are rejected; exact repeats count once; a csn left with differing
  rows in one file is rejected in that file;
* each accepted row replaces the stored row with its csn (all 51 columns) or is
  inserted; nothing is deleted, so the last file wins;
* the change of each accepted csn (INSERT or UPDATE) is captured and the
  per-file counts are logged;
* after each file every '.0' is removed from the plan and payer ids and any
  text NULL becomes null, in all stored rows.

Applying a batch of files at once gives exactly the result of applying them
one by one: the accepted rows are ranked by file name within each csn (one shuffle
on csn, at most one row per file and csn), the last row wins, and each row is cleaned
as many times as files were applied from its own on. The order in which files
arrive does not matter, only their names do.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicframe import config
from clinicframe.functions.dates import file_date
from clinicframe.functions.text import is_missing_key, is_null_text, strip_float_suffix
from clinicframe.schemas import (
    APPOINTMENT_FILE_COLUMNS,
    APPOINTMENT_TEXT_COLUMNS,
    FLOAT_SUFFIX_COLUMNS,
    SOURCE_FILE,
)

MISSING_KEY = "missing_key"
TOO_LONG = "too_long"
CONFLICTING_DUPLICATE = "conflicting_duplicate"


# -- cleaning -----------------------------------------------------------------

def _clean_step_id(c: Column) -> Column:
    stripped = strip_float_suffix(c)
    return F.when(is_null_text(stripped), F.lit(None).cast("string")).otherwise(stripped)


def clean_columns(df: DataFrame, times: Column | int = 1) -> DataFrame:
    """Apply the post-load cleaning ``times`` times to every row.

    Removing '.0' can expose a new '.0' (``'..00'`` -> ``'.0'``), so for the id
    columns the step is repeated ``times`` times, stopping early once a value
    is too short to change further; NULL-text removal is idempotent.
    """
    k = F.lit(times) if isinstance(times, int) else times
    out = {}
    for name in APPOINTMENT_TEXT_COLUMNS:
        if name not in df.columns:
            continue
        c = F.col(name)
        if name in FLOAT_SUFFIX_COLUMNS:
            reps = F.least(k, F.floor(F.length(c) / 2).cast("int") + 1)
            cleaned = F.aggregate(F.sequence(F.lit(1), reps), c, lambda acc, _: _clean_step_id(acc))
            out[name] = F.when(k >= 1, F.when(reps >= 1, cleaned)).otherwise(c)
        else:
            out[name] = F.when((k >= 1) & is_null_text(c), F.lit(None).cast("string")).otherwise(c)
    return df.withColumns(out)


def clean_text(df: DataFrame) -> DataFrame:
    """One cleaning pass over raw rows: strip '.0' from the plan and payer ids, then text NULL to null."""
    out = {}
    for name in APPOINTMENT_TEXT_COLUMNS:
        c = F.col(name)
        if name in FLOAT_SUFFIX_COLUMNS:
            c = strip_float_suffix(c)
        out[name] = F.when(is_null_text(c), F.lit(None).cast("string")).otherwise(c)
    return df.withColumns(out)


# -- validation -----------------------------------------------------------------

def too_long(max_length: int = config.MAX_TEXT_LENGTH, wide=None) -> Column:
    wide = config.WIDE_TEXT_COLUMNS if wide is None else wide
    longest = F.greatest(*[F.length(c) for c in APPOINTMENT_TEXT_COLUMNS if c not in wide])
    return reduce(lambda a, b: a | b, [F.coalesce(n > F.lit(most), F.lit(False)) for n, most in [
        (longest, max_length), *[(F.length(c), most) for c, most in wide.items()]]])


def row_reason(malformed: Column | None = None) -> Column:
    """Reason a single row is rejected on its own, or null; ``malformed`` is the reader's reason, if it gives one."""
    first = F.when(is_missing_key("csn"), MISSING_KEY).when(too_long(), TOO_LONG)
    return first if malformed is None else F.coalesce(malformed, first)


def row_hash(*columns: str) -> Column:
    """64-bit hash of a row in which a null counts by its place."""
    nulls = reduce(lambda a, b: a.bitwiseOR(b), [F.shiftleft(F.col(c).isNull().cast("long"), i) for i, c in enumerate(columns)])
    return F.xxhash64(nulls, F.struct(*columns))


def file_contents(drops: DataFrame) -> DataFrame:
    """(source_file, n_rows, checksum) per daily file: its rows, whatever their order, decide the checksum."""
    found = drops.select(SOURCE_FILE, row_hash(*APPOINTMENT_FILE_COLUMNS).alias("h"))
    return found.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.xxhash64(F.sum(F.shiftright("h", 32)), F.bit_xor("h")).alias("checksum"))


@dataclass
class Validated:
    accepted: DataFrame   # source_file, csn, row (struct of the 51 columns): one per file and csn
    rejected: DataFrame   # the rejected input rows, whole, with source_file and reason


def hashed(drops: DataFrame, columns: tuple[str, ...] = APPOINTMENT_FILE_COLUMNS) -> DataFrame:
    """Rows with two independent hashes of all file columns, or of ``columns``, by which whole rows are compared."""
    row = row_hash(*columns)
    return drops.withColumns({"hash": row, "hash2": F.xxhash64(F.lit("2"), F.struct(*columns), row)})


def judged(rows: DataFrame, *spread_by: str) -> DataFrame:
    """Hashed rows with the final reason of each, null if accepted; an accepted row stays once per file and csn.

    ``rows`` carry the reason for which each is rejected on its own. Rows of one file and csn must
    agree in the ``spread_by`` columns, by which they may have been dealt to tasks before. The rows
    are sorted once, by file first, as a write by file needs them.
    """
    alike = F.when(F.col("reason").isNotNull(), F.col("hash"))  # rejected rows need no company
    order = Window.partitionBy(SOURCE_FILE, *spread_by, "csn", "alike").orderBy("hash", "hash2")
    group = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seen = rows.withColumn("alike", alike).withColumns({
        "nth": F.row_number().over(order),
        "differ": (F.min("hash").over(group) != F.max("hash").over(group)) | (F.min("hash2").over(group) != F.max("hash2").over(group))})
    reason = F.when(F.col("reason").isNull() & F.col("differ"), CONFLICTING_DUPLICATE).otherwise(F.col("reason"))
    return seen.withColumn("reason", reason).filter("nth = 1 or reason is not null").drop("alike", "nth", "differ", "hash", "hash2")


def reasoned(drops: DataFrame) -> DataFrame:
    """Rows with the reason for which each is rejected on its own; the reader's, in a column reject_reason, comes first."""
    return drops.withColumn("reason", row_reason(F.col("reject_reason") if "reject_reason" in drops.columns else None))


def validate(drops: DataFrame, keep: list[str] | None = None) -> Validated:
    """Split staged file rows into accepted (one per file and csn) and rejected rows with a reason.

    The accepted rows carry the ``keep`` columns (all 51 by default).
    """
    kept = [c for c in APPOINTMENT_FILE_COLUMNS if keep is None or c in keep or c == "csn"]
    rows = judged(reasoned(hashed(drops)))
    return Validated(rows.filter("reason is null").select(SOURCE_FILE, "csn", F.struct(*kept).alias("row")), rows.filter("reason is not null"))


def rejection_summary(rejected: DataFrame) -> DataFrame:
    """Rejected input rows per (file, csn as given, reason), repeats counted."""
    return rejected.groupBy(SOURCE_FILE, "csn", "reason").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


# -- applying files --------------------------------------------------------------

@dataclass
class Applied:
    table: DataFrame     # the 51 columns, one row per csn
    changes: DataFrame   # action, src_csn, src_import_date, file_name
    log: DataFrame       # import_date, rows_inserted, rows_updated, file_name


def file_index(spark: SparkSession, files: list[str]) -> DataFrame:
    """(source_file, idx): the place of each file in the order they apply, from 1."""
    schema = T.StructType([T.StructField(SOURCE_FILE, T.StringType()), T.StructField("idx", T.IntegerType())])
    return spark.createDataFrame([(f, i + 1) for i, f in enumerate(sorted(files))], schema)


def apply_files(accepted: DataFrame, files: list[str]) -> Applied:
    """Apply the accepted rows of ``files``, in name order, to an empty table.

    ``files`` lists every file applied, including files whose rows were all
    rejected, because each applied file triggers a cleaning pass.
    """
    n = len(files)
    w = Window.partitionBy("csn").orderBy("idx")
    ranked = accepted.join(F.broadcast(file_index(accepted.sparkSession, files)), SOURCE_FILE).select(
        "csn", "row", "idx", F.col(SOURCE_FILE).alias("file_name"),
        F.row_number().over(w).alias("rn"), F.lead("idx").over(w).alias("next_idx"),
    )
    last = ranked.filter(F.col("next_idx").isNull())
    rows = clean_columns(last.select("row.*", (F.lit(n + 1) - F.col("idx")).alias("__times")), F.col("__times"))
    table = rows.select(*[c for c in APPOINTMENT_FILE_COLUMNS if c in rows.columns])
    changes = ranked.select(
        F.when(F.col("rn") == 1, "INSERT").otherwise("UPDATE").alias("action"),
        F.col("csn").alias("src_csn"),
        file_date("file_name").alias("src_import_date"),
        "file_name",
    )
    return Applied(table, changes, load_log(changes))


def load_log(changes: DataFrame) -> DataFrame:
    """Inserted and updated counts per file; an action that did not occur is null, not 0."""
    agg = changes.groupBy("file_name").agg(
        F.count_if(F.col("action") == "INSERT").alias("ins"),
        F.count_if(F.col("action") == "UPDATE").alias("upd"),
    )
    return agg.select(
        file_date("file_name").alias("import_date"),
        F.nullif("ins", F.lit(0)).cast("long").alias("rows_inserted"),
        F.nullif("upd", F.lit(0)).cast("long").alias("rows_updated"),
        "file_name",
    )


def file_names(drops: DataFrame) -> list[str]:
    """Distinct daily file names in apply order (one per day, so the list is small)."""
    return sorted(r[0] for r in drops.select(SOURCE_FILE).distinct().collect())


def replay(drops: DataFrame, files: list[str] | None = None, keep: list[str] | None = None
           ) -> tuple[Validated, Applied]:
    """Validate and apply every daily file of ``drops`` to an empty table, without writing anything.

    ``keep`` limits the columns of the resulting table (validation still compares whole rows).
    """
    files = file_names(drops) if files is None else files
    v = validate(drops, keep)
    return v, apply_files(v.accepted, files)
