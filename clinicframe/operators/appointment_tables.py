"""The appointment table with its history, load log, change capture and quarantine, as plain Parquet tables.

Tables under one root folder (on the cluster's shared file system)::

    rows      rows as they came, rejected ones with the reason    partitioned by source_file
    changes   merge action per accepted key                       partitioned by source_file
    table     last row of each encounter, cleaned                 partitioned by a hash of csn
    log       what each applied file held, inserted and updated   appended to; a file's last row counts

A load replaces the partitions of its files with Spark's dynamic partition overwrite, so running
it again, after a stop or with a corrected file, leaves the same tables as running it once. The
log is written last: a file counts as applied once all else is in place. Each written
partition also holds one row without values, so that a file or hash left without rows still
replaces what it had, and a table that lost a partition in a stop is noticed and made anew
from the rows. One load runs at a time.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicframe.functions.dates import file_date
from clinicframe.operators import ingest
from clinicframe.schemas import APPOINTMENT_FILE_COLUMNS, APPOINTMENT_FILE_SCHEMA, SOURCE_FILE

_FILE_ROWS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in APPOINTMENT_FILE_SCHEMA)
SCHEMAS = {
    "rows": f"{_FILE_ROWS}, reason string, line string, {SOURCE_FILE} string",
    "changes": f"action string, src_csn string, {SOURCE_FILE} string",
    "table": f"{_FILE_ROWS}, first_file string, last_file string, times_cleaned int, part int",
    "log": f"{SOURCE_FILE} string, n_rows long, checksum long, rows_inserted long, rows_updated long, applied_at timestamp",
}

ROWS_PER_TASK = 250_000  # few enough to be sorted in memory
ROWS_PER_SHARE = 50_000  # rows of one file that stay together
ROWS_TO_SEND = 1_000_000  # up to so many new rows, their keys are sent to all tasks


class AppointmentTables:
    """``parts`` is the number of partitions of the appointment table; it must stay the same for one root."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 16):
        self.spark, self.root, self.parts = spark, root.rstrip("/"), parts

    # -- reading ---------------------------------------------------------------
    def _read(self, name: str, files: list[str] | None = None) -> DataFrame:
        """A table, or only its partitions of ``files``, which must be there; the other folders are then not listed."""
        folder = f"{self.root}/{name}"
        paths = [folder] if files is None else [f"{folder}/{SOURCE_FILE}={_folder_name(f)}" for f in files]
        try:
            return self.spark.read.schema(SCHEMAS[name]).option("basePath", folder).parquet(*paths)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], SCHEMAS[name])

    def table(self, keep: list[str] | None = None) -> DataFrame:
        """The appointment table as last written; ``keep`` limits its columns."""
        return self._read("table").filter("csn is not null").select(*_kept(keep))

    def accepted(self) -> DataFrame:
        """Every accepted row as it came: source_file, csn and row, a struct of the file's columns."""
        return self._rows().select(SOURCE_FILE, "csn", F.struct(*APPOINTMENT_FILE_COLUMNS).alias("row"))

    def _rows(self, files: list[str] | None = None) -> DataFrame:
        return self._read("rows", files).filter("csn is not null and reason is null").drop("reason", "line")

    def _files_with_rows(self) -> set[str]:
        """Files that have a partition, from the folders' names alone."""
        return {unquote(unquote(p.rsplit(f"/{SOURCE_FILE}=")[-1].split("/")[0])) for p in self._read("rows").inputFiles()}

    def files(self) -> DataFrame:
        """Each applied file with its number of rows, their checksum, inserted and updated rows, and when it was applied."""
        held = F.struct("n_rows", "checksum", "rows_inserted", "rows_updated", "applied_at")
        return self._read("log").groupBy(SOURCE_FILE).agg(F.max_by(held, "applied_at").alias("held")).select(SOURCE_FILE, "held.*").filter("n_rows is not null")

    def log(self) -> DataFrame:
        logged = self.files().filter("rows_inserted is not null or rows_updated is not null")
        return logged.select(file_date(SOURCE_FILE).alias("import_date"), "rows_inserted", "rows_updated", F.col(SOURCE_FILE).alias("file_name"))

    def changes(self) -> DataFrame:
        return self._read("changes").filter("action is not null").select(
            "action", "src_csn", file_date(SOURCE_FILE).alias("src_import_date"), F.col(SOURCE_FILE).alias("file_name"))

    def quarantine(self) -> DataFrame:
        return self._read("rows").filter("reason is not null")

    def applied_files(self) -> list[str]:
        return sorted(r[0] for r in self.files().select(SOURCE_FILE).collect())

    # -- writing ---------------------------------------------------------------
    def _write(self, name: str, rows: DataFrame, by: str) -> None:
        """Replace the partitions of a table that occur in rows."""
        # tasks move their own files into the staging folder, from which whole partitions are put in place at the end
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option(
            "mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy(by).parquet(f"{self.root}/{name}")

    def _tasks(self, n_rows: int) -> int:
        return max(self.spark.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))

    def load(self, drops: DataFrame, files: list[str], contents: list[tuple] | None = None) -> None:
        """Apply these files, all rows of ``drops`` with their names, in the place that their names give them.

        A file applied before is replaced; encounters that it changed return to what the other files say.
        ``contents`` are the files' rows of :func:`ingest.file_contents`, where these are known.
        """
        if not files:
            return
        before = self._files_with_rows()
        rows = drops.filter(F.col(SOURCE_FILE).isin(files))
        if contents is None:
            contents = [tuple(r) for r in ingest.file_contents(rows).collect()]
        self._write("rows", self._judged(rows, files, {f: n for f, n, _ in contents}), SOURCE_FILE)
        known = self.files().drop("applied_at")
        other = [tuple(r) for r in known.collect() if r[0] not in set(files)]
        n_rows = sum(r[1] for r in contents) + sum(r[1] for r in other)
        self._append_log([*contents, *[r[:3] for r in other]], {*other}, self._merge(files, before, self._tasks(n_rows), sum(r[1] for r in contents)))

    def _judged(self, rows: DataFrame, files: list[str], sizes: dict[str, int]) -> DataFrame:
        """Judged rows and one without values per file, each file dealt in shares of bounded size to all tasks in turn."""
        tasks, dealt, shares = self._tasks(sum(sizes.values())), 0, []
        for f in sorted(files):
            n = 1 + sizes.get(f, 0) // ROWS_PER_SHARE
            shares.append((f, dealt, n))
            dealt += n
        shares = F.broadcast(self.spark.createDataFrame(shares, f"{SOURCE_FILE} string, first long, shares long"))
        apart = F.when(F.col("reason").isNull(), F.xxhash64("csn")).otherwise(F.col("hash"))
        task = F.pmod(F.col("first") + F.pmod(apart, F.col("shares")), F.lit(tasks)).cast("int").alias("task")
        kept = [*APPOINTMENT_FILE_COLUMNS, "reason", *[c for c in ("line",) if c in rows.columns], "hash", "hash2"]
        placed = ingest.reasoned(ingest.hashed(rows).join(shares, SOURCE_FILE)).select(*kept, F.coalesce(SOURCE_FILE, F.lit("")).alias(SOURCE_FILE), task)
        empty = shares.select(F.coalesce(SOURCE_FILE, F.lit("")).alias(SOURCE_FILE), F.pmod("first", F.lit(tasks)).cast("int").alias("task"))
        return ingest.judged(placed.unionByName(empty, allowMissingColumns=True).repartitionById(tasks, "task"), "task").drop("task")

    def withdraw(self, files: list[str]) -> None:
        """Undo these files: the tables become those of a load of all others."""
        self.load(self._rows().limit(0), files)

    def _append_log(self, contents: list[tuple], known: set[tuple], counts: list[tuple]) -> None:
        """Log the files of ``counts`` (file, inserted, updated), but not again what is ``known``."""
        held = {f: (f, n, checksum) for f, n, checksum in contents}
        found = [(*held.get(f, (f, None, None)), inserted, updated) for f, inserted, updated in counts]
        logged = self.spark.createDataFrame([r for r in found if r not in known], SCHEMAS["log"].rsplit(",", 1)[0])
        logged.withColumn("applied_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def _parted(self, brought: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Rows of the appointment table whose encounters are in ``brought``, a small batch, and all others, which stay where they are read."""
        stored, keys = self._read("table").filter("csn is not null"), F.broadcast(brought.select("csn"))
        return stored.join(keys, "csn", "left_semi").drop("part"), stored.join(keys, "csn", "left_anti")

    def _merge(self, files: list[str], before: set[str], tasks: int, n_new: int) -> list[tuple]:
        """Bring changes and table up to date with the ``n_new`` rows of ``files``; ``before`` are all files that had rows.

        Returns (file, inserted, updated) for each file whose changes were written, null where there are none.
        """
        replaced = sorted(before & set(files))
        brought = self._rows(files)
        held = self._read("table").filter("csn is not null").drop("part")
        touched, unchanged = set(files), None
        if before and self._read("table").select("part").distinct().count() < self.parts:
            touched |= before
            pool = _versions(self._rows())
        elif replaced:
            gone = held.filter(F.col("first_file").isin(replaced) | F.col("last_file").isin(replaced)).select("csn")
            others = self._rows().filter(~F.col(SOURCE_FILE).isin(files)).join(gone, "csn", "left_semi")
            pool = held.join(gone, "csn", "left_anti").unionByName(_versions(others)).unionByName(_versions(brought))
        else:
            if before and min(files) > max(before) and n_new <= ROWS_TO_SEND:  # an earlier file may change what others logged
                held, unchanged = self._parted(brought)
            pool = held.unionByName(_versions(brought))
        first = pool.groupBy("csn").agg(F.min("first_file").alias("first_file"))
        if before and min(files) <= max(before):  # rows of other files may have become the first of their encounter, or no longer be it
            moved = held.select("csn", F.col("first_file").alias("was")).join(first, "csn", "full").filter("not (was <=> first_file)")
            touched |= {r[0] for r in moved.select(F.explode(F.array("was", "first_file"))).dropna().distinct().collect()}
        told = brought if touched == set(files) else self._rows().filter(F.col(SOURCE_FILE).isin(list(touched)))
        changes = told.select(SOURCE_FILE, F.col("csn").alias("src_csn")).join(
            first.withColumnRenamed("csn", "src_csn"), "src_csn").select(
            F.when(F.col("first_file") == F.col(SOURCE_FILE), "INSERT").otherwise("UPDATE").alias("action"), "src_csn", SOURCE_FILE).persist()
        try:
            empty = self.spark.createDataFrame([(f,) for f in sorted(touched)], f"{SOURCE_FILE} string")
            self._write("changes", changes.unionByName(empty, allowMissingColumns=True).repartition(tasks, SOURCE_FILE), SOURCE_FILE)
            counts = {r[0]: r for r in changes.groupBy(SOURCE_FILE).agg(*[
                F.nullif(F.count_if(F.col("action") == action), F.lit(0)) for action in ("INSERT", "UPDATE")]).collect()}
        finally:
            changes.unpersist()

        slots = self.parts * -(-tasks // self.parts)  # each partition of the table is written by the same number of tasks
        empty = self.spark.createDataFrame([(p,) for p in range(self.parts)], "slot int")
        dealt = pool.withColumn("slot", F.pmod(F.xxhash64("csn"), F.lit(slots)).cast("int")).unionByName(empty, allowMissingColumns=True)
        dealt = dealt.repartitionById(slots, "slot").withColumn("part", F.col("slot") % self.parts)
        versions = Window.partitionBy("part", "slot", "csn").orderBy("last_file")
        merged = dealt.withColumns({"first_file": F.min("first_file").over(versions), "later": F.lead("last_file").over(versions)}).filter(
            "later is null").drop("slot", "later")
        if unchanged is not None:
            merged = merged.unionByName(unchanged)
        order = ingest.file_index(self.spark, sorted({*self.applied_files(), *files})).withColumnRenamed(SOURCE_FILE, "last_file")
        due = order.select("last_file", (F.lit(order.count() + 1) - F.col("idx")).alias("due"))
        rows = merged.join(F.broadcast(due), "last_file", "left")
        rows = ingest.clean_columns(rows.withColumn("__times", F.greatest(F.col("due") - F.col("times_cleaned"), F.lit(0))), F.col("__times"))
        rows = rows.select(*APPOINTMENT_FILE_COLUMNS, "first_file", "last_file", F.greatest("due", "times_cleaned").alias("times_cleaned"), "part")
        self._write("table", rows, "part")
        return [tuple(counts.get(f, (f, None, None))) for f in sorted(touched)]


def _folder_name(value: str) -> str:
    """A partition's value as Spark writes it in the name of its folder."""
    return re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value)


def _kept(keep: list[str] | None) -> list[str]:
    return [c for c in APPOINTMENT_FILE_COLUMNS if keep is None or c in keep or c == "csn"]


def _versions(rows: DataFrame) -> DataFrame:
    """Rows as they came, in the shape of the appointment table."""
    return rows.select(*APPOINTMENT_FILE_COLUMNS, F.col(SOURCE_FILE).alias("first_file"), F.col(SOURCE_FILE).alias("last_file"),
                       F.lit(0).alias("times_cleaned"))


def load_new_files(tables: AppointmentTables, drops: DataFrame, files_per_load: int = 500, max_loads: int | None = None) -> AppointmentTables:
    """Apply every daily file of ``drops`` that is new or holds other rows than when it was applied, in name order.

    ``files_per_load`` bounds the files of one load; ``max_loads`` stops early, as a planned pause.
    Running again goes on with the first file not yet applied.
    """
    known = {tuple(r) for r in tables.files().select(SOURCE_FILE, "n_rows", "checksum").collect()}
    held = {tuple(r) for r in ingest.file_contents(drops).collect()}
    pending = sorted(held - known)
    for i, start in enumerate(range(0, len(pending), files_per_load)):
        if i == max_loads:
            break
        contents = pending[start:start + files_per_load]
        tables.load(drops, [r[0] for r in contents], contents)
    return tables
