"""Exact duplicates by progressive refinement, in DataFrame expressions only.

Texts are equal when they agree after each run of ASCII white space becomes one space.
Rows are first grouped by length, groups of two and more by a hash of the first
characters, and only rows that still share a group have their full text hashed. Every
grouping is a count that combines map-side, and counts return to the rows by a join that
leaves the rows of a frequent length or text where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicframe.llm.words import SPACES
from clinicframe.operators.joins import join_counted
from clinicframe.session import stored
from clinicframe.sources.tables import read_table


def normalised(text: str):
    """Text with each run of ASCII white space as one space; null as empty text."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, " ")


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows whose key values occur in more than one row; rows must be stored."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return join_counted(rows, stored(counts, "dedup-counts"), list(keys), "left_semi")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = 256) -> DataFrame:
    """One row per input row: (id_col, keep_id, group_size, kept, digest).

    Of equal texts the row with the smallest id stays. Null, empty and blank-free empty
    texts are equal to each other. A row without an id is never grouped and stays, with a
    null keep_id. Rows that repeat an id and a text count as copies and share one verdict.
    digest is the SHA-256 of the normalised text, null where shorter keys settled the row.
    Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), normalised(text_col).alias("body"))
    keys = stored(docs.select("id", F.length("body").alias("n_chars"),
                              F.xxhash64(F.substring("body", 1, prefix_chars)).alias("head")), "dedup-keys")
    same_length = stored(_shared(keys, "n_chars").filter("id is not null"), "dedup-lengths")
    open_ids = stored(_shared(same_length, "n_chars", "head").select("id").distinct(), "dedup-open")
    hashed = docs.join(open_ids, "id", "left_semi").select("id", F.sha2("body", 256).alias("digest"))
    hashed = stored(hashed, "dedup-hashes")
    groups = stored(hashed.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"), F.count(F.lit(1)).alias("n")), "dedup-groups")
    settled = keys.join(open_ids, "id", "left_anti").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(None).cast("string").alias("digest"))
    found = settled.unionByName(join_counted(hashed, groups, ["digest"]))
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size",
                        F.coalesce(F.col("id") == F.col("keep_id"), F.lit(True)).alias("kept"), "digest")


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs that duplicate_groups keeps, with all their columns.

    Of rows that repeat both id and text one stays, whichever comes first. Rows without an id stay.
    """
    groups = duplicate_groups(docs, id_col, text_col).filter("group_size > 1")
    texts = stored(groups.groupBy(F.col(id_col).alias("id"), "digest", "kept").agg((F.count(F.lit(1)) > 1).alias("again")).filter("again or not kept"), "dedup-copies")
    by_id = texts.groupBy("id").agg(F.collect_list(F.struct("digest", "kept")).alias("copies"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(id_col).alias("id"))  # the join moves each text once
    digest = F.when(F.col("copies").isNotNull(), F.sha2(normalised(f"doc.`{text_col}`"), 256))
    rows = rows.join(by_id, "id", "left").select("doc", "id", "copies", digest.alias("digest"))
    rows = rows.select("doc", "id", "digest", F.get(F.filter("copies", lambda c: c["digest"] == F.col("digest")), F.lit(0))["kept"].alias("kept"))
    left = rows.filter("kept is null").select("doc")
    if not texts.filter("kept").isEmpty():
        left = left.unionByName(rows.filter("kept").groupBy("id", "digest").agg(F.first("doc").alias("doc")).select("doc"))
    return left.select(*[F.col(f"doc.`{c}`") for c in docs.columns])


def document_duplicates(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Every document with the one that stays for it, its group's size and the SHA-256 of its normalised text."""
    docs = read_table(spark, warehouse_dir, "documents")
    copies = duplicate_groups(docs).filter("group_size > 1").withColumnRenamed("digest", "text_sha256").distinct()
    return docs.select("doc_id", F.sha2(normalised("text"), 256).alias("text_sha256")).join(copies, ["doc_id", "text_sha256"], "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("kept", F.lit(True)).alias("kept"), "text_sha256")
