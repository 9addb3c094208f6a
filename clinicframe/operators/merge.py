"""Keyed upsert and change capture for any two DataFrames with the same columns.

``upsert`` keeps every target row whose key is not in the source, replaces the
others by the source row (all columns, nulls included) and inserts new keys;
nothing is deleted. It is one union and one aggregate per key that keeps the
source row when there is one (``max_by`` on the side flag, a partial aggregate,
so a very frequent key is combined map-side). Source keys must be unique:
``duplicate_keys`` finds offending keys before a merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(source: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur more than once in ``source``, with their row count."""
    return source.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows replaced by source rows with equal keys, plus new source rows."""
    cols = target.columns
    values = [c for c in cols if c not in keys]
    both = target.select(*cols, F.lit(0).alias("__side")).unionByName(
        source.select(*cols, F.lit(1).alias("__side"))
    )
    if not values:
        return both.select(*keys).distinct()
    merged = both.groupBy(*keys).agg(F.max_by(F.struct(*values), "__side").alias("__v"))
    return merged.select(*[F.col(k) for k in keys], *[F.col(f"__v.{c}").alias(c) for c in values]).select(*cols)


def change_capture(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """For each source key: 'UPDATE' when the target has it, else 'INSERT'."""
    known = target.select(*keys).distinct().withColumn("__known", F.lit(True))
    return source.select(*keys).join(known, keys, "left").select(
        *keys, F.when(F.col("__known"), "UPDATE").otherwise("INSERT").alias("action")
    )
