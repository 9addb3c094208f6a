"""Joins that keep rows with one key, or without a key, from meeting in one task.

Adaptive execution splits a join partition that one frequent key has swollen once it is
large. Where the rows of each key have been counted anyway, join_counted needs no such luck.
Rows whose key is null match nothing, yet a left or anti join would send all of them to one
task; spread_left_join spreads them by a hash of the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_left_join(big: DataFrame, small: DataFrame, key: str, how: str = "left") -> DataFrame:
    """``big.join(small, key, how)`` for a left or left anti join, with the null keys of ``big`` spread over all tasks."""
    spread = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*big.columns), F.lit(1 << 20))).otherwise(F.lit(-1))
    return big.withColumn("__spread", spread).join(
        small.withColumn("__spread", F.lit(-1).cast("long")), [key, "__spread"], how).drop("__spread")


def join_counted(rows: DataFrame, found: DataFrame, keys: list[str], how: str = "inner", share: int = 500) -> DataFrame:
    """``rows.join(found.drop("n"), keys, how)`` for an inner or left semi join, however many rows one key has.

    ``found`` has one row per key and in column n how many of ``rows`` have it. Keys of more than
    one in ``share`` rows are fewer than ``share``, so they are broadcast and their rows stay where
    they are; only the others are shuffled. Both tables are read several times and should be stored.
    """
    most = rows.count() // share
    frequent = F.broadcast(found.filter(F.col("n") > most).drop("n"))
    others = rows.join(frequent.select(*keys), keys, "left_anti").join(found.filter(F.col("n") <= most).drop("n"), keys, how)
    return rows.join(frequent, keys, how).unionByName(others)
