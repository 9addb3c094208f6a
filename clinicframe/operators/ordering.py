"""Final ordering of a report (ascending, nulls first), applied only to the finished result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sort a finished report by ``keys``; a range-partitioned sort, so the output need not fit one task."""
    return df.orderBy(*[F.asc_nulls_first(k) for k in keys])
