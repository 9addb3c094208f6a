"""Compare a Spark report with its DuckDB formulation over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from clinicframe.sources.tables import TABLES


def duckdb_rows(warehouse_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(warehouse_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, warehouse_dir: str, sql: str, show: int = 5) -> None:
    cols, expected = duckdb_rows(warehouse_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    got = [tuple(r) for r in df.collect()]
    g, e = normalise(got), normalise(expected)
    if g != e:
        missing = list((e - g).elements())[:show]
        extra = list((g - e).elements())[:show]
        raise AssertionError(
            f"rows differ: spark={len(got)} duckdb={len(expected)}\n"
            f"only in duckdb: {missing}\nonly in spark: {extra}"
        )
