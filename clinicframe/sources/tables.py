"""Parquet table access for the clinic warehouse.

Each table lives in ``<base_dir>/<name>.parquet``. Reads are lazy; Catalyst
prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "appointment_drops",
    "appointments",
    "charges",
    "procedure_catalog",
    "dim_date",
    "patients",
    "pcp_snapshot",
    "nurse_only_patients",
    "order_set_events",
    "appointment_file_lines",
    "department_directory",
    "provider_directory",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one warehouse table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(base_dir, name))


class Warehouse:
    """Lazy accessor for the warehouse tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str, ingested=None, **tables: DataFrame):
        """``tables`` take the place of those in the folder; ``ingested`` holds appointment tables that are up to date."""
        self.spark = spark
        self.base_dir = base_dir
        self.ingested = ingested
        self.__dict__.update(tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
