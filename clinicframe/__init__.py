"""Clinic analytics on Spark.

DataFrame operators and report jobs for an outpatient clinic warehouse:
audited upserts of daily appointment files, business-day counts, fiscal
volume KPIs and targets, new-patient access metrics, primary-care gap
cohorts, order-set usage, charge and feed-quality reports.

Every job is a function from DataFrames (or a folder of Parquet tables) to a
DataFrame, built from native Spark expressions so that Catalyst can prune,
push down and plan the work.
"""

__version__ = "0.1.0"
