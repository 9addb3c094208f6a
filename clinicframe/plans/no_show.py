"""No-show risk: a logistic model of booking-time features, trained on past outcomes.

Features use only what is known when the appointment is booked: lead days,
weekday, hour and month of the slot, specialty and department, booking
weekday, and the patient's age band and sex. Training rows are completed or
no-show visits up to ``train_end``; the months after it are held out and
scored. Training runs on Spark ML (distributed L-BFGS over the partitions);
the fitted pipeline is saved so a daily job can score new bookings with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicframe import config
from clinicframe.functions.dates import age_in_years
from clinicframe.functions.text import norm, read_int, report_label
from clinicframe.operators.joins import spread_left_join

CATEGORICAL = ("specialty", "department", "slot_weekday", "slot_hour", "slot_month", "booked_weekday",
               "lead_band", "age_band", "sex")
NUMERIC = ("lead_days", "lead_missing", "age_years")


def booking_features(appointments: DataFrame, patients: DataFrame) -> DataFrame:
    """One feature row per appointment, from columns known at booking (never the outcome)."""
    people = patients.select("mrn", "birth_date", F.upper(F.trim("sex")).alias("sex"))
    a = spread_left_join(appointments.select(
        "csn", "mrn", "appt_date", "appt_time", "appt_made_date", "appt_status",
        report_label("dept_specialty_name").alias("specialty"),
        F.col("department_name").alias("department"),
        read_int("days_to_appt").alias("lead_days"),
    ), people, "mrn")
    lead = F.when(F.col("lead_days") >= 0, F.col("lead_days"))
    age = age_in_years("birth_date", "appt_date")
    lead_band = (
        F.when(lead.isNull(), "unknown").when(lead == 0, "0").when(lead <= 3, "1-3").when(lead <= 7, "4-7")
        .when(lead <= 14, "8-14").when(lead <= 30, "15-30").when(lead <= 60, "31-60").otherwise("61+")
    )
    age_band = (
        F.when(age.isNull() | (age < 0), "unknown").when(age < 18, "0-17").when(age < 35, "18-34")
        .when(age < 50, "35-49").when(age < 65, "50-64").otherwise("65+")
    )
    return a.select(
        "csn", "appt_date", "appt_status",
        F.coalesce("specialty", F.lit("UNKNOWN")).alias("specialty"),
        F.coalesce("department", F.lit("UNKNOWN")).alias("department"),
        F.coalesce(F.dayofweek("appt_date").cast("string"), F.lit("unknown")).alias("slot_weekday"),
        F.coalesce(F.hour("appt_time").cast("string"), F.lit("unknown")).alias("slot_hour"),
        F.coalesce(F.month("appt_date").cast("string"), F.lit("unknown")).alias("slot_month"),
        F.coalesce(F.dayofweek("appt_made_date").cast("string"), F.lit("unknown")).alias("booked_weekday"),
        lead_band.alias("lead_band"),
        age_band.alias("age_band"),
        F.coalesce("sex", F.lit("U")).alias("sex"),
        F.coalesce(lead, F.lit(0)).cast("double").alias("lead_days"),
        F.when(lead.isNull(), 1.0).otherwise(0.0).alias("lead_missing"),
        F.coalesce(age, F.lit(40)).cast("double").alias("age_years"),
    )


def _pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001,
                            elasticNetParam=0.0)
    return Pipeline(stages=[*idx, enc, vec, lr])


def outcome_rows(features: DataFrame) -> DataFrame:
    s = norm("appt_status")
    return features.filter(s.isin(config.COMPLETED, config.NO_SHOW)).withColumn(
        "label", F.when(s == config.NO_SHOW, 1.0).otherwise(0.0)
    )


def train_and_score(appointments: DataFrame, patients: DataFrame, model_path: str,
                    train_end: dt.date = dt.date(2025, 6, 30),
                    score_start: dt.date = dt.date(2025, 7, 1),
                    score_end: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Fit on outcomes up to ``train_end``, save the model to ``model_path``, score the held-out months."""
    rows = outcome_rows(booking_features(appointments, patients))
    # The fit makes one pass per indexer plus the optimiser's passes; keep the features for them.
    train = rows.filter(F.col("appt_date") <= F.lit(train_end)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = _pipeline().fit(train)
    finally:
        train.unpersist()
    model.write().save(model_path)
    scored = rows.filter((F.col("appt_date") >= F.lit(score_start)) & (F.col("appt_date") <= F.lit(score_end)))
    return score(PipelineModel.load(model_path), scored)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    return out.select(
        F.col("csn").cast("long").alias("csn"),
        vector_to_array("probability")[1].cast("double").alias("no_show_probability"),
    )
