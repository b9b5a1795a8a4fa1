"""Typing, enrichment and cleaning of the three datasets.

Each transform keeps one output row per input row, so it is a chain of projections: Catalyst
collapses it into a single ``Project`` inside the scan's code-generated stage, with no shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import (
    age_at_admission,
    clamp,
    cost_category,
    fill_default,
    floor_at,
    full_name,
    length_of_stay_days,
    parse_date,
    parse_instant,
    parse_local_datetime,
    parse_number,
    present_text,
    valid_cost,
)
from wardline.sources.tables import ANALYSIS_COLUMNS, PATIENT_COLUMNS, TREATMENT_COLUMNS


def _ts(run_ts: _dt.datetime) -> Column:
    return F.lit(run_ts).cast("timestamp")


def type_patients(df: DataFrame) -> DataFrame:
    """The nine patient columns with their contract types; other columns pass through."""
    return df.withColumns(
        {
            "date_of_birth": parse_date("date_of_birth"),
            "admission_date": parse_local_datetime("admission_date"),
            "discharge_date": parse_local_datetime("discharge_date"),
            "created_at": parse_instant("created_at"),
        }
    )


def type_treatments(df: DataFrame) -> DataFrame:
    """The eight treatment columns with their contract types; other columns pass through."""
    return df.withColumns(
        {
            "treatment_date": parse_local_datetime("treatment_date"),
            "cost": parse_number("cost"),
            "created_at": parse_instant("created_at"),
        }
    )


def enrich_patients(df: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Typed patient rows plus age at admission, stay length, full name, flags and the run stamp."""
    typed = type_patients(df).select(*PATIENT_COLUMNS)
    return typed.withColumns(
        {
            "age_at_admission": age_at_admission("admission_date", "date_of_birth"),
            "length_of_stay_days": length_of_stay_days("admission_date", "discharge_date"),
            "full_name": full_name("first_name", "last_name"),
            "has_valid_dates": F.col("admission_date").isNotNull() & F.col("discharge_date").isNotNull(),
            "has_valid_diagnosis": present_text("diagnosis"),
            "processed_at": _ts(run_ts),
        }
    )


def enrich_treatments(df: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Typed treatment rows plus date parts, cost band, flags and the run stamp."""
    typed = type_treatments(df).select(*TREATMENT_COLUMNS)
    d = F.col("treatment_date")
    return typed.withColumns(
        {
            "treatment_year": F.year(d),
            "treatment_month": F.month(d),
            "treatment_day_of_week": F.dayofweek(d),
            "cost_category": cost_category("cost"),
            "has_valid_cost": valid_cost("cost"),
            "has_valid_doctor": present_text("doctor_name"),
            "has_valid_treatment_type": present_text("treatment_type"),
            "processed_at": _ts(run_ts),
        }
    )


def clean_analysis_columns(df: DataFrame) -> DataFrame:
    """Impute and clamp the outcome columns in place; rows are never dropped.

    Idempotent: every rule maps its own output to itself.
    """
    return df.withColumns(
        {
            "gender": fill_default("gender", "Unknown"),
            "condition": fill_default("condition", "Unknown"),
            "procedure": fill_default("procedure", "Unknown"),
            "outcome": fill_default("outcome", "Unknown"),
            "readmission": fill_default("readmission", "No"),
            "satisfaction": clamp(F.col("satisfaction").cast("bigint"), 3, 1, 5),
            "age": clamp(F.col("age").cast("bigint"), 0, 0, 120),
            "cost": floor_at("cost", 0.0, 0.0),
            "length_of_stay": floor_at(F.col("length_of_stay").cast("bigint"), 0, 0),
        }
    )


def clean_analysis(df: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Cleaned outcome rows in contract order, stamped with the load time."""
    return clean_analysis_columns(df.select(*ANALYSIS_COLUMNS)).withColumn("created_at", _ts(run_ts))
