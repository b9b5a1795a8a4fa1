"""The three datasets, typed and enriched or cleaned, as jobs of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.plans.common import cleaned_analysis, enriched_patients, enriched_treatments
from wardline.plans.duckdb_text import CLEANED_ANALYSIS, cost_band, date_, instant, local_ts, number


def enrich_patients(spark: SparkSession, input_dir: str, run_ts=None) -> DataFrame:
    """Typed patient stays with age at admission, stay length, full name, flags and run stamp."""
    return enriched_patients(spark, input_dir, run_ts)


def enrich_treatments(spark: SparkSession, input_dir: str, run_ts=None) -> DataFrame:
    """Typed treatments with date parts, cost band, flags and run stamp."""
    return enriched_treatments(spark, input_dir, run_ts)


def clean_hospital_analysis(spark: SparkSession, input_dir: str, run_ts=None) -> DataFrame:
    """Outcome records imputed and clamped in place, stamped with the load time."""
    return cleaned_analysis(spark, input_dir, run_ts)


# Check SQL (DuckDB) for a run with the run timestamp 2025-03-01 00:00:00 UTC.
CHECK_RUN_TS = "2025-03-01T00:00:00+00:00"
_RUN_TS_SQL = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"

ENRICH_PATIENTS_SQL = f"""
SELECT patient_id, first_name, last_name, {date_('date_of_birth')} AS date_of_birth, gender,
       {local_ts('admission_date')} AS admission_date, {local_ts('discharge_date')} AS discharge_date, diagnosis,
       {instant('created_at')} AS created_at,
       CAST(year({local_ts('admission_date')}) - year({date_('date_of_birth')}) AS INTEGER) AS age_at_admission,
       CAST(date_diff('day', CAST({local_ts('admission_date')} AS DATE), CAST({local_ts('discharge_date')} AS DATE)) AS INTEGER) AS length_of_stay_days,
       first_name || ' ' || last_name AS full_name,
       {local_ts('admission_date')} IS NOT NULL AND {local_ts('discharge_date')} IS NOT NULL AS has_valid_dates,
       coalesce(length(diagnosis) > 0, false) AS has_valid_diagnosis,
       {_RUN_TS_SQL} AS processed_at
FROM patients
"""

ENRICH_TREATMENTS_SQL = f"""
SELECT treatment_id, patient_id, treatment_type, {local_ts('treatment_date')} AS treatment_date, doctor_name, treatment_notes,
       {number('cost')} AS cost, {instant('created_at')} AS created_at,
       CAST(year({local_ts('treatment_date')}) AS INTEGER) AS treatment_year,
       CAST(month({local_ts('treatment_date')}) AS INTEGER) AS treatment_month,
       CAST(dayofweek({local_ts('treatment_date')}) + 1 AS INTEGER) AS treatment_day_of_week,
       {cost_band(number('cost'))} AS cost_category,
       coalesce({number('cost')} >= 0, false) AS has_valid_cost,
       coalesce(length(doctor_name) > 0, false) AS has_valid_doctor,
       coalesce(length(treatment_type) > 0, false) AS has_valid_treatment_type,
       {_RUN_TS_SQL} AS processed_at
FROM treatments
"""

CLEAN_HOSPITAL_ANALYSIS_SQL = f"SELECT *, {_RUN_TS_SQL} AS created_at FROM ({CLEANED_ANALYSIS})"
