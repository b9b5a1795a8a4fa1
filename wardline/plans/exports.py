"""Extracts written for other teams: a de-identified research extract and the enriched
treatments as a table partitioned by year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans.common import enriched_patients, enriched_treatments
from wardline.plans.duckdb_text import ENRICHED_TREATMENTS, date_, local_ts
from wardline.session import work_dir
from wardline.sources import store

PARTITIONS = ["treatment_year", "treatment_month"]


def deidentify(enriched: DataFrame) -> DataFrame:
    """Stays without names or full dates: SHA-256 of the id, birth year, admission month."""
    return enriched.where(F.col("patient_id").isNotNull()).select(
        F.sha2(F.col("patient_id"), 256).alias("patient_key"),
        F.year("date_of_birth").alias("birth_year"),
        "gender",
        "diagnosis",
        F.trunc(F.to_date("admission_date"), "month").alias("admission_month"),
        "length_of_stay_days",
    )


def deidentified_extract(spark: SparkSession, input_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-identified extract to its own folder and return it as written."""
    out_dir = out_dir or work_dir(spark, "deidentified_extract")
    store.replace(deidentify(enriched_patients(spark, input_dir)), out_dir)
    return store.read(spark, out_dir)


def write_partitioned_treatments(enriched: DataFrame, out_dir: str) -> None:
    """Write enriched treatments partitioned by year and month.

    Dynamic partition overwrite replaces exactly the partitions present in the written rows and
    leaves the others.  Rows are range-partitioned by (year, month, treatment id) first: each task
    writes one or two table partitions, and a large month is split over several tasks and files
    instead of landing in one.
    """
    (
        enriched.repartitionByRange(*PARTITIONS, "treatment_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(out_dir)
    )


def partitioned_treatment_export(spark: SparkSession, input_dir: str, out_dir: str | None = None, run_ts=None) -> DataFrame:
    """Export enriched treatments partitioned by (year, month); rows stored per partition,
    counted from the written table."""
    out_dir = out_dir or work_dir(spark, "treatment_export")
    enriched = enriched_treatments(spark, input_dir, run_ts)
    write_partitioned_treatments(enriched, out_dir)
    stored = spark.read.schema(enriched.schema).parquet(out_dir)
    return stored.groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("row_count")).orderBy(F.asc_nulls_last("treatment_year"), F.asc_nulls_last("treatment_month"))


# Check SQL (DuckDB, tables registered as views under their names).
DEIDENTIFIED_EXTRACT_SQL = f"""
SELECT sha256(patient_id) AS patient_key, CAST(year({date_('date_of_birth')}) AS INTEGER) AS birth_year, gender, diagnosis,
       CAST(date_trunc('month', {local_ts('admission_date')}) AS DATE) AS admission_month,
       CAST(date_diff('day', CAST({local_ts('admission_date')} AS DATE), CAST({local_ts('discharge_date')} AS DATE)) AS INTEGER) AS length_of_stay_days
FROM patients WHERE patient_id IS NOT NULL
"""

PARTITIONED_TREATMENT_EXPORT_SQL = f"""
WITH t AS ({ENRICHED_TREATMENTS})
SELECT treatment_year, treatment_month, count(*) AS row_count FROM t GROUP BY 1, 2
"""
