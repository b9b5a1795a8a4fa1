"""The joined table of treatments that dashboards read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import cost_category
from wardline.operators.skew import salted_join
from wardline.operators.versions import latest_per_key
from wardline.plans.duckdb_text import cost_band, full_lower, spaced_nfc, type_key
from wardline.plans.history import INCREMENTAL_TREATMENT_LOAD_SQL, UPSERT_PATIENTS_SQL, typed_patient_master, typed_treatment_master
from wardline.plans.text import doctor_name_key, normalize_treatment_types
from wardline.session import checkpoint_root, work_dir
from wardline.sources import catalog, tables

COMMENTS = {
    "treatment_id": "One row per treatment, as last delivered",
    "treatment_type": "Most common spelling of the type",
    "doctor_key": "Doctor's name without title, case and spacing",
    "cost_category": "Cost band",
    "diagnosis": "Diagnosis of the patient's latest record",
    "age": "Year of treatment minus year of birth",
    "in_stay": "Whether the treatment falls into the stay of the patient's latest record",
}


def reporting_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Treatments as last delivered, with unified spellings and the attributes of their patient's latest record."""
    checkpoint_root(spark)
    given = typed_treatment_master(latest_per_key(tables.treatments(spark, input_dir), "treatment_id"))
    given = doctor_name_key(given, "doctor_name", "doctor_key").withColumn("doctor_key", F.when(F.length("doctor_key") > 0, F.col("doctor_key")))
    given = given.select("treatment_id", "patient_id", "treatment_date", F.col("treatment_type").alias("raw_type"), "doctor_key", "cost").checkpoint()
    types = normalize_treatment_types(spark, input_dir).select("raw_type", F.col("canonical_type").alias("treatment_type"))
    patients = typed_patient_master(latest_per_key(tables.patients(spark, input_dir), "patient_id"))
    patients = patients.select("patient_id", "diagnosis", "gender", "date_of_birth", "admission_date", "discharge_date")
    joined = salted_join(salted_join(given, types, "raw_type", "left"), patients, "patient_id", "left")
    date, admission, discharge = F.col("treatment_date"), F.col("admission_date"), F.col("discharge_date")
    in_stay = F.when(date.isNotNull() & (discharge >= admission), date.between(admission, discharge))
    age = F.year(date) - F.year("date_of_birth")
    return joined.select(
        "treatment_id", "patient_id", "treatment_date", "treatment_type", "doctor_key", "cost", cost_category("cost").alias("cost_category"),
        "diagnosis", "gender", age.alias("age"), in_stay.alias("in_stay"),
    )


def treatment_reporting_table(spark: SparkSession, input_dir: str, database: str = "hospital_reporting", name: str = "treatments") -> DataFrame:
    """Store the joined treatments under a name that dashboards query; a rerun replaces the rows once it is through."""
    catalog.create_database(spark, database, work_dir(spark, "databases"))
    catalog.publish(reporting_rows(spark, input_dir), database, name, comments=COMMENTS)
    return catalog.read(spark, database, name)


# Check SQL (DuckDB, tables registered as views under their names).
TREATMENT_REPORTING_TABLE_SQL = f"""
WITH p AS ({UPSERT_PATIENTS_SQL}), t AS ({INCREMENTAL_TREATMENT_LOAD_SQL}),
spelt AS (SELECT treatment_type AS raw_type, {type_key('treatment_type')} AS k, count(*) AS n FROM treatments GROUP BY 1, 2),
types AS (SELECT raw_type, first(raw_type) OVER (PARTITION BY k ORDER BY n DESC, raw_type) AS canonical FROM spelt WHERE k <> ''),
named AS (SELECT *, {full_lower(f"regexp_replace({spaced_nfc('doctor_name')}, '^(?i:dr[.]) *', '')")} AS doctor FROM t)
SELECT treatment_id, t.patient_id, treatment_date, canonical AS treatment_type, nullif(doctor, '') AS doctor_key, cost,
       {cost_band('cost')} AS cost_category, diagnosis, gender, year(treatment_date) - year(date_of_birth) AS age,
       CASE WHEN discharge_date >= admission_date THEN treatment_date BETWEEN admission_date AND discharge_date END AS in_stay
FROM named t LEFT JOIN types ON types.raw_type = t.treatment_type LEFT JOIN p ON p.patient_id = t.patient_id
"""
