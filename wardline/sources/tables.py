"""The input tables as delivered.

``patients`` and ``treatments`` arrive as raw text (one string column per CSV cell) plus the
landing columns ``source_file`` and ``received_at``; ``hospital_analysis`` arrives typed.  Readers
declare these schemas, so a scan never infers types and Parquet scans prune to the columns a job
uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wardline.session import input_path

PATIENT_COLUMNS = [
    "patient_id",
    "first_name",
    "last_name",
    "date_of_birth",
    "gender",
    "admission_date",
    "discharge_date",
    "diagnosis",
    "created_at",
]
TREATMENT_COLUMNS = [
    "treatment_id",
    "patient_id",
    "treatment_type",
    "treatment_date",
    "doctor_name",
    "treatment_notes",
    "cost",
    "created_at",
]
ANALYSIS_COLUMNS = [
    "patient_id",
    "age",
    "gender",
    "condition",
    "procedure",
    "cost",
    "length_of_stay",
    "readmission",
    "outcome",
    "satisfaction",
]
LANDING_COLUMNS = ["source_file", "received_at"]

ANALYSIS_TYPES = {
    "patient_id": StringType(),
    "age": IntegerType(),
    "gender": StringType(),
    "condition": StringType(),
    "procedure": StringType(),
    "cost": DoubleType(),
    "length_of_stay": IntegerType(),
    "readmission": StringType(),
    "outcome": StringType(),
    "satisfaction": IntegerType(),
}


def _text_schema(columns: list[str], landing: bool) -> StructType:
    fields = [StructField(c, StringType(), True) for c in columns]
    if landing:
        fields += [StructField("source_file", StringType(), True), StructField("received_at", TimestampType(), True)]
    return StructType(fields)


PATIENTS_SCHEMA = _text_schema(PATIENT_COLUMNS, landing=True)
TREATMENTS_SCHEMA = _text_schema(TREATMENT_COLUMNS, landing=True)
ANALYSIS_SCHEMA = StructType([StructField(c, ANALYSIS_TYPES[c], True) for c in ANALYSIS_COLUMNS])
FEED_LINES_SCHEMA = "line_id bigint, file_name string, line_number int, line string"
COLUMN_CONTRACTS_SCHEMA = (
    "table_name string, column_name string, position int, data_type string, mode string, description string"
)

SCHEMAS = {
    "patients": PATIENTS_SCHEMA,
    "treatments": TREATMENTS_SCHEMA,
    "hospital_analysis": ANALYSIS_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "column_contracts": COLUMN_CONTRACTS_SCHEMA,
}

KEYS = {"patients": "patient_id", "treatments": "treatment_id", "hospital_analysis": "patient_id"}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read one input table from ``input_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(input_dir, name))


def patients(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "patients")


def treatments(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "treatments")


def hospital_analysis(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "hospital_analysis")


def feed_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "feed_lines")


def column_contracts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "column_contracts")
