"""Datasets published under names in Spark's catalog, where any session finds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans.loads import DATASETS, prepared
from wardline.session import resolve_run_ts, work_dir
from wardline.sources import catalog, tables
from wardline.sources.contracts import contract_columns, contract_schema

# What each published dataset is labelled with.
TABLE_TYPES = {"patients": "patient_data", "treatments": "treatment_data", "hospital_analysis": "analysis_data"}


def labels(dataset: str) -> dict[str, str]:
    return {"dataset_type": TABLE_TYPES[dataset], "environment": "production"}


def publish_datasets(
    spark: SparkSession, input_dir: str, database: str, file_format: str = "parquet", options: dict[str, str] | None = None, run_ts=None
) -> None:
    """Publish the typed rows of the three datasets in ``database``, described as their contracts declare."""
    contracts, ts = tables.column_contracts(spark, input_dir), resolve_run_ts(spark, run_ts)
    catalog.create_database(spark, database, work_dir(spark, "databases"))
    for name in DATASETS:
        comments = {field.name: field.metadata["comment"] for field in contract_schema(contracts, name)}
        catalog.publish(prepared(spark, input_dir, name, ts)[0], database, name, file_format, options, comments, labels(name))


def publish_catalog_tables(
    spark: SparkSession,
    input_dir: str,
    database: str = "hospital",
    formats: dict[str, dict[str, str]] | None = None,
    run_ts=None,
) -> DataFrame:
    """Publish the datasets once for each storage format, and look every one up by name in another session.

    ``formats`` maps a format to the options for its writer (default: Parquet and ORC without any).  Each format has
    a database of its own, named after it.
    """
    found = []
    for file_format, options in (formats or {"parquet": {}, "orc": {}}).items():
        named = f"{database}_{file_format}"
        publish_datasets(spark, input_dir, named, file_format, options, run_ts)
        reader = spark.newSession()
        found += [(file_format, name, catalog.label(reader, named, name, "dataset_type"), catalog.read(reader, named, name).count()) for name in DATASETS]
    return spark.createDataFrame(found, "format string, table_name string, table_type string, row_count bigint")


PUBLISH_CATALOG_TABLES_SQL = """
SELECT * FROM (VALUES ('parquet'), ('orc')) AS f(format), (
  SELECT 'patients' AS table_name, 'patient_data' AS table_type, count(*) AS row_count FROM patients
  UNION ALL SELECT 'treatments', 'treatment_data', count(*) FROM treatments
  UNION ALL SELECT 'hospital_analysis', 'analysis_data', count(*) FROM hospital_analysis)
"""


def overwrite_stored_table(spark: SparkSession, input_dir: str, database: str = "hospital_current", run_ts=None) -> DataFrame:
    """Replace each published dataset by its contract rows, without a gate; the rows found afterwards under its name."""
    publish_datasets(spark, input_dir, database, run_ts=run_ts)
    counts = [catalog.read(spark, database, name).agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")) for name in DATASETS]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def create_tables(spark: SparkSession, input_dir: str, database: str = "hospital_declared") -> DataFrame:
    """Create the database and an empty dataset for each declared table, leaving those that exist alone.

    Returns the declared columns with their Spark types.
    """
    contracts = tables.column_contracts(spark, input_dir)
    catalog.create_database(spark, database, work_dir(spark, "databases"))
    for name in DATASETS:
        if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
            schema = contract_schema(contracts, name)
            comments = {field.name: field.metadata["comment"] for field in schema}
            catalog.publish(spark.createDataFrame([], schema), database, name, comments=comments, properties=labels(name))
    return contract_columns(contracts).orderBy("table_name", "position")


CREATE_TABLES_SQL = """
SELECT DISTINCT table_name, position, column_name,
       CASE data_type WHEN 'STRING' THEN 'string' WHEN 'INTEGER' THEN 'bigint' WHEN 'FLOAT64' THEN 'double'
                      WHEN 'DATE' THEN 'date' WHEN 'DATETIME' THEN 'timestamp_ntz' WHEN 'TIMESTAMP' THEN 'timestamp' END AS spark_type,
       coalesce(mode <> 'REQUIRED', true) AS nullable, description AS comment
FROM column_contracts
"""
