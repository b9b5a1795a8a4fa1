"""Declared warehouse contracts: one row per stored column with its type, mode and description.

The declarations are data (the ``column_contracts`` table).  ``contract_columns`` turns them into
Spark column declarations with DataFrame expressions; ``contract_schema`` builds a ``StructType``
from the few declaration rows of one table, which is table metadata, not data rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Warehouse type -> Spark SQL type name.
SPARK_TYPES = {
    "STRING": "string",
    "INTEGER": "bigint",
    "FLOAT64": "double",
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
    "TIMESTAMP": "timestamp",
}
TYPE_OBJECTS = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "timestamp": TimestampType(),
}


def spark_type_of(data_type: Column) -> Column:
    """Warehouse type text to a Spark type name; unknown text is NULL."""
    expr = None
    for wh, sp in SPARK_TYPES.items():
        expr = F.when(data_type == wh, F.lit(sp)) if expr is None else expr.when(data_type == wh, F.lit(sp))
    return expr


def contract_columns(contracts: DataFrame) -> DataFrame:
    """``table_name, position, column_name, spark_type, nullable, comment`` per declared column."""
    return contracts.select(
        "table_name",
        "position",
        "column_name",
        spark_type_of(F.col("data_type")).alias("spark_type"),
        F.coalesce(F.col("mode") != "REQUIRED", F.lit(True)).alias("nullable"),
        F.col("description").alias("comment"),
    ).dropDuplicates(["table_name", "column_name"])


def contract_schema(contracts: DataFrame, table_name: str, enforce_nullability: bool = False) -> StructType:
    """The declared columns of one table in position order, descriptions as comments.

    File formats do not enforce NOT NULL, so by default every field is declared nullable and the
    REQUIRED mode is checked by ``conform_to_contract`` instead.
    """
    rows = contract_columns(contracts).where(F.col("table_name") == table_name).orderBy("position").collect()
    fields = []
    for r in rows:
        dtype = TYPE_OBJECTS.get(r["spark_type"], StringType())
        nullable = True if not enforce_nullability else bool(r["nullable"])
        fields.append(StructField(r["column_name"], dtype, nullable, {"comment": r["comment"] or ""}))
    return StructType(fields)


def required_columns(contracts: DataFrame) -> DataFrame:
    """``table_name, column_name`` of every REQUIRED column."""
    return contracts.where(F.col("mode") == "REQUIRED").select("table_name", "column_name").dropDuplicates()
