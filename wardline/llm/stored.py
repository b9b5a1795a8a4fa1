"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.session import work_dir


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows as read back from a new table in the shared checkpoint folder."""
    folder = work_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
