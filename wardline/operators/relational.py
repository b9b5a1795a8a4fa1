"""Small relational building blocks used by the reports and checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_count(df: DataFrame, key: str | Column, alias: str) -> DataFrame:
    """Rows per group; NULL is a group of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def group_avg(df: DataFrame, key: str | Column, measures: dict[str, str | Column], count_alias: str | None = None) -> DataFrame:
    """Means per group (NULLs skipped, NaN propagates), optionally with the group's row count.

    ``key`` may be a computed column with an alias; ``measures`` maps output names to columns.
    """
    aggs = [F.count(F.lit(1)).alias(count_alias)] if count_alias else []
    aggs += [F.avg(m).alias(name) for name, m in measures.items()]
    return df.groupBy(key).agg(*aggs)


def order_by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Largest measure first (NULL last), ties by key ascending (NULL last)."""
    return df.orderBy(F.desc_nulls_last(measure), F.asc_nulls_last(key))


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The k rows with the largest measure, ties broken by key (planned as a top-k sort)."""
    return order_by_measure(df, measure, key).limit(k)


def filter_null(df: DataFrame, *columns: str) -> DataFrame:
    """Rows where any of ``columns`` is NULL."""
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))
