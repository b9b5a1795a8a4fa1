"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits skewed partitions only when both join inputs are plain shuffles; a
per-key side built by an aggregate does not qualify.  ``salted_join`` therefore spreads hot keys
explicitly:

1. With P shuffle partitions, an average partition holds total / P rows of the large side.  A key
   with more rows than that is hot and gets ceil(rows / (total / P)) salts, at most P.  There are
   fewer than P hot keys, so broadcasting their list has a proven size bound.
2. Rows of the large side with a hot key get a salt from a hash of the row (deterministic, so a
   retried task salts the same way); other rows get salt 0.
3. Rows of the small side with a hot key are repeated once per salt; other rows once, with salt 0.
4. The join runs on (key, salt): a hot key's rows are spread over as many tasks as its share of
   the data needs, and only hot keys pay for the repetition.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shuffle_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    initial = conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    return int(initial or conf.get("spark.sql.shuffle.partitions"))


def partitions_for(*frames: DataFrame, rows_each: int = 500_000) -> int:
    """Partitions that hold about ``rows_each`` rows of ``frames``, and at least one for every core.

    A fixed number of partitions makes each task's sort grow with the table; this number grows instead.
    """
    rows = sum(df.count() for df in frames)
    return max(frames[0].sparkSession.sparkContext.defaultParallelism, ceil(rows / rows_each))


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """(key, _salts) for keys holding more rows than an average shuffle partition."""
    p = partitions or shuffle_partitions(df)
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    per_partition = F.greatest(F.lit(1.0), F.lit(counts.agg(F.sum("_rows")).scalar()) / F.lit(p))
    salts = F.least(F.lit(p), F.ceil(F.col("_rows") / per_partition)).cast("int")
    return counts.where(F.col("_rows") > per_partition).select(key, salts.alias("_salts"))


def salt_large(large: DataFrame, key: str, hot: DataFrame, null_salts: int = 1) -> DataFrame:
    """Add ``_salt``: a row hash modulo the key's salt count for hot keys, else 0.

    Rows without a key get one of ``null_salts`` salts; where NULL matches nothing, that spreads them too.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in large.columns])
    salts = F.when(F.col(key).isNull(), F.lit(null_salts)).otherwise(F.col("_salts"))
    return (
        large.join(F.broadcast(hot), key, "left")
        .withColumn("_salt", F.coalesce(F.pmod(row_hash, salts), F.lit(0)).cast("int"))
        .drop("_salts")
    )


def salt_small(small: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Repeat rows with a hot key once per salt (``_salt`` 0 .. salts-1); others get salt 0."""
    return (
        small.join(F.broadcast(hot), key, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
        .drop("_salts")
    )


def salted_join(
    large: DataFrame, small: DataFrame, key: str, how: str = "inner", partitions: int | None = None, null_safe: bool = False
) -> DataFrame:
    """``large.join(small, key, how)`` with hot keys of ``large`` spread over many tasks.

    ``how`` is one the large side drives: inner, left, left_semi or left_anti.  With
    ``null_safe`` a NULL key matches a NULL key, as when NULL is a group of its own.
    ``partitions`` sets how many tasks join; otherwise the session's settings do.
    """
    hot = hot_keys(large, key, partitions)
    null_salts = 1 if null_safe else partitions or shuffle_partitions(large)
    left, right = salt_large(large, key, hot, null_salts), salt_small(small, key, hot)
    if not null_safe:
        if partitions:
            left, right = (side.repartition(partitions, key, "_salt") for side in (left, right))
        return left.join(right, [key, "_salt"], how).drop("_salt")
    right = right.withColumnRenamed(key, "_rkey").withColumnRenamed("_salt", "_rsalt")
    cond = left[key].eqNullSafe(right["_rkey"]) & (left["_salt"] == right["_rsalt"])
    return left.join(right, cond, how).drop("_salt", "_rkey", "_rsalt")
