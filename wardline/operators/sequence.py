"""Neighbouring rows within a key, computed without one task per key.

A window ``partitionBy(key).orderBy(...)`` sorts every row of a key in one task, so one key holding
a large share of the rows becomes one huge task.  These helpers split each key's rows into
(key, bucket) groups, where the bucket is a coarse, order-preserving function of the first order
column (an hour of the arrival time, say).  Neighbours are found inside a bucket with a window;
for the first row of a bucket, the value comes from the nearest earlier bucket, taken from a
summary with one row per non-empty (key, bucket), which a second, small window orders.  The
largest task then holds one key-bucket of rows, plus one summary row per bucket of a key.

``order`` lists plain columns, sorted ascending with NULL first, both by the windows and when the
ordering columns are compared as a struct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import checkpoint_root


def _order(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _join_back(d: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Join per-(key, bucket) summary values back to the rows; NULL keys and NULL buckets are
    groups of their own, so no row is lost."""
    s = summary.withColumnRenamed(key, "_sk").withColumnRenamed("_b", "_sb")
    cond = d[key].eqNullSafe(s["_sk"]) & d["_b"].eqNullSafe(s["_sb"])
    return d.join(s, cond, "inner").drop("_sk", "_sb")


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column],
    value: Column,
    out: str,
    bucket: Column,
    ignore_nulls: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` on the row just before each row of the same key (NULL for the first
    row), or with ``ignore_nulls`` the latest non-NULL ``value`` before it.

    The value from earlier buckets enters as one more row at the head of its bucket, so the rows are not joined.
    ``partitions`` sets how many tasks order the rows; otherwise the session's settings do.
    """
    o = _order(order)
    d = df.withColumn("_b", bucket).withColumn("_v", value)
    if partitions:
        d = d.repartition(partitions, key, "_b")
    tail = F.max_by("_v", F.when(F.col("_v").isNotNull(), F.struct(*o)) if ignore_nulls else F.struct(*o))
    tails = d.groupBy(key, "_b").agg(tail.alias("_tail"))

    def before(column: str, w) -> Column:
        if ignore_nulls:
            return F.last(column, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
        return F.lag(column).over(w)

    heads = tails.select(key, "_b", before("_tail", Window.partitionBy(key).orderBy("_b")).alias("_v"))
    both = d.withColumn("_given", F.lit(True)).unionByName(heads, allowMissingColumns=True)
    if partitions:
        both = both.repartition(partitions, key, "_b")
    found = both.withColumn(out, before("_v", Window.partitionBy(key, "_b").orderBy("_given", *o)))
    return found.where("_given").drop("_b", "_v", "_given")


def with_next(df: DataFrame, key: str, order: Sequence[str | Column], value: Column, out: str, bucket: Column) -> DataFrame:
    """Add ``out``: ``value`` on the row just after each row of the same key (NULL for the last)."""
    o = _order(order)
    d = df.withColumn("_b", bucket).withColumn("_v", value)
    w = Window.partitionBy(key, "_b").orderBy(*o)
    d = d.withColumn("_in", F.lead("_v").over(w)).withColumn("_last", F.lead(F.lit(1)).over(w).isNull())
    heads = d.groupBy(key, "_b").agg(F.min_by("_v", F.struct(*o)).alias("_head"))
    across = Window.partitionBy(key).orderBy("_b")
    heads = heads.select(key, "_b", F.lead("_head").over(across).alias("_carried"))
    d = _join_back(d, heads, key)
    return d.withColumn(out, F.when(F.col("_last"), F.col("_carried")).otherwise(F.col("_in"))).drop("_b", "_v", "_in", "_last", "_carried")


def with_running_max_before(df: DataFrame, key: str, order: Sequence[str | Column], value: Column, out: str, bucket: Column) -> DataFrame:
    """Add ``out``: the largest ``value`` over all earlier rows of the same key (NULL for none)."""
    o = _order(order)
    d = df.withColumn("_b", bucket).withColumn("_v", value)
    w = Window.partitionBy(key, "_b").orderBy(*o).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.max("_v").over(w))
    maxes = d.groupBy(key, "_b").agg(F.max("_v").alias("_m"))
    across = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    maxes = maxes.select(key, "_b", F.max("_m").over(across).alias("_carried"))
    d = _join_back(d, maxes, key)
    return d.withColumn(out, F.greatest("_in", "_carried")).drop("_b", "_v", "_in", "_carried")


def with_running_sum(df: DataFrame, key: str, order: Sequence[str | Column], value: Column, out: str, bucket: Column) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this row and all earlier rows of the same key."""
    o = _order(order)
    d = df.withColumn("_b", bucket).withColumn("_v", value)
    w = Window.partitionBy(key, "_b").orderBy(*o).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_in", F.sum("_v").over(w))
    sums = d.groupBy(key, "_b").agg(F.sum("_v").alias("_s"))
    across = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(key, "_b", F.coalesce(F.sum("_s").over(across), F.lit(0)).alias("_carried"))
    d = _join_back(d, sums, key)
    return d.withColumn(out, F.col("_in") + F.col("_carried")).drop("_b", "_v", "_in", "_carried")


def numbered(df: DataFrame, key: str, order: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: 1, 2, ... in ``order`` within each non-NULL key, without gaps.

    Rows are split into ranges of about equal size over key and order, whatever times they fall on, so a key with
    very many rows spans many tasks.  Each range adds the number of the key's rows in earlier ranges, of which there
    are no more than shuffle partitions.  The ranges are checkpointed, because a second sampling could move them.
    ``order`` should tell a key's rows apart; a large group of equal rows stays in one range.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(key, *order).withColumn("_b", F.spark_partition_id()).checkpoint()
    placed = ranged.withColumn("_in", F.row_number().over(Window.partitionBy(key, "_b").orderBy(*order)))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(key, "_b").agg(F.count("*").alias("_n")).select(key, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return placed.join(counts, [key, "_b"]).withColumn(out, F.col("_in") + F.col("_before")).drop("_b", "_in", "_before")
