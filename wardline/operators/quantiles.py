"""Exact quantiles per group without one task per group.

Spark's exact ``percentile`` keeps one in-memory map of distinct values per group, which cannot
spill, and a window per group would sort all of a group's distinct values in one task.  Here values
are first counted per (group, value) with a partial aggregate.  Each distinct value then falls in
an order-preserving range (``value_range``: 65,536 logarithmic steps per power of two, so a group's
values spread over many ranges whatever their scale); running counts are taken inside each
(group, range) and offset by the counts of the earlier ranges (``operators.sequence
.with_running_sum``), which gives each distinct value the exact range of ranks it covers.

The p-quantile of n sorted values x1..xn sits at rank h = 1 + (n - 1) p and interpolates linearly
between x[floor(h)] and the next value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.sequence import with_running_sum
from wardline.operators.skew import salted_join

STEPS_PER_OCTAVE = 65_536
# |log2| of a finite non-zero double is below 1,075, so ranges stay within +-(1,075 x 65,536) of the offsets
OFFSET = 1_000_000_000


def value_range(c: Column) -> Column:
    """A long that never decreases as the double ``c`` grows: 0 for zero, about
    log2(|c|) * 65,536 offset by sign, and fixed end ranges for infinities and NaN."""
    pos = F.lit(OFFSET) + F.floor(F.log2(c) * STEPS_PER_OCTAVE)
    neg = F.lit(-OFFSET) - F.floor(F.log2(-c) * STEPS_PER_OCTAVE)
    return (
        F.when(F.isnan(c), F.lit(4 * OFFSET))
        .when(c == float("inf"), F.lit(3 * OFFSET))
        .when(c == float("-inf"), F.lit(-3 * OFFSET))
        .when(c > 0, pos)
        .when(c < 0, neg)
        .otherwise(F.lit(0))
        .cast("long")
    )


def exact_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row per group with non-NULL values: ``group``, ``n`` and one column per probability."""
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = with_running_sum(counts, group, [value], F.col("_c"), "_hi", value_range(F.col(value)))
    totals = counts.groupBy(group).agg(F.sum("_c").alias("n"))
    ranked = salted_join(ranked, totals, group, null_safe=True)
    lo, hi, n = F.col("_hi") - F.col("_c") + 1, F.col("_hi"), F.col("n")
    aggs = []
    for i, p in enumerate(probs):
        h = F.lit(1.0) + (n - 1) * F.lit(float(p))
        r0 = F.floor(h)
        r1 = F.least(r0 + 1, n)
        aggs += [
            F.max(F.when((lo <= r0) & (r0 <= hi), F.col(value))).alias(f"_x0_{i}"),
            F.max(F.when((lo <= r1) & (r1 <= hi), F.col(value))).alias(f"_x1_{i}"),
            F.max(h - r0).alias(f"_frac{i}"),
        ]
    per_group = ranked.groupBy(group).agg(F.max("n").alias("n"), *aggs)
    return per_group.select(
        group,
        "n",
        *[
            (F.col(f"_x0_{i}") + F.col(f"_frac{i}") * (F.col(f"_x1_{i}") - F.col(f"_x0_{i}"))).alias(name)
            for i, name in enumerate(names)
        ],
    )
