"""Time-interval operators: gaps between consecutive events and runs of close events (visits).

Both are computed per entity over sorted event times, which a window partitioned by the entity
would do in one task per entity.  Because one entity (the placeholder patient) can hold a large
share of all events, events are first split into (entity, hour) buckets: ordering work happens
inside a bucket, and a second, much smaller window over one row per non-empty bucket stitches
neighbouring buckets together.  No task ever sorts more than one entity-hour of raw events.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.sequence import with_previous, with_running_max_before


def _seconds_between(a: Column, b: Column) -> Column:
    return F.timestamp_diff("SECOND", a, b)


def _hourly(events: DataFrame, entity: str, ts: str) -> tuple[DataFrame, Column]:
    """Events with the hour of their time, and the seconds since the event before in that hour."""
    in_hour = Window.partitionBy(entity, "_hour").orderBy(ts)
    return events.withColumn("_hour", F.date_trunc("hour", ts)), _seconds_between(F.lag(ts).over(in_hour), F.col(ts))


def gap_summary(events: DataFrame, entity: str, ts: str) -> DataFrame:
    """Per entity: dated events, the largest gap and the mean gap between neighbours, in hours.
    Events at equal times are neighbours with a gap of zero."""
    times = events.groupBy(entity, ts).agg(F.count(F.lit(1)).alias("_copies"))
    hourly, gap = _hourly(times, entity, ts)
    hours = (
        hourly.withColumn("_gap", F.when(F.col("_copies") > 1, F.greatest(gap, F.lit(0))).otherwise(gap))
        .groupBy(entity, "_hour")
        .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.max("_gap").alias("_gap"), F.sum("_copies").alias("_n"))
    )
    before = F.lag("_last").over(Window.partitionBy(entity).orderBy("_hour"))
    n, span = F.sum("_n"), _seconds_between(F.min("_first"), F.max("_last"))
    return (
        hours.withColumn("_gap", F.greatest("_gap", _seconds_between(before, F.col("_first"))))
        .groupBy(entity)
        .agg(
            n.alias("dated_treatments"),
            (F.max("_gap") / 3600.0).alias("max_gap_hours"),
            F.when(n > 1, span / 3600.0 / (n - 1)).alias("mean_gap_hours"),
        )
    )


def runs(
    events: DataFrame, entity: str, ts: str, max_gap_seconds: int, merged: dict[str, Callable[[str], Column]] | None = None
) -> DataFrame:
    """Split each entity's events into runs: a new run starts where the gap to the previous event
    is ``max_gap_seconds`` or more.  One row per run: entity, ``_run`` (its start), ``_end``,
    ``_events``, and the columns of ``merged``, combined by an aggregate that can be applied in
    steps, such as a sum."""
    merged = merged or {}

    def combined() -> list[Column]:
        return [F.sum("_events").alias("_events"), *(how(name).alias(name) for name, how in merged.items())]

    times = events.withColumn("_events", F.lit(1)).groupBy(entity, ts).agg(*combined())
    hourly, gap = _hourly(times, entity, ts)
    hourly = hourly.withColumn("_breaks", F.when(gap >= max_gap_seconds, 1).otherwise(0))
    part = F.sum("_breaks").over(Window.partitionBy(entity, "_hour").orderBy(ts))
    parts = hourly.withColumn("_part", part).groupBy(entity, "_hour", "_part").agg(F.min(ts).alias("_start"), F.max(ts).alias("_end"), *combined())
    in_time = Window.partitionBy(entity).orderBy("_start")
    since = _seconds_between(F.lag("_end").over(in_time), F.col("_start"))
    opened = parts.withColumn("_opened", F.when(since.isNull() | (since >= max_gap_seconds), F.col("_start")))
    return opened.withColumn("_run", F.max("_opened").over(in_time)).groupBy(entity, "_run").agg(F.max("_end").alias("_end"), *combined())


def merge_intervals(intervals: DataFrame, entity: str, start: str, end: str) -> DataFrame:
    """Union each entity's closed intervals into disjoint ones: (entity, start, end).

    Sorted by start, an interval opens a new merged interval when it starts after every earlier
    interval has ended; the running end and the carried start use the bucketed neighbour
    operators, so one entity with very many intervals is not one task.
    """
    bucket = F.date_trunc("day", F.col(start))
    order = [start, end]
    # merging is set-based: repeated intervals are dropped first, so no two rows tie in the order
    distinct = intervals.select(entity, start, end).distinct()
    s1 = with_running_max_before(distinct, entity, order, F.col(end), "_prev_end", bucket)
    s1 = s1.withColumn("_open", F.when(F.col("_prev_end").isNull() | (F.col(start) > F.col("_prev_end")), F.col(start)))
    s2 = with_previous(s1, entity, order, F.col("_open"), "_prev_open", bucket, ignore_nulls=True)
    grouped = s2.withColumn("_group", F.coalesce("_open", "_prev_open"))
    return grouped.groupBy(entity, "_group").agg(F.max(end).alias(end)).withColumnRenamed("_group", start)
