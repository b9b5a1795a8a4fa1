"""Record versions: latest version per key, version histories and as-of lookups.

"Latest" is decided by one total order: ``received_at``, then ``source_file``, then the remaining
raw columns in table order, text by code point, NULL lowest.  Taking ``max`` of a struct in that
field order implements it as an ordinary aggregate, so merging is associative and commutative:
batches can be merged in any split or order, replays change nothing, and partial aggregation
keeps a hot key cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.sequence import with_next, with_previous
from wardline.operators.skew import partitions_for


def version_order(key: str, columns: Sequence[str]) -> list[str]:
    """Field order of the version struct: arrival time, landing file, then the other columns."""
    rest = [c for c in columns if c not in (key, "received_at", "source_file")]
    return ["received_at", "source_file", *rest]


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL ``key``: the greatest version by ``version_order``."""
    order = version_order(key, df.columns)
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_v")
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(best).select(key, *[F.col(f"_v.{c}").alias(c) for c in order]).select(*df.columns)


def null_safe_equal(a: Sequence[Column], b: Sequence[Column]) -> Column:
    out = F.lit(True)
    for x, y in zip(a, b):
        out = out & x.eqNullSafe(y)
    return out


def arrival_bucket(ts: str = "received_at") -> Column:
    """Order-preserving bucket of the arrival time used to split a key's versions."""
    return F.date_trunc("hour", F.col(ts))


def version_history(df: DataFrame, key: str, compared: Sequence[str]) -> DataFrame:
    """Keep each row that changes ``compared`` relative to the row before it, in version order,
    with ``valid_from``/``valid_to``/``is_current`` (a type-2 history).

    Neighbouring versions come from ``operators.sequence``, which splits each key's rows by
    arrival hour, so a key with very many versions never lands in one task.
    """
    order = version_order(key, df.columns)
    # exact copies tie in version order and the later one never changes anything: drop them first,
    # so a row delivered very many times is collapsed map-side instead of sorted in one task
    rows = df.where(F.col(key).isNotNull()).distinct()
    with_prev = with_previous(rows, key, order, F.struct(*[F.col(c) for c in compared]), "_prev", arrival_bucket())
    prev = [F.col("_prev")[c] for c in compared]
    versions = with_prev.where(F.col("_prev").isNull() | ~null_safe_equal([F.col(c) for c in compared], prev)).drop("_prev")
    nxt = with_next(versions, key, order, F.struct(F.col("received_at").alias("t")), "_next", arrival_bucket())
    return nxt.withColumns(
        {"valid_from": F.col("received_at"), "valid_to": F.col("_next.t"), "is_current": F.col("_next").isNull()}
    ).drop("_next")


def as_of_join(events: DataFrame, versions: DataFrame, key: str, at: str, payload: Sequence[str], out: str) -> DataFrame:
    """Attach to each event the greatest version (by version order) of its key whose
    ``received_at`` is not later than the event's ``at``; ``out`` is that version as a struct of
    ``received_at`` and ``payload`` (NULL when none qualifies or the key is NULL).

    Events and versions are unioned and ordered by time, versions before events at equal times,
    and each event takes the latest version before it (``operators.sequence.with_previous``), so
    neither side is gathered per key.  The number of tasks grows with both sides.
    """
    order = version_order(key, versions.columns)
    rest = [c for c in order if c != "received_at"]
    vfields = [F.col(c) for c in order] + [F.col(c).alias(f"_p_{c}") for c in payload]
    v = versions.where(F.col(key).isNotNull()).distinct().select(
        F.col(key), F.col("received_at").alias("_t"), F.lit(0).alias("_side"), F.struct(*vfields).alias("_ver"), *[F.lit(None).alias(f"_o_{c}") for c in rest]
    )
    e_cols = events.columns
    # identical events get the same answer: look each one up once with its number of copies
    e = events.where(F.col(key).isNotNull()).groupBy(*e_cols).agg(F.count(F.lit(1)).alias("_copies"))
    e = e.select(
        F.col(key), F.col(at).alias("_t"), F.lit(1).alias("_side"), F.lit(None).cast(v.schema["_ver"].dataType).alias("_ver"),
        *[F.lit(None).alias(f"_o_{c}") for c in rest], F.struct(*[F.col(c) for c in e_cols], F.col("_copies")).alias("_event"),
    )
    v = v.withColumn("_event", F.lit(None).cast(e.schema["_event"].dataType))
    # versions tied on time are ordered by the rest of the version order, so the last one wins
    v = v.select(key, "_t", "_side", "_ver", *[F.col("_ver")[c].alias(f"_o_{c}") for c in rest], "_event")
    both = v.unionByName(e.select(*v.columns))
    ordering = ["_t", "_side"] + [f"_o_{c}" for c in rest]
    linked = with_previous(both.where(F.col(key).isNotNull()), key, ordering, F.col("_ver"), "_hit", F.date_trunc("hour", F.col("_t")), ignore_nulls=True, partitions=partitions_for(events, versions))
    hits = linked.where(F.col("_side") == 1).select("_event.*", F.struct(F.col("_hit.received_at").alias("received_at"), *[F.col(f"_hit._p_{c}").alias(c) for c in payload]).alias(out))
    hits = hits.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copy", "_copies")
    hits = hits.withColumn(out, F.when(F.col(f"{out}.received_at").isNotNull(), F.col(out)))
    no_key = events.where(F.col(key).isNull()).withColumn(out, F.lit(None).cast(hits.schema[out].dataType))
    return hits.unionByName(no_key)
