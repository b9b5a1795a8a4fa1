"""Comparing a Spark result with the rows of its check SQL run by DuckDB."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

TABLES = ("patients", "treatments", "hospital_analysis", "feed_lines", "column_contracts")


def duckdb_rows(sql: str, input_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(input_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(v)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, repr(round(x, 3) if isinstance(x, float) else x)) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    """Collect with instants rendered as naive UTC, whatever the session time zone."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        return [tuple(r) for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def diff(spark_df, sql: str, input_dir: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows (as multisets, floats to 6 places), else a
    short description of the difference."""
    cols, expected = duckdb_rows(sql, input_dir)
    if list(cols) != list(spark_df.columns):
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = normalised(spark_rows(spark_df))
    want = normalised(expected)
    if len(got) == len(want) and all(_same(g, w) for g, w in zip(got, want)):
        return None
    from collections import Counter

    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return f"{len(got)} vs {len(want)} rows; only in spark: {extra}; only in sql: {missing}"
