"""Data-quality checks expressed as aggregates.

The validation report of a load is one two-level aggregate: rows are grouped by key, counting
the group and every rule inside it; the groups are then summed, and groups of more than one row
are counted.  That is one scan and one shuffle for all checks of a table, and partial aggregation
absorbs a hot or NULL key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "dataset string, check_name string, severity string, violations bigint, total_rows bigint, passed boolean"


@dataclass(frozen=True)
class Rule:
    """A per-row check: ``predicate`` is true on a violating row."""

    name: str
    predicate: Column
    severity: str = "advisory"


def validation_report(df: DataFrame, dataset: str, key: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per check: the two blocking key checks first, then ``rules`` in order.

    ``null_<key>`` counts rows with a NULL key; ``duplicate_<key>`` counts key values (NULL
    counting as one value) found on more than one row.  A check passes when it has no violations
    or is advisory.
    """
    k = F.col(key)
    per_key = df.groupBy(k.alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(r.predicate).alias(f"_r{i}") for i, r in enumerate(rules)]
    )
    zero = F.lit(0).cast("bigint")
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), zero).alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), zero).alias("_null_key"),
        F.count_if(F.col("_n") > 1).alias("_dup_key"),
        *[F.coalesce(F.sum(f"_r{i}"), zero).alias(f"_r{i}") for i in range(len(rules))],
    )
    checks = [(f"null_{key}", "blocking", "_null_key"), (f"duplicate_{key}", "blocking", "_dup_key")]
    checks += [(r.name, r.severity, f"_r{i}") for i, r in enumerate(rules)]
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("check_name"), F.lit(sev).alias("severity"), F.col(col).cast("bigint").alias("violations"))
                for name, sev, col in checks
            ]
        )
    )
    return totals.select("total_rows", stacked.alias("c")).select(
        F.lit(dataset).alias("dataset"),
        "c.check_name",
        "c.severity",
        "c.violations",
        "total_rows",
        ((F.col("c.violations") == 0) | (F.col("c.severity") == "advisory")).alias("passed"),
    )


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``table_name, column_name, total_rows, missing`` in one aggregate."""
    columns = list(columns or df.columns)
    row = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(columns)])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.col(f"_m{i}").alias("missing")) for i, c in enumerate(columns)])
    )
    return row.select(F.col("_total").alias("total_rows"), stacked.alias("s")).select(
        F.lit(table_name).alias("table_name"), "s.column_name", "s.position", "total_rows", "s.missing"
    )


def completeness(df: DataFrame, table_name: str) -> DataFrame:
    """Missing values and the share present for every column of ``df``."""
    nc = null_counts(df, table_name)
    return nc.select(
        "table_name",
        "column_name",
        "total_rows",
        "missing",
        F.when(F.col("total_rows") > 0, 1.0 - F.col("missing") / F.col("total_rows")).alias("completeness"),
    )


def repeated_rows(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Distinct rows that occur at least twice, with their multiplicity (NULL equals NULL)."""
    cols = df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies_col)).where(F.col(copies_col) > 1)


def repeated_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values (NULL as one value) found on more than one row, with their row counts."""
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "rows")
    )


def parse_failures(df: DataFrame, table_name: str, parsers: dict[str, Column]) -> DataFrame:
    """Per column: rows whose text is present but does not parse, and rows with text at all."""
    aggs = []
    for i, (c, parsed) in enumerate(parsers.items()):
        raw = F.col(c)
        aggs += [F.count_if(raw.isNotNull() & parsed.isNull()).alias(f"_v{i}"), F.count(raw).alias(f"_c{i}")]
    row = df.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_v{i}").alias("violations"), F.col(f"_c{i}").alias("checked_rows")) for i, c in enumerate(parsers)])
    )
    return row.select(stacked.alias("s")).select(F.lit(table_name).alias("table_name"), "s.column_name", "s.violations", "s.checked_rows")


def rule_counts(df: DataFrame, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Per ``(rule_name, column_name, predicate)``: rows on which the predicate is true."""
    row = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(f"_r{i}") for i, (_, _, p) in enumerate(rules)])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("rule_name"), F.lit(c).alias("column_name"), F.col(f"_r{i}").alias("violations")) for i, (n, c, _) in enumerate(rules)])
    )
    return row.select(stacked.alias("s")).select("s.*")


def any_of(predicates: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(p, F.lit(False)) for p in predicates], F.lit(False))


def good_row_score(df: DataFrame, dataset: str, key: str, row_ok: Column) -> DataFrame:
    """Rows with a present key found on no other row and ``row_ok`` true, as a percentage.

    Computed as a two-level aggregate (per key, then overall) instead of a window or a self-join,
    so a hot key costs one partially aggregated row per map task.
    """
    per_key = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"), F.count_if(row_ok).alias("_ok"))
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_key").isNotNull() & (F.col("_n") == 1), F.col("_ok"))), F.lit(0)).cast("bigint").alias("good_rows"),
    )
    return totals.select(
        F.lit(dataset).alias("dataset"),
        "total_rows",
        "good_rows",
        F.when(F.col("total_rows") > 0, 100.0 * F.col("good_rows") / F.col("total_rows")).alias("score"),
    )
