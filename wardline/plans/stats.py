"""Approximate and statistical jobs: sketches for distinct counts and quantiles, heavy hitters,
a reproducible stratified sample and cost outlier fences.  All are single-pass mergeable
aggregates, so they partially aggregate on the map side and scale with the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import finite_cost, parse_local_datetime, parse_number
from wardline.operators.quantiles import exact_quantiles
from wardline.operators.skew import salted_join
from wardline.plans.common import cleaned_analysis
from wardline.plans.duckdb_text import CLEANED_ANALYSIS
from wardline.sources import tables

# HLL sketch size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def approx_distinct_patients_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimated distinct patients treated per calendar month.

    One mergeable DataSketches HLL sketch per month (fixed size, whatever the input).  For small
    months the sketch is still in its exact list mode, so counts below a few hundred are exact.
    """
    when = parse_local_datetime("treatment_date")
    t = tables.treatments(spark, input_dir).where(F.col("patient_id").isNotNull() & when.isNotNull())
    per_month = t.groupBy(F.year(when).alias("treatment_year"), F.month(when).alias("treatment_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", HLL_LG_K)).alias("_est")
    )
    return per_month.select(
        "treatment_year", "treatment_month", F.col("_est").cast("bigint").alias("distinct_patients")
    ).orderBy("treatment_year", "treatment_month")


def approx_cost_quantiles(spark: SparkSession, input_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of finite cost per treatment type from one Greenwald-Khanna
    sketch per type (rank error at most n / accuracy); ``n`` is exact."""
    cost = finite_cost(parse_number("cost"))
    t = tables.treatments(spark, input_dir).withColumn("c", cost).where(F.col("c").isNotNull())
    return (
        t.groupBy("treatment_type")
        .agg(F.count("c").alias("n"), F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy).alias("_q"))
        .select("treatment_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
        .orderBy(F.asc_nulls_last("treatment_type"))
    )


def approx_top_doctors(spark: SparkSession, input_dir: str, share: float = 0.01) -> DataFrame:
    """Doctor names on at least ``share`` of the treatments naming a doctor, with their counts.

    Counting per name is a partial aggregate that ships at most one row per name and map task,
    which is cheaper than any sketch here and exact; the total is a scalar subquery over those
    counts.
    """
    t = tables.treatments(spark, input_dir).where(F.col("doctor_name").isNotNull())
    counts = t.groupBy("doctor_name").agg(F.count(F.lit(1)).alias("approx_count"))
    total = counts.agg(F.sum("approx_count")).scalar()
    return (
        counts.where(F.col("approx_count") >= F.lit(share) * total)
        .select("doctor_name", "approx_count")
        .orderBy(F.desc("approx_count"), "doctor_name")
    )


def stratified_sample_by_condition(spark: SparkSession, input_dir: str, fraction: float = 0.01, seed: int = 17, run_ts=None) -> DataFrame:
    """Keep each cleaned outcome record independently with probability ``fraction``.

    Independent draws give every condition a sample close to ``fraction`` of its rows.  A draw is
    a hash of the seed, the record and, for exact repeats, the number of the copy, so it depends on
    the rows alone and not on the files or tasks they come in.
    """
    rows = cleaned_analysis(spark, input_dir, run_ts)
    drawn_from = [F.col(c) for c in rows.columns if c != "created_at"]
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    share = F.lit(fraction * 2**32).cast("bigint")
    drawn = F.filter(
        F.sequence(F.lit(1), F.col("_copies")), lambda copy: F.pmod(F.xxhash64(F.lit(seed), *drawn_from, copy), F.lit(2**32)) < share
    )
    return distinct.withColumn("_copy", F.explode(drawn)).select(*rows.columns)


def cost_outlier_flags(spark: SparkSession, input_dir: str, k: float = 3.0) -> DataFrame:
    """Outcome records whose cleaned cost lies beyond ``k`` interquartile ranges of the
    quartiles of their procedure (exact quartiles, linear interpolation)."""
    a = cleaned_analysis(spark, input_dir).where(~F.isnan("cost"))
    q = exact_quantiles(a, "procedure", "cost", [0.25, 0.75], ["q1", "q3"])
    fences = q.select(
        "procedure",
        (F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )
    return (
        salted_join(a, fences, "procedure")
        .where((F.col("cost") > F.col("upper_fence")) | (F.col("cost") < F.col("lower_fence")))
        .select("patient_id", "procedure", "cost", "lower_fence", "upper_fence")
    )


# Check SQL (DuckDB, tables registered as views under their names) for the exact results.
APPROX_TOP_DOCTORS_SQL = """
WITH c AS (SELECT doctor_name, count(*) AS approx_count FROM treatments WHERE doctor_name IS NOT NULL GROUP BY 1)
SELECT doctor_name, approx_count FROM c WHERE approx_count >= 0.01 * (SELECT count(*) FROM treatments WHERE doctor_name IS NOT NULL)
"""

COST_OUTLIER_FLAGS_SQL = f"""
WITH b AS (SELECT * FROM ({CLEANED_ANALYSIS}) WHERE NOT isnan(cost)),
q AS (SELECT procedure, quantile_cont(cost, 0.25) AS q1, quantile_cont(cost, 0.75) AS q3 FROM b GROUP BY 1)
SELECT patient_id, procedure, cost, q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
FROM b JOIN q USING (procedure) WHERE cost > q3 + 3 * (q3 - q1) OR cost < q1 - 3 * (q3 - q1)
"""
