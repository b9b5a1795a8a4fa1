"""Grouped summaries over the three datasets.

All of these are one scan, a partial (map-side) aggregate, one shuffle on the grouping key and a
final aggregate; partial aggregation absorbs hot keys such as the placeholder patient, so no task
ever receives more than one pre-aggregated row per key and map task.  Sorts and top-k run on the
aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions import age_group, finite_cost, parse_local_datetime, parse_number, usable_cost
from wardline.operators.quantiles import exact_quantiles
from wardline.operators.relational import group_avg, group_count, order_by_measure, top_k
from wardline.plans.common import cleaned_analysis, enriched_patients, enriched_treatments
from wardline.plans.duckdb_text import (
    CLEANED_ANALYSIS,
    ENRICHED_PATIENTS,
    ENRICHED_TREATMENTS,
    age_band,
    cost_band,
    finite,
    local_ts,
    number,
    usable,
)
from wardline.sources import tables

OUTCOMES = ["Recovered", "Improved", "Stable", "Worsened", "Transferred", "Deceased", "Unknown"]


def patients_by_diagnosis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Patient records per exact diagnosis text, most first."""
    return order_by_measure(group_count(tables.patients(spark, input_dir), "diagnosis", "patient_count"), "patient_count", "diagnosis")


def avg_cost_by_treatment_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean parsed cost per exact treatment type, highest first (NaN sorts first, NULL last)."""
    means = group_avg(tables.treatments(spark, input_dir), "treatment_type", {"avg_cost": parse_number("cost")})
    return order_by_measure(means, "avg_cost", "treatment_type")


def top_conditions(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent conditions of cleaned outcome records, with mean cleaned cost."""
    per_condition = group_avg(cleaned_analysis(spark, input_dir), "condition", {"avg_cost": "cost"}, count_alias="patient_count")
    return top_k(per_condition, "patient_count", "condition", k)


def cost_by_age_group(spark: SparkSession, input_dir: str) -> DataFrame:
    """Size, mean cost and mean satisfaction per age band, highest mean cost first."""
    return (
        cleaned_analysis(spark, input_dir)
        .groupBy(age_group("age").alias("age_group"))
        .agg(
            F.count(F.lit(1)).alias("patients"),
            F.avg("cost").alias("avg_cost"),
            F.avg("satisfaction").alias("avg_satisfaction"),
        )
        .orderBy(F.desc("avg_cost"), F.asc("age_group"))
    )


def readmission_analysis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Size, mean cost and mean stay per readmission text of cleaned outcome records."""
    return (
        cleaned_analysis(spark, input_dir)
        .groupBy("readmission")
        .agg(
            F.count(F.lit(1)).alias("patient_count"),
            F.avg("cost").alias("avg_cost"),
            F.avg("length_of_stay").alias("avg_stay"),
        )
    )


def stay_by_diagnosis(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent diagnoses with their mean stay in days."""
    per_diagnosis = group_avg(enriched_patients(spark, input_dir), "diagnosis", {"avg_stay_days": "length_of_stay_days"}, count_alias="patient_count")
    return top_k(per_diagnosis, "patient_count", "diagnosis", k)


def cost_category_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Treatments per cost band, with how many of them carry a valid cost."""
    return (
        enriched_treatments(spark, input_dir)
        .groupBy("cost_category")
        .agg(F.count(F.lit(1)).alias("treatment_count"), F.count_if("has_valid_cost").alias("valid_cost_count"))
        .orderBy("cost_category")
    )


def treatments_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Treatments and total usable cost per calendar month (unparsable dates form one group)."""
    return (
        enriched_treatments(spark, input_dir)
        .groupBy("treatment_year", "treatment_month")
        .agg(F.count(F.lit(1)).alias("treatment_count"), F.sum(usable_cost("cost")).alias("total_cost"))
        .orderBy(F.asc_nulls_last("treatment_year"), F.asc_nulls_last("treatment_month"))
    )


def treatments_by_weekday(spark: SparkSession, input_dir: str) -> DataFrame:
    """Treatments per day of week, 1 = Sunday ... 7 = Saturday; unparsable dates are NULL."""
    return (
        enriched_treatments(spark, input_dir)
        .groupBy("treatment_day_of_week")
        .agg(F.count(F.lit(1)).alias("treatment_count"))
        .orderBy(F.asc_nulls_last("treatment_day_of_week"))
    )


def admission_age_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Patient records per age band at admission, with mean stay; unknown ages are 70+."""
    return (
        enriched_patients(spark, input_dir)
        .groupBy(age_group("age_at_admission").alias("age_group"))
        .agg(F.count(F.lit(1)).alias("patient_count"), F.avg("length_of_stay_days").alias("avg_stay_days"))
        .orderBy("age_group")
    )


def stay_length_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Patient records per stay length in days, with each length's share of all records.

    The denominator is a scalar subquery over the histogram itself (one row per stay length), so
    the input is scanned once and no single-partition window is needed.
    """
    hist = enriched_patients(spark, input_dir).groupBy("length_of_stay_days").agg(F.count(F.lit(1)).alias("patient_count"))
    total = hist.agg(F.sum("patient_count")).scalar()
    return hist.withColumn("share", F.col("patient_count") / total).orderBy(F.asc_nulls_first("length_of_stay_days"))


def patients_missing_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Patient records missing a name part or a parsable stay date, naming what is missing."""
    p = tables.patients(spark, input_dir)
    adm = parse_local_datetime("admission_date")
    dis = parse_local_datetime("discharge_date")
    missing = F.array_compact(
        F.array(
            F.when(F.col("first_name").isNull(), F.lit("first_name")),
            F.when(F.col("last_name").isNull(), F.lit("last_name")),
            F.when(adm.isNull(), F.lit("admission_date")),
            F.when(dis.isNull(), F.lit("discharge_date")),
        )
    )
    return p.select("patient_id", "source_file", "received_at", missing.alias("missing")).where(F.size("missing") > 0)


def doctor_workload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per exact doctor name: treatments, distinct patients, total and mean usable cost."""
    cost = usable_cost(parse_number("cost"))
    return (
        tables.treatments(spark, input_dir)
        .groupBy("doctor_name")
        .agg(
            F.count(F.lit(1)).alias("treatment_count"),
            F.count_distinct("patient_id").alias("distinct_patients"),
            F.sum(cost).alias("total_cost"),
            F.avg(cost).alias("avg_cost"),
        )
        .orderBy(F.desc("treatment_count"), F.asc_nulls_last("doctor_name"))
    )


def readmission_rate_by_condition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of cleaned outcome records readmitted ('Yes'), per condition."""
    r = F.col("readmission")
    return (
        cleaned_analysis(spark, input_dir)
        .groupBy("condition")
        .agg(
            F.count(F.lit(1)).alias("cases"),
            F.count_if(r == "Yes").alias("readmitted"),
            F.count_if(~r.isin("Yes", "No")).alias("unclear"),
        )
        .withColumn("rate", F.col("readmitted") / F.col("cases"))
        .orderBy("condition")
    )


def readmission_rate_by_age_group(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cases, readmitted cases ('Yes') and their share per age band and condition of cleaned
    outcome records, for targeting follow-up care."""
    return (
        cleaned_analysis(spark, input_dir)
        .groupBy(age_group("age").alias("age_group"), "condition")
        .agg(F.count(F.lit(1)).alias("cases"), F.count_if(F.col("readmission") == "Yes").alias("readmitted"))
        .withColumn("rate", F.col("readmitted") / F.col("cases"))
        .orderBy("age_group", "condition")
    )


def readmission_cost_by_condition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per condition of cleaned outcome records: cases and mean cost of readmitted ('Yes') and of
    not readmitted ('No') cases, and the difference of the two means, to price readmissions."""
    r, cost = F.col("readmission"), F.col("cost")
    return (
        cleaned_analysis(spark, input_dir)
        .groupBy("condition")
        .agg(
            F.count_if(r == "Yes").alias("readmitted_cases"),
            F.avg(F.when(r == "Yes", cost)).alias("readmitted_avg_cost"),
            F.count_if(r == "No").alias("other_cases"),
            F.avg(F.when(r == "No", cost)).alias("other_avg_cost"),
        )
        .withColumn("extra_cost", F.col("readmitted_avg_cost") - F.col("other_avg_cost"))
        .orderBy("condition")
    )


def gender_age_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cases and mean cost for every (gender, age band) with subtotals and a grand total.

    Cleaning leaves neither column NULL, so a NULL in the output always marks a subtotal.
    """
    return (
        cleaned_analysis(spark, input_dir)
        .withColumn("age_group", age_group("age"))
        .cube("gender", "age_group")
        .agg(F.count(F.lit(1)).alias("patients"), F.avg("cost").alias("avg_cost"))
        .orderBy(F.asc_nulls_last("gender"), F.asc_nulls_last("age_group"))
    )


def cost_rollup_by_year_month_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Treatments and usable cost rolled up (year, month, type) -> (year, month) -> year -> all.

    ``level`` counts the rolled-up columns, so NULLs from the data stay distinguishable from
    subtotal NULLs.
    """
    return (
        enriched_treatments(spark, input_dir)
        .rollup("treatment_year", "treatment_month", "treatment_type")
        .agg(
            F.bit_count(F.grouping_id()).cast("int").alias("level"),
            F.count(F.lit(1)).alias("treatment_count"),
            F.sum(usable_cost("cost")).alias("total_cost"),
        )
        .select("level", "treatment_year", "treatment_month", "treatment_type", "treatment_count", "total_cost")
        .orderBy("level", F.asc_nulls_last("treatment_year"), F.asc_nulls_last("treatment_month"), F.asc_nulls_last("treatment_type"))
    )


def outcome_by_condition_pivot(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per condition with a count column per known outcome, 'other' and the total."""
    o = F.col("outcome")
    counts = [F.count_if(o == name).alias(name.lower()) for name in OUTCOMES]
    return (
        cleaned_analysis(spark, input_dir)
        .groupBy("condition")
        .agg(*counts, F.count_if(~o.isin(*OUTCOMES)).alias("other"), F.count(F.lit(1)).alias("total"))
        .orderBy("condition")
    )


def satisfaction_by_outcome_procedure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean satisfaction and readmitted share per (outcome, procedure) of cleaned records."""
    return (
        cleaned_analysis(spark, input_dir)
        .groupBy("outcome", "procedure")
        .agg(
            F.count(F.lit(1)).alias("cases"),
            F.avg("satisfaction").alias("avg_satisfaction"),
            F.count_if(F.col("readmission") == "Yes").alias("_yes"),
        )
        .withColumn("readmitted_share", F.col("_yes") / F.col("cases"))
        .drop("_yes")
        .orderBy("outcome", "procedure")
    )


def top_patients_by_cost(spark: SparkSession, input_dir: str, k: int = 100) -> DataFrame:
    """The k patient ids with the highest total finite cost; ties by id.

    The ranking runs on one aggregated row per patient (``TakeOrderedAndProject``), and the rank
    is numbered over the k survivors only.
    """
    t = tables.treatments(spark, input_dir).where(F.col("patient_id").isNotNull())
    top = (
        t.groupBy("patient_id")
        .agg(F.sum(finite_cost(parse_number("cost"))).alias("total_cost"), F.count(F.lit(1)).alias("treatment_count"))
        .where(F.col("total_cost").isNotNull())
        .orderBy(F.desc("total_cost"), F.asc("patient_id"))
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("total_cost"), F.asc("patient_id")))
    return top.select(rank.alias("rank"), "patient_id", "total_cost", "treatment_count").orderBy("rank")


def patient_treatment_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per patient id: treatments, total usable cost, first and last treatment, distinct types.

    Treatments are aggregated per patient id before the join, so the join meets one row per id
    on both sides and the placeholder patient's tenth of all treatments never reaches one task
    as raw rows.
    """
    t = tables.treatments(spark, input_dir).where(F.col("patient_id").isNotNull())
    when = parse_local_datetime("treatment_date")
    per_patient = t.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("treatment_count"),
        F.sum(usable_cost(parse_number("cost"))).alias("total_cost"),
        F.min(when).alias("first_treatment"),
        F.max(when).alias("last_treatment"),
        F.count_distinct("treatment_type").alias("distinct_types"),
    )
    ids = tables.patients(spark, input_dir).where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    return ids.join(per_patient, "patient_id", "left").select(
        "patient_id",
        F.coalesce("treatment_count", F.lit(0)).cast("bigint").alias("treatment_count"),
        "total_cost",
        "first_treatment",
        "last_treatment",
        F.coalesce("distinct_types", F.lit(0)).cast("bigint").alias("distinct_types"),
    )


def monthly_cost_running_total(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly treatment count and cost with a running total and month-over-month change.

    Months without treatments between the first and last month are filled in.  The running
    window sees one row per month, so its single partition stays small at any input size.
    """
    t = tables.treatments(spark, input_dir)
    when = parse_local_datetime("treatment_date")
    monthly = (
        t.where(when.isNotNull())
        .groupBy(F.trunc(F.to_date(when), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("treatment_count"), F.sum(usable_cost(parse_number("cost"))).alias("monthly_cost"))
    )
    following = F.add_months(F.lead("month").over(Window.orderBy("month")), -1)
    months = F.sequence("month", F.coalesce(following, F.col("month")), F.expr("INTERVAL 1 MONTH"))
    spread = monthly.withColumn("_months", months).withColumn("_own", F.col("month")).withColumn("month", F.explode("_months"))
    delivered = F.col("month") == F.col("_own")
    filled = spread.select(
        "month",
        F.when(delivered, F.col("treatment_count")).otherwise(0).alias("treatment_count"),
        F.coalesce(F.when(delivered, F.col("monthly_cost")), F.lit(0.0)).alias("monthly_cost"),
    )
    w = Window.orderBy("month")
    return filled.select(
        "month",
        "treatment_count",
        "monthly_cost",
        F.sum("monthly_cost").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running_cost"),
        (F.col("monthly_cost") - F.lag("monthly_cost").over(w)).alias("change"),
    ).orderBy("month")


def top_doctors_per_treatment_type(spark: SparkSession, input_dir: str, k: int = 3) -> DataFrame:
    """The k doctors with most treatments in each treatment type (ties by name).

    Rows are first counted per (type, doctor); the ranking window then partitions those counts by
    type, so a window partition holds one row per doctor, not one per treatment.
    """
    t = tables.treatments(spark, input_dir).where(F.col("treatment_type").isNotNull() & F.col("doctor_name").isNotNull())
    counts = t.groupBy("treatment_type", "doctor_name").agg(F.count(F.lit(1)).alias("treatment_count"))
    w = Window.partitionBy("treatment_type").orderBy(F.desc("treatment_count"), F.asc("doctor_name"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("treatment_type", "rank", "doctor_name", "treatment_count")
        .orderBy("treatment_type", "rank")
    )


def cost_percentiles_by_treatment_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact median and 90th percentile (linear interpolation) of finite cost per type, with the
    count, minimum and maximum (the quantiles at 0 and 1), all from one pass of
    ``operators.quantiles``."""
    t = tables.treatments(spark, input_dir).select("treatment_type", finite_cost(parse_number("cost")).alias("c"))
    q = exact_quantiles(t, "treatment_type", "c", [0.0, 0.5, 0.9, 1.0], ["min_cost", "median_cost", "p90_cost", "max_cost"])
    return q.select("treatment_type", "n", "min_cost", "median_cost", "p90_cost", "max_cost").orderBy(F.asc_nulls_last("treatment_type"))


def run_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows read per dataset, whatever validation later decides."""
    parts = [
        tables.read_table(spark, input_dir, name).agg(F.count(F.lit(1)).alias("rows_processed")).select(F.lit(name).alias("dataset"), "rows_processed")
        for name in ("patients", "treatments", "hospital_analysis")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Check SQL (DuckDB, tables registered as views under their names), one per report.
PATIENTS_BY_DIAGNOSIS_SQL = "SELECT diagnosis, count(*) AS patient_count FROM patients GROUP BY diagnosis"

AVG_COST_BY_TREATMENT_TYPE_SQL = f"SELECT treatment_type, avg({number('cost')}) AS avg_cost FROM treatments GROUP BY treatment_type"

TOP_CONDITIONS_SQL = f"""
WITH a AS ({CLEANED_ANALYSIS})
SELECT condition, count(*) AS patient_count, avg(cost) AS avg_cost FROM a GROUP BY condition
ORDER BY patient_count DESC, condition ASC LIMIT 10
"""

COST_BY_AGE_GROUP_SQL = f"""
WITH a AS ({CLEANED_ANALYSIS})
SELECT {age_band('age')} AS age_group, count(*) AS patients, avg(cost) AS avg_cost, avg(satisfaction) AS avg_satisfaction
FROM a GROUP BY 1
"""

READMISSION_ANALYSIS_SQL = f"""
WITH a AS ({CLEANED_ANALYSIS})
SELECT readmission, count(*) AS patient_count, avg(cost) AS avg_cost, avg(length_of_stay) AS avg_stay FROM a GROUP BY 1
"""

STAY_BY_DIAGNOSIS_SQL = f"""
WITH p AS ({ENRICHED_PATIENTS})
SELECT diagnosis, count(*) AS patient_count, avg(length_of_stay_days) AS avg_stay_days FROM p GROUP BY 1
ORDER BY patient_count DESC, diagnosis ASC NULLS LAST LIMIT 10
"""

COST_CATEGORY_COUNTS_SQL = f"""
WITH t AS ({ENRICHED_TREATMENTS})
SELECT {cost_band('c')} AS cost_category, count(*) AS treatment_count, count(*) FILTER (WHERE c >= 0) AS valid_cost_count
FROM t GROUP BY 1
"""

TREATMENTS_BY_MONTH_SQL = f"""
WITH t AS ({ENRICHED_TREATMENTS})
SELECT treatment_year, treatment_month, count(*) AS treatment_count, sum({usable('c')}) AS total_cost FROM t GROUP BY 1, 2
"""

TREATMENTS_BY_WEEKDAY_SQL = f"""
WITH t AS ({ENRICHED_TREATMENTS})
SELECT treatment_day_of_week, count(*) AS treatment_count FROM t GROUP BY 1
"""

ADMISSION_AGE_GROUPS_SQL = f"""
WITH p AS ({ENRICHED_PATIENTS})
SELECT {age_band('age_at_admission')} AS age_group, count(*) AS patient_count, avg(length_of_stay_days) AS avg_stay_days FROM p GROUP BY 1
"""

STAY_LENGTH_HISTOGRAM_SQL = f"""
WITH p AS ({ENRICHED_PATIENTS})
SELECT length_of_stay_days, count(*) AS patient_count, count(*) / (SELECT count(*) FROM patients) AS share FROM p GROUP BY 1
"""

PATIENTS_MISSING_VALUES_SQL = f"""
SELECT patient_id, source_file, received_at, m AS missing FROM (
  SELECT patient_id, source_file, received_at,
         list_filter([CASE WHEN first_name IS NULL THEN 'first_name' END,
                      CASE WHEN last_name IS NULL THEN 'last_name' END,
                      CASE WHEN {local_ts('admission_date')} IS NULL THEN 'admission_date' END,
                      CASE WHEN {local_ts('discharge_date')} IS NULL THEN 'discharge_date' END], lambda x: x IS NOT NULL) AS m
  FROM patients) WHERE len(m) > 0
"""

DOCTOR_WORKLOAD_SQL = f"""
SELECT doctor_name, count(*) AS treatment_count, count(DISTINCT patient_id) AS distinct_patients,
       sum({usable(number('cost'))}) AS total_cost, avg({usable(number('cost'))}) AS avg_cost
FROM treatments GROUP BY 1
"""

READMISSION_RATE_BY_CONDITION_SQL = f"""
WITH a AS ({CLEANED_ANALYSIS})
SELECT condition, count(*) AS cases, count(*) FILTER (WHERE readmission = 'Yes') AS readmitted,
       count(*) FILTER (WHERE readmission NOT IN ('Yes', 'No')) AS unclear,
       (count(*) FILTER (WHERE readmission = 'Yes')) / count(*) AS rate
FROM a GROUP BY 1
"""

GENDER_AGE_CUBE_SQL = f"""
WITH a AS ({CLEANED_ANALYSIS})
SELECT gender, {age_band('age')} AS age_group, count(*) AS patients, avg(cost) AS avg_cost
FROM a GROUP BY CUBE (gender, {age_band('age')})
"""

COST_ROLLUP_BY_YEAR_MONTH_TYPE_SQL = f"""
WITH t AS ({ENRICHED_TREATMENTS})
SELECT CAST(bit_count(CAST(GROUPING(treatment_year, treatment_month, treatment_type) AS INTEGER)) AS INTEGER) AS level,
       treatment_year, treatment_month, treatment_type, count(*) AS treatment_count, sum({usable('c')}) AS total_cost
FROM t GROUP BY ROLLUP (treatment_year, treatment_month, treatment_type)
"""

OUTCOME_BY_CONDITION_PIVOT_SQL = f"""
WITH a AS ({CLEANED_ANALYSIS})
SELECT condition,
       count(*) FILTER (WHERE outcome = 'Recovered') AS recovered,
       count(*) FILTER (WHERE outcome = 'Improved') AS improved,
       count(*) FILTER (WHERE outcome = 'Stable') AS stable,
       count(*) FILTER (WHERE outcome = 'Worsened') AS worsened,
       count(*) FILTER (WHERE outcome = 'Transferred') AS transferred,
       count(*) FILTER (WHERE outcome = 'Deceased') AS deceased,
       count(*) FILTER (WHERE outcome = 'Unknown') AS unknown,
       count(*) FILTER (WHERE outcome NOT IN ('Recovered', 'Improved', 'Stable', 'Worsened', 'Transferred', 'Deceased', 'Unknown')) AS other,
       count(*) AS total
FROM a GROUP BY 1
"""

SATISFACTION_BY_OUTCOME_PROCEDURE_SQL = f"""
WITH a AS ({CLEANED_ANALYSIS})
SELECT outcome, procedure, count(*) AS cases, avg(satisfaction) AS avg_satisfaction,
       (count(*) FILTER (WHERE readmission = 'Yes')) / count(*) AS readmitted_share
FROM a GROUP BY 1, 2
"""

TOP_PATIENTS_BY_COST_SQL = f"""
WITH s AS (
  SELECT patient_id, sum({finite(number('cost'))}) AS total_cost, count(*) AS treatment_count
  FROM treatments WHERE patient_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, patient_id ASC) AS INTEGER) AS rank, patient_id, total_cost, treatment_count
FROM s WHERE total_cost IS NOT NULL ORDER BY total_cost DESC, patient_id ASC LIMIT 100
"""

PATIENT_TREATMENT_SUMMARY_SQL = f"""
WITH ids AS (SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL),
t AS (SELECT patient_id, count(*) AS n, sum({usable(number('cost'))}) AS total_cost,
             min({local_ts('treatment_date')}) AS first_treatment, max({local_ts('treatment_date')}) AS last_treatment,
             count(DISTINCT treatment_type) AS distinct_types
      FROM treatments WHERE patient_id IS NOT NULL GROUP BY 1)
SELECT ids.patient_id, coalesce(n, 0) AS treatment_count, total_cost, first_treatment, last_treatment,
       coalesce(distinct_types, 0) AS distinct_types
FROM ids LEFT JOIN t USING (patient_id)
"""

MONTHLY_COST_RUNNING_TOTAL_SQL = f"""
WITH t AS (SELECT CAST(date_trunc('month', {local_ts('treatment_date')}) AS DATE) AS month, {usable(number('cost'))} AS c
           FROM treatments WHERE {local_ts('treatment_date')} IS NOT NULL),
m AS (SELECT month, count(*) AS n, coalesce(sum(c), 0.0) AS cost FROM t GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
f AS (SELECT cal.month, coalesce(n, 0) AS treatment_count, coalesce(cost, 0.0) AS monthly_cost FROM cal LEFT JOIN m USING (month))
SELECT month, treatment_count, monthly_cost,
       sum(monthly_cost) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_cost,
       monthly_cost - lag(monthly_cost) OVER (ORDER BY month) AS change
FROM f
"""

TOP_DOCTORS_PER_TREATMENT_TYPE_SQL = """
WITH c AS (SELECT treatment_type, doctor_name, count(*) AS treatment_count FROM treatments
           WHERE treatment_type IS NOT NULL AND doctor_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY treatment_type ORDER BY treatment_count DESC, doctor_name ASC) AS INTEGER) AS rank FROM c)
SELECT treatment_type, rank, doctor_name, treatment_count FROM r WHERE rank <= 3
"""

COST_PERCENTILES_BY_TREATMENT_TYPE_SQL = f"""
WITH t AS (SELECT treatment_type, {finite(number('cost'))} AS c FROM treatments)
SELECT treatment_type, count(c) AS n, min(c) AS min_cost, quantile_cont(c, 0.5) AS median_cost,
       quantile_cont(c, 0.9) AS p90_cost, max(c) AS max_cost
FROM t WHERE c IS NOT NULL GROUP BY 1
"""

RUN_SUMMARY_SQL = """
SELECT 'patients' AS dataset, count(*) AS rows_processed FROM patients
UNION ALL SELECT 'treatments', count(*) FROM treatments
UNION ALL SELECT 'hospital_analysis', count(*) FROM hospital_analysis
"""

READMISSION_RATE_BY_AGE_GROUP_SQL = f"""
WITH a AS ({CLEANED_ANALYSIS})
SELECT {age_band('age')} AS age_group, condition, count(*) AS cases, count(*) FILTER (WHERE readmission = 'Yes') AS readmitted,
       (count(*) FILTER (WHERE readmission = 'Yes')) / count(*) AS rate
FROM a GROUP BY 1, 2
"""

READMISSION_COST_BY_CONDITION_SQL = f"""
WITH a AS ({CLEANED_ANALYSIS})
SELECT condition, count(*) FILTER (WHERE readmission = 'Yes') AS readmitted_cases,
       avg(cost) FILTER (WHERE readmission = 'Yes') AS readmitted_avg_cost,
       count(*) FILTER (WHERE readmission = 'No') AS other_cases,
       avg(cost) FILTER (WHERE readmission = 'No') AS other_avg_cost,
       avg(cost) FILTER (WHERE readmission = 'Yes') - avg(cost) FILTER (WHERE readmission = 'No') AS extra_cost
FROM a GROUP BY 1
"""
