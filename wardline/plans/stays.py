"""Jobs that relate treatments to patient stays and records: treatments outside every stay,
daily census, gaps between treatments, and treatment mixes by the patient's latest record."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import age_group, finite_cost, parse_date, parse_local_datetime, parse_number, usable_cost
from wardline.operators import intervals
from wardline.operators.sequence import with_running_max_before
from wardline.operators.skew import salted_join
from wardline.operators.versions import latest_per_key
from wardline.plans.duckdb_text import age_band, date_, local_ts, number, usable
from wardline.plans.history import INCREMENTAL_TREATMENT_LOAD_SQL, UPSERT_PATIENTS_SQL, typed_patient_master
from wardline.plans.text import treatment_type_key
from wardline.sources import tables


def patient_stays(spark: SparkSession, input_dir: str) -> DataFrame:
    """(patient_id, admission, discharge) of rows where both times parse in order."""
    p = tables.patients(spark, input_dir)
    adm = parse_local_datetime("admission_date")
    dis = parse_local_datetime("discharge_date")
    return p.select("patient_id", adm.alias("admission"), dis.alias("discharge")).where(
        F.col("patient_id").isNotNull() & F.col("admission").isNotNull() & F.col("discharge").isNotNull() & (F.col("discharge") >= F.col("admission"))
    )


def treatments_outside_stay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dated treatments of patients with stays that fall inside none of them, with the side.

    A treatment before the first admission or after the last discharge is outside.  Any other one is inside a stay
    exactly when the latest discharge among the stays admitted by then is not before it.  That is one running
    maximum over stays and treatments together, split by day, so that no patient's rows land in one task.
    """
    stays = patient_stays(spark, input_dir).distinct()
    bounds = stays.groupBy("patient_id").agg(F.min("admission").alias("first_admission"), F.max("discharge").alias("last_discharge"))
    t = tables.treatments(spark, input_dir).select("treatment_id", "patient_id", parse_local_datetime("treatment_date").alias("treatment_date"))
    t = salted_join(t.where(F.col("treatment_date").isNotNull() & F.col("patient_id").isNotNull()), bounds, "patient_id")
    side = F.when(F.col("treatment_date") < F.col("first_admission"), "before").when(F.col("treatment_date") > F.col("last_discharge"), "after")
    t = t.withColumn("side", side).drop("first_admission", "last_discharge")
    events = t.where(F.col("side").isNull()).select("treatment_id", "patient_id", F.col("treatment_date").alias("time"), F.lit(1).alias("treated"))
    admitted = stays.select("patient_id", F.col("admission").alias("time"), F.lit(0).alias("treated"), "discharge")
    events = events.unionByName(admitted, allowMissingColumns=True)
    covered = with_running_max_before(events, "patient_id", ["time", "treated"], F.col("discharge"), "covered_until", F.to_date("time"))
    between = covered.where((F.col("treated") == 1) & (F.col("time") > F.col("covered_until")))
    between = between.select("treatment_id", "patient_id", F.col("time").alias("treatment_date"), F.lit("between").alias("side"))
    return t.where(F.col("side").isNotNull()).select(*between.columns).unionByName(between)


def stay_cost_statement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Statement per patient stay: treatments and cost before admission, during the stay and after discharge, with
    the first follow-up.

    The stay is that of the patient's latest record, and every treatment counts once, as last delivered.  Treatments
    meet the one stay of their patient and are summed before they are shuffled again, so a patient with very many of
    them takes no longer than others.
    """
    stays = typed_patient_master(latest_per_key(tables.patients(spark, input_dir), "patient_id"))
    stays = stays.where("discharge_date >= admission_date").select("patient_id", "diagnosis", "admission_date", "discharge_date")
    given = latest_per_key(tables.treatments(spark, input_dir), "treatment_id").select(
        "patient_id", parse_local_datetime("treatment_date").alias("given"), finite_cost(parse_number("cost")).alias("cost")
    )
    given = given.where(F.col("patient_id").isNotNull() & F.col("given").isNotNull())
    met = salted_join(given, stays.drop("diagnosis"), "patient_id")
    before, after = F.col("given") < F.col("admission_date"), F.col("given") > F.col("discharge_date")
    parts = {"before": before, "during": ~before & ~after, "after": after}
    counts = [F.count_if(part).alias(f"treatments_{name}") for name, part in parts.items()]
    costs = [F.sum(F.when(part, F.col("cost"))).alias(f"cost_{name}") for name, part in parts.items()]
    sums = met.groupBy("patient_id").agg(*counts, *costs, F.min(F.when(after, F.col("given"))).alias("first_followup"))
    numbers = [f"{kind}_{name}" for kind in ("treatments", "cost") for name in parts]
    return stays.join(sums, "patient_id", "left").fillna(0, numbers).select(*stays.columns, *numbers, "first_followup")


def daily_census(
    spark: SparkSession,
    input_dir: str,
    first_day: _dt.date = _dt.date(2024, 1, 1),
    last_day: _dt.date = _dt.date(2025, 12, 31),
) -> DataFrame:
    """Distinct patients in hospital on each day of the period, zero days included.

    Each stay is expanded to the days it covers inside the period (clipped, so a bogus
    far-future discharge costs nothing), (patient, day) pairs are de-duplicated, and days are
    counted; the calendar is generated from the period bounds.
    """
    lo, hi = F.lit(first_day), F.lit(last_day)
    # equal stays cover equal days: collapse repeats before expanding stays into days
    s = patient_stays(spark, input_dir).distinct()
    start = F.greatest(F.to_date("admission"), lo)
    end = F.least(F.to_date("discharge"), hi)
    days = s.where(start <= end).select("patient_id", F.explode(F.sequence(start, end)).alias("day"))
    per_day = days.groupBy("day").agg(F.count_distinct("patient_id").alias("inpatients"))
    calendar = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    return calendar.join(per_day, "day", "left").select("day", F.coalesce("inpatients", F.lit(0)).cast("bigint").alias("inpatients")).orderBy("day")


def treatment_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per patient, the longest and mean time between consecutive dated treatments, in hours."""
    t = tables.treatments(spark, input_dir).select("patient_id", parse_local_datetime("treatment_date").alias("ts"))
    t = t.where(F.col("patient_id").isNotNull() & F.col("ts").isNotNull())
    return intervals.gap_summary(t, "patient_id", "ts")


VISIT_GAP_SECONDS = 4 * 3600


def visit_cost_by_treatment_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Visits, their treatments and their cost by the set of treatment types given in them.

    A visit is a run of a patient's treatments less than four hours apart.  Every treatment counts
    once, as last delivered; spellings of a type are one type, and a visit costs the sum of its
    finite costs.  For pricing care pathways.
    """
    latest = latest_per_key(tables.treatments(spark, input_dir), "treatment_id")
    typed = treatment_type_key(latest, "treatment_type", "type_key").select(
        "patient_id",
        parse_local_datetime("treatment_date").alias("ts"),
        finite_cost(parse_number("cost")).alias("cost"),
        F.when(F.length("type_key") > 0, F.array("type_key")).otherwise(F.array().cast("array<string>")).alias("types"),
    )
    dated = typed.where(F.col("patient_id").isNotNull() & F.col("ts").isNotNull())
    visits = intervals.runs(
        dated, "patient_id", "ts", VISIT_GAP_SECONDS, {"cost": F.sum, "types": lambda c: F.array_distinct(F.flatten(F.collect_set(c)))}
    )
    priced = F.count("cost")
    return visits.groupBy(F.array_join(F.sort_array("types"), " + ").alias("treatment_mix")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("_events").alias("treatments"),
        priced.alias("priced_visits"),
        F.sum("cost").alias("total_cost"),
        F.when(priced > 0, F.sum("cost") / priced).alias("avg_visit_cost"),
    )


def _latest_patient_field(spark: SparkSession, input_dir: str, field: str) -> DataFrame:
    """Per patient id, ``field`` from its row with the greatest received_at (ties: greatest
    field value, NULL lowest)."""
    p = tables.patients(spark, input_dir).where(F.col("patient_id").isNotNull())
    return p.groupBy("patient_id").agg(F.max(F.struct("received_at", field)).alias("_v")).select("patient_id", F.col(f"_v.{field}").alias(field))


def _cost_partials(t):
    """Partial sums for a mean of usable costs: rows, sum and count of usable costs."""
    cost = usable_cost(parse_number("cost"))
    return [F.count(F.lit(1)).alias("_rows"), F.sum(cost).alias("_sum"), F.count(cost).alias("_n")]


def _mean_from_partials():
    return [
        F.sum("_rows").alias("treatment_count"),
        F.when(F.sum("_n") > 0, F.sum("_sum") / F.sum("_n")).alias("avg_cost"),
    ]


def treatment_mix_by_diagnosis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Treatments and mean usable cost per (latest diagnosis of the patient, treatment type).

    Treatments are pre-aggregated per (patient, type) before the join, so the join sees at most
    one row per patient and type: the placeholder patient's tenth of all treatments shrinks to a
    few rows and the join has no hot key.
    """
    latest = _latest_patient_field(spark, input_dir, "diagnosis")
    t = tables.treatments(spark, input_dir)
    per_patient = t.groupBy("patient_id", "treatment_type").agg(*_cost_partials(t))
    return (
        per_patient.join(latest, "patient_id", "inner")
        .groupBy("diagnosis", "treatment_type")
        .agg(*_mean_from_partials())
        .orderBy(F.asc_nulls_last("diagnosis"), F.asc_nulls_last("treatment_type"))
    )


def treatment_cost_by_patient_age(spark: SparkSession, input_dir: str) -> DataFrame:
    """Treatments and mean usable cost by the patient's age band in the year of treatment.

    Treatments are pre-aggregated per (patient, treatment year) before the join with the
    patient's birth date, which is all the age needs.
    """
    latest = _latest_patient_field(spark, input_dir, "date_of_birth")
    t = tables.treatments(spark, input_dir)
    per_patient = t.groupBy("patient_id", F.year(parse_local_datetime("treatment_date")).alias("_year")).agg(*_cost_partials(t))
    age = F.col("_year") - F.year(parse_date("date_of_birth"))
    return (
        per_patient.join(latest, "patient_id", "inner")
        .groupBy(age_group(age).alias("age_group"))
        .agg(*_mean_from_partials())
        .orderBy("age_group")
    )


# Check SQL (DuckDB, tables registered as views under their names).
_STAYS = f"""
SELECT patient_id, {local_ts('admission_date')} AS a, {local_ts('discharge_date')} AS d FROM patients
WHERE patient_id IS NOT NULL AND {local_ts('admission_date')} IS NOT NULL AND {local_ts('discharge_date')} IS NOT NULL
  AND {local_ts('discharge_date')} >= {local_ts('admission_date')}
"""

TREATMENTS_OUTSIDE_STAY_SQL = f"""
WITH st AS ({_STAYS}),
agg AS (SELECT patient_id, min(a) AS fa, max(d) AS ld FROM st GROUP BY 1),
t AS (SELECT treatment_id, patient_id, {local_ts('treatment_date')} AS td FROM treatments WHERE patient_id IS NOT NULL)
SELECT t.treatment_id, t.patient_id, t.td AS treatment_date,
       CASE WHEN td < fa THEN 'before' WHEN td > ld THEN 'after' ELSE 'between' END AS side
FROM t JOIN agg USING (patient_id)
WHERE td IS NOT NULL AND NOT EXISTS (SELECT 1 FROM st WHERE st.patient_id = t.patient_id AND t.td BETWEEN st.a AND st.d)
"""

STAY_COST_STATEMENT_SQL = f"""
WITH p AS ({UPSERT_PATIENTS_SQL}), t AS ({INCREMENTAL_TREATMENT_LOAD_SQL})
SELECT p.patient_id, any_value(diagnosis) AS diagnosis, admission_date, discharge_date,
       count(*) FILTER (WHERE treatment_date < admission_date) AS treatments_before,
       count(*) FILTER (WHERE treatment_date BETWEEN admission_date AND discharge_date) AS treatments_during,
       count(*) FILTER (WHERE treatment_date > discharge_date) AS treatments_after,
       coalesce(sum(cost) FILTER (WHERE isfinite(cost) AND treatment_date < admission_date), 0) AS cost_before,
       coalesce(sum(cost) FILTER (WHERE isfinite(cost) AND treatment_date BETWEEN admission_date AND discharge_date), 0) AS cost_during,
       coalesce(sum(cost) FILTER (WHERE isfinite(cost) AND treatment_date > discharge_date), 0) AS cost_after,
       min(treatment_date) FILTER (WHERE treatment_date > discharge_date) AS first_followup
FROM p LEFT JOIN t ON t.patient_id = p.patient_id
WHERE discharge_date >= admission_date GROUP BY p.patient_id, admission_date, discharge_date
"""

DAILY_CENSUS_SQL = f"""
WITH st AS ({_STAYS}),
b AS (SELECT patient_id, greatest(CAST(a AS DATE), DATE '2024-01-01') AS lo, least(CAST(d AS DATE), DATE '2025-12-31') AS hi FROM st),
days AS (SELECT DISTINCT patient_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
         FROM b WHERE lo <= hi),
cal AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT cal.day, count(DISTINCT days.patient_id) AS inpatients FROM cal LEFT JOIN days USING (day) GROUP BY 1
"""

TREATMENT_GAPS_SQL = f"""
WITH t AS (SELECT patient_id, {local_ts('treatment_date')} AS ts FROM treatments
           WHERE patient_id IS NOT NULL AND {local_ts('treatment_date')} IS NOT NULL),
g AS (SELECT patient_id, ts, epoch(ts - lag(ts) OVER (PARTITION BY patient_id ORDER BY ts)) AS gap FROM t)
SELECT patient_id, count(*) AS dated_treatments, max(gap) / 3600.0 AS max_gap_hours,
       CASE WHEN count(*) > 1 THEN epoch(max(ts) - min(ts)) / 3600.0 / (count(*) - 1) END AS mean_gap_hours
FROM g GROUP BY 1
"""


def _latest_field_sql(field: str) -> str:
    return f"""
    SELECT patient_id, {field} FROM (
      SELECT patient_id, {field}, row_number() OVER (PARTITION BY patient_id ORDER BY received_at DESC, {field} DESC NULLS LAST) AS rn
      FROM patients WHERE patient_id IS NOT NULL) WHERE rn = 1"""


TREATMENT_MIX_BY_DIAGNOSIS_SQL = f"""
WITH latest AS ({_latest_field_sql('diagnosis')})
SELECT latest.diagnosis, t.treatment_type, count(*) AS treatment_count, avg({usable(number('t.cost'))}) AS avg_cost
FROM treatments t JOIN latest USING (patient_id) GROUP BY 1, 2
"""

TREATMENT_COST_BY_PATIENT_AGE_SQL = f"""
WITH latest AS ({_latest_field_sql('date_of_birth')})
SELECT {age_band(f"(year({local_ts('t.treatment_date')}) - year({date_('latest.date_of_birth')}))")} AS age_group,
       count(*) AS treatment_count, avg({usable(number('t.cost'))}) AS avg_cost
FROM treatments t JOIN latest USING (patient_id) GROUP BY 1
"""
