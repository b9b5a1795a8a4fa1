"""Jobs that follow patients through time: their events in order, readmissions, and time to discharge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions import length_of_stay_days, parse_local_datetime
from wardline.operators.sequence import numbered, with_next, with_running_max_before, with_running_sum
from wardline.operators.skew import salted_join
from wardline.operators.versions import latest_per_key
from wardline.plans.duckdb_text import type_key
from wardline.plans.history import INCREMENTAL_TREATMENT_LOAD_SQL, UPSERT_PATIENTS_SQL, typed_patient_master
from wardline.plans.identity import patient_identity_clusters
from wardline.plans.text import treatment_type_key
from wardline.sources import tables


def patient_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """One chronological list of events per patient: admission, treatments and discharge.

    Records and treatments count as last delivered.  At equal times the admission comes first, then treatments by
    id, then the discharge.  Numbering splits long timelines, so no task holds all events of one patient.
    """
    stay = typed_patient_master(latest_per_key(tables.patients(spark, input_dir), "patient_id"))
    given = latest_per_key(tables.treatments(spark, input_dir), "treatment_id")

    def events(rows: DataFrame, place: int, kind: str, time, treatment_id, detail) -> DataFrame:
        text = [F.lit(kind).alias("event_type"), treatment_id.cast("string").alias("treatment_id"), detail.cast("string").alias("detail")]
        found = rows.select("patient_id", time.alias("event_time"), F.lit(place).alias("place"), *text)
        return found.where(F.col("patient_id").isNotNull() & F.col("event_time").isNotNull())

    nothing = F.lit(None)
    every = events(stay, 0, "admission", F.col("admission_date"), nothing, F.col("diagnosis"))
    every = every.unionByName(events(given, 1, "treatment", parse_local_datetime("treatment_date"), F.col("treatment_id"), F.col("treatment_type")))
    every = every.unionByName(events(stay, 2, "discharge", F.col("discharge_date"), nothing, nothing))
    ordered = numbered(every, "patient_id", ["event_time", "place", "treatment_id"], "event_number")
    return ordered.select("patient_id", "event_number", "event_time", "event_type", "treatment_id", "detail")


def person_readmissions(spark: SparkSession, input_dir: str, within_days: int = 30) -> DataFrame:
    """Hospital episodes per person with the next admission, also where it came under another patient id.

    Every delivered record with an admission is a stay; one without a usable discharge lasts only its admission
    moment.  A person's stays that share a moment are one episode, so repeats and re-sent versions count once.
    """
    admission, discharge = parse_local_datetime("admission_date"), parse_local_datetime("discharge_date")
    stays = tables.patients(spark, input_dir).select("patient_id", admission.alias("admission_date"), F.when(discharge >= admission, discharge).alias("discharge_date"))
    stays = stays.where(F.col("patient_id").isNotNull() & F.col("admission_date").isNotNull()).distinct()
    persons = patient_identity_clusters(spark, input_dir).select("patient_id", F.col("cluster_id").alias("person_id"))
    stays = salted_join(stays, persons, "patient_id").select("person_id", "admission_date", "discharge_date").distinct()

    order, day = ["admission_date", "discharge_date"], F.to_date("admission_date")
    until = F.coalesce("discharge_date", "admission_date")
    reached = with_running_max_before(stays, "person_id", order, until, "reached", day)
    begins = F.coalesce(F.col("admission_date") > F.col("reached"), F.lit(True)).cast("int")
    episodes = with_running_sum(reached, "person_id", order, begins, "episode", day).groupBy("person_id", "episode")
    episodes = episodes.agg(F.min("admission_date").alias("admission_date"), F.max("discharge_date").alias("discharge_date"))
    followed = with_next(episodes, "person_id", ["admission_date"], F.col("admission_date"), "next_admission", F.trunc(F.to_date("admission_date"), "month"))
    days = F.datediff(F.to_date("next_admission"), F.to_date("discharge_date"))
    followed = followed.withColumn("days_to_next", days)
    readmitted = F.coalesce(F.col("days_to_next") <= within_days, F.lit(False)).alias("readmitted")
    return followed.select("person_id", "admission_date", "discharge_date", "next_admission", "days_to_next", readmitted)


def time_to_discharge_by_diagnosis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of patients still in hospital after each day, per diagnosis, by the product-limit estimate.

    Stays without a discharge count as long as they were seen: up to the day on which the record arrived.  Stays are
    counted per diagnosis and day first, so the ordered step sees one row for each length of stay.
    """
    master = typed_patient_master(latest_per_key(tables.patients(spark, input_dir), "patient_id"))
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    ended = F.col("discharge_date").isNotNull()
    day = F.when(ended, length_of_stay_days("admission_date", "discharge_date")).otherwise(F.datediff(arrived, F.to_date("admission_date")))
    reversed_stay = F.coalesce(F.col("discharge_date") < F.col("admission_date"), F.lit(False))
    stays = master.where(F.col("admission_date").isNotNull() & ~reversed_stay).select("diagnosis", day.alias("day"), ended.alias("ended")).where("day >= 0")
    counts = stays.groupBy("diagnosis", "day").agg(F.count("*").alias("stays"), F.count_if("ended").alias("discharged"))
    keyed = treatment_type_key(counts, "diagnosis", "key").select(F.when(F.length("key") > 0, F.col("key")).alias("diagnosis"), "day", "stays", "discharged")
    days = keyed.groupBy("diagnosis", "day").agg(F.sum("stays").alias("stays"), F.sum("discharged").alias("discharged"))
    later = Window.partitionBy("diagnosis").orderBy(F.desc("day"))
    earlier = Window.partitionBy("diagnosis").orderBy("day")
    known = days.withColumn("at_risk", F.sum("stays").over(later)).where("discharged > 0")
    left = F.product(1 - F.col("discharged") / F.col("at_risk")).over(earlier)
    return known.select("diagnosis", "day", "at_risk", "discharged", left.alias("still_in"))


# Check SQL (DuckDB, tables registered as views under their names).
PATIENT_TIMELINE_SQL = f"""
WITH p AS ({UPSERT_PATIENTS_SQL}), t AS ({INCREMENTAL_TREATMENT_LOAD_SQL}),
e AS (SELECT patient_id, admission_date AS event_time, 0 AS place, 'admission' AS event_type, NULL AS treatment_id, diagnosis AS detail FROM p
      UNION ALL SELECT patient_id, treatment_date, 1, 'treatment', treatment_id, treatment_type FROM t
      UNION ALL SELECT patient_id, discharge_date, 2, 'discharge', NULL, NULL FROM p)
SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY event_time, place, treatment_id) AS event_number,
       event_time, event_type, treatment_id, detail
FROM e WHERE patient_id IS NOT NULL AND event_time IS NOT NULL
"""

TIME_TO_DISCHARGE_BY_DIAGNOSIS_SQL = f"""
WITH s AS (
  SELECT nullif({type_key('diagnosis')}, '') AS diagnosis, discharge_date IS NOT NULL AS ended,
         date_diff('day', CAST(admission_date AS DATE), CAST(coalesce(discharge_date, timezone('UTC', received_at)) AS DATE)) AS day
  FROM ({UPSERT_PATIENTS_SQL}) WHERE admission_date IS NOT NULL AND (discharge_date IS NULL OR discharge_date >= admission_date)),
d AS (SELECT diagnosis, day, count(*) AS stays, count(*) FILTER (WHERE ended) AS discharged FROM s WHERE day >= 0 GROUP BY ALL),
r AS (SELECT *, sum(stays) OVER (PARTITION BY diagnosis ORDER BY day DESC) AS at_risk FROM d)
SELECT diagnosis, day, at_risk, discharged, product(1 - discharged / at_risk) OVER (PARTITION BY diagnosis ORDER BY day) AS still_in
FROM r WHERE discharged > 0
"""
