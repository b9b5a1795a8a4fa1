"""Jobs over record versions: master tables holding the latest version per key, the version
history of patient records, as-of lookups and the file-by-file incremental treatment load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import finite_cost, parse_local_datetime, parse_number
from wardline.operators import enrich, versions
from wardline.plans.duckdb_text import date_, instant, local_ts, number
from wardline.session import work_dir
from wardline.sources import store, tables
from wardline.sources.tables import PATIENT_COLUMNS, PATIENTS_SCHEMA, TREATMENTS_SCHEMA


def typed_patient_master(raw: DataFrame) -> DataFrame:
    return enrich.type_patients(raw).select(*PATIENT_COLUMNS, "source_file", "received_at")


def typed_treatment_master(raw: DataFrame) -> DataFrame:
    return enrich.type_treatments(raw).select(*TREATMENTS_SCHEMA.fieldNames())


def merge_latest(master_dir: str, batch: DataFrame, key: str, schema, compact_every: int | None = None) -> None:
    """Merge a batch into the stored master: per key the greatest version wins, whatever the
    batch order; a replayed batch leaves the master's content unchanged.

    Without ``compact_every`` every merge rewrites the master (copy on write).  With it, a merge
    appends the batch as a delta, costing only the batch, and every ``compact_every`` deltas the
    master is rewritten with one row per key; ``read_master`` resolves pending deltas.
    """
    spark = batch.sparkSession
    rows = batch.where(F.col(key).isNotNull()).select(*schema.fieldNames())
    if compact_every and compact_every > 1:
        store.append(rows, master_dir)
        if store.appends_since_replace(spark, master_dir) < compact_every:
            return
    current = store.read(spark, master_dir, schema)
    merged = versions.latest_per_key(current.unionByName(rows) if not compact_every or compact_every <= 1 else current, key)
    store.replace(merged, master_dir)


def read_master(spark: SparkSession, master_dir: str, key: str, schema) -> DataFrame:
    """The master's rows, one per key, with pending deltas merged in."""
    rows = store.read(spark, master_dir, schema)
    return versions.latest_per_key(rows, key) if store.appends_since_replace(spark, master_dir) else rows


def upsert_patients(spark: SparkSession, input_dir: str, master_dir: str | None = None) -> DataFrame:
    """Merge the delivered patient records into the master (latest version per patient id) and
    return the master, typed.  The master stores raw text so later merges can keep ordering
    versions by their delivered text."""
    master_dir = master_dir or work_dir(spark, "patient_master")
    merge_latest(master_dir, tables.patients(spark, input_dir), "patient_id", PATIENTS_SCHEMA)
    return typed_patient_master(store.read(spark, master_dir, PATIENTS_SCHEMA))


def patient_history_intervals(spark: SparkSession, input_dir: str, history_dir: str | None = None) -> DataFrame:
    """Every distinct version of each patient record with the span in which it was current,
    stored as a history table and read back."""
    history_dir = history_dir or work_dir(spark, "patient_history")
    raw = tables.patients(spark, input_dir)
    hist = versions.version_history(raw, "patient_id", PATIENT_COLUMNS)
    typed = enrich.type_patients(hist).select(*PATIENT_COLUMNS, "valid_from", "valid_to", "is_current")
    store.replace(typed, history_dir)
    return store.read(spark, history_dir)


def treatments_with_patient_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each treatment with the patient version current when the treatment arrived.

    An as-of join (``operators.versions.as_of_join``): treatments and patient versions are ordered
    together by arrival time per patient, split by arrival hour, so the placeholder patient's tenth
    of all treatments, or a patient with very many versions, never lands in one task.
    """
    p = tables.patients(spark, input_dir)
    t = tables.treatments(spark, input_dir).select("treatment_id", "patient_id", "received_at")
    joined = versions.as_of_join(t, p, "patient_id", "received_at", ["diagnosis", "admission_date"], "_v")
    return joined.select(
        "treatment_id",
        "patient_id",
        "received_at",
        F.col("_v.received_at").alias("patient_received_at"),
        F.col("_v.diagnosis").alias("patient_diagnosis"),
        parse_local_datetime(F.col("_v.admission_date")).alias("patient_admission"),
    )


def treatment_cost_by_diagnosis_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly treatments and usable cost per diagnosis of the patient record that was current
    when each treatment arrived; undated treatments and treatments without a current record
    (NULL diagnosis) form groups of their own, for budget planning by diagnosis."""
    from wardline.functions import usable_cost

    p = tables.patients(spark, input_dir)
    t = tables.treatments(spark, input_dir).select(
        "patient_id",
        "received_at",
        F.trunc(F.to_date(parse_local_datetime("treatment_date")), "month").alias("month"),
        usable_cost(parse_number("cost")).alias("_cost"),
    )
    joined = versions.as_of_join(t, p, "patient_id", "received_at", ["diagnosis"], "_v")
    return (
        joined.groupBy("month", F.col("_v.diagnosis").alias("diagnosis"))
        .agg(F.count(F.lit(1)).alias("treatment_count"), F.sum("_cost").alias("total_cost"))
        .orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("diagnosis"))
    )


LOADED_FILES_SCHEMA = "source_file string"


def incremental_load_run(
    spark: SparkSession, source: DataFrame, target_dir: str, max_files: int | None = None, compact_every: int | None = 8
) -> int:
    """Load the landing files not loaded before (at most ``max_files``, in name order) into the
    target, then record them in the loaded-files log kept beside it.  Returns how many files
    were loaded.

    The target is published before the log.  A stop between the two makes the next run load the
    same files again, which the latest-version merge absorbs, so nothing is lost or doubled.
    """
    from pyspark.sql.types import StructType

    log_dir = f"{target_dir}/_loaded_files"
    loaded = store.read(spark, log_dir, StructType.fromDDL(LOADED_FILES_SCHEMA))
    pending = source.select("source_file").where(F.col("source_file").isNotNull()).distinct().join(loaded, "source_file", "left_anti")
    if max_files is not None:
        pending = pending.orderBy("source_file").limit(max_files)
    n = pending.count()
    if n == 0:
        return 0
    batch = source.join(pending, "source_file", "left_semi")
    merge_latest(f"{target_dir}/treatments", batch, "treatment_id", TREATMENTS_SCHEMA, compact_every)
    store.append(pending, log_dir)
    return n


def incremental_treatment_load(spark: SparkSession, input_dir: str, target_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Load treatments file by file until every landing file is loaded; the typed target."""
    target_dir = target_dir or work_dir(spark, "treatment_load")
    source = tables.treatments(spark, input_dir)
    while incremental_load_run(spark, source, target_dir, max_files):
        pass
    return typed_treatment_master(read_master(spark, f"{target_dir}/treatments", "treatment_id", TREATMENTS_SCHEMA))


# Check SQL (DuckDB, tables registered as views under their names).
_PATIENT_ORDER = "received_at {d}, source_file {d} {n}, first_name {d} {n}, last_name {d} {n}, date_of_birth {d} {n}, gender {d} {n}, admission_date {d} {n}, discharge_date {d} {n}, diagnosis {d} {n}, created_at {d} {n}"
_TREATMENT_ORDER = "received_at {d}, source_file {d} {n}, patient_id {d} {n}, treatment_type {d} {n}, treatment_date {d} {n}, doctor_name {d} {n}, treatment_notes {d} {n}, cost {d} {n}, created_at {d} {n}"
_NEWEST_FIRST = {"d": "DESC", "n": "NULLS LAST"}
_OLDEST_FIRST = {"d": "ASC", "n": "NULLS FIRST"}
_TYPED_PATIENT = f"""patient_id, first_name, last_name, {date_('date_of_birth')} AS date_of_birth, gender,
       {local_ts('admission_date')} AS admission_date, {local_ts('discharge_date')} AS discharge_date, diagnosis,
       {instant('created_at')} AS created_at"""

UPSERT_PATIENTS_SQL = f"""
SELECT {_TYPED_PATIENT}, source_file, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY {_PATIENT_ORDER.format(**_NEWEST_FIRST)}) AS rn
  FROM patients WHERE patient_id IS NOT NULL) WHERE rn = 1
"""

INCREMENTAL_TREATMENT_LOAD_SQL = f"""
SELECT treatment_id, patient_id, treatment_type, {local_ts('treatment_date')} AS treatment_date, doctor_name, treatment_notes,
       {number('cost')} AS cost, {instant('created_at')} AS created_at, source_file, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY treatment_id ORDER BY {_TREATMENT_ORDER.format(**_NEWEST_FIRST)}) AS rn
  FROM treatments WHERE treatment_id IS NOT NULL) WHERE rn = 1
"""

_SAME_AS_PREVIOUS = " AND ".join(
    f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in PATIENT_COLUMNS
)

PATIENT_HISTORY_INTERVALS_SQL = f"""
WITH o AS (
  SELECT *, row_number() OVER w AS rn, ({_SAME_AS_PREVIOUS}) AS same
  FROM patients WHERE patient_id IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id ORDER BY {_PATIENT_ORDER.format(**_OLDEST_FIRST)})),
v AS (SELECT * FROM o WHERE rn = 1 OR NOT same)
SELECT {_TYPED_PATIENT}, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY patient_id ORDER BY {_PATIENT_ORDER.format(**_OLDEST_FIRST)}) AS valid_to,
       lead(received_at) OVER (PARTITION BY patient_id ORDER BY {_PATIENT_ORDER.format(**_OLDEST_FIRST)}) IS NULL AS is_current
FROM v
"""

TREATMENTS_WITH_PATIENT_AS_OF_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS tid, treatment_id, patient_id, received_at FROM treatments),
v AS (SELECT patient_id, received_at AS prt, diagnosis, admission_date,
             row_number() OVER (PARTITION BY patient_id ORDER BY {_PATIENT_ORDER.format(**_OLDEST_FIRST)}) AS ord
      FROM patients WHERE patient_id IS NOT NULL),
j AS (SELECT t.*, v.prt, v.diagnosis, v.admission_date,
             row_number() OVER (PARTITION BY t.tid ORDER BY v.ord DESC NULLS LAST) AS rk
      FROM t LEFT JOIN v ON t.patient_id = v.patient_id AND v.prt <= t.received_at)
SELECT treatment_id, patient_id, received_at, prt AS patient_received_at, diagnosis AS patient_diagnosis,
       {local_ts('admission_date')} AS patient_admission
FROM j WHERE rk = 1
"""

TREATMENT_COST_BY_DIAGNOSIS_MONTH_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS tid, patient_id, received_at,
                  CAST(date_trunc('month', {local_ts('treatment_date')}) AS DATE) AS month,
                  CASE WHEN NOT isnan({number('cost')}) THEN {number('cost')} END AS c FROM treatments),
v AS (SELECT patient_id, received_at AS prt, diagnosis,
             row_number() OVER (PARTITION BY patient_id ORDER BY {_PATIENT_ORDER.format(**_OLDEST_FIRST)}) AS ord
      FROM patients WHERE patient_id IS NOT NULL),
j AS (SELECT t.*, v.diagnosis, row_number() OVER (PARTITION BY t.tid ORDER BY v.ord DESC NULLS LAST) AS rk
      FROM t LEFT JOIN v ON t.patient_id = v.patient_id AND v.prt <= t.received_at)
SELECT month, diagnosis, count(*) AS treatment_count, sum(c) AS total_cost FROM j WHERE rk = 1 GROUP BY 1, 2
"""


def file_lineage(rows: DataFrame, key: str) -> DataFrame:
    """What became of the rows that each file delivered; the four counts after the first add up to it."""
    distinct = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    identified = F.col(key).isNotNull()
    files = distinct.groupBy("source_file").agg(
        F.sum("copies").alias("delivered_rows"),
        F.coalesce(F.sum(F.when(~identified, F.col("copies"))), F.lit(0)).alias("without_id"),
        F.coalesce(F.sum(F.when(identified, F.col("copies") - 1)), F.lit(0)).alias("repeated_rows"),
        F.count_if(identified).alias("versions"),
    )
    current = versions.latest_per_key(rows, key).groupBy("source_file").agg(F.count("*").alias("current_rows"))
    found = files.join(current, "source_file", "left").withColumn("current_rows", F.coalesce("current_rows", F.lit(0)))
    return found.withColumn("superseded_rows", F.col("versions") - F.col("current_rows")).drop("versions")


def source_file_lineage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current records traced back to the landing files they came from, to judge what a bad delivery affected."""
    patients = file_lineage(tables.patients(spark, input_dir), "patient_id").select(F.lit("patients").alias("dataset"), "*")
    treatments = file_lineage(tables.treatments(spark, input_dir), "treatment_id").select(F.lit("treatments").alias("dataset"), "*")
    return patients.unionByName(treatments)


def _lineage_sql(dataset: str, key: str, latest: str) -> str:
    return f"""
    SELECT '{dataset}' AS dataset, f.*, coalesce(n, 0) AS current_rows, delivered_rows - without_id - repeated_rows - coalesce(n, 0) AS superseded_rows
    FROM (SELECT source_file, count(*) AS delivered_rows, count(*) FILTER (WHERE {key} IS NULL) AS without_id,
                 count({key}) - count(DISTINCT r) FILTER (WHERE {key} IS NOT NULL) AS repeated_rows
          FROM (SELECT {key}, source_file, {dataset} AS r FROM {dataset}) GROUP BY 1) f
    LEFT JOIN (SELECT source_file, count(*) AS n FROM ({latest}) GROUP BY 1) c USING (source_file)"""


SOURCE_FILE_LINEAGE_SQL = (
    _lineage_sql("patients", "patient_id", UPSERT_PATIENTS_SQL)
    + " UNION ALL "
    + _lineage_sql("treatments", "treatment_id", INCREMENTAL_TREATMENT_LOAD_SQL)
)


def monthly_cost_restatement(spark: SparkSession, input_dir: str) -> DataFrame:
    """How later corrections changed each month's treatment cost: first delivered versions against latest ones.

    One aggregate finds both versions of a treatment.  Each counts in the month of its own treatment date.
    """
    rows = tables.treatments(spark, input_dir).where(F.col("treatment_id").isNotNull())
    version = F.struct(*versions.version_order("treatment_id", rows.columns))
    ends = rows.groupBy("treatment_id").agg(F.min(version).alias("first"), F.max(version).alias("latest"))
    month = {end: F.trunc(F.to_date(parse_local_datetime(F.col(f"{end}.treatment_date"))), "month").alias("month") for end in ("first", "latest")}
    cost = {end: parse_number(F.col(f"{end}.cost")) for end in month}
    corrected = (~cost["first"].eqNullSafe(cost["latest"])).cast("int")
    first = F.struct(month["first"], F.lit(0).alias("treatments"), F.lit(0).alias("corrected"), finite_cost(cost["first"]).alias("first_cost"), F.lit(None).cast("double").alias("latest_cost"))
    latest = F.struct(month["latest"], F.lit(1).alias("treatments"), corrected.alias("corrected"), F.lit(None).cast("double").alias("first_cost"), finite_cost(cost["latest"]).alias("latest_cost"))
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("treatments", "corrected", "first_cost", "latest_cost")]
    return ends.select(F.inline(F.array(first, latest))).groupBy("month").agg(*sums)


_MONTH = f"CAST(date_trunc('month', {local_ts('treatment_date')}) AS DATE)"

MONTHLY_COST_RESTATEMENT_SQL = f"""
WITH o AS (
  SELECT treatment_id, {_MONTH} AS month, {number('cost')} AS c,
         row_number() OVER (PARTITION BY treatment_id ORDER BY {_TREATMENT_ORDER.format(**_OLDEST_FIRST)}) AS from_first,
         row_number() OVER (PARTITION BY treatment_id ORDER BY {_TREATMENT_ORDER.format(**_NEWEST_FIRST)}) AS from_latest
  FROM treatments WHERE treatment_id IS NOT NULL),
f AS (SELECT * FROM o WHERE from_first = 1), l AS (SELECT * FROM o WHERE from_latest = 1),
v AS (SELECT month, 0 AS latest, false AS corrected, c AS first_cost, NULL AS latest_cost FROM f
      UNION ALL SELECT l.month, 1, l.c IS DISTINCT FROM f.c, NULL, l.c FROM l JOIN f USING (treatment_id))
SELECT month, sum(latest) AS treatments, count(*) FILTER (WHERE corrected) AS corrected,
       coalesce(sum(first_cost) FILTER (WHERE isfinite(first_cost)), 0) AS first_cost,
       coalesce(sum(latest_cost) FILTER (WHERE isfinite(latest_cost)), 0) AS latest_cost
FROM v GROUP BY month
"""
