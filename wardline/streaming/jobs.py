"""Streaming jobs: checked ingestion with a quarantine, daily cost with a lateness limit and its
late side output, hourly admissions, visit sessions, per-file quality counts, the patient master
upsert and sliding weekly type counts.

Every job takes the folder the records land in and a working folder for its checkpoint and
outputs; each call returns the whole-stream result once everything available has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.functions import parse_instant, parse_local_datetime, parse_number, usable_cost
from wardline.operators import intervals
from wardline.operators.sequence import with_previous
from wardline.plans.checks import QUARANTINE_INVALID_TREATMENTS_SQL
from wardline.plans.duckdb_text import instant, local_ts, number, usable
from wardline.plans.history import UPSERT_PATIENTS_SQL
from wardline.plans import checks, history
from wardline.plans.stays import VISIT_GAP_SECONDS
from wardline.session import work_dir
from wardline.sources.tables import PATIENTS_SCHEMA, TREATMENTS_SCHEMA
from wardline.streaming.micro_batch import landing_stream, read_batches, run_until_drained, write_batch

LATENESS_DAYS = 7


def _table_stream(spark: SparkSession, folder: str, table: str, schema, max_files: int | None) -> DataFrame:
    """The landing files of one table: the files of ``<folder>/<table>.parquet`` when that is a
    folder, else the files named ``<table>*.parquet`` directly in ``folder``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{table}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return landing_stream(spark, path.toString(), schema, "*.parquet", max_files)
    return landing_stream(spark, folder, schema, f"{table}*.parquet", max_files)


def _treatment_stream(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    return _table_stream(spark, folder, "treatments", TREATMENTS_SCHEMA, max_files)


def _patient_stream(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    return _table_stream(spark, folder, "patients", PATIENTS_SCHEMA, max_files)


def _typed_treatment_schema(spark: SparkSession) -> StructType:
    return history.typed_treatment_master(spark.createDataFrame([], TREATMENTS_SCHEMA)).schema


def stream_treatment_ingest(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Check every landing treatment record; write loadable rows, typed, to ``loaded`` and the
    others with their reasons to ``quarantine``.  Returns the loaded rows."""
    out_dir = out_dir or work_dir(spark, "stream_treatment_ingest")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good, bad = checks.split_treatments(batch)
        write_batch(good.select(*TREATMENTS_SCHEMA.fieldNames()), f"{out_dir}/loaded", batch_id)
        write_batch(bad, f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    run_until_drained(_treatment_stream(spark, folder, max_files), process, f"{out_dir}/_checkpoint")
    return read_batches(spark, f"{out_dir}/loaded", _typed_treatment_schema(spark))


def treatment_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine side table written by ``stream_treatment_ingest``."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TREATMENTS_SCHEMA.fields) + ", reasons array<string>"
    return read_batches(spark, f"{out_dir}/quarantine", schema)


DAILY_PARTIAL = "day date, treatment_type string, treatment_count bigint, total_cost double"
LATE_SCHEMA = "treatment_id string, source_file string, treatment_date timestamp_ntz, received_at timestamp, delay_hours double"


def _daily_cost_pipeline(spark: SparkSession, folder: str, out_dir: str, max_files: int | None) -> None:
    """Split each batch into on-time rows, pre-aggregated per (day, type), and late rows.

    A row is late when it lands more than ``LATENESS_DAYS`` after the end of its treatment day
    (times read as UTC).  The cut-off is a property of the row itself, so the split does not
    depend on arrival order or batch boundaries; per-batch partial sums add up to the result.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        local = parse_local_datetime("treatment_date")
        rows = batch.select(
            "treatment_id", "source_file", "received_at", "treatment_type",
            local.alias("_local"), parse_instant("treatment_date").alias("_utc"), usable_cost(parse_number("cost")).alias("_cost"),
        ).where(F.col("_local").isNotNull() & F.col("treatment_type").isNotNull())
        day = F.to_date("_local")
        cutoff = F.timestamp_seconds((F.unix_date(day) + 1 + LATENESS_DAYS) * F.lit(86400))
        rows = rows.withColumns({"_day": day, "_late": F.col("received_at") > cutoff}).persist()
        on_time = rows.where(~F.col("_late")).groupBy(F.col("_day").alias("day"), "treatment_type").agg(
            F.count(F.lit(1)).alias("treatment_count"), F.sum("_cost").alias("total_cost")
        )
        late = rows.where("_late").select(
            "treatment_id", "source_file", F.col("_local").alias("treatment_date"), "received_at",
            ((F.unix_micros("received_at") - F.unix_micros("_utc")) / 3.6e9).alias("delay_hours"),
        )
        write_batch(on_time, f"{out_dir}/daily_partials", batch_id)
        write_batch(late, f"{out_dir}/late", batch_id)
        rows.unpersist()

    run_until_drained(_treatment_stream(spark, folder, max_files), process, f"{out_dir}/_checkpoint")


def stream_daily_cost_by_type(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Daily treatment counts and usable cost per type, leaving out records that land more than
    a week after their day closed."""
    out_dir = out_dir or work_dir(spark, "stream_daily_cost")
    _daily_cost_pipeline(spark, folder, out_dir, max_files)
    parts = read_batches(spark, f"{out_dir}/daily_partials", DAILY_PARTIAL)
    return parts.groupBy("day", "treatment_type").agg(
        F.sum("treatment_count").alias("treatment_count"), F.coalesce(F.sum("total_cost"), F.lit(0.0)).alias("total_cost")
    ).orderBy("day", "treatment_type")


def stream_late_arrivals(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Treatment records that landed too late for their day, with their delay in hours."""
    out_dir = out_dir or work_dir(spark, "stream_daily_cost")
    _daily_cost_pipeline(spark, folder, out_dir, max_files)
    return read_batches(spark, f"{out_dir}/late", LATE_SCHEMA)


ADMISSION_PAIRS = "hour_start timestamp_ntz, patient_id string"


def stream_hourly_admissions(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Distinct patients admitted per hour.  Each batch stores its distinct (hour, patient)
    pairs; the result de-duplicates them across batches and counts per hour."""
    out_dir = out_dir or work_dir(spark, "stream_hourly_admissions")

    def process(batch: DataFrame, batch_id: int) -> None:
        adm = parse_local_datetime("admission_date")
        pairs = batch.where(F.col("patient_id").isNotNull() & adm.isNotNull()).select(F.date_trunc("hour", adm).alias("hour_start"), "patient_id").distinct()
        write_batch(pairs, f"{out_dir}/pairs", batch_id)

    run_until_drained(_patient_stream(spark, folder, max_files), process, f"{out_dir}/_checkpoint")
    pairs = read_batches(spark, f"{out_dir}/pairs", ADMISSION_PAIRS)
    return pairs.groupBy("hour_start").agg(F.count_distinct("patient_id").alias("admissions")).orderBy("hour_start")


def stream_admission_to_treatment(
    spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Every admission with the patient's first treatment at or after it, and the hours between.

    Both feeds are read as streams, each with a checkpoint of its own.  Their batches store distinct admissions and
    treatment times without a time limit, because a first treatment may land months late.  The result looks each
    admission up among all of them, so neither arrival order nor repeats nor restarts change it.  Times are looked up
    backwards, split by day: the treatment passed last is then the next one after the admission.
    """
    out_dir = out_dir or work_dir(spark, "stream_admission_to_treatment")
    feeds = {"admissions": (_patient_stream, "admission_date"), "treatments": (_treatment_stream, "treatment_date")}
    times = {}
    for name, (stream, column) in feeds.items():

        def process(batch: DataFrame, batch_id: int, name: str = name, column: str = column) -> None:
            found = batch.select("patient_id", parse_local_datetime(column).alias("ts"))
            write_batch(found.where(F.col("patient_id").isNotNull() & F.col("ts").isNotNull()).distinct(), f"{out_dir}/{name}", batch_id)

        run_until_drained(stream(spark, folder, max_files), process, f"{out_dir}/_checkpoint_{name}")
        times[name] = read_batches(spark, f"{out_dir}/{name}", VISIT_EVENTS).distinct()
    events = times["treatments"].withColumn("admitted", F.lit(0)).unionByName(times["admissions"].withColumn("admitted", F.lit(1)))
    events = events.withColumn("back", -F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', ts)"))
    given = F.when(F.col("admitted") == 0, F.col("ts"))
    found = with_previous(events, "patient_id", ["back", "admitted"], given, "first_treatment", F.floor(F.col("back") / 86_400), ignore_nulls=True)
    hours = F.expr("timestampdiff(SECOND, ts, first_treatment)") / 3600.0
    return found.where("admitted = 1").select("patient_id", F.col("ts").alias("admission_date"), "first_treatment", hours.cast("double").alias("wait_hours"))


STREAM_ADMISSION_TO_TREATMENT_SQL = f"""
WITH a AS (SELECT DISTINCT patient_id, {local_ts('admission_date')} AS admission_date FROM patients WHERE patient_id IS NOT NULL),
t AS (SELECT DISTINCT patient_id, {local_ts('treatment_date')} AS ts FROM treatments)
SELECT a.patient_id, admission_date, min(ts) AS first_treatment, epoch(min(ts) - admission_date) / 3600 AS wait_hours
FROM a LEFT JOIN t ON t.patient_id = a.patient_id AND ts >= admission_date
WHERE admission_date IS NOT NULL GROUP BY a.patient_id, admission_date
"""

VISIT_EVENTS = "patient_id string, ts timestamp_ntz"


def stream_patient_visit_sessions(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Visits per patient: runs of treatments less than four hours apart.

    Batches append the dated (patient, time) events; visits are then cut over all events, so
    the result does not depend on arrival order (a late treatment can join two visits).
    """
    out_dir = out_dir or work_dir(spark, "stream_visits")

    def process(batch: DataFrame, batch_id: int) -> None:
        ts = parse_local_datetime("treatment_date")
        events = batch.where(F.col("patient_id").isNotNull() & ts.isNotNull()).select("patient_id", ts.alias("ts"))
        write_batch(events, f"{out_dir}/events", batch_id)

    run_until_drained(_treatment_stream(spark, folder, max_files), process, f"{out_dir}/_checkpoint")
    events = read_batches(spark, f"{out_dir}/events", VISIT_EVENTS)
    visits = intervals.runs(events, "patient_id", "ts", VISIT_GAP_SECONDS)
    return visits.select("patient_id", F.col("_run").alias("visit_start"), F.col("_end").alias("visit_end"), F.col("_events").alias("treatments"))


FILE_PARTIAL = "source_file string, row_hash string, rows bigint, invalid_rows bigint, first_received timestamp, last_received timestamp"


def stream_file_quality_monitor(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per landing file: rows, rows with a quarantine reason, repeated rows and the first and
    last arrival.  Batches store counts per (file, row digest); repeats are rows minus distinct
    digests of a file, summed over the whole stream."""
    out_dir = out_dir or work_dir(spark, "stream_file_quality")
    cols = TREATMENTS_SCHEMA.fieldNames()

    def process(batch: DataFrame, batch_id: int) -> None:
        # instants enter the digest as microseconds, so it does not depend on the session zone
        fields = [F.unix_micros(c).cast("string") if c == "received_at" else F.col(c) for c in cols]
        digest = F.sha2(F.to_json(F.struct(*[f.alias(c) for f, c in zip(fields, cols)])), 256)
        partial = batch.withColumn("_invalid", F.size(checks.treatment_reasons(batch)) > 0).groupBy("source_file", digest.alias("row_hash")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if("_invalid").alias("invalid_rows"),
            F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
        )
        write_batch(partial, f"{out_dir}/partials", batch_id)

    run_until_drained(_treatment_stream(spark, folder, max_files), process, f"{out_dir}/_checkpoint")
    parts = read_batches(spark, f"{out_dir}/partials", FILE_PARTIAL)
    per_row = parts.groupBy("source_file", "row_hash").agg(
        F.sum("rows").alias("rows"), F.sum("invalid_rows").alias("invalid_rows"),
        F.min("first_received").alias("first_received"), F.max("last_received").alias("last_received"),
    )
    return per_row.groupBy("source_file").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("invalid_rows").cast("bigint").alias("invalid_rows"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    ).orderBy("source_file")


def stream_patient_upsert(
    spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None, compact_every: int = 8
) -> DataFrame:
    """Keep the patient master current: every batch is merged into the stored master by
    patient id, the greatest version winning, so replays and restarts cannot regress it.

    A batch is stored as a delta on the master (its cost follows the batch, not the master) and
    every ``compact_every`` batches the master is compacted to one row per patient."""
    out_dir = out_dir or work_dir(spark, "stream_patient_upsert")
    master = f"{out_dir}/master"

    def process(batch: DataFrame, batch_id: int) -> None:
        history.merge_latest(master, batch, "patient_id", PATIENTS_SCHEMA, compact_every)

    run_until_drained(_patient_stream(spark, folder, max_files), process, f"{out_dir}/_checkpoint")
    return history.typed_patient_master(history.read_master(spark, master, "patient_id", PATIENTS_SCHEMA))


WEEKLY_PARTIAL = "window_start date, treatment_type string, treatment_count bigint"


def stream_sliding_weekly_types(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Treatment counts per type over seven-day windows starting at every midnight.

    A treatment on day d falls in the windows starting d-6 .. d; batches store partial counts
    per (window start, type), which are summed over the stream.
    """
    out_dir = out_dir or work_dir(spark, "stream_weekly_types")

    def process(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date(parse_local_datetime("treatment_date"))
        rows = batch.where(F.col("treatment_type").isNotNull() & day.isNotNull()).select(day.alias("_d"), "treatment_type")
        starts = rows.select(F.explode(F.sequence(F.date_sub("_d", 6), F.col("_d"))).alias("window_start"), "treatment_type")
        write_batch(starts.groupBy("window_start", "treatment_type").agg(F.count(F.lit(1)).alias("treatment_count")), f"{out_dir}/partials", batch_id)

    run_until_drained(_treatment_stream(spark, folder, max_files), process, f"{out_dir}/_checkpoint")
    parts = read_batches(spark, f"{out_dir}/partials", WEEKLY_PARTIAL)
    return parts.groupBy("window_start", "treatment_type").agg(F.sum("treatment_count").cast("bigint").alias("treatment_count")).orderBy("window_start", "treatment_type")


# Check SQL (DuckDB over the whole delivered tables, registered under their names): the
# result each stream must reach once drained.
STREAM_TREATMENT_INGEST_SQL = f"""
SELECT treatment_id, patient_id, treatment_type, {local_ts('treatment_date')} AS treatment_date, doctor_name, treatment_notes,
       {number('cost')} AS cost, {instant('created_at')} AS created_at, source_file, received_at
FROM treatments t
WHERE NOT (
  (cost IS NOT NULL AND ({number('cost')} IS NULL OR {number('cost')} < 0)) OR {local_ts('treatment_date')} IS NULL
  OR {local_ts('created_at')} IS NULL OR patient_id IS NULL OR patient_id = '' OR treatment_id IS NULL
  OR treatment_type IS NULL OR treatment_type = '')
"""

_DAILY_ROWS = f"""
SELECT treatment_id, source_file, treatment_type, received_at, lt, CAST(lt AS DATE) AS day, c,
       received_at > timezone('UTC', CAST(CAST(lt AS DATE) + {LATENESS_DAYS + 1} AS TIMESTAMP)) AS late
FROM (SELECT *, {local_ts('treatment_date')} AS lt, {usable(number('cost'))} AS c FROM treatments)
WHERE lt IS NOT NULL AND treatment_type IS NOT NULL
"""

STREAM_DAILY_COST_BY_TYPE_SQL = f"""
SELECT day, treatment_type, count(*) AS treatment_count, coalesce(sum(c), 0.0) AS total_cost
FROM ({_DAILY_ROWS}) WHERE NOT late GROUP BY 1, 2
"""

STREAM_LATE_ARRIVALS_SQL = f"""
SELECT treatment_id, source_file, lt AS treatment_date, received_at,
       (epoch_us(received_at) - epoch_us(timezone('UTC', lt))) / 3.6e9 AS delay_hours
FROM ({_DAILY_ROWS}) WHERE late
"""

STREAM_HOURLY_ADMISSIONS_SQL = f"""
SELECT date_trunc('hour', {local_ts('admission_date')}) AS hour_start, count(DISTINCT patient_id) AS admissions
FROM patients WHERE patient_id IS NOT NULL AND {local_ts('admission_date')} IS NOT NULL GROUP BY 1
"""

STREAM_PATIENT_VISIT_SESSIONS_SQL = f"""
WITH t AS (SELECT patient_id, {local_ts('treatment_date')} AS ts FROM treatments
           WHERE patient_id IS NOT NULL AND {local_ts('treatment_date')} IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts - lag(ts) OVER w) >= {VISIT_GAP_SECONDS} THEN 1 ELSE 0 END AS ns
      FROM t WINDOW w AS (PARTITION BY patient_id ORDER BY ts)),
v AS (SELECT *, sum(ns) OVER (PARTITION BY patient_id ORDER BY ts, ns DESC ROWS UNBOUNDED PRECEDING) AS vid FROM g)
SELECT patient_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS treatments FROM v GROUP BY patient_id, vid
"""

STREAM_FILE_QUALITY_MONITOR_SQL = f"""
WITH q AS (SELECT * FROM ({QUARANTINE_INVALID_TREATMENTS_SQL})),
inv AS (SELECT source_file, count(*) AS bad FROM q GROUP BY 1),
d AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM treatments) GROUP BY 1),
m AS (SELECT source_file, count(*) AS rows, min(received_at) AS first_received, max(received_at) AS last_received FROM treatments GROUP BY 1)
SELECT m.source_file, m.rows, coalesce(inv.bad, 0) AS invalid_rows, m.rows - d.n AS repeated_rows, first_received, last_received
FROM m JOIN d USING (source_file) LEFT JOIN inv USING (source_file)
"""

STREAM_PATIENT_UPSERT_SQL = UPSERT_PATIENTS_SQL

STREAM_SLIDING_WEEKLY_TYPES_SQL = f"""
WITH r AS (SELECT CAST({local_ts('treatment_date')} AS DATE) AS d, treatment_type FROM treatments
           WHERE treatment_type IS NOT NULL AND {local_ts('treatment_date')} IS NOT NULL)
SELECT CAST(d - CAST(k AS INTEGER) AS DATE) AS window_start, treatment_type, count(*) AS treatment_count
FROM r, range(7) AS w(k) GROUP BY 1, 2
"""
