"""Latest-version merges, incremental loads and streams: results independent of how the input
was split into batches, and unchanged by replays and restarts."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from sql_check import diff
from wardline.plans import history
from wardline.sources import store, tables
from wardline.sources.tables import PATIENTS_SCHEMA
from wardline.streaming import jobs as streams


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_order_and_split_do_not_matter(spark, sf001, scratch):
    p = tables.patients(spark, sf001)
    whole = os.path.join(scratch, "whole")
    history.merge_latest(whole, p, "patient_id", PATIENTS_SCHEMA)
    parts = p.randomSplit([0.3, 0.3, 0.4], seed=3)
    for compact_every in (None, 2):
        split = os.path.join(scratch, f"split_{compact_every}")
        for part in reversed(parts):
            history.merge_latest(split, part, "patient_id", PATIENTS_SCHEMA, compact_every)
        # replaying a batch changes nothing
        history.merge_latest(split, parts[0], "patient_id", PATIENTS_SCHEMA, compact_every)
        merged = history.read_master(spark, split, "patient_id", PATIENTS_SCHEMA)
        assert same_rows(store.read(spark, whole, PATIENTS_SCHEMA), merged)


def test_incremental_load_survives_a_stop_between_publish_and_log(spark, sf0001, scratch, monkeypatch):
    source = tables.treatments(spark, sf0001)
    target = os.path.join(scratch, "target")
    real_append = store.append
    calls = {"n": 0}

    def flaky_append(df, path, **info):
        # the second run stops after publishing the target, before logging its files
        if path.endswith("_loaded_files"):
            calls["n"] += 1
            if calls["n"] == 2:
                raise RuntimeError("stopped")
        return real_append(df, path, **info)

    monkeypatch.setattr(store, "append", flaky_append)
    files = source.select("source_file").distinct().count()
    loaded = 0
    for _ in range(20):
        try:
            n = history.incremental_load_run(spark, source, target, max_files=files // 3 + 1)
        except RuntimeError:
            continue
        if n == 0:
            break
        loaded += n
    monkeypatch.setattr(store, "append", real_append)
    result = history.typed_treatment_master(history.read_master(spark, os.path.join(target, "treatments"), "treatment_id", tables.TREATMENTS_SCHEMA))
    assert diff(result, history.INCREMENTAL_TREATMENT_LOAD_SQL, sf0001) is None
    assert store.read(spark, os.path.join(target, "_loaded_files")).distinct().count() == files


def landing_folder(spark, sf_dir, scratch, table, pieces=3):
    """The delivered rows of ``table`` split by arrival time into ``pieces`` landing files."""
    df = tables.read_table(spark, sf_dir, table)
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy("received_at")))
    folder = os.path.join(scratch, f"landing_{table}")
    os.makedirs(folder, exist_ok=True)
    for i in range(1, pieces + 1):
        part = ranked.where(F.col("_piece") == i).drop("_piece").toPandas()
        # the session renders instants in UTC; store them as UTC-adjusted Parquet timestamps
        part["received_at"] = part["received_at"].dt.tz_localize("UTC")
        part.to_parquet(os.path.join(folder, f"{table}_{i:03d}.parquet"), index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
    return folder


def test_stream_upsert_restarts_without_regressions(spark, sf0001, scratch):
    folder = landing_folder(spark, sf0001, scratch, "patients")
    out = os.path.join(scratch, "out")
    first = streams.stream_patient_upsert(spark, folder, out, max_files=1)
    again = streams.stream_patient_upsert(spark, folder, out, max_files=1)
    assert same_rows(first, again)
    assert diff(again, streams.STREAM_PATIENT_UPSERT_SQL, sf0001) is None


def test_stream_ingest_delivers_each_row_once(spark, sf0001, scratch):
    folder = landing_folder(spark, sf0001, scratch, "treatments")
    out = os.path.join(scratch, "out")
    streams.stream_treatment_ingest(spark, folder, out, max_files=1)
    again = streams.stream_treatment_ingest(spark, folder, out, max_files=1)
    assert diff(again, streams.STREAM_TREATMENT_INGEST_SQL, sf0001) is None
    loaded = again.count()
    quarantined = streams.treatment_quarantine(spark, out).count()
    assert loaded + quarantined == tables.treatments(spark, sf0001).count()


def test_stream_windows_do_not_depend_on_batching(spark, sf0001, scratch):
    folder = landing_folder(spark, sf0001, scratch, "treatments")
    daily = streams.stream_daily_cost_by_type(spark, folder, os.path.join(scratch, "d"), max_files=1)
    assert diff(daily, streams.STREAM_DAILY_COST_BY_TYPE_SQL, sf0001) is None
    late = streams.stream_late_arrivals(spark, folder, os.path.join(scratch, "d"), max_files=1)
    assert diff(late, streams.STREAM_LATE_ARRIVALS_SQL, sf0001) is None
    visits = streams.stream_patient_visit_sessions(spark, folder, os.path.join(scratch, "v"), max_files=1)
    assert diff(visits, streams.STREAM_PATIENT_VISIT_SESSIONS_SQL, sf0001) is None


def test_streams_read_tables_written_as_folders(spark, sf0001, scratch):
    # a copy of the tables as Spark writes them: each table a folder of part files
    folder = os.path.join(scratch, "in")
    for name in ("patients", "treatments"):
        tables.read_table(spark, sf0001, name).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    ingest = streams.stream_treatment_ingest(spark, folder, os.path.join(scratch, "out"))
    assert diff(ingest, streams.STREAM_TREATMENT_INGEST_SQL, sf0001) is None
    upsert = streams.stream_patient_upsert(spark, folder, os.path.join(scratch, "master"))
    assert diff(upsert, streams.STREAM_PATIENT_UPSERT_SQL, sf0001) is None
