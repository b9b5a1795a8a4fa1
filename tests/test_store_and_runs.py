"""Stored tables, gated runs, restarts and run history."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wardline.plans import loads
from wardline.sources import store, tables

RUN_TS = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def test_failed_replace_keeps_previous_rows(spark, scratch):
    path = os.path.join(scratch, "t")
    store.replace(spark.range(5).withColumnRenamed("id", "x"), path)
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("disk full"))).otherwise(F.col("id")).alias("x"))
    with pytest.raises(Exception):
        store.replace(failing, path)
    assert sorted(r.x for r in store.read(spark, path).collect()) == [0, 1, 2, 3, 4]


def test_appends_follow_last_replace(spark, scratch):
    path = os.path.join(scratch, "t")
    store.replace(spark.range(2).withColumnRenamed("id", "x"), path)
    store.append(spark.range(10, 12).withColumnRenamed("id", "x"), path)
    assert sorted(r.x for r in store.read(spark, path).collect()) == [0, 1, 10, 11]
    store.replace(spark.range(1).withColumnRenamed("id", "x"), path)
    assert [r.x for r in store.read(spark, path).collect()] == [0]


def test_publisher_that_lost_the_race_is_refused(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "t")
    store.replace(spark.range(1), path)
    monkeypatch.setattr(store, "_marker_names", lambda *_: [])
    with pytest.raises(store.ConcurrentPublishError):
        store.replace(spark.range(2), path)


@pytest.mark.parametrize("step", ["_write_snapshot", "_publish_marker"])
@pytest.mark.parametrize("late", [False, True])
def test_stop_around_any_step_of_a_publish(spark, scratch, monkeypatch, step, late):
    path = os.path.join(scratch, "t")
    store.replace(spark.range(3), path)
    real = getattr(store, step)

    def stopped(*args, **options):
        if late:
            real(*args, **options)
        raise KeyboardInterrupt

    monkeypatch.setattr(store, step, stopped)
    with pytest.raises(KeyboardInterrupt):
        store.replace(spark.range(5), path)
    monkeypatch.setattr(store, step, real)
    assert store.read(spark, path).count() == (5 if late and step == "_publish_marker" else 3)
    store.replace(spark.range(5), path)
    store.append(spark.range(2), path)
    assert store.read(spark, path).count() == 7


def test_table_in_another_format(spark, scratch):
    path = os.path.join(scratch, "t")
    store.replace(spark.range(3), path, file_format="orc", options={"compression": "zlib"})
    assert store.read(spark, path).count() == 3


def test_create_is_idempotent(spark, scratch, sf0001):
    contracts = tables.column_contracts(spark, sf0001)
    loads.create_stored_tables(spark, contracts, scratch)
    store.replace(tables.patients(spark, sf0001).limit(3).select("patient_id"), os.path.join(scratch, "patients"))
    loads.create_stored_tables(spark, contracts, scratch)
    assert store.read(spark, os.path.join(scratch, "patients")).count() == 3


def unique_key_inputs(spark, source, target, repeat_one_treatment=False):
    """Copies of the input tables with one row per key, so that every load passes (unless one
    treatment is repeated on purpose)."""
    for name, key in tables.KEYS.items():
        df = tables.read_table(spark, source, name).where(F.col(key).isNotNull())
        order = F.col("received_at").desc() if "received_at" in df.columns else F.col(key)
        df = df.withColumn("_r", F.row_number().over(Window.partitionBy(key).orderBy(order))).where("_r = 1").drop("_r")
        if name == "treatments" and repeat_one_treatment:
            df = df.unionByName(df.orderBy(key).limit(1))
        df.write.parquet(os.path.join(target, f"{name}.parquet"))
    tables.column_contracts(spark, source).write.parquet(os.path.join(target, "column_contracts.parquet"))
    return target


def test_refused_first_table_stops_the_run(spark, sf0001, scratch):
    db = os.path.join(scratch, "db")
    counts = {r.table_name: r.row_count for r in loads.loaded_table_counts(spark, sf0001, db, RUN_TS).collect()}
    assert counts == {"patients": 0, "treatments": 0, "hospital_analysis": 0}
    run = loads.etl_run(spark, sf0001, db, RUN_TS).collect()
    assert [r.dataset for r in run] == ["patients"] and not run[0].written and run[0].blocking_violations > 0


def test_clean_inputs_load_every_table_exactly(spark, sf0001, scratch):
    inputs = unique_key_inputs(spark, sf0001, os.path.join(scratch, "in"))
    db = os.path.join(scratch, "db")
    run = loads.etl_run(spark, inputs, db, RUN_TS).collect()
    assert [(r.dataset, r.step, r.written) for r in run] == [("patients", 1, True), ("treatments", 2, True), ("hospital_analysis", 3, True)]
    contracts = tables.column_contracts(spark, inputs)
    counts = {r.table_name: r.row_count for r in loads.stored_counts(spark, db, contracts).collect()}
    assert counts == {n: tables.read_table(spark, inputs, n).count() for n in loads.DATASETS}


def test_later_refusal_keeps_earlier_tables(spark, sf0001, scratch):
    inputs = unique_key_inputs(spark, sf0001, os.path.join(scratch, "in"), repeat_one_treatment=True)
    db = os.path.join(scratch, "db")
    run = loads.etl_run(spark, inputs, db, RUN_TS).collect()
    assert [(r.dataset, r.written) for r in run] == [("patients", True), ("treatments", False)]
    assert store.exists(spark, os.path.join(db, "patients"))
    assert not store.exists(spark, os.path.join(db, "hospital_analysis"))


def test_rerun_after_a_stop_equals_one_run(spark, sf0001, scratch):
    inputs = unique_key_inputs(spark, sf0001, os.path.join(scratch, "in"))
    once = {r.table_name: r.row_count for r in loads.loaded_table_counts(spark, inputs, os.path.join(scratch, "a"), RUN_TS).collect()}
    for stop in ("patients", "treatments", "hospital_analysis"):
        again = loads.restart_after_failure(spark, inputs, os.path.join(scratch, f"b_{stop}"), RUN_TS, stop_before=stop)
        assert {r.table_name: r.row_count for r in again.collect()} == once
    contracts = tables.column_contracts(spark, inputs)
    a = store.read(spark, os.path.join(scratch, "a", "treatments"), None)
    b = store.read(spark, os.path.join(scratch, "b_treatments", "treatments"), None)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert contracts.count() == 28


def test_history_keeps_one_row_per_run_and_dataset(spark, sf0001, scratch):
    db = os.path.join(scratch, "db")
    first = loads.run_report(spark, sf0001, db, run_ts=RUN_TS).collect()
    again = loads.run_report(spark, sf0001, db, run_ts=RUN_TS).collect()
    later = loads.run_report(spark, sf0001, db, run_ts=RUN_TS + dt.timedelta(days=1)).collect()
    assert len(first) == len(again) == len(later) == 1
    history = loads.read_history(spark, os.path.join(db, "_run_history")).collect()
    assert len(history) == 2
    assert first[0].failed_blocking == 1 and not first[0].written


def test_reconciliation_finds_no_difference(spark, sf0001, scratch):
    rows = loads.load_reconciliation(spark, sf0001, scratch, RUN_TS).collect()
    assert {r.dataset for r in rows} == set(loads.DATASETS)
    for r in rows:
        assert r.missing == 0 and r.unexpected == 0 and r.expected_rows == r.stored_rows > 0


def test_stored_tables_answer_sql(spark, sf0001, scratch):
    inputs = unique_key_inputs(spark, sf0001, os.path.join(scratch, "in"))
    db = os.path.join(scratch, "db")
    loads.etl_run(spark, inputs, db, RUN_TS).collect()
    assert loads.register_stored_views(spark, db) == list(loads.DATASETS)
    from wardline.functions import parse_number

    n = spark.sql("SELECT count(*) FROM treatments WHERE cost IS NOT NULL").first()[0]
    assert n == tables.treatments(spark, inputs).where(parse_number("cost").isNotNull()).count()


def test_publish_refuses_nulls_in_required_columns(spark, sf0001, scratch):
    contracts = tables.column_contracts(spark, sf0001)
    rows = loads.prepared(spark, sf0001, "patients", RUN_TS)[0]
    path = os.path.join(scratch, "patients")
    with pytest.raises(loads.ContractViolation):
        loads.publish(rows, path, contracts, "patients")
    assert not store.exists(spark, path)
    conforming = rows.where(F.col("patient_id").isNotNull() & F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("created_at").isNotNull())
    loads.publish(conforming, path, contracts, "patients")
    assert store.read(spark, path).count() == conforming.count()


@pytest.fixture
def csv_folders(scratch):
    """Made-up landing files with short and long records, blank lines and carriage returns."""
    files = {
        "patients": "any,header\r\nP1,Ann,Lee,1980-01-02,F,2024-01-01 08:00:00,2024-01-02 08:00:00,flu,2024-01-01 08:00:00,extra\r\n\r\nP2,Bo\r\n",
        "treatments": 'x\nT1,P1,"scan,2024-01-01 09:00:00,Dr. Who,,12.50,2024-01-01 09:00:00\n',
        "hospital_analysis": "x\nH1,44,Male,flu,rest,10.5,3,No,well,4\nH2,n/a,,,,,,,,\n",
    }
    folders = {}
    for dataset, text in files.items():
        folders[dataset] = os.path.join(scratch, "landing files", dataset)
        os.makedirs(os.path.join(folders[dataset], "day 1"))
        with open(os.path.join(folders[dataset], "day 1", "a.csv"), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return folders


def test_csv_files_load_every_table(spark, csv_folders, scratch):
    run = loads.csv_etl_run(spark, csv_folders, os.path.join(scratch, "db"), RUN_TS).collect()
    assert [(r.dataset, r.rows_read, r.written, r.stored_rows) for r in run] == [
        ("patients", 2, True, 2),
        ("treatments", 1, True, 1),
        ("hospital_analysis", 2, True, 2),
    ]
    stored = store.read(spark, os.path.join(scratch, "db", "patients")).orderBy("patient_id").collect()
    assert [(r.patient_id, r.first_name, r.last_name) for r in stored] == [("P1", "Ann", "Lee"), ("P2", "Bo", None)]
    assert store.read(spark, os.path.join(scratch, "db", "treatments")).first().treatment_type == '"scan'
    short = loads.csv_etl_run(spark, csv_folders, os.path.join(scratch, "db"), RUN_TS, min_rows=2).collect()
    assert [(r.dataset, r.written, r.stored_rows) for r in short] == [("patients", True, 2), ("treatments", False, 0)]


def test_command_line_exit_status(spark, csv_folders, scratch, sf0001, capsys):
    from wardline import cli

    places = [x for name, key in (("patients", "patients"), ("treatments", "treatments"), ("analysis", "hospital_analysis")) for x in (f"--{name}-csv", csv_folders[key])]
    target = ["--target-db", os.path.join(scratch, "db"), "--run-ts", "2025-03-01T00:00:00Z"]
    assert cli.main(places + target) == 0
    assert cli.main([*places, *target, "--min-rows", "2"]) == 1
    assert cli.main([*places, *target, "--contracts-dir", sf0001]) == 1
    assert cli.main(["--input-dir", sf0001, *target]) == 1
    with pytest.raises(SystemExit):
        cli.main([*places[:2], *target])
