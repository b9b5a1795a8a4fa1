"""Every job with check SQL returns the same rows as DuckDB running that SQL."""

import pytest

from sql_check import diff
from wardline.plans import  datasets, history, loads, reports, stays
from wardline.streaming import jobs as streams


def _write_lines_as_files(folder, rows):
    import os

    files = {}
    for file_name, line_number, line in rows:
        files.setdefault(file_name, []).append((line_number, line))
    for file_name, lines in files.items():
        path = os.path.join(folder, file_name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(lines)) + "\n")


ZONE_SENSITIVE = [
    (stays, "daily_census"),
    (streams, "stream_late_arrivals"),
    (streams, "stream_daily_cost_by_type"),
    (history, "treatments_with_patient_as_of"),
    (history, "upsert_patients"),
    (reports, "monthly_cost_running_total"),
]


@pytest.mark.parametrize("module,name", ZONE_SENSITIVE, ids=[n for _, n in ZONE_SENSITIVE])
def test_results_do_not_depend_on_the_session_zone(spark, sf0001, module, name):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        result = getattr(module, name)(spark, sf0001)
        rows = result.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert diff(spark.createDataFrame(rows, result.schema), getattr(module, f"{name.upper()}_SQL"), sf0001) is None


@pytest.mark.parametrize("name", ["enrich_patients", "enrich_treatments", "clean_hospital_analysis"])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_typed_datasets_match_check_sql(spark, request, folder, name):
    sf = request.getfixturevalue(folder)
    result = getattr(datasets, name)(spark, sf, run_ts=datasets.CHECK_RUN_TS)
    assert diff(result, getattr(datasets, f"{name.upper()}_SQL"), sf) is None


@pytest.mark.parametrize("name", ["etl_run", "loaded_table_counts", "restart_after_failure"])
def test_runs_over_loadable_inputs_match_check_sql(spark, sf0001, scratch, name):
    from test_store_and_runs import unique_key_inputs

    inputs = unique_key_inputs(spark, sf0001, scratch + "/in")
    result = getattr(loads, name)(spark, inputs, scratch + "/db", run_ts="2025-03-01T00:00:00Z")
    assert diff(result, getattr(loads, f"{name.upper()}_SQL"), inputs) is None
