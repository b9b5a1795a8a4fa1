"""Gated loads of the three datasets into stored tables, and the run around them.

A load reads its input, types (or cleans) it, computes the fused validation report in one
action, and replaces the stored table only when no blocking check fails.  The replace goes through
a staged snapshot (``sources.store``), so a refused load or a failed write leaves the previous rows
readable, and rerunning a stopped run ends with the same tables as one uninterrupted run.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.functions import parse_local_datetime, parse_number
from wardline.operators import enrich, quality
from wardline.operators.quality import REPORT_SCHEMA, Rule
from wardline.plans.duckdb_text import CLEANED_ANALYSIS, local_ts, number
from wardline.session import resolve_run_ts, work_dir
from wardline.sources import contracts as contract_src
from wardline.sources import landing, store, tables
from wardline.sources.tables import PATIENT_COLUMNS, TREATMENT_COLUMNS

DATASETS = ("patients", "treatments", "hospital_analysis")

# Where a run's rows come from: a folder of tables, or a function from dataset name to raw rows.
Source = str | Callable[[str], DataFrame]


class ContractViolation(RuntimeError):
    """A table with NULLs in REQUIRED columns was refused at publish time."""


LOG = logging.getLogger(__name__)


@dataclass
class LoadResult:
    dataset: str
    report: list  # validation report rows
    rows_read: int
    blocking_violations: int
    written: bool


def csv_source(spark: SparkSession, folders: dict[str, str]) -> Source:
    """Reads each dataset from the folder of landing CSV files that ``folders`` names for it."""
    return lambda dataset: landing.read_csv_files(spark, folders[dataset], dataset)


def prepared(spark: SparkSession, source: Source, dataset: str, run_ts: _dt.datetime) -> tuple[DataFrame, str, list[Rule], DataFrame]:
    """(rows in contract columns and types, key, advisory rules, rows the rules read)."""
    if dataset not in DATASETS:
        raise ValueError(f"unknown dataset {dataset!r}")
    raw = source(dataset) if callable(source) else tables.read_table(spark, source, dataset)
    if dataset == "patients":
        rules = [
            Rule("null_names", F.col("first_name").isNull() | F.col("last_name").isNull()),
            Rule("null_stay_dates", parse_local_datetime("admission_date").isNull() | parse_local_datetime("discharge_date").isNull()),
        ]
        return enrich.type_patients(raw).select(*PATIENT_COLUMNS), "patient_id", rules, raw
    if dataset == "treatments":
        rules = [
            Rule("null_patient_id", F.col("patient_id").isNull()),
            Rule("null_treatment_type", F.col("treatment_type").isNull()),
            Rule("null_cost", parse_number("cost").isNull()),
        ]
        return enrich.type_treatments(raw).select(*TREATMENT_COLUMNS), "treatment_id", rules, raw
    cleaned = enrich.clean_analysis(raw, run_ts)
    rules = [Rule(f"null_{c}", F.col(c).isNull()) for c in ("age", "gender", "condition")]
    return cleaned, "patient_id", rules, cleaned


def publish(
    df: DataFrame,
    table_path: str,
    contracts: DataFrame | None = None,
    table_name: str | None = None,
    **info,
) -> str:
    """Replace a stored table through a staged snapshot.

    With ``contracts``, the rows are first checked against the REQUIRED columns declared for
    ``table_name`` and refused with ``ContractViolation`` when any of them holds a NULL.
    """
    if contracts is not None:
        from wardline.plans.checks import contract_null_counts

        failing = contract_null_counts({table_name: df}, contracts.where(F.col("table_name") == table_name)).where(~F.col("passed")).collect()
        if failing:
            raise ContractViolation(f"{table_name}: NULLs in required columns {[r['column_name'] for r in failing]}")
    return store.replace(df, table_path, **info)


def load_dataset(
    spark: SparkSession,
    source: Source,
    dataset: str,
    db_dir: str,
    run_ts: _dt.datetime | str | None = None,
    contracts: DataFrame | None = None,
    before_publish: Callable[[str], None] | None = None,
    min_rows: int = 0,
) -> LoadResult:
    """Validate one dataset in one pass and publish it when no blocking check fails.

    An input of fewer than ``min_rows`` rows is refused, and so is one that breaks ``contracts``.
    """
    ts = resolve_run_ts(spark, run_ts)
    rows, key, rules, checked = prepared(spark, source, dataset, ts)
    report = quality.validation_report(checked, dataset, key, rules).collect()
    blocking = sum(r["violations"] for r in report if r["severity"] == "blocking")
    total = report[0]["total_rows"] if report else 0
    written = False
    if total >= min_rows and all(r["passed"] for r in report):
        if before_publish is not None:
            before_publish(dataset)
        try:
            publish(rows, f"{db_dir}/{dataset}", contracts, dataset, run_ts=ts.isoformat())
            written = True
        except ContractViolation as refused:
            LOG.warning("%s", refused)
    return LoadResult(dataset, report, total, blocking, written)


def _report_df(spark: SparkSession, result: LoadResult) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in result.report], REPORT_SCHEMA)


def validate(spark: SparkSession, input_dir: str, dataset: str, run_ts=None) -> DataFrame:
    """The validation report of one dataset, without writing anything (a dry run of its load)."""
    rows, key, rules, checked = prepared(spark, input_dir, dataset, resolve_run_ts(spark, run_ts))
    return quality.validation_report(checked, dataset, key, rules)


def validate_patients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Patients' key and advisory checks, as the load would report them, without a write."""
    return validate(spark, input_dir, "patients")


def validate_treatments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Treatments' key and advisory checks, as the load would report them, without a write."""
    return validate(spark, input_dir, "treatments")


def validate_hospital_analysis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cleaned outcome records' key and advisory checks, without a write."""
    return validate(spark, input_dir, "hospital_analysis")


def load_patients(spark: SparkSession, input_dir: str, db_dir: str | None = None, run_ts=None) -> DataFrame:
    """Validate patients and replace the stored table when the key checks pass; the report."""
    return _report_df(spark, load_dataset(spark, input_dir, "patients", db_dir or work_dir(spark, "warehouse"), run_ts))


def load_treatments(spark: SparkSession, input_dir: str, db_dir: str | None = None, run_ts=None) -> DataFrame:
    """Validate treatments and replace the stored table when the key checks pass; the report."""
    return _report_df(spark, load_dataset(spark, input_dir, "treatments", db_dir or work_dir(spark, "warehouse"), run_ts))


def load_hospital_analysis(spark: SparkSession, input_dir: str, db_dir: str | None = None, run_ts=None) -> DataFrame:
    """Clean outcome records, validate and replace the stored table when keys pass; the report."""
    return _report_df(spark, load_dataset(spark, input_dir, "hospital_analysis", db_dir or work_dir(spark, "warehouse"), run_ts))


RUN_SCHEMA = "dataset string, step int, rows_read bigint, blocking_violations bigint, written boolean"


def run_loads(
    spark: SparkSession,
    source: Source,
    db_dir: str,
    run_ts=None,
    contracts: DataFrame | None = None,
    before_publish: Callable[[str], None] | None = None,
    min_rows: int = 0,
) -> list[LoadResult]:
    """Gated loads in order, stopping at the first refused table; earlier tables stay."""
    ts = resolve_run_ts(spark, run_ts)
    results = []
    for dataset in DATASETS:
        result = load_dataset(spark, source, dataset, db_dir, ts, contracts, before_publish, min_rows)
        results.append(result)
        if not result.written:
            break
    return results


def run_rows(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.dataset, i + 1, r.rows_read, r.blocking_violations, r.written) for i, r in enumerate(results)], RUN_SCHEMA
    )


def etl_run(spark: SparkSession, input_dir: str, db_dir: str | None = None, run_ts=None) -> DataFrame:
    """One run: patients, treatments, then outcome records; one row per table attempted."""
    return run_rows(spark, run_loads(spark, input_dir, db_dir or work_dir(spark, "warehouse"), run_ts))


def csv_etl_run(
    spark: SparkSession,
    folders: dict[str, str],
    db_dir: str | None = None,
    run_ts=None,
    contracts: DataFrame | None = None,
    min_rows: int = 0,
) -> DataFrame:
    """One run from landing CSV files: a row per table attempted, with the rows stored afterwards.

    ``folders`` names the folder of each dataset's files.
    """
    db_dir = db_dir or work_dir(spark, "warehouse")
    results = run_loads(spark, csv_source(spark, folders), db_dir, run_ts, contracts, min_rows=min_rows)
    stored = [store.read(spark, f"{db_dir}/{r.dataset}").count() if r.written else 0 for r in results]
    rows = [(r.dataset, r.rows_read, r.blocking_violations, r.written, n) for r, n in zip(results, stored)]
    return spark.createDataFrame(rows, "dataset string, rows_read bigint, blocking_violations bigint, written boolean, stored_rows bigint")


def create_stored_tables(
    spark: SparkSession, contracts: DataFrame, db_dir: str, before_create: Callable[[str], None] | None = None
) -> DataFrame:
    """Create the three stored tables empty from their contracts, leaving existing ones alone."""
    for name in DATASETS:
        if before_create is not None:
            before_create(name)
        store.create_if_missing(spark, f"{db_dir}/{name}", contract_src.contract_schema(contracts, name))
    return contract_src.contract_columns(contracts)


def stored_counts(spark: SparkSession, db_dir: str, contracts: DataFrame) -> DataFrame:
    parts = [
        store.read(spark, f"{db_dir}/{name}", contract_src.contract_schema(contracts, name))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in DATASETS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def loaded_table_counts(spark: SparkSession, input_dir: str, db_dir: str | None = None, run_ts=None) -> DataFrame:
    """Create empty stored tables, run once, and count the rows each stored table holds."""
    db_dir = db_dir or work_dir(spark, "warehouse")
    contracts = tables.column_contracts(spark, input_dir)
    create_stored_tables(spark, contracts, db_dir)
    run_loads(spark, input_dir, db_dir, run_ts)
    return stored_counts(spark, db_dir, contracts)


def register_stored_views(spark: SparkSession, db_dir: str, contracts: DataFrame | None = None) -> list[str]:
    """Register the stored tables of ``db_dir`` as temporary views named after them, for ad hoc
    ``spark.sql``; returns the names registered."""
    names = []
    for name in DATASETS:
        path = f"{db_dir}/{name}"
        if store.exists(spark, path):
            schema = contract_src.contract_schema(contracts, name) if contracts is not None else None
            store.read(spark, path, schema).createOrReplaceTempView(name)
            names.append(name)
    return names


class RunInterrupted(RuntimeError):
    """Raised by a stop hook to cut a run short, as a crash or a kill would."""


def restart_after_failure(
    spark: SparkSession, input_dir: str, db_dir: str | None = None, run_ts=None, stop_before: str = "treatments"
) -> DataFrame:
    """Recovery drill: stop a run just before it first writes ``stop_before``, rerun it to the end,
    and count the stored rows, which equal those of one uninterrupted run.

    The first write of a table is the one that creates it, so the stop comes whatever the checks
    say of the delivered rows; a drill that never stopped is an error.
    """
    db_dir = db_dir or work_dir(spark, "warehouse")
    ts = resolve_run_ts(spark, run_ts)
    contracts = tables.column_contracts(spark, input_dir)

    def whole_run(stop: Callable[[str], None] | None = None) -> None:
        create_stored_tables(spark, contracts, db_dir, stop)
        run_loads(spark, input_dir, db_dir, ts, before_publish=stop)

    def stop(dataset: str) -> None:
        if dataset == stop_before:
            raise RunInterrupted(dataset)

    try:
        whole_run(stop)
    except RunInterrupted:
        whole_run()
        return stored_counts(spark, db_dir, contracts)
    raise ValueError(f"the run never wrote {stop_before!r}, so it was not stopped")


HISTORY_SCHEMA = "run_at timestamp, dataset string, rows_read bigint, failed_blocking int, failed_advisory int, written boolean"


def history_rows(spark: SparkSession, results: list[LoadResult], run_ts: _dt.datetime) -> DataFrame:
    rows = []
    for r in results:
        fb = sum(1 for c in r.report if c["severity"] == "blocking" and c["violations"] > 0)
        fa = sum(1 for c in r.report if c["severity"] == "advisory" and c["violations"] > 0)
        rows.append((run_ts, r.dataset, r.rows_read, fb, fa, r.written))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The run history: for each (run_at, dataset) the row appended last."""
    from pyspark.sql import Window

    h = store.read(spark, history_dir, StructType.fromDDL(HISTORY_SCHEMA), with_sequence=True)
    w = Window.partitionBy("run_at", "dataset").orderBy(F.desc("_commit_seq"))
    return h.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "_commit_seq")


def run_report(spark: SparkSession, input_dir: str, db_dir: str | None = None, history_dir: str | None = None, run_ts=None) -> DataFrame:
    """Run the loads and append one history row per attempted dataset; the rows appended.

    The history only grows: a repeated report for the same run and dataset is appended too, and
    readers (``read_history``) keep the latest row per run and dataset.
    """
    db_dir = db_dir or work_dir(spark, "warehouse")
    history_dir = history_dir or f"{db_dir}/_run_history"
    ts = resolve_run_ts(spark, run_ts)
    results = run_loads(spark, input_dir, db_dir, ts)
    store.append(history_rows(spark, results, ts), history_dir)
    appended = F.col("dataset").isin([result.dataset for result in results]) & (F.col("run_at") == F.lit(ts).cast("timestamp"))
    return read_history(spark, history_dir).where(appended)


def load_reconciliation(spark: SparkSession, input_dir: str, scratch_dir: str | None = None, run_ts=None) -> DataFrame:
    """Write each dataset's contract rows to scratch tables, read them back, and compare the two
    as multisets: repeats count, NULL equals NULL, NaN equals NaN."""
    scratch_dir = scratch_dir or work_dir(spark, "reconciliation")
    ts = resolve_run_ts(spark, run_ts)
    parts = []
    for name in DATASETS:
        expected = prepared(spark, input_dir, name, ts)[0]
        store.replace(expected, f"{scratch_dir}/{name}")
        stored = store.read(spark, f"{scratch_dir}/{name}", expected.schema)
        # rows meant to be stored count +1 and stored rows -1, so equal multisets cancel out
        sides = expected.withColumn("_side", F.lit(1)).unionByName(stored.withColumn("_side", F.lit(-1)))
        balance = sides.groupBy(*expected.columns).agg(
            F.sum("_side").alias("_left"), F.count_if(F.col("_side") == 1).alias("_expected"), F.count_if(F.col("_side") == -1).alias("_stored")
        )
        totals = balance.agg(
            F.coalesce(F.sum("_expected"), F.lit(0)).alias("expected_rows"),
            F.coalesce(F.sum("_stored"), F.lit(0)).alias("stored_rows"),
            F.coalesce(F.sum(F.greatest("_left", F.lit(0))), F.lit(0)).alias("missing"),
            F.coalesce(F.sum(F.greatest(-F.col("_left"), F.lit(0))), F.lit(0)).alias("unexpected"),
        )
        parts.append(totals.select(F.lit(name).alias("dataset"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Check SQL (DuckDB, tables registered as views under their names): the validation reports.
def _report_sql(dataset: str, key: str, rules: list[tuple[str, str]], source: str) -> str:
    advisory = "".join(
        f"UNION ALL SELECT '{dataset}', '{name}', 'advisory', count(*) FILTER (WHERE {pred}), count(*), true FROM {source} "
        for name, pred in rules
    )
    return f"""
    WITH k AS (SELECT {key} AS k, count(*) AS n FROM {source} GROUP BY 1)
    SELECT '{dataset}' AS dataset, 'null_{key}' AS check_name, 'blocking' AS severity,
           (SELECT count(*) FROM {source} WHERE {key} IS NULL) AS violations, (SELECT count(*) FROM {source}) AS total_rows,
           (SELECT count(*) FROM {source} WHERE {key} IS NULL) = 0 AS passed
    UNION ALL SELECT '{dataset}', 'duplicate_{key}', 'blocking', (SELECT count(*) FROM k WHERE n > 1), (SELECT count(*) FROM {source}),
           (SELECT count(*) FROM k WHERE n > 1) = 0
    {advisory}"""


VALIDATE_PATIENTS_SQL = _report_sql(
    "patients",
    "patient_id",
    [
        ("null_names", "first_name IS NULL OR last_name IS NULL"),
        ("null_stay_dates", f"{local_ts('admission_date')} IS NULL OR {local_ts('discharge_date')} IS NULL"),
    ],
    "patients",
)
VALIDATE_TREATMENTS_SQL = _report_sql(
    "treatments",
    "treatment_id",
    [("null_patient_id", "patient_id IS NULL"), ("null_treatment_type", "treatment_type IS NULL"), ("null_cost", f"{number('cost')} IS NULL")],
    "treatments",
)
VALIDATE_HOSPITAL_ANALYSIS_SQL = _report_sql(
    "hospital_analysis",
    "patient_id",
    [("null_age", "age IS NULL"), ("null_gender", "gender IS NULL"), ("null_condition", "condition IS NULL")],
    f"({CLEANED_ANALYSIS})",
)
LOAD_PATIENTS_SQL = VALIDATE_PATIENTS_SQL
LOAD_TREATMENTS_SQL = VALIDATE_TREATMENTS_SQL
LOAD_HOSPITAL_ANALYSIS_SQL = VALIDATE_HOSPITAL_ANALYSIS_SQL

LOAD_RECONCILIATION_SQL = """
SELECT 'patients' AS dataset, count(*) AS expected_rows, count(*) AS stored_rows, 0 AS missing, 0 AS unexpected FROM patients
UNION ALL SELECT 'treatments', count(*), count(*), 0, 0 FROM treatments
UNION ALL SELECT 'hospital_analysis', count(*), count(*), 0, 0 FROM hospital_analysis
"""

# A table is written when it has no NULL key and no repeated key value, and every earlier table
# of the run was written.
_RUN_STEPS = f"""
WITH a AS ({CLEANED_ANALYSIS}),
s AS (
  SELECT 'patients' AS dataset, 1 AS step, (SELECT count(*) FROM patients) AS rows_read,
         (SELECT count(*) FROM patients WHERE patient_id IS NULL)
         + (SELECT count(*) FROM (SELECT patient_id FROM patients GROUP BY 1 HAVING count(*) > 1)) AS blocking_violations
  UNION ALL
  SELECT 'treatments', 2, (SELECT count(*) FROM treatments),
         (SELECT count(*) FROM treatments WHERE treatment_id IS NULL)
         + (SELECT count(*) FROM (SELECT treatment_id FROM treatments GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'hospital_analysis', 3, (SELECT count(*) FROM a),
         (SELECT count(*) FROM a WHERE patient_id IS NULL)
         + (SELECT count(*) FROM (SELECT patient_id FROM a GROUP BY 1 HAVING count(*) > 1))),
r AS (SELECT *, blocking_violations = 0 AS written,
             coalesce(sum(CASE WHEN blocking_violations > 0 THEN 1 ELSE 0 END)
                      OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS refused_before
      FROM s)
"""

ETL_RUN_SQL = f"""{_RUN_STEPS}
SELECT dataset, CAST(step AS INTEGER) AS step, rows_read, blocking_violations, written FROM r WHERE refused_before = 0
"""

LOADED_TABLE_COUNTS_SQL = f"""{_RUN_STEPS}
SELECT dataset AS table_name, CASE WHEN written AND refused_before = 0 THEN rows_read ELSE 0 END AS row_count FROM r
"""

RESTART_AFTER_FAILURE_SQL = LOADED_TABLE_COUNTS_SQL
