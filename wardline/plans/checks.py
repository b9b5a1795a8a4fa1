"""Data-quality jobs over the delivered tables: profiles, repeats, parse and range checks,
orphans, conformance to the declared contracts, quality scores and the treatment quarantine."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import parse_date, parse_instant, parse_local_datetime, parse_number
from wardline.plans.duckdb_text import CLEANED_ANALYSIS, date_, instant, local_ts, number
from wardline.operators import enrich, quality
from wardline.operators.relational import filter_null
from wardline.operators.skew import partitions_for, salted_join
from wardline.session import resolve_run_ts, work_dir
from wardline.sources import contracts as contract_src
from wardline.sources import store, tables
from wardline.sources.tables import PATIENT_COLUMNS, TREATMENT_COLUMNS


def patient_parsers() -> dict[str, Column]:
    """Patient text columns that the load parses, with the parser applied to each."""
    return {
        "date_of_birth": parse_date("date_of_birth"),
        "admission_date": parse_local_datetime("admission_date"),
        "discharge_date": parse_local_datetime("discharge_date"),
        "created_at": parse_instant("created_at"),
    }


def treatment_parsers() -> dict[str, Column]:
    """Treatment text columns that the load parses, with the parser applied to each."""
    return {
        "treatment_date": parse_local_datetime("treatment_date"),
        "created_at": parse_instant("created_at"),
        "cost": parse_number("cost"),
    }


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def patients_with_null(spark: SparkSession, input_dir: str, columns: tuple[str, ...] = ("patient_id",)) -> DataFrame:
    """Delivered patient records (raw text) with a NULL in any of ``columns``."""
    return filter_null(tables.patients(spark, input_dir), *columns)


def completeness_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Missing values and completeness of every column of the three raw tables."""
    return _union([quality.completeness(tables.read_table(spark, input_dir, t), t) for t in ("patients", "treatments", "hospital_analysis")])


def duplicate_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Treatment rows delivered more than once with every column equal, with their copies."""
    return quality.repeated_rows(tables.treatments(spark, input_dir))


def dedupe_treatments(spark: SparkSession, input_dir: str) -> DataFrame:
    """One copy of each distinct delivered treatment row (all ten columns, NULL equal to NULL);
    re-sends that differ in any column all stay."""
    return tables.treatments(spark, input_dir).distinct()


def duplicate_key_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Key values found on more than one row, per table (NULL is one value)."""
    return _union([quality.repeated_keys(tables.read_table(spark, input_dir, t), t, k) for t, k in tables.KEYS.items()])


def type_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per parsed text column: values present that do not parse, and values present."""
    return quality.parse_failures(tables.patients(spark, input_dir), "patients", patient_parsers()).unionByName(
        quality.parse_failures(tables.treatments(spark, input_dir), "treatments", treatment_parsers())
    )


def range_rules() -> list[tuple[str, str, Column]]:
    """Declared bounds of the outcome columns, checked before cleaning; NULL never violates."""
    age, sat, cost, stay, readm = (F.col(c) for c in ("age", "satisfaction", "cost", "length_of_stay", "readmission"))
    return [
        ("age_range", "age", (age < 0) | (age > 120)),
        ("satisfaction_range", "satisfaction", (sat < 1) | (sat > 5)),
        ("cost_negative", "cost", cost < 0),
        ("cost_nan", "cost", F.isnan(cost)),
        ("stay_negative", "length_of_stay", stay < 0),
        ("readmission_values", "readmission", ~readm.isin("Yes", "No")),
    ]


def range_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw outcome values outside their bounds, NaN costs and readmission other than Yes/No."""
    return quality.rule_counts(tables.hospital_analysis(spark, input_dir), range_rules())


def referential_integrity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Treatments whose non-NULL patient id matches no delivered patient record exactly.

    The placeholder patient's treatments are spread over many tasks, and the number of tasks grows with the
    treatments, so none has to sort more rows in a larger table.
    """
    t = tables.treatments(spark, input_dir).where(F.col("patient_id").isNotNull())
    ids = tables.patients(spark, input_dir).select("patient_id").distinct()
    return salted_join(t, ids, "patient_id", "left_anti", partitions_for(t)).select(*tables.TREATMENTS_SCHEMA.fieldNames())


def _typed_for_contract(spark: SparkSession, input_dir: str, run_ts) -> dict[str, DataFrame]:
    ts = resolve_run_ts(spark, run_ts)
    return {
        "patients": enrich.type_patients(tables.patients(spark, input_dir)).select(*PATIENT_COLUMNS),
        "treatments": enrich.type_treatments(tables.treatments(spark, input_dir)).select(*TREATMENT_COLUMNS),
        "hospital_analysis": enrich.clean_analysis(tables.hospital_analysis(spark, input_dir), ts),
    }


def contract_null_counts(typed: dict[str, DataFrame], contracts: DataFrame) -> DataFrame:
    """``table_name, column_name, null_rows, passed`` for every REQUIRED declared column."""
    counts = _union([quality.null_counts(df, name) for name, df in typed.items()])
    req = contract_src.required_columns(contracts)
    return (
        req.join(counts, ["table_name", "column_name"], "left")
        .select("table_name", "column_name", F.col("missing").alias("null_rows"))
        .withColumn("passed", F.coalesce(F.col("null_rows") == 0, F.lit(False)))
    )


def conform_to_contract(spark: SparkSession, input_dir: str, run_ts=None) -> DataFrame:
    """NULLs in REQUIRED columns of the typed tables; a table with a failing row must not be
    published (``loads.publish`` refuses it when asked to enforce the contract)."""
    return contract_null_counts(_typed_for_contract(spark, input_dir, run_ts), tables.column_contracts(spark, input_dir)).orderBy(
        "table_name", "column_name"
    )


def quality_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Percentage of good rows per dataset: unique present key, required values present after
    typing, no parse failure and, for outcome records, no range violation."""
    contracts = tables.column_contracts(spark, input_dir)
    required = {
        (r["table_name"], r["column_name"])
        for r in contract_src.required_columns(contracts).collect()
    }

    def present(table: str, typed_cols: dict[str, Column], all_cols: list[str]) -> list[Column]:
        return [typed_cols.get(c, F.col(c)).isNull() for c in all_cols if (table, c) in required]

    p_raw = tables.patients(spark, input_dir)
    p_bad = present("patients", patient_parsers(), PATIENT_COLUMNS) + [
        F.col(c).isNotNull() & parsed.isNull() for c, parsed in patient_parsers().items()
    ]
    t_raw = tables.treatments(spark, input_dir)
    t_bad = present("treatments", treatment_parsers(), TREATMENT_COLUMNS) + [
        F.col(c).isNotNull() & parsed.isNull() for c, parsed in treatment_parsers().items()
    ]
    a_raw = tables.hospital_analysis(spark, input_dir)
    a_bad = present("hospital_analysis", {}, a_raw.columns) + [p for _, _, p in range_rules()]
    return _union(
        [
            quality.good_row_score(p_raw, "patients", "patient_id", ~quality.any_of(p_bad)),
            quality.good_row_score(t_raw, "treatments", "treatment_id", ~quality.any_of(t_bad)),
            quality.good_row_score(a_raw, "hospital_analysis", "patient_id", ~quality.any_of(a_bad)),
        ]
    )


def treatment_reasons(df: DataFrame) -> Column:
    """Why a raw treatment row cannot be loaded, as a sorted array of reason names."""
    cost = F.col("cost")
    parsed_cost = parse_number(cost)
    checks = [
        ("bad_cost", cost.isNotNull() & (parsed_cost.isNull() | (parsed_cost < 0))),
        ("bad_treatment_date", parse_local_datetime("treatment_date").isNull()),
        ("missing_created_at", parse_instant("created_at").isNull()),
        ("missing_patient_id", F.coalesce(F.length("patient_id") == 0, F.lit(True))),
        ("missing_treatment_id", F.col("treatment_id").isNull()),
        ("missing_treatment_type", F.coalesce(F.length("treatment_type") == 0, F.lit(True))),
    ]
    return F.array_compact(F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in sorted(checks)]))


def split_treatments(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows fit to load, typed; quarantined raw rows with reasons).  Every row lands in exactly
    one of the two, because both sides test the same reasons array."""
    with_reasons = df.withColumn("reasons", treatment_reasons(df))
    good = enrich.type_treatments(with_reasons.where(F.size("reasons") == 0).drop("reasons"))
    bad = with_reasons.where(F.size("reasons") > 0)
    return good, bad


def quarantine_invalid_treatments(spark: SparkSession, input_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write loadable treatments to the target and the rest, with reasons, to a quarantine table;
    return the quarantine as stored."""
    target_dir = target_dir or work_dir(spark, "quarantine_invalid_treatments")
    good, bad = split_treatments(tables.treatments(spark, input_dir))
    store.replace(good, f"{target_dir}/treatments")
    store.replace(bad, f"{target_dir}/treatments_quarantine")
    return store.read(spark, f"{target_dir}/treatments_quarantine")


# Check SQL (DuckDB, tables registered as views under their names).
def _completeness_sql(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE {c} IS NULL) AS missing, "
        f"CASE WHEN count(*) > 0 THEN 1.0 - (count(*) FILTER (WHERE {c} IS NULL)) / count(*) END AS completeness FROM {table}"
        for c in columns
    ]
    return " UNION ALL ".join(parts)


COMPLETENESS_PROFILE_SQL = " UNION ALL ".join(
    [
        _completeness_sql("patients", PATIENT_COLUMNS + ["source_file", "received_at"]),
        _completeness_sql("treatments", TREATMENT_COLUMNS + ["source_file", "received_at"]),
        _completeness_sql("hospital_analysis", tables.ANALYSIS_COLUMNS),
    ]
)

_TREATMENT_ALL = ", ".join(TREATMENT_COLUMNS + ["source_file", "received_at"])

DUPLICATE_RECORDS_SQL = f"SELECT {_TREATMENT_ALL}, count(*) AS copies FROM treatments GROUP BY ALL HAVING count(*) > 1"

DEDUPE_TREATMENTS_SQL = f"SELECT DISTINCT {_TREATMENT_ALL} FROM treatments"

DUPLICATE_KEY_VALUES_SQL = """
SELECT 'patients' AS table_name, patient_id AS key_value, count(*) AS rows FROM patients GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'treatments', treatment_id, count(*) FROM treatments GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'hospital_analysis', patient_id, count(*) FROM hospital_analysis GROUP BY 2 HAVING count(*) > 1
"""


def _type_sql(table: str, column: str, parsed: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
        f"count(*) FILTER (WHERE {column} IS NOT NULL AND {parsed} IS NULL) AS violations, count({column}) AS checked_rows FROM {table}"
    )


TYPE_CHECK_SQL = " UNION ALL ".join(
    [
        _type_sql("patients", "date_of_birth", date_("date_of_birth")),
        _type_sql("patients", "admission_date", local_ts("admission_date")),
        _type_sql("patients", "discharge_date", local_ts("discharge_date")),
        _type_sql("patients", "created_at", local_ts("created_at")),
        _type_sql("treatments", "treatment_date", local_ts("treatment_date")),
        _type_sql("treatments", "created_at", local_ts("created_at")),
        _type_sql("treatments", "cost", number("cost")),
    ]
)

RANGE_CHECK_SQL = """
SELECT 'age_range' AS rule_name, 'age' AS column_name, count(*) FILTER (WHERE age < 0 OR age > 120) AS violations FROM hospital_analysis
UNION ALL SELECT 'satisfaction_range', 'satisfaction', count(*) FILTER (WHERE satisfaction < 1 OR satisfaction > 5) FROM hospital_analysis
UNION ALL SELECT 'cost_negative', 'cost', count(*) FILTER (WHERE cost < 0) FROM hospital_analysis
UNION ALL SELECT 'cost_nan', 'cost', count(*) FILTER (WHERE isnan(cost)) FROM hospital_analysis
UNION ALL SELECT 'stay_negative', 'length_of_stay', count(*) FILTER (WHERE length_of_stay < 0) FROM hospital_analysis
UNION ALL SELECT 'readmission_values', 'readmission', count(*) FILTER (WHERE readmission NOT IN ('Yes', 'No')) FROM hospital_analysis
"""

REFERENTIAL_INTEGRITY_SQL = f"""
SELECT {_TREATMENT_ALL} FROM treatments t
WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = t.patient_id)
"""

CONFORM_TO_CONTRACT_SQL = f"""
WITH typed_p AS (SELECT patient_id, first_name, last_name, {date_('date_of_birth')} AS date_of_birth, gender,
                        {local_ts('admission_date')} AS admission_date, {local_ts('discharge_date')} AS discharge_date,
                        diagnosis, {instant('created_at')} AS created_at FROM patients),
typed_t AS (SELECT treatment_id, patient_id, treatment_type, {local_ts('treatment_date')} AS treatment_date, doctor_name,
                   treatment_notes, {number('cost')} AS cost, {instant('created_at')} AS created_at FROM treatments),
typed_a AS (SELECT *, now() AS created_at FROM ({CLEANED_ANALYSIS})),
counts AS (
  SELECT 'patients' AS table_name, unnest(['patient_id','first_name','last_name','date_of_birth','gender','admission_date','discharge_date','diagnosis','created_at']) AS column_name,
         unnest([count(*) FILTER (WHERE patient_id IS NULL), count(*) FILTER (WHERE first_name IS NULL), count(*) FILTER (WHERE last_name IS NULL),
                 count(*) FILTER (WHERE date_of_birth IS NULL), count(*) FILTER (WHERE gender IS NULL), count(*) FILTER (WHERE admission_date IS NULL),
                 count(*) FILTER (WHERE discharge_date IS NULL), count(*) FILTER (WHERE diagnosis IS NULL), count(*) FILTER (WHERE created_at IS NULL)]) AS null_rows
  FROM typed_p
  UNION ALL
  SELECT 'treatments', unnest(['treatment_id','patient_id','treatment_type','treatment_date','doctor_name','treatment_notes','cost','created_at']),
         unnest([count(*) FILTER (WHERE treatment_id IS NULL), count(*) FILTER (WHERE patient_id IS NULL), count(*) FILTER (WHERE treatment_type IS NULL),
                 count(*) FILTER (WHERE treatment_date IS NULL), count(*) FILTER (WHERE doctor_name IS NULL), count(*) FILTER (WHERE treatment_notes IS NULL),
                 count(*) FILTER (WHERE cost IS NULL), count(*) FILTER (WHERE created_at IS NULL)])
  FROM typed_t
  UNION ALL
  SELECT 'hospital_analysis', unnest(['patient_id','age','gender','condition','procedure','cost','length_of_stay','readmission','outcome','satisfaction','created_at']),
         unnest([count(*) FILTER (WHERE patient_id IS NULL), count(*) FILTER (WHERE age IS NULL), count(*) FILTER (WHERE gender IS NULL),
                 count(*) FILTER (WHERE condition IS NULL), count(*) FILTER (WHERE procedure IS NULL), count(*) FILTER (WHERE cost IS NULL),
                 count(*) FILTER (WHERE length_of_stay IS NULL), count(*) FILTER (WHERE readmission IS NULL), count(*) FILTER (WHERE outcome IS NULL),
                 count(*) FILTER (WHERE satisfaction IS NULL), count(*) FILTER (WHERE created_at IS NULL)])
  FROM typed_a)
SELECT DISTINCT c.table_name, c.column_name, k.null_rows, coalesce(k.null_rows = 0, false) AS passed
FROM column_contracts c LEFT JOIN counts k USING (table_name, column_name)
WHERE c.mode = 'REQUIRED'
"""

QUALITY_SCORE_SQL = f"""
WITH p AS (
  SELECT patient_id AS k,
         (patient_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND {instant('created_at')} IS NOT NULL
          AND NOT (date_of_birth IS NOT NULL AND {date_('date_of_birth')} IS NULL)
          AND NOT (admission_date IS NOT NULL AND {local_ts('admission_date')} IS NULL)
          AND NOT (discharge_date IS NOT NULL AND {local_ts('discharge_date')} IS NULL)) AS ok
  FROM patients),
t AS (
  SELECT treatment_id AS k,
         (treatment_id IS NOT NULL AND patient_id IS NOT NULL AND treatment_type IS NOT NULL AND {local_ts('treatment_date')} IS NOT NULL
          AND {instant('created_at')} IS NOT NULL
          AND NOT (cost IS NOT NULL AND {number('cost')} IS NULL)) AS ok
  FROM treatments),
a AS (
  SELECT patient_id AS k,
         (patient_id IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL AND condition IS NOT NULL AND procedure IS NOT NULL
          AND cost IS NOT NULL AND length_of_stay IS NOT NULL AND readmission IS NOT NULL AND outcome IS NOT NULL AND satisfaction IS NOT NULL
          AND NOT coalesce(age < 0 OR age > 120, false) AND NOT coalesce(satisfaction < 1 OR satisfaction > 5, false)
          AND NOT coalesce(cost < 0, false) AND NOT coalesce(isnan(cost), false) AND NOT coalesce(length_of_stay < 0, false)
          AND NOT coalesce(readmission NOT IN ('Yes', 'No'), false)) AS ok
  FROM hospital_analysis),
s AS (
  SELECT 'patients' AS dataset, k, ok FROM p UNION ALL SELECT 'treatments', k, ok FROM t UNION ALL SELECT 'hospital_analysis', k, ok FROM a),
per_key AS (SELECT dataset, k, count(*) AS n, count(*) FILTER (WHERE ok) AS good FROM s GROUP BY dataset, k)
SELECT dataset, sum(n) AS total_rows, coalesce(sum(CASE WHEN k IS NOT NULL AND n = 1 THEN good ELSE 0 END), 0) AS good_rows,
       CASE WHEN sum(n) > 0 THEN 100.0 * coalesce(sum(CASE WHEN k IS NOT NULL AND n = 1 THEN good ELSE 0 END), 0) / sum(n) END AS score
FROM per_key GROUP BY dataset
"""

QUARANTINE_INVALID_TREATMENTS_SQL = f"""
SELECT * FROM (
  SELECT {_TREATMENT_ALL},
         list_filter([
           CASE WHEN cost IS NOT NULL AND ({number('cost')} IS NULL OR {number('cost')} < 0) THEN 'bad_cost' END,
           CASE WHEN {local_ts('treatment_date')} IS NULL THEN 'bad_treatment_date' END,
           CASE WHEN {local_ts('created_at')} IS NULL THEN 'missing_created_at' END,
           CASE WHEN patient_id IS NULL OR patient_id = '' THEN 'missing_patient_id' END,
           CASE WHEN treatment_id IS NULL THEN 'missing_treatment_id' END,
           CASE WHEN treatment_type IS NULL OR treatment_type = '' THEN 'missing_treatment_type' END], lambda x: x IS NOT NULL) AS reasons
  FROM treatments) WHERE len(reasons) > 0
"""
