"""Text of DuckDB expressions used by the check SQL that accompanies the jobs.

Each job whose result can be stated in plain SQL carries that SQL as a constant next to its
code; the test suite runs it with DuckDB over the same Parquet tables and compares results.
These helpers spell the shared parsing rules once.  DuckDB differences handled here: Sunday is
0 in ``dayofweek`` (Spark: 1), and naive timestamps are turned into UTC instants explicitly.
"""

from __future__ import annotations

DATETIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
DATE_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
NUMBER_RE = r"\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*"


def local_ts(c: str) -> str:
    """Exact ``yyyy-MM-dd HH:mm:ss`` text to a naive timestamp, else NULL."""
    return f"(CASE WHEN regexp_full_match({c}, '{DATETIME_RE}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)"


def instant(c: str) -> str:
    """Exact ``yyyy-MM-dd HH:mm:ss`` UTC text to an instant, else NULL."""
    return f"timezone('UTC', {local_ts(c)})"


def date_(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{DATE_RE}') THEN try_cast({c} AS DATE) END)"


def number(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{NUMBER_RE}') THEN try_cast(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END)"


def usable(c: str) -> str:
    """The value unless NaN."""
    return f"(CASE WHEN NOT isnan({c}) THEN {c} END)"


def finite(c: str) -> str:
    return f"(CASE WHEN NOT isnan({c}) AND NOT isinf({c}) THEN {c} END)"


def spaced_nfc(c: str) -> str:
    """NFC, outer white space trimmed, inner runs collapsed to one space."""
    space = r"[\s\x{0B}\x{85}\p{Z}]+"
    return f"nfc_normalize(regexp_replace(regexp_replace({c}, '^{space}|{space}$', '', 'g'), '{space}', ' ', 'g'))"


def full_lower(c: str) -> str:
    """Lower case, with the dot that a capital dotted I keeps under full case mapping."""
    return f"lower(replace({c}, chr(304), 'i' || chr(775)))"


def type_key(c: str) -> str:
    return full_lower(spaced_nfc(c))


def age_band(c: str) -> str:
    return f"(CASE WHEN {c} < 30 THEN 'Under 30' WHEN {c} < 50 THEN '30-49' WHEN {c} < 70 THEN '50-69' ELSE '70+' END)"


def cost_band(c: str) -> str:
    return f"(CASE WHEN {c} >= 5000 THEN 'High Cost' WHEN {c} >= 1000 THEN 'Medium Cost' WHEN {c} >= 100 THEN 'Low Cost' ELSE 'Minimal Cost' END)"


CLEANED_ANALYSIS = """
SELECT patient_id,
       CAST(least(greatest(coalesce(age, 0), 0), 120) AS BIGINT) AS age,
       coalesce(gender, 'Unknown') AS gender,
       coalesce(condition, 'Unknown') AS condition,
       coalesce(procedure, 'Unknown') AS procedure,
       CASE WHEN isnan(cost) THEN cost ELSE greatest(coalesce(cost, 0.0), 0.0) END AS cost,
       CAST(greatest(coalesce(length_of_stay, 0), 0) AS BIGINT) AS length_of_stay,
       coalesce(readmission, 'No') AS readmission,
       coalesce(outcome, 'Unknown') AS outcome,
       CAST(least(greatest(coalesce(satisfaction, 3), 1), 5) AS BIGINT) AS satisfaction
FROM hospital_analysis
"""

ENRICHED_PATIENTS = f"""
SELECT *,
       CAST(year({local_ts('admission_date')}) - year({date_('date_of_birth')}) AS INTEGER) AS age_at_admission,
       CAST(date_diff('day', CAST({local_ts('admission_date')} AS DATE), CAST({local_ts('discharge_date')} AS DATE)) AS INTEGER) AS length_of_stay_days
FROM patients
"""

ENRICHED_TREATMENTS = f"""
SELECT *,
       {local_ts('treatment_date')} AS td,
       {number('cost')} AS c,
       CAST(year({local_ts('treatment_date')}) AS INTEGER) AS treatment_year,
       CAST(month({local_ts('treatment_date')}) AS INTEGER) AS treatment_month,
       CAST(dayofweek({local_ts('treatment_date')}) + 1 AS INTEGER) AS treatment_day_of_week
FROM treatments
"""
