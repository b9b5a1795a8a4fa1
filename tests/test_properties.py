"""Properties of cleaning and enrichment on generated rows (odd values included)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wardline.operators import enrich
from wardline.sources.tables import ANALYSIS_SCHEMA, TREATMENTS_SCHEMA

RUN_TS = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)

text = st.one_of(st.none(), st.sampled_from(["", " ", "Yes", "No", "yes", "maybe", "Unknown", "Cancer", "x"]))
ints = st.one_of(st.none(), st.integers(min_value=-1000, max_value=1000))
costs = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-1e7, max_value=1e7, allow_nan=False))
analysis_rows = st.lists(st.tuples(text, ints, text, text, text, costs, ints, text, text, ints), max_size=25)

cost_text = st.one_of(st.none(), st.sampled_from(["12.50", "1e3", "1,000", "$5", "NaN", " 45.00", "-15.00", "free", "", "100.00", "5000"]))
date_text = st.one_of(st.none(), st.sampled_from(["2024-01-07 10:00:00", "2024-02-30 10:00:00", "2024-1-7 10:00:00", "n/a", ""]))
treatment_rows = st.lists(st.tuples(text, text, text, date_text, text, text, cost_text, date_text, text, st.none()), max_size=25)

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=analysis_rows)
def test_cleaning_is_idempotent_and_keeps_rows(spark, rows):
    df = spark.createDataFrame(rows, ANALYSIS_SCHEMA)
    once = enrich.clean_analysis(df, RUN_TS)
    twice = enrich.clean_analysis(once.drop("created_at"), RUN_TS)
    assert once.count() == len(rows)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    for r in once.collect():
        assert all(r[c] is not None for c in once.columns if c != "patient_id")
        assert 1 <= r.satisfaction <= 5 and 0 <= r.age <= 120 and r.length_of_stay >= 0


@SETTINGS
@given(rows=treatment_rows)
def test_enrichment_flags_are_never_null(spark, rows):
    df = spark.createDataFrame(rows, TREATMENTS_SCHEMA)
    out = enrich.enrich_treatments(df, RUN_TS).collect()
    assert len(out) == len(rows)
    for r in out:
        assert r.has_valid_cost in (True, False)
        assert r.has_valid_doctor in (True, False)
        assert r.has_valid_treatment_type in (True, False)
        assert r.cost_category in ("High Cost", "Medium Cost", "Low Cost", "Minimal Cost")


@SETTINGS
@given(rows=treatment_rows, parts=st.integers(min_value=1, max_value=5))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    from wardline.operators.quality import repeated_rows

    df = spark.createDataFrame(rows, TREATMENTS_SCHEMA)
    a = repeated_rows(df)
    b = repeated_rows(df.repartition(parts))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
