"""Plan shape: pruned and filtered scans, no shuffle in row-wise transforms, no Python in the
aggregate reports."""

import re

from wardline.plans import checks, datasets, reports


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_has_no_shuffle_and_no_python(spark, sf001):
    for job in (datasets.enrich_patients, datasets.enrich_treatments, datasets.clean_hospital_analysis):
        plan = physical(job(spark, sf001))
        assert "Exchange" not in plan
        assert not re.search(r"ArrowEvalPython|BatchEvalPython", plan)


def test_reports_read_only_the_columns_they_use(spark, sf001):
    plan = physical(reports.top_patients_by_cost(spark, sf001))
    assert "ReadSchema: struct<patient_id:string,cost:string>" in plan
    assert "IsNotNull(patient_id)" in plan
    assert not re.search(r"ArrowEvalPython|BatchEvalPython", plan)


def test_validation_report_is_one_scan(spark, sf001):
    from wardline.plans.loads import prepared
    from wardline.operators.quality import validation_report
    import datetime as dt

    rows, key, rules, checked = prepared(spark, sf001, "treatments", dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc))
    plan = physical(validation_report(checked, "treatments", key, rules))
    assert plan.count("FileScan") == 1


def test_checks_stay_in_the_jvm(spark, sf001):
    for job in (checks.type_check, checks.quality_score, checks.completeness_profile):
        assert not re.search(r"ArrowEvalPython|BatchEvalPython", physical(job(spark, sf001)))
