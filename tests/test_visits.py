"""Visit costs by treatment mix, against a plain calculation."""

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from wardline.functions import parse_local_datetime, parse_number
from wardline.operators.versions import latest_per_key
from wardline.plans.stays import visit_cost_by_treatment_mix
from wardline.plans.text import treatment_type_key
from wardline.sources import tables


def expected(spark, folder):
    latest = treatment_type_key(latest_per_key(tables.treatments(spark, folder), "treatment_id"), "treatment_type", "key")
    rows = latest.select("patient_id", parse_local_datetime("treatment_date").alias("at"), parse_number("cost").alias("cost"), "key").collect()
    by_patient = defaultdict(list)
    for r in rows:
        if r.patient_id is not None and r.at is not None:
            by_patient[r.patient_id].append(r)
    mixes = defaultdict(list)
    for events in by_patient.values():
        events.sort(key=lambda r: r.at)
        visits = []
        for event in events:
            if not visits or event.at - visits[-1][-1].at >= dt.timedelta(hours=4):
                visits.append([])
            visits[-1].append(event)
        for visit in visits:
            costs = [r.cost for r in visit if r.cost is not None and math.isfinite(r.cost)]
            mixes[" + ".join(sorted({r.key for r in visit if r.key}))].append((len(visit), sum(costs) if costs else None))
    return {
        mix: (len(found), sum(n for n, _ in found), sum(c is not None for _, c in found), round(sum(c or 0 for _, c in found), 4))
        for mix, found in mixes.items()
    }


def test_visit_costs(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        got = visit_cost_by_treatment_mix(spark, folder).withColumn("total_cost", F.coalesce("total_cost", F.lit(0.0))).collect()
        assert {r.treatment_mix: (r.visits, r.treatments, r.priced_visits, round(r.total_cost, 4)) for r in got} == expected(spark, folder)


def test_sample_does_not_depend_on_file_layout(spark, sf0001, scratch):
    from wardline.plans.stats import stratified_sample_by_condition

    rows = tables.hospital_analysis(spark, sf0001)
    rows.repartition(5).write.parquet(f"{scratch}/hospital_analysis.parquet")
    one, other = (stratified_sample_by_condition(spark, folder, fraction=0.2, run_ts="2025-03-01T00:00:00Z") for folder in (sf0001, scratch))
    assert 0 < one.count() == other.count() < rows.count()
    assert one.exceptAll(other).count() == 0
