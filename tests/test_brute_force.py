"""Jobs without check SQL, checked against plain-Python computations over the same rows
(small enough to collect in a test), or against the error bounds they promise."""

import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from wardline.functions import parse_local_datetime
from wardline.plans import identity, stats, text
from wardline.plans.common import cleaned_analysis
from wardline.sources import tables


def doctor_key(name: str) -> str:
    s = unicodedata.normalize("NFC", name)
    s = re.sub(r"\s+", " ", s.strip())
    s = re.sub(r"^(?i:dr\.)\s*", "", s)
    return s.lower()


def type_key(name: str) -> str:
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", name).strip()).lower()


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_doctor_name_keys(spark, folder, request):
    sf = request.getfixturevalue(folder)
    counts = Counter(r[0] for r in tables.treatments(spark, sf).select("doctor_name").collect() if r[0] is not None)
    want = {(raw, doctor_key(raw), n) for raw, n in counts.items() if doctor_key(raw)}
    got = {tuple(r) for r in text.normalize_doctor_names(spark, sf).collect()}
    assert got == want


def test_doctor_name_key_laws(spark):
    # made-up spellings of one invented doctor
    names = ["Dr. Ann Lee", "dr. ann lee", "  DR.   Ann   Lee ", "Ann Lee", "Dr.Ann Lee"]
    df = spark.createDataFrame([(n,) for n in names], "doctor_name string")
    keys = {r[0] for r in text.doctor_name_key(df, "doctor_name", "k").select("k").collect()}
    assert keys == {"ann lee"}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_treatment_type_canonical_spelling(spark, folder, request):
    sf = request.getfixturevalue(folder)
    counts = Counter(r[0] for r in tables.treatments(spark, sf).select("treatment_type").collect() if r[0] is not None)
    by_key = defaultdict(list)
    for raw, n in counts.items():
        if type_key(raw):
            by_key[type_key(raw)].append((-n, raw))
    want = {(raw, min(by_key[type_key(raw)])[1], n) for raw, n in counts.items() if type_key(raw)}
    got = {tuple(r) for r in text.normalize_treatment_types(spark, sf).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_note_terms(spark, folder, request):
    sf = request.getfixturevalue(folder)
    notes = [r[0] for r in tables.treatments(spark, sf).select("treatment_notes").collect() if r[0] is not None]
    occurrences, with_term = Counter(), Counter()
    for note in notes:
        terms = regex.findall(r"[\p{L}\p{M}]+", unicodedata.normalize("NFC", note.lower()))
        occurrences.update(terms)
        with_term.update(set(terms))
    want = {(t, occurrences[t], with_term[t]) for t in occurrences}
    got = {tuple(r) for r in text.note_term_counts(spark, sf).collect()}
    assert got == want


def test_identity_clusters_match_union_find(spark, sf001):
    rows = tables.patients(spark, sf001).collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    hubs = defaultdict(set)
    dob = re.compile(r"^\d{4}-\d{2}-\d{2}$")
    for r in rows:
        if r.patient_id is None:
            continue
        parent.setdefault(r.patient_id, r.patient_id)
        hubs["id", r.patient_id.strip().upper()].add(r.patient_id)
        if r.first_name is not None and r.last_name is not None and r.date_of_birth and dob.match(r.date_of_birth):
            try:
                import datetime as dt

                dt.date.fromisoformat(r.date_of_birth)
            except ValueError:
                continue
            key = (r.date_of_birth, type_key(r.first_name), type_key(r.last_name))
            hubs["key", key].add(r.patient_id)
    for ids in hubs.values():
        ids = sorted(ids)
        for other in ids[1:]:
            union(ids[0], other)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    want = {(node, min(group), len(group)) for group in members.values() for node in group}
    got = {tuple(r) for r in identity.patient_identity_clusters(spark, sf001).collect()}
    assert got == want


def test_distinct_patient_estimates_within_bounds(spark, sf001):
    when = parse_local_datetime("treatment_date")
    t = tables.treatments(spark, sf001).where(F.col("patient_id").isNotNull() & when.isNotNull())
    exact = {
        (r[0], r[1]): r[2]
        for r in t.groupBy(F.year(when), F.month(when)).agg(F.count_distinct("patient_id")).collect()
    }
    got = {(r[0], r[1]): r[2] for r in stats.approx_distinct_patients_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_cost_quantile_ranks_within_bounds(spark, sf001):
    from wardline.functions import finite_cost, parse_number

    t = tables.treatments(spark, sf001).select("treatment_type", finite_cost(parse_number("cost")).alias("c")).where("c IS NOT NULL")
    values = defaultdict(list)
    for r in t.collect():
        values[r[0]].append(r[1])
    for r in stats.approx_cost_quantiles(spark, sf001).collect():
        xs = sorted(values[r.treatment_type])
        n = len(xs)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(rank - p * n) for rank in ranks) <= 0.01 * n + 1


def test_heavy_hitters_are_exact(spark, sf001):
    names = Counter(r[0] for r in tables.treatments(spark, sf001).select("doctor_name").collect() if r[0] is not None)
    total = sum(names.values())
    want = {(d, n) for d, n in names.items() if n >= 0.01 * total}
    assert {tuple(r) for r in stats.approx_top_doctors(spark, sf001).collect()} == want


def test_sample_is_repeatable_contained_and_stratified(spark, sf001):
    run_ts = "2025-03-01T00:00:00Z"
    a = stats.stratified_sample_by_condition(spark, sf001, seed=5, run_ts=run_ts)
    b = stats.stratified_sample_by_condition(spark, sf001, seed=5, run_ts=run_ts)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    population = cleaned_analysis(spark, sf001, run_ts="2025-03-01T00:00:00Z")
    sample = stats.stratified_sample_by_condition(spark, sf001, seed=5).drop("created_at")
    assert sample.exceptAll(population.drop("created_at")).count() == 0
    sizes = {r[0]: r[1] for r in population.groupBy("condition").count().collect()}
    kept = {r[0]: r[1] for r in sample.groupBy("condition").count().collect()}
    for condition, m in sizes.items():
        assert abs(kept.get(condition, 0) - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 1


def test_workload_by_doctor_key(spark, sf001):
    from wardline.functions import parse_number

    rows = tables.treatments(spark, sf001).select("doctor_name", "patient_id", parse_number("cost").alias("c")).collect()
    groups = defaultdict(lambda: {"names": set(), "n": 0, "patients": set(), "cost": None})
    for r in rows:
        if r.doctor_name is None or not doctor_key(r.doctor_name):
            continue
        g = groups[doctor_key(r.doctor_name)]
        g["names"].add(r.doctor_name)
        g["n"] += 1
        if r.patient_id is not None:
            g["patients"].add(r.patient_id)
        if r.c is not None and not math.isnan(r.c):
            g["cost"] = (g["cost"] or 0.0) + r.c
    got = {r.name_key: r for r in text.doctor_workload_by_name_key(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, g in groups.items():
        r = got[key]
        assert (r.spellings, r.treatment_count, r.distinct_patients) == (len(g["names"]), g["n"], len(g["patients"]))
        assert (r.total_cost is None and g["cost"] is None) or math.isclose(r.total_cost, g["cost"], rel_tol=1e-9)
