"""Patient timelines and readmissions against plain Python."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from wardline.operators.sequence import numbered
from wardline.plans import courses
from wardline.plans.identity import patient_identity_clusters
from wardline.sources import tables


def test_numbers_have_no_gaps_where_one_key_holds_most_rows(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 10 > 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 70)).alias("key"), (F.col("id") * 37 % 4001).alias("at"))
    found = defaultdict(list)
    for r in numbered(rows, "key", ["at"], "n").collect():
        found[r["key"]].append((r["at"], r["n"]))
    for pairs in found.values():
        assert [n for _, n in sorted(pairs)] == list(range(1, len(pairs) + 1))


def _time(text):
    try:
        return dt.datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S") if len(text or "") == 19 else None
    except ValueError:
        return None


def _episodes(stays):
    """(admission, discharge) of joined stays, in order of time."""
    joined = []
    for start, end in sorted(stays, key=lambda s: (s[0], s[1] or s[0])):
        if joined and start <= joined[-1][2]:
            joined[-1][2] = max(joined[-1][2], end or start)
            joined[-1][1] = max(filter(None, (joined[-1][1], end)), default=None)
        else:
            joined.append([start, end, end or start])
    return [(start, end) for start, end, _ in joined]


def _check_readmissions(spark, folder):
    person = {r.patient_id: r.cluster_id for r in patient_identity_clusters(spark, folder).collect()}
    stays = defaultdict(set)
    for r in tables.patients(spark, folder).collect():
        start, end = _time(r.admission_date), _time(r.discharge_date)
        if r.patient_id is not None and start:
            stays[person[r.patient_id]].add((start, end if end and end >= start else None))
    expected = set()
    for who, all_stays in stays.items():
        episodes = _episodes(all_stays)
        for (start, end), following in zip(episodes, [*(e[0] for e in episodes[1:]), None]):
            days = (following.date() - end.date()).days if following and end else None
            expected.add((who, start, end, following, days, days is not None and days <= 30))
    rows = [tuple(r) for r in courses.person_readmissions(spark, folder).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
    return rows


def test_readmissions_match_plain_python(spark, sf001):
    _check_readmissions(spark, sf001)


def test_readmissions_match_plain_python_on_odd_rows(spark, odd_dir):
    assert any(readmitted for *_, readmitted in _check_readmissions(spark, odd_dir))
