"""Bucketed neighbour operators against brute force, on made-up rows with ties, repeats and a hot
key spread over many buckets."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from wardline.operators import intervals
from wardline.operators.sequence import with_next, with_previous, with_running_max_before

BASE = dt.datetime(2024, 1, 1)


def made_up_events(n=400, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 else rng.choice(["a", "b", "c", None])
        t = BASE + dt.timedelta(minutes=rng.choice([0, 5, 60, 61, 240, 300, 600, 1440]) * rng.randint(0, 20))
        rows.append((key, t, rng.choice([None, 1, 2, 3])))
    rows += rows[:20]  # exact repeats
    return rows


def test_previous_next_and_running_max(spark):
    rows = [(k, t, v, i) for i, (k, t, v) in enumerate(made_up_events())]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int, i int").where("k IS NOT NULL")
    # order by (t, v, i): the row number breaks ties, so the neighbours are well defined
    order = ["t", "v", "i"]
    bucket = F.date_trunc("hour", "t")
    out = with_previous(df, "k", order, F.col("v"), "prev_v", bucket)
    out = with_previous(out, "k", order, F.col("v"), "prev_nn", bucket, ignore_nulls=True)
    out = with_next(out, "k", order, F.col("t"), "next_t", bucket)
    out = with_running_max_before(out, "k", order, F.col("v"), "max_before", bucket)
    got = sorted(((r.k, r.t, r.v if r.v is not None else -1, r.prev_v, r.prev_nn, r.next_t, r.max_before) for r in out.collect()), key=repr)

    by_key = {}
    for k, t, v, n in rows:
        if k is not None:
            by_key.setdefault(k, []).append((t, -1 if v is None else v, n, v))
    want = []
    for k, items in by_key.items():
        items.sort(key=lambda x: (x[0], x[1], x[2]))
        items = [(t, o, v) for t, o, _, v in items]
        for i, (t, _, v) in enumerate(items):
            prev_v = items[i - 1][2] if i else None
            earlier = [x[2] for x in items[:i] if x[2] is not None]
            prev_nn = earlier[-1] if earlier else None
            next_t = items[i + 1][0] if i + 1 < len(items) else None
            max_before = max(earlier) if earlier else None
            want.append((k, t, -1 if v is None else v, prev_v, prev_nn, next_t, max_before))
    assert got == sorted(want, key=repr)


def test_visits_with_tied_times(spark):
    # made-up treatment times: ties right after a long gap must start the same visit
    times = [0, 0, 10, 300, 300, 300, 540, 541, 2000, 2000]
    rows = [("p", BASE + dt.timedelta(minutes=m)) for m in times] + [("q", BASE + dt.timedelta(minutes=m)) for m in (0, 239, 479, 720)]
    df = spark.createDataFrame(rows, "patient_id string, ts timestamp_ntz")
    got = sorted((r.patient_id, r._run, r._end, r._events) for r in intervals.runs(df, "patient_id", "ts", 4 * 3600).collect())
    want = []
    for key in ("p", "q"):
        ts = sorted(t for k, t in rows if k == key)
        runs, cur = [], [ts[0]]
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() >= 4 * 3600:
                runs.append(cur)
                cur = []
            cur.append(b)
        runs.append(cur)
        want += [(key, r[0], r[-1], len(r)) for r in runs]
    assert got == sorted(want)


def test_merge_intervals_with_repeats_and_touching(spark):
    def h(x):
        return BASE + dt.timedelta(hours=x)

    rows = [("p", h(0), h(5)), ("p", h(0), h(5)), ("p", h(5), h(7)), ("p", h(1), h(2)), ("p", h(10), h(11)), ("q", h(3), h(4))]
    df = spark.createDataFrame(rows, "e string, s timestamp_ntz, d timestamp_ntz")
    got = sorted(tuple(r) for r in intervals.merge_intervals(df, "e", "s", "d").collect())
    assert got == [("p", h(0), h(7)), ("p", h(10), h(11)), ("q", h(3), h(4))]


def test_null_keys_and_buckets_are_groups(spark):
    from wardline.operators.sequence import with_running_sum
    from wardline.operators.skew import salted_join

    # made-up rows: a NULL key and NULL times must neither vanish nor mix with other groups
    rows = [(None, None, 1), (None, BASE, 2), (None, BASE + dt.timedelta(hours=2), 3), ("a", None, 4), ("a", BASE, 5)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int")
    out = with_running_sum(df, "k", ["t"], F.col("v"), "s", F.date_trunc("hour", "t"))
    assert sorted(((r.k, r.v, r.s) for r in out.collect()), key=repr) == sorted(
        [(None, 1, 1), (None, 2, 3), (None, 3, 6), ("a", 4, 4), ("a", 5, 9)], key=repr
    )
    small = spark.createDataFrame([(None, "N"), ("a", "A")], "k string, w string")
    joined = salted_join(df, small, "k", "inner", partitions=4, null_safe=True)
    assert sorted(((r.k, r.v, r.w) for r in joined.collect()), key=repr) == sorted(
        [(None, 1, "N"), (None, 2, "N"), (None, 3, "N"), ("a", 4, "A"), ("a", 5, "A")], key=repr
    )


def test_value_ranges_never_decrease(spark):
    from wardline.operators.quantiles import value_range

    # made-up values across signs, scales, a narrow band, infinities and NaN
    values = [float("-inf"), -1e300, -5.0, -1e-300, 0.0, 1e-300, 1e-5, 100.0, 100.0001, 100.5, 101.0, 5e4, 1e300, float("inf"), float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "c double")
    got = [r[0] for r in df.select(value_range(F.col("c"))).collect()]
    assert got == sorted(got)
    assert len({got[values.index(100.0)], got[values.index(100.5)], got[values.index(101.0)]}) == 3


def test_exact_quantiles_match_brute_force(spark):
    from wardline.operators.quantiles import exact_quantiles

    rng = random.Random(3)
    # made-up values: one hot group of random doubles in a narrow band, small groups, repeats, a NULL group
    rows = [("hot", 100 + rng.random()) for _ in range(3000)] + [("a", float(v)) for v in (5, 1, 3, 3)] + [(None, 2.5), (None, -1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "g", "v", probs, [f"q{i}" for i in range(len(probs))]).collect()}
    for g in ("hot", "a", None):
        xs = sorted(v for k, v in rows if k == g)
        assert got[g].n == len(xs)
        for i, p in enumerate(probs):
            h = 1 + (len(xs) - 1) * p
            lo = int(h)
            hi = min(lo + 1, len(xs))
            want = xs[lo - 1] + (h - lo) * (xs[hi - 1] - xs[lo - 1])
            assert abs(got[g][f"q{i}"] - want) < 1e-9


def test_many_copies_of_one_event(spark):
    from wardline.operators.versions import as_of_join

    # made-up events: one (patient, time) repeated 500 times among a few others
    t0 = BASE + dt.timedelta(hours=5)
    rows = [("p", t0)] * 500 + [("p", BASE), ("p", BASE + dt.timedelta(hours=9)), ("q", BASE), ("q", BASE)]
    df = spark.createDataFrame(rows, "patient_id string, ts timestamp_ntz")
    got = {r.patient_id: (r.dated_treatments, r.max_gap_hours, r.mean_gap_hours) for r in intervals.gap_summary(df, "patient_id", "ts").collect()}
    assert got == {"p": (502, 5.0, 9.0 / 501), "q": (2, 0.0, 0.0)}

    versions = spark.createDataFrame(
        [("p", BASE + dt.timedelta(hours=1), "f1", "v1"), ("p", BASE + dt.timedelta(hours=6), "f2", "v2")],
        "patient_id string, received_at timestamp_ntz, source_file string, diagnosis string",
    ).withColumn("received_at", F.col("received_at").cast("timestamp"))
    events = df.select("patient_id", F.col("ts").cast("timestamp").alias("received_at"))
    joined = as_of_join(events, versions, "patient_id", "received_at", ["diagnosis"], "hit")
    counts = Counter((r.patient_id, r.hit.diagnosis if r.hit else None) for r in joined.collect())
    assert counts == Counter({("p", "v1"): 500, ("p", None): 1, ("p", "v2"): 1, ("q", None): 2})


def test_one_key_with_very_many_versions_in_one_hour(spark):
    from wardline.operators.versions import as_of_join

    # made-up versions: 2,000 of one patient within an hour, and an event right after each
    rows = [("p", BASE + dt.timedelta(seconds=i), "f", str(i)) for i in range(2000)]
    versions = spark.createDataFrame(rows, "patient_id string, received_at timestamp_ntz, source_file string, diagnosis string")
    versions = versions.withColumn("received_at", F.col("received_at").cast("timestamp"))
    events = versions.select("patient_id", "received_at", F.col("diagnosis").alias("wanted"))
    joined = as_of_join(events, versions, "patient_id", "received_at", ["diagnosis"], "hit")
    assert joined.where("hit.diagnosis = wanted").count() == 2000


def test_tasks_grow_with_the_rows(spark):
    from wardline.operators.skew import partitions_for

    assert partitions_for(spark.range(4_000_000), spark.range(1_000_000)) == 10
    rows = [(k, t, v, i) for i, (k, t, v) in enumerate(made_up_events())]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int, i int")
    for ignore_nulls in (False, True):
        given = (df, "k", ["t", "v", "i"], F.col("v"), "before", F.date_trunc("hour", "t"), ignore_nulls)
        plain, dealt = with_previous(*given), with_previous(*given, partitions=13)
        assert dealt.rdd.getNumPartitions() == 13
        assert plain.count() == len(rows) and plain.exceptAll(dealt).count() == 0
