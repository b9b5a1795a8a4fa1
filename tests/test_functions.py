"""Edge cases of the column functions, with ANSI mode both on and off."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wardline.functions import (
    age_at_admission,
    age_group,
    clamp,
    cost_category,
    fill_default,
    floor_at,
    full_name,
    length_of_stay_days,
    parse_date,
    parse_instant,
    parse_int,
    parse_local_datetime,
    parse_number,
    present_text,
    valid_cost,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old)


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_parse_date(session):
    got = one_column(session, ["2024-02-29", "2023-02-29", "2024-1-2", "x", "1984-02-30", None, " 2024-01-02"], "s string", parse_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_parse_local_datetime(session):
    got = one_column(session, ["2024-01-02 03:04:05", "2024-01-02T03:04:05", "2024-01-02", "2024-02-30 10:00:00", "2024-01-01 24:00:00"], "s string", parse_local_datetime)
    assert got == [dt.datetime(2024, 1, 2, 3, 4, 5), None, None, None, None]


def test_local_datetime_ignores_session_zone(session):
    old = session.conf.get("spark.sql.session.timeZone")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist in New York on this day; a local wall time keeps it anyway
        got = one_column(session, ["2024-03-10 02:30:00"], "s string", parse_local_datetime)
    finally:
        session.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2024, 3, 10, 2, 30)]


def test_parse_instant_is_utc(session):
    df = session.createDataFrame([("2024-06-01 12:00:00",)], "s string")
    got = df.select(F.unix_seconds(parse_instant("s"))).first()[0]
    assert got == int(dt.datetime(2024, 6, 1, 12, tzinfo=dt.timezone.utc).timestamp())


def test_parse_number(session):
    got = one_column(session, ["12.50", "1e3", "1,000", "$5", "NaN", " 45.00", "45.00 USD", "-15.00", "free", "", "Infinity"], "s string", parse_number)
    assert got[:2] == [12.5, 1000.0]
    assert got[2:4] == [None, None]
    assert math.isnan(got[4])
    assert got[5:] == [45.0, None, -15.0, None, None, float("inf")]


def test_parse_int(session):
    assert one_column(session, ["1", "45.0", "x", "", "-3", "99999999999"], "s string", parse_int) == [1, None, None, None, -3, None]


def test_age_and_stay(session):
    df = session.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0), dt.date(2000, 12, 31), dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 2, 0, 1))],
        "adm timestamp_ntz, dob date, a timestamp_ntz, d timestamp_ntz",
    )
    row = df.select(
        age_at_admission("adm", "dob"),
        length_of_stay_days("a", "d"),
        length_of_stay_days("d", "a"),
        length_of_stay_days("a", F.lit(None).cast("timestamp_ntz")),
    ).first()
    assert tuple(row) == (24, 1, -1, None)


def test_full_name_nulls(session):
    df = session.createDataFrame([("A", "B"), ("A", None)], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["A B", None]


def test_day_of_week(session):
    df = session.createDataFrame([(dt.datetime(2024, 1, 7, 12),), (dt.datetime(2024, 1, 13, 12),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(F.dayofweek("t")).collect()] == [1, 7]


def test_cost_category(session):
    values = [None, -1.0, 99.99, 100.0, 999.99, 1000.0, 4999.99, 5000.0, float("nan")]
    got = one_column(session, values, "c double", cost_category)
    assert got == ["Minimal Cost"] * 3 + ["Low Cost"] * 2 + ["Medium Cost"] * 2 + ["High Cost"] * 2


def test_age_group(session):
    got = one_column(session, [29, 30, 49, 50, 69, 70, None], "a int", age_group)
    assert got == ["Under 30", "30-49", "30-49", "50-69", "50-69", "70+", "70+"]


def test_text_flags(session):
    assert one_column(session, [None, "", " ", "x"], "s string", present_text) == [False, False, True, True]


def test_cost_flag(session):
    assert one_column(session, [None, -0.01, 0.0, float("nan")], "c double", valid_cost) == [False, False, True, True]


def test_cleaning_rules(session):
    assert one_column(session, [None, " "], "s string", lambda c: fill_default(c, "Unknown")) == ["Unknown", " "]
    assert one_column(session, [None, 0, 1, 5, 6], "s bigint", lambda c: clamp(c, 3, 1, 5)) == [3, 1, 1, 5, 5]
    assert one_column(session, [None, -1, 120, 121], "s bigint", lambda c: clamp(c, 0, 0, 120)) == [0, 0, 120, 120]
    got = one_column(session, [None, -5.0, 7.5, float("nan")], "c double", lambda c: floor_at(c, 0.0, 0.0))
    assert got[:3] == [0.0, 0.0, 7.5] and math.isnan(got[3])
    assert one_column(session, [None, -1, 400], "s bigint", lambda c: floor_at(c, 0, 0)) == [0, 0, 400]
