"""Validation reports: key checks, advisory rules and edge tables."""

from pyspark.sql import functions as F

from wardline.operators.quality import Rule, validation_report


def report(spark, keys, rules=()):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    return {r["check_name"]: r for r in validation_report(df, "t", "k", list(rules)).collect()}


def test_null_and_repeated_keys(spark):
    r = report(spark, ["a", "a", "a", "b", None, None])
    assert r["null_k"]["violations"] == 2
    # three copies of 'a' count once, and the two NULLs count as one repeated value
    assert r["duplicate_k"]["violations"] == 2
    assert not r["null_k"]["passed"] and not r["duplicate_k"]["passed"]
    assert r["null_k"]["total_rows"] == 6


def test_empty_table_passes(spark):
    r = report(spark, [])
    assert all(row["passed"] for row in r.values())
    assert r["null_k"]["total_rows"] == 0 and r["duplicate_k"]["violations"] == 0


def test_advisory_rule_never_blocks(spark):
    r = report(spark, ["a", "b", ""], [Rule("empty_key", F.col("k") == "")])
    assert r["empty_key"]["violations"] == 1
    assert r["empty_key"]["severity"] == "advisory" and r["empty_key"]["passed"]
    assert r["null_k"]["passed"] and r["duplicate_k"]["passed"]


def test_salted_join_equals_plain_join(spark):
    from wardline.operators.skew import salted_join

    # made-up rows: key 'h' holds most of the large side, NULL keys included
    large = spark.createDataFrame([("h", i) for i in range(300)] + [("a", 1), ("b", 2), (None, 3), ("z", 4)], "k string, v int")
    small = spark.createDataFrame([("h", "H"), ("a", "A"), ("b", "B"), (None, "N")], "k string, w string")
    for how in ("inner", "left", "left_anti", "left_semi"):
        plain = large.join(small, "k", how)
        salted = salted_join(large, small, "k", how, partitions=16).select(*plain.columns)
        assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0


def test_records_with_a_null_in_any_column(spark, odd_dir):
    from wardline.plans.checks import patients_with_null
    from wardline.sources import tables

    found = patients_with_null(spark, odd_dir, ("first_name", "gender")).count()
    assert found == tables.patients(spark, odd_dir).where("first_name IS NULL OR gender IS NULL").count() > 0


def test_orphans_of_one_patient_are_spread(spark, scratch):
    """Made-up treatments, all of one patient without a record, in one file."""
    from wardline.plans.checks import referential_integrity
    from wardline.sources.tables import PATIENTS_SCHEMA, TREATMENTS_SCHEMA

    columns = [F.lit("nobody").alias(f.name) if f.name == "patient_id" else (F.lit(None).cast(f.dataType) if f.name == "received_at" else F.col("id").cast("string")).alias(f.name) for f in TREATMENTS_SCHEMA]
    spark.range(1000, numPartitions=1).select(*columns).write.parquet(f"{scratch}/treatments.parquet")
    spark.createDataFrame([], PATIENTS_SCHEMA).write.parquet(f"{scratch}/patients.parquet")
    tasks = referential_integrity(spark, scratch).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 1000 and max(r["count"] for r in tasks) < 1000
