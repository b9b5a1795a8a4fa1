"""Patient identity: which patient ids likely denote one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import parse_date
from wardline.functions.text import squeeze_spaces, with_unicode
from wardline.operators.components import connected_components
from wardline.sources import tables


def name_birth_keys(patients: DataFrame) -> DataFrame:
    """(patient_id, match_key, date_of_birth) for rows with an id, both names and a parsable
    birth date; names are NFC, trimmed, space-collapsed and lower-cased."""
    dob = parse_date("date_of_birth")
    rows = patients.where(F.col("patient_id").isNotNull() & F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & dob.isNotNull())
    rows = rows.select("patient_id", dob.alias("dob"), squeeze_spaces(F.col("first_name")).alias("_f"), squeeze_spaces(F.col("last_name")).alias("_l"))
    rows = with_unicode(rows, "_f", "_fk", "nfc_lower")
    rows = with_unicode(rows, "_l", "_lk", "nfc_lower")
    key = F.concat_ws("\u0001", F.col("dob").cast("string"), "_fk", "_lk")
    return rows.select("patient_id", key.alias("match_key"), F.col("dob").alias("date_of_birth"))


def patient_identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each patient id with its cluster (smallest id of its connected component) and size.

    Ids are linked when equal after trimming and upper-casing, or when they share a name and
    birth-date match key; clusters follow such links through any number of steps.
    """
    p = tables.patients(spark, input_dir)
    ids = p.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    by_id = ids.select("patient_id", F.concat(F.lit("id\u0001"), F.upper(F.regexp_replace("patient_id", r"(?U)^\s+|\s+$", ""))).alias("hub"))
    by_key = name_birth_keys(p).select("patient_id", F.concat(F.lit("key\u0001"), "match_key").alias("hub"))
    comps = connected_components(by_id.unionByName(by_key), node="patient_id", hub="hub")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select("patient_id", F.col("component").alias("cluster_id"), "cluster_size")
