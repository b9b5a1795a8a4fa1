"""Jobs over free text: note term counts and the spelling keys of doctor names and treatment
types.  Spelling keys are computed on the distinct raw spellings (after a partial count), so the
Unicode normalisation runs once per spelling, not once per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions import parse_number, usable_cost
from wardline.functions.text import squeeze_spaces, with_unicode
from wardline.sources import tables

TERM = r"[\p{L}\p{M}]+"


def note_term_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Occurrences of each lower-cased NFC letter run in treatment notes, and notes using it.

    Terms are extracted where a note is read, so only terms are shuffled, after a partial count.  Each
    note's terms are sorted so that a term's first copy is the one whose sorted neighbour differs; one
    explode and one aggregate then give both counts.
    """
    notes = tables.treatments(spark, input_dir).where(F.col("treatment_notes").isNotNull()).select("treatment_notes")
    notes = with_unicode(notes, "treatment_notes", "_text", "lower_nfc")
    terms = notes.select(F.array_sort(F.regexp_extract_all("_text", F.lit(TERM), 0)).alias("_terms"))
    exploded = terms.select("_terms", F.posexplode("_terms").alias("_pos", "term"))
    first_in_note = (F.col("_pos") == 0) | (F.element_at("_terms", F.col("_pos")) != F.col("term"))
    return (
        exploded.select("term", first_in_note.alias("_first"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_if("_first").alias("notes_with_term"))
        .orderBy(F.desc("occurrences"), "term")
    )


def doctor_name_key(df: DataFrame, src: str, dst: str) -> DataFrame:
    """``dst``: NFC, trimmed, inner spaces collapsed, leading ``dr.`` dropped, lower-cased."""
    df = with_unicode(df, src, "_nfc", "nfc")
    squeezed = squeeze_spaces(F.col("_nfc"))
    no_title = F.regexp_replace(squeezed, r"(?iU)^dr\.\s*", "")
    out = df.withColumn("_no_title", no_title).drop("_nfc")
    return with_unicode(out, "_no_title", dst, "lower").drop("_no_title")


def normalize_doctor_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each distinct doctor-name spelling with its matching key and row count."""
    counts = tables.treatments(spark, input_dir).where(F.col("doctor_name").isNotNull()).groupBy("doctor_name").agg(F.count(F.lit(1)).alias("treatment_count"))
    keyed = doctor_name_key(counts, "doctor_name", "name_key")
    return keyed.where(F.length("name_key") > 0).select(F.col("doctor_name").alias("raw_name"), "name_key", "treatment_count").orderBy("name_key", "raw_name")


def treatment_type_key(df: DataFrame, src: str, dst: str) -> DataFrame:
    """``dst``: NFC, trimmed, inner spaces collapsed, lower-cased."""
    df = df.withColumn("_squeezed", squeeze_spaces(F.col(src)))
    return with_unicode(df, "_squeezed", dst, "nfc_lower").drop("_squeezed")


def normalize_treatment_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each raw treatment type with the most common spelling among those sharing its key."""
    counts = tables.treatments(spark, input_dir).where(F.col("treatment_type").isNotNull()).groupBy("treatment_type").agg(F.count(F.lit(1)).alias("treatment_count"))
    keyed = treatment_type_key(counts, "treatment_type", "type_key").where(F.length("type_key") > 0)
    w = Window.partitionBy("type_key").orderBy(F.desc("treatment_count"), F.asc("treatment_type"))
    canonical = F.first("treatment_type").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return keyed.select(
        F.col("treatment_type").alias("raw_type"), canonical.alias("canonical_type"), "treatment_count"
    ).orderBy("canonical_type", "raw_type")


def doctor_workload_by_name_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Workload per doctor with spelling variants merged: for each doctor-name key, the
    spellings seen, treatments, distinct patients and total usable cost.

    The key is computed once per distinct spelling and joined back on the spelling; treatments are
    first reduced to one row per (spelling, patient), so the join carries no per-treatment rows.
    """
    t = tables.treatments(spark, input_dir).where(F.col("doctor_name").isNotNull())
    cost = usable_cost(parse_number("cost"))
    per_name_patient = t.groupBy("doctor_name", "patient_id").agg(F.count(F.lit(1)).alias("_rows"), F.sum(cost).alias("_cost"))
    spellings = doctor_name_key(t.select("doctor_name").distinct(), "doctor_name", "name_key").where(F.length("name_key") > 0)
    return (
        per_name_patient.join(spellings, "doctor_name", "inner")
        .groupBy("name_key")
        .agg(
            F.count_distinct("doctor_name").alias("spellings"),
            F.sum("_rows").alias("treatment_count"),
            F.count_distinct("patient_id").alias("distinct_patients"),
            F.sum("_cost").alias("total_cost"),
        )
        .orderBy(F.desc("treatment_count"), "name_key")
    )
