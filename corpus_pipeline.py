"""From raw documents to training sequences, in five stages.

1. ``quality_rules`` drops documents that the quality rules reject.
2. ``line_dedup`` takes out lines that repeat an earlier line, and documents of which no words are left.
3. ``near_dedup`` keeps the first document of each group of near duplicates.
4. ``personal_data`` replaces personal data by its kind.
5. ``packing`` says which training sequence, and which place in it, every piece of a document takes.

Each stage takes ``(spark, docs, input_dir)``.  All but the last return the columns of ``docs``.  ``run``
writes every stage's result as Parquet under the shared checkpoint folder before the next one reads it, so
a lost executor costs at most the work of one stage.

Rows are told apart by identifier and text.  NULL texts count as empty and go in the first stage, and an
empty table passes through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import line_dedup, packing, personal_data, quality_rules, simhash
from wardline.llm.line_dedup import identified
from wardline.session import input_path, work_dir


def keep(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose identity is among the ``doc`` of ``chosen``, whatever their columns."""
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"), identified("doc_id", "text").alias("doc"))
    return rows.join(chosen.select("doc"), "doc", "left_semi")


def unwrapped(rows: DataFrame, names: list[str]) -> DataFrame:
    return rows.select(*(F.col(f"row.`{name}`") for name in names))


def named(docs: DataFrame) -> DataFrame:
    """The columns the operators read, with the identity of each row as its key."""
    return docs.select(identified("doc_id", "text").alias("doc"), "text", "lang", "source")


def with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the number of characters brought up to date and the columns of ``docs``."""
    length: Column = F.length("text").cast(docs.schema["n_chars"].dataType)
    return changed.withColumn("n_chars", length).select(*(F.col(f"`{name}`") for name in docs.columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return unwrapped(keep(docs, quality_rules.judge(named(docs), key="doc").where("kept")), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one."""
    return with_text(docs, line_dedup.without_repeats(docs).where(F.col("text").rlike(r"[^ \t-\r]")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = simhash.groups(named(docs), key="doc")
    return unwrapped(keep(docs, groups.where("doc = component_id")).dropDuplicates(["doc"]), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in angle brackets."""
    return with_text(docs, personal_data.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 1024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``input_dir``."""
    docs = spark.read.parquet(input_path(input_dir, "documents"))
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, input_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
