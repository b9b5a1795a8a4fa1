"""Quality rules whose thresholds follow the language and source of a document.

Each rule looks at one rate, such as symbols per word.  What is usual differs by language and source,
so a rule's limit is learnt from the corpus: the median of the group's rates plus ``SPREADS`` times its
distance to the lower quartile.  Junk has high rates, so it reaches neither as long as it makes up less
than half of a group's distinct texts.  Equal texts count once, however often they are copied.  An unusual
but consistent source sets its own limits.

Quantiles come from mergeable sketches: rates are counted in buckets of equal ratio, and counts add up
in any order, so the result is the same for every layout of the data.  A group's sketch is merged with
that of its language, which weighs as much as ``LANGUAGE_WEIGHT`` documents; small sources therefore lean
on their language.

Defined results: NULL languages and sources form groups of their own.  NULL, empty and very short texts
fail the base rules.  Equal rows get equal verdicts.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.text_stats import text_stats
from wardline.session import checkpoint_root, input_path

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SPREADS = 4
LANGUAGE_WEIGHT = 50
SMALLEST_RATE = 0.005
BUCKET_RATIO = 1.05

# Numerator and denominator of each rate, and the least distance assumed between median and lower quartile.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.02),
    "capitals": ("n_capitals", "word_chars", 0.03),
    "marks": ("n_marks", "n_words", 0.1),
    "repeated_words": ("n_repeat_words", "n_words", 0.1),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.12),
}


def rate(rule: str) -> Column:
    part, whole, _ = RULES[rule]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def bucket(value: Column) -> Column:
    """Number of the sketch bucket of a rate; bucket 0 holds all rates up to ``SMALLEST_RATE``."""
    steps = F.ceil(F.log(value / SMALLEST_RATE) / F.log(F.lit(BUCKET_RATIO)))
    return F.when(value <= SMALLEST_RATE, 0).otherwise(steps).cast("int")


def sketches(stats: DataFrame) -> DataFrame:
    """Distinct texts per language, source, rule and bucket."""
    texts = stats.select("lang", "source", "key.content", *(bucket(rate(rule)).alias(rule) for rule in RULES)).distinct()
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("bucket")) for rule in RULES)))
    counted = texts.select("lang", "source", rules.alias("r")).groupBy("lang", "source", "r.rule", "r.bucket")
    return counted.agg(F.count("*").alias("n"))


def merged_with_language(groups: DataFrame) -> DataFrame:
    """Sketches of each source with its language's sketch added at the weight of a few documents."""
    by_language = groups.groupBy("lang", "rule", "bucket").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang", "rule"))
    by_language = by_language.withColumn("n", LANGUAGE_WEIGHT * share)
    sources = groups.select("lang", "source").distinct()
    same_language = sources["lang"].eqNullSafe(by_language["lang"])
    prior = sources.join(by_language, same_language).select(sources["lang"], "source", "rule", "bucket", "n")
    return groups.unionByName(prior).groupBy("lang", "source", "rule", "bucket").agg(F.sum("n").alias("n"))


def limits(groups: DataFrame) -> DataFrame:
    """One row per language and source with the limit of each rule in a column of its name."""
    whole = Window.partitionBy("lang", "source", "rule")
    below = F.sum("n").over(whole.orderBy("bucket")) / F.sum("n").over(whole)
    ranked = merged_with_language(groups).withColumn("below", below)

    def quantile(share: float) -> Column:
        reached = F.min(F.when(F.col("below") >= share, F.col("bucket")))
        return F.when(reached > 0, SMALLEST_RATE * F.pow(F.lit(BUCKET_RATIO), reached)).otherwise(0.0)

    least = F.create_map(*(F.lit(x) for rule, (*_, spread) in RULES.items() for x in (rule, spread)))
    found = ranked.groupBy("lang", "source", "rule").agg(quantile(0.5).alias("median"), quantile(0.25).alias("lower"))
    limit = F.col("median") + SPREADS * F.greatest(F.col("median") - F.col("lower"), least[F.col("rule")])
    return found.withColumn("limit", limit).groupBy("lang", "source").pivot("rule", list(RULES)).agg(F.first("limit"))


def judge(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The key and counts of every row with ``base_failed``, ``kept`` and the rules it ``failed``.

    ``docs`` has the columns ``text``, ``lang`` and ``source`` beside the key.
    """
    checkpoint_root(docs.sparkSession)
    identity = F.struct(F.col(key).alias("id"), F.xxhash64("text").alias("content")).alias("key")
    stats = text_stats(docs.select(identity, "text", "lang", "source")).checkpoint()
    bounds = limits(sketches(stats)).select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), F.struct(*RULES).alias("limit"))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    failed = F.array_compact(F.array(*(F.when(rate(rule) > F.col("limit")[rule], F.lit(rule)) for rule in RULES)))
    judged = stats.join(bounds, same, "left").withColumns({"base_failed": base_failed, "failed": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0)).select(
        F.col("key.id").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed"
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge(spark.read.parquet(input_path(input_dir, "documents")))
