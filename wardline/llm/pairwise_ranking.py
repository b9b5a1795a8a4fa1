"""Quality scores learnt from preferences between documents.

From labelled documents, pairs of a preferred and a rejected one are drawn, and a Bradley-Terry model is
fitted: the chance that one document is preferred is the logistic function of the difference of their
scores, which are linear in the features.  That is a logistic regression without intercept on feature
differences.  The share of good documents among the labelled ones gives the score quantile that separates
the classes, and scores are shifted so that this threshold lies at one half.

Features are rates over the whole text, such as symbols per word; they do not name its language, source
or identifier.  Every labelled document serves for fitting and for the threshold; every document is scored.

Defined results: NULL and empty texts are scored like any other, by rates of zero.  With labels of one
class only, or none, every score is one half.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.text_stats import text_stats
from wardline.operators.quantiles import exact_quantiles
from wardline.operators.sequence import numbered
from wardline.session import checkpoint_root, input_path

PAIRS_EACH = 4
PENALTY = 1e-4


def features() -> list[Column]:
    """Rates of a text, each between 0 and about 1."""
    words, chars = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars"))
    symbols, marks = F.col("n_symbols") / words, F.col("n_marks") / words
    return [
        F.least(symbols, F.lit(1.0)),
        F.least(symbols * 20, F.lit(1.0)),
        F.col("n_capitals") / chars,
        F.least(marks, F.lit(1.0)),
        F.col("n_repeat_words") / words,
        F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        F.log1p("n_distinct_words") / F.log1p(words),
        F.col("n_digits") / chars,
        F.least(F.col("word_chars") / words / 10, F.lit(1.0)),
        1 / F.sqrt(words),
    ]


def preference_pairs(labelled: DataFrame, classes: dict[bool, int]) -> DataFrame:
    """Feature differences of preferred and rejected documents, in both directions.

    ``labelled`` numbers the documents of each class from 0, and ``classes`` counts them.  Every document of the
    larger class meets ``PAIRS_EACH`` of the other one, taken in turn, so that all documents are compared.
    """
    larger = classes[True] >= classes[False]
    turn = F.explode(F.sequence(F.lit(0), F.lit(PAIRS_EACH - 1)))
    many = labelled.where(F.col("good") == larger).withColumn("turn", turn)
    many = many.select(F.pmod(F.col("number") * PAIRS_EACH + F.col("turn"), F.lit(classes[not larger])).alias("number"), F.col("x").alias("many"))
    few = labelled.where(F.col("good") != larger).select("number", F.col("x").alias("few"))
    preferred, rejected = ("many", "few") if larger else ("few", "many")
    difference = F.zip_with(preferred, rejected, lambda a, b: a - b)
    pairs = many.join(few, "number").select(difference.alias("x"))
    return pairs.select(F.lit(1.0).alias("label"), "x").unionAll(pairs.select(F.lit(0.0), F.transform("x", lambda v: -v)))


def weighted_sum(x: Column, weights: list[float]) -> Column:
    return sum((F.get(x, F.lit(i)) * weight for i, weight in enumerate(weights)), F.lit(0.0))


def fit(labelled: DataFrame) -> tuple[list[float], float]:
    """Weights of the features, and the score that separates the classes.

    ``labelled`` has the features ``x``, the label ``good`` and a ``key`` whose hash orders the documents.
    """
    hashed = labelled.select("key", "good", "x", F.xxhash64("key").alias("hash"))
    placed = numbered(hashed, "good", ["hash", "key"], "number").withColumn("number", F.col("number") - 1).checkpoint()
    classes = {row["good"]: row["count"] for row in placed.groupBy("good").count().collect()}
    if len(classes) < 2:
        return [], 0.0
    pairs = preference_pairs(placed, classes).select("label", array_to_vector("x").alias("features"))
    weights = LogisticRegression(fitIntercept=False, regParam=PENALTY).fit(pairs).coefficients.toArray().tolist()
    rejected_share = classes[False] / sum(classes.values())
    ranked = placed.select(F.lit(0).alias("every"), weighted_sum(F.col("x"), weights).alias("rank")).checkpoint()
    return weights, exact_quantiles(ranked, "every", "rank", [rejected_share], ["threshold"]).first()["threshold"]


def score(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """The key of every document with the ``score`` of its text, from 0 to 1.

    The model learns from the rows of ``labels``, whose ``label`` is 1 for good documents and 0 for bad.
    """
    checkpoint_root(docs.sparkSession)
    described = text_stats(docs.select(F.col(key).alias("key"), F.col(text).alias("text")))
    described = described.select("key", F.array(*features()).alias("x")).checkpoint()
    marked = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), (F.col(label) == 1).alias("good"))
    weights, threshold = fit(described.join(marked, "key"))
    return described.select(
        F.col("key").alias(key), (1 / (1 + F.exp(threshold - weighted_sum(F.col("x"), weights)))).alias("score")
    )


def document_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels.

    A checksum of the identifier chooses the third that is held out to judge the scores by.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(input_path(input_dir, "labels")).where(~held_out)
    scored = score(spark.read.parquet(input_path(input_dir, "documents")), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
