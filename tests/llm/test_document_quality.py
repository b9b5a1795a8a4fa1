"""Text counts, quality rules and the quality classifier."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from wardline.llm import pairwise_ranking, quality_rules
from wardline.llm.text_stats import text_counts

from odd_documents import prose


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(3)}
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (len(words), sum(map(len, words)), symbols, repeated_lines, len(repeated), text.count("\n") + 1, len(set(words)))


def test_counts_match_plain_python():
    rng = random.Random(1)
    parts = ["a", "b ", "é", "\n", "a b a\n", " ", "\t", "|", "c d ", "😀", "\x0b"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(2000)] + [None, "", "\n", "\n\n a", "x " * 5000]
    found = zip(*(column.tolist() for column in text_counts(pa.array(texts))[:7]))
    assert list(found) == [counts(text) for text in texts]


def corpus(spark):
    """Made-up documents of two sources, one of which writes in capitals, with junk among them."""
    rows = [(i, prose(i, 60 + i % 50), "en", "plain", 0) for i in range(200)]
    rows += [(300 + i, prose(i, 70).upper(), "en", "capitals", 0) for i in range(600)]
    rows += [(1900 + i, " ".join(w + "$$$" for w in prose(i, 70).split()), "en", "plain", 0) for i in range(15)]
    rows += [(1950 + i, prose(500 + i, 70).upper(), "en", "plain", 0) for i in range(5)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")


def test_limits_follow_the_source(spark):
    kept = {r.doc_id: r.kept for r in quality_rules.judge(corpus(spark)).collect()}
    assert all(kept[i] for i in range(200)) and all(kept[300 + i] for i in range(600))
    assert not any(kept[i] for i in (*range(1900, 1915), *range(1950, 1955)))


def test_frequent_junk_is_rejected(spark):
    """Made-up junk: four in ten of the distinct texts, and one text copied more often than all others occur."""
    junk = [" ".join(w + "$$$" for w in prose(i, 70).split()) for i in range(134)]
    rows = [(i, prose(i, 60 + i % 50), "en", "plain") for i in range(200)]
    rows += [(1000 + i, text, "en", "plain") for i, text in enumerate(junk + junk[:1] * 400)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert {i for i, keep in kept.items() if keep} == set(range(200))


def test_verdicts_do_not_depend_on_layout(spark, odd, empty):
    docs = corpus(spark).unionByName(odd.select("doc_id", "text", "lang", "source", "n_chars"))
    one, other = (quality_rules.judge(docs.repartition(n)) for n in (1, 7))
    assert one.count() == docs.count() and one.exceptAll(other).count() == 0
    judged = {r.doc_id: r for r in quality_rules.judge(odd).collect()}
    assert len(judged) == odd.select("doc_id").distinct().count()
    assert all(judged[i].base_failed and not judged[i].kept for i in (0, 1, 2, 3))
    assert quality_rules.judge(empty).count() == 0


def test_scores_rank_held_out_documents(spark):
    docs = corpus(spark).where("source = 'plain'")
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 1900, 1).otherwise(0).alias("quality"))
    scores = {r.doc_id: r.score for r in pairwise_ranking.score(docs, labels.where("doc_id % 3 <> 1")).collect()}
    held_out = [i for i in scores if i % 3 == 1]
    good, bad = [scores[i] for i in held_out if i < 1900], [scores[i] for i in held_out if i >= 1900]
    assert min(good) > max(bad) and all(0 <= s <= 1 for s in scores.values())
    assert min(good) >= 0.5 > max(bad)


def test_scores_without_usable_labels(spark, odd, empty):
    labels = spark.createDataFrame([(9, 1), (10, 1), (11, None), (None, 0)], "doc_id bigint, quality int")
    assert {r.score for r in pairwise_ranking.score(odd, labels).collect()} == {0.5}
    assert pairwise_ranking.score(odd, labels).count() == odd.count()
    assert pairwise_ranking.score(empty, labels).count() == 0


def test_every_labelled_document_counts(spark):
    """Made-up features of more documents than any fixed limit on labels would let in."""
    x = F.array(*(F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 1000 + F.when(F.col("id") % 10 == 0, i).otherwise(0) for i in range(2)))
    labelled = spark.range(30_000).select(F.col("id").alias("key"), (F.col("id") % 10 != 0).alias("good"), x.alias("x"))
    weights, threshold = pairwise_ranking.fit(labelled)
    ranks = sorted(sum(w * v for w, v in zip(weights, row.x)) for row in labelled.select("x").collect())
    place = 0.1 * (len(ranks) - 1)
    low = int(place)
    assert abs(threshold - (ranks[low] + (place - low) * (ranks[low + 1] - ranks[low]))) < 1e-9


def test_all_documents_of_both_classes_are_compared(spark):
    rows = [(True, 0, [0.0])] + [(False, i, [float(i + 1)]) for i in range(9)]
    labelled = spark.createDataFrame(rows, "good boolean, number bigint, x array<double>")
    pairs = pairwise_ranking.preference_pairs(labelled, {True: 1, False: 9}).where("label = 1")
    assert {row.x[0] for row in pairs.collect()} == {-float(i + 1) for i in range(9)}
