"""Ranked documents against scores computed one by one in plain Python."""

import math
import re
from collections import Counter

import pytest

from odd_documents import prose
from wardline.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, count):
    held = [(doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    total, length = len(held), sum(sum(c.values()) for _, c in held)
    frequency = Counter(term for _, c in held for term in c)
    rows = set()
    for item, text in items:
        scores = []
        for doc, counts in held:
            m = 75 + 25 * sum(counts.values()) * total // length
            weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[t] + 1))) for t in terms(text)}
            score = sum(weight[t] * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:count], 1)}
    return rows


@pytest.mark.parametrize("count, block_terms", [(3, 10**6), (20, 40)])
def test_ranking_matches_plain_scores(spark, odd, monkeypatch, count, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    texts = [r.text for r in odd.collect()]
    texts += [" ".join(f"w{(i * j) % 83}" for j in range(1, 5 + i % 90)) for i in range(150)] + ["w1, W2;w3"] * 30
    docs = list(enumerate(texts))
    items = [(1, "w1 w2 W2 w40"), (2, " ".join(f"w{i}" for i in range(83))), (3, prose(3, 9)), (4, "..."), (5, None), (6, "unseen"), (7, "é 中文字符 it's A")]
    found = lexical_search.search(
        spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
        spark.createDataFrame([*items, items[0]], "item_id bigint, text string"),
        count,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == ranked(docs, items, count)


def test_empty_tables(spark, odd, empty):
    items = spark.createDataFrame([(1, "word")], "item_id bigint, text string")
    assert lexical_search.search(empty, items).count() == 0
    assert lexical_search.search(odd, items.limit(0)).count() == 0


def test_registered_columns(spark, scratch):
    spark.createDataFrame([(i, f"alpha beta{i}") for i in range(30)], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q", "beta7 ALPHA")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = sorted(lexical_search.benchmark_matches(spark, scratch).collect(), key=lambda r: r["rank"])
    assert [r.doc_id for r in rows] == [7, *[i for i in range(20) if i != 7]] and [r["rank"] for r in rows] == list(range(1, 21))
