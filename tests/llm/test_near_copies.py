"""Groups of near copies against a comparison of all pairs of full shingle sets."""

import random
import re

import numpy as np

from wardline.llm import odd_sketches


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def smallest_members(sets):
    label = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 85 * len(x | y) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def copies_of_one_text(rng, words, copies, changes):
    """A made-up text and copies of copies of it, each with up to ``changes`` words replaced."""
    texts = [[rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(words)]]
    for i in range(copies):
        copy = list(rng.choice(texts))
        for _ in range(rng.randint(0, changes)):
            copy[rng.randrange(words)] = f"New{i}"
        texts.append(copy)
    return [" ".join(text) for text in texts]


def test_groups_match_all_pairs(spark, odd):
    rng = random.Random(3)
    texts = [r.text for r in odd.collect()] + ["A b", "a  B", "a b c", "A\tB\nC"]
    for words, copies, changes in ((120, 60, 4), (40, 30, 2), (700, 12, 30), (9, 20, 1)):
        texts += copies_of_one_text(rng, words, copies, changes)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    sets = {doc: shingles(text) for doc, text in enumerate(texts)}
    expected = {doc: (len(sets[doc]), component) for doc, component in smallest_members(sets).items()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in odd_sketches.groups(docs).collect()} == expected


def test_odd_and_repeated_rows(odd, empty):
    found = odd_sketches.groups(odd.unionAll(odd))
    assert found.count() == 2 * odd.count()
    assert {r.component_id for r in found.where("doc_id = 15").collect()} == {10}
    assert odd_sketches.groups(empty).count() == 0


def test_registered_columns(spark, scratch):
    rows = [(4, "one two three four"), (2, "ONE two three  four"), (9, None), (5, "!")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    found = odd_sketches.near_copies(spark, scratch).select("doc_id", "n_shingles", "component_id", "kept")
    assert sorted(map(tuple, found.collect())) == [(2, 2, 2, True), (4, 2, 2, False), (5, 1, 5, True), (9, 0, 9, True)]


def test_sketches_tell_how_many_samples_differ():
    rng = np.random.default_rng(1)
    shared, own = rng.integers(0, 1 << 63, 900, dtype=np.uint64), rng.integers(0, 1 << 63, (2, 60), dtype=np.uint64)
    values = np.concatenate([shared, own[0], shared, own[1]])
    a, b = odd_sketches.odd_sketches(values, np.repeat([0, 1], 960), 2, 2048)
    apart = sum(int(x).bit_count() for x in a ^ b)
    assert abs(-1024 * np.log(1 - 2 * apart / 2048) - 120) < 15
