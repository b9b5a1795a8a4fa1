"""Line and document deduplication against comparisons of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from wardline.llm import line_dedup, simhash
from wardline.llm.arrow_text import text_bytes, word_spans
from wardline.llm.word_hashes import sequence_hashes


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near_an_earlier(words, seen):
    allowed = max(1, len(words) // line_dedup.WORDS_PER_EDIT)
    return any(abs(len(s) - len(words)) <= allowed and edits_between(words, s) <= allowed for s in seen)


def lines_to_keep(texts):
    seen, kept = [], {}
    for doc, text in texts:
        kept[doc] = []
        for i, line in enumerate([] if text is None else text.split("\n")):
            words = line.encode().split()
            near = len(words) >= line_dedup.MIN_WORDS and near_an_earlier(words, seen)
            if words and words not in seen and not near:
                kept[doc].append(i)
            if words:
                seen.append(words)
    return kept


def made_up_lines(rng):
    base = [[rng.choice("abcdefgh") for _ in range(rng.randint(5, 14))] for _ in range(40)]

    def line():
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choice([[], ["é"], ["a"]])
        return rng.choice([" ", "  ", "\t"]).join(words)

    return ["\n".join(rng.choice(["", " ", line(), line(), line()]) for _ in range(rng.randint(0, 6))) for _ in range(250)]


def test_kept_lines_match_all_pairs(spark):
    texts = list(enumerate([*made_up_lines(random.Random(5)), None, ""]))
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(5)
    kept = {r.doc.key: r.kept_lines for r in line_dedup.kept_lines(docs).collect()}
    assert {doc: kept.get(doc, []) for doc, _ in texts} == lines_to_keep(texts)


def test_long_lines_may_differ_by_more_words(spark):
    rng = random.Random(8)
    base = [[rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(18, 70))] for _ in range(12)]
    lines = [" ".join(words) for words in base]
    for _ in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.randint(1, 9)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choice([[], ["é"], ["a"]])
        lines.append(" ".join(words))
    lines += ["one two three four five six seven", "one two three four five six seven eight"]
    texts = list(enumerate(lines))
    kept = {r.doc.key: r.kept_lines for r in line_dedup.kept_lines(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}
    assert {doc: kept.get(doc, []) for doc, _ in texts} == lines_to_keep(texts)


def unrelated_lines(rng, count, words):
    return [" ".join(str(rng.randrange(10**6)) for _ in range(words)) for _ in range(count)]


def test_only_lines_that_meet_another_are_joined(spark, monkeypatch):
    joined, outlined = [], line_dedup.outlined
    monkeypatch.setattr(line_dedup, "outlined", lambda rows, lines, name: joined.append(lines.count()) or outlined(rows, lines, name))
    lines = unrelated_lines(random.Random(3), 200, 40)
    lines.append(lines[0] + " more")
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    assert {r.doc.key for r in line_dedup.kept_lines(docs).collect()} == set(range(200))
    assert joined and max(joined) < 100


def test_only_chosen_rows_are_shuffled(spark, monkeypatch, capsys):
    plans, written = {}, line_dedup.written

    def explained(rows, name):
        capsys.readouterr()
        rows.explain()
        plans[name] = capsys.readouterr().out
        return written(rows, name)

    monkeypatch.setattr(line_dedup, "written", explained)
    rng = random.Random(9)
    lines = unrelated_lines(rng, 30, 12) + unrelated_lines(rng, 30, 40)
    texts = ["\n".join([line, "", f"{line} more"]) for line in lines]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = line_dedup.kept_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [r.kept_lines for r in kept] == [[0]] * len(texts)
    assert not [name for name in ("variants", "leading_spelled", "other_spelled") if "SortMergeJoin" in plans[name]]
    for name in ("candidate_lines", "crowded_lines"):
        assert plans[name].index("SortMergeJoin") < plans[name].index("BroadcastHashJoin")  # the filter lies below the join


def test_lines_emit_few_runs():
    data, offsets = text_bytes(pa.array(unrelated_lines(random.Random(4), 500, 50)))
    starts, ends, bounds = word_spans(data, offsets)
    hashes = sequence_hashes(data, starts, ends)[0]
    runs = line_dedup.telling_runs(hashes, bounds[:-1], bounds[1:], np.zeros(0, np.uint64))
    assert len(runs) == 500 and 6 * 500 <= len(runs.flatten()) < 11.5 * 500


def test_little_is_kept_of_each_line(spark):
    lines = unrelated_lines(random.Random(6), 500, 60)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc bigint, text string")
    assert line_dedup.distinct_lines(docs).toArrow().nbytes < 0.5 * sum(map(len, lines))


def test_runs_of_several_lines_are_found(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_IN_SHARE", 7)
    monkeypatch.setattr(line_dedup, "RUNS_AT_ONCE", 20)
    few, many, edge = 5, 1 << 62, -(1 << 63)
    runs = [[10 + i, *[few] * (i < 2), *[many] * (i <= line_dedup.MANY), *[edge] * (i % 3 == 0)] for i in range(3 * line_dedup.MANY)]
    found = line_dedup.shared_runs(spark.createDataFrame([(r,) for r in [*runs, []]], "runs array<bigint>").repartition(3))
    assert sorted(found.collect()) == [(edge, False), (few, False), (many, True)]


def test_texts_without_repeats(odd, empty):
    result = line_dedup.without_repeats(odd)
    assert result.schema.names == odd.schema.names and result.count() == odd.count()
    texts = {r.doc_id: r.text for r in result.collect()}
    assert texts[0] is None and texts[1] == "" and texts[5] == "a\n" and texts[15] == ""
    assert line_dedup.without_repeats(empty).count() == 0


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_members(prints, max_bits):
    label = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_groups_match_all_pairs(spark, odd, max_bits):
    rng = random.Random(max_bits)
    texts = [r.text for r in odd.collect()]
    for _ in range(15):
        words = [rng.choice("abcdefghijklmn") * rng.randint(1, 3) for _ in range(150)]
        for _ in range(5):
            words[rng.randrange(150)] = "Changed"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.groups(docs, max_bits=max_bits).collect()}
    prints = {i: fingerprint(text) for i, text in enumerate(texts)}
    assert {doc: p for doc, (p, _) in got.items()} == prints
    assert {doc: c for doc, (_, c) in got.items()} == smallest_members(prints, max_bits)


def test_groups_of_odd_tables(odd, empty):
    assert simhash.groups(odd).count() == odd.count()
    assert simhash.groups(empty).count() == 0
    assert simhash.groups(odd.unionAll(odd)).where(F.col("doc_id") == 3).count() == 2
