"""The corpus pipeline on small documents made up for the test."""

from odd_documents import prose

import corpus_pipeline


def through(spark, docs, scratch, name):
    rows = {"input": docs.collect()}
    for stage, function in corpus_pipeline.STAGES:
        function(spark, docs, "").write.parquet(f"{scratch}/{name}/{stage}")
        columns, docs = docs.columns, spark.read.parquet(f"{scratch}/{name}/{stage}")
        assert stage == "packing" or docs.columns == columns
        rows[stage] = docs.collect()
    return rows


def test_stages(spark, odd, scratch):
    shared = prose(77, 30)
    near = prose(40, 300).split()
    texts = [prose(31, 90) + " mail ann.lee@example.com now", prose(31, 90) + " mail ann.lee@example.com now"]
    texts += [f"{prose(32, 60)}\n{shared}", f"{prose(33, 60)}\n{shared}", " ".join(near), " ".join([*near[:150], "new", "words", *near[150:]])]
    made_up = [(100 + i, text, "en", "s1", len(text), 1, 2, "x", 3, None) for i, text in enumerate(texts)]
    rows = through(spark, odd.unionAll(spark.createDataFrame(made_up, odd.schema)), scratch, "run")
    ids = {stage: [r.doc_id for r in found] for stage, found in rows.items()}
    assert set(range(100, 106)) <= set(ids["quality_rules"]) and not {0, 1, 2, 3} & set(ids["quality_rules"])
    lines = {r.doc_id: r for r in rows["line_dedup"]}
    assert 101 not in lines and lines[103].text == prose(33, 60) and lines[103].n_chars == len(lines[103].text)
    assert 104 in ids["near_dedup"] and len(ids["near_dedup"]) == len(set(ids["near_dedup"]))
    assert {r.doc_id: r.text for r in rows["personal_data"]}[100].endswith("mail <EMAIL> now")
    assert set(ids["packing"]) == set(ids["personal_data"])


def test_empty_table(spark, empty, scratch):
    assert not any(through(spark, empty, scratch, "empty").values())


def test_copies_of_a_row_leave_one(spark, odd):
    twice = odd.where("doc_id = 9").unionAll(odd.where("doc_id = 9"))
    assert corpus_pipeline.drop_near_duplicates(spark, twice, "").count() == 1
