"""Personal data spans against Python's regular expressions.  All values are made up for the tests."""

import random
import re

from wardline.llm import personal_data


def luhn(value):
    digits = [int(c) for c in value if c.isdigit()]
    doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
    return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= sum(c.isdigit() for c in v) <= 15),
}
PARTS = ["a@b.c", "._d@e.f", "1.2.3.4", ".5.6.7.8", "256.1.1.1", "+1 (555) 010-9999", "4405240589021364", "4405 2405-8902 1364"]
PARTS += ["é", "😀", " ", "\n", "@", ".", "-", "+", "12", "000001.2.3.4", "x%y@z-.com", "(", "9"]


def spans(text):
    return [(kind, m.start(), m.end()) for kind, (pattern, holds) in PLAIN.items() for m in re.finditer(pattern, text or "") if holds(m[0])]


def test_spans_match_plain_python(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12))) for _ in range(1500)]
    texts += [None, "", "x@y" + ".a" * 20_000, "a@b.c " * 1700, "1." * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = personal_data.find(docs, kinds=personal_data.BASE_KINDS).collect()
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found} == {i: spans(text) for i, text in enumerate(texts)}


def test_long_runs_take_linear_time(spark):
    texts = ["1" * 300_000, "a" * 300_000 + "@", "+" + "1 " * 100_000, "A1" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [r.spans for r in personal_data.find(docs).collect() if r.doc_id < 3] == [[], [], []]


def test_checksums_and_context(spark):
    texts = [
        "pay to GB82 WEST 1234 5698 7654 32, please",
        "pay to GB82 WEST 1234 5698 7654 33, please",
        'token = "a1b2c3d4e5f6a7b8c9d0"',
        "commit a1b2c3d4e5f6a7b8c9d0 is fine",
        "social security 123-45-6789",
        "part number 123-45-6789",
        "login anna, password: hunter2!x and go",
        "Password='ab c' passphrase = z",
        "a password for everyone",
    ]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id bigint, text string, spans string")
    assert [[s.kind for s in r.spans] for r in personal_data.find(docs).orderBy("doc_id").collect()] == [["iban"], [], ["secret"], [], ["identity"], [], ["password"], ["password"] * 2, []]
    masked = [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()]
    assert masked == ["pay to <IBAN>, please", texts[1], 'token = "<SECRET>"', texts[3], "social security <IDENTITY>", texts[5]] + [
        "login anna, password: <PASSWORD> and go",
        "Password='<PASSWORD> c' passphrase = <PASSWORD>",
        texts[8],
    ]


def test_odd_tables(odd, empty):
    assert personal_data.find(odd).count() == odd.count() and personal_data.find(empty).count() == 0
    masked = personal_data.redact(odd)
    assert masked.schema.names == odd.schema.names and masked.exceptAll(odd).count() == 0
