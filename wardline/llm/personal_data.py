"""Personal data in texts: found by patterns, confirmed by checksums, weighed by nearby words.

A pattern proposes spans of a kind.  A check on the value confirms them: Luhn for card numbers, mod 97
for bank accounts, ranges and digit counts for addresses and phones.  Each kind has a score, to which a
telling word within a few dozen characters adds; spans that reach ``THRESHOLD`` are kept.  E-mail
addresses, IP addresses, cards and phones reach it by their check alone, while keys and identity numbers, which look
like much else, also need the word.  A password is whatever follows that word and a colon or equals sign.

Patterns take possessive runs that start where a run of characters starts, so that time stays
proportional to the text even where it has no white space.  Everything is a built-in expression.

Defined results: NULL and empty texts have no spans.  Positions count code points, the end is
exclusive, and spans of one kind don't overlap.  Rows and columns are kept, repeated rows too.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import input_path

THRESHOLD = 0.5
CONTEXT_SCORE = 0.4
CHARS_BEFORE, CHARS_AFTER = 40, 20
SUMMED_AT_ONCE = 500


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Luhn checksum over the digits of a number of 16 to 19 digits."""
    from_right = F.reverse(F.split(digits(value), ""))
    summed = F.aggregate(
        F.transform(from_right, lambda d, i: d.cast("int") * (1 + i % 2)), F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)
    )
    return F.length(digits(value)).between(16, 19) & (summed % 10 == 0)


def passes_mod_97(value: Column) -> Column:
    """Account number whose digits, with letters as 10 to 35 and its head moved to the end, leave 1."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97).cast("int")

    return F.length(plain).between(15, 34) & (F.aggregate(F.split(moved, ""), F.lit(0), step) == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``hint`` is a quick pattern that every text holding it matches."""

    name: str
    pattern: str
    hint: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


BASE_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
        0.9,
        r"(?i)mail|contact|write to",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]",
        lambda value: value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}"),
        0.6,
        r"(?i)\bip\b|address|host|server",
    ),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "[0-9][ -]?[0-9]", passes_luhn, 0.6, r"(?i)card|visa|credit|payment"),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: F.length(digits(value)).between(8, 15),
        0.6,
        r"(?i)phone|tel|call|mobile|fax",
    ),
)
ADDED_KINDS = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        "[A-Z]{2}[0-9]{2}",
        passes_mod_97,
        0.6,
        r"(?i)iban|account|bank",
    ),
    Kind(
        "identity",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "[0-9]-[0-9]{2}-[0-9]",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.3,
        r"(?i)ssn|social security|identity|taxpayer",
    ),
    Kind(
        "secret",
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+",
        r"(?i)passw|token|secret|key",
        lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
        0.3,
        r"(?i)(?:password|passwd|token|secret|api.?key|access.?key)[\"']?\s*[:=]\s*[\"']?$",
    ),
    # all that follows a telling word and a colon or equals sign, up to white space or a quote
    Kind(
        "password",
        r"(?<=(?i:passw(?:or)?d|passphrase)[\"']?[ \t]{0,2}[:=][ \t]{0,2}[\"']?)(?!<[A-Z]+>)[^\s\"']++",
        r"(?i)passw|passphrase",
        lambda value: F.lit(True),
        0.6,
        r"(?i)login|user",
    ),
)
KINDS = BASE_KINDS + ADDED_KINDS


def gaps(text: Column, kind: Kind) -> Column:
    """What lies between the proposed spans, one more than there are spans."""
    return F.when(text.rlike(kind.hint), F.split(text, kind.pattern, -1)).otherwise(F.array(text))


def values(text: Column, kind: Kind) -> Column:
    """The proposed spans' text."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(text.rlike(kind.hint), found).otherwise(F.array().cast("array<string>"))


def score(kind: Kind, value: Column, before: Column, after: Column) -> Column:
    """Score of a proposed span; 0 where its check fails."""
    near = F.right(before, F.lit(CHARS_BEFORE)).rlike(kind.context) | F.left(after, F.lit(CHARS_AFTER)).rlike(kind.context)
    return F.when(kind.confirmed(value), F.lit(kind.score) + F.when(near, CONTEXT_SCORE).otherwise(0.0)).otherwise(0.0)


def running_totals(lengths: Column) -> Column:
    """Sum of all entries before each entry, and of all entries at the end, summed in short parts."""

    def totals(numbers: Column) -> Column:
        start = F.array(F.lit(0).cast("bigint"))
        return F.aggregate(numbers, start, lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))

    parts = F.transform(
        F.sequence(F.lit(0), F.floor(F.size(lengths) / SUMMED_AT_ONCE).cast("int")),
        lambda i: totals(F.slice(lengths, i * SUMMED_AT_ONCE + 1, SUMMED_AT_ONCE)),
    )
    firsts = totals(F.transform(parts, lambda part: F.element_at(part, -1)))
    return F.flatten(
        F.zip_with(
            parts,
            F.slice(firsts, 1, F.size(parts)),
            lambda part, first: F.transform(F.slice(part, 1, F.size(part) - 1), lambda n: n + first),
        )
    )


def confirmed_spans(kind: Kind) -> Column:
    """Spans of a kind that reach the threshold, from the columns that ``find`` prepares."""
    between, places = F.col(f"gaps_{kind.name}"), F.col(f"places_{kind.name}")

    def span(value: Column, i: Column) -> Column:
        start = F.get(places, 2 * i + 1)
        weighed = score(kind, value, F.get(between, i), F.get(between, i + 1))
        return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), weighed.alias("score"))

    return F.filter(F.transform(f"values_{kind.name}", span), lambda s: s["score"] >= THRESHOLD)


def find(docs: DataFrame, key: str = "doc_id", text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """The key of every row with ``spans``: kind, start, end and score, by kind and then start."""
    found = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = found.select("key", *(part for k in kinds for part in (gaps(F.col("text"), k).alias(f"gaps_{k.name}"), values(F.col("text"), k).alias(f"values_{k.name}"))))
    starts = {}
    for kind in kinds:
        between, matched = F.col(f"gaps_{kind.name}"), F.col(f"values_{kind.name}")
        lengths = F.flatten(F.zip_with(between, matched, lambda gap, value: F.array(F.length(gap), F.coalesce(F.length(value), F.lit(0)))))
        starts[f"places_{kind.name}"] = F.when(F.size(matched) > 0, running_totals(lengths.cast("array<bigint>")))
    found = found.withColumns(starts)
    spans = [confirmed_spans(kind) for kind in kinds]
    return found.select(F.col("key").alias(key), F.concat(*spans).alias("spans"))


def masked(parts: Column, kind: Kind) -> Column:
    """The text of ``parts``, its gaps and proposed spans, with confirmed spans replaced."""
    between = parts["gaps"]

    def rebuilt(value: Column, i: Column) -> Column:
        kept = score(kind, value, F.get(between, i), F.get(between, i + 1)) < THRESHOLD
        return F.concat(F.get(between, i), F.when(kept, value).otherwise(f"<{kind.name.upper()}>"))

    return F.concat(F.array_join(F.transform(parts["values"], rebuilt), ""), F.element_at(between, -1))


def masked_each(parts: Column, kind: Kind) -> Column:
    return F.transform(parts, lambda p: masked(p, kind))


def redact(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """All rows and columns, with each span of personal data replaced by its kind in angle brackets."""
    for kind in kinds:
        content = F.col(text)
        parts = F.array(F.struct(gaps(content, kind).alias("gaps"), values(content, kind).alias("values")))
        replaced = F.get(masked_each(parts, kind), F.lit(0))
        docs = docs.withColumn(text, F.when(content.rlike(kind.hint), replaced).otherwise(content))
    return docs


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(name: str) -> Column:
    return F.size(F.filter("spans.kind", lambda kind: kind == name))


def document_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Personal data found in every document: counts, a digest of the common kinds, and all spans."""
    found = find(spark.read.parquet(input_path(input_dir, "documents")))
    names = [kind.name for kind in BASE_KINDS]
    counts = [count_kind(name).cast("bigint").alias(f"n_{name}") for name in names]
    base = F.filter("spans", lambda s: s["kind"].isin(names))
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
