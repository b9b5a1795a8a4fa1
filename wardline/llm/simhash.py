"""Near duplicates by SimHash fingerprints, found with multi-index hashing.

A fingerprint has 64 bits, each the majority of that bit in the hashes of the text's word shingles.  Two
documents are linked if their fingerprints differ in at most a few bits, and groups follow such links
through any number of steps.

To find links, fingerprints are cut into two segments.  If two differ in at most ``d`` bits, they differ
in at most ``d // 2`` bits in the first segment, or at most ``d - d // 2 - 1`` in the second.  So each
fingerprint looks up, in a table per segment, every value within such a small Hamming ball of its own
segment; the full distance of what it finds is then checked.  Equal fingerprints are looked up once,
so copies cost nothing more, and no list of members is ever gathered in one place.

Defined results: NULL texts and texts without words have fingerprint zero and are linked like any other.
Texts shorter than a shingle have one shingle, the whole sequence of words.  Rows with equal identifiers
are in one group if their texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.arrow_text import slices, text_bytes
from wardline.operators.components import connected_components
from wardline.operators.skew import salted_join
from wardline.session import checkpoint_root, input_path

HASH_SEED = 42
SEGMENT_BITS = 32
SHINGLE_WORDS = 3
MAX_BITS = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64 bits, each set if it is set in over half of the text's shingle hashes."""
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    digests = b"".join([xxhash.xxh64_digest(joined[a:b], HASH_SEED) for a, b in spans])
    bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of every row with the ``fingerprint`` of its text as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            data, offsets = text_bytes(batch.column(text))
            lowered = LOWER[data].tobytes()
            found = [fingerprint(lowered[a:b], shingle_words) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            prints = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(key), prints], names=[key, "fingerprint"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, fingerprint bigint")


def ball(radius: int) -> list[int]:
    """All segment values with at most ``radius`` bits set."""
    return [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(SEGMENT_BITS), n)]


def segment_keys(fingerprint: Column, segment: int, masks: list[int]) -> Column:
    """Table entries of one segment of a fingerprint, with each of the masks applied."""
    value = F.shiftrightunsigned(fingerprint, SEGMENT_BITS * segment).bitwiseAND((1 << SEGMENT_BITS) - 1)
    value = value + (segment << SEGMENT_BITS)
    return F.transform(F.array(*map(F.lit, masks)), lambda mask: value.bitwiseXOR(mask.cast("bigint")))


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``max_bits`` bits."""
    radii = [max_bits // 2, max_bits - max_bits // 2 - 1]
    balls = [ball(radius) if radius >= 0 else [] for radius in radii]
    fingerprint = F.col("fingerprint")
    looked_up = F.concat(*(segment_keys(fingerprint, i, masks) for i, masks in enumerate(balls) if masks))
    stored = F.concat(*(segment_keys(fingerprint, i, [0]) for i, masks in enumerate(balls) if masks))
    queries = prints.select(fingerprint.alias("a"), F.explode(looked_up).alias("entry"))
    table = prints.select(fingerprint.alias("b"), F.explode(stored).alias("entry"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return queries.join(table, (queries["entry"] == table["entry"]) & near).select("a", "b").distinct()


def groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of every row with its ``fingerprint`` and ``component_id``, the smallest key of its group."""
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), shingle_words, "key").checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("key").alias("first_key")).checkpoint()
    found = links(prints, max_bits)
    edges = found.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("hub"))
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    named = prints.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_key").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id")
    return salted_join(marked, named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = groups(spark.read.parquet(input_path(input_dir, "documents")))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
