"""Near copies by word shingles, found with banded MinHash and checked with odd sketches.

A document's set holds its distinct runs of ``SHINGLE_WORDS`` words, ASCII letters lower-cased.  Two documents
are linked if their sets overlap by ``SIMILARITY`` percent of their union, and groups follow links through any
number of steps.

Each set gives ``BANDS * ROWS`` MinHash samples.  Sets that agree in all samples of a band are candidates; two
sets at the limit share no band once in fifty million pairs.  The samples also toggle bits of a bitmap, the odd
sketch, and the set's other hashes those of a second one.  The number of bits in which two sketches differ
tells how far the sets are apart, which rules out most candidates.  The rest are compared in full.

Equal sets are one candidate.  Groups of near copies can be large, so the members of a band first meet only its
most central member, the one that shares its bands with most others: the original, wherever copies were made
from one.  Bands with the same central member are one family.  Only members that end in another group than the
central one then meet the others of their family, and a pair becomes a row only if its sketches allow a link.

Defined results: texts without words, and NULL, have an empty set and are linked with nothing.  Texts shorter
than a shingle have one, the whole sequence of words.  Rows with equal texts are in one group.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.arrow_text import slices, text_bytes, word_spans
from wardline.llm.line_dedup import identified
from wardline.llm.simhash import LOWER
from wardline.llm.stored import written
from wardline.llm.word_hashes import SequenceHashes, as_long, mixed, sequence_hashes
from wardline.operators.components import connected_components
from wardline.operators.skew import salted_join
from wardline.session import checkpoint_root, input_path

SHINGLE_WORDS = 3
SIMILARITY = 85
BANDS, ROWS = 24, 4
SAMPLES = BANDS * ROWS
SAMPLE_BITS, SET_BITS = 256, 512
FACTORS, OFFSETS = np.random.default_rng(7).integers(0, 1 << 32, (2, SAMPLES, 1), dtype=np.uint32)
AT_ONCE = 4096


def shingle_set(hashes: SequenceHashes, first: int, last: int, words: int) -> np.ndarray:
    """Hashes of the distinct shingles of the words from ``first`` up to ``last``, sorted."""
    if first == last:
        return np.zeros(0, np.uint64)
    starts = np.arange(first, max(last - words, first) + 1)
    return np.unique(hashes.run(starts, np.minimum(starts + words, last)))


def samples(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of ``SAMPLES`` hash functions over a set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(values), AT_ONCE):
        part = (values[at : at + AT_ONCE] ^ OFFSETS) * (FACTORS | np.uint32(1))
        np.minimum(least, part.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band of each row of samples."""
    parts = least.reshape(len(least), BANDS, ROWS).astype(np.uint64)
    keys = np.zeros(parts.shape[:2], dtype=np.uint64)
    for row in range(ROWS):
        keys = mixed((keys ^ parts[:, :, row]).ravel(), row).reshape(keys.shape)
    return mixed((keys + np.arange(BANDS, dtype=np.uint64)).ravel(), ROWS).reshape(keys.shape)


def odd_sketches(values: np.ndarray, owners: np.ndarray, count: int, bits: int) -> np.ndarray:
    """A bitmap for each of ``count`` owners, in which each of its values toggles one bit."""
    slot = (mixed(values, 9) % np.uint64(bits)).astype(np.int64) + owners * bits
    odd = np.bincount(slot, minlength=count * bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64).reshape(count, bits // 64)


def differing_bits(elements: Column, bits: int) -> Column:
    """Bits in which two odd sketches of ``bits`` bits differ at most, but for odds below one in a million,
    if that many elements differ: never more than the elements themselves."""
    expected = bits / 2 * (1 - F.exp(-2 * elements / bits))
    return F.least(elements, expected + 5 * F.sqrt(expected))


def may_be_linked(a: str, b: str) -> Column:
    """Whether the sketches of two sets allow them to be as similar as a link asks."""
    share = 1 - SIMILARITY / 100
    samples_apart = 2 * (SAMPLES * share + 6 * (SAMPLES * share * (1 - share)) ** 0.5)
    shingles_apart = (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")) * share / (2 - share)
    longs = [F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range((SAMPLE_BITS + SET_BITS) // 64)]
    split = SAMPLE_BITS // 64
    by_samples = sum(longs[1:split], longs[0]) <= differing_bits(F.lit(samples_apart), SAMPLE_BITS)
    return by_samples & (sum(longs[split + 1 :], longs[split]) <= differing_bits(shingles_apart, SET_BITS))


def rows_of(values: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), as_long(values.ravel()))


def signatures(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns ``key`` and ``doc`` with the size of the set, a name for it (``node``), its band keys and sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            data = LOWER[data]
            starts, ends, bounds = word_spans(data, offsets)
            hashes = sequence_hashes(data, starts, ends)[0]
            sets = [shingle_set(hashes, a, b, words) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            least = np.stack([samples(found) for found in sets])
            names = [b"".join(int(mixed(found, salt).sum(dtype=np.uint64)).to_bytes(8, "big") for salt in (1, 2)) for found in sets]
            columns = [batch.column("key"), batch.column("doc"), pa.array([len(found) for found in sets], pa.int64()), pa.array(names, pa.binary())]
            numbered = least + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))
            by_samples = odd_sketches(numbered.ravel(), np.repeat(np.arange(len(least)), SAMPLES), len(least), SAMPLE_BITS)
            by_set = odd_sketches(np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets))), len(sets), SET_BITS)
            columns += [rows_of(band_keys(least)), rows_of(np.concatenate([by_samples, by_set], axis=1))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "doc", "n_shingles", "node", "bands", "sketch"])

    kinds = f"key {docs.schema['key'].dataType.simpleString()}, doc {docs.schema['doc'].dataType.simpleString()}"
    return docs.select("key", "doc", "text").mapInArrow(run, f"{kinds}, n_shingles bigint, node binary, bands array<bigint>, sketch array<bigint>")


def full_sets(docs: DataFrame, wanted: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """The shingles of each ``node`` of ``wanted``, from the text of its ``doc``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            data = LOWER[data]
            starts, ends, bounds = word_spans(data, offsets)
            hashes = sequence_hashes(data, starts, ends)[0]
            sets = [shingle_set(hashes, a, b, words) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            edges = pa.array(np.concatenate([[0], np.cumsum(list(map(len, sets)))]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.ListArray.from_arrays(edges, as_long(np.concatenate(sets)))], names=["node", "shingles"])

    texts = docs.select("doc", "text").join(wanted.select("doc", "node"), "doc").dropDuplicates(["node"])
    return texts.select("node", "text").mapInArrow(run, "node binary, shingles array<bigint>")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``node``, ``hub`` whose full sets are similar enough."""
    hubs = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("others"))
    both = salted_join(pairs.join(sets, "node"), hubs, "hub")
    shared = F.size(F.array_intersect("shingles", "others"))
    return both.where(100 * shared >= SIMILARITY * (F.size("shingles") + F.size("others") - shared)).select("node", "hub")


def grouped(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with its ``component``."""
    return connected_components(links.select(F.explode(F.array("node", "hub")).alias("node"), "hub"))


def described(nodes: DataFrame, sets: DataFrame, name: str) -> DataFrame:
    """``nodes`` with the size and sketch of the set in column ``name``."""
    found = sets.select(F.col("node").alias(name), F.struct("n_shingles", "sketch").alias(f"{name}_set"))
    return nodes.join(found, name)


def linked_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Each distinct set that is linked with another, with the ``component`` they are in."""
    entries = sets.select("node", F.explode("bands").alias("band"))
    shared = written(entries.groupBy("band").agg(F.count("*").alias("members")).where("members > 1"), "shared_bands")
    entries = written(entries.join(shared, "band"), "band_members")
    central = entries.groupBy("node").agg(F.sum("members").alias("weight"))
    full = written(full_sets(docs, sets.join(central, "node", "left_semi")), "full_sets")
    hubs = entries.join(central, "node").groupBy("band").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    families = written(entries.join(written(hubs, "central_members"), "band").select("hub", "node").distinct(), "families")
    star = described(described(families.where("node != hub"), sets, "node"), sets, "hub").where(may_be_linked("node_set", "hub_set"))
    links = written(confirmed(star.select("node", "hub"), full), "central_links")

    placed = families.join(grouped(links), "node", "left").select("hub", "node", F.coalesce("component", "node").alias("component"))
    middle = placed.where("node = hub").select("hub", F.col("component").alias("middle"))
    placed = written(placed.join(middle, "hub"), "placed_members")
    unsettled = placed.where("component != middle").select("hub").distinct()
    members = written(described(placed.join(written(unsettled, "unsettled"), "hub", "left_semi"), sets, "node"), "unsettled_families")
    seeking = members.where("component != middle").select("hub", F.struct(*members.columns).alias("a"))
    met = salted_join(seeking, members.select("hub", F.struct(*members.columns).alias("b")), "hub")
    once = (F.col("b.component") == F.col("b.middle")) | (F.col("a.node") < F.col("b.node"))
    met = met.where((F.col("a.component") != F.col("b.component")) & once & may_be_linked("a.node_set", "b.node_set"))
    pairs = written(met.select("a.node", F.col("b.node").alias("hub")).distinct(), "remaining_pairs")
    return grouped(links.unionByName(confirmed(pairs, full)))


def groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of every row with the size of its set and ``component_id``, the smallest key of its group."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), identified(key, text).alias("doc"), F.col(text).alias("text"))
    marked = written(signatures(rows), "signatures")
    same = (F.any_value(name).alias(name) for name in ("n_shingles", "bands", "sketch"))
    sets = marked.where("n_shingles > 0").groupBy("node").agg(F.min("doc").alias("doc"), F.min("key").alias("first_key"), *same)
    sets = written(sets, "distinct_sets")
    named = sets.select("node", "first_key").join(linked_sets(rows, sets), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_key").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component_id")
    found = salted_join(marked.select("key", "node", "n_shingles"), named, "node", "left")
    return found.select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Set size and group of every document, and whether it is the one of its group to keep."""
    found = groups(spark.read.parquet(input_path(input_dir, "documents")))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
