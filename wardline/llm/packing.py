"""Packing of tokenised documents into training sequences of one length.

``pack`` encodes every document, cuts those longer than a sequence, and packs the pieces into as few
sequences as it finds.  Encoding runs once over whole texts; its small result (one row per piece) is
kept in the shared checkpoint folder.  How many pieces have each length, at most one number per
possible length, goes to ``bin_completion.plan_sequences``.  Its plan then serves all pieces: the
pieces of one length are numbered, and the plan says which numbers go to which sequence and place.

Defined results: NULL and empty texts are documents of one token, the closing one.  Repeated rows are
packed as often as they occur.  An empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.arrow_text import WordMap, slices, spaced_pieces, text_bytes
from wardline.llm.bin_completion import Plan, plan_sequences
from wardline.llm.word_bpe import byte_letters
from wardline.session import checkpoint_root, input_path

VOCABULARY_FILE = "byte_bpe_50k.json"
CLOSING_ID = 2

# How the vocabulary's byte-level pre-tokenizer parts a text.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_GROUP_ROWS = 50_000


@lru_cache(maxsize=1)
def piece_encoder(vocabulary: str) -> WordMap:
    """Maps pieces of text to packed token ids; a worker process keeps it for its next tasks."""
    with open(vocabulary, encoding="utf-8") as file:
        spec = json.load(file)
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    bytes_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    ranks = {bytes(map(bytes_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding(os.path.basename(vocabulary), pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    def ids(piece: str) -> list[int]:
        return encoding.encode(piece, allowed_special="all") if "<|" in piece else encoding.encode_ordinary(piece)

    return WordMap(lambda pieces: [array("I", ids(piece.decode())).tobytes() for piece in pieces])


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, key: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """The pieces of every document: ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its ids and the closing id.  One longer than ``capacity`` is cut into pieces of
    that length, of which the first may be shorter.  With ``keep_ids`` the ids come along as packed
    unsigned 32-bit integers.
    """
    closing = np.uint32(CLOSING_ID).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = piece_encoder(vocabulary)
        for batch in slices(batches, text):
            pieces, first = spaced_pieces(*text_bytes(batch.column(text)))
            data, offsets = to_ids(pieces)
            data, bounds = data.tobytes(), offsets[first]
            rows, numbers, starts, lengths, sums, ids = [], [], [], [], [], []
            for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                total, start, number = (b - a) // 4 + 1, 0, 0
                while start < total:
                    length = (total - start - 1) % capacity + 1
                    part = data[a + 4 * start : a + 4 * (start + length)]
                    if start + length == total:
                        part = data[a + 4 * start : b] + closing
                    for values, value in zip((rows, numbers, starts, lengths, sums), (row, number, start, length, zlib.crc32(part))):
                        values.append(value)
                    if keep_ids:
                        ids.append(part)
                    start, number = start + length, number + 1
            columns = [batch.column(key).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32())]
            columns += [pa.array(values, pa.int64()) for values in (starts, lengths, sums)]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.binary())] * keep_ids, names=names)

    names = [key, "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select(key, text).mapInArrow(run, schema + ", ids binary" * keep_ids)


def runs_by_length(plan: Plan) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, which numbered documents go where.

    The arrays hold, per run of numbers: its first number, the first sequence, how many documents of
    the length each of its sequences takes, and the offset of the first of them.
    """
    runs, used, sequence = defaultdict(list), Counter(), 0
    for lengths, times in plan:
        offset = 0
        for length, n in sorted(Counter(lengths).items(), reverse=True):
            runs[length].append((used[length], sequence, n, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return {length: tuple(np.array(column, dtype=np.int64) for column in zip(*found)) for length, found in runs.items()}


def place(pieces: DataFrame, plan: Plan) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that carry ``length`` and ``number``."""
    runs = runs_by_length(plan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy(zero_copy_only=False)
            numbers = batch.column("number").to_numpy(zero_copy_only=False)
            sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                first_number, first_sequence, each, first_offset = runs[int(length)]
                found = np.searchsorted(first_number, numbers[at], side="right") - 1
                inside = numbers[at] - first_number[found]
                sequence[at] = first_sequence[found] + inside // each[found]
                offset[at] = first_offset[found] + inside % each[found] * length
            kept = [batch.column(name) for name in names[:-2]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names=names)

    columns = [field for field in pieces.schema.fields if field.name != "number"]
    names = [field.name for field in columns] + ["sequence_id", "offset"]
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in columns)
    return pieces.mapInArrow(run, f"{schema}, sequence_id bigint, offset bigint")


def numbered(pieces: DataFrame, key: str) -> DataFrame:
    """Numbers the pieces of each length from 0, in groups small enough for one task each."""
    groups = pieces.count() // RANK_GROUP_ROWS + 1
    grouped = pieces.withColumn("rank_group", F.pmod(F.xxhash64(key, "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        grouped.groupBy("length", "rank_group")
        .count()
        .withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .drop("count")
    )
    inside = F.row_number().over(Window.partitionBy("length", "rank_group").orderBy(key, "piece")) - 1
    return (
        grouped.withColumn("inside", inside)
        .join(firsts, ["length", "rank_group"])
        .withColumn("number", F.col("first") + F.col("inside"))
        .select(*pieces.columns, "number")
    )


def pack(docs: DataFrame, vocabulary: str, capacity: int = 1024, key: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with the sequence it lies in and its offset there."""
    checkpoint_root(docs.sparkSession)
    pieces = token_pieces(docs, vocabulary, capacity, key, text, keep_ids).checkpoint()
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    return place(numbered(pieces, key), plan_sequences(counts, capacity))


def packed_sequences(spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(input_path(input_dir, "documents"))
    packed = pack(docs, os.path.join(folder, VOCABULARY_FILE))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
