"""Encoding and decoding of texts with a word-level byte-pair vocabulary.

``encode_decode`` gives every document its token ids and the text those ids decode to.  Each distinct
word is merged once per task with a contiguous rank array: the word's part boundaries lie in one list
with the merge rank of each adjacent pair, the smallest rank is found by scanning, its boundary is
deleted, and only the neighbouring ranks are computed anew.  For words of ordinary length a scan of so
short a list costs less than a heap; runs of more than ``SHORT_WORD`` letters without a break use one.

Defined results: a NULL or empty text, and one of white space alone, has no ids and decodes to the
empty text.  Rows keep their identifiers and repeated rows come back repeated.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.arrow_text import CACHED_WORDS, WordMap, slices, spaced_pieces, text_bytes
from wardline.session import input_path

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
SHORT_WORD = 200
NO_RANK = 1 << 60

# The pieces that a lower-case text falls into before merging, as the vocabulary's file states them.
ASCII_SPACE = regex.compile(r"[\t-\r ]+")
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    return [chr(shifted.get(b, b)) for b in range(256)]


class WordBpe:
    """A word-level byte-pair vocabulary read from a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: token for token, i in [*self.ids.items(), *self.special.items()]}
        self.letters = byte_letters()
        self.merge = lru_cache(CACHED_WORDS)(self.merge)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def merge(self, word: str) -> list[int]:
        """Token ids of one piece, given in byte letters."""
        parts = [*word[:-1], word[-1] + WORD_END]
        parts = self.merge_short(parts) if len(parts) <= SHORT_WORD else self.merge_long(parts)
        return [self.ids[part] for part in parts if part in self.ids]

    def merge_short(self, parts: list[str]) -> list[str]:
        """Parts of a word after all merges, by scanning the ranks of adjacent parts."""
        rank = self.ranks.get
        ranks = [rank(pair, NO_RANK) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NO_RANK:
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NO_RANK)
            if i > 0:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NO_RANK)
        return parts

    def merge_long(self, parts: list[str]) -> list[str]:
        """The same for a word so long that scans would take time with the square of its length."""
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        waiting: list[tuple[int, int, str, str]] = []

        def propose(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                pair = (parts[i], parts[after[i]])
                if pair in self.ranks:
                    heappush(waiting, (self.ranks[pair], i, *pair))

        for i in range(len(parts)):
            propose(i)
        while waiting:
            _, i, left, right = heappop(waiting)
            if parts[i] != left or after[i] == len(parts) or parts[after[i]] != right:
                continue  # one of the parts has been merged since
            gone = after[i]
            parts[i], parts[gone], after[i] = left + right, "", after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            propose(before[i])
            propose(i)
        return [part for part in parts if part]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of a word, or of any piece of text cut where no token can cross."""
        ids: list[int] = []
        for section in self.special_pattern.split(word) if "<|" in word else (word,):
            if section in self.special:
                ids.append(self.special[section])
                continue
            # Lower case letter by letter: a final sigma is not treated apart.
            section = unicodedata.normalize("NFC", section).replace("Σ", "σ").lower()
            for piece in PIECES.findall(section):
                ids += self.merge("".join(map(self.letters.__getitem__, piece.encode())))
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a whole text."""
        return [i for word in ASCII_SPACE.split(text or "") for i in self.encode_word(word)]

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, joined by spaces; the vocabulary declares no other decoder."""
        return " ".join(self.tokens[i] for i in ids)


def packed_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> tuple[WordMap, WordMap]:
    """Maps words to packed ids and to decoded text; a worker process keeps both for its next tasks."""
    bpe = WordBpe(vocabulary)
    to_ids = WordMap(lambda words: [packed_ids(bpe.encode_word(word.decode())) for word in words])

    def decoded(words: list[bytes]) -> list[bytes]:
        return ["".join(bpe.tokens[i] + " " for i in np.frombuffer(ids, "<u4").tolist()).encode() for ids in to_ids.replacements(words)]

    return to_ids, WordMap(decoded)


def encode_decode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", digests: bool = False) -> DataFrame:
    """The key of every row with ``ids`` (packed 32-bit) and ``decoded`` (text), read from ``text``.

    With ``digests`` the SHA-256 digests of both are returned in their place, which spares moving
    the ids where only a comparison is wanted: ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.
    ``vocabulary`` is the path of the tokenizer file on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, to_text = word_encoder(vocabulary)
        for batch in slices(batches, text):
            pieces, first = spaced_pieces(*text_bytes(batch.column(text)))
            ids, id_ends = to_ids(pieces)
            decoded, decoded_ends = to_text(pieces)
            id_bounds, text_bounds = id_ends[first], decoded_ends[first]
            rows_ids = [ids[a:b] for a, b in zip(id_bounds[:-1], id_bounds[1:])]
            rows_text = [decoded[a : max(a, b - 1)] for a, b in zip(text_bounds[:-1], text_bounds[1:])]
            columns = [batch.column(key), pa.array(np.diff(id_bounds) // 4)]
            if digests:
                columns += [pa.array([hashlib.sha256(row).hexdigest() for row in rows]) for rows in (rows_ids, rows_text)]
            else:
                columns += [pa.array([row.tobytes() for row in rows_ids]), pa.array([row.tobytes().decode() for row in rows_text])]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [key, "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    kinds = ("string", "string") if digests else ("binary", "string")
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_tokens bigint, {names[2]} {kinds[0]}, {names[3]} {kinds[1]}"
    return docs.select(key, text).mapInArrow(run, schema)


def token_digests(spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document with digests of its ids and of the text they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(input_path(input_dir, "documents"))
    return encode_decode(docs, os.path.join(folder, VOCABULARY_FILE), digests=True).select(
        "doc_id", F.col("n_tokens"), "ids_sha256", "decoded_sha256"
    )
