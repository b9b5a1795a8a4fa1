"""Counts that describe a text: words, characters, symbols, repeated lines and repeated windows of words.

Words are runs of characters other than ASCII white space.  NULL counts as the empty text, whose counts
are all zero but for its one line.  Whole texts are read, in Arrow batches and without a loop over rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.llm.arrow_text import IS_SPACE, line_spans, slices, span_codes, text_bytes, word_spans

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
DIGITS = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
MARKS = np.isin(np.arange(256), list(b".,;:!?"))
FOLLOWS = np.arange(256) & 0xC0 == 0x80  # bytes inside a character outside ASCII

STATS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_marks",
)


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each bound and the next."""
    sums = np.concatenate([[0], np.cumsum(flags)])[bounds]
    return np.diff(sums)


def repeats(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, whether its key occurs again in the same text, and whether it occurred before.

    ``owners`` must not decrease.
    """
    order = np.argsort(keys, kind="stable")
    same = (keys[order][1:] == keys[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    shared, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return shared, later


def window_keys(codes: np.ndarray, bound: int) -> np.ndarray:
    """A number for each window of three codes, equal exactly for equal windows."""
    if bound >= 1 << 20:
        pairs = np.unique(codes[:-1] * bound + codes[1:], return_inverse=True)[1]
        return pairs[:-1] * bound + codes[2:]
    return (codes[:-2] * bound + codes[1:-1]) * bound + codes[2:]


def text_counts(column: pa.Array) -> list[np.ndarray]:
    """The counts named in ``STATS`` for each text of a column."""
    data, offsets = text_bytes(column)
    texts = np.arange(len(offsets) - 1)
    starts, ends, first = word_spans(data, offsets)
    codes, bound = span_codes(data, starts, ends)
    owners = np.repeat(texts, np.diff(first))
    repeated = np.zeros(len(codes), dtype=bool)
    if len(codes) >= 3:
        inside = np.flatnonzero(owners[:-2] == owners[2:])
        found = inside[repeats(window_keys(codes, bound)[inside], owners[inside])[0]]
        for shift in range(3):
            repeated[found + shift] = True
    line_starts, line_ends, line_owners = line_spans(data, offsets)
    solid = np.concatenate([[0], np.cumsum(~IS_SPACE[data])])
    wordy = solid[line_ends] > solid[line_starts]
    line_codes = span_codes(data, line_starts, line_ends)[0]
    seen_before = repeats(line_codes[wordy], line_owners[wordy])[1]
    return [
        np.diff(first),
        per_text(~IS_SPACE[data] & ~FOLLOWS[data], offsets),
        per_text(SYMBOLS[data], offsets),
        np.bincount(line_owners[wordy][seen_before], minlength=len(texts)),
        per_text(repeated, first),
        np.bincount(line_owners, minlength=len(texts)),
        np.diff(first) - per_text(repeats(codes, owners)[1], first),
        *(per_text(kind[data], offsets) for kind in (CAPITALS, DIGITS, MARKS)),
    ]


def text_stats(docs: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of ``docs`` with the counts of ``text`` in its place."""
    others = [field for field in docs.schema.fields if field.name != text]
    names = [field.name for field in others] + list(STATS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            counts = [pa.array(c.astype(np.int64)) for c in text_counts(batch.column(text))]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in others] + counts, names=names)

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in others]
    return docs.mapInArrow(run, ", ".join(kept + [f"{name} bigint" for name in STATS]))
