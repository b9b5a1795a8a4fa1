"""Hashes of words and of runs of words, computed by array operations for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORDS_AT_ONCE = 200_000
BYTE_BASE = 0xC2B2AE3D27D4EB4F
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def mixed(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Well-spread 64-bit values that also depend on ``salt``."""
    x = values + (np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class SequenceHashes:
    """Hashes of any run of words, and of such a run without one of its words, in constant time.

    A run hashes to the sum of its words' hashes times rising powers of an odd base, modulo 2**64.
    """

    def __init__(self, words: np.ndarray, base: int):
        words = mixed(words, base % 1000)
        self.inverse = np.uint64(pow(base, -1, 1 << 64))
        powers = np.full(len(words) + 1, np.uint64(base))
        back = np.full(len(words) + 1, self.inverse)
        powers[0] = back[0] = 1
        self.back = np.multiply.accumulate(back)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.multiply.accumulate(powers)[:-1], dtype=np.uint64)])

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start], end - start)

    def without(self, start: np.ndarray, end: np.ndarray, deleted: np.ndarray) -> np.ndarray:
        left = self.sums[deleted] - self.sums[start]
        right = (self.sums[end] - self.sums[deleted + 1]) * self.inverse
        return mixed((left + right) * self.back[start], end - start - 1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each word, computed for some hundred thousand words at a time."""
    parts = [np.zeros(0, np.uint64)]
    for at in range(0, len(starts), WORDS_AT_ONCE):
        start, end = starts[at : at + WORDS_AT_ONCE], ends[at : at + WORDS_AT_ONCE]
        length = end - start
        first = np.cumsum(length) - length
        place = np.arange(length.sum()) - np.repeat(first, length)
        values = data[place + np.repeat(start, length)].astype(np.uint64) + np.uint64(1)
        powers = np.full(int(length.max()), np.uint64(BYTE_BASE))
        powers[0] = 1
        parts.append(mixed(np.add.reduceat(values * np.multiply.accumulate(powers)[place], first), length))
    return np.concatenate(parts)


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit values as the signed ones that Spark has."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def sequence_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[SequenceHashes]:
    """Two independent hashes of runs of words."""
    words = word_hashes(data, starts, ends)
    return [SequenceHashes(words, base) for base in BASES]
