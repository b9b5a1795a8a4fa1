"""Texts of Arrow batches as byte arrays, cut into words and lines without a loop over rows.

The functions here serve the operators that read whole texts inside ``mapInArrow``.  A batch is taken
in slices of a few megabytes, so that memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4_000_000
CACHED_WORDS = 200_000

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a column and the offsets of each text in them; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold about ``SLICE_BYTES`` of text each, and one row at least."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes other than ASCII white space, and each text's first word.

    The third array has one entry more than there are texts: text ``i`` has the words from entry
    ``i`` up to entry ``i + 1``.
    """
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = ~IS_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | cut))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the lines between line feeds, and the text of each line."""
    feeds = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], feeds + 1])
    ends = np.concatenate([feeds, offsets[1:]])
    owner_of_feed = np.searchsorted(offsets, feeds, side="right") - 1
    owners = np.concatenate([np.arange(len(offsets) - 1), owner_of_feed])
    order = np.lexsort((starts, owners))
    owners = owners[order]
    end_owners = np.concatenate([owner_of_feed, np.arange(len(offsets) - 1)])
    return starts[order], ends[np.lexsort((ends, end_owners))], owners


def spans_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
    """The spans as byte strings at the even places, with what lies between them at the odd ones."""
    if len(starts) == 0:
        return pa.array([], type=pa.large_binary())
    edges = np.empty(2 * len(starts), dtype=np.int64)
    edges[::2], edges[1::2] = starts, ends
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))]
    )


def span_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, int]:
    """A number for each span, equal exactly where the bytes are equal, and a bound of the numbers."""
    if len(starts) == 0:
        return np.zeros(0, dtype=np.int64), 1
    coded = spans_array(data, starts, ends).dictionary_encode()
    return coded.indices.to_numpy()[::2].astype(np.int64), len(coded.dictionary)


class WordMap:
    """Replaces each piece of a text by bytes that depend on that piece alone.

    ``translate`` takes a list of distinct pieces and returns their replacements.  Each distinct
    piece of a slice is looked up once.  Replacements are kept for later slices, up to twice
    ``CACHED_WORDS`` pieces: those not used again for that long are forgotten.
    """

    def __init__(self, translate: Callable[[list[bytes]], list[bytes]]):
        self.translate = translate
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def replacements(self, distinct: list[bytes]) -> list[bytes]:
        """The replacement of each of some distinct pieces."""
        if len(self.recent) > CACHED_WORDS:
            self.older, self.recent = self.recent, {}
        recent, older = self.recent, self.older
        missing = [piece for piece in distinct if piece not in recent]
        recent.update((piece, older[piece]) for piece in missing if piece in older)
        new = [piece for piece in missing if piece not in older]
        if new:
            recent.update(zip(new, self.translate(new)))
        return [recent[piece] for piece in distinct]

    def __call__(self, pieces: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The replacements of all pieces, one after the other, and their offsets."""
        if len(pieces) == 0:
            return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
        coded = pieces.dictionary_encode()
        found = pa.array(self.replacements(coded.dictionary.to_pylist()), type=pa.large_binary())
        replaced = found.take(coded.indices)
        data, offsets = replaced.buffers()[2], np.frombuffer(replaced.buffers()[1], dtype=np.int64)
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        return data, offsets[: len(pieces) + 1]


IS_STOP = np.isin(np.arange(256), list(b",.;:!?"))
IS_ALPHANUMERIC = np.array([chr(b).isalnum() and b < 128 for b in range(256)])

# Last bytes of the non-ASCII characters that count as white space.
SPACE_TAILS = np.zeros(256, dtype=bool)
SPACE_TAILS[[0x80, *range(0x81, 0x8B), 0x85, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True


def spaced_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Texts cut before each white space that follows a solid character, and each text's first piece.

    Texts are also cut between a letter or digit and a punctuation mark.  Byte-level vocabularies that
    part words, numbers and marks, and start tokens with at most one space, never merge across such a
    cut, so the pieces can be encoded one by one.  A cut is left out where the character before it might
    be white space outside ASCII; the piece is then merely longer.
    """
    if len(data) == 0:
        return pa.array([], type=pa.large_binary()), np.zeros(len(offsets), dtype=np.int64)
    space = IS_SPACE[data]
    solid = ~space & (data > 0x1F)
    unsure = np.flatnonzero(SPACE_TAILS[data])
    lead_two, lead_three = data[np.maximum(unsure - 1, 0)], data[np.maximum(unsure - 2, 0)]
    solid[unsure[(lead_two == 0xC2) | np.isin(lead_three, (0xE1, 0xE2, 0xE3))]] = False
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = (space[1:] & solid[:-1]) | (IS_STOP[data[1:]] & IS_ALPHANUMERIC[data[:-1]])
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    )
    return pieces, np.searchsorted(edges, offsets)
