"""Vectorised hashing of whole Arrow string columns.

A column of texts is handled as one byte array with document offsets, so that
hashing words, shingles or fixed-length strings costs a few numpy passes per
batch instead of Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string column and its n+1 document offsets; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text, or one longer text."""
    for batch in batches:
        ends = np.cumsum(np.diff(utf8(batch.column(column))[1]))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def _powers(name: str, factor: np.uint64, n: int) -> np.ndarray:
    if len(_POWERS.get(name, ())) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[name][:n]


class SubstringHashes:
    """64-bit hashes of any substrings of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers("up", _BASE, len(data)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _powers("down", _INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * back[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of every substring of ``length`` bytes, by its start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * _powers("down", _INVERSE, n))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between ASCII white space, and each document's first word (n+1)."""
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    starts = np.flatnonzero(solid & (~before | first[:-1]))
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    ends = np.flatnonzero(solid & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` lower-cased words, and each document's first one (n+1).

    A text of fewer words has one shingle, made of all its words; a text
    without words has none.
    """
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets)
    hashes = SubstringHashes(data).of(starts, ends)
    counts = np.diff(first)
    n = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(n)))
    at = np.arange(begin[-1]) - np.repeat(begin[:-1] - first[:-1], n)
    stop = np.repeat(first[1:], n)
    total = np.zeros(begin[-1], np.uint64)
    padded = np.concatenate((hashes, np.zeros(words, np.uint64)))
    for j in range(words):
        factor = np.uint64((0xD6E8FEB86659FD93 * (2 * j + 1)) % (1 << 64) | 1)
        total += np.where(at + j < stop, padded[at + j] * factor, np.uint64(0))
    return mix(total), begin
