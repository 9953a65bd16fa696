"""Vectorised word hashing over Arrow string columns.

A text's words are maximal runs of word bytes in its UTF-8 form.  Every word
gets a 64-bit hash, computed for a whole slice of rows at once with prefix sums,
so that no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _letters(word_bytes: np.ndarray) -> np.ndarray:
    """A fixed random odd value per word byte; A-Z share the values of a-z."""
    table = np.random.Generator(np.random.PCG64(1)).integers(1 << 63, size=256, dtype=np.uint64)
    table = table * np.uint64(2) + np.uint64(1)
    table[65:91] = table[97:123]
    table[~word_bytes] = 0
    return table


def _all_but(*ranges: tuple[int, int]) -> np.ndarray:
    kept = np.ones(256, dtype=bool)
    for first, last in ranges:
        kept[first:last + 1] = False
    return kept


# Word bytes of the two definitions of a word: anything but white space, or
# letters and digits with every character outside ASCII.
NOT_SPACE = _all_but((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = _all_but((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)) | np.isin(np.arange(256), np.arange(65, 91))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Slice:
    """Consecutive rows of a batch with the hashes of their words in order.

    ``bounds[i]:bounds[i + 1]`` are the words of row ``first + i`` and
    ``offsets[i]:offsets[i + 1]`` its bytes in ``data``; ``starts`` and ``ends`` are the words'
    byte positions."""

    first: int
    rows: int
    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Hashes the words of string columns; ``word_bytes`` is one of the tables
    of this module."""

    def __init__(self, word_bytes: np.ndarray):
        self.word_bytes = word_bytes
        self.values = _letters(word_bytes)
        self.powers = self.inverse = np.ones(1, dtype=np.uint64)

    def slices(self, column: pa.Array, slice_bytes: int = SLICE_BYTES, cut_rows: bool = False) -> Iterator[Slice]:
        """The column in slices of about ``slice_bytes`` (one row at least);
        nulls have no words.

        With ``cut_rows`` a longer row comes in several slices of its own, which end between
        words, so that memory doesn't grow with a text's length."""
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        if not len(column) or offsets[-1] == offsets[0]:
            if len(column):
                none = np.zeros(0, dtype=np.int64)
                yield Slice(0, len(column), np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64),
                            np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64), none, none)
            return
        data = np.frombuffer(column.buffers()[2], dtype=np.uint8)
        first = 0
        while first < len(column):
            last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(column))
            if offsets[last] - offsets[first] > slice_bytes:
                row = data[offsets[first]:offsets[last]]
                pieces = (self._slice(first, own, np.array([0, len(own)])) for own in self._pieces(row, slice_bytes))
                if cut_rows:
                    yield from pieces
                else:
                    yield self._joined(first, row, pieces)
                first = last
                continue
            yield self._slice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            first = last

    def _pieces(self, data: np.ndarray, size: int) -> Iterator[np.ndarray]:
        """``data`` in pieces of ``size`` bytes and what is left of the word at their end."""
        first = 0
        while first < len(data):
            last = first + size
            while last < len(data) and self.word_bytes[data[last:last + size]].all():
                last += size
            if last < len(data):
                last += int(self.word_bytes[data[last:last + size]].argmin())
            yield data[first:last]
            first = last

    @staticmethod
    def _joined(first: int, row: np.ndarray, pieces: Iterator[Slice]) -> Slice:
        """One slice for a long row.  Hashing it in pieces takes memory for its words, not for each byte."""
        at, found = 0, []
        for piece in pieces:
            found.append((piece.hashes, piece.starts + at, piece.ends + at))
            at += len(piece.data)
        hashes, starts, ends = map(np.concatenate, zip(*found))
        return Slice(first, 1, row, np.array([0, len(row)]), hashes, np.array([0, len(hashes)]), starts, ends)

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-last byte of every word; no word crosses two rows."""
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = self.word_bytes[data]
        opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        opens[edges] = inside[1:-1][edges]
        closes[edges - 1] = inside[1:-1][edges - 1]
        return np.flatnonzero(opens), np.flatnonzero(closes) + 1

    def _slice(self, first: int, data: np.ndarray, offsets: np.ndarray) -> Slice:
        size = len(data)
        if size > len(self.powers):
            self.powers, self.inverse = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        starts, ends = self._words(data, offsets)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * self.powers[:size], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * self.inverse[starts])
        return Slice(first, len(offsets) - 1, data, offsets, hashes, np.searchsorted(starts, offsets), starts, ends)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by first word."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(count, np.uint64(size), dtype=np.uint64)
    for i in range(size):
        total = total * _BASE + hashes[i:i + count]
    return mixed(total)
