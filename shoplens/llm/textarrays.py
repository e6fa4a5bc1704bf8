"""Whole Arrow columns of text as flat numpy arrays: word bounds and word hashes of many
documents at once, so that tasks do no per-word Python work.

Words are maximal runs of bytes outside ``[\\x20\\x09-\\x0D]``. Hashes are 64-bit and equal
on every executor and in every run."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes handled at a time. A longer text makes a block of its own.
BLOCK_BYTES = 2 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Every ASCII byte but the letters; bytes of other scripts count as letters.
NOT_A_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of a block: byte bounds, the row each stands in, and the first word of each row."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray  # one entry per row, and the number of words at the end


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into blocks of whole rows: (first row, UTF-8 bytes, row bounds).
    A null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def find_words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = _IS_SPACE) -> Words:
    """Word bounds of every row of a block."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separators[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    begins[heads] = inside[heads]
    stops = inside.copy()
    stops[1:] = inside[:-1] & ~inside[1:]
    stops[0] = False
    tails = bounds[1:][bounds[1:] > 0]
    stops[tails] = inside[tails - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops)
    first = np.searchsorted(start, bounds)
    return Words(start, end, np.repeat(np.arange(len(bounds) - 1), np.diff(first)), first)


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        tables = []
        for base in (_BASE, _INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = tables[0], tables[1]
    return _powers


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[: len(data)], out=sums[1:])
    return mix64((sums[end] - sums[start]) * inverse[start])


def hash_words(data: np.ndarray, words: Words, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word's bytes, with A-Z read as a-z if ``fold_case``."""
    return hash_spans(data, words.start, words.end, _LOWER_VALUES if fold_case else _VALUES)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` hashes, by its first position."""
    n = len(hashes) - width + 1
    out = np.zeros(max(n, 0), np.uint64)
    for i in range(width):
        out = mix64(out * np.uint64(_BASE) + hashes[i : i + len(out)])
    return out
