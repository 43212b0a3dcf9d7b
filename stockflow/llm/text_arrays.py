"""Whole-batch text operations on NumPy arrays.

Tasks that need words, lines or shingles of Arrow text columns work on the
column's UTF-8 buffer: splitting and hashing cost a few array passes per batch
and no Python step per word.

Hashes are 64-bit and the same on every machine. Different strings share one
with probability 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {}

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes with A-Z mapped to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers over the whole 64-bit range, one to one."""
    x = x.astype(np.uint64) + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, 1 << 20)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= 1 << 23:
            _powers[base] = known
    return known[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span; equal content, equal hash."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    inside = (sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(values) + 1)[starts]
    return mix(inside ^ (ends - starts).astype(np.uint64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each row; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if column.offset or len(column) == 0:
        column = pa.concat_arrays([column]) if len(column) else pa.array([], pa.large_string())
    buffers = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes, so that working arrays stay small.
    A longer row makes a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of non-blank bytes, and for each row the index
    of its first word (one more entry than rows)."""
    full = ~BLANK[data]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins, closes = full.copy(), full.copy()
    begins[1:] &= ~full[:-1]
    closes[:-1] &= ~full[1:]
    begins[inner] = full[inner]
    closes[inner - 1] = full[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word and each row's first word; A-Z count as a-z if ``lower``."""
    starts, ends, first = words(data, offsets)
    values = _BYTE_VALUES[LOWER[data] if lower else data]
    return span_hashes(values, starts, ends), first


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words, with the row of each. A row of
    fewer words has its whole sequence as its only shingle."""
    counts = np.diff(first)
    rows = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(len(hashes)) - first[:-1][rows]
    out = np.zeros(len(hashes), np.uint64)
    left = counts[rows] - position
    for k in range(width):
        there = left > k
        at = np.flatnonzero(there) + k
        out[there] = mix(out[there] * np.uint64(3) + hashes[at])
    keep = (left >= width) | (position == 0)
    return out[keep], rows[keep]
