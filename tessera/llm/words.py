"""Hashing the words of whole Arrow batches at once.

Words are runs of bytes other than space and the control characters 9 to 13;
A to Z count as lower case. A word's hash is a polynomial over a random value
per byte, taken modulo 2**64, so all words of a batch come from one running sum
instead of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"

#: Bytes hashed at a time; working memory is about 40 times as much.
SLICE = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that close inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class _Tables:
    """Constant tables, made once in each Python process."""

    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    gap = np.zeros(256, bool)
    gap[[9, 10, 11, 12, 13, 32]] = True
    up = down = np.zeros(0, np.uint64)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def word_hashes(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the offsets of each row's words."""
    t = _Tables
    row_start = np.zeros(len(raw) + 1, bool)
    row_start[ends] = True
    hashes, places, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(raw):
        size = SLICE
        while True:  # a slice ends between two words, even if one is longer than a slice
            to = min(at + size, len(raw))
            breaks = np.flatnonzero(t.gap[raw[at:to]] | row_start[at + 1:to + 1])
            if to == len(raw) or len(breaks):
                break
            size *= 2
        to = to if to == len(raw) else at + int(breaks[-1]) + 1
        if len(t.up) <= to - at:
            t.up, t.down = _powers(_BASE, max(SLICE, to - at)), _powers(_INVERSE, max(SLICE, to - at))
        piece = raw[at:to]
        inside = ~t.gap[piece]
        new = inside.copy()
        new[1:] &= ~inside[:-1] | row_start[at + 1:to]
        first = np.flatnonzero(new)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(np.where(inside, t.values[piece], np.uint64(0)) * t.up[:len(piece)], out=total[1:])
        bounds = np.append(first, len(piece))
        hashes.append(mix((total[bounds[1:]] - total[bounds[:-1]]) * t.down[first]))
        places.append(first + at)
        at = to
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), ends)


def row_slices(ends: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``most`` units, or one row that is larger."""
    at, n = 0, len(ends) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield at, min(to, n)
        at = to
