"""Compressed bitmaps: sets of places below 65536, thousands of them in one Arrow column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Places of one set lie below this.
PLACES = 1 << 16


def _binary(data: bytes, sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def pack(which: np.ndarray, places: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Pack sets given as pairs of set and place, sorted and without repeats; all places lie below ``room``.

    Returns the sets that occur, how many places each has, and its bytes: a list
    of 16-bit places, or one bit for every possible place if that is shorter.
    """
    first = np.flatnonzero(np.diff(which, prepend=-1))
    sizes = np.diff(np.append(first, len(which)))
    width = -(-room // 8)
    dense = 2 * sizes > width
    row = np.repeat(np.arange(len(first)), sizes)
    listed = ~dense[row]
    bits = np.zeros((int(dense.sum()), width * 8), bool)
    bits[(np.cumsum(dense) - 1)[row[~listed]], places[~listed]] = True
    order = np.concatenate([np.flatnonzero(~dense), np.flatnonzero(dense)])
    data = places[listed].astype("<u2").tobytes() + np.packbits(bits, axis=1).tobytes()
    return which[first][order], sizes[order], _binary(data, np.where(dense, width, 2 * sizes)[order])


def unpack(sizes: np.ndarray, sets: pa.Array | pa.ChunkedArray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows and places of all sets of a column that :func:`pack` has made, in any order."""
    width = -(-room // 8)
    dense = 2 * sizes > width
    rows, places = [], []
    for kind, mask in ((False, ~dense), (True, dense)):
        at = np.flatnonzero(mask)
        data = np.frombuffer(b"".join(sets.take(pa.array(at)).to_pylist()), np.uint8)
        if kind:
            row, place = np.nonzero(np.unpackbits(data.reshape(len(at), width), axis=1))
            rows.append(at[row])
        else:
            place = data.view("<u2").astype(np.int64)
            rows.append(np.repeat(at, sizes[at]))
        places.append(place)
    return np.concatenate(rows), np.concatenate(places)
