"""Word-shingle sets and their one-permutation sketches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tessera.llm.words import SLICE, mix, row_slices, text_bytes, word_hashes

BINS = 128  # of a sketch, a power of two
BANDS = 32
_ROWS = BINS // BANDS
_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)

#: For each bin the order in which it looks for a filled one to copy.
_PROBES = np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``width`` words.

    A text of fewer words has all of them as its one shingle; a text without
    words, or a null, has none.
    """
    raw, ends = text_bytes(texts)
    for lo, hi in row_slices(ends, SLICE):
        words, at = word_hashes(raw[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo])
        n = max(0, len(words) - width + 1)
        rolled = np.zeros(n, np.uint64)
        for j in range(width):
            rolled += words[j:n + j] * _FACTORS[j]
        rolled = mix(rolled)
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= width:
                yield np.unique(rolled[a:b - width + 1])
            elif b > a:
                few = words[a:b] * _FACTORS[:b - a]
                yield mix(few.sum(keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]


def fingerprint(shingles: np.ndarray) -> bytes:
    """128 bits that only equal sets share."""
    again = mix(shingles ^ _FACTORS[0])
    return np.array([shingles.sum(), again.sum()], np.uint64).tobytes()


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys of a set's sketch, one for each band.

    One permutation deals the hashes into bins and each bin keeps its smallest.
    An empty bin copies a filled one, chosen by an order that all sets share, so
    two sets still agree in any bin with the probability of their similarity.
    """
    places = (shingles >> _SHIFT).astype(np.int64)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    sketch, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    sketch[places[first]] = shingles[first]
    filled[places[first]] = True
    if not filled.all():
        empty = np.flatnonzero(~filled)
        sketch[empty] = sketch[_PROBES[empty, filled[_PROBES[empty]].argmax(axis=1)]]
    rows = sketch.reshape(BANDS, _ROWS) * _FACTORS[:_ROWS]
    return mix(rows.sum(axis=1) + _FACTORS[32:32 + BANDS]).view(np.int64)
