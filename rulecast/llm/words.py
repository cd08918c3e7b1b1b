"""Vectorised words and word shingles of Arrow text columns.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; A-Z fold to a-z and every other byte stays as it is.
Words and shingles are 64-bit hashes. All functions work on whole texts, a few
megabytes of them at a time, so memory follows the longest text and not the size
of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5
#: Texts handled at once, in bytes; a longer text is handled alone.
CHUNK_BYTES = 2 << 20

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_fold = np.arange(256, dtype=np.uint64)
_fold[65:91] += np.uint64(32)
_CODES = mix(_fold + np.uint64(1))
_FACTORS = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        _powers = tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, b, np.uint64)])
                        for b in (_BASE, _BASE_INVERSE))
    return _powers


class Words:
    """Words of several texts in order: ``hash``, byte range ``start``/``end`` in
    ``data``, and ``bounds``: text i has the words bounds[i] to bounds[i + 1]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, solid: np.ndarray = ~_SPACE):
        """``solid``: which of the 256 bytes words are made of."""
        n = len(data)
        self.data, self.offsets = data, offsets
        solid = solid[data]
        joined = solid[1:] & solid[:-1]  # byte i + 1 continues the word of byte i
        cuts = offsets[1:-1]
        joined[cuts[(cuts > 0) & (cuts < n)] - 1] = False
        first, last = solid.copy(), solid
        first[1:] &= ~joined
        last[:-1] &= ~joined
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = _power_tables(n + 1)
        self._total, self._inverse = np.zeros(n + 1, np.uint64), inverse
        np.cumsum(_CODES[data] * power[:n], out=self._total[1:])
        self.hash = self._hash(self.start, self.end)
        self.bounds = np.searchsorted(self.start, offsets)

    def _hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._total[end] - self._total[start]) * self._inverse[start])

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The words of over ``size`` bytes, by their place, and a hash of their first ``size`` bytes."""
        long = np.flatnonzero(self.end - self.start > size)
        return long, self._hash(self.start[long], self.start[long] + size) ^ np.uint64(size)

    def shingles(self) -> list[np.ndarray]:
        """Each text's sorted distinct shingles: SHINGLE words, or the whole text if it has fewer."""
        w, b = self.hash, self.bounds
        rows = max(0, len(w) - SHINGLE + 1)
        full = np.zeros(rows, np.uint64)
        for k in range(SHINGLE):
            full += w[k:k + rows] * _FACTORS[k]
        full = mix(full)
        out = []
        for lo, hi in zip(b[:-1], b[1:]):
            if hi - lo >= SHINGLE:
                s = np.sort(full[lo:hi - SHINGLE + 1])
                out.append(s[np.r_[True, s[1:] != s[:-1]]])
            elif hi > lo:
                out.append(mix((w[lo:hi] * _FACTORS[:hi - lo]).sum(keepdims=True) + np.uint64(hi - lo)))
            else:
                out.append(w[:0])
        return out


def buffers(texts: pa.Array | pa.ChunkedArray, chunk: int = CHUNK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Consecutive rows of a text column as bytes, up to ``chunk`` at once, with each text's offset; a null text is empty."""
    row = 0
    for part in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        part = part.cast(pa.large_string()).fill_null("")
        if not len(part):
            continue
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)
        lo = 0
        while lo < len(part):
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + chunk, "right")) - 1)
            yield slice(row + lo, row + hi), data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
            lo = hi
        row += len(part)
