"""Numpy helpers that turn the text column of an Arrow batch into word hashes.

Words are runs of bytes other than space, tab, newline, vertical tab, form feed
and carriage return.  Every function works on whole arrays, so a text of a
million words costs a few dozen numpy calls and no Python object per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

U64 = np.uint64
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int, base: int = _BASE) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2^64."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = 1 << max(12, int(n).bit_length())
        out = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.ones(size, U64)
            p[1:] = U64(b)
            out.append(np.multiply.accumulate(p))
        _powers[base] = (out[0], out[1])
    up, down = _powers[base]
    return up[:n], down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def texts(column: pa.Array) -> list[np.ndarray]:
    """The UTF-8 bytes of each value as a view into the batch; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else [0]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return [whole[a:b] for a, b in zip(at[:-1], at[1:])]


def word_bounds(text: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; ``gaps`` marks the bytes between words."""
    inside = np.zeros(len(text) + 2, bool)
    np.logical_not(gaps[text], out=inside[1:-1])
    flips = np.flatnonzero(inside[1:] != inside[:-1])
    return flips[::2], flips[1::2]


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each pair, from one running sum."""
    up, down = powers(len(values) + 1, base)
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum((values.astype(U64) + U64(1)) * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64) * U64(0xD6E8FEB86659FD93))


def word_hashes(text: np.ndarray) -> np.ndarray:
    return stretch_hashes(text, *word_bounds(text))


def window_hashes(words: np.ndarray, size: int, base: int = 0xA0761D6478BD642F) -> np.ndarray:
    """A hash of every run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, U64)
    starts = np.arange(n)
    return stretch_hashes(words, starts, starts + size, base)


def shingles(text: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the text's word shingles, repeats included.

    A text of fewer words than a shingle is one shingle of all its words, so
    short texts can still be compared; a text without words has none.
    """
    words = word_hashes(text)
    return window_hashes(words, min(size, max(1, len(words))))


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))
