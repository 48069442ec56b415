"""Hashes of byte ranges and words of many texts at once, with numpy.

All texts of a batch lie in one byte array.  A prefix sum of byte values times
powers of an odd base gives the hash of any byte range by one subtraction; the
inverse powers make it independent of where the range lies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def texts_as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and the n + 1 offsets; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class RangeHashes:
    """Hashes of ranges of ``data``, bytes or 64-bit hashes; equal ranges have equal hashes in any batch."""

    def __init__(self, data: np.ndarray):
        values = _BYTE_VALUES[data] if data.dtype == np.uint8 else data
        self._powers = np.cumprod(np.full(len(data) + 1, _INVERSE, np.uint64))
        up = np.cumprod(np.full(len(data), _BASE, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * up, out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._powers[starts])

    def of_every(self, length: int) -> np.ndarray:
        """Hash of the range of ``length`` bytes from every start at which one fits."""
        return mixed((self._sums[length:] - self._sums[:-length]) * self._powers[: len(self._sums) - length])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and the n + 1 offsets; words are runs of bytes other than ASCII white space."""
    data, offsets = texts_as_bytes(texts)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.diff(inside)
    # A text's last word ends where the text does, also if the next one goes on without a space.
    borders = offsets[1:-1]
    joined = borders[(borders > 0) & (borders < len(data))]
    joined = np.unique(joined[(inside[joined] == 1) & (inside[joined + 1] == 1)])
    starts = np.sort(np.concatenate([np.flatnonzero(edges == 1), joined]))
    ends = np.sort(np.concatenate([np.flatnonzero(edges == -1), joined]))
    return RangeHashes(data).of(starts, ends), np.searchsorted(starts, offsets)


def word_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``words`` consecutive words, text after text, and the n + 1 offsets.

    A text with fewer words is one shingle; a text without words has none.
    """
    hashes, word_offsets = word_hashes(texts)
    first, n_words = word_offsets[:-1], np.diff(word_offsets)
    n = np.where(n_words >= words, n_words - words + 1, np.minimum(n_words, 1))
    out_offsets = np.concatenate([[0], np.cumsum(n)])
    at = np.repeat(first - out_offsets[:-1], n) + np.arange(out_offsets[-1])
    last = np.repeat(first + n_words, n)
    shingles = np.zeros(len(at), np.uint64)
    for k in range(words):
        there = at + k < last
        word = np.where(there, hashes[np.minimum(at + k, len(hashes) - 1)], np.uint64(k)) if len(hashes) else shingles
        shingles = mixed(shingles * _BASE + word)
    return shingles, out_offsets
