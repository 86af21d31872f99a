"""Hashes of words and word sequences, computed for many texts at once.

Words are runs of bytes other than the space and 0x09 to 0x0D, in UTF-8, unless
other bytes are named as blanks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, each to another one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of several texts: byte positions in ``data``, hashes, and each text's first word."""

    def __init__(self, texts: pa.Array, lower: bool = False, blanks: np.ndarray = _SPACE):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        values = texts.buffers()[2]
        self.data = np.frombuffer(values, np.uint8)[offsets[0]:offsets[-1]] if values is not None else np.empty(0, np.uint8)
        if lower:
            self.data = _LOWER[self.data]
        edges = offsets - offsets[0]
        inner = edges[edges < len(self.data)]
        blank = np.concatenate(([True], blanks[self.data], [True]))
        starts, ends = ~blank[1:-1] & blank[:-2], ~blank[1:-1] & blank[2:]
        starts[inner] = ~blank[inner + 1]
        ends[inner[inner > 0] - 1] = ~blank[inner[inner > 0]]
        self.start, self.end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        #: Words of text i are first[i] to first[i + 1].
        self.first = np.searchsorted(self.start, edges)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(self.data)))))
        self.hash = mix((sums[self.end] - sums[self.start]) * _powers(_INVERSE, len(self.data) + 1)[self.start])

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def grams(self, n: int) -> np.ndarray:
        """Hash of the n words from each word on; near a text's end it runs into the next text."""
        return gram_hashes(self.hash, n)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * _powers(_BASE, len(words)))))
    ends = np.minimum(np.arange(len(words)) + n, len(words))
    return mix((sums[ends] - sums[:-1]) * _powers(_INVERSE, len(words)) + np.uint64(n))


def range_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each start up to its end."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * _powers(_BASE, len(words)))))
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(words) + 1)[starts] + (ends - starts).astype(np.uint64))
