"""Split Arrow columns of text into words and hash them, a batch at a time.

Everything works on the UTF-8 bytes of the Arrow buffers with numpy, so no Python object
is made for a word.  Hashes are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE = 1 << 18  # bytes whose word hashes are summed at a time
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_random = np.random.default_rng(2024)
_BYTE = _random.integers(0, 2**64, 256, np.uint64)
_LOWER = _BYTE.copy()  # hashes A-Z as a-z
_LOWER[65:91] = _BYTE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS, _BACK = _powers(_BASE, SLICE), _powers(_INVERSE, SLICE)


@dataclass
class Words:
    """The words of some texts: ``data[start[i]:end[i]]`` are the bytes of word i, and
    ``first[d]:first[d + 1]`` are the words of text d."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool = True) -> np.ndarray:
        """64-bit hash of each word; with ``lower``, A-Z count as a-z."""
        out = np.empty(len(self.start), np.uint64)
        table = _LOWER if lower else _BYTE
        lo = 0
        while lo < len(out):
            a = self.start[lo]
            hi = max(lo + 1, int(np.searchsorted(self.end, a + SLICE, "right")))
            n = self.end[hi - 1] - a
            up, back = (_POWERS, _BACK) if n <= SLICE else (_powers(_BASE, n), _powers(_INVERSE, n))
            total = np.zeros(n + 1, np.uint64)
            np.cumsum(table[self.data[a : a + n]] * up[:n], out=total[1:])
            begin, stop = self.start[lo:hi] - a, self.end[lo:hi] - a
            out[lo:hi] = (total[stop] - total[begin]) * back[begin]
            lo = hi
        return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset of each text; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[at[0] : at[-1]], at - at[0]


def find_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Words are the longest runs of bytes that are not marked in ``separators``."""
    data, offsets = text_bytes(texts)
    edge = np.zeros(len(data) + 1, bool)  # where a text begins or ends
    edge[offsets] = True
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def slices(texts: pa.Array, size: int = 4 << 20) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` of about ``size`` bytes, so that what is computed
    from a batch stays small; a longer text is a part of its own."""
    _, offsets = text_bytes(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield texts.slice(lo, hi - lo)
        lo = hi
