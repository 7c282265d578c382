"""Words and rolling hashes of many texts at once, as numpy arrays.

A batch of texts is one run of UTF-8 bytes. Words are the stretches between the white space
characters space, tab, line feed, vertical tab, form feed and carriage return. Hashes are
polynomials modulo 2**64, so that one running sum gives the hash of any stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SLICE_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that every bit of the result depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LOWER_VALUE = BYTE_VALUE.copy()
LOWER_VALUE[65:91] = BYTE_VALUE[97:123]


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of BASE and of its inverse, 2**bits of each."""
    up, down = np.ones(1 << bits, np.uint64), np.ones(1 << bits, np.uint64)
    for done in (1 << k for k in range(bits)):
        np.multiply(up[:done], np.uint64(pow(BASE, done, 1 << 64)), out=up[done : 2 * done])
        np.multiply(down[:done], np.uint64(pow(INVERSE, done, 1 << 64)), out=down[done : 2 * done])
    return up, down


class RollingHash:
    """Hashes of any stretches of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        up, self.down = _powers(max(19, len(values).bit_length()))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of so many values, by its start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])


@dataclass
class Texts:
    """Texts laid end to end: text i is data[bounds[i]:bounds[i + 1]]. first: its row in the batch."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def texts(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """A string column's texts (null: empty) in slices of about slice_bytes, one text at least."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, at, data = column.buffers()
    if at is None or not len(column):
        return
    bounds = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + slice_bytes, "right")) - 1)
        yield Texts(low, data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low])
        low = high


@dataclass
class Words:
    """The words of some texts, in order. bounds: words of text i are bounds[i]:bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words(of: Texts, values: np.ndarray = BYTE_VALUE) -> Words:
    """Find and hash all words; values gives each byte's value, equal for bytes that count as equal."""
    n = len(of.data)
    gap = np.ones(n + 2, bool)
    gap[1:-1] = SPACE[of.data]
    here, before, after = ~gap[1:-1], gap[:-2].copy(), gap[2:].copy()
    inner = of.bounds[(of.bounds > 0) & (of.bounds < n)]
    before[inner] = True
    after[inner - 1] = True
    starts, ends = np.flatnonzero(here & before), np.flatnonzero(here & after) + 1
    return Words(starts, ends, RollingHash(values[of.data]).of(starts, ends), np.searchsorted(starts, of.bounds))


def windows_inside(bounds: np.ndarray, length: int) -> np.ndarray:
    """Starts of all windows of so many items that lie within one text, in order."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(bounds[:-1] - before, counts)
