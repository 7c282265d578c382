"""Work done once for each different word, remembered within a Python worker.

Some tokenizers treat the words between white space one by one. Then a text's tokens are its words' tokens,
and a word that comes again needs no new work."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from benchmarq.llm.words import Texts, words


class Remembered:
    """Values of words, as found by work(list of words) -> list of lists of numbers. Forgets all words
    when it holds more than limit."""

    def __init__(self, work: Callable[[list[str]], list[list[int]]], limit: int = 2_000_000):
        self.work, self.limit = work, limit
        self.clear()

    def clear(self) -> None:
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.bounds, self.values = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def of(self, x: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The values of all words of each text, end to end, and where each text's begin."""
        found = words(x)
        keys, first, inverse = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self.clear()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        known[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] == keys[at < len(self.keys)]
        new = np.flatnonzero(~known)
        if len(new):
            data, at = x.data.tobytes(), first[new]
            got = self.work([data[a:b].decode("utf-8", "replace") for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist())])
            sizes = np.fromiter(map(len, got), np.int64, len(got))
            place = np.searchsorted(self.keys, keys[new])
            self.keys = np.insert(self.keys, place, keys[new])
            self.rows = np.insert(self.rows, place, len(self.bounds) - 1 + np.arange(len(new)))
            self.values = np.concatenate([self.values, np.fromiter((v for g in got for v in g), np.uint32, sizes.sum())])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
        row = self.rows[np.searchsorted(self.keys, keys)][inverse]
        sizes = self.bounds[row + 1] - self.bounds[row]
        end = np.r_[0, np.cumsum(sizes)]
        return self.values[np.repeat(self.bounds[row] - end[:-1], sizes) + np.arange(end[-1])], end[found.bounds]
