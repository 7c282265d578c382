"""Stretches of words that repeat back to back, found on a grammar of each text.

Re-Pair replaces the most frequent pair of neighbouring symbols by a new symbol until no pair is left twice. A
repetition lies inside the words of some symbol and crosses the place where its two parts meet. So it is enough to
look there, once for each symbol, and to carry what is found to all places where the symbol stands.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from benchmarq.llm.tables import only
from benchmarq.llm.words import RollingHash, Texts, Words, texts, windows_inside, words

BUCKET_BITS = 20
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Joint(NamedTuple):
    """Where two parts meet: the items from low to high belong to the parts, the second begins at middle. The same
    items stand at all of places, low included."""

    low: int
    middle: int
    high: int
    places: list[int]


def joints(items: list[int], least: int) -> list[Joint]:
    """Build the grammar of items (numbers from 0) and return the joints of all parts with least items or more.

    The symbols that stay at the top are joined to a balanced tree."""
    n, found = len(items), []
    symbols, new = list(items), max(items, default=0) + 1
    after, size = list(range(1, n + 1)), [1] * n  # of the symbol that begins at an item
    before = list(range(-1, n - 1))
    held: dict[tuple[int, int], list[int]] = defaultdict(list)
    for i, pair in enumerate(zip(symbols, symbols[1:])):
        held[pair].append(i)
    heap = [(-len(at), pair) for pair, at in held.items() if len(at) > 1]
    heapq.heapify(heap)
    while heap:
        count, pair = heapq.heappop(heap)
        places, end = [], 0
        for i in held[pair]:  # some may be gone or overlap
            if i >= end and symbols[i] == pair[0] and (j := after[i]) < n and symbols[j] == pair[1]:
                places.append(i)
                end = j + 1
        held[pair] = places
        if len(places) < -count:
            if len(places) > 1:
                heapq.heappush(heap, (-len(places), pair))
            continue
        first, middle = places[0], after[places[0]]
        high = middle + size[middle]
        if high - first >= least:
            found.append(Joint(first, middle, high, places))
        for i in places:
            j = after[i]
            symbols[i], symbols[j] = new, -1
            size[i] += size[j]
            after[i] = k = after[j]
            if k < n:
                before[k] = i
        beside: dict[tuple[int, int], list[int]] = defaultdict(list)
        for i in places:
            if (h := before[i]) >= 0:
                beside[symbols[h], new].append(h)
            if (k := after[i]) < n and symbols[k] != new:
                beside[new, symbols[k]].append(i)
        for pair, at in beside.items():
            if len(at) > 1:
                held[pair] = at
                heapq.heappush(heap, (-len(at), pair))
        new += 1
    top = [i for i in range(n) if symbols[i] >= 0] + [n]
    parts = [(0, len(top) - 1)]
    while parts:
        low, high = parts.pop()
        if high - low > 1 and top[high] - top[low] >= least:
            middle = (low + high) // 2
            found.append(Joint(top[low], top[middle], top[high], [top[low]]))
            parts += [(low, middle), (middle, high)]
    return found


def _same(hashes: RollingHash, a: np.ndarray, b: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
    """For how many items, most at most, the sequence reads the same from a as from b; way -1: before them."""
    low, high = np.zeros_like(most), most.copy()
    while (open_ := low < high).any():
        half = (low + high + 1) // 2
        same = hashes.of(a, a + half) == hashes.of(b, b + half) if way > 0 else hashes.of(a - half, a) == hashes.of(b - half, b)
        low, high = np.where(open_ & same, half, low), np.where(open_ & ~same, half - 1, high)
    return low


def repetitions(values: np.ndarray, least: int = 24, times: int = 3) -> np.ndarray:
    """All maximal repetitions in a sequence: rows of start, length and smallest period, sorted. Each has least items
    or more and holds its period times or more. values: 64-bit numbers."""
    items = np.unique(values, return_inverse=True)[1]
    found = joints(items.tolist(), least)
    seeds, periods, of = [], [], []
    for k, (low, middle, high, _) in enumerate(found):
        most = (high - low) // times
        right = np.flatnonzero(items[middle + 1 : min(high, middle + 1 + most)] == items[middle]) + 1
        left = np.flatnonzero(items[max(low, middle - 1 - most) : middle - 1][::-1] == items[middle - 1]) + 1
        if len(right) or len(left):
            periods += [right, left]
            seeds += [np.full(len(right), middle), middle - 1 - left]
            of.append(np.full(len(right) + len(left), k))
    if not of:
        return np.zeros((0, 3), np.int64)
    seed, period, of = map(np.concatenate, (seeds, periods, of))
    low, high = (np.array([x[i] for x in found])[of] for i in (0, 2))
    hashes = RollingHash(values)
    start = seed - _same(hashes, seed, seed + period, seed - low, -1)
    end = seed + period + _same(hashes, seed, seed + period, high - seed - period, 1)
    long = end - start >= np.maximum(least, times * period)
    by = np.lexsort((period[long], end[long], start[long], of[long]))
    of, start, end, period = (x[long][by] for x in (of, start, end, period))
    new = np.r_[True, (of[1:] != of[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(of)]
    rows = []
    for k, a, b, p in zip(of[new].tolist(), start[new].tolist(), end[new].tolist(), period[new].tolist()):
        shift = np.array(found[k].places) - found[k].low
        rows.append(np.stack([a + shift, b + shift, np.full(len(shift), p)], 1))
    if not rows:
        return np.zeros((0, 3), np.int64)
    rows = np.concatenate(rows)
    # what a symbol's edge cut short lies inside the whole, which has the same period
    rows = rows[np.lexsort((-rows[:, 1], rows[:, 0], rows[:, 2]))]
    reach = rows[:, 1] + (np.cumsum(np.r_[False, rows[1:, 2] != rows[:-1, 2]]) * (len(values) + 1))
    rows = rows[np.r_[True, reach[1:] > np.maximum.accumulate(reach)[:-1]]]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    return np.stack([rows[:, 0], rows[:, 1] - rows[:, 0], rows[:, 2]], 1)


def _suspects(found: Words, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Texts with stretches in which every pair of neighbouring words may stand again in the text, and the numbers of
    the words in these stretches. All others hold no repetition."""
    at, owner = windows_inside(found.bounds, 2), found.owner()
    pairs = RollingHash(found.hashes).windows(2)[at] ^ owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bucket = (pairs >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    again = np.zeros(len(found.hashes) + 1, bool)
    again[at] = np.bincount(bucket, minlength=1 << BUCKET_BITS)[bucket] > 1
    edge = np.flatnonzero(np.diff(np.r_[False, again])).reshape(-1, 2)
    edge = edge[edge[:, 1] - edge[:, 0] >= least - 1]
    of = owner[edge[:, 0]]
    for rows in np.split(edge, np.flatnonzero(np.diff(of)) + 1) if len(edge) else []:
        yield int(owner[rows[0, 0]]), np.concatenate([np.arange(a, b + 1) for a, b in rows])


def joined_words(x: Texts, found: Words, stay: np.ndarray) -> pa.Array:
    """Each text's words that stay, joined by one space."""
    kept, data = np.flatnonzero(stay), x.data.copy()
    owner = found.owner()[kept]
    mark = np.zeros(len(data) + 1, np.int8)
    mark[found.starts[kept]] += 1
    mark[found.ends[kept]] -= 1
    held = np.cumsum(mark[:-1]).astype(bool)
    gaps = found.ends[kept[:-1][owner[1:] == owner[:-1]]]  # another word follows, so this is white space
    held[gaps], data[gaps] = True, 32
    bounds = np.r_[0, np.cumsum(held)][x.bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(x), pa.py_buffer(bounds), pa.py_buffer(data[held]))


def find_repetitions(documents: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """Stretches of words that repeat back to back, and each text without the repeats.

    Returns doc_id, n_words, runs (array of start, length, period in words, sorted by start and period) and text. A run
    has words a period apart equal, no smaller period, least words and times periods or more, and cannot be longer.
    text holds the words that no run contains after its first period, joined by one space. Words lie between white
    space and keep their case. A null text counts as empty. Each row gives a row, also where doc_id or text repeat;
    rows without a doc_id are left out and other columns ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in texts(batch.column(1)):
                found = words(x)
                runs, change = [[] for _ in range(len(x))], np.zeros(len(found.hashes) + 1, np.int64)
                for i, held in _suspects(found, least):
                    # a number of its own between two stretches keeps them apart
                    breaks = np.flatnonzero(np.diff(held) > 1) + 1
                    values = np.insert(found.hashes[held], breaks, np.arange(len(breaks), dtype=np.uint64))
                    place = np.insert(held, breaks, -1)
                    for start, length, period in repetitions(values, least, times).tolist():
                        first = int(place[start])
                        runs[i].append({"start": first - int(found.bounds[i]), "length": length, "period": period})
                        change[first + period] += 1
                        change[first + length] -= 1
                text = joined_words(x, found, np.cumsum(change[:-1]) == 0)
                ids = batch.column(0).slice(x.first, len(x))
                yield pa.record_batch([ids, pa.array(np.diff(found.bounds)), pa.array(runs, RUNS), text], names=["doc_id", "n_words", "runs", "text"])

    return only(documents).mapInArrow(find, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
