"""Suffix arrays by induced sorting, with permuted common prefixes.

A suffix is smaller (S) or larger (L) than the one to its right. Sorting only the leftmost S suffixes
of each stretch of S is enough: one pass over the buckets of first symbols then induces the order of
the L suffixes, a second one that of the S suffixes. The leftmost S suffixes are sorted by the same
passes, after naming the substrings between them, on the shorter text of the names.
"""

from __future__ import annotations

import numpy as np

from benchmarq.llm.words import RollingHash, mix

BUCKET_COST = 200  # a bucket handled in numpy costs as much as so many single steps


def suffix_array(text: np.ndarray, symbols: int) -> np.ndarray:
    """Start positions of the suffixes of text in order. Values lie below symbols; the end of the
    text is smaller than any of them."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    small = _smaller(text)
    left = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if not len(left):
        return _induce(text, symbols, small, left)
    order = _induce(text, symbols, small, left)
    is_left = np.zeros(n, bool)
    is_left[left] = True
    order = order[is_left[order]]
    # a substring reaches to the next leftmost S position; the last one to the text's end
    ends = np.r_[left[1:] + 1, n]
    content = RollingHash(mix(text.astype(np.uint64) + np.uint64(1))).of(left, ends)
    number = np.empty(n, np.int64)
    number[left] = np.arange(len(left))
    ranked = number[order]
    differs = content[ranked[1:]] != content[ranked[:-1]]
    differs |= (ranked[1:] == len(left) - 1) | (ranked[:-1] == len(left) - 1)
    names = np.empty(len(left), np.int64)
    names[ranked] = np.r_[0, np.cumsum(differs)]
    count = int(names[ranked[-1]]) + 1
    if count < len(left):
        ranked = suffix_array(names, count)
    return _induce(text, symbols, small, left[ranked])


def _smaller(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the next one. In a stretch of equal symbols, all are as its last."""
    n = len(text)
    last = np.r_[np.flatnonzero(text[1:] != text[:-1]), n - 1]
    rises = np.r_[text[last[:-1]] < text[last[:-1] + 1], False]
    return np.repeat(rises, np.diff(np.r_[-1, last]))


def _induce(text: np.ndarray, symbols: int, small: np.ndarray, left: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost S suffixes in order."""
    counts = np.bincount(text, minlength=symbols)
    if symbols * BUCKET_COST > len(text):
        return _induce_singly(text, counts, small, left)
    end = np.cumsum(counts)
    begin = end - counts
    order = np.empty(len(text), np.int64)
    seeds = left[np.argsort(text[left], kind="stable")]
    seed_end = np.cumsum(np.bincount(text[left], minlength=symbols))
    head, tail = begin.copy(), end.copy()

    def put(after: np.ndarray, smaller: bool) -> None:
        before = after[after > 0] - 1
        before = before[small[before] == smaller]
        if not len(before):
            return
        kind = text[before]
        by = np.argsort(kind, kind="stable")
        kind, before = kind[by], before[by]
        first = np.flatnonzero(np.r_[True, kind[1:] != kind[:-1]])
        sizes = np.diff(np.r_[first, len(kind)])
        rank = np.arange(len(kind)) - np.repeat(first, sizes)
        if smaller:
            order[tail[kind] - 1 - rank] = before
            tail[kind[first]] -= sizes
        else:
            order[head[kind] + rank] = before
            head[kind[first]] += sizes

    put(np.array([len(text)]), False)
    for c in np.flatnonzero(counts).tolist():
        at = begin[c]
        while at < head[c]:
            at, now = head[c], order[at : head[c]]
            put(now, False)
        put(seeds[seed_end[c - 1] if c else 0 : seed_end[c]], False)
    for c in np.flatnonzero(counts)[::-1].tolist():
        at = end[c]
        while at > tail[c]:
            at, now = tail[c], order[tail[c] : at][::-1]
            put(now, True)
        put(order[begin[c] : head[c]][::-1], True)
    return order


def _induce_singly(text: np.ndarray, counts: np.ndarray, small: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The same for texts of many symbols, position by position."""
    n, end = len(text), np.cumsum(counts)
    symbol, tail, order = text.tolist(), end.tolist(), [n + 1] * n
    for i in reversed(left.tolist()):
        c = symbol[i]
        tail[c] -= 1
        order[tail[c]] = i
    head = (end - counts).tolist()
    # the symbol before each position if that suffix is to be placed in this pass, else -1
    before = np.r_[-1, np.where(small, -1, text), -1].tolist()
    if not small[n - 1]:
        c = symbol[n - 1]
        order[head[c]] = n - 1
        head[c] += 1
    for at in range(n):
        i = order[at]
        c = before[i]
        if c >= 0:
            order[head[c]] = i - 1
            head[c] += 1
    tail = end.tolist()
    before = np.r_[-1, np.where(small, text, -1), -1].tolist()
    for at in range(n - 1, -1, -1):
        i = order[at]
        c = before[i]
        if c >= 0:
            tail[c] -= 1
            order[tail[c]] = i - 1
    return np.array(order)


def common_prefixes(text: np.ndarray, order: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """For each position in text order: the suffix before it in the array (-1: none), and how many
    symbols the two share, 0 where they share fewer than least.

    Where a position's neighbour is one further than the previous position's, it shares one symbol
    less. Only the others are measured, by doubling steps on hashes."""
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    hashes = RollingHash(mix(text.astype(np.uint64) + np.uint64(1)))
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] == before[:-1] + 1) & (before[:-1] >= 0) & (text[before[:-1]] == text[:-1])
    at = np.flatnonzero(~follows & (before >= 0) & (np.maximum(before, np.arange(n)) + least <= n))
    at = at[hashes.of(at, at + least) == hashes.of(before[at], before[at] + least)]
    length = np.full(len(at), least)
    active, step, growing = np.arange(len(at)), 1, True
    while step:
        a, b = at[active] + length[active], before[at[active]] + length[active]
        fits = np.maximum(a, b) + step <= n
        a, b, active = a[fits], b[fits], active[fits]
        active = active[hashes.of(a, a + step) == hashes.of(b, b + step)]
        length[active] += step
        growing = growing and len(active) > 0
        step = step * 2 if growing else step // 2
        active = active if growing else np.arange(len(at))
    shared = np.zeros(n, np.int64)
    shared[at] = length
    source = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    shared = shared[source] - (np.arange(n) - source)
    return before, np.where(shared >= least, shared, 0)
