"""Test items in training documents, also edited ones.

All n-grams of a test item are its seeds. A document that holds a seed, and enough of the item's words around it, is
aligned with the item there by the Smith-Waterman method, which allows changed, missing and added words.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchmarq.llm.lines import VALUES
from benchmarq.llm.tables import only
from benchmarq.llm.words import RollingHash, texts, windows_inside, words

GRAM = 3
BLOCK_WORDS = 1_000_000  # of test items that are sent to all tasks at once
MATCH, CHANGE, GAP = 2, -1, -1
SEED_VALUES = VALUES.copy()  # a copy with other numbers is aligned too, but they count as changed
SEED_VALUES[48:58] = VALUES[48]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """The best local alignment's score, and where in the passage it starts and ends."""
    width = len(passage)
    score, begin = np.zeros(width + 1, np.int64), np.arange(width + 1)
    best, places = (0, 0, 0), np.arange(width + 1)
    for word in item.tolist():
        step = score[:-1] + np.where(passage == word, MATCH, CHANGE)
        up = score[1:] + GAP
        now = np.r_[0, np.maximum(np.maximum(step, up), 0)]
        source = np.r_[0, np.where(step >= up, begin[:-1], begin[1:])]
        source = np.where(now > 0, source, places)
        # a gap in the item: the best of all places to the left, less one for each word between
        reach = now - GAP * places
        top = np.maximum.accumulate(reach)
        left = np.maximum.accumulate(np.where(reach == top, places, 0))
        score, begin = top + GAP * places, source[left]
        if (end := int(score.argmax())) and score[end] > best[0]:
            best = int(score[end]), int(begin[end]), end
    return best


def _item_words(items: list[tuple[int, str]], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    parts, bounds = [], [np.zeros(1, np.int64)]
    for x in texts(pa.array([text for _, text in items], pa.string())):
        found = words(x, values)
        parts.append(found.hashes)
        bounds.append(found.bounds[1:] + bounds[-1][-1])
    return np.concatenate(parts or [np.zeros(0, np.uint64)]), np.concatenate(bounds)


def _among(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ones. A table of their low bits rules most out."""
    low, some = np.uint64((1 << 20) - 1), np.zeros(1 << 20, bool)
    some[sorted_values & low] = True
    at = np.flatnonzero(some[values & low])
    place = np.minimum(np.searchsorted(sorted_values, values[at]), len(sorted_values) - 1)
    return at[sorted_values[place] == values[at]]


def _seeds(hashes: np.ndarray, alike: np.ndarray, bounds: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Sorted n-grams of items with their item and place there, by length: GRAM words of the longer items, in which numbers
    are alike, and the whole of each shorter item."""
    found = []
    for length in range(1, GRAM + 1):
        starts = windows_inside(bounds, length)
        owner = np.searchsorted(bounds, starts, "right") - 1
        if length < GRAM:
            whole = np.diff(bounds)[owner] == length
            starts, owner = starts[whole], owner[whole]
        if len(starts):
            grams = RollingHash(hashes if length < GRAM else alike).windows(length)[starts]
            order = np.argsort(grams, kind="stable")
            found.append((length, grams[order], owner[order], starts[order] - bounds[owner[order]]))
    return found


def _found(documents: DataFrame, items: list[tuple[int, str]], least: int) -> DataFrame:
    spark = documents.sparkSession
    hashes, bounds = _item_words(items, VALUES)
    seeds = _seeds(hashes, _item_words(items, SEED_VALUES)[0], bounds)
    held = spark.sparkContext.broadcast((seeds, hashes, bounds, np.array([i for i, _ in items], np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, item_words, item_bounds, names = held.value
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), []
            for x in texts(batch.column(1)):
                found = words(x, SEED_VALUES)
                own_words = None
                tried: dict[tuple[int, int], list[int]] = defaultdict(list)
                best: dict[tuple[int, int], tuple[int, int, int]] = {}
                for length, gram, item, place in seeds:
                    if own_words is None and length < GRAM:
                        own_words = RollingHash(VALUES[x.data]).of(found.starts, found.ends)
                    at = windows_inside(found.bounds, length)
                    here = RollingHash(own_words if length < GRAM else found.hashes).windows(length)[at]
                    hits = _among(gram, here)
                    if not len(hits):
                        continue
                    if own_words is None:
                        own_words = RollingHash(VALUES[x.data]).of(found.starts, found.ends)
                    low, high = np.searchsorted(gram, here[hits]), np.searchsorted(gram, here[hits], "right")
                    document = np.searchsorted(found.bounds, at[hits], "right") - 1
                    for word, i, a, b in zip(at[hits].tolist(), document.tolist(), low.tolist(), high.tolist()):
                        for s in range(a, b):
                            k = int(item[s])
                            own = item_words[item_bounds[k] : item_bounds[k + 1]]
                            from_here, room = word - int(place[s]), len(own) // 4 + 1
                            if any(abs(from_here - t) < room for t in tried[i, k]):
                                continue
                            tried[i, k].append(from_here)
                            first, last = max(int(found.bounds[i]), from_here - 2 * room), min(int(found.bounds[i + 1]), from_here + len(own) + 2 * room)
                            if 100 * np.isin(own, own_words[first:last]).sum() < least * len(own):
                                continue  # too few words for the score
                            score, start, end = align(own, own_words[first:last])
                            offset = first - int(found.bounds[i])
                            place_found = score, -offset - start, offset + end
                            if 100 * score >= least * MATCH * len(own) and place_found > best.get((i, k), (0,)):
                                best[i, k] = place_found
                rows += [(ids[x.first + i], names[k], score / (MATCH * int(item_bounds[k + 1] - item_bounds[k])), -start, end) for (i, k), (score, start, end) in best.items()]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["doc_id", "item_id", "score", "start", "end"])

    if not seeds:
        return spark.createDataFrame([], FOUND)
    return documents.mapInArrow(search, FOUND)


FOUND = "doc_id long, item_id long, score double, start long, end long"


def find_test_items(documents: DataFrame, benchmark: DataFrame, least: int = 50) -> DataFrame:
    """Documents that hold a test item's text or an edited copy: doc_id, item_id, score, start, end.

    benchmark has item_id and text. The score is the alignment's share of a full copy's; only those of least %
    or more are returned, the best place for each document and item, of equally good ones the first. start and end count
    the document's words. Case and trailing punctuation don't matter. Items of one or two words are found only word for
    word. Null or empty texts match nothing; repeated rows are each found. Test items go to all tasks in blocks of bounded size, each with a pass of its own.
    """
    documents = only(documents)
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").dropDuplicates()
    held = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = max(1, math.ceil(held / BLOCK_WORDS))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _found(documents, [tuple(r) for r in rows], least)
        found = part if found is None else found.unionByName(part)
    return found
