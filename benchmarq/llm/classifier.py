"""A quality score for texts: logistic regression on hashed n-grams of words.

The model learns from labelled texts one by one, by follow-the-regularised-leader updates: each weight follows from
the sum of its gradients, stays zero while that sum is small, and moves less the more it has seen. A text's score is
the sparse product of its n-grams with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchmarq.llm.tables import only
from benchmarq.llm.words import BYTE_VALUE, SPACE, RollingHash, Texts, texts, windows_inside

BITS = 18  # weights are kept for 2**BITS hashes of n-grams; weight 0 is every text's
KIND = np.where(SPACE, 0, 2)  # of each byte: white space, part of a word, or a mark
KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def ngrams(x: Texts, longest: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed n-grams of each text: slots, values and the texts' bounds. A word is a stretch of letters and digits
    or of other marks, in its own case. A word and the same one again are one n-gram, whatever the word. Values are the roots of the n-grams' shares; with the constant 1 of slot 0 they
    describe a text whatever its length."""
    kind = np.r_[0, KIND[x.data], 0]
    change = np.flatnonzero(kind[1:] != kind[:-1])
    edges = np.unique(np.r_[change, x.bounds])
    starts = edges[:-1][kind[edges[:-1] + 1] > 0]
    ends = edges[1:][kind[edges[:-1] + 1] > 0]
    hashes, bounds = RollingHash(BYTE_VALUE[x.data]).of(starts, ends), np.searchsorted(starts, x.bounds)
    found, same = RollingHash(hashes), np.r_[hashes[1:] == hashes[:-1], False]
    owner = np.repeat(np.arange(len(x)), np.diff(bounds))
    keys = []
    for n in range(1, longest + 1):
        at = windows_inside(bounds, n)
        slot = found.windows(n)[at] % np.uint64((1 << BITS) - 1) + np.uint64(1)
        if n == 2:
            slot[same[at]] = 1
        keys.append(owner[at] << BITS | slot.astype(np.int64))
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    owner = keys >> BITS
    share = counts / np.bincount(owner, counts, len(x))[owner]
    slots, values = np.r_[np.zeros(len(x), np.int64), keys & ((1 << BITS) - 1)], np.r_[np.ones(len(x)), np.sqrt(share)]
    by = np.argsort(np.r_[np.arange(len(x)), owner], kind="stable")
    return slots[by], values[by], np.r_[0, np.cumsum(np.bincount(owner, minlength=len(x)) + 1)]


class Leader:
    """Weights that follow the regularised leader."""

    def __init__(self, rate: float = 20.0, smooth: float = 1.0, l1: float = 0.05, l2: float = 0.01):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.sums, self.squares = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, slots: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[slots]
        shrunk = np.sign(sums) * np.maximum(np.abs(sums) - self.l1, 0)
        return -shrunk / ((self.smooth + np.sqrt(self.squares[slots])) / self.rate + self.l2)

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(slots)
        gradient = (chance(weights @ values) - label) * values
        squares = self.squares[slots]
        after = squares + gradient**2
        self.sums[slots] += gradient - (np.sqrt(after) - np.sqrt(squares)) / self.rate * weights
        self.squares[slots] = after


def chance(score: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(score, -40, 40)))


def train(documents: DataFrame, labels: DataFrame, most: int = 20_000, passes: int = 50) -> np.ndarray:
    """Learn weights from labelled texts: labels has doc_id and label (1 or 0; others are ignored).

    A document with several labels has the least. Where there are many more than most labelled documents, a hash of
    doc_id chooses about most of them; where there are fewer, they are gone through up to passes times, until most texts
    were seen. One task learns from this bounded sample in the order of that hash, so the same tables give the same
    weights. Without labelled texts all weights are 0.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("label").alias("label"))
    turn = F.xxhash64("doc_id", F.lit("turn"))
    n = max(known.count(), 1)
    share, again = min(1.0, most / n), min(passes, -(-most // n))
    chosen = known.withColumn("turn", turn).where(F.pmod("turn", F.lit(1_000_000)) < int(share * 1_000_000))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in texts(batch.column(2)):
                slots, values, bounds = ngrams(x)
                at = pa.array(bounds.astype(np.int32))
                held = [pa.ListArray.from_arrays(at, v) for v in (slots.astype(np.int32), values.astype(np.float32))]
                yield pa.record_batch([*(batch.column(k).slice(x.first, len(x)) for k in (0, 1)), *held], names=["turn", "label", "slots", "values"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = Leader()
        for batch in batches:
            slots, values = batch.column(2), batch.column(3)
            at = slots.offsets.to_numpy()
            slots, values = slots.values.to_numpy(), values.values.to_numpy().astype(float)
            for label, low, high in zip(batch.column(1).to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                leader.learn(slots[low:high], values[low:high], label)
        weights = leader.weights()
        used = np.flatnonzero(weights)
        yield pa.record_batch({"slot": used.astype(np.int32), "weight": weights[used]})

    held = only(documents).join(F.broadcast(chosen), "doc_id").select("turn", F.col("label").cast("int").alias("label"), "text")
    rows = held.mapInArrow(describe, "turn long, label int, slots array<int>, values array<float>")
    weights = np.zeros(1 << BITS)
    for row in rows.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(again)))).repartition(1).sortWithinPartitions("pass", "turn", "slots").drop("pass").mapInArrow(learn, "slot int, weight double").collect():
        weights[row["slot"]] = row["weight"]
    return weights


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Each text's chance of label 1: doc_id, score. A null text counts as empty, and an empty one has the score that
    its lack of words gives. Each row gives a row, also where doc_id repeats; other columns are ignored."""
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in texts(batch.column(1)):
                slots, values, bounds = ngrams(x)
                total = np.add.reduceat(shared.value[slots] * values, bounds[:-1])
                yield pa.record_batch({"doc_id": batch.column(0).slice(x.first, len(x)), "score": chance(total)})

    return only(documents).mapInArrow(find, "doc_id long, score double")
