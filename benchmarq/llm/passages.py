"""Passages of a fixed number of words that repeat, within a document or across documents.

Every window of words has a Rabin-Karp hash, and Spark counts the windows. Counting starts from runs
of neighbouring windows (see ``runs``): a run whose gram stands nowhere else holds no repeat, copies of
a whole run count as one row, and only runs that differ but share a gram are opened into windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchmarq.llm.runs import runs
from benchmarq.llm.tables import only, staged
from benchmarq.llm.words import BYTE_VALUE, RollingHash, Texts, texts, words

Sequence = Callable[[Texts], tuple[np.ndarray, np.ndarray]]


def of_words(x: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each word's hash, and where each text's words begin."""
    found = words(x)
    return found.hashes, found.bounds


def of_bytes(x: Texts) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_VALUE[x.data], x.bounds


def repeated_runs(documents: DataFrame, sequence: Sequence, window: int, steps: int) -> DataFrame:
    """Runs whose gram occurs more than once: doc_id, start, size, gram, body, place, staged."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for x in texts(batch.column(1)):
                values, bounds = sequence(x)
                r = runs(RollingHash(values), bounds, window, steps)
                owner = np.searchsorted(bounds, r.starts, "right") - 1
                yield pa.record_batch(
                    {"doc_id": ids[x.first + owner], "start": (r.starts - bounds[owner]).astype(np.int32), "size": r.sizes.astype(np.int32), "gram": r.grams.astype(np.int64), "body": r.bodies.astype(np.int64), "place": r.places.astype(np.int32)}
                )

    found = documents.mapInArrow(find, "doc_id long, start int, size int, gram long, body long, place int")
    again = found.groupBy("gram").count().where("count > 1").select("gram")
    return staged(found.join(again, "gram").select("doc_id", "start", "size", "gram", "body", "place"))


def distinct_runs(found: DataFrame) -> DataFrame:
    """One row for each different run: gram, body, where it stands first (doc_id, start), size, place, copies."""
    first = F.min(F.struct("doc_id", "start")).alias("first")
    each = found.groupBy("gram", "body").agg(first, F.first("size").alias("size"), F.first("place").alias("place"), F.count("*").alias("copies"))
    return each.select("gram", "body", "first.doc_id", "first.start", "size", "place", "copies")


def by_document(rows: DataFrame, *columns: str) -> DataFrame:
    """Each document's rows as one array, spans. A document's text bounds its length."""
    return rows.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("spans"))


def window_rows(documents: DataFrame, chosen: DataFrame, sequence: Sequence, window: int) -> DataFrame:
    """A row for each window in the chosen runs: gram, hash, doc_id, start."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, spans = batch.column(0).to_numpy(), batch.column(2)
            at, parts = spans.offsets.to_numpy(), spans.values
            start, size, gram = (parts.field(k).to_numpy() for k in range(3))
            for x in texts(batch.column(1)):
                values, bounds = sequence(x)
                low, high = at[x.first], at[x.first + len(x)]
                sizes = size[low:high]
                owner = np.repeat(np.arange(len(x)), np.diff(at[x.first : x.first + len(x) + 1]))
                inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                place = np.repeat(start[low:high], sizes) + inside
                first = np.repeat(bounds[owner], sizes) + place
                yield pa.record_batch(
                    {"gram": np.repeat(gram[low:high], sizes), "hash": RollingHash(values).of(first, first + window).view(np.int64), "doc_id": ids[x.first + np.repeat(owner, sizes)], "start": place.astype(np.int32)}
                )

    held = documents.join(by_document(chosen, "start", "size", "gram"), "doc_id").select("doc_id", "text", "spans")
    return held.mapInArrow(cut, "gram long, hash long, doc_id long, start int")


def later_windows(documents: DataFrame, window: int) -> DataFrame:
    """Windows of words that also start earlier: doc_id, start, size (windows from start on)."""
    found = repeated_runs(documents, of_words, window, (window * 4 // 5).bit_length() - 1)
    each = distinct_runs(found)
    copies = each.where("copies > 1").select("gram", "body", F.struct("doc_id", "start").alias("first"))
    whole = found.join(copies, ["gram", "body"]).where(F.struct("doc_id", "start") != F.col("first"))
    mixed = each.groupBy("gram").count().where("count > 1").select("gram")
    opened = staged(window_rows(documents, each.join(mixed, "gram"), of_words, window))
    earliest = opened.groupBy("gram", "hash").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first")).where("n > 1")
    single = opened.join(earliest, ["gram", "hash"]).where(F.struct("doc_id", "start") != F.col("first"))
    return whole.select("doc_id", "start", "size").unionByName(single.select("doc_id", "start", F.lit(1).alias("size")))


def covered(start: np.ndarray, size: np.ndarray, window: int, length: int) -> np.ndarray:
    """Which of length items the windows cover."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + size + window - 1, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word in a window of words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before it in the same document. Windows are
    judged on the texts as given, and may overlap. Returns doc_id, n_words, removed (array of maximal
    runs of removed words: start, length) and text, the kept words joined by one space. A null text
    counts as empty; a text of fewer words than a window stays. Rows with
    equal doc_id and text count as one document. Other columns are ignored.
    """
    documents = only(documents)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2)
            at, parts = spans.offsets.to_numpy(), spans.values
            start, size = parts.field(0).to_numpy(), parts.field(1).to_numpy()
            counts, removed, kept = [], [], []
            for x in texts(batch.column(1)):
                w, data = words(x), x.data.tobytes()
                for i in range(len(x)):
                    low, high = at[x.first + i], at[x.first + i + 1]
                    first, last = w.bounds[i], w.bounds[i + 1]
                    gone = covered(start[low:high], size[low:high], window, last - first)
                    edge = np.flatnonzero(np.diff(np.r_[False, gone, False]))
                    counts.append(last - first)
                    removed.append([{"start": a, "length": b - a} for a, b in edge.reshape(-1, 2).tolist()])
                    stay = np.flatnonzero(~gone) + first
                    kept.append(b" ".join([data[a:b] for a, b in zip(w.starts[stay].tolist(), w.ends[stay].tolist())]).decode("utf-8", "replace"))
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, SPANS), pa.array(kept, pa.string())], names=["doc_id", "n_words", "removed", "text"])

    marks = by_document(later_windows(documents, window), "start", "size")
    held = documents.join(marks, "doc_id", "left").select("doc_id", "text", F.coalesce("spans", F.array().cast(marks.schema["spans"].dataType)).alias("spans"))
    return held.mapInArrow(keep, "doc_id long, n_words long, removed array<struct<start: long, length: long>>, text string")


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
