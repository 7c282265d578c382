"""Byte strings of a fixed length that occur more than once, by suffix arrays.

Equal strings have the same smallest gram (see ``runs``), so all places of one gram go to one shard.
A shard gets a suffix array, and neighbours in it that share enough bytes are repeats. Copies of a whole
run of strings count as one text with a number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchmarq.llm.passages import SPANS, by_document, covered, distinct_runs, of_bytes, repeated_runs, window_rows
from benchmarq.llm.suffixes import common_prefixes, suffix_array
from benchmarq.llm.tables import by_key, only, staged
from benchmarq.llm.words import BYTE_VALUE, RollingHash, mix, texts

SHARD_BYTES = 4 << 20
BANDS = 4


def _pieces(documents: DataFrame, chosen: DataFrame, window: int) -> DataFrame:
    """The bytes that each chosen run's windows cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2)
            at, parts = spans.offsets.to_numpy(), spans.values
            start, size = parts.field(0).to_numpy(), parts.field(1).to_numpy()
            for x in texts(batch.column(1)):
                data, low, high = x.data.tobytes(), at[x.first], at[x.first + len(x)]
                owner = np.repeat(np.arange(len(x)), np.diff(at[x.first : x.first + len(x) + 1]))
                first = (x.bounds[owner] + start[low:high]).tolist()
                last = (x.bounds[owner] + start[low:high] + size[low:high] + window - 1).tolist()
                columns = [batch.column(0).take(pa.array(x.first + owner)), *(parts.field(k).slice(low, high - low) for k in range(4))]
                yield pa.record_batch([*columns, pa.array([data[a:b] for a, b in zip(first, last)], pa.binary())], names=["doc_id", "start", "size", "gram", "place", "piece"])

    held = documents.join(by_document(chosen, "start", "size", "gram", "place"), "doc_id").select("doc_id", "text", "spans")
    return held.mapInArrow(cut, "doc_id long, start int, size int, gram long, place int, piece binary")


def _narrowed(data: np.ndarray, bounds: np.ndarray, gram: np.ndarray, place: np.ndarray, size: np.ndarray, window: int, gram_length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, the first and last window that can repeat (none: first after last).

    Windows are dealt into bands by how far the gram lies from their start. All windows of a band hold
    a common core, which must stand in another piece at the same distance from the same gram."""
    hashes, reach = RollingHash(BYTE_VALUE[data]), window - gram_length
    low, high = np.full(len(gram), 1 << 40), np.full(len(gram), -1)
    width = reach // BANDS + 1
    for near in range(0, reach + 1, width):
        far = min(near + width - 1, reach)  # gram from near to far bytes after the window's start
        first, last = np.maximum(place - far, 0), np.minimum(place - near, size - 1)
        held = np.flatnonzero(first <= last)
        core = bounds[held] + place[held] - near
        key = hashes.of(core, core + window - (far - near)) ^ mix(gram[held].view(np.uint64))
        _, same, count = np.unique(key, return_inverse=True, return_counts=True)
        held = held[count[same] > 1]
        low[held] = np.minimum(low[held], first[held])
        high[held] = np.maximum(high[held], last[held])
    return low, high


def repeated_in(pieces: pa.Table, window: int, gram_length: int) -> pa.RecordBatch:
    """Windows in a shard's pieces that another place in the shard holds too: doc_id, start, size."""
    pieces = pieces.combine_chunks()
    ids, start, size, gram, place = (pieces.column(k).to_numpy() for k in range(5))
    text = [np.frombuffer(x.as_buffer(), np.uint8) for x in pieces.column(5)]
    bounds = np.cumsum([0, *map(len, text)])
    low, high = _narrowed(np.concatenate(text), bounds, gram, place, size, window, gram_length)
    chosen = np.flatnonzero(low <= high)
    # symbol 0 ends each piece; bytes follow from 1
    joined = np.concatenate([np.r_[text[i][low[i] : high[i] + window].astype(np.int64) + 1, 0] for i in chosen.tolist()] or [np.zeros(0, np.int64)])
    lengths = high[chosen] - low[chosen] + window + 1
    first = np.cumsum(lengths) - lengths
    found = np.zeros(len(joined) + 1, bool)
    if len(joined):
        before, shared = common_prefixes(joined, suffix_array(joined, 257), window)
        both = np.flatnonzero(shared >= window)
        found[both] = found[before[both]] = True
        for at in range(window):  # windows that would reach over a piece's end
            found[first + lengths - 1 - at] = False
    edge = np.flatnonzero(np.diff(np.r_[False, found].astype(np.int8))).reshape(-1, 2)
    owner = np.searchsorted(first, edge[:, 0], "right") - 1
    at = start[chosen[owner]] + low[chosen[owner]] + edge[:, 0] - first[owner]
    return pa.record_batch({"doc_id": ids[chosen[owner]], "start": at.astype(np.int32), "size": (edge[:, 1] - edge[:, 0]).astype(np.int32)})


def repeated_windows(documents: DataFrame, window: int, crowd: int) -> DataFrame:
    """Byte windows that occur more than once: doc_id, start, size (windows from start on)."""
    steps = (window * 2 // 3).bit_length() - 1
    found = repeated_runs(documents, of_bytes, window, steps)
    each = distinct_runs(found)
    whole = found.join(each.where("copies > 1").select("gram", "body"), ["gram", "body"])
    variants = each.groupBy("gram").count().where("count > 1")
    mixed = staged(each.join(variants, "gram"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in by_key(batches, "gram"):
            held.append(group)
            size += group.nbytes
            if size >= SHARD_BYTES:
                yield repeated_in(pa.concat_tables(held), window, window - (1 << steps) + 1)
                held, size = [], 0
        if held:
            yield repeated_in(pa.concat_tables(held), window, window - (1 << steps) + 1)

    shards = _pieces(documents, mixed.where(F.col("count") <= crowd), window).repartition("gram").sortWithinPartitions("gram")
    sorted_out = shards.mapInArrow(search, "doc_id long, start int, size int")
    # a gram with more variants than a shard should hold: its windows are counted one by one
    opened = staged(window_rows(documents, mixed.where(F.col("count") > crowd), of_bytes, window))
    again = opened.groupBy("gram", "hash").count().where("count > 1")
    single = opened.join(again, ["gram", "hash"]).select("doc_id", "start", F.lit(1).alias("size"))
    return whole.select("doc_id", "start", "size").unionByName(sorted_out).unionByName(single)


def remove_repeated_bytes(documents: DataFrame, window: int = 400, crowd: int = 4000) -> DataFrame:
    """Remove every byte in a string of window bytes that also starts anywhere else.

    Texts are taken as UTF-8 bytes; all copies of a string go, the first one too, and copies may overlap.
    Strings never reach over the end of a text. Returns doc_id, n_bytes, removed (array of maximal runs of
    removed bytes: start, length) and kept, the other bytes. A null text counts as empty; a text of
    fewer bytes than a window stays. Rows with equal doc_id and text count as one document. Other columns
    are ignored. A gram that more than crowd different runs share isn't sorted in one shard; Spark
    counts hashes of its windows instead.
    """
    documents = only(documents)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2)
            at, parts = spans.offsets.to_numpy(), spans.values
            start, size = parts.field(0).to_numpy(), parts.field(1).to_numpy()
            counts, removed, kept = [], [], []
            for x in texts(batch.column(1)):
                for i in range(len(x)):
                    low, high, data = at[x.first + i], at[x.first + i + 1], x.data[x.bounds[i] : x.bounds[i + 1]]
                    gone = covered(start[low:high], size[low:high], window, len(data))
                    edge = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
                    counts.append(len(data))
                    removed.append([{"start": a, "length": b - a} for a, b in edge.reshape(-1, 2).tolist()])
                    kept.append(data[~gone].tobytes())
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, SPANS), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    marks = by_document(repeated_windows(documents, window, crowd), "start", "size")
    held = documents.join(marks, "doc_id", "left").select("doc_id", "text", F.coalesce("spans", F.array().cast(marks.schema["spans"].dataType)).alias("spans"))
    return held.mapInArrow(keep, "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary")
