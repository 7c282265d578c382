"""Packing of tokenised documents into sequences of a fixed length, by best-fit decreasing.

Documents longer than a sequence are first cut into full ones. What remains, longest first, goes where the
least room is left that still holds it; a segment tree over the room left finds that sequence.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchmarq.llm.tables import by_key, only, staged
from benchmarq.llm.tokencount import local_copy
from benchmarq.llm.vocabulary import Remembered
from benchmarq.llm.words import texts

GROUP_ROWS = 100_000


class Room:
    """Open sequences by the room they have left. Node i of the tree tells whether any leaf below it has
    one; leaf r holds the sequences with room r."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.held: list[list[int]] = [[] for _ in range(self.leaves)]
        self.any = bytearray(2 * self.leaves)

    def put(self, room: int, sequence: int) -> None:
        self.held[room].append(sequence)
        node = room + self.leaves
        while node and not self.any[node]:
            self.any[node] = 1
            node //= 2

    def take(self, length: int) -> tuple[int, int] | None:
        """The room and number of the tightest sequence with room for length; it is open no more."""
        node = length + self.leaves
        while not self.any[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.held[room].pop()
        if not self.held[room]:
            self.any[node] = 0
            while node > 1 and not (self.any[node] or self.any[node ^ 1]):
                node //= 2
                self.any[node] = 0
        return room, sequence


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The sequence and offset of each length; lengths come in decreasing order."""
    room, sequences, offsets, count = Room(capacity), [], [], 0
    for length in lengths:
        left, sequence = room.take(length) or (capacity, count)
        count += sequence == count
        sequences.append(sequence)
        offsets.append(capacity - left)
        if left > length:
            room.put(left - length, sequence)
    return sequences, offsets


@lru_cache(maxsize=1)
def _ids(path: str) -> Remembered:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    return Remembered(lambda new: [x.ids for x in library.encode_batch_fast(new, add_special_tokens=False)])


def pieces(documents: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's tokens and end_id, cut into full sequences and a rest: doc_id, start, length,
    ids_crc32, doc_tokens."""
    name = local_copy(documents, vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _ids(SparkFiles.get(name))
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for x in texts(batch.column(1)):
                ids, bounds = ids_of.of(x)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                total = np.diff(bounds)
                count = -(-total // capacity)
                owner = np.repeat(np.arange(len(x)), count)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * capacity
                length = np.minimum(total[owner] - start, capacity)
                first, data = (bounds[owner] + start) * 4, memoryview(ids).cast("B")
                sums = [zlib.crc32(data[a:b]) for a, b in zip(first.tolist(), (first + length * 4).tolist())]
                yield pa.record_batch({"doc_id": keys[x.first + owner], "start": start, "length": length, "ids_crc32": np.array(sums, np.int64), "doc_tokens": total[owner]})

    return documents.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack(documents: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack all documents into sequences of at most capacity tokens.

    A document is its tokens by the tokenizers library, none added, and then end_id; a null or empty text is
    end_id alone. vocabulary is the path of a vocabulary that splits texts at white space. Returns a row for
    each piece: doc_id, start, length, ids_crc32 (of the ids as little-endian unsigned 32-bit numbers),
    doc_tokens, sequence_id, offset. Pieces of a sequence lie end to end from 0. Only groups of about
    GROUP_ROWS pieces are packed together, so that no task grows with the input. Of equally long pieces the one with
    the smallest doc_id and start is placed first. Repeated rows are packed each. Other columns are ignored.
    """
    cut = staged(pieces(only(documents), vocabulary, capacity, end_id))
    groups = max(1, round(cut.count() / GROUP_ROWS))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_key(batches, "group"):
            sequences, offsets = best_fit(group.column("length").to_pylist(), capacity)
            base = group.column("group")[0].as_py() << 32
            group = group.drop_columns("group").append_column("sequence_id", pa.array(base + np.array(sequences))).append_column("offset", pa.array(offsets, pa.int64()))
            yield from group.to_batches()

    dealt = cut.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    # every tie is broken, so that a task that runs again places each piece as before
    order = [F.col("group"), F.col("length").desc(), F.col("doc_id"), F.col("start"), F.col("ids_crc32")]
    return dealt.repartition("group").sortWithinPartitions(*order).mapInArrow(place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
