"""Token counts by byte-pair merging, without making any token.

A word starts as its symbols. A heap gives the adjacent pair with the lowest rank, a linked list joins it,
and each merge leaves one symbol less. So a word's count is its symbols less its merges.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from benchmarq.llm.tables import only
from benchmarq.llm.vocabulary import Remembered
from benchmarq.llm.words import texts


class Merges:
    """The merge ranks of a vocabulary file in the tokenizers library's JSON format."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        model, library = held["model"], Tokenizer.from_file(path)
        if model["type"] != "BPE" or model.get("ignore_merges") or model.get("continuing_subword_prefix"):
            raise ValueError("only plain byte-pair vocabularies are supported")
        self.ids, self.end = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = (tuple(m) if isinstance(m, list) else tuple(m.split(" ", 1)) for m in model["merges"])
        self.ranks = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.split, self.normal = library.pre_tokenizer.pre_tokenize_str, library.normalizer.normalize_str if library.normalizer else str
        added = sorted((x["content"] for x in held["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.piece = lru_cache(maxsize=1 << 17)(self.count)

    def count(self, piece: str) -> int:
        """Tokens of one piece: its symbols less the merges that the ranks allow."""
        symbols = [self.ids[c] for c in piece[:-1]] + [self.ids[piece[-1] + self.end]]
        n = left = len(symbols)
        ranks, after, before = self.ranks, list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*found, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (found := ranks.get(pair))]
        heapq.heapify(heap)
        while heap:
            _, merged, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or (symbols[i], symbols[j]) != pair:
                continue  # a merge beside it came first
            symbols[i], symbols[j] = merged, -1
            left -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if found := ranks.get(pair := (merged, symbols[k])):
                    heapq.heappush(heap, (*found, i, pair))
            if (h := before[i]) >= 0 and (found := ranks.get(pair := (symbols[h], merged))):
                heapq.heappush(heap, (*found, h, pair))
        return left

    def word(self, word: str) -> int:
        """Tokens of a word; an added token's text inside it counts as that one token."""
        parts = self.added.split(word) if self.added and self.added.search(word) else [word]
        return len(parts) - 1 + sum(self.piece(piece) for part in parts if part for piece, _ in self.split(self.normal(part)))


@lru_cache(maxsize=1)
def _counts(path: str) -> Remembered:
    merges = Merges(path)
    return Remembered(lambda new: [[merges.word(w)] for w in new])


def local_copy(df: DataFrame, path: str) -> str:
    """Send a small file to every executor; returns its name for SparkFiles."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """The number of tokens of each whole text: doc_id, n_bytes, n_tokens.

    vocabulary is the path of a byte-pair vocabulary that splits texts at white space. Texts of added tokens
    inside a text count as those tokens; none are added before or after. A null text counts as empty and has
    no token. Rows with equal doc_id each give a row; other columns are ignored.
    """
    documents = only(documents)
    name = local_copy(documents, vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(SparkFiles.get(name))
        for batch in batches:
            for x in texts(batch.column(1)):
                each, bounds = counts.of(x)
                total = np.r_[0, np.cumsum(each, dtype=np.int64)]
                yield pa.record_batch({"doc_id": batch.column(0).slice(x.first, len(x)), "n_bytes": np.diff(x.bounds), "n_tokens": total[bounds[1:]] - total[bounds[:-1]]})

    return documents.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
