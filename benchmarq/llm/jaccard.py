"""Documents that share most of their word shingles, and the groups that such links form.

Two sets with enough in common share a token among the first ones of each under any order of all tokens.
Here every order puts another part of the tokens first, rare ones before common ones. Documents that share
first tokens under an order form clusters, each further order splits the clusters of the one before, and
only documents that all orders leave together are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchmarq.llm.tables import by_key, components, only, paired_blocks, staged
from benchmarq.llm.words import LOWER_VALUE, RollingHash, Texts, mix, texts, words

PARTS = 4  # of the tokens; an order starts with one of them
BLOCK_TOKENS = 1 << 20
TOKEN = np.uint64(16)  # tokens are hashes of 48 bits; sorting puts the text's number above them


def token_sets(x: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted hashes of 48 bits, and where each text's begin. A text of
    fewer words is one shingle."""
    found = words(x, LOWER_VALUE)
    hashes, counts = RollingHash(found.hashes), np.diff(found.bounds)
    sizes = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(x)), sizes)
    first = np.repeat(found.bounds[:-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    shingles = hashes.of(first, np.minimum(first + length, found.bounds[owner + 1]))
    keys = np.unique(owner.astype(np.uint64) << np.uint64(48) | shingles >> TOKEN)
    bounds = np.searchsorted(keys, np.arange(len(x) + 1, dtype=np.uint64) << np.uint64(48))
    return (keys & np.uint64((1 << 48) - 1)).astype(np.int64), bounds


def prefix_size(n: np.ndarray, percent: int) -> np.ndarray:
    """Among so many first tokens of a set of n, a set with enough in common has one of its own first."""
    return n - (percent * n + 99) // 100 + 1


def first_tokens(tokens: np.ndarray, bounds: np.ndarray, order: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens that can be among a set's first under an order: those of the order's part, and more in
    fixed order where the part has too few. With them the sets' bounds and the sizes of their parts."""
    n = np.diff(bounds)
    owner = np.repeat(np.arange(len(n)), n)
    rank = mix(tokens.view(np.uint64) + np.uint64(order * 0x9E3779B97F4A7C))
    part = (mix(tokens.view(np.uint64)) % np.uint64(PARTS)).astype(np.int64) == order % PARTS
    by = np.lexsort((rank, ~part, owner)) if len(tokens) else np.zeros(0, np.int64)
    inside = np.bincount(owner[part], minlength=len(n))
    keep = np.where(n > 0, np.maximum(inside, np.minimum(prefix_size(n, percent), n)), 0)
    place = np.arange(len(tokens)) - np.repeat(bounds[:-1], n)
    return tokens[by[place < keep[owner]]], np.r_[0, np.cumsum(keep)], inside


def _sets(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """doc_id, n, node (a hash of the whole set), inside and tokens under the first order."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in texts(batch.column(1)):
                tokens, bounds = token_sets(x, length)
                total = np.r_[np.uint64(0), np.cumsum(mix(tokens.view(np.uint64) ^ np.uint64(length)))]
                chosen, at, inside = first_tokens(tokens, bounds, 0, percent)
                yield pa.record_batch(
                    {"doc_id": batch.column(0).slice(x.first, len(x)), "n": np.diff(bounds), "node": mix(total[bounds[1:]] - total[bounds[:-1]]).view(np.int64), "inside": inside, "tokens": pa.ListArray.from_arrays(at.astype(np.int32), chosen)}
                )

    return staged(documents.mapInArrow(find, "doc_id long, n long, node long, inside long, tokens array<long>"))


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """Nodes that share first tokens within their cluster: node, cluster. Nodes without a partner are left
    out. sets: node, cluster, n, inside, tokens."""
    rows = sets.select("node", "cluster", "n", "inside", F.explode("tokens").alias("token"))
    shared = rows.groupBy("cluster", "token").agg(F.count("*").alias("seen")).where("seen > 1")
    held = rows.join(shared, ["cluster", "token"])
    by_node = held.groupBy("node", "cluster", "n", "inside").agg(F.array_sort(F.collect_set(F.struct("seen", "token"))).alias("common"))
    # tokens seen once come first and link nothing; with too few in the order's part, all are among the first
    size = F.expr(f"n - ({percent} * n + 99) div 100 + 1")
    room = F.when(F.col("inside") <= size, F.size("common")).otherwise(F.greatest(F.lit(0), size - F.col("inside") + F.size("common")))
    first = staged(by_node.select("node", "cluster", F.explode(F.slice("common", F.lit(1), room.cast("int"))["token"]).alias("token")))
    heads = first.groupBy("cluster", "token").agg(F.min("node").alias("head"))
    links = first.join(heads, ["cluster", "token"]).select(F.col("node").alias("a"), F.col("head").alias("b"))
    return components(links).withColumnRenamed("component", "cluster")


def linked(tokens: np.ndarray, bounds: np.ndarray, percent: int, split: int) -> list[tuple[int, int]]:
    """Links between the sets before split and those from it on (split 0: between all), enough of them to
    connect all sets that are connected."""
    sizes, codes = np.diff(bounds), np.unique(tokens, return_inverse=True)[1]
    group, links = np.arange(len(sizes)), []
    here = np.zeros(len(tokens) + 1, bool)
    for i in range(split or len(sizes)):
        low = max(split, i + 1)
        if low >= len(sizes):
            break
        own = codes[bounds[i] : bounds[i + 1]]
        here[own] = True
        both = np.add.reduceat(here[codes[bounds[low] :]], bounds[low:-1] - bounds[low], dtype=np.int64)
        here[own] = False
        near = np.flatnonzero(100 * both >= percent * (sizes[i] + sizes[low:] - both)) + low
        for j in near[group[near] != group[i]].tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((i, j))
    return links


def _compared(sets: DataFrame, percent: int) -> DataFrame:
    """Links a, b between the sets of each cluster. sets: node, cluster, all (tokens).

    A large cluster is dealt into blocks, and each pair of blocks is a task's work of its own."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_key(batches, "cluster", "x", "y"):
            group = group.combine_chunks()
            block, node, held = group.column("block").to_numpy(), group.column("node").to_numpy(), group.column("all").chunk(0)
            at = held.offsets.to_numpy()
            split = int(np.searchsorted(block, block[0], "right")) % len(block)
            if not split and group.column("x")[0].as_py() != group.column("y")[0].as_py():
                continue  # one of the blocks is empty
            links = linked(held.values.to_numpy()[at[0] : at[-1]], at - at[0], percent, split)
            if links:
                yield pa.record_batch({"a": node[[i for i, _ in links]], "b": node[[j for _, j in links]]})

    pairs = paired_blocks(sets.withColumn("size", F.size("all")), "cluster", BLOCK_TOKENS)
    return pairs.select("cluster", "x", "y", "block", "node", "all").mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, length: int = 5, percent: int = 80, orders: int = 3) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their word shingles.

    Letters A-Z count as a-z. A document's set holds its distinct shingles of length words; one with fewer
    words has its whole sequence as its only shingle, one without words has none and is linked with nothing.
    Two documents link when their intersection has at least percent of their union. Returns doc_id,
    n_shingles and component_id, the smallest doc_id that links lead to, itself included. Every
    doc_id gives one row for each of its rows; other columns are ignored.
    """
    documents = only(documents)
    sets = _sets(documents, length, percent)
    filled = sets.where("n > 0")
    clusters = _clusters(filled.withColumn("cluster", F.lit(0).cast("long")), percent)
    first = filled.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    chosen = clusters.join(first, "node").select("doc_id", "node", "cluster")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in texts(batch.column(3)):
                tokens, bounds = token_sets(x, length)
                columns = {k: batch.column(k).slice(x.first, len(x)) for k in ("node", "cluster")}
                yield pa.record_batch(columns | {"all": pa.ListArray.from_arrays(bounds.astype(np.int32), tokens)})

    held = chosen.join(documents, "doc_id").dropDuplicates(["node"]).select("doc_id", "node", "cluster", "text")
    full = staged(held.mapInArrow(whole, "node long, cluster long, all array<long>"))
    for order in range(1, orders):

        def begin(batches: Iterator[pa.RecordBatch], order: int = order) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column = batch.column(2)
                at = column.offsets.to_numpy().astype(np.int64)
                chosen, bounds, inside = first_tokens(column.values.to_numpy()[at[0] : at[-1]], at - at[0], order, percent)
                columns = {"node": batch.column(0), "cluster": batch.column(1), "n": np.diff(at), "inside": inside}
                yield pa.record_batch(columns | {"tokens": pa.ListArray.from_arrays(bounds.astype(np.int32), chosen)})

        rows = full.mapInArrow(begin, "node long, cluster long, n long, inside long, tokens array<long>")
        full = full.drop("cluster").join(_clusters(rows, percent), "node").select("node", "cluster", "all")
    groups = components(_compared(full, percent))
    each = sets.select("doc_id", F.col("n").alias("n_shingles"), "node").join(groups, "node", "left")
    each = each.withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    least = each.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    return each.join(least, "group", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
