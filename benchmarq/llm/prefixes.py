"""The tree of conversations that begin alike.

Each prefix of a conversation has a digest. A count-min sketch over all digests proves most prefixes to be the only one
of their kind; their nodes are made where they stand. Only the others are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benchmarq.llm.tables import staged
from benchmarq.llm.words import mix

ROWS = 2  # of the sketch
WIDEST = 27  # at most 2**WIDEST counters in each; then 32 MB are sent to each executor
BLOCK = 1 << 12  # counters that are merged together
FEW = 1000
NODE = "struct<a: long, b: long>"
ROOT = "named_struct('a', 0L, 'b', 0L)"  # the node of the empty beginning


def _along(rows: DataFrame, totals: dict[str, tuple[Column, Callable, Callable]], backwards: bool = False) -> DataFrame:
    """Running totals along each conversation, in new columns: name -> (what, aggregate, how two aggregates add up).

    rows has conv_id and at, whose high bits tell the part that holds a turn. A conversation in several parts is added
    up part by part, so none has to fit a task. There are no more such cuts than parts, hence the broadcast."""
    order = lambda c: F.col(c).desc() if backwards else F.col(c)
    rows = rows.withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("conv_id", "part").agg(*(total(what).alias(f"{name}_before") for name, (what, total, _) in totals.items()))
    earlier = Window.partitionBy("conv_id").orderBy(order("part")).rowsBetween(Window.unboundedPreceding, -1)
    cut = parts.withColumn("earlier", F.count("*").over(earlier))
    cut = cut.withColumns({f"{name}_before": total(F.col(f"{name}_before")).over(earlier) for name, (_, total, _) in totals.items()})
    # an aggregate of aggregates: counts are given as sums of ones
    here = Window.partitionBy("conv_id", "part").orderBy(order("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({name: total(what).over(here) for name, (what, total, _) in totals.items()})
    rows = rows.join(F.broadcast(cut.where("earlier > 0").drop("earlier")), ["conv_id", "part"], "left")
    both = {name: F.when(F.col(f"{name}_before").isNull(), F.col(name)).otherwise(add(F.col(name), F.col(f"{name}_before"))) for name, (_, _, add) in totals.items()}
    return rows.withColumns(both).drop("part", *(f"{name}_before" for name in totals))


ADDED = (F.sum, lambda x, y: x + y)
MIXED = (F.bit_xor, lambda x, y: x.bitwiseXOR(y))


def numbered(turns: DataFrame) -> DataFrame:
    """The turns of each conversation in order: conv_id, at, role, text, depth (from 1).

    turns has conv_id, turn, role and text; other columns are ignored. Null turns come first, and equal ones follow role
    and text. A null role or text becomes empty; turns without a conv_id are left out."""
    text = lambda c: F.coalesce(turns[c].cast("string"), F.lit("")).alias(c)
    rows = turns.where(turns["conv_id"].isNotNull()).select(turns["conv_id"].cast("long").alias("conv_id"), turns["turn"], text("role"), text("text"))
    order = ["conv_id", "turn", "role", "text"]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = staged(dealt.select("conv_id", F.monotonically_increasing_id().alias("at"), "role", "text"))
    return _along(dealt, {"depth": (F.lit(1), *ADDED)})


def _slots(digests: np.ndarray, bits: int) -> list[np.ndarray]:
    return [(mix(digests.view(np.uint64) + np.uint64(k)) >> np.uint64(64 - bits)).astype(np.int64) for k in range(1, ROWS + 1)]


def _sketch(prefixes: DataFrame) -> tuple[int, np.ndarray]:
    """A count-min sketch of all nodes: its width in bits and, for each row and counter, whether it exceeds 1."""
    bits = min(WIDEST, max(16, (4 * prefixes.count()).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((ROWS, 1 << bits), np.uint8)  # 2 stands for more
        for batch in batches:
            for k, slots in enumerate(_slots(batch.column(0).field(0).to_numpy(), bits)):
                slots, n = np.unique(slots, return_counts=True)
                counts[k, slots] = np.minimum(counts[k, slots] + np.minimum(n, 2), 2)
        blocks = counts.reshape(-1, BLOCK)
        for held in np.array_split(np.flatnonzero(blocks.any(1)), 1 + len(blocks) // FEW):
            yield pa.record_batch({"block": held.astype(np.int32), "counts": pa.array([x.tobytes() for x in blocks[held]], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, kept = -1, np.zeros(BLOCK, np.int64)
        ready = lambda block, sums: pa.record_batch({"block": np.array([block], np.int32), "more": pa.array([np.packbits(sums > 1).tobytes()], pa.binary())})
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if block != last:
                    if last >= 0:
                        yield ready(last, kept)
                    last, kept = block, np.zeros(BLOCK, np.int64)
                kept += np.frombuffer(counts, np.uint8)
        if last >= 0:
            yield ready(last, kept)

    more = np.zeros((ROWS << bits) // 8, np.uint8)
    counts = prefixes.select("node").mapInArrow(count, "block int, counts binary").repartition("block").sortWithinPartitions("block")
    for block, packed in counts.mapInArrow(merge, "block int, more binary").collect():
        more[block * BLOCK // 8 : (block + 1) * BLOCK // 8] = np.frombuffer(packed, np.uint8)
    return bits, more.reshape(ROWS, -1)


def _screened(prefixes: DataFrame) -> DataFrame:
    """Add whether a node, and the one above it, may have several conversations."""
    bits, more = _sketch(prefixes)
    sketch = prefixes.sparkSession.sparkContext.broadcast(more)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = []
            for column in ("node", "parent"):
                digests = batch.column(column).field(0).to_numpy()
                seen = [sketch.value[k][s >> 3] >> (7 - (s & 7)) & 1 for k, s in enumerate(_slots(digests, bits))]
                marks.append(pa.array(np.logical_and.reduce(seen) | (digests == 0)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *marks], names=[*batch.schema.names, "shared", "parent_shared"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prefixes.schema)
    return staged(prefixes.mapInArrow(screen, f"{kinds}, shared boolean, parent_shared boolean"))


def _ends(rows: DataFrame) -> DataFrame:
    """The hash of each node's conv_ids in order: node, ends_sha256. A large node's ids are joined in blocks, which then
    pass through the hash one by one."""
    block = F.shiftright("conv_id", 8).alias("block")
    texts = rows.groupBy("node", block).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, hashlib.sha256()
        ready = lambda: pa.record_batch({"node": pa.array([last], pa.struct([("a", pa.int64()), ("b", pa.int64())])), "ends_sha256": [held.hexdigest()]})
        for batch in batches:
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node == last:
                    held.update(b",")
                else:
                    if last:
                        yield ready()
                    last, held = node, hashlib.sha256()
                held.update(ids.encode())
        if last:
            yield ready()

    return texts.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(digest, f"node {NODE}, ends_sha256 string")


def _under(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Add parent_conv_id. parents: node, conv_id, n_children. Parents of more than a thousandth of all nodes, of which
    there are less than a thousand, are broadcast; the nodes below the others are shuffled."""
    known = parents.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    most = (known.agg(F.sum("n_children")).first()[0] or 0) // FEW
    large, small = (known.where(condition).drop("n_children") for condition in (F.col("n_children") > most, F.col("n_children") <= most))
    if most < FEW:
        return nodes.join(known.drop("n_children"), "parent")
    below = nodes.join(F.broadcast(large.select("parent")), "parent", "left_anti").join(small, "parent")
    return nodes.join(F.broadcast(large), "parent").unionByName(below)


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of a conversation, from the empty one (depth 0) on.

    turns has conv_id, turn, role and text, see numbered. conversations has the conv_id of all conversations, where some
    have no turns. Returns conv_id (the smallest that begins so), depth (turns), parent_conv_id (null at depth 0),
    n_convs (conversations that begin so), n_children, n_leaves (beginnings that none continues, among it and those
    below), saved_tokens (for it and those below: characters of the last text times all conversations but one) and
    ends_sha256 (of the conv_ids of conversations that end here, ascending, joined by commas). Repeated conversations
    count each. Without conversations there is no row.
    """
    rows = numbered(turns)
    hashed = [F.xxhash64("depth", "role", "text"), F.xxhash64("text", "role", "depth")]
    rows = rows.select("conv_id", "at", "depth", F.length("text").cast("long").alias("chars"), hashed[0].alias("a"), hashed[1].alias("b"))
    rows = _along(rows, {"all_a": (F.col("a"), *MIXED), "all_b": (F.col("b"), *MIXED)})
    rows = _along(rows, {"left": (F.lit(1), *ADDED)}, backwards=True)
    node = F.struct(F.col("all_a").alias("a"), F.col("all_b").alias("b"))
    parent = F.when(F.col("depth") == 1, F.expr(ROOT)).otherwise(F.struct(F.col("all_a").bitwiseXOR(F.col("a")).alias("a"), F.col("all_b").bitwiseXOR(F.col("b")).alias("b")))
    prefixes = _screened(staged(rows.select("conv_id", "at", "depth", "chars", (F.col("left") - 1).alias("after"), node.alias("node"), parent.alias("parent"))))

    begun = prefixes.where("depth = 1").select("conv_id")
    starts = begun.withColumn("after", F.lit(1).cast("long"))
    if conversations is not None:
        known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        starts = starts.unionByName(known.join(begun, "conv_id", "left_anti").withColumn("after", F.lit(0).cast("long")))
    zero = F.lit(0).cast("long")
    starts = starts.select("conv_id", F.lit(-1).cast("long").alias("at"), zero.alias("depth"), zero.alias("chars"), "after", F.expr(ROOT).alias("node"), F.lit(None).cast(NODE).alias("parent"), F.lit(False).alias("parent_shared"))
    shared, single = prefixes.where("shared").drop("shared"), prefixes.where("not shared")
    members = shared.unionByName(starts)
    each = members.groupBy("node").agg(
        F.min(F.struct("conv_id", "at")).alias("first"), F.count("*").alias("n_convs"), F.max("depth").alias("depth"), F.max("chars").alias("chars"), F.max("after").alias("after"), F.max("parent").alias("parent"), F.max("parent_shared").alias("parent_shared")
    )
    each = staged(each.select("node", "first.*", "n_convs", "depth", "parent", "parent_shared", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), (F.col("after") == 0).cast("long").alias("leaf")))

    # A node counts for its first conversation; each conversation passes on what it holds from a depth on to its node there
    ends = single.where("after = 0").select("conv_id", "at", zero.alias("saved"), F.lit(1).cast("long").alias("leaf"))
    own = each.where("depth > 0").select("conv_id", "at", "saved", "leaf").unionByName(ends).withColumn("node", F.lit(None).cast(NODE))
    passed = own.unionByName(shared.select("conv_id", "at", zero.alias("saved"), zero.alias("leaf"), "node"))
    passed = _along(passed, {"all_saved": (F.col("saved"), *ADDED), "leaves": (F.col("leaf"), *ADDED)}, backwards=True)
    below = passed.where("node is not null").groupBy("node").agg(F.sum("all_saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))
    top = each.select("saved", "leaf").unionByName(ends.select("saved", "leaf")).agg(F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))
    below = below.unionByName(top.withColumn("node", F.expr(ROOT)))

    children = each.where("parent_shared").select("parent").unionByName(single.where("parent_shared").select("parent"))
    children = children.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = each.drop("saved", "leaf").join(below, "node").join(children, "node", "left").join(_ends(members.where("after = 0")), "node", "left")
    none = F.sha2(F.lit(""), 256)
    nodes = staged(nodes.withColumns({"n_children": F.coalesce("n_children", zero), "ends_sha256": F.coalesce("ends_sha256", none)}))
    one = F.lit(1).cast("long")
    tails = single.select(
        "conv_id", "depth", "parent", "parent_shared", one.alias("n_convs"), F.least("after", one).alias("n_children"), one.alias("n_leaves"), zero.alias("saved_tokens"), F.when(F.col("after") == 0, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(none).alias("ends_sha256")
    )
    every = nodes.select(tails.columns).unionByName(tails)
    found = _under(every.where("parent_shared"), nodes)
    alone = every.where("not parent_shared").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    return found.unionByName(alone).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
