"""Helpers on Spark tables that several operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchmarq.sources.stage import new_stage_folder, shuffles_freed


def staged(df: DataFrame) -> DataFrame:
    """Write df to a new folder under the session's shared checkpoint folder and read it back.

    Later steps then start from the files, also when an executor is lost, so what was shuffled to make them is freed."""
    path = new_stage_folder(df.sparkSession)
    with shuffles_freed(df.sparkSession):
        df.select("*").write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only(documents: DataFrame) -> DataFrame:
    """The two columns that text operators read; other columns can have any name. Rows without a
    doc_id are left out, as no result could name them."""
    return documents.where(documents["doc_id"].isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def by_key(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The rows of each key as one table, from batches in which equal keys stand together."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for column in columns:
            new[1:] |= column[1:] != column[:-1]
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for low, high in zip(cuts[:-1], cuts[1:]):
            key = tuple(column[low] for column in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def block_pairs(rows: DataFrame, group: str, most: int, sizes: DataFrame | None = None) -> DataFrame:
    """Rows dealt for comparing all within each group, whatever its size.

    rows has the group's column and node, sizes the group's column and size (left out: they are in rows). A group whose sizes add up to more than most is dealt into blocks
    by a hash of node, and every pair of blocks x <= y is a set of rows of its own. Rows come in no order."""
    blocks = (rows if sizes is None else sizes).groupBy(group).agg(F.ceil(F.sum("size") / most).cast("int").alias("blocks"))
    dealt = rows.join(blocks, group).withColumn("block", F.pmod(F.xxhash64("node"), F.greatest("blocks", F.lit(1))).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1))
    pairs = dealt.withColumn("other", other).withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")})
    return pairs.drop("other", "blocks")


def paired_blocks(rows: DataFrame, group: str, most: int, sizes: DataFrame | None = None) -> DataFrame:
    """The rows of block_pairs, each set whole and sorted by group, x, y and block."""
    return block_pairs(rows, group, most, sizes).repartition(group, "x", "y").sortWithinPartitions(group, "x", "y", "block")


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b long): node, component; the component is its smallest node.

    Each round every node joins the neighbour that a hash of that round puts first, itself included,
    and the graph of joined nodes goes on. Nodes fall by a constant factor a round, whatever the
    graph's shape. Only counts reach the driver."""
    edges = staged(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    ends = lambda e: e.select("a", "b").unionAll(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    found, turn = None, 0
    while not edges.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("node"))
        near = ends(edges).groupBy("a").agg(F.min(order("b")).alias("best"))
        first = staged(near.select("a", F.least("best", order("a"))["node"].alias("to")))
        step = first.select(F.col("a").alias("at"), "to")
        if found is None:
            found = step.select(F.col("at").alias("node"), F.col("to").alias("root"))
        else:
            found = staged(found.join(step, found["root"] == step["at"], "left").select("node", F.coalesce("to", "root").alias("root")))
        moved = edges.join(first.withColumnRenamed("to", "x"), "a").select("x", F.col("b").alias("a")).join(first.withColumnRenamed("to", "y"), "a")
        edges = staged(moved.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        turn += 1
    if found is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    least = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(least, "root").select("node", "component")
