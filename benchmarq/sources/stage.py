"""Staging typed intermediate tables between steps.

Long jobs (the monthly cycle, report bundles) reuse the status and league tables
many times. Writing them once as Parquet and reading them back cuts the lineage,
so a lost executor recomputes from the staged files instead of replaying the
whole plan, and every consumer scans the same rows.

Staged tables live under a caller-given folder or, by default, under the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    return spark.conf.get("spark.checkpoint.dir", None)


def new_stage_folder(spark: SparkSession, stage_dir: str | None = None) -> str:
    """A fresh folder for this run's staged tables."""
    base = stage_dir or checkpoint_root(spark)
    if not base:
        raise ValueError(
            "no stage folder: pass stage_dir or set spark.checkpoint.dir to a shared folder"
        )
    return f"{base.rstrip('/')}/stage-{uuid.uuid4().hex}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Tables made in this block delete their shuffle files once they are written. Otherwise these fill the executors'
    disks until the driver collects garbage. Spark settles this when a table is made, not when it is written."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stage_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def folder_writer(df: DataFrame, folders, order) -> DataFrameWriter:
    """A writer of ``df`` into one folder for each value of the columns ``folders``.

    Rows are dealt to tasks in ranges of ``folders`` and ``order``. So one task writes a folder and only a large one is
    split, and there are hardly more files than folders however much is written. The ranges come from a sample, which
    reads ``df`` once more: pass a staged table. A folder takes time however few rows it gets, so the ranges are not
    merged to fewer tasks by their size."""
    spark, keys = df.sparkSession, (*folders, *order)
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys).write.mode("overwrite").partitionBy(*folders)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Tables read in this block look up their folders with a few tasks a core, not with a task for each folder."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def written_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """What earlier batches wrote below ``path``, each in its own partition; no rows before the first."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
