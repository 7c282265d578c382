"""Current fact tables kept up to date from a stream of fact loads.

Each micro-batch of new loads is merged into the current table: only the
months the batch touches are read, merged with the same latest-load rule as
the batch job, and written back with dynamic partition overwrite, so other
months are untouched. The merge is idempotent (merging a load twice gives the
same winner), so a micro-batch replayed after a failure cannot double count,
and the checkpoint makes a restarted run continue from the last committed
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchmarq.functions.periods import month_start
from benchmarq.operators import facts


def _current_months(spark: SparkSession, target: str, months: list, schema: str) -> DataFrame | None:
    try:
        existing = spark.read.schema(schema).parquet(target)
    except Exception as exc:  # the target does not exist before the first batch
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    # As literals the months choose the folders to read.
    held = F.col("period").isin([m for m in months if m is not None])
    return existing.where(held | F.col("period").isNull() if None in months else held)


def merge_batch(spark: SparkSession, loads: DataFrame, target: str, value_columns) -> None:
    """Upsert one batch of raw loads into the current table at ``target``
    (Parquet partitioned by month)."""
    incoming = facts.current_facts(loads, value_columns)
    cols = [*facts.KEY, *value_columns, "loaded_at"]
    incoming = incoming.select(*cols)
    months = [row["period"] for row in loads.select(month_start("period").alias("period")).distinct().collect()]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in incoming.schema.fields)
    existing = _current_months(spark, target, months, schema)
    merged = incoming if existing is None else facts.current_facts(
        existing.select(*cols).unionByName(incoming), value_columns)
    # Materialise the merge before replacing the months it was read from.
    staging = f"{target}/_merge"
    merged.write.mode("overwrite").parquet(staging)
    (spark.read.parquet(staging).select(*cols).hint("rebalance", "period").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(target))


def start_current_facts(spark: SparkSession, source_dir: str, file_glob: str, schema: str, target: str,
                        checkpoint: str, value_columns, max_files: int | None = None):
    """Stream fact load files into the current table; returns the query
    (trigger: everything available now)."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return (
        reader.parquet(source_dir).writeStream
        .foreachBatch(lambda df, _: merge_batch(spark, df, target, value_columns))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_current(spark: SparkSession, target: str, value_columns, schema=None) -> DataFrame:
    """The current table with its columns in the usual order. ``schema``, that of the raw loads, lets a table without
    rows be read."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(target).select(*facts.KEY, *value_columns, "loaded_at")
