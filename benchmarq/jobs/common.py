"""Shared plumbing for jobs: input tables, the reporting month and output folders.

A job is a function ``(spark, data_dir, **params) -> DataFrame``. It reads the
input tables of ``data_dir`` lazily and returns one plan; nothing is collected
except, when the caller gives no reporting month, the one-row maximum month.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchmarq.functions.periods import as_month
from benchmarq.sources.stage import new_stage_folder
from benchmarq.sources.tables import Tables


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def latest_month(df: DataFrame, column: str = "period") -> _dt.date | None:
    """Greatest month present in ``df`` (one-row aggregate, read by the driver)."""
    row = df.agg(F.max(F.trunc(F.col(column), "month")).alias("m")).first()
    return row["m"] if row else None


def resolve_as_of(as_of, default_source: DataFrame) -> _dt.date:
    """The reporting month: the caller's value floored to its month, or the
    latest month present in ``default_source`` when none is given."""
    if as_of is not None:
        return as_month(as_of)
    found = latest_month(default_source)
    if found is None:
        raise ValueError("no reporting month: the input holds no periods")
    return found


def output_folder(spark: SparkSession, out: str | None, name: str) -> str:
    """Folder for a job's written outputs: ``out`` when given, else a fresh
    folder under the shared checkpoint directory of the session."""
    if out:
        return out.rstrip("/")
    return f"{new_stage_folder(spark)}/{name}"
