"""Making raw fact loads current.

Fact tables receive late loads and restatements: the same month, party and
standard can arrive several times. The current row of a key is the one with the
greatest ``loaded_at``; ties fall to the greatest counts, NULL lowest. Picking it
with ``max(struct(...))`` is one hash aggregate with a map-side partial step, so
a key that holds a large share of the rows is pre-reduced before the shuffle and
no sort is needed. Exact repeats give the same winner, so they need no separate
``distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchmarq.functions.periods import month_start
from benchmarq.functions.text import strip

MPS_VALUE_COLUMNS = ("task_volume", "on_time_tasks", "charges")
OPS_VALUE_COLUMNS = (
    "tasks_completed_within_period",
    "tasks_completed_within_time",
    "tasks_outstanding_end_period",
    "tasks_outstanding_within_time",
)
KEY = ("period", "party_id", "standard")


def normalize_keys(raw: DataFrame) -> DataFrame:
    """Floor the period to its month and trim white space around the standard."""
    return raw.withColumns(
        {"period": month_start("period"), "standard": strip("standard")}
    )


def current_facts(raw: DataFrame, value_columns, first: bool = False) -> DataFrame:
    """One current row per month, party and standard (latest load wins; with
    ``first`` the earliest one, as first reported)."""
    df = normalize_keys(raw)
    turn = -F.unix_micros("loaded_at") if first else F.col("loaded_at")
    ranked = F.struct(
        turn.alias("turn"),
        *[F.col(c).alias(c) for c in value_columns],
    )
    return (
        df.groupBy(*KEY)
        .agg(F.max(ranked).alias("w"), F.min("loaded_at").alias("earliest"))
        .select(*KEY, *[F.col(f"w.{c}").alias(c) for c in value_columns],
                (F.col("earliest") if first else F.col("w.turn")).alias("loaded_at"))
    )


def current_mps_facts(raw: DataFrame) -> DataFrame:
    return current_facts(raw, MPS_VALUE_COLUMNS)


def current_ops_facts(raw: DataFrame) -> DataFrame:
    return current_facts(raw, OPS_VALUE_COLUMNS)
