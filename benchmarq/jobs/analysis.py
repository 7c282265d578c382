"""Jobs that explain changes of performance and weigh other thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchmarq.jobs.common import resolve_as_of, tables
from benchmarq.jobs.tracking import family_panel
from benchmarq.operators import analysis

COLUMNS = ("period", "party_id", "standard", "measure", "task_volume", "on_time_tasks", "performance", "below_peer")


def _panels(spark: SparkSession, data_dir: str) -> DataFrame:
    found = None
    for family in ("MPS", "OPS", "API"):
        panel = family_panel(spark, data_dir, family).select(F.lit(family).alias("family"), *COLUMNS)
        found = panel if found is None else found.unionByName(panel)
    return found


def performance_change_drivers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Which standards made each party's and the market's rate rise or fall in the latest half-year, and how."""
    month = resolve_as_of(as_of, tables(spark, data_dir).mps_facts)
    return analysis.change_drivers(_panels(spark, data_dir), month)


def threshold_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many parties each whole-percent threshold would have flagged over the past year, beside the rule in force."""
    return analysis.threshold_impact(_panels(spark, data_dir))
