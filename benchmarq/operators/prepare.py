"""Preparing benchmarked monthly panels (one row per month, party, standard and
measure) from current facts.

Shuffles: the market summary is an aggregate over month and standard whose
result has one row per month and standard, so joining it back is a broadcast
once AQE sees its size. Threshold changes and the standard catalog are fixed
dimension tables that the planner broadcasts by their checked size. The only
fact-sized shuffles are the fact merge and the carry-forward window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchmarq.functions.periods import parse_month
from benchmarq.functions.text import strip
from benchmarq.functions.windows import forward_fill, series_window
from benchmarq.plans.profiles import (
    API_STANDARDS,
    MPS_STANDARDS,
    OPS_CHARGE_PER_LATE_TASK,
    OPS_STANDARDS,
    RETIRED_OPS_STANDARDS,
)

PANEL_COLUMNS = (
    "period", "party_id", "standard", "measure", "task_volume", "on_time_tasks",
    "charges", "performance", "family", "standard_group", "iprp_eligible",
    "threshold", "market_mean", "market_median", "market_volume", "task_share",
    "below_peer",
)
SUMMARY_KEYS = ("period", "standard", "measure")


def rate(on_time, volume):
    """on_time / volume; NULL when either is NULL or the volume is 0."""
    return F.try_divide(F.col(on_time).cast("double"), F.col(volume).cast("double"))


def normalize_mps(current: DataFrame) -> DataFrame:
    """Current MPS facts to panel rows: measure 'Completed' and the on-time rate."""
    return current.select(
        "period", "party_id", "standard",
        F.lit("Completed").alias("measure"),
        "task_volume", "on_time_tasks", "charges",
        rate("on_time_tasks", "task_volume").alias("performance"),
    )


def exclude_standards(df: DataFrame, excluded=RETIRED_OPS_STANDARDS) -> DataFrame:
    """Drop retired standards; a NULL standard is kept."""
    return df.where(~F.coalesce(F.col("standard").isin(*excluded), F.lit(False)))


def unpivot_ops_measures(current: DataFrame, charge: int = OPS_CHARGE_PER_LATE_TASK) -> DataFrame:
    """Each wide OPS row becomes a 'Completed' and an 'Outstanding' row, in one scan."""
    completed = F.struct(
        F.lit("Completed").alias("measure"),
        F.col("tasks_completed_within_period").alias("task_volume"),
        F.col("tasks_completed_within_time").alias("on_time_tasks"),
        ((F.col("tasks_completed_within_period") - F.col("tasks_completed_within_time")) * F.lit(charge))
        .cast("decimal(18,2)").alias("charges"),
    )
    outstanding = F.struct(
        F.lit("Outstanding").alias("measure"),
        F.col("tasks_outstanding_end_period").alias("task_volume"),
        F.col("tasks_outstanding_within_time").alias("on_time_tasks"),
        F.when(
            F.col("tasks_outstanding_end_period").isNotNull() & F.col("tasks_outstanding_within_time").isNotNull(),
            F.lit(0),
        ).cast("decimal(18,2)").alias("charges"),
    )
    return current.select(
        "period", "party_id", "standard", F.inline(F.array(completed, outstanding))
    ).withColumn("performance", rate("on_time_tasks", "task_volume"))


def attach_standard_details(panel: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join family, group and eligibility on the exact standard name."""
    dims = catalog.select("standard", "family", "standard_group", "iprp_eligible")
    return panel.join(dims, "standard", "left")


def clean_thresholds(changes: DataFrame) -> DataFrame:
    """Threshold change log keyed by standard, measure and month.

    Unparseable periods are ignored. Should two changes land in the same month,
    the greater threshold is kept so the join cannot multiply panel rows.
    """
    return (
        changes.select(
            strip("standard").alias("standard"),
            strip("measure").alias("measure"),
            parse_month("period").alias("period"),
            "threshold",
        )
        .where(F.col("period").isNotNull())
        .groupBy("standard", "measure", "period")
        .agg(F.max("threshold").alias("threshold"))
    )


def carry_thresholds(panel: DataFrame, changes: DataFrame, series_keys) -> DataFrame:
    """Attach the change of the row's own month, else carry the last one forward
    along the series. A change in a month the series lacks is never picked up."""
    joined = panel.join(clean_thresholds(changes), ["standard", "measure", "period"], "left")
    return joined.withColumn("threshold", forward_fill("threshold", series_window(series_keys)))


def market_summary(panel: DataFrame, keys=SUMMARY_KEYS) -> DataFrame:
    """Per month, standard and measure over rated rows: unweighted mean, exact
    median (mean of the middle two for even counts), total volume and count."""
    return (
        panel.where(F.col("performance").isNotNull())
        .groupBy(*keys)
        .agg(
            F.avg("performance").alias("market_mean"),
            F.median("performance").alias("market_median"),
            F.sum("task_volume").alias("market_volume"),
            F.count(F.lit(1)).alias("parties"),
        )
    )


def market_median_approx(panel: DataFrame, keys=("period", "standard"), accuracy: int = 10000) -> DataFrame:
    """Approximate median for very large groups: ``percentile_approx`` keeps a
    bounded sketch per group instead of every value, so a group of any size fits
    in one task. With accuracy 10000 the rank error is at most 0.01% of the group,
    and groups under 10000 rows get an exact order statistic."""
    return (
        panel.where(F.col("performance").isNotNull())
        .groupBy(*keys)
        .agg(
            F.percentile_approx("performance", 0.5, accuracy).alias("approx_median"),
            F.sum("task_volume").alias("market_volume"),
            F.count(F.lit(1)).alias("parties"),
        )
    )


def peer_comparison(panel: DataFrame, summary: DataFrame, how: str) -> DataFrame:
    """Task share of the market volume and the below-peer flag.

    ``how='inner'`` drops months and standards without a rated row (MPS);
    ``how='left'`` keeps them with NULL market columns (OPS).
    """
    s = summary.select(*SUMMARY_KEYS, "market_mean", "market_median", "market_volume")
    joined = panel.join(s, list(SUMMARY_KEYS), how)
    perf = F.col("performance")
    below = F.when(perf.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.when(F.col("threshold").isNotNull(), perf < F.col("threshold")).otherwise(perf < F.col("market_mean"))
    )
    return joined.withColumns(
        {
            "task_share": F.try_divide(F.col("task_volume").cast("double"), F.col("market_volume").cast("double")),
            "below_peer": below,
        }
    )


def prepare_panel(rows: DataFrame, catalog: DataFrame, thresholds: DataFrame, series_keys, how: str):
    """Standard details, carried thresholds, market summary and peer comparison.

    Returns ``(panel, summary)``.
    """
    with_details = attach_standard_details(rows, catalog)
    with_thresholds = carry_thresholds(with_details, thresholds, series_keys)
    summary = market_summary(rows)
    panel = peer_comparison(with_thresholds, summary, how).select(*PANEL_COLUMNS)
    return panel, summary


def mps_panel(current: DataFrame, catalog: DataFrame, thresholds: DataFrame):
    """Benchmarked MPS panel from current MPS facts; returns ``(panel, summary)``."""
    return prepare_panel(normalize_mps(current), catalog, thresholds, ("party_id", "standard"), "inner")


def ops_panel(current: DataFrame, catalog: DataFrame, thresholds: DataFrame):
    """Benchmarked OPS panel (two measures per fact row, retired standards
    dropped); returns ``(panel, summary)``."""
    rows = unpivot_ops_measures(exclude_standards(current))
    return prepare_panel(rows, catalog, thresholds, ("party_id", "standard", "measure"), "left")


def api_panel(measures: DataFrame) -> DataFrame:
    """The ready-made API panel: period floored, exact repeats once."""
    return measures.withColumn("period", F.trunc("period", "month")).dropDuplicates()


def api_market_summary(panel: DataFrame) -> DataFrame:
    """API rows arrive benchmarked: mean of the supplied market mean, exact median
    of performance (NULLs skipped) and total volume, with no row filter."""
    return panel.groupBy("period", "standard").agg(
        F.avg("market_mean").alias("market_mean"),
        F.median("performance").alias("market_median"),
        F.sum("task_volume").alias("market_volume"),
    )


def standard_order(c="standard", levels=MPS_STANDARDS + OPS_STANDARDS + API_STANDARDS):
    """Report order of a standard: its position in ``levels`` (MPS, then OPS,
    then the indicators); unknown standards, such as a retired one, sort last
    with their name kept."""
    pos = F.array_position(F.array(*[F.lit(x) for x in levels]), F.col(c) if isinstance(c, str) else c)
    return F.when(pos > 0, pos).otherwise(F.lit(len(levels) + 1))


def order_standards(df: DataFrame, levels=None) -> DataFrame:
    """Adds ``standard_order`` for sorting report tables in the fixed order."""
    order = standard_order("standard") if levels is None else standard_order("standard", tuple(levels))
    return df.withColumn("standard_order", order)
