"""Report datasets built from panels, status tables and league tables.

Every operator takes DataFrames that hold all parties (and, where the report
stacks families, a ``family`` column) and returns one long-form DataFrame, so
one job serves every party and family; ``operators.wide`` turns them into wide tables. Matrices are zero-filled over the standards and months
present in their window: a grid bounded by the standard list and the months of
the window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benchmarq.functions.periods import add_months
from benchmarq.functions.windows import strict

# The six typed plan statuses, in report order.
PLAN_STATUSES = (
    "IPRP: Above plan", "IPRP: On-track", "IPRP: Below plan",
    "PRP: Above plan", "PRP: On-track", "PRP: Below plan",
)
# Earliest month of the long action history.
HISTORY_START = _dt.date(2018, 4, 1)


def _lit_date(d: _dt.date) -> Column:
    return F.lit(d).cast("date")


def pooled_rate(on_time="on_time_tasks", volume="task_volume") -> Column:
    """sum(on_time) / sum(volume) over rows where both are present."""
    both = F.col(on_time).isNotNull() & F.col(volume).isNotNull()
    return F.try_divide(F.sum(F.when(both, F.col(on_time))).cast("double"),
                        F.sum(F.when(both, F.col(volume))).cast("double"))


def charges_by_group(panels: DataFrame, by_party: bool) -> DataFrame:
    """Sum of charges per family, month and standard group (and party)."""
    party = F.col("party_id") if by_party else F.lit(None).cast("string")
    return panels.groupBy("family", "period", "standard_group", party.alias("party_id")).agg(
        F.sum("charges").alias("charges")
    )


def charge_matrix(rows: DataFrame, by_party: bool, months: DataFrame | None = None) -> DataFrame:
    """Standard by month charges, zero-filled, with a 'Total' standard per month.
    ``months`` (family, period) lists the months to show; by default those with a row."""
    party = F.col("party_id") if by_party else F.lit(None).cast("string")
    cells = rows.groupBy("family", party.alias("party_id"), "standard", "period").agg(
        F.sum("charges").alias("charges")).withColumn("pk", F.coalesce(F.col("party_id"), F.lit("")))
    standards = cells.select("family", "pk", "party_id", "standard").distinct()
    if months is None:
        months = cells.select("family", "period").distinct()
    grid = standards.join(months, "family")
    filled = grid.join(cells.select("family", "pk", "standard", "period", "charges"),
                       ["family", "pk", "standard", "period"], "left").select(
        "family", "party_id", "standard", "period",
        F.coalesce(F.col("charges"), F.lit(0).cast("decimal(28,2)")).alias("charges"),
    )
    totals = filled.groupBy("family", "party_id", "period").agg(F.sum("charges").alias("charges")).select(
        "family", "party_id", F.lit("Total").alias("standard"), "period",
        F.col("charges").cast("decimal(28,2)").alias("charges"))
    return filled.unionByName(totals)


def group_performance_trend(panel: DataFrame) -> DataFrame:
    """Pooled monthly rate per family, measure and standard group plus an
    'Aggregate Performance' group over all rows, and its six-row mean."""
    agg = panel.groupingSets(
        [["family", "measure", "standard_group", "period"], ["family", "measure", "period"]],
        "family", "measure", "standard_group", "period",
    ).agg(pooled_rate().alias("rate"), F.grouping("standard_group").alias("g"))
    df = agg.select(
        "family", "measure",
        F.when(F.col("g") == 1, F.lit("Aggregate Performance")).otherwise(F.col("standard_group"))
        .alias("standard_group"),
        "period", "rate",
    )
    w = Window.partitionBy("family", "measure", "standard_group").orderBy("period")
    return df.withColumn("rolling_6m", strict(F.avg, "rate", 6, w)).where(F.col("rate").isNotNull())


def standard_performance_matrix(panel: DataFrame) -> DataFrame:
    """Pooled market rate per standard and month, for the trailing year from
    each family's latest month. Rows are aggregated before the latest month is found,
    so the window only sees one row per standard and month."""
    rates = panel.groupBy("family", "standard", "period").agg(pooled_rate().alias("rate"))
    latest = F.max("period").over(Window.partitionBy("family"))
    return rates.withColumn("latest", latest).where(F.col("period") >= F.add_months("latest", -11)).drop("latest")


def market_metric_matrix(summaries: DataFrame, as_of: _dt.date, end=None) -> DataFrame:
    """Long form of market mean, median and volume per standard and month for
    the trailing year from ``as_of``."""
    df = summaries.where(F.col("period") >= _lit_date(add_months(as_of, -11)))
    if end is not None:
        df = df.where(F.col("period") <= _lit_date(end))
    metrics = F.array(
        F.struct(F.lit("mean").alias("metric"), F.col("market_mean").cast("double").alias("value")),
        F.struct(F.lit("median").alias("metric"), F.col("market_median").cast("double").alias("value")),
        F.struct(F.lit("volume").alias("metric"), F.col("market_volume").cast("double").alias("value")),
    )
    return df.select("family", "measure", "standard", "period", F.inline(metrics)).select(
        "family", "measure", "metric", "standard", "period", "value")


def monitoring_coverage(status: DataFrame, as_of: _dt.date, by_party: bool) -> DataFrame:
    """Distinct standards and the sorted list of measures per family; the party
    version counts each party's status rows in the reporting month."""
    measures = F.array_join(F.array_sort(F.collect_set("measure")), ", ")
    if by_party:
        return status.where(F.col("period") == _lit_date(as_of)).groupBy("family", "party_id").agg(
            F.count_distinct("standard").alias("standards"), measures.alias("measures"),
            F.count(F.lit(1)).alias("rows"))
    return status.groupBy("family").agg(
        F.count_distinct("standard").alias("standards"), measures.alias("measures"),
    ).select("family", F.lit(None).cast("string").alias("party_id"), "standards", "measures",
             F.lit(None).cast("long").alias("rows"))


def rectification_summary(status: DataFrame, as_of: _dt.date) -> DataFrame:
    """Active plan counts and the distinct parties and standards on a plan."""
    now = status.where(F.col("period") == _lit_date(as_of))
    on_plan = F.coalesce(F.col("active_iprp"), F.lit(False)) | F.coalesce(F.col("active_prp"), F.lit(False))
    series = F.when(F.col("family") == "OPS", F.concat_ws("\u0000", "standard", "measure")).otherwise(
        F.col("standard"))
    return now.groupBy("family").agg(
        F.count_if(F.coalesce(F.col("active_iprp"), F.lit(False))).alias("active_iprp"),
        F.count_if(F.coalesce(F.col("active_prp"), F.lit(False))).alias("active_prp"),
        F.count_distinct(F.when(on_plan, F.col("party_id"))).alias("parties"),
        F.count_distinct(F.when(on_plan, series)).alias("standards"),
    )


def rectification_status_counts(status: DataFrame, as_of: _dt.date) -> DataFrame:
    """Plans by standard and status in the reporting month, all six statuses
    zero-filled, plus a 'Total' per standard."""
    now = status.where((F.col("period") == _lit_date(as_of)) & F.col("plan_status").isNotNull())
    counts = now.groupBy("family", "standard", "plan_status").agg(F.count(F.lit(1)).alias("count"))
    standards = now.select("family", "standard").distinct()
    grid = standards.select("family", "standard", F.explode(F.array(*[F.lit(s) for s in PLAN_STATUSES]))
                            .alias("plan_status"))
    cells = grid.join(counts, ["family", "standard", "plan_status"], "left").select(
        "family", "standard", "plan_status", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    totals = counts.groupBy("family", "standard").agg(F.sum("count").cast("long").alias("count")).select(
        "family", "standard", F.lit("Total").alias("plan_status"), "count")
    return cells.unionByName(totals)


def rectification_matrix(status: DataFrame, as_of: _dt.date) -> DataFrame:
    """Plan status per party and standard in the reporting month (long form);
    where both measures have one, the greatest."""
    now = status.where((F.col("period") == _lit_date(as_of)) & F.col("plan_status").isNotNull())
    return now.groupBy("family", "party_id", "standard").agg(F.max("plan_status").alias("status"))


def watch_list(status: DataFrame, as_of: _dt.date) -> DataFrame:
    """Series with a watch action in the reporting month and their count."""
    action = F.lower(F.trim(F.col("action")))
    now = status.where((F.col("period") == _lit_date(as_of)) & action.isin("watch", "watch: performance"))
    series = now.groupBy("family", "party_id", "standard").agg(F.max("action").alias("action"))
    return series.withColumn("n_on_watch", F.count(F.lit(1)).over(Window.partitionBy("family")))


def plans_needing_attention(status: DataFrame, as_of: _dt.date) -> DataFrame:
    """Full history of series below plan or under review in the reporting month."""
    key = ["family", "party_id", "standard", "measure"]
    flagged = status.where(
        (F.col("period") == _lit_date(as_of))
        & (F.coalesce(F.col("plan_status").endswith("Below plan"), F.lit(False))
           | F.coalesce(F.col("under_review"), F.lit(False)))
    ).select(*key).distinct()
    return status.join(flagged, key, "left_semi").select(
        "family", "period", "party_id", "standard", "measure", "performance", "planned_perf", "plan_status",
        "action")


def action_outcome_counts(status: DataFrame, as_of: _dt.date) -> DataFrame:
    """Rows that trigger a flag, a missed milestone or an ended plan, counted
    by action and prior watch state, with the distinct parties and standards
    of each trigger."""
    now = status.where(F.col("period") == _lit_date(as_of))
    triggers = F.array_compact(F.array(
        F.when(F.coalesce(F.col("flag_3m"), F.lit(False)), F.lit("flag_3m")),
        F.when(F.coalesce(F.col("flag_6m"), F.lit(False)), F.lit("flag_6m")),
        F.when(F.coalesce(F.col("relative_delta") < -0.05, F.lit(False)), F.lit("milestone_miss")),
        F.when(F.coalesce(F.col("iprp_end"), F.lit(False)) | F.coalesce(F.col("prp_end"), F.lit(False)),
               F.lit("plan_end")),
    ))
    rows = now.select("party_id", "standard", "action", "on_watch", F.explode(triggers).alias("trigger"))
    counts = rows.groupBy("trigger", "action", "on_watch").agg(F.count(F.lit(1)).alias("rows"))
    spread = rows.groupBy("trigger").agg(F.count_distinct("party_id").alias("parties"),
                                         F.count_distinct("standard").alias("standards"))
    return counts.join(spread, "trigger").select("trigger", "action", "on_watch", "rows", "parties", "standards")


def plan_gap_trend(status: DataFrame, as_of: _dt.date) -> DataFrame:
    """Monthly mean gaps to plan and to the market mean over rows on a plan."""
    rows = status.where((F.col("period") <= _lit_date(as_of)) & F.col("planned_perf").isNotNull())
    return rows.groupBy("period").agg(
        F.avg(F.col("performance") - F.col("planned_perf")).alias("mean_gap_plan"),
        F.avg(F.col("performance") - F.col("market_mean")).alias("mean_gap_market"),
        F.count(F.lit(1)).alias("plans"),
    )


def plan_status_trend(status: DataFrame, plans: DataFrame) -> DataFrame:
    """Plans per status and month, and each series' latest plan row with the
    latest batch number of its milestones."""
    rows = status.where(F.col("plan_status").isNotNull())
    trend = rows.groupBy("period", "plan_status").agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("trend").alias("kind"), "period", F.lit(None).cast("string").alias("party_id"),
        F.lit(None).cast("string").alias("standard"), "plan_status", "count",
        F.lit(None).cast("double").alias("performance"), F.lit(None).cast("double").alias("planned_perf"),
        F.lit(None).cast("int").alias("batch"),
    )
    latest = rows.groupBy("party_id", "standard").agg(
        F.max_by(F.struct("period", "performance", "planned_perf", "plan_status"), "period").alias("r"))
    batch = plans.where(F.col("batch").isNotNull()).groupBy("party_id", "standard").agg(
        F.max_by("batch", "period").alias("batch"))
    current = latest.join(batch, ["party_id", "standard"], "left").select(
        F.lit("current").alias("kind"), F.col("r.period").alias("period"), "party_id", "standard",
        F.col("r.plan_status").alias("plan_status"), F.lit(None).cast("long").alias("count"),
        F.col("r.performance").alias("performance"), F.col("r.planned_perf").alias("planned_perf"), "batch",
    )
    return trend.unionByName(current)
