"""Why performance changed, and whom other thresholds would have flagged."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benchmarq.functions.periods import add_months
from benchmarq.functions.windows import round10, series_window, strict

#: Whole percents tried as thresholds.
CANDIDATES = range(50, 101)


def change_drivers(panel: DataFrame, as_of: _dt.date, months: int = 6) -> DataFrame:
    """What each standard contributed to the change of a party's rate, and of the market's (party_id NULL).

    Compares the ``months`` months up to ``as_of`` with those before. A standard contributes through its own rate
    (``rate_effect``) and through its share of the work (``mix_effect``); the effects add up to ``total_change``. A standard
    without work in one period has share 0 and its other rate there, so all it adds is mix. Parties without work in one
    of the periods have no rows. Each panel row is read once and summed per standard before it is shuffled."""
    first, second = add_months(as_of, 1 - 2 * months), add_months(as_of, 1 - months)
    rows = panel.where(F.col("period").between(F.lit(first), F.lit(as_of)) & F.col("on_time_tasks").isNotNull() & (F.col("task_volume") > 0))
    recent = F.col("period") >= F.lit(second)
    summed = lambda c, when: F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).cast("double")
    keys = ("family", "measure", "party_id", "standard")
    cells = rows.groupingSets([list(keys), ["family", "measure", "standard"]], *keys).agg(
        F.grouping("party_id").alias("market"),
        summed("on_time_tasks", ~recent).alias("done_before"), summed("on_time_tasks", recent).alias("done_now"),
        summed("task_volume", ~recent).alias("work_before"), summed("task_volume", recent).alias("work_now"))
    whole = Window.partitionBy("market", "family", "measure", "party_id")  # a row for each standard
    cells = cells.withColumns({f"all_{c}": F.sum(c).over(whole) for c in ("done_before", "done_now", "work_before", "work_now")})
    cells = cells.where("all_work_before > 0 and all_work_now > 0")
    own = {when: F.try_divide(f"done_{when}", f"work_{when}") for when in ("before", "now")}
    cells = cells.withColumns({
        "rate_before": F.coalesce(own["before"], own["now"]), "rate_now": F.coalesce(own["now"], own["before"]),
        **{f"share_{when}": F.col(f"work_{when}") / F.col(f"all_work_{when}") for when in own},
        **{f"total_{when}": F.col(f"all_done_{when}") / F.col(f"all_work_{when}") for when in own}})
    change = lambda c: F.col(f"{c}_now") - F.col(f"{c}_before")
    mean = lambda c: (F.col(f"{c}_now") + F.col(f"{c}_before")) / 2
    return cells.select(
        *keys, "rate_before", "rate_now", "share_before", "share_now",
        round10(change("rate") * mean("share")).alias("rate_effect"),
        round10(change("share") * (mean("rate") - mean("total"))).alias("mix_effect"),
        round10(change("total")).alias("total_change"))


def threshold_impact(panel: DataFrame, months: int = 12) -> DataFrame:
    """How many parties each threshold would have flagged in a family's latest ``months`` months, per standard and
    measure; the row without a threshold counts by ``below_peer``, the rule in force.

    A series has a 3-month flag if its last three rows are all below the threshold, and a 6-month flag if three of its last six
    are; a row without a value among them gives none. So a threshold flags a series if it is above the greatest of three rates, or the third
    smallest of six, in any month. These two figures are found once for each series, whatever the number of thresholds."""
    series = ("family", "standard", "measure", "party_id")
    window = series_window(series)
    in_force = F.when(F.col("below_peer"), F.lit(0.0)).when(~F.col("below_peer"), F.lit(1.0))  # below if under a half
    rows = panel.select(*series, "period", F.col("performance").cast("double").alias("rate"), in_force.alias("rule"))
    six = window.rowsBetween(-5, 0)
    flags = {}
    for c in ("rate", "rule"):
        flags[f"{c}_3m"] = strict(F.max, c, 3, window)
        flags[f"{c}_6m"] = F.when(F.count(c).over(six) == 6, F.get(F.array_sort(F.collect_list(c).over(six)), F.lit(2)))
    latest = panel.groupBy("family").agg(F.max("period").alias("latest"))
    year = rows.withColumns(flags).join(latest, "family").where(F.col("period") > F.add_months("latest", -months))
    each = year.groupBy(*series).agg((F.count("rate") > 0).alias("rated"), *(F.min(c).alias(c) for c in flags))
    tried = F.array(*(F.struct(F.lit(k / 100).cast("decimal(3,2)").alias("threshold"), F.lit(k / 100).alias("cut")) for k in CANDIDATES),
                    F.struct(F.lit(None).cast("decimal(3,2)").alias("threshold"), F.lit(0.5).alias("cut")))
    each = each.select("*", F.inline(tried))
    flagged = lambda n: F.count_if(F.when(F.col("threshold").isNull(), F.col(f"rule_{n}")).otherwise(F.col(f"rate_{n}")) < F.col("cut"))
    return each.groupBy("family", "standard", "measure", "threshold").agg(
        F.count_if("rated").alias("parties"), flagged("3m").alias("parties_3m"), flagged("6m").alias("parties_6m"))
