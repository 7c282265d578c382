"""Two versions of history side by side: as first reported and as known today."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchmarq.functions.windows import round10
from benchmarq.operators.facts import KEY, normalize_keys

SERIES = ("period", "party_id", "standard", "measure")
COMPARED = ("performance", "charges", "below_peer")


def loads(raw: DataFrame) -> DataFrame:
    """Different raw rows of each month, party and standard; exact repeats count once."""
    return normalize_keys(raw.distinct()).groupBy(*KEY).agg(F.count("*").alias("loads"))


def restatements(first: DataFrame, now: DataFrame, raw: DataFrame) -> DataFrame:
    """Panel rows whose rate, charges or below-peer flag are not what was first reported.

    ``first`` and ``now`` are benchmarked panels of the first and the current loads in ``raw``. A party that restated
    nothing is listed when another's restatement moved the market mean past its rate. Rates that equal the mean to 10
    places have no side of it, so their flag never counts as changed. A value that one panel lacks is NULL and differs
    from any other."""
    level = lambda panel: F.coalesce(round10(panel["performance"]) == round10(panel["market_mean"]), F.lit(False))
    old = first.select(*SERIES, *(F.col(c).alias(f"first_{c}") for c in COMPARED), level(first).alias("first_level"))
    new = now.select(*SERIES, *COMPARED, level(now).alias("level"))
    both = old.join(new, list(SERIES), "full")
    changed = lambda c: ~F.col(c).eqNullSafe(F.col(f"first_{c}"))
    on_mean = F.coalesce("level", F.lit(False)) | F.coalesce("first_level", F.lit(False))
    rows = both.withColumn("flag_changed", changed("below_peer") & ~on_mean)
    rows = rows.where(changed("performance") | changed("charges") | F.col("flag_changed"))
    return rows.join(loads(raw), list(KEY), "left").select(
        *SERIES, "loads", "first_performance", "performance", "first_charges", "charges", "first_below_peer",
        "below_peer", "flag_changed")
