"""Asset-quality analytics: vacancy and long-unread-meter rates by retailer,
wholesaler and retailer-wholesaler pair.

Snapshots have one row per month and pair. Party totals use windows partitioned
by (party, month) — a few wholesalers appear in most pairs, but a window
partition holds one month of one party, so it is bounded by the number of
pairs per party and month, not by history. Market series aggregate to one row
per month before any window runs. Latest month and benchmark rates are
one-row aggregates handed to the plans as literals.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benchmarq.functions.formats import pct_label
from benchmarq.functions.periods import add_months
from benchmarq.functions.text import display_name

# Size floors of a material pair: both parties' monthly totals must exceed them.
VACANCY_FLOOR = 200
METER_FLOOR = 100

# What each kind of snapshot measures: size column, numerator, floor.
KINDS = {
    "vacancy": ("premises", "vacant_premises", VACANCY_FLOOR),
    "meters": ("total_meters", "meters_unread_in_12mo", METER_FLOOR),
}

# Size-change band labels, for vacancy (premises) and meters.
VACANCY_BANDS = (
    "Number of premises increased by 20%",
    "Number of premises within +/- 20%",
    "Number of premises reduced by > 20%",
)
METER_BANDS = (
    "Meter numbers increased by 20%",
    "Meter number within +/- 20%",
    "Meter numbers reduced by > 20%",
)


def strict_sum(c) -> Column:
    """Sum that is NULL as soon as one summed value is NULL (aggregate form)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(x) == F.count(F.lit(1)), F.sum(x))


def pooled(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def material_pairs(snapshots: DataFrame, kind: str) -> DataFrame:
    """Rows whose retailer and wholesaler both exceed the size floor in that
    month. Totals are taken over all rows before filtering; a NULL in a total
    makes it NULL, and a NULL total fails."""
    size, numerator, floor = KINDS[kind]
    df = snapshots.dropDuplicates()
    # Totals are grouped and joined back: a wholesaler with most rows is summed in part
    # before the shuffle, and no task holds all its rows.
    total = F.when(F.count(size) == F.count(F.lit(1)), F.sum(size))
    for party in ("retailer", "wholesaler"):
        sums = snapshots.dropDuplicates().groupBy(f"{party}_id", "period").agg(total.alias(f"{party}_total"))
        df = df.join(sums.where(F.col(f"{party}_total") > floor), [f"{party}_id", "period"])
    return df.select(*snapshots.columns, "retailer_total", "wholesaler_total")


def material_pairs_view(snapshots: DataFrame, kind: str) -> DataFrame:
    size, numerator, _ = KINDS[kind]
    return material_pairs(snapshots, kind).select(
        F.lit(kind).alias("kind"), "period", "retailer_id", "wholesaler_id",
        F.col(size).alias("size"), F.col(numerator).alias("numerator"),
        "retailer_total", "wholesaler_total",
    )


def party_names(parties: DataFrame) -> DataFrame:
    return parties.select("party_id", display_name("party_name").alias("name"), "sub_type")


def label_pairs(rows: DataFrame, parties: DataFrame) -> DataFrame:
    """Both parties' display names and the label '<retailer> + <wholesaler>'."""
    names = party_names(parties)
    r = names.select(F.col("party_id").alias("retailer_id"), F.col("name").alias("retailer_name"),
                     F.col("sub_type").alias("retailer_sub_type"))
    w = names.select(F.col("party_id").alias("wholesaler_id"), F.col("name").alias("wholesaler_name"))
    return (
        rows.join(r, "retailer_id", "left")
        .join(w, "wholesaler_id", "left")
        .withColumn("pair_label", F.concat(F.col("retailer_name"), F.lit(" + "), F.col("wholesaler_name")))
    )


def party_totals(snapshots: DataFrame, size: str, numerator: str) -> DataFrame:
    """Monthly totals per party in each role, from all rows, stacked in one
    aggregate with grouping sets."""
    df = snapshots.dropDuplicates()
    agg = (
        df.groupingSets([["retailer_id", "period"], ["wholesaler_id", "period"]], "retailer_id", "wholesaler_id",
                        "period")
        .agg(strict_sum(size).alias(size), strict_sum(numerator).alias(numerator),
             F.grouping("retailer_id").alias("g"))
    )
    return agg.select(
        F.when(F.col("g") == 0, F.lit("retailer")).otherwise(F.lit("wholesaler")).alias("role"),
        "period",
        F.when(F.col("g") == 0, F.col("retailer_id")).otherwise(F.col("wholesaler_id")).alias("party_id"),
        size,
        numerator,
    )


def party_vacancy_totals(vacancy: DataFrame, parties: DataFrame) -> DataFrame:
    totals = party_totals(vacancy, "premises", "vacant_premises")
    names = parties.select("party_id", "party_name", "sub_type")
    rate = pooled(F.col("vacant_premises"), F.col("premises"))
    return totals.join(names, "party_id", "left").select(
        "role", "period", "party_id", "party_name", "sub_type", "premises", "vacant_premises",
        rate.alias("rate"), pct_label(rate).alias("pct_label"),
    )


def market_rate_history(rows: DataFrame, numerators: dict, denominator: str, after=None) -> DataFrame:
    """Monthly market totals (NULLs skipped) and pooled rates."""
    if after is not None:
        rows = rows.where(F.col("period") > F.lit(after))
    aggs = [F.sum(denominator).alias(denominator)] + [F.sum(src).alias(name) for name, src in numerators.items()]
    return rows.groupBy("period").agg(*aggs)


def benchmark_rate(rows: DataFrame, numerator: str, denominator: str, period: _dt.date):
    """One pooled market rate for one month, read as a scalar (NULL when the
    month is absent or its denominator is 0)."""
    row = (
        rows.where(F.col("period") == F.lit(period))
        .agg(pooled(F.sum(numerator), F.sum(denominator)).alias("rate"))
        .first()
    )
    return None if row is None else row["rate"]


def rate_forecast(history: DataFrame, rate: str, keys=(), fit: int = 5, horizon: int = 3) -> DataFrame:
    """Least-squares line of ``rate`` on the date in days over the last ``fit``
    months of each series, evaluated at the next ``horizon`` month starts.

    History rows keep their rate and get a NULL forecast, except the last
    observed month whose forecast is its own rate; future rows have a NULL rate.
    The series are monthly aggregates, so each window holds one row per month.
    """
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy(F.col("period").desc()) if keys else \
        Window.partitionBy(F.lit(0)).orderBy(F.col("period").desc())
    ranked = history.select(*keys, "period", F.col(rate).alias("rate")).withColumn("back", F.row_number().over(order))
    x = F.unix_date("period").cast("double")
    group = keys if keys else [F.lit(0).alias("_series")]
    line = ranked.where(F.col("back") <= fit).groupBy(*group).agg(
        F.regr_slope("rate", x).alias("slope"),
        F.regr_intercept("rate", x).alias("intercept"),
        F.max("period").alias("last_period"),
    )
    future = line.select(
        *keys, "slope", "intercept",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "last_period",
    ).select(
        *keys,
        F.add_months("last_period", F.col("step")).alias("period"),
        F.lit(None).cast("double").alias("rate"),
        (F.col("intercept") + F.col("slope") * F.unix_date(F.add_months("last_period", F.col("step")))
         .cast("double")).alias("forecast"),
    )
    observed = ranked.select(
        *keys, "period", "rate",
        F.when(F.col("back") == 1, F.col("rate")).cast("double").alias("forecast"),
    )
    return observed.unionByName(future)


def pair_count_matrix(pairs: DataFrame, value: str) -> DataFrame:
    """Retailer by wholesaler sums with row, column and grand totals, long form.
    Rows with a NULL value are dropped first."""
    agg = (
        pairs.where(F.col(value).isNotNull())
        .cube("retailer_id", "wholesaler_id")
        .agg(F.sum(value).alias("count"), F.grouping("retailer_id").alias("gr"),
             F.grouping("wholesaler_id").alias("gw"))
    )
    return agg.select(
        F.lit(value).alias("value"),
        F.when(F.col("gr") == 1, F.lit("Total")).otherwise(F.col("retailer_id")).alias("retailer_id"),
        F.when(F.col("gw") == 1, F.lit("Total")).otherwise(F.col("wholesaler_id")).alias("wholesaler_id"),
        F.col("count").cast("long").alias("count"),
    )


def pair_rate_matrix(pairs: DataFrame, numerator: str, denominator: str, grand_total: bool) -> DataFrame:
    """Retailer by wholesaler pooled rates; margins pooled, never averaged."""
    agg = (
        pairs.where(F.col(numerator).isNotNull() & F.col(denominator).isNotNull())
        .cube("retailer_id", "wholesaler_id")
        .agg(pooled(F.sum(numerator), F.sum(denominator)).alias("rate"),
             F.grouping("retailer_id").alias("gr"), F.grouping("wholesaler_id").alias("gw"))
    )
    rate = F.col("rate")
    if not grand_total:
        rate = F.when((F.col("gr") == 1) & (F.col("gw") == 1), F.lit(None).cast("double")).otherwise(rate)
    return agg.select(
        F.lit(numerator).alias("value"),
        F.when(F.col("gr") == 1, F.lit("Total")).otherwise(F.col("retailer_id")).alias("retailer_id"),
        F.when(F.col("gw") == 1, F.lit("Total")).otherwise(F.col("wholesaler_id")).alias("wholesaler_id"),
        rate.alias("rate"),
    )


def size_change_band(now: Column, before: Column, labels, other) -> Column:
    growth = pooled(now - before, before)
    return (
        F.when(growth > 0.2, F.lit(labels[0]))
        .when((growth < 0.2) & (growth > -0.2), F.lit(labels[1]))
        .when(growth < -0.2, F.lit(labels[2]))
        .otherwise(F.lit(other))
    )


def movement_quadrant(rate: Column, change: Column, benchmark, margin: float = 0.025) -> Column:
    """Position against the benchmark plus margin and zero change: low and
    falling Leading, high and falling Improving, low and rising At risk, high
    and rising Declining. A point on either line has no quadrant."""
    line = F.lit(None if benchmark is None else benchmark + margin).cast("double")
    return (
        F.when((rate > line) & (change > 0), F.lit("Declining"))
        .when((rate > line) & (change < 0), F.lit("Improving"))
        .when((rate < line) & (change > 0), F.lit("At risk"))
        .when((rate < line) & (change < 0), F.lit("Leading"))
    )


def trend(rate: Column, before: Column) -> Column:
    return F.when(before.isNull() | rate.isNull(), F.lit(None).cast("string")).when(
        rate > before, F.lit("up")).otherwise(F.lit("down"))


def vacancy_rag(rate: Column, benchmark) -> Column:
    if benchmark is None:
        return F.lit("none")
    hi, lo = benchmark + 0.02, benchmark - 0.02
    return (
        F.when(rate > hi, F.lit("red"))
        .when((rate > lo) & (rate < hi), F.lit("amber"))
        .when(rate < lo, F.lit("green"))
        .otherwise(F.lit("none"))
    )


def long_unread_rag(rate: Column, benchmark) -> Column:
    b = F.lit(benchmark).cast("double")
    return (
        F.when(rate > b, F.lit("red"))
        .when((rate > 0.05) & (rate < b), F.lit("amber"))
        .when(rate < 0.05, F.lit("green"))
        .otherwise(F.lit("none"))
    )


LEVELS = ("retailer", "wholesaler", "pair")


def entity_columns(level: str):
    """Grouping columns of an entity level."""
    if level == "retailer":
        return ["retailer_id"]
    if level == "wholesaler":
        return ["wholesaler_id"]
    if level == "pair":
        return ["retailer_id", "wholesaler_id"]
    raise ValueError("level must be 'retailer', 'wholesaler' or 'pair'")


def by_entity(rows: DataFrame, level: str, size: str, numerator: str, prefix: str = "") -> DataFrame:
    """Per entity: size and numerator sums (NULL if any value is NULL) and the
    pooled rate."""
    return rows.groupBy(*entity_columns(level)).agg(
        strict_sum(size).alias(f"{prefix}size"),
        strict_sum(numerator).alias(f"{prefix}num"),
    ).withColumn(f"{prefix}rate", pooled(F.col(f"{prefix}num"), F.col(f"{prefix}size")))


def movement(level: str, latest_rows: DataFrame, material: DataFrame, parties: DataFrame,
             latest: _dt.date, size: str, numerator: str, baseline_floor=None) -> DataFrame:
    """Latest rate per entity with the rates 1 and 12 months earlier (from
    material pairs) and the 12-month change. ``latest_rows`` hold the latest
    figures per entity: its grouping columns, ``size`` and ``num``. Entities
    without an earlier-year rate are dropped."""
    keys = entity_columns(level)
    before12 = by_entity(material.where(F.col("period") == F.lit(add_months(latest, -12))), level, size,
                         numerator, "b12_")
    if baseline_floor is not None:
        before12 = before12.where(F.col("b12_size") > baseline_floor)
    before1 = by_entity(material.where(F.col("period") == F.lit(add_months(latest, -1))), level, size,
                        numerator, "b1_")
    df = (
        latest_rows.withColumn("rate", pooled(F.col("num"), F.col("size")))
        .join(before12.where(F.col("b12_rate").isNotNull()), keys, "inner")
        .join(before1.select(*keys, "b1_rate"), keys, "left")
    )
    names = party_names(parties)
    if "retailer_id" in keys:
        df = df.join(names.select(F.col("party_id").alias("retailer_id"), F.col("name").alias("rname")),
                     "retailer_id", "left")
    if "wholesaler_id" in keys:
        df = df.join(names.select(F.col("party_id").alias("wholesaler_id"), F.col("name").alias("wname")),
                     "wholesaler_id", "left")
    if level == "retailer":
        entity_id, entity_name = F.col("retailer_id"), F.col("rname")
    elif level == "wholesaler":
        entity_id, entity_name = F.col("wholesaler_id"), F.col("wname")
    else:
        entity_id = F.concat(F.col("retailer_id"), F.lit(" + "), F.col("wholesaler_id"))
        entity_name = F.concat(F.col("rname"), F.lit(" + "), F.col("wname"))
    return df.withColumns({"level": F.lit(level), "entity_id": entity_id, "entity_name": entity_name})


PAIR = ("retailer_id", "wholesaler_id")


def entity_history(rows: DataFrame, size: str, numerator: str) -> DataFrame:
    """Monthly sums of every retailer, wholesaler and pair in one aggregate:
    level, retailer_id, wholesaler_id (NULL where the level has none), period,
    size and num. One NULL value makes a sum NULL."""
    sets = [["retailer_id", "period"], ["wholesaler_id", "period"], [*PAIR, "period"]]
    sums = rows.groupingSets(sets, *PAIR, "period").agg(
        strict_sum(size).alias("size"), strict_sum(numerator).alias("num"), F.grouping_id().alias("g"))
    # the bits of g mark the columns a set leaves out
    level = F.when(F.col("g") == 0, "pair").when(F.col("g") == 2, "retailer").otherwise("wholesaler")
    return sums.select(level.alias("level"), *PAIR, "period", "size", "num")


def movement_history(now: DataFrame, earlier: DataFrame, parties: DataFrame) -> DataFrame:
    """Every month's figures of each entity beside those of exactly 1 and 12
    calendar months before.

    ``now`` and ``earlier`` are as from ``entity_history``. Earlier figures are
    moved forward to the months that look back on them, so one aggregate brings
    all three together, whatever the number of months. Rows without a rate 12
    months earlier are dropped."""
    key = ["level", *PAIR, "period"]
    none = [F.lit(None).cast("double").alias(c) for c in ("b1_rate", "b12_rate", "b12_size")]
    current = now.select(*key, "size", "num", F.lit(True).alias("present"), *none)
    rate = pooled(F.col("num"), F.col("size"))
    ahead = lambda months, *values: F.struct(F.add_months("period", months).alias("period"), *values)
    moved = F.inline(F.array(
        ahead(1, rate.alias("b1_rate"), none[1], none[2]),
        ahead(12, none[0], rate.alias("b12_rate"), F.col("size").cast("double").alias("b12_size")),
    ))
    past = earlier.select("level", *PAIR, moved)
    values = ("size", "num", "present", "b1_rate", "b12_rate", "b12_size")
    both = current.unionByName(past, allowMissingColumns=True).groupBy(*key).agg(*(F.max(c).alias(c) for c in values))
    df = both.where("present and b12_rate is not null").withColumn("rate", rate)
    names = party_names(parties)
    for role in ("retailer", "wholesaler"):
        df = df.join(names.select(F.col("party_id").alias(f"{role}_id"), F.col("name").alias(f"{role}_name")), f"{role}_id", "left")
    text = lambda c: F.when(F.col("level") == "pair", F.concat(f"retailer_{c}", F.lit(" + "), f"wholesaler_{c}")).otherwise(
        F.coalesce(f"retailer_{c}", f"wholesaler_{c}"))
    return df.withColumns({"entity_id": text("id"), "entity_name": text("name")})
