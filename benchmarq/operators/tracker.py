"""Trackers: rolling performance flags, progress against rectification plans,
review state and a category for every panel row; plus the status table that
merges the analysts' reviews and keeps running action counts.

Plan of the work: the rolling windows read panel columns only, so they run
first, partitioned by the series key, in one shuffle and one sort. Plans and
reviews are then joined on (month, series key); both are deduplicated to one
row per key beforehand so a join can never multiply panel rows and shift the
windows. Booleans stay three-valued (as SQL) until the 12-row counts are done,
and only then become false.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benchmarq.functions.periods import parse_month
from benchmarq.functions.text import blank_to_null, is_blank, sentence_case, strip
from benchmarq.functions.windows import round10, running, series_window, strict
from benchmarq.plans.profiles import REVIEW_ACTIONS, TrackerProfile

QUEUE_COLUMNS = (
    "period", "party_id", "standard", "measure", "task_volume", "performance",
    "threshold", "market_mean", "below_peer", "planned_perf", "rectification_type",
    "plan_status", "flag_3m", "flag_6m", "consistency", "rating", "flag_3m_count",
    "flag_6m_count", "primary_category", "secondary_category", "action",
    "rationale", "commentary",
)
GENERIC_QUEUE_COLUMNS = (
    "period", "party_id", "standard", "measure", "task_volume", "performance",
    "below_peer", "planned_perf", "plan_status", "flag_3m", "flag_6m", "consistency",
    "rating", "flag_3m_count", "flag_6m_count", "iprp_eligible", "primary_category",
    "secondary_category", "action", "rationale", "commentary",
)
STATUS_COLUMNS = (
    "period", "party_id", "standard", "measure", "performance", "below_peer",
    "plan_status", "flag_3m", "flag_6m", "on_watch", "rectification", "active_iprp",
    "active_prp", "primary_category", "secondary_category", "action", "rationale",
    "commentary", "watch_count", "iprp_count", "resubmit_count", "escalate_count",
    "extend_count",
)
OPS_STATUS_COLUMNS = (
    "period", "party_id", "standard", "measure", "performance", "below_peer",
    "plan_status", "flag_3m", "flag_6m", "on_watch", "on_watch_rectification_end",
    "rectification", "active_iprp", "active_prp", "primary_category",
    "secondary_category", "action", "rationale", "commentary", "watch_count",
    "iprp_count", "resubmit_count", "escalate_count", "extend_count",
)
GENERIC_STATUS_COLUMNS = (
    "period", "party_id", "standard", "measure", "performance", "plan_status",
    "flag_3m", "flag_6m", "primary_category", "secondary_category", "action",
    "rationale", "commentary", "watch_count", "iprp_count", "resubmit_count",
    "escalate_count", "extend_count",
)

PLAN_KEY = ("period", "party_id", "standard", "measure")


# --- inputs --------------------------------------------------------------------

def clean_plans(raw: DataFrame, standards=None) -> DataFrame:
    """Plan milestones: month parsed, ids trimmed, type upper case, one row per
    (month, party, standard, measure) keeping the greatest planned rate."""
    df = raw.select(
        parse_month("period").alias("period"),
        strip("party_id").alias("party_id"),
        strip("standard").alias("standard"),
        strip("measure").alias("measure"),
        F.col("planned_perf").cast("double").alias("planned_perf"),
        F.upper(strip("rectification_type")).alias("rectification_type"),
        F.col("batch").cast("int").alias("batch"),
    ).where(F.col("period").isNotNull())
    if standards is not None:
        df = df.where(F.col("standard").isin(*standards))
    best = F.max(F.struct("planned_perf", "rectification_type", "batch")).alias("w")
    return df.groupBy(*PLAN_KEY).agg(best).select(
        *PLAN_KEY, "w.planned_perf", "w.rectification_type", "w.batch"
    )


def plan_end_dates(plans: DataFrame, series_keys) -> DataFrame:
    """Every milestone row with the latest milestone month of its series."""
    return plans.withColumn("plan_end", F.max("period").over(Window.partitionBy(*series_keys)))


def plan_end_dates_by_family(plans: DataFrame) -> DataFrame:
    """Milestones of every family with their plan end: OPS series are keyed by
    party, standard and measure; MPS and API series by party and standard, so an
    earlier plan in the same series ends with the last one."""
    ops_measure = F.when(F.col("standard").startswith("OPS"), F.col("measure"))
    return plans.withColumn(
        "plan_end", F.max("period").over(Window.partitionBy("party_id", "standard", ops_measure))
    )


def clean_reviews(raw: DataFrame, review_keys, standards=None) -> DataFrame:
    """Analyst reviews: month parsed, broken encoding of free text repaired, ids trimmed, action trimmed and lower case
    (blank becomes NULL); one row per key keeping the greatest
    (action, rationale, commentary), NULL lowest."""
    df = raw.select(
        parse_month("period").alias("period"),
        strip("party_id").alias("party_id"),
        strip("standard").alias("standard"),
        strip("measure").alias("measure"),
        F.lower(blank_to_null("action")).alias("action"),
        F.make_valid_utf8("rationale").alias("rationale"),
        F.make_valid_utf8("commentary").alias("commentary"),
        "template_sent",
        "response_received",
    ).where(F.col("period").isNotNull())
    if standards is not None:
        df = df.where(F.col("standard").isin(*standards))
    keys = list(review_keys)
    rest = [c for c in ("measure",) if c not in keys]
    best = F.max(
        F.struct("action", "rationale", "commentary", "template_sent", "response_received", *rest)
    ).alias("w")
    return df.groupBy(*keys).agg(best).select(
        *keys, "w.action", "w.rationale", "w.commentary", "w.template_sent",
        "w.response_received", *[f"w.{c}" for c in rest]
    )


def prior_actions(reviews: DataFrame, review_keys) -> DataFrame:
    """Reviews moved forward one calendar month: March's decision sets April's
    state. A shift of the date, not ``lag``, because months can be missing."""
    return reviews.select(
        F.add_months("period", 1).alias("period"),
        *[c for c in review_keys if c != "period"],
        F.col("action").alias("prior_action"),
        "template_sent",
        "response_received",
    )


# --- rules -----------------------------------------------------------------------

def rolling_flags(panel: DataFrame, profile: TrackerProfile) -> DataFrame:
    """3- and 6-row below-peer flags, six-row deviation and mean bands,
    and 12-row flag counts. All windows share one partitioning and order."""
    w = series_window(profile.series_keys)
    below = F.col("below_peer").cast("int")
    df = panel.withColumns(
        {
            "flag_3m": strict(F.sum, below, 3, w) == 3,
            "flag_6m": strict(F.sum, below, 6, w) >= 3,
            "sd_6m": round10(strict(F.stddev_samp, "performance", 6, w)),
            "mean_6m": round10(strict(F.avg, "performance", 6, w)),
        }
    )
    df = df.withColumns(
        {
            "flag_3m_count": F.coalesce(strict(F.sum, F.col("flag_3m").cast("long"), 12, w), F.lit(0)).cast("long"),
            "flag_6m_count": F.coalesce(strict(F.sum, F.col("flag_6m").cast("long"), 12, w), F.lit(0)).cast("long"),
        }
    )
    sd = F.col("sd_6m")
    if profile.low_volume_band:
        band = F.when(F.col("task_volume") <= 20, F.lit("Low or No Tasks"))
        band = band.when(sd < 0.01, F.lit("Very Consistent"))
    else:
        band = F.when(sd < 0.01, F.lit("Very Consistent"))
    band = (
        band.when(sd < 0.02, F.lit("Consistent"))
        .when(sd < 0.05, F.lit(profile.variable_labels[0]))
        .when(sd > 0.05, F.lit(profile.variable_labels[1]))
        .otherwise(F.lit("Insufficient data"))
    )
    m = F.col("mean_6m")
    rating = (
        F.when(m >= 0.9, F.lit("Very Good"))
        .when(m >= 0.8, F.lit("Good"))
        .when(m >= 0.7, F.lit("Poor"))
        .when(m < 0.7, F.lit("Very Poor"))
        .otherwise(F.lit("Insufficient data"))
    )
    return df.withColumns({"consistency": band, "rating": rating})


def plan_variance(df: DataFrame, profile: TrackerProfile) -> DataFrame:
    """Gap to the planned rate and the plan status."""
    perf, planned = F.col("performance"), F.col("planned_perf")
    delta = perf - planned
    denom = planned + F.lit(profile.eps)
    rel = round10(F.try_divide(delta, denom))
    if profile.typed_plans:
        labels = ("Above plan", "On-track", "Below plan")
    else:
        labels = ("Outperform", "OnTrack", "OffTrack")
    by_ratio = (
        F.when(rel > 0.05, F.lit(labels[0]))
        .when(rel >= -0.05, F.lit(labels[1]))
        .when(rel < -0.05, F.lit(labels[2]))
    )
    # A zero planned rate has no ratio; the sign of the gap decides instead.
    by_sign = (
        F.when(delta > 0, F.lit(labels[0]))
        .when(delta < 0, F.lit(labels[2]))
        .when(delta == 0, F.lit(labels[1]))
    )
    label = F.when(rel.isNotNull(), by_ratio).when(denom == 0, by_sign)
    status = F.concat(F.col("rectification_type"), F.lit(": "), label) if profile.typed_plans else label
    return df.withColumns(
        {
            "delta": delta,
            "relative_delta": rel,
            "plan_status": status,
            "milestone_flag": perf < planned,
        }
    )


def rectification_state(df: DataFrame, profile: TrackerProfile) -> DataFrame:
    """Review and plan state flags, three-valued like SQL. Any text in
    ``template_sent`` counts as sent, 'No' too."""
    action = F.col("prior_action")
    pending = ~is_blank("template_sent") & is_blank("response_received")
    under_review = action.isin(*REVIEW_ACTIONS)
    on_watch = action == F.lit(profile.watch_action)
    end_watch = action.isin(*profile.watch_end_actions)
    at_end = F.col("plan_end") == F.col("period")
    if profile.typed_plans:
        rtype = F.col("rectification_type")
        flags = {
            "on_watch": on_watch,
            "on_watch_rectification_end": end_watch,
            "under_review": under_review,
            "pending": pending,
            "active_iprp": rtype == "IPRP",
            "active_prp": rtype == "PRP",
            "iprp_end": at_end & (rtype == "IPRP"),
            "prp_end": at_end & (rtype == "PRP"),
        }
        df = df.withColumns(flags)
        inactive = (
            F.col("iprp_end") | F.col("prp_end") | F.col("pending")
            | (F.col("under_review") & ~F.col("active_iprp") & ~F.col("active_prp"))
        )
        df = df.withColumn("inactive_rectification", inactive)
        return df.withColumn(
            "rectification", F.col("active_iprp") | F.col("active_prp") | F.col("inactive_rectification")
        )
    flags = {
        "on_watch": on_watch,
        "on_watch_rectification_end": end_watch,
        "under_review": under_review,
        "pending": pending,
        "active_iprp": F.col("planned_perf").isNotNull(),
        "iprp_end": at_end,
    }
    df = df.withColumns(flags)
    df = df.withColumn(
        "inactive_rectification",
        F.col("iprp_end") | F.col("pending") | (F.col("under_review") & ~F.col("active_iprp")),
    )
    return df.withColumn("rectification", F.col("active_iprp") | F.col("inactive_rectification"))


BOOLEAN_COLUMNS_TYPED = (
    "below_peer", "iprp_eligible", "flag_3m", "flag_6m", "milestone_flag", "on_watch",
    "on_watch_rectification_end", "under_review", "pending", "active_iprp",
    "active_prp", "iprp_end", "prp_end", "inactive_rectification", "rectification",
)
BOOLEAN_COLUMNS_GENERIC = (
    "below_peer", "iprp_eligible", "flag_3m", "flag_6m", "milestone_flag", "on_watch",
    "on_watch_rectification_end", "under_review", "pending", "active_iprp",
    "iprp_end", "inactive_rectification", "rectification",
)


def categorize(df: DataFrame, profile: TrackerProfile) -> DataFrame:
    """NULL booleans become false (only now, after the counts), then the
    primary category and the first matching secondary category."""
    cols = BOOLEAN_COLUMNS_TYPED if profile.typed_plans else BOOLEAN_COLUMNS_GENERIC
    df = df.withColumns({c: F.coalesce(F.col(c), F.lit(False)) for c in cols})
    c = F.col
    primary = F.when(c("rectification"), F.lit("Resolution")).otherwise(F.lit("Monitoring"))
    free = ~c("rectification") & ~c("on_watch")
    if profile.typed_plans:
        eligible = c("iprp_eligible")
        secondary = (
            F.when(c("on_watch"), F.lit("Watch: performance"))
            .when(c("on_watch_rectification_end"), F.lit("Watch: Rectification end"))
            .when(free & c("flag_6m") & ~c("flag_3m") & eligible, F.lit("Performance flag: 6 month"))
            .when(free & c("flag_3m") & eligible, F.lit("Performance flag: 3 month"))
            .when(c("active_iprp") & ~c("iprp_end"), F.lit("Rectification: IPRP"))
            .when(c("active_prp") & ~c("prp_end"), F.lit("Rectification: PRP"))
            .when(c("prp_end"), F.lit("PRP: end"))
            .when(c("iprp_end"), F.lit("IPRP: end"))
            .when(c("rectification") & c("under_review"), F.lit("Rectification: under review"))
            .otherwise(F.lit("Normal monitoring"))
        )
    else:
        secondary = (
            F.when(~c("rectification") & c("on_watch"), F.lit("Watch: performance"))
            .when(c("on_watch_rectification_end"), F.lit("Watch: IPRP end"))
            .when(free & c("flag_6m") & ~c("flag_3m"), F.lit("Performance flag: 6 month"))
            .when(free & c("flag_3m"), F.lit("Performance flag: 3 month"))
            .when(c("active_iprp") & c("milestone_flag") & ~c("iprp_end"), F.lit("IPRP: off-track"))
            .when(c("active_iprp") & ~c("milestone_flag") & ~c("iprp_end"), F.lit("IPRP: on-track"))
            .when(c("iprp_end"), F.lit("IPRP: end"))
            .when(c("rectification") & c("under_review"), F.lit("IPRP: under review"))
            .otherwise(F.lit("Normal monitoring"))
        )
    return df.withColumns({"primary_category": primary, "secondary_category": secondary})


# --- composition -----------------------------------------------------------------

def build_tracker(panel: DataFrame, plans: DataFrame, reviews: DataFrame,
                  profile: TrackerProfile, eligible=None) -> DataFrame:
    """All tracker rules over every month of the panel (unfiltered, all columns).

    ``plans`` and ``reviews`` are the cleaned tables (``clean_plans``,
    ``clean_reviews`` with the profile's review keys). For the generic profile
    ``eligible`` lists the standards whose ``iprp_eligible`` is true; when
    omitted the panel's own flag is used.
    """
    rolled = rolling_flags(panel, profile)
    ends = plan_end_dates(plans, profile.series_keys)
    joined = rolled.join(ends, list(PLAN_KEY), "left").join(
        prior_actions(reviews, profile.review_keys), list(profile.review_keys), "left"
    )
    if not profile.typed_plans:
        joined = joined.withColumn("rectification_type", F.lit(None).cast("string"))
        if eligible is not None:
            joined = joined.withColumn("iprp_eligible", F.col("standard").isin(*eligible))
    df = plan_variance(joined, profile)
    df = rectification_state(df, profile)
    return categorize(df, profile)


def review_queue(tracker: DataFrame, as_of: _dt.date, profile: TrackerProfile,
                 hidden=None, keep_all: bool = False, period_only: bool = True,
                 run_date: _dt.date | None = None) -> DataFrame:
    """The reporting month's rows, hidden categories and statuses removed,
    action, rationale and commentary set to 'tbd' for the analysts. With
    ``period_only=False`` every month is kept and stamped with ``run_date``
    (the date the queue was produced, given by the caller)."""
    hidden = profile.hidden if hidden is None else hidden
    keep = ~F.coalesce(F.col("secondary_category").isin(*hidden), F.lit(False))
    if profile.hide_on_status:
        keep = keep & ~F.coalesce(F.col("plan_status").isin(*hidden), F.lit(False))
    rows = tracker.where(keep)
    if period_only:
        rows = rows.where(F.col("period") == F.lit(as_of))
    df = rows.withColumns({"action": F.lit("tbd"), "rationale": F.lit("tbd"), "commentary": F.lit("tbd")})
    cols = list(df.columns) if keep_all else list(QUEUE_COLUMNS if profile.typed_plans else GENERIC_QUEUE_COLUMNS)
    if not period_only:
        df = df.withColumn("run_date", F.lit(run_date).cast("date"))
        cols.append("run_date")
    return df.select(*cols)


def merge_reviews(tracker: DataFrame, reviews: DataFrame, profile: TrackerProfile,
                  as_of: _dt.date | None = None) -> DataFrame:
    """The unfiltered tracker full outer joined to the same month's
    reviews, with running action counts per series that never reset."""
    t = tracker.drop("action", "rationale", "commentary", "template_sent", "response_received")
    r = reviews.select(*profile.review_keys, "action", "rationale", "commentary",
                       *(["measure"] if "measure" not in profile.review_keys else []))
    if "measure" not in profile.review_keys:
        r = r.withColumnRenamed("measure", "review_measure")
    if as_of is not None:
        t = t.where(F.col("period") <= F.lit(as_of))
        r = r.where(F.col("period") <= F.lit(as_of))
    df = t.join(r, list(profile.review_keys), "full")
    if "review_measure" in df.columns:
        df = df.withColumn("measure", F.coalesce("measure", "review_measure")).drop("review_measure")
    action = F.coalesce(F.col("action"), F.lit(""))
    w = series_window(profile.series_keys)

    def count_of(cond):
        return running(F.sum, F.coalesce(cond, F.lit(False)).cast("long"), w)

    df = df.withColumn("action", action).withColumns(
        {
            "watch_count": count_of(F.col("on_watch")),
            "iprp_count": count_of(F.col("action") == "iprp"),
            "resubmit_count": count_of(F.col("action") == "re-submit"),
            "escalate_count": count_of(F.col("action") == "escalate"),
            "extend_count": count_of(F.col("action") == "extend"),
        }
    )
    final_action = sentence_case("action") if profile.action_case == "sentence" else F.lower("action")
    return df.withColumn("action", final_action)


def status_columns(profile: TrackerProfile):
    if not profile.typed_plans:
        return GENERIC_STATUS_COLUMNS
    if profile.family == "OPS":
        return OPS_STATUS_COLUMNS
    return STATUS_COLUMNS
