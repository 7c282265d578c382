"""Tracker jobs: monthly review queues and full status tables per family.

A family's tracker is one plan: the panel's rolling windows (one shuffle on the
series key), then left joins of the cleaned plan milestones and of last month's
reviews. The queue is the reporting month of that tracker with hidden rows
removed; the status table is every month up to the reporting month, full outer
joined with the same month's reviews and given running action counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchmarq.jobs.common import resolve_as_of, tables
from benchmarq.jobs.market import api_monthly_panel, mps_monthly_panel, ops_monthly_panel
from benchmarq.operators import tracker as tr
from benchmarq.plans.profiles import API, GENERIC, MPS, OPS, TrackerProfile, family_of_standard
from benchmarq.sources.files import write_csv_table

PROFILES = {"MPS": MPS, "OPS": OPS, "API": API, "GENERIC": GENERIC}


def _panel_family(profile: TrackerProfile) -> str:
    # The generic tracker runs over the MPS panel.
    return "MPS" if profile.family == "GENERIC" else profile.family


def family_panel(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    if family == "MPS":
        return mps_monthly_panel(spark, data_dir)
    if family == "OPS":
        return ops_monthly_panel(spark, data_dir)
    if family == "API":
        return api_monthly_panel(spark, data_dir)
    raise ValueError(f"unknown family {family!r}")


def _in_family(df: DataFrame, family: str) -> DataFrame:
    return df.where(family_of_standard(F.col("standard")) == F.lit(family))


def family_plans(spark: SparkSession, data_dir: str, profile: TrackerProfile) -> DataFrame:
    """Cleaned plan milestones of the family's standards."""
    return _in_family(tr.clean_plans(tables(spark, data_dir).rectification_plans), _panel_family(profile))


def family_reviews(spark: SparkSession, data_dir: str, profile: TrackerProfile) -> DataFrame:
    """Cleaned reviews of the family's standards, one per review key."""
    raw = tables(spark, data_dir).review_actions
    keyed = tr.clean_reviews(raw.where(family_of_standard(F.trim(F.col("standard"))) == F.lit(_panel_family(profile))),
                             profile.review_keys)
    return keyed


def family_tracker(spark: SparkSession, data_dir: str, profile: TrackerProfile, eligible=None,
                   panel: DataFrame | None = None) -> DataFrame:
    """The unfiltered tracker (all months, all columns) of one family; a
    prepared (for example staged) ``panel`` may be passed in."""
    if panel is None:
        panel = family_panel(spark, data_dir, _panel_family(profile))
    plans = family_plans(spark, data_dir, profile)
    reviews = family_reviews(spark, data_dir, profile)
    return tr.build_tracker(panel, plans, reviews, profile, eligible=eligible)


def _as_of(spark, data_dir, profile, as_of):
    t = tables(spark, data_dir)
    source = t.api_measures if profile.family == "API" else (t.ops_facts if profile.family == "OPS" else t.mps_facts)
    return resolve_as_of(as_of, source)


def review_queue(spark: SparkSession, data_dir: str, family: str, as_of=None, hidden=None,
                 keep_all: bool = False, eligible=None) -> DataFrame:
    """The reporting month's review queue of one family."""
    profile = PROFILES[family]
    month = _as_of(spark, data_dir, profile, as_of)
    tracker = family_tracker(spark, data_dir, profile, eligible=eligible)
    return tr.review_queue(tracker, month, profile, hidden=hidden, keep_all=keep_all)


def performance_status(spark: SparkSession, data_dir: str, family: str, as_of=None,
                       keep_all: bool = False, eligible=None, panel: DataFrame | None = None) -> DataFrame:
    """The full status table of one family up to the reporting month."""
    profile = PROFILES[family]
    month = _as_of(spark, data_dir, profile, as_of)
    tracker = family_tracker(spark, data_dir, profile, eligible=eligible, panel=panel)
    reviews = family_reviews(spark, data_dir, profile)
    merged = tr.merge_reviews(tracker, reviews, profile, as_of=month)
    return merged if keep_all else merged.select(*tr.status_columns(profile))


def mps_review_queue(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """MPS review queue of the reporting month."""
    return review_queue(spark, data_dir, "MPS", as_of)


def ops_review_queue(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """OPS review queue of the reporting month, per measure."""
    return review_queue(spark, data_dir, "OPS", as_of)


def api_review_queue(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Review queue of the additional indicators."""
    return review_queue(spark, data_dir, "API", as_of)


def generic_review_queue(spark: SparkSession, data_dir: str, as_of=None, eligible=None) -> DataFrame:
    """Queue of the older single-plan tracker over the MPS panel."""
    return review_queue(spark, data_dir, "GENERIC", as_of, eligible=eligible)


def mps_performance_status(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Full MPS status table."""
    return performance_status(spark, data_dir, "MPS", as_of)


def ops_performance_status(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Full OPS status table."""
    return performance_status(spark, data_dir, "OPS", as_of)


def api_performance_status(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Full status table of the additional indicators."""
    return performance_status(spark, data_dir, "API", as_of)


def generic_performance_status(spark: SparkSession, data_dir: str, as_of=None, eligible=None) -> DataFrame:
    """Status table of the older generic tracker, actions in lower case."""
    return performance_status(spark, data_dir, "GENERIC", as_of, eligible=eligible)


def plan_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned milestone with its series' plan end month."""
    plans = tr.clean_plans(tables(spark, data_dir).rectification_plans)
    return tr.plan_end_dates_by_family(plans).select(
        "party_id", "standard", "measure", "period", "planned_perf", "rectification_type", "batch", "plan_end"
    )


def write_review_queue(queue: DataFrame, path: str, family: str) -> None:
    """Write a queue as headed CSV partitioned by family and month. Only the
    months present in ``queue`` are replaced, so a rerun for one month leaves
    the others in place."""
    months = queue.withColumns({"family": F.lit(family), "month": F.date_format("period", "yyyy-MM")})
    write_csv_table(months.hint("rebalance", "family", "month"), path, ("family", "month"))


# --- reference SQL --------------------------------------------------------------

_PARSE = ("coalesce(try_strptime(trim({0}), '%d/%m/%Y'), try_strptime(trim({0}), '%Y-%m-%d'), "
          "try_strptime(trim({0}), '%Y-%m'))")

# Family membership of a standard, from its name.
_FAMILY_SQL = {
    "MPS": "starts_with({0}, 'MPS')",
    "OPS": "starts_with({0}, 'OPS')",
    "API": "{0} IN ('UPRN Completeness', 'VOA Completeness', 'GIS Issues')",
}


def _settings(family: str) -> dict:
    from benchmarq.jobs.market import API_PANEL_SQL, MPS_MONTHLY_PANEL_SQL, OPS_MONTHLY_PANEL_SQL

    generic = family == "GENERIC"
    panel_family = "MPS" if generic else family
    series = ["party_id", "standard"] if family in ("MPS", "API") else ["party_id", "standard", "measure"]
    return {
        "generic": generic,
        "panel_family": panel_family,
        "panel": {"MPS": MPS_MONTHLY_PANEL_SQL, "OPS": OPS_MONTHLY_PANEL_SQL, "API": API_PANEL_SQL}[panel_family],
        "series": series,
        "eps": "0.01" if family in ("MPS", "API") else "0.0",
        "as_of_table": {"MPS": "mps_facts", "OPS": "ops_facts", "API": "api_measures"}[panel_family],
    }


def tracker_sql(family: str) -> str:
    """The unfiltered tracker of a family (every month, state flags, categories)."""
    s = _settings(family)
    fam = _FAMILY_SQL[s["panel_family"]]
    series = ", ".join(s["series"])
    prior_on = " AND ".join(f"pr.{k} = p.{k}" for k in s["series"])
    if s["generic"]:
        labels = ("Outperform", "OnTrack", "OffTrack")
        status = "lbl"
        watch, watch_end = "'watch'", "('de-escalate', 'watch_iprpend')"
        active_iprp = "planned_perf IS NOT NULL"
        active_prp = "false"
        iprp_end = "plan_end = period"
        prp_end = "false"
        low_band = ""
        variable = ("Inconsistent", "Very Inconsistent")
        secondary = """
            WHEN NOT rectification AND on_watch THEN 'Watch: performance'
            WHEN on_watch_rectification_end THEN 'Watch: IPRP end'
            WHEN NOT rectification AND NOT on_watch AND flag_6m AND NOT flag_3m THEN 'Performance flag: 6 month'
            WHEN NOT rectification AND NOT on_watch AND flag_3m THEN 'Performance flag: 3 month'
            WHEN active_iprp AND milestone_flag AND NOT iprp_end THEN 'IPRP: off-track'
            WHEN active_iprp AND NOT milestone_flag AND NOT iprp_end THEN 'IPRP: on-track'
            WHEN iprp_end THEN 'IPRP: end'
            WHEN rectification AND under_review THEN 'IPRP: under review'"""
    else:
        labels = ("Above plan", "On-track", "Below plan")
        status = "rectification_type || ': ' || lbl"
        watch, watch_end = "'watch: performance'", "('de-escalate', 'watch: iprp end')"
        active_iprp = "rectification_type = 'IPRP'"
        active_prp = "rectification_type = 'PRP'"
        iprp_end = "plan_end = period AND rectification_type = 'IPRP'"
        prp_end = "plan_end = period AND rectification_type = 'PRP'"
        low_band = "WHEN task_volume <= 20 THEN 'Low or No Tasks'"
        variable = ("Variable", "Highly Variable")
        secondary = """
            WHEN on_watch THEN 'Watch: performance'
            WHEN on_watch_rectification_end THEN 'Watch: Rectification end'
            WHEN NOT rectification AND NOT on_watch AND flag_6m AND NOT flag_3m AND iprp_eligible
                 THEN 'Performance flag: 6 month'
            WHEN NOT rectification AND NOT on_watch AND flag_3m AND iprp_eligible THEN 'Performance flag: 3 month'
            WHEN active_iprp AND NOT iprp_end THEN 'Rectification: IPRP'
            WHEN active_prp AND NOT prp_end THEN 'Rectification: PRP'
            WHEN prp_end THEN 'PRP: end'
            WHEN iprp_end THEN 'IPRP: end'
            WHEN rectification AND under_review THEN 'Rectification: under review'"""
    plan_end_keys = "party_id, standard" if s["panel_family"] in ("MPS", "API") else "party_id, standard, measure"
    if s["generic"]:
        plan_end_keys = "party_id, standard, measure"
    bools = ["below_peer", "iprp_eligible", "flag_3m", "flag_6m", "milestone_flag", "on_watch",
             "on_watch_rectification_end", "under_review", "pending", "active_iprp", "active_prp",
             "iprp_end", "prp_end", "inactive_rectification", "rectification"]
    filled = ", ".join(f"coalesce({b}, false) AS {b}" for b in bools)
    return f"""
WITH panel AS ({s["panel"]}),
plans0 AS (
  SELECT date_trunc('month', {_PARSE.format('period')})::DATE AS period, trim(party_id) AS party_id,
         trim(standard) AS standard, trim(measure) AS measure, planned_perf::DOUBLE AS planned_perf,
         upper(trim(rectification_type)) AS rectification_type, batch::INT AS batch
  FROM rectification_plans
), plans1 AS (
  SELECT *, row_number() OVER (PARTITION BY period, party_id, standard, measure
            ORDER BY planned_perf DESC NULLS LAST, rectification_type DESC NULLS LAST, batch DESC NULLS LAST) AS rn
  FROM plans0 WHERE period IS NOT NULL AND {fam.format('standard')}
), plans AS (
  SELECT period, party_id, standard, measure, planned_perf, rectification_type, batch,
         max(period) OVER (PARTITION BY {plan_end_keys}) AS plan_end
  FROM plans1 WHERE rn = 1
), rev0 AS (
  SELECT date_trunc('month', {_PARSE.format('period')})::DATE AS period, trim(party_id) AS party_id,
         trim(standard) AS standard, trim(measure) AS measure,
         CASE WHEN trim(action) <> '' THEN lower(trim(action)) END AS action,
         rationale, commentary, template_sent, response_received
  FROM review_actions WHERE {fam.format('trim(standard)')}
), rev1 AS (
  SELECT *, row_number() OVER (PARTITION BY period, {series}
            ORDER BY action DESC NULLS LAST, rationale DESC NULLS LAST, commentary DESC NULLS LAST,
                     template_sent DESC NULLS LAST, response_received DESC NULLS LAST,
                     measure DESC NULLS LAST) AS rn
  FROM rev0 WHERE period IS NOT NULL
), reviews AS (SELECT * EXCLUDE (rn) FROM rev1 WHERE rn = 1),
prior AS (
  SELECT (period + INTERVAL 1 MONTH)::DATE AS period, {series}, action AS prior_action,
         template_sent, response_received
  FROM reviews
), j AS (
  SELECT p.*, pl.planned_perf, pl.rectification_type, pl.batch, pl.plan_end, pr.prior_action,
         pr.template_sent, pr.response_received
  FROM panel p
  LEFT JOIN plans pl ON pl.period = p.period AND pl.party_id = p.party_id AND pl.standard = p.standard
                    AND pl.measure = p.measure
  LEFT JOIN prior pr ON pr.period = p.period AND {prior_on}
), r1 AS (
  SELECT *,
    CASE WHEN count(below_peer) OVER w3 = 3 THEN sum(below_peer::INT) OVER w3 END = 3 AS flag_3m,
    CASE WHEN count(below_peer) OVER w6 = 6 THEN sum(below_peer::INT) OVER w6 END >= 3 AS flag_6m,
    round(CASE WHEN count(performance) OVER w6 = 6 THEN stddev_samp(performance) OVER w6 END, 10) AS sd_6m,
    round(CASE WHEN count(performance) OVER w6 = 6 THEN avg(performance) OVER w6 END, 10) AS mean_6m
  FROM j
  WINDOW w3 AS (PARTITION BY {series} ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w6 AS (PARTITION BY {series} ORDER BY period ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
), r2 AS (
  SELECT *,
    coalesce(CASE WHEN count(flag_3m) OVER w12 = 12 THEN sum(flag_3m::INT) OVER w12 END, 0)::BIGINT AS flag_3m_count,
    coalesce(CASE WHEN count(flag_6m) OVER w12 = 12 THEN sum(flag_6m::INT) OVER w12 END, 0)::BIGINT AS flag_6m_count,
    performance - planned_perf AS delta,
    planned_perf + {s["eps"]} AS denom
  FROM r1
  WINDOW w12 AS (PARTITION BY {series} ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
), r3 AS (
  SELECT *,
    round(CASE WHEN denom <> 0 THEN delta / denom END, 10) AS relative_delta
  FROM r2
), r4 AS (
  SELECT *,
    CASE WHEN relative_delta IS NOT NULL THEN
           CASE WHEN relative_delta > 0.05 THEN '{labels[0]}'
                WHEN relative_delta >= -0.05 THEN '{labels[1]}'
                ELSE '{labels[2]}' END
         WHEN denom = 0 THEN
           CASE WHEN delta > 0 THEN '{labels[0]}' WHEN delta < 0 THEN '{labels[2]}'
                WHEN delta = 0 THEN '{labels[1]}' END
    END AS lbl,
    CASE {low_band}
         WHEN sd_6m < 0.01 THEN 'Very Consistent'
         WHEN sd_6m < 0.02 THEN 'Consistent'
         WHEN sd_6m < 0.05 THEN '{variable[0]}'
         WHEN sd_6m > 0.05 THEN '{variable[1]}'
         ELSE 'Insufficient data' END AS consistency,
    CASE WHEN mean_6m >= 0.9 THEN 'Very Good' WHEN mean_6m >= 0.8 THEN 'Good'
         WHEN mean_6m >= 0.7 THEN 'Poor' WHEN mean_6m < 0.7 THEN 'Very Poor'
         ELSE 'Insufficient data' END AS rating,
    performance < planned_perf AS milestone_flag,
    prior_action = {watch} AS on_watch,
    prior_action IN {watch_end} AS on_watch_rectification_end,
    prior_action IN ('review', 're-submit', 'extend', 'escalate') AS under_review,
    NOT coalesce(trim(template_sent) = '', true) AND coalesce(trim(response_received) = '', true) AS pending,
    {active_iprp} AS active_iprp,
    {active_prp} AS active_prp,
    {iprp_end} AS iprp_end,
    {prp_end} AS prp_end
  FROM r3
), r5 AS (
  SELECT *, {status} AS plan_status,
    iprp_end OR prp_end OR pending OR (under_review AND NOT active_iprp AND NOT active_prp) AS inactive_rectification
  FROM r4
), r6 AS (
  SELECT *, active_iprp OR active_prp OR inactive_rectification AS rectification FROM r5
), r7 AS (
  SELECT * REPLACE ({filled}) FROM r6
)
SELECT *,
  CASE WHEN rectification THEN 'Resolution' ELSE 'Monitoring' END AS primary_category,
  CASE {secondary}
       ELSE 'Normal monitoring' END AS secondary_category
FROM r7
"""


def _as_of_sql(family: str) -> str:
    return f"(SELECT date_trunc('month', max(period))::DATE FROM {_settings(family)['as_of_table']})"


def review_queue_sql(family: str) -> str:
    """The reporting month's queue: hidden categories and statuses dropped."""
    from benchmarq.operators.tracker import GENERIC_QUEUE_COLUMNS, QUEUE_COLUMNS

    generic = family == "GENERIC"
    cols = GENERIC_QUEUE_COLUMNS if generic else QUEUE_COLUMNS
    select = ", ".join("'tbd' AS " + c if c in ("action", "rationale", "commentary") else c for c in cols)
    if generic:
        hide = "secondary_category NOT IN ('IPRP: on-track', 'Normal monitoring')"
    else:
        hidden = "('IPRP: On-track', 'PRP: On-track', 'IPRP: Above plan', 'PRP: Above plan', 'Normal monitoring')"
        hide = f"secondary_category NOT IN {hidden} AND coalesce(plan_status NOT IN {hidden}, true)"
    return f"""
SELECT {select} FROM ({tracker_sql(family)}) t
WHERE period = {_as_of_sql(family)} AND {hide}
"""


RUNNING_COUNTS = ("watch_count", "iprp_count", "resubmit_count", "escalate_count", "extend_count")


def performance_status_sql(family: str, columns=None, as_of_sql: str | None = None) -> str:
    """Tracker up to the reporting month, full outer joined to the same month's
    reviews, with running action counts per series."""
    from benchmarq.operators.tracker import GENERIC_STATUS_COLUMNS, OPS_STATUS_COLUMNS, STATUS_COLUMNS

    s = _settings(family)
    generic = s["generic"]
    cols = GENERIC_STATUS_COLUMNS if generic else (OPS_STATUS_COLUMNS if family == "OPS" else STATUS_COLUMNS)
    if columns is not None:
        cols = tuple(columns)
    keys = ["period", *s["series"]]
    on = " AND ".join(f"t.{k} = r.{k}" for k in keys)
    coalesced = ", ".join(f"coalesce(t.{k}, r.{k}) AS {k}" for k in keys)
    measure = "" if "measure" in keys else ", coalesce(t.measure, r.measure) AS measure"
    series = ", ".join(s["series"])
    fam = _FAMILY_SQL[s["panel_family"]]
    as_of = as_of_sql or _as_of_sql(family)
    final_action = "lower(action)" if generic else "upper(left(action, 1)) || lower(substr(action, 2))"
    counts = f"""
    sum(coalesce(watch_flag, false)::INT) OVER w AS watch_count,
    sum((action = 'iprp')::INT) OVER w AS iprp_count,
    sum((action = 're-submit')::INT) OVER w AS resubmit_count,
    sum((action = 'escalate')::INT) OVER w AS escalate_count,
    sum((action = 'extend')::INT) OVER w AS extend_count"""
    rest = [c for c in cols if c not in keys and c != "measure" and c not in RUNNING_COUNTS
            and c not in ("action", "rationale", "commentary")]
    return f"""
WITH t AS (SELECT * FROM ({tracker_sql(family)}) WHERE period <= {as_of}),
rev0 AS (
  SELECT date_trunc('month', {_PARSE.format('period')})::DATE AS period, trim(party_id) AS party_id,
         trim(standard) AS standard, trim(measure) AS measure,
         CASE WHEN trim(action) <> '' THEN lower(trim(action)) END AS action,
         rationale, commentary, template_sent, response_received
  FROM review_actions WHERE {fam.format('trim(standard)')}
), rev1 AS (
  SELECT *, row_number() OVER (PARTITION BY period, {series}
            ORDER BY action DESC NULLS LAST, rationale DESC NULLS LAST, commentary DESC NULLS LAST,
                     template_sent DESC NULLS LAST, response_received DESC NULLS LAST,
                     measure DESC NULLS LAST) AS rn
  FROM rev0 WHERE period IS NOT NULL
), r AS (SELECT * FROM rev1 WHERE rn = 1 AND period <= {as_of}),
m AS (
  SELECT {coalesced}{measure}, {", ".join("t." + c for c in rest)}, t.on_watch AS watch_flag,
         coalesce(r.action, '') AS action, r.rationale, r.commentary
  FROM t FULL OUTER JOIN r ON {on}
), c AS (
  SELECT *, {counts}
  FROM m
  WINDOW w AS (PARTITION BY {series} ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT {", ".join(final_action + " AS action" if x == "action" else
                  (x + "::BIGINT AS " + x if x.endswith("_count") else x) for x in cols)}
FROM c
"""


def plan_end_dates_sql() -> str:
    return f"""
WITH plans0 AS (
  SELECT date_trunc('month', {_PARSE.format('period')})::DATE AS period, trim(party_id) AS party_id,
         trim(standard) AS standard, trim(measure) AS measure, planned_perf::DOUBLE AS planned_perf,
         upper(trim(rectification_type)) AS rectification_type, batch::INT AS batch
  FROM rectification_plans
), plans1 AS (
  SELECT *, row_number() OVER (PARTITION BY period, party_id, standard, measure
            ORDER BY planned_perf DESC NULLS LAST, rectification_type DESC NULLS LAST, batch DESC NULLS LAST) AS rn
  FROM plans0 WHERE period IS NOT NULL
)
SELECT party_id, standard, measure, period, planned_perf, rectification_type, batch,
       max(period) OVER (PARTITION BY party_id, standard,
                         CASE WHEN starts_with(standard, 'OPS') THEN measure END) AS plan_end
FROM plans1 WHERE rn = 1
"""
