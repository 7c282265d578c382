"""Market and party report jobs over the family status, panel and league tables.

The status table of a family is built once per job with every tracker column
kept; reports stack families with a ``family`` column and compute all parties
at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchmarq.functions.periods import add_months, as_month
from benchmarq.jobs.common import output_folder, resolve_as_of, tables
from benchmarq.jobs.league import family_league
from benchmarq.jobs.market import api_market_summary, mps_panel_and_summary, ops_panel_and_summary
from benchmarq.jobs.tracking import PROFILES, family_panel, family_plans, performance_status
from benchmarq.operators import party as pt
from benchmarq.operators import reports as rp
from benchmarq.sources.stage import few_listing_tasks, folder_writer, stage_table

# Status columns the reports read, in a fixed order for every family.
REPORT_STATUS_COLUMNS = (
    "period", "party_id", "standard", "measure", "task_volume", "performance", "threshold", "market_mean",
    "task_share", "below_peer", "planned_perf", "rectification_type", "plan_status", "relative_delta",
    "milestone_flag", "flag_3m", "flag_6m", "sd_6m", "mean_6m", "flag_3m_count", "flag_6m_count", "on_watch",
    "on_watch_rectification_end", "under_review", "active_iprp", "active_prp", "iprp_end", "prp_end",
    "rectification", "primary_category", "secondary_category", "action", "rationale", "commentary",
    "watch_count", "iprp_count", "resubmit_count", "escalate_count", "extend_count",
)
PANEL_COLUMNS = ("period", "party_id", "standard", "measure", "task_volume", "on_time_tasks", "charges",
                 "performance", "standard_group")


def _as_of(spark, data_dir, as_of):
    return resolve_as_of(as_of, tables(spark, data_dir).mps_facts)


def report_status(spark: SparkSession, data_dir: str, families, as_of, panels: dict | None = None) -> DataFrame:
    """Status tables of ``families`` up to ``as_of`` with every report column,
    stacked with a ``family`` column (from ``panels`` per family when given)."""
    out = None
    for fam in families:
        full = performance_status(spark, data_dir, fam, as_of, keep_all=True, panel=(panels or {}).get(fam))
        cols = [F.col(c) if c in full.columns else F.lit(None).alias(c) for c in REPORT_STATUS_COLUMNS]
        df = full.select(F.lit(fam).alias("family"), *cols)
        out = df if out is None else out.unionByName(df)
    return out


def report_panels(spark: SparkSession, data_dir: str, families, panels: dict | None = None) -> DataFrame:
    out = None
    for fam in families:
        p = (panels or {}).get(fam)
        if p is None:
            p = family_panel(spark, data_dir, fam)
        cols = [F.col(c) if c in p.columns else F.lit(None).cast("decimal(18,2)").alias(c) for c in PANEL_COLUMNS]
        df = p.select(F.lit(fam).alias("family"), *cols)
        out = df if out is None else out.unionByName(df)
    return out


def report_leagues(spark: SparkSession, data_dir: str, families, panels: dict | None = None) -> DataFrame:
    out = None
    for fam in families:
        df = family_league(spark, data_dir, fam, keep_measure=True, panel=(panels or {}).get(fam)) \
            .withColumn("family", F.lit(fam))
        out = df if out is None else out.unionByName(df)
    return out


# --- market report ----------------------------------------------------------------

def charges_by_group(spark: SparkSession, data_dir: str, as_of=None, by_party: bool = False) -> DataFrame:
    """Monthly charges per family and standard group: MPS up to the reporting
    month, OPS where charges are positive."""
    month = _as_of(spark, data_dir, as_of)
    return _charges_by_group(report_panels(spark, data_dir, ("MPS", "OPS")), month, by_party)


def _charges_by_group(panels: DataFrame, month, by_party: bool) -> DataFrame:
    panels = panels.where(
        ((F.col("family") == "MPS") & (F.col("period") <= F.lit(month)))
        | ((F.col("family") == "OPS") & (F.col("charges") > 0)))
    return rp.charges_by_group(panels, by_party).select("family", "period", "standard_group", "party_id",
                                                        "charges")


def charge_matrix(spark: SparkSession, data_dir: str, as_of=None, by_party: bool = False, end=None) -> DataFrame:
    """Standard by month charges over the trailing year, zero-filled, with
    monthly totals; positive charges only except in a party's MPS table."""
    month = _as_of(spark, data_dir, as_of)
    return _charge_matrix(report_panels(spark, data_dir, ("MPS", "OPS")), month, by_party, end)


def _charge_matrix(panels: DataFrame, month, by_party: bool, end=None) -> DataFrame:
    first = F.lit(add_months(month, -11))
    last = F.greatest(F.max("period"), F.lit(month)) if end is None else F.lit(as_month(end))
    months = panels.groupBy("family").agg(last.alias("last")).select(
        "family", F.explode(F.sequence(first, "last", F.expr("interval 1 month"))).alias("period"))
    panels = panels.where(F.col("period") >= first)
    if end is not None:
        panels = panels.where(F.col("period") <= F.lit(as_month(end)))
    keep_all = F.lit(by_party) & (F.col("family") == "MPS")
    panels = panels.where(keep_all | (F.col("charges") > 0))
    return rp.charge_matrix(panels, by_party, months).select("family", "party_id", "standard", "period", "charges")


def group_performance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled monthly rate per standard group and for the whole market, with a
    six-row mean, per family and measure."""
    return rp.group_performance_trend(report_panels(spark, data_dir, ("MPS", "OPS"))).select(
        "family", "measure", "standard_group", "period", "rate", "rolling_6m")


def standard_performance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled rate per standard and month over each family's trailing year
    (OPS completed tasks only)."""
    return _standard_performance_matrix(report_panels(spark, data_dir, ("MPS", "OPS")))


def _standard_performance_matrix(panels: DataFrame) -> DataFrame:
    panels = panels.where(
        (F.col("family") != "OPS") | (F.col("measure") == "Completed"))
    return rp.standard_performance_matrix(panels).select("family", "standard", "period", "rate")


def market_metric_matrix(spark: SparkSession, data_dir: str, as_of=None, end=None) -> DataFrame:
    """Market mean, median and volume per standard and month over the trailing year."""
    month = _as_of(spark, data_dir, as_of)
    mps = mps_panel_and_summary(spark, data_dir)[1]
    ops = ops_panel_and_summary(spark, data_dir)[1]
    api = api_market_summary(spark, data_dir)
    return _market_metric_matrix(mps, ops, api, month, end)


def _market_metric_matrix(mps: DataFrame, ops: DataFrame, api: DataFrame, month, end=None) -> DataFrame:
    api = api.withColumn("measure", F.lit("Completed"))
    cols = ["period", "standard", "measure", "market_mean", "market_median", "market_volume"]
    summaries = (
        mps.select(F.lit("MPS").alias("family"), *cols)
        .unionByName(ops.select(F.lit("OPS").alias("family"), *cols))
        .unionByName(api.select(F.lit("API").alias("family"), *cols))
    )
    return rp.market_metric_matrix(summaries, month, end=as_month(end) if end else None)


def monitoring_coverage(spark: SparkSession, data_dir: str, as_of=None, by_party: bool = False) -> DataFrame:
    """Standards monitored and measures used per family (or per party in the
    reporting month)."""
    month = _as_of(spark, data_dir, as_of)
    status = report_status(spark, data_dir, ("MPS", "OPS", "API"), month)
    return rp.monitoring_coverage(status, month, by_party)


def _status(spark, data_dir, as_of, families=("MPS", "OPS")):
    month = _as_of(spark, data_dir, as_of)
    return report_status(spark, data_dir, families, month), month


def rectification_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Active plans and the parties and standards on a plan in the reporting month."""
    status, month = _status(spark, data_dir, as_of)
    return rp.rectification_summary(status, month)


def rectification_status_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Active plans by standard and status, zero-filled, with totals."""
    status, month = _status(spark, data_dir, as_of)
    return rp.rectification_status_counts(status, month)


def rectification_matrix(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Plan status per party and standard in the reporting month."""
    status, month = _status(spark, data_dir, as_of)
    return rp.rectification_matrix(status, month)


def watch_list(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Series on watch in the reporting month and their number per family."""
    status, month = _status(spark, data_dir, as_of)
    return rp.watch_list(status, month)


def plans_needing_attention(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Full history of series below plan or under review this month."""
    status, month = _status(spark, data_dir, as_of)
    return rp.plans_needing_attention(status, month)


def action_outcome_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """MPS rows triggering a flag, milestone miss or plan end, by action and watch state."""
    status, month = _status(spark, data_dir, as_of, ("MPS",))
    return rp.action_outcome_counts(status, month)


def plan_gap_trend(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly mean gap to plan and to the market mean over MPS plan rows."""
    status, month = _status(spark, data_dir, as_of, ("MPS",))
    return rp.plan_gap_trend(status, month)


def plan_status_trend(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """MPS plans per status and month, and each plan's current position and batch."""
    status, month = _status(spark, data_dir, as_of, ("MPS",))
    plans = family_plans(spark, data_dir, PROFILES["MPS"])
    return rp.plan_status_trend(status, plans)


# --- party report -------------------------------------------------------------------

def write_by_party(df: DataFrame, who: DataFrame, path: str, always: str) -> DataFrame:
    """Write the rows of the parties in ``who``, one folder each, and read them back. ``always`` is a column that no
    row has empty. Folders of other parties stay as they are."""
    parent, _, name = path.rpartition("/")
    rows = stage_table(df.join(who, "party_id", "left_semi"), f"{parent}/_rows/{name}")
    # Dynamic overwrite replaces only the folders of the parties written now. A party without
    # rows gets one with nothing in it, so that its older rows are replaced too.
    none = who.select("party_id").distinct().join(rows, "party_id", "left_anti")
    rows = rows.unionByName(none, allowMissingColumns=True)
    folder_writer(rows, ("party_id",), (always,)).option("partitionOverwriteMode", "dynamic").parquet(path)
    with few_listing_tasks(df.sparkSession):
        held = df.sparkSession.read.schema(rows.schema).parquet(path).where(F.col(always).isNotNull())
    return held.join(who, "party_id", "left_semi")


def party_report_slices(spark: SparkSession, data_dir: str, as_of=None, include=None, exclude=(),
                        out: str | None = None) -> DataFrame:
    """Panel history, reporting-month status and league rows of every roster
    party, written partitioned by party; returns the rows per party and slice
    read back from what was written."""
    month = _as_of(spark, data_dir, as_of)
    folder = output_folder(spark, out, "party_report_slices")
    panel = stage_table(family_panel(spark, data_dir, "MPS"), f"{folder}/_all/panel")
    status = report_status(spark, data_dir, ("MPS",), month, {"MPS": panel}).drop("family").where(F.col("period") == F.lit(month))
    league = family_league(spark, data_dir, "MPS", panel=panel).where(F.col("period") == F.lit(month))
    who = stage_table(pt.roster(panel, include, exclude), f"{folder}/_all/roster")
    written = {name: write_by_party(df, who, f"{folder}/{name}", "period")
               for name, df in (("panel", panel), ("status", status), ("league", league))}
    return pt.slice_counts(who, written)


def party_group_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each party's six-row group rate mean stacked with its league pooled rate."""
    panels = report_panels(spark, data_dir, ("MPS", "OPS"))
    leagues = report_leagues(spark, data_dir, ("MPS", "OPS"))
    return pt.party_group_trend(panels, leagues)


def party_performance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates per party, standard and month over each party's trailing year."""
    return pt.party_performance_matrix(report_panels(spark, data_dir, ("MPS", "OPS", "API")))


def party_scorecard(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per party and standard in the reporting month: category, figures and counts."""
    status, month = _status(spark, data_dir, as_of)
    return pt.party_scorecard(status, month)


def action_history(spark: SparkSession, data_dir: str, as_of=None, families=("MPS",)) -> DataFrame:
    """Recent and, for series needing attention, long action histories."""
    status, month = _status(spark, data_dir, as_of, families)
    return pt.action_history(status, month)


def commentary_history(spark: SparkSession, data_dir: str, as_of=None, families=("MPS",)) -> DataFrame:
    """Analyst commentary under the same gate and cutoff as the action history."""
    status, month = _status(spark, data_dir, as_of, families)
    return pt.commentary_history(status, month)


def plan_tracking(spark: SparkSession, data_dir: str, as_of=None, families=("MPS",)) -> DataFrame:
    """Actual against planned performance of series now in rectification."""
    status, month = _status(spark, data_dir, as_of, families)
    return pt.plan_tracking(status, month)


def performance_series(spark: SparkSession, data_dir: str, start=rp.HISTORY_START, end=None,
                       include_plan: bool = True, families=("MPS",)) -> DataFrame:
    """Long-form chart data per series between ``start`` and ``end``."""
    status, month = _status(spark, data_dir, end, families)
    return pt.performance_series(status.drop("family"), as_month(start), month, include_plan)


def action_points(spark: SparkSession, data_dir: str, start=rp.HISTORY_START, end=None,
                  families=("MPS",)) -> DataFrame:
    """Months in range with an action, and the rate at each."""
    status, month = _status(spark, data_dir, end, families)
    return pt.action_points(status.drop("family"), as_month(start), month)


def series_catalog(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row per MPS and OPS series: plan state in its latest month and IPRP history."""
    status, _ = _status(spark, data_dir, as_of)
    return pt.series_catalog(status)


def market_report_datasets(spark: SparkSession, data_dir: str, as_of=None, out: str | None = None) -> DataFrame:
    """All market report datasets of the reporting month in one job: each
    family's panel is staged once, the status and league tables are built from
    the staged panels and staged once, and every dataset is computed from these
    staged tables and written; returns the rows of each dataset."""
    from benchmarq.jobs.league import SCOPE_COLUMNS
    from benchmarq.operators.prepare import api_market_summary as api_summary
    from benchmarq.operators.prepare import market_summary

    month = _as_of(spark, data_dir, as_of)
    folder = output_folder(spark, out, "market_report_datasets")
    fam_panels = {fam: stage_table(family_panel(spark, data_dir, fam), f"{folder}/_panel/{fam.lower()}")
                  for fam in ("MPS", "OPS", "API")}
    panels = report_panels(spark, data_dir, ("MPS", "OPS"), fam_panels)
    status_all = stage_table(report_status(spark, data_dir, ("MPS", "OPS", "API"), month, fam_panels),
                             f"{folder}/_status")
    league_all = stage_table(report_leagues(spark, data_dir, ("MPS", "OPS", "API"), fam_panels),
                             f"{folder}/_league")
    two = status_all.where(F.col("family").isin("MPS", "OPS"))
    mps = status_all.where(F.col("family") == "MPS")
    value, rank, size = SCOPE_COLUMNS["league"]
    board = league_all.where(F.col("period") == F.lit(month)).select(
        "family", F.col(value).alias("scope_value"), "party_id", "measure", "pooled_rate",
        F.col(rank).alias("position"), F.col(size).alias("group_size"), F.lit(False).alias("is_focus"))
    datasets = {
        "charges_by_group": _charges_by_group(panels, month, False),
        "charge_matrix": _charge_matrix(panels, month, False),
        "group_performance_trend": rp.group_performance_trend(panels).select(
            "family", "measure", "standard_group", "period", "rate", "rolling_6m"),
        "standard_performance_matrix": _standard_performance_matrix(panels),
        "market_metric_matrix": _market_metric_matrix(
            market_summary(fam_panels["MPS"]), market_summary(fam_panels["OPS"]), api_summary(fam_panels["API"]),
            month),
        "leaderboard": board,
        "monitoring_coverage": rp.monitoring_coverage(status_all, month, False),
        "rectification_summary": rp.rectification_summary(two, month),
        "rectification_status_counts": rp.rectification_status_counts(two, month),
        "rectification_matrix": rp.rectification_matrix(two, month),
        "watch_list": rp.watch_list(two, month),
        "plans_needing_attention": rp.plans_needing_attention(two, month),
        "action_outcome_counts": rp.action_outcome_counts(mps, month),
        "plan_gap_trend": rp.plan_gap_trend(mps, month),
        "plan_status_trend": rp.plan_status_trend(mps, family_plans(spark, data_dir, PROFILES["MPS"])),
    }
    counts = []
    for name, df in datasets.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        counts.append((name, spark.read.parquet(f"{folder}/{name}").count()))
    return spark.createDataFrame(counts, "output string, rows bigint")


# --- reference SQL --------------------------------------------------------------

AS_OF_SQL = "(SELECT date_trunc('month', max(period))::DATE FROM mps_facts)"


def report_status_sql(families) -> str:
    """Stacked status tables with every report column."""
    from benchmarq.jobs.tracking import performance_status_sql

    return " UNION ALL BY NAME ".join(
        f"SELECT '{fam}' AS family, * FROM ({performance_status_sql(fam, REPORT_STATUS_COLUMNS, AS_OF_SQL)})"
        for fam in families)


_TWO = report_status_sql(("MPS", "OPS"))
_MPS = report_status_sql(("MPS",))

RECTIFICATION_SUMMARY_SQL = f"""
WITH n AS (SELECT *, coalesce(active_iprp, false) OR coalesce(active_prp, false) AS on_plan
           FROM ({_TWO}) WHERE period = {AS_OF_SQL})
SELECT family, count_if(coalesce(active_iprp, false))::BIGINT AS active_iprp,
       count_if(coalesce(active_prp, false))::BIGINT AS active_prp,
       count(DISTINCT CASE WHEN on_plan THEN party_id END)::BIGINT AS parties,
       count(DISTINCT CASE WHEN on_plan THEN CASE WHEN family = 'OPS' THEN concat_ws(chr(0), standard, measure)
                                                  ELSE standard END END)::BIGINT AS standards
FROM n GROUP BY family
"""

RECTIFICATION_STATUS_COUNTS_SQL = f"""
WITH n AS (SELECT * FROM ({_TWO}) WHERE period = {AS_OF_SQL} AND plan_status IS NOT NULL),
c AS (SELECT family, standard, plan_status, count(*) AS n FROM n GROUP BY ALL),
g AS (SELECT DISTINCT family, standard FROM n),
s AS (SELECT unnest(['IPRP: Above plan', 'IPRP: On-track', 'IPRP: Below plan',
                     'PRP: Above plan', 'PRP: On-track', 'PRP: Below plan']) AS plan_status)
SELECT g.family, g.standard, s.plan_status, coalesce(c.n, 0)::BIGINT AS count
FROM g CROSS JOIN s LEFT JOIN c USING (family, standard, plan_status)
UNION ALL
SELECT family, standard, 'Total', sum(n)::BIGINT FROM c GROUP BY family, standard
"""

RECTIFICATION_MATRIX_SQL = f"""
SELECT family, party_id, standard, max(plan_status) AS status
FROM ({_TWO}) WHERE period = {AS_OF_SQL} AND plan_status IS NOT NULL GROUP BY ALL
"""

WATCH_LIST_SQL = f"""
WITH s AS (SELECT family, party_id, standard, max(action) AS action FROM ({_TWO})
           WHERE period = {AS_OF_SQL} AND lower(trim(action)) IN ('watch', 'watch: performance') GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY family) AS n_on_watch FROM s
"""

PLANS_NEEDING_ATTENTION_SQL = f"""
WITH s AS ({_TWO}),
q AS (SELECT DISTINCT family, party_id, standard, measure FROM s
      WHERE period = {AS_OF_SQL} AND (coalesce(ends_with(plan_status, 'Below plan'), false)
                                      OR coalesce(under_review, false)))
SELECT s.family, s.period, s.party_id, s.standard, s.measure, s.performance, s.planned_perf, s.plan_status, s.action
FROM s SEMI JOIN q ON q.family = s.family AND q.party_id = s.party_id AND q.standard = s.standard
                    AND q.measure IS NOT DISTINCT FROM s.measure
"""

ACTION_OUTCOME_COUNTS_SQL = f"""
WITH n AS (SELECT * FROM ({_MPS}) WHERE period = {AS_OF_SQL}),
t AS (
  SELECT 'flag_3m' AS trigger, party_id, standard, action, on_watch FROM n WHERE coalesce(flag_3m, false)
  UNION ALL SELECT 'flag_6m', party_id, standard, action, on_watch FROM n WHERE coalesce(flag_6m, false)
  UNION ALL SELECT 'milestone_miss', party_id, standard, action, on_watch FROM n
            WHERE coalesce(relative_delta < -0.05, false)
  UNION ALL SELECT 'plan_end', party_id, standard, action, on_watch FROM n
            WHERE coalesce(iprp_end, false) OR coalesce(prp_end, false)
), c AS (SELECT trigger, action, on_watch, count(*)::BIGINT AS rows FROM t GROUP BY ALL),
d AS (SELECT trigger, count(DISTINCT party_id)::BIGINT AS parties, count(DISTINCT standard)::BIGINT AS standards
      FROM t GROUP BY trigger)
SELECT c.trigger, c.action, c.on_watch, c.rows, d.parties, d.standards FROM c JOIN d USING (trigger)
"""

PLAN_GAP_TREND_SQL = f"""
SELECT period, avg(performance - planned_perf) AS mean_gap_plan, avg(performance - market_mean) AS mean_gap_market,
       count(*)::BIGINT AS plans
FROM ({_MPS}) WHERE period <= {AS_OF_SQL} AND planned_perf IS NOT NULL GROUP BY period
"""

PLAN_TRACKING_SQL = f"""
WITH s AS ({_MPS}),
q AS (SELECT DISTINCT family, party_id, standard, measure FROM s
      WHERE period = {AS_OF_SQL} AND coalesce(rectification, false))
SELECT s.family, s.party_id, s.standard, s.measure, s.period, s.performance, s.planned_perf, s.relative_delta,
       s.plan_status
FROM s SEMI JOIN q ON q.family = s.family AND q.party_id = s.party_id AND q.standard = s.standard
                    AND q.measure IS NOT DISTINCT FROM s.measure
WHERE s.performance IS NOT NULL AND s.planned_perf IS NOT NULL AND s.relative_delta IS NOT NULL
  AND s.plan_status IS NOT NULL
"""

ACTION_POINTS_SQL = f"""
SELECT party_id, standard, measure, period, action, performance FROM ({_MPS})
WHERE period >= DATE '2018-04-01' AND period <= {AS_OF_SQL} AND coalesce(trim(action) <> '', false)
"""

SERIES_CATALOG_SQL = f"""
WITH s AS ({_TWO}),
p AS (
  SELECT family, party_id, standard, measure, max(period) AS latest_period,
         arg_max(CASE WHEN family = 'OPS' THEN active_iprp ELSE rectification END, period) AS on_plan_latest,
         bool_or(coalesce(active_iprp, false)) AS ever_iprp
  FROM s GROUP BY ALL
)
SELECT family, party_id, standard, measure, latest_period, on_plan_latest,
       CASE WHEN family = 'OPS' THEN bool_or(coalesce(on_plan_latest, false))
            OVER (PARTITION BY family, party_id, standard) END AS on_plan_either, ever_iprp
FROM p
"""

MONITORING_COVERAGE_SQL = f"""
SELECT family, NULL::VARCHAR AS party_id, count(DISTINCT standard)::BIGINT AS standards,
       array_to_string(list_sort(list_distinct(list(measure))), ', ') AS measures, NULL::BIGINT AS rows
FROM ({report_status_sql(("MPS", "OPS", "API"))}) GROUP BY family
"""


def _panels_sql(families) -> str:
    from benchmarq.jobs.market import API_PANEL_SQL, MPS_MONTHLY_PANEL_SQL, OPS_MONTHLY_PANEL_SQL

    src = {"MPS": MPS_MONTHLY_PANEL_SQL, "OPS": OPS_MONTHLY_PANEL_SQL, "API": API_PANEL_SQL}
    cols = ("period, party_id, standard, measure, task_volume, on_time_tasks, {charges} AS charges, performance, "
            "standard_group")
    return " UNION ALL ".join(
        f"SELECT '{f}' AS family, {cols.format(charges='NULL::DECIMAL(18,2)' if f == 'API' else 'charges')} "
        f"FROM ({src[f]})" for f in families)


_POOLED = ("CASE WHEN sum(CASE WHEN on_time_tasks IS NOT NULL AND task_volume IS NOT NULL THEN task_volume END) <> 0 "
           "THEN sum(CASE WHEN on_time_tasks IS NOT NULL AND task_volume IS NOT NULL THEN on_time_tasks END)::DOUBLE / "
           "sum(CASE WHEN on_time_tasks IS NOT NULL AND task_volume IS NOT NULL THEN task_volume END) END")

CHARGES_BY_GROUP_SQL = f"""
SELECT family, period, standard_group, NULL::VARCHAR AS party_id, sum(charges) AS charges
FROM ({_panels_sql(("MPS", "OPS"))})
WHERE (family = 'MPS' AND period <= {AS_OF_SQL}) OR (family = 'OPS' AND charges > 0)
GROUP BY family, period, standard_group
"""

STANDARD_PERFORMANCE_MATRIX_SQL = f"""
WITH p AS (SELECT * FROM ({_panels_sql(("MPS", "OPS"))}) WHERE family <> 'OPS' OR measure = 'Completed'),
l AS (SELECT family, max(period) AS latest FROM p GROUP BY family)
SELECT p.family, p.standard, p.period, {_POOLED} AS rate
FROM p JOIN l USING (family) WHERE p.period >= (l.latest - INTERVAL 11 MONTH)::DATE
GROUP BY p.family, p.standard, p.period
"""

GROUP_PERFORMANCE_TREND_SQL = f"""
WITH p AS ({_panels_sql(("MPS", "OPS"))}),
g AS (
  SELECT family, measure, standard_group, period, {_POOLED} AS rate FROM p GROUP BY ALL
  UNION ALL
  SELECT family, measure, 'Aggregate Performance', period, {_POOLED} FROM p GROUP BY family, measure, period
), r AS (
  SELECT *, CASE WHEN count(rate) OVER w = 6 THEN avg(rate) OVER w END AS rolling_6m FROM g
  WINDOW w AS (PARTITION BY family, measure, standard_group ORDER BY period
               ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
)
SELECT family, measure, standard_group, period, rate, rolling_6m FROM r WHERE rate IS NOT NULL
"""


def _summary_union_sql() -> str:
    from benchmarq.jobs.market import API_MARKET_SUMMARY_SQL, MPS_MARKET_SUMMARY_SQL, OPS_MARKET_SUMMARY_SQL

    cols = "period, standard, measure, market_mean, market_median, market_volume"
    return (f"SELECT 'MPS' AS family, {cols} FROM ({MPS_MARKET_SUMMARY_SQL}) UNION ALL "
            f"SELECT 'OPS', {cols} FROM ({OPS_MARKET_SUMMARY_SQL}) UNION ALL "
            f"SELECT 'API', period, standard, 'Completed', market_mean, market_median, market_volume "
            f"FROM ({API_MARKET_SUMMARY_SQL})")


MARKET_METRIC_MATRIX_SQL = f"""
WITH s AS (SELECT * FROM ({_summary_union_sql()}) WHERE period >= ({AS_OF_SQL} - INTERVAL 11 MONTH)::DATE)
SELECT family, measure, 'mean' AS metric, standard, period, market_mean::DOUBLE AS value FROM s
UNION ALL SELECT family, measure, 'median', standard, period, market_median::DOUBLE FROM s
UNION ALL SELECT family, measure, 'volume', standard, period, market_volume::DOUBLE FROM s
"""

PARTY_PERFORMANCE_MATRIX_SQL = f"""
WITH l AS (SELECT *, max(period) OVER (PARTITION BY family, party_id) AS latest
           FROM ({_panels_sql(("MPS", "OPS", "API"))}))
SELECT family, party_id, standard, measure, period, performance FROM l
WHERE (family <> 'OPS' OR task_volume > 0) AND period >= (latest - INTERVAL 11 MONTH)::DATE
"""


_SIX_BACK = f"({AS_OF_SQL} - INTERVAL 6 MONTH)::DATE"

PLAN_STATUS_TREND_SQL = f"""
WITH r AS (SELECT * FROM ({_MPS}) WHERE plan_status IS NOT NULL),
p0 AS (
  SELECT date_trunc('month', coalesce(try_strptime(trim(period), '%d/%m/%Y'), try_strptime(trim(period), '%Y-%m-%d'),
                                      try_strptime(trim(period), '%Y-%m')))::DATE AS period,
         trim(party_id) AS party_id, trim(standard) AS standard, trim(measure) AS measure,
         planned_perf, upper(trim(rectification_type)) AS rectification_type, batch
  FROM rectification_plans
), p1 AS (
  SELECT *, row_number() OVER (PARTITION BY period, party_id, standard, measure
            ORDER BY planned_perf DESC NULLS LAST, rectification_type DESC NULLS LAST, batch DESC NULLS LAST) AS rn
  FROM p0 WHERE period IS NOT NULL AND starts_with(standard, 'MPS')
), b AS (SELECT party_id, standard, arg_max(batch, period) AS batch FROM p1 WHERE rn = 1 AND batch IS NOT NULL
         GROUP BY party_id, standard),
c AS (SELECT *, row_number() OVER (PARTITION BY party_id, standard ORDER BY period DESC) AS k FROM r)
SELECT 'trend' AS kind, period, NULL::VARCHAR AS party_id, NULL::VARCHAR AS standard, plan_status,
       count(*)::BIGINT AS count, NULL::DOUBLE AS performance, NULL::DOUBLE AS planned_perf, NULL::INT AS batch
FROM r GROUP BY period, plan_status
UNION ALL
SELECT 'current', c.period, c.party_id, c.standard, c.plan_status, NULL, c.performance, c.planned_perf, b.batch
FROM c LEFT JOIN b USING (party_id, standard) WHERE c.k = 1
"""

PERFORMANCE_SERIES_SQL = f"""
WITH s AS (SELECT *, max(task_volume) OVER (PARTITION BY party_id, standard, measure) AS top FROM ({_MPS})
           WHERE period >= DATE '2018-04-01' AND period <= {AS_OF_SQL} AND task_volume > 0),
u AS (
  SELECT party_id, standard, measure, period, 'performance' AS metric, performance AS value, task_volume AS volume,
         top FROM s
  UNION ALL SELECT party_id, standard, measure, period, 'market_mean', market_mean, 0, top FROM s
  UNION ALL SELECT party_id, standard, measure, period, 'task_share', task_share, 0, top FROM s
  UNION ALL SELECT party_id, standard, measure, period, 'threshold', threshold, task_volume, top FROM s
  UNION ALL SELECT party_id, standard, measure, period, 'planned_perf', planned_perf, 0, top FROM s
)
SELECT party_id, standard, measure, period, metric, value, volume::BIGINT AS volume, value * top AS scaled
FROM u WHERE value IS NOT NULL
"""


def _history_sql(column: str, keep: str) -> str:
    return f"""
WITH s AS ({_MPS}),
g AS (
  SELECT party_id, standard,
         bool_or(coalesce(trim(action) <> '', false) AND period >= {_SIX_BACK}) AS shown,
         bool_or(CASE WHEN period = {AS_OF_SQL} THEN coalesce(on_watch, false) OR coalesce(rectification, false)
                      OR coalesce(flag_3m, false) OR coalesce(under_review, false) END) AS active
  FROM s GROUP BY party_id, standard
), c AS (
  SELECT party_id, standard,
         CASE WHEN coalesce(active, false) THEN DATE '2018-04-01' ELSE {_SIX_BACK} END AS cutoff
  FROM g WHERE shown
)
SELECT 'MPS' AS family, s.party_id, s.standard, s.period, {column}
FROM s JOIN c USING (party_id, standard)
WHERE s.period >= c.cutoff AND s.period <= {AS_OF_SQL} AND coalesce(trim({keep}) <> '', false)
"""


ACTION_HISTORY_SQL = _history_sql("s.action, s.rationale", "s.action")
COMMENTARY_HISTORY_SQL = _history_sql("s.commentary", "s.commentary")

CHARGE_MATRIX_SQL = f"""
WITH p AS (SELECT * FROM ({_panels_sql(("MPS", "OPS"))})
           WHERE period >= ({AS_OF_SQL} - INTERVAL 11 MONTH)::DATE AND charges > 0),
cells AS (SELECT family, standard, period, sum(charges) AS charges FROM p GROUP BY ALL),
st AS (SELECT DISTINCT family, standard FROM cells),
mo AS (SELECT family, unnest(generate_series(({AS_OF_SQL} - INTERVAL 11 MONTH)::DATE, greatest(max(period), {AS_OF_SQL}), INTERVAL 1 MONTH))::DATE AS period
       FROM ({_panels_sql(("MPS", "OPS"))}) GROUP BY family),
f AS (
  SELECT st.family, NULL::VARCHAR AS party_id, st.standard, mo.period,
         coalesce(cells.charges, 0)::DECIMAL(28,2) AS charges
  FROM st JOIN mo USING (family) LEFT JOIN cells USING (family, standard, period)
)
SELECT * FROM f
UNION ALL SELECT family, NULL, 'Total', period, sum(charges)::DECIMAL(28,2) FROM f GROUP BY family, period
"""


def _leaderboard_sql() -> str:
    from benchmarq.jobs.league import league_sql

    return " UNION ALL ".join(
        f"SELECT '{fam}' AS family, league AS scope_value, party_id, measure, pooled_rate, rank_league AS position, "
        f"n_league AS group_size, false AS is_focus FROM ({league_sql(fam, keep_measure=True)}) "
        f"WHERE period = {AS_OF_SQL}" for fam in ("MPS", "OPS", "API"))


LEADERBOARD_SQL = _leaderboard_sql()


def _party_group_trend_sql() -> str:
    from benchmarq.jobs.league import league_sql

    return f"""
WITH p AS ({_panels_sql(("MPS", "OPS"))}),
r AS (
  SELECT family, party_id, measure, standard_group, period,
         CASE WHEN family = 'OPS' THEN
                CASE WHEN count(performance) = count(*) AND count(task_volume) = count(*) AND sum(task_volume) <> 0
                     THEN sum(performance * task_volume) / sum(task_volume) END
              ELSE
                CASE WHEN count(on_time_tasks) = count(*) AND count(task_volume) = count(*) AND sum(task_volume) <> 0
                     THEN sum(on_time_tasks)::DOUBLE / sum(task_volume) END
         END AS rate
  FROM p GROUP BY family, party_id, measure, standard_group, period
)
SELECT family, party_id, measure, standard_group, 'group' AS series, period,
       CASE WHEN count(rate) OVER w = 6 THEN avg(rate) OVER w END AS value
FROM r WINDOW w AS (PARTITION BY family, party_id, measure, standard_group ORDER BY period
                    ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
UNION ALL
SELECT 'MPS', party_id, measure, NULL, 'overall', period, pooled_rate FROM ({league_sql("MPS", keep_measure=True)})
UNION ALL
SELECT 'OPS', party_id, measure, NULL, 'overall', period, pooled_rate FROM ({league_sql("OPS")})
"""


PARTY_GROUP_TREND_SQL = _party_group_trend_sql()

PARTY_SCORECARD_SQL = f"""
WITH w AS (
  SELECT *,
    count_if(lower(trim(action)) = 're-submit') OVER (PARTITION BY family, party_id, standard, measure) AS resub_series,
    count_if(lower(trim(action)) = 're-submit') OVER (PARTITION BY family, party_id, standard) AS resub_std,
    count_if(lower(trim(action)) = 'review') OVER (PARTITION BY family, party_id, standard, measure) AS review_series,
    count_if(lower(trim(action)) = 'review') OVER (PARTITION BY family, party_id, standard) AS review_std,
    bool_or(coalesce(task_volume > 0, false)) OVER (PARTITION BY family, party_id, standard) AS ever_volume
  FROM ({_TWO})
), n AS (SELECT * FROM w WHERE period = {AS_OF_SQL} AND (family <> 'OPS' OR ever_volume))
SELECT family, party_id, standard, measure, secondary_category, task_volume, performance,
       coalesce(plan_status, '') AS plan_status, action, mean_6m, sd_6m,
       flag_3m_count::BIGINT AS flag_3m_count,
       CASE WHEN family = 'OPS' THEN bool_or(coalesce(rectification, false)) OVER (PARTITION BY family, party_id, standard)
            ELSE coalesce(rectification, false) END AS on_plan,
       CASE WHEN family = 'OPS' THEN resub_std ELSE resub_series END::BIGINT AS resubmissions,
       CASE WHEN family = 'OPS' THEN review_std ELSE review_series END::BIGINT AS reviews
FROM n
"""


def _market_report_datasets_sql() -> str:
    names = {
        "charges_by_group": CHARGES_BY_GROUP_SQL, "charge_matrix": CHARGE_MATRIX_SQL,
        "group_performance_trend": GROUP_PERFORMANCE_TREND_SQL,
        "standard_performance_matrix": STANDARD_PERFORMANCE_MATRIX_SQL,
        "market_metric_matrix": MARKET_METRIC_MATRIX_SQL, "leaderboard": LEADERBOARD_SQL,
        "monitoring_coverage": MONITORING_COVERAGE_SQL, "rectification_summary": RECTIFICATION_SUMMARY_SQL,
        "rectification_status_counts": RECTIFICATION_STATUS_COUNTS_SQL,
        "rectification_matrix": RECTIFICATION_MATRIX_SQL, "watch_list": WATCH_LIST_SQL,
        "plans_needing_attention": PLANS_NEEDING_ATTENTION_SQL, "action_outcome_counts": ACTION_OUTCOME_COUNTS_SQL,
        "plan_gap_trend": PLAN_GAP_TREND_SQL, "plan_status_trend": PLAN_STATUS_TREND_SQL,
    }
    return " UNION ALL ".join(f"SELECT '{n}' AS output, (SELECT count(*) FROM ({sql}))::BIGINT AS rows"
                              for n, sql in names.items())


MARKET_REPORT_DATASETS_SQL = _market_report_datasets_sql()
