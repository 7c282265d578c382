"""Market jobs: current facts, benchmarked panels and market summaries.

Each job reads the raw tables of a data folder and returns one lazy plan. The
SQL constants beside them state the same results in plain SQL over tables of
the same names; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchmarq.functions.periods import month_label, parse_month, parse_period
from benchmarq.jobs.common import tables
from benchmarq.operators import facts, prepare


def mps_current_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per month, party and standard of the MPS fact loads."""
    return facts.current_mps_facts(tables(spark, data_dir).mps_facts)


def ops_current_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per month, party and standard of the OPS fact loads."""
    return facts.current_ops_facts(tables(spark, data_dir).ops_facts)


def mps_panel_and_summary(spark: SparkSession, data_dir: str):
    t = tables(spark, data_dir)
    return prepare.mps_panel(facts.current_mps_facts(t.mps_facts), t.standard_catalog, t.threshold_changes)


def ops_panel_and_summary(spark: SparkSession, data_dir: str):
    t = tables(spark, data_dir)
    return prepare.ops_panel(facts.current_ops_facts(t.ops_facts), t.standard_catalog, t.threshold_changes)


def mps_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmarked MPS panel: rate, standard details, carried threshold, market
    mean, median and volume, task share and below-peer flag."""
    return mps_panel_and_summary(spark, data_dir)[0]


def ops_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmarked OPS panel with a Completed and an Outstanding row per fact row."""
    return ops_panel_and_summary(spark, data_dir)[0]


def api_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ready-made API panel, period floored and exact repeats removed."""
    return prepare.api_panel(tables(spark, data_dir).api_measures)


SUMMARY_COLUMNS = ("period", "standard", "measure", "market_mean", "market_median", "market_volume", "parties")


def mps_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market mean, exact median and volume of MPS rates per month and standard."""
    return mps_panel_and_summary(spark, data_dir)[1].select(*SUMMARY_COLUMNS)


def ops_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market mean, exact median and volume of OPS rates per month, standard and measure."""
    return ops_panel_and_summary(spark, data_dir)[1].select(*SUMMARY_COLUMNS)


def api_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market summary of the pre-benchmarked API panel."""
    return prepare.api_market_summary(api_monthly_panel(spark, data_dir))


def market_median_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Bounded-memory median of MPS rates per month and standard."""
    t = tables(spark, data_dir)
    rows = prepare.normalize_mps(facts.current_mps_facts(t.mps_facts))
    return prepare.market_median_approx(rows, accuracy=accuracy)


def period_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct period text of plans, reviews and thresholds, parsed."""
    t = tables(spark, data_dir)
    texts = (
        t.rectification_plans.select(F.lit("rectification_plans").alias("source"), F.col("period").alias("text"))
        .unionByName(t.review_actions.select(F.lit("review_actions").alias("source"), F.col("period").alias("text")))
        .unionByName(t.threshold_changes.select(F.lit("threshold_changes").alias("source"), F.col("period").alias("text")))
        .distinct()
    )
    return texts.select(
        "source",
        "text",
        parse_period("text").alias("parsed"),
        parse_month("text").alias("month"),
        month_label(parse_month("text")).alias("label"),
    )


# --- reference SQL --------------------------------------------------------------

# Current fact rows: latest load per month, party and trimmed standard; ties
# broken by the greater values, NULL lowest.
MPS_CURRENT_FACTS_SQL = """
WITH k AS (
  SELECT DISTINCT date_trunc('month', period)::DATE AS period, party_id, trim(standard) AS standard,
         task_volume, on_time_tasks, charges, loaded_at
  FROM mps_facts
), r AS (
  SELECT *, row_number() OVER (PARTITION BY period, party_id, standard
      ORDER BY loaded_at DESC, task_volume DESC NULLS LAST, on_time_tasks DESC NULLS LAST,
               charges DESC NULLS LAST) AS rn
  FROM k
)
SELECT period, party_id, standard, task_volume, on_time_tasks, charges, loaded_at FROM r WHERE rn = 1
"""

OPS_CURRENT_FACTS_SQL = """
WITH k AS (
  SELECT DISTINCT date_trunc('month', period)::DATE AS period, party_id, trim(standard) AS standard,
         tasks_completed_within_period, tasks_completed_within_time,
         tasks_outstanding_end_period, tasks_outstanding_within_time, loaded_at
  FROM ops_facts
), r AS (
  SELECT *, row_number() OVER (PARTITION BY period, party_id, standard
      ORDER BY loaded_at DESC, tasks_completed_within_period DESC NULLS LAST,
               tasks_completed_within_time DESC NULLS LAST, tasks_outstanding_end_period DESC NULLS LAST,
               tasks_outstanding_within_time DESC NULLS LAST) AS rn
  FROM k
)
SELECT period, party_id, standard, tasks_completed_within_period, tasks_completed_within_time,
       tasks_outstanding_end_period, tasks_outstanding_within_time, loaded_at
FROM r WHERE rn = 1
"""

# Panel rows before benchmarking (MPS): one measure, rate with NULL for 0 volume.
_MPS_ROWS_SQL = f"""
SELECT period, party_id, standard, 'Completed' AS measure, task_volume, on_time_tasks, charges,
       CASE WHEN task_volume <> 0 THEN on_time_tasks::DOUBLE / task_volume END AS performance
FROM ({MPS_CURRENT_FACTS_SQL})
"""

# OPS rows: retired standards dropped, each fact row split into two measures.
_OPS_ROWS_SQL = f"""
WITH c AS (
  SELECT * FROM ({OPS_CURRENT_FACTS_SQL})
  WHERE standard IS NULL OR standard NOT IN ('OPS G4a','OPS G4b','OPS A1a','OPS A2a','OPS A2b',
                                             'OPS A2c','OPS A3a','OPS A3b','OPS A4a')
), u AS (
  SELECT period, party_id, standard, 'Completed' AS measure,
         tasks_completed_within_period AS task_volume, tasks_completed_within_time AS on_time_tasks,
         ((tasks_completed_within_period - tasks_completed_within_time) * 40)::DECIMAL(18,2) AS charges
  FROM c
  UNION ALL
  SELECT period, party_id, standard, 'Outstanding', tasks_outstanding_end_period,
         tasks_outstanding_within_time,
         CASE WHEN tasks_outstanding_end_period IS NOT NULL AND tasks_outstanding_within_time IS NOT NULL
              THEN 0 END::DECIMAL(18,2)
  FROM c
)
SELECT *, CASE WHEN task_volume <> 0 THEN on_time_tasks::DOUBLE / task_volume END AS performance FROM u
"""


def _summary_sql(rows_sql: str) -> str:
    return f"""
SELECT period, standard, measure, avg(performance) AS market_mean,
       quantile_cont(performance, 0.5) AS market_median, sum(task_volume)::BIGINT AS market_volume,
       count(*)::BIGINT AS parties
FROM ({rows_sql}) WHERE performance IS NOT NULL
GROUP BY period, standard, measure
"""


MPS_MARKET_SUMMARY_SQL = _summary_sql(_MPS_ROWS_SQL)
OPS_MARKET_SUMMARY_SQL = _summary_sql(_OPS_ROWS_SQL)

# Threshold log keyed by month; a change holds for the series from the month it
# is matched until the next matched change.
_THRESHOLDS_SQL = """
SELECT trim(standard) AS standard, trim(measure) AS measure,
       date_trunc('month', try_strptime(trim(period), '%d/%m/%Y'))::DATE AS period, max(threshold) AS threshold
FROM threshold_changes
WHERE try_strptime(trim(period), '%d/%m/%Y') IS NOT NULL
GROUP BY ALL
"""


def _panel_sql(rows_sql: str, series: str, join: str) -> str:
    return f"""
WITH rows AS ({rows_sql}),
s AS ({_summary_sql(rows_sql)}),
d AS (
  SELECT r.*, c.family, c.standard_group, c.iprp_eligible, t.threshold AS t0
  FROM rows r
  LEFT JOIN standard_catalog c ON c.standard = r.standard
  LEFT JOIN ({_THRESHOLDS_SQL}) t ON t.standard = r.standard AND t.measure = r.measure AND t.period = r.period
), f AS (
  SELECT *, last_value(t0 IGNORE NULLS) OVER (PARTITION BY {series} ORDER BY period
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS threshold
  FROM d
)
SELECT f.period, f.party_id, f.standard, f.measure, f.task_volume, f.on_time_tasks, f.charges, f.performance,
       f.family, f.standard_group, f.iprp_eligible, f.threshold, s.market_mean, s.market_median,
       s.market_volume,
       CASE WHEN s.market_volume <> 0 THEN f.task_volume::DOUBLE / s.market_volume END AS task_share,
       CASE WHEN f.performance IS NULL THEN NULL
            WHEN f.threshold IS NOT NULL THEN f.performance < f.threshold
            ELSE f.performance < s.market_mean END AS below_peer
FROM f {join} JOIN s ON s.period = f.period AND s.standard = f.standard AND s.measure = f.measure
"""


MPS_MONTHLY_PANEL_SQL = _panel_sql(_MPS_ROWS_SQL, "party_id, standard", "INNER")
OPS_MONTHLY_PANEL_SQL = _panel_sql(_OPS_ROWS_SQL, "party_id, standard, measure", "LEFT")

API_PANEL_SQL = """
SELECT DISTINCT date_trunc('month', period)::DATE AS period, party_id, standard, measure, performance,
       task_volume, on_time_tasks, threshold, market_mean, task_share, below_peer, iprp_eligible,
       standard_group
FROM api_measures
"""

API_MARKET_SUMMARY_SQL = f"""
SELECT period, standard, avg(market_mean) AS market_mean, quantile_cont(performance, 0.5) AS market_median,
       sum(task_volume)::BIGINT AS market_volume
FROM ({API_PANEL_SQL}) GROUP BY period, standard
"""

# Period texts: day-first first, then ISO date, then year-month.
PERIOD_TEXT_PARSE_SQL = """
WITH t AS (
  SELECT DISTINCT 'rectification_plans' AS source, period AS text FROM rectification_plans
  UNION SELECT DISTINCT 'review_actions', period FROM review_actions
  UNION SELECT DISTINCT 'threshold_changes', period FROM threshold_changes
), p AS (
  SELECT source, text,
         coalesce(try_strptime(trim(text), '%d/%m/%Y'), try_strptime(trim(text), '%Y-%m-%d'),
                  try_strptime(trim(text), '%Y-%m'))::DATE AS parsed
  FROM t
)
SELECT source, text, parsed, date_trunc('month', parsed)::DATE AS month,
       strftime(date_trunc('month', parsed), '%b %Y') AS label
FROM p
"""
