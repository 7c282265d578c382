"""Reports of single parties, made for all parties and families in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchmarq.functions.periods import add_months
from benchmarq.jobs.common import output_folder, resolve_as_of, tables
from benchmarq.jobs.reports import report_leagues, report_panels, report_status, write_by_party
from benchmarq.jobs.tracking import family_panel
from benchmarq.operators import party as pt
from benchmarq.sources.stage import stage_table

FAMILIES = ("MPS", "OPS", "API")
SERIES = ("family", *pt.SERIES)


def party_case_file(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The case file of every open party and standard: actions, rationale, commentary and plan progress by month."""
    month = resolve_as_of(as_of, tables(spark, data_dir).mps_facts)
    return pt.case_file(report_status(spark, data_dir, FAMILIES, month), month)


def party_report_run(spark: SparkSession, data_dir: str, as_of=None, include=None, exclude=(),
                     out: str | None = None) -> DataFrame:
    """Write all datasets of every party's monthly report and return how many rows each has.

    Parties are those of ``include``, else all with MPS rows less ``exclude``. Each dataset lies below ``out`` with a
    folder for each party, so that a later run for some parties replaces theirs alone. A party without rows in a
    dataset has one row there that is empty but for its id. Benchmarks and ranks come from all parties: panels, status
    and league tables are made once, and the datasets start from them."""
    month = resolve_as_of(as_of, tables(spark, data_dir).mps_facts)
    folder = output_folder(spark, out, "party_reports")
    panels = {f: stage_table(family_panel(spark, data_dir, f), f"{folder}/_all/panel_{f.lower()}") for f in FAMILIES}
    status = stage_table(report_status(spark, data_dir, FAMILIES, month, panels), f"{folder}/_all/status")
    league = stage_table(report_leagues(spark, data_dir, FAMILIES, panels), f"{folder}/_all/league")
    who = stage_table(pt.roster(panels["MPS"], include, exclude), f"{folder}/_all/roster")

    whole = None
    for family, panel in panels.items():
        panel = panel.withColumn("family", F.lit(family))
        whole = panel if whole is None else whole.unionByName(panel, allowMissingColumns=True)
    year, now = add_months(month, -11), F.col("period") == F.lit(month)
    trend = pt.party_group_trend(report_panels(spark, data_dir, FAMILIES, panels), league)
    datasets = {
        "panel": (whole, "period"),
        "status": (status.where(now), "period"),
        "league": (league.where(now), "period"),
        "scorecard": (pt.party_scorecard(status, month), "standard"),
        "group_trend": (trend.where("value is not null"), "period"),
        "case_file": (pt.case_file(status, month), "period"),
        "chart": (pt.performance_series(status, year, month, key=SERIES), "period"),
        "action_points": (pt.action_points(status, year, month, key=SERIES), "period"),
    }
    written = {name: write_by_party(df, who, f"{folder}/{name}", always) for name, (df, always) in datasets.items()}
    return pt.dataset_counts(who, written, FAMILIES)
