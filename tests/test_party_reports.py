"""Case files worked out by hand, and the monthly run over all parties' reports."""

import datetime as dt

import pytest

from benchmarq.functions.periods import add_months
from benchmarq.jobs import party, reports

NOW = dt.date(2024, 6, 1)
FLAGS = ("on_watch", "rectification", "flag_3m", "under_review")
STATUS = ("family string, party_id string, standard string, measure string, period date, performance double, planned_perf double, "
          "relative_delta double, plan_status string, action string, rationale string, commentary string, " + ", ".join(f"{f} boolean" for f in FLAGS))


def row(standard, months_ago, action="", commentary=None, planned=None, flag=None, measure="Completed", family="MPS"):
    return (family, "A-R", standard, measure, add_months(NOW, -months_ago), 0.5, planned, None, None, action, "why", commentary, *(f == flag for f in FLAGS))


@pytest.fixture(scope="module")
def run(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("reports"))
    return out, {(r.party_id, r.family, r.dataset): r.rows for r in party.party_report_run(spark, sf001, out=out).collect()}


def test_run_agrees_with_the_single_reports(spark, sf001, run):
    _, rows = run
    total = lambda dataset, family: sum(n for (_, f, d), n in rows.items() if (f, d) == (family, dataset))
    slices = reports.party_report_slices(spark, sf001).groupBy("slice").sum("rows").collect()
    assert {r[0]: r[1] for r in slices} == {d: total(d, "MPS") for d in ("panel", "status", "league")}
    case = party.party_case_file(spark, sf001).groupBy("family").count().collect()
    parties = {p for p, _, _ in rows}
    assert {r[0]: r[1] for r in case} == {f: total("case_file", f) for f in ("MPS", "OPS", "API") if total("case_file", f)}
    assert len(rows) == len(parties) * 3 * 8


def test_rerun_replaces_reported_parties_alone(spark, sf001, run):
    out, rows = run
    one = min(p for p, _, _ in rows)
    again = party.party_report_run(spark, sf001, include=[one, " NOBODY-R "], out=out).collect()
    assert all(r.rows == rows.get((r.party_id, r.family, r.dataset), 0) for r in again) and len(again) == 2 * 3 * 8
    held = spark.read.parquet(f"{out}/chart").where("period is not null").groupBy("party_id", "family").count().collect()
    assert {(r[0], r[1], "chart"): r[2] for r in held} == {k: n for k, n in rows.items() if k[2] == "chart" and n}


def test_each_party_has_one_file(spark, tmp_path):
    rows = spark.range(0, 80_000, 1, 8).selectExpr("'P' || id % 40 AS party_id", "id", "rand(1) AS value")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4KB")
    try:
        held = reports.write_by_party(rows, rows.select("party_id").distinct(), f"{tmp_path}/panel", "id")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    # at most one more file for each of the 16 tasks
    assert 40 <= len(list((tmp_path / "panel").rglob("*.parquet"))) <= 56 and held.count() == 80_000
