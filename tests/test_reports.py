"""Status-based market and party reports against their reference SQL, and
report operators on small hand-made tables."""

import datetime as dt
from decimal import Decimal

import pytest

from benchmarq.jobs import reports
from benchmarq.operators import reports as rp


def test_charge_matrix_zero_fills_and_totals(spark):
    jan, feb = dt.date(2021, 1, 1), dt.date(2021, 2, 1)
    rows = spark.createDataFrame(
        [("MPS", "P1-R", "MPS 1", jan, Decimal("10.00")), ("MPS", "P1-R", "MPS 2", feb, Decimal("5.00")),
         ("MPS", "P1-R", "MPS 2", feb, Decimal("1.50"))],
        "family string, party_id string, standard string, period date, charges decimal(18,2)")
    got = {(r.standard, r.period): r.charges for r in rp.charge_matrix(rows, by_party=False).collect()}
    assert got == {
        ("MPS 1", jan): Decimal("10.00"), ("MPS 1", feb): Decimal("0.00"),
        ("MPS 2", jan): Decimal("0.00"), ("MPS 2", feb): Decimal("6.50"),
        ("Total", jan): Decimal("10.00"), ("Total", feb): Decimal("6.50"),
    }


def test_group_trend_rolls_six_rows_and_drops_unrated_months(spark):
    months = [dt.date(2021, m, 1) for m in range(1, 9)]
    data = [("MPS", "Completed", "Reads", d, 10, 8 if i != 7 else None) for i, d in enumerate(months)]
    panel = spark.createDataFrame(
        data, "family string, measure string, standard_group string, period date, task_volume long, "
              "on_time_tasks long")
    got = {(r.standard_group, r.period): r for r in rp.group_performance_trend(panel).collect()}
    reads = [got[("Reads", d)] for d in months[:7]]
    assert [r.rolling_6m for r in reads[:5]] == [None] * 5
    assert reads[5].rolling_6m == pytest.approx(0.8)
    assert ("Reads", months[7]) not in got
    assert got[("Aggregate Performance", months[0])].rate == pytest.approx(0.8)


def test_charge_matrix_shows_months_without_charges(spark):
    rows = spark.createDataFrame([("MPS", "A-R", "MPS 1", dt.date(2026, 1, 1), Decimal("5.00"))],
                                 "family string, party_id string, standard string, period date, charges decimal(18,2)")
    months = spark.createDataFrame([("MPS", dt.date(2026, m, 1)) for m in (1, 2)], "family string, period date")
    got = {(r.standard, r.period.month): r.charges for r in rp.charge_matrix(rows, False, months).collect()}
    assert got == {("MPS 1", 1): 5, ("Total", 1): 5, ("MPS 1", 2): 0, ("Total", 2): 0}


def test_histories_of_another_family(spark, data_root):
    folder = f"{data_root}/sf0.001"
    history = reports.action_history(spark, folder, families=("OPS",))
    rows = history.groupBy("family", "party_id", "standard", "period").count().collect()
    # both measures of a standard form one series
    assert rows and all(r["family"] == "OPS" and r["count"] == 1 for r in rows)
    assert reports.performance_series(spark, folder, families=("OPS",)).select("measure").distinct().count() == 2
