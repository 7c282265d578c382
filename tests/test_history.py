"""Restatements, plan outcomes, early warnings and the movement history on small tables worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from benchmarq.functions.periods import add_months
from benchmarq.operators import assets as asset_rules
from benchmarq.operators import audit, facts, prepare
from benchmarq.sources.tables import SCHEMAS

MAY, JUNE = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
FACTS = "period date, party_id string, standard string, task_volume long, on_time_tasks long, charges decimal(18,2), loaded_at timestamp"
CATALOG = [("MPS 1", "MPS", "Group", True, None, "text")]


def month(n):
    return add_months(dt.date(2020, 1, 1), n)


def restated(spark, rows):
    raw = spark.createDataFrame([(p, i, s, v, o, None if c is None else Decimal(c), dt.datetime(2024, 7, day)) for p, i, s, v, o, c, day in rows], FACTS)
    catalog = spark.createDataFrame(CATALOG, SCHEMAS["standard_catalog"])
    thresholds = spark.createDataFrame([], SCHEMAS["threshold_changes"])
    first, now = (prepare.mps_panel(facts.current_facts(raw, facts.MPS_VALUE_COLUMNS, first=early), catalog, thresholds)[0] for early in (True, False))
    return {(r.party_id, r.period): r for r in audit.restatements(first, now, raw).collect()}


def test_restatement_moves_a_peer(spark):
    """B falls from 90 to 50 of 100, so the mean falls from 0.8 to 0.6 and A, at 0.7, is no longer below it."""
    got = restated(spark, [
        (JUNE, "A-R", "MPS 1", 100, 70, 5, 1), (JUNE, "A-R", "MPS 1", 100, 70, 5, 1),
        (JUNE, "B-R", "MPS 1", 100, 90, 5, 1), (dt.date(2024, 6, 15), "B-R", "MPS 1 ", 100, 50, 7, 2),
        (MAY, "A-R", "MPS 1", 100, 70, 5, 1)])
    assert set(got) == {("A-R", JUNE), ("B-R", JUNE)}
    a, b = got["A-R", JUNE], got["B-R", JUNE]
    assert (a.loads, a.first_performance, a.performance, a.first_below_peer, a.below_peer, a.flag_changed) == (1, 0.7, 0.7, True, False, True)
    assert (b.loads, b.first_performance, b.performance, b.first_charges, b.charges, b.flag_changed) == (2, 0.9, 0.5, 5, 7, True)


def test_restatement_to_and_from_null(spark):
    got = restated(spark, [
        (JUNE, "A-R", "MPS 1", 100, None, 5, 1), (JUNE, "A-R", "MPS 1", 100, 70, 5, 2),  # the month gets its first rate
        (MAY, "A-R", "MPS 1", 10, 7, None, 1), (MAY, "A-R", "MPS 1", 10, 7, 5, 2)])
    assert (got["A-R", JUNE].first_performance, got["A-R", JUNE].performance, got["A-R", JUNE].flag_changed) == (None, 0.7, False)
    assert (got["A-R", MAY].first_charges, got["A-R", MAY].charges, got["A-R", MAY].flag_changed) == (None, 5, False)


def test_one_load_changes_nothing(spark):
    assert restated(spark, [(JUNE, "A-R", "MPS 1", 100, 70, 5, 1), (JUNE, "B-R", "MPS 1", 100, 70, None, 3)]) == {}


def test_movement_history_looks_back_exact_months(spark):
    """A pair with months 0, 1, 12, 13 and 15: month 13 has both earlier rates, 12 lacks the month before, 15 the year."""
    rows = spark.createDataFrame([("A-R", "W-W", month(n), 1000 + n, 100 + n) for n in (0, 1, 12, 13, 15)], "retailer_id string, wholesaler_id string, period date, premises long, vacant long")
    sums = asset_rules.entity_history(rows, "premises", "vacant")
    parties = spark.createDataFrame([("A-R", "A & Co ", None), ("W-W", "W", None)], "party_id string, party_name string, sub_type string")
    got = {(r.entity_id, r.period): r for r in asset_rules.movement_history(sums, sums, parties).collect()}
    assert set(got) == {(i, month(n)) for i in ("A-R", "W-W", "A-R + W-W") for n in (12, 13)}
    pair = got["A-R + W-W", month(13)]
    assert (pair.entity_name, pair.size, pair.rate, pair.b1_rate, pair.b12_rate) == ("A And Co + W", 1013, 113 / 1013, 112 / 1012, 101 / 1001)
    assert got["A-R", month(12)].b1_rate is None and got["A-R", month(12)].b12_rate == 0.1


def test_points_on_a_line_have_no_quadrant(spark):
    points = [(0.2, 0.1), (0.2, -0.1), (0.1, 0.1), (0.1, -0.1), (0.125, 0.1), (0.2, 0.0), (None, 0.1)]
    df = spark.createDataFrame(points, "rate double, change double")
    got = [r[0] for r in df.select(asset_rules.movement_quadrant(df.rate, df.change, 0.1)).collect()]
    assert got == ["Declining", "Improving", "At risk", "Leading", None, None, None]
