"""Change drivers and threshold impact: cases worked by hand, and a plain search over the test tables."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from benchmarq.functions.periods import add_months
from benchmarq.jobs import analysis as jobs
from benchmarq.operators import analysis

PANEL = "family string, party_id string, standard string, measure string, period date, task_volume long, on_time_tasks long, performance double, below_peer boolean"
JUNE = dt.date(2026, 6, 1)


def panel(spark, rows):
    return spark.createDataFrame([("MPS", p, s, "Completed", add_months(JUNE, -ago), v, o, o / v if v and o is not None else None, below) for p, s, ago, v, o, below in rows], PANEL)


def test_drivers_by_hand(spark):
    rows = panel(spark, [
        ("A-R", "MPS 1", 6, 50, 40, None), ("A-R", "MPS 1", 0, 100, 90, None),  # 80 % of half the work, then 90 % of all
        ("A-R", "MPS 2", 11, 50, 20, None), ("A-R", "MPS 2", 12, 999, 0, None),  # 40 %, then no work; the older month is outside
        ("B-R", "MPS 1", 0, 100, 50, None), ("B-R", "MPS 1", 7, 0, 0, None), ("B-R", "MPS 1", 8, 10, None, None)])  # nothing before
    got = {(r.party_id, r.standard): tuple(r)[4:] for r in analysis.change_drivers(rows, JUNE).collect()}
    assert set(got) == {("A-R", "MPS 1"), ("A-R", "MPS 2"), (None, "MPS 1"), (None, "MPS 2")}
    # total: 60 % before, 90 % now, 75 % on average
    assert got["A-R", "MPS 1"] == (0.8, 0.9, 0.5, 1.0, 0.075, 0.05, 0.3)
    assert got["A-R", "MPS 2"] == (0.4, 0.4, 0.5, 0.0, 0.0, 0.175, 0.3)
    assert got[None, "MPS 1"][:4] == (0.8, 0.7, 0.5, 1.0)


def test_thresholds_by_hand(spark):
    # 17 of 20 three times is not below 0.85 but below 0.86; the missing month in B-R's series leaves it without flags
    rows = panel(spark, [("A-R", "MPS 1", ago, 20, 17, ago < 3) for ago in range(4)] + [("B-R", "MPS 1", ago, 20, 10 if ago != 1 else None, None) for ago in range(4)])
    got = {r.threshold: (r.parties, r.parties_3m, r.parties_6m) for r in analysis.threshold_impact(rows).collect()}
    assert len(got) == 52
    assert got[Decimal("0.85")] == (2, 0, 0) and got[Decimal("0.86")] == (2, 1, 0) and got[None] == (2, 1, 0)


def test_drivers_add_up(spark, odd):
    effects, totals = defaultdict(float), {}
    for r in jobs.performance_change_drivers(spark, odd).collect():
        key = r.family, r.measure, r.party_id
        effects[key] += r.rate_effect + r.mix_effect
        totals[key] = r.total_change
    assert totals and all(abs(effects[k] - totals[k]) < 1e-7 for k in totals)


def test_thresholds_equal_a_plain_search(spark, sf001):
    series, latest = defaultdict(list), {}
    for r in jobs._panels(spark, sf001).orderBy("period").collect():
        series[r.family, r.standard, r.measure, r.party_id].append(r)
        latest[r.family] = max(latest.get(r.family, r.period), r.period)
    expected = defaultdict(lambda: [set(), set(), set()])
    for (family, standard, measure, party), rows in series.items():
        start = add_months(latest[family], -11)
        for threshold in (None, 0.5, 0.85, 0.9, 1.0):
            below = [r.below_peer if threshold is None else None if r.performance is None else r.performance < threshold for r in rows]
            for i, r in enumerate(rows):
                if r.period >= start:
                    found = expected[family, standard, measure, threshold]
                    three, six = below[max(0, i - 2) : i + 1], below[max(0, i - 5) : i + 1]
                    for k, hit in enumerate((r.performance is not None, len(three) == 3 and all(three),
                                             len(six) == 6 and None not in six and sum(six) >= 3)):
                        found[k].update([party] if hit else [])
    got = {(r.family, r.standard, r.measure, None if r.threshold is None else float(r.threshold)): [r.parties, r.parties_3m, r.parties_6m]
           for r in jobs.threshold_impact(spark, sf001).where("threshold is null or threshold in (0.5, 0.85, 0.9, 1.0)").collect()}
    assert got == {k: [len(x) for x in v] for k, v in expected.items()}
