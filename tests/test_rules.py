"""Hand-worked cases of the benchmarking, tracker, league and movement rules,
on small tables built here."""

import datetime as dt

import pytest

from benchmarq.operators import assets, prepare
from benchmarq.operators import tracker as tr
from benchmarq.plans.profiles import MPS, OPS
from pyspark.sql import functions as F

PANEL = ("period date, party_id string, standard string, measure string, task_volume long, "
         "on_time_tasks long, performance double, below_peer boolean, iprp_eligible boolean, threshold double, "
         "market_mean double")


def month(i):
    return dt.date(2020 + (i - 1) // 12, (i - 1) % 12 + 1, 1)


def panel_rows(spark, values, party="P-R", standard="MPS 1", measure="Completed", volume=100):
    """Consecutive months of (performance, below_peer) for one series."""
    rows = [(month(i + 1), party, standard, measure, volume, None, perf, below, True, None, None)
            for i, (perf, below) in enumerate(values)]
    return spark.createDataFrame(rows, PANEL)


def no_plans(spark):
    return tr.clean_plans(spark.createDataFrame(
        [], "party_id string, standard string, measure string, period string, planned_perf double, "
            "rectification_type string, batch int"))


def reviews(spark, rows, keys=MPS.review_keys):
    raw = spark.createDataFrame(rows, "party_id string, standard string, measure string, period string, "
                                      "action string, rationale string, commentary string, template_sent string, "
                                      "response_received string")
    return tr.clean_reviews(raw, keys)


def ordered(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("period").collect()]


def test_threshold_carries_forward_only_from_matched_months(spark):
    rows = [(month(1), "A", "MPS 1", "Completed"), (month(2), "A", "MPS 1", "Completed"),
            (month(3), "A", "MPS 1", "Completed"), (month(1), "B", "MPS 1", "Completed"),
            (month(3), "B", "MPS 1", "Completed")]
    panel = spark.createDataFrame(rows, "period date, party_id string, standard string, measure string")
    changes = spark.createDataFrame([("MPS 1", "Completed", "1/2/2020", 0.85)],
                                    "standard string, measure string, period string, threshold double")
    got = prepare.carry_thresholds(panel, changes, ["party_id", "standard"])
    assert ordered(got.where("party_id = 'A'"), "threshold") == [(None,), (0.85,), (0.85,)]
    assert ordered(got.where("party_id = 'B'"), "threshold") == [(None,), (None,)]


def test_market_summary_and_below_peer(spark):
    rows = [(month(1), p, "MPS 1", "Completed", v, o, o / v, None, None, None, None)
            for p, v, o in (("A", 100, 90), ("B", 10, 5), ("C", 10, 10))]
    panel = spark.createDataFrame(rows, PANEL).drop("below_peer", "market_mean")
    summary = prepare.market_summary(panel)
    s = summary.first()
    assert (s.market_mean, s.market_median, s.market_volume) == (pytest.approx(0.8), pytest.approx(0.9), 120)
    flags = {r.party_id: r.below_peer for r in prepare.peer_comparison(panel, summary, "inner").collect()}
    assert flags == {"A": False, "B": True, "C": False}
    strict = panel.withColumn("threshold", F.lit(0.95))
    flags = {r.party_id: r.below_peer for r in prepare.peer_comparison(strict, summary, "inner").collect()}
    assert flags == {"A": True, "B": True, "C": False}


def test_plan_status_depends_on_the_family_margin(spark):
    df = spark.createDataFrame([(0.8402, 0.80, "IPRP")], "performance double, planned_perf double, "
                                                          "rectification_type string")
    assert tr.plan_variance(df, MPS).first().plan_status == "IPRP: On-track"
    assert tr.plan_variance(df, OPS).first().plan_status == "IPRP: Above plan"
    zero = spark.createDataFrame([(0.5, 0.0, "PRP"), (0.0, 0.0, "PRP")],
                                 "performance double, planned_perf double, rectification_type string")
    got = [(r.relative_delta, r.plan_status) for r in tr.plan_variance(zero, OPS).collect()]
    assert got == [(None, "PRP: Above plan"), (None, "PRP: On-track")]


def test_three_and_six_month_flags(spark):
    below = [True, True, True, False, False, False, False]
    got = tr.rolling_flags(panel_rows(spark, [(0.5, b) for b in below]), MPS)
    assert ordered(got, "flag_3m") == [(None,), (None,), (True,), (False,), (False,), (False,), (False,)]
    assert ordered(got, "flag_6m") == [(None,)] * 5 + [(True,), (False,)]


def test_bands_and_rating(spark):
    got = tr.rolling_flags(panel_rows(spark, [(0.8, False)] * 6, volume=21), MPS)
    last = got.orderBy(F.desc("period")).first()
    assert (last.rating, last.consistency) == ("Good", "Very Consistent")
    got = tr.rolling_flags(panel_rows(spark, [(0.8, False)] * 6, volume=20), MPS)
    assert got.orderBy(F.desc("period")).first().consistency == "Low or No Tasks"


def test_twelve_row_flag_counts(spark):
    got = ordered(tr.rolling_flags(panel_rows(spark, [(0.1, True)] * 17), MPS), "flag_3m_count", "flag_6m_count")
    assert [c for c, _ in got] == [0] * 13 + [12] * 4
    assert [c for _, c in got] == [0] * 16 + [12]


def test_review_acts_on_the_next_month(spark):
    panel = panel_rows(spark, [(0.9, False)] * 4)
    revs = reviews(spark, [("P-R", "MPS 1", "Completed", "1/3/2020", " Watch: performance ", "r", "c", "", "")])
    tracker = tr.build_tracker(panel, no_plans(spark), revs, MPS)
    got = dict(ordered(tracker, "period", "secondary_category"))
    assert got[month(4)] == "Watch: performance"
    assert got[month(3)] == "Normal monitoring"
    status = tr.merge_reviews(tracker, revs, MPS)
    rows = {r.period: r for r in status.collect()}
    assert rows[month(3)].action == "Watch: performance"
    assert rows[month(4)].watch_count == 1 and rows[month(2)].action == ""


def test_size_bands(spark):
    df = spark.createDataFrame([(120, 100), (130, 100), (70, 100)], "now long, before long")
    vac = [r.b for r in df.select(assets.size_change_band(F.col("now"), F.col("before"), assets.VACANCY_BANDS,
                                                          None).alias("b")).collect()]
    met = [r.b for r in df.select(assets.size_change_band(F.col("now"), F.col("before"), assets.METER_BANDS,
                                                          "other").alias("b")).collect()]
    assert vac == [None, assets.VACANCY_BANDS[0], assets.VACANCY_BANDS[2]]
    assert met == ["other", assets.METER_BANDS[0], assets.METER_BANDS[2]]


def test_standard_order_puts_unknown_last(spark):
    df = spark.createDataFrame([("MPS 11",), ("OPS A1a",), ("MPS 2",), ("GIS Issues",)], "standard string")
    got = [r.standard for r in prepare.order_standards(df).orderBy("standard_order").collect()]
    assert got == ["MPS 2", "OPS A1a", "GIS Issues", "MPS 11"]


def test_queue_can_keep_every_month_with_a_run_date(spark):
    panel = panel_rows(spark, [(0.1, True)] * 4)
    tracker = tr.build_tracker(panel, no_plans(spark), reviews(spark, []), MPS)
    run = dt.date(2021, 1, 15)
    queue = tr.review_queue(tracker, month(4), MPS, period_only=False, run_date=run)
    rows = queue.collect()
    assert {r.run_date for r in rows} == {run}
    assert {r.period for r in rows} == {month(3), month(4)}


def test_reviews_repair_broken_encoding(spark):
    row = [("P-R", "MPS 1", "Completed", "1/1/2020", "Watch", "plain", "plain", "Yes", "")]
    raw = spark.createDataFrame(row, "party_id string, standard string, measure string, period string, action string, "
                                     "rationale string, commentary string, template_sent string, response_received string")
    # deliberately corrupted text: a byte that no UTF-8 text holds
    broken = raw.withColumn("commentary", F.expr("cast(X'61FF62' as string)"))
    got = tr.clean_reviews(broken, MPS.review_keys).first()
    assert (got.rationale, got.commentary) == ("plain", "a\ufffdb")


@pytest.mark.parametrize("sent, response, pending", [("Yes", "", True), ("No", None, True), ("", "", False), ("Yes", "Yes", False)])
def test_any_sent_mark_without_response_is_pending(spark, sent, response, pending):
    row = [("tbd", sent, response, None, month(1), None)]
    df = spark.createDataFrame(row, "prior_action string, template_sent string, response_received string, "
                                    "plan_end date, period date, rectification_type string")
    assert tr.rectification_state(df, MPS).first().pending is pending
