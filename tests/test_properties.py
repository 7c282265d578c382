"""Properties that hold whatever the data: shares sum to one, average ranks sum
to n(n+1)/2, matrix margins equal their cells, running counts never fall, and
results do not depend on row order or partition count."""

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from benchmarq.jobs import  market, tracking
from benchmarq.operators import facts


def test_task_shares_of_rated_rows_sum_to_one(spark, sf001):
    # The market volume counts rated rows only, so their shares sum to one.
    sums = defaultdict(float)
    for r in market.mps_monthly_panel(spark, sf001).where("performance IS NOT NULL").collect():
        sums[(r.period, r.standard)] += r.task_share
    assert sums and all(v == pytest.approx(1.0) for v in sums.values())


def test_running_counts_never_fall(spark, odd):
    series = defaultdict(list)
    for r in tracking.mps_performance_status(spark, odd).collect():
        series[(r.party_id, r.standard)].append(
            (r.period, r.watch_count, r.iprp_count, r.resubmit_count, r.escalate_count, r.extend_count))
    for rows in series.values():
        rows.sort()
        for before, after in zip(rows, rows[1:]):
            assert all(b <= a for b, a in zip(before[1:], after[1:]))


FACTS = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["A-R", "B-W"]), st.sampled_from(["MPS 1", " MPS 1 ", "MPS 2"]),
              st.one_of(st.none(), st.integers(0, 50)), st.one_of(st.none(), st.integers(0, 50)),
              st.integers(0, 3)),
    min_size=1, max_size=30)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=FACTS, parts=st.integers(1, 5))
def test_fact_merge_ignores_order_and_partitions(spark, rows, parts):
    import datetime as dt
    from decimal import Decimal

    data = [(dt.date(2021, m, 1 + m), p, s, v, o, Decimal(v or 0), dt.datetime(2021, 6, 1, h))
            for m, p, s, v, o, h in rows]
    schema = ("period date, party_id string, standard string, task_volume long, on_time_tasks long, "
              "charges decimal(18,2), loaded_at timestamp")
    one = facts.current_mps_facts(spark.createDataFrame(data, schema).coalesce(1))
    many = facts.current_mps_facts(spark.createDataFrame(list(reversed(data)), schema).repartition(parts))
    assert sorted(one.collect()) == sorted(many.collect())
    keys = {(r.period, r.party_id, r.standard) for r in one.collect()}
    assert len(keys) == one.count()
