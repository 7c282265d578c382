"""Review queues, status tables and plan end dates against their reference SQL."""

import pytest

from benchmarq.jobs import tracking

FAMILIES = ["MPS", "OPS", "API", "GENERIC"]


@pytest.mark.parametrize("family", FAMILIES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_queue_matches_sql(spark, data_root, matches_sql, family, folder):
    data_dir = f"{data_root}/{folder}"
    matches_sql(tracking.review_queue(spark, data_dir, family), tracking.review_queue_sql(family), data_dir)


@pytest.mark.parametrize("family", FAMILIES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_performance_status_matches_sql(spark, data_root, matches_sql, family, folder):
    data_dir = f"{data_root}/{folder}"
    matches_sql(tracking.performance_status(spark, data_dir, family), tracking.performance_status_sql(family), data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plan_end_dates_matches_sql(spark, data_root, matches_sql, folder):
    data_dir = f"{data_root}/{folder}"
    matches_sql(tracking.plan_end_dates(spark, data_dir), tracking.plan_end_dates_sql(), data_dir)
