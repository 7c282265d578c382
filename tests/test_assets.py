"""Vacancy and long-unread-meter jobs against their reference SQL, and the
forecast line by hand."""

import datetime as dt

import pytest


def test_forecast_continues_a_line(spark):
    from benchmarq.operators.assets import rate_forecast

    months = [dt.date(2021, m, 1) for m in range(1, 6)]
    # Rates exactly on a line in days since 2021-01-01.
    base = dt.date(2021, 1, 1)
    rows = [(d, 0.1 + 0.001 * (d - base).days) for d in months]
    hist = spark.createDataFrame(rows, "period date, rate double")
    got = {r.period: r for r in rate_forecast(hist, "rate").collect()}
    assert got[dt.date(2021, 5, 1)].forecast == pytest.approx(got[dt.date(2021, 5, 1)].rate)
    for d in (dt.date(2021, 6, 1), dt.date(2021, 7, 1), dt.date(2021, 8, 1)):
        assert got[d].rate is None
        assert got[d].forecast == pytest.approx(0.1 + 0.001 * (d - base).days)
    assert got[dt.date(2021, 1, 1)].forecast is None
