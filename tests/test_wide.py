"""Wide report tables: a case worked by hand, and the written tables against the long form."""

import datetime as dt
from decimal import Decimal
from benchmarq.operators import wide

JAN, FEB = dt.date(2026, 1, 1), dt.date(2026, 2, 1)


def test_tables_by_hand(spark):
    charges = spark.createDataFrame([("MPS", s, JAN, Decimal(a)) for s, a in (("MPS 10", "3.00"), ("MPS 2", "1000.00"), ("Total", "1003.00"), ("MPS 11", "0.00"))],
                                    "family string, standard string, period date, charges decimal(28,2)")
    rates = spark.createDataFrame([("OPS", "OPS C1a", FEB, 0.5), ("OPS", "OPS B1a", FEB, None)], "family string, standard string, period date, rate double")
    metrics = spark.createDataFrame([("API", "Completed", "volume", s, p, 1234.0) for s, p in (("GIS Issues", JAN), ("VOA Completeness", FEB), ("VOA Completeness", dt.date(2025, 1, 1)))],
                                    "family string, measure string, metric string, standard string, period date, value double")
    got = {tuple(r) for r in wide.report_tables(wide.report_cells(charges, rates, metrics), [JAN, FEB]).collect()}
    assert got == {
        ("charges", "MPS", "Completed", 1, "MPS 2", "£1,000.00", ""), ("charges", "MPS", "Completed", 2, "MPS 10", "£3.00", ""),
        ("charges", "MPS", "Completed", 3, "MPS 11", "£0.00", ""), ("charges", "MPS", "Completed", 4, "Total", "£1,003.00", ""),
        ("performance", "OPS", "Completed", 1, "OPS C1a", "", "50%"),
        ("volume", "API", "Completed", 1, "VOA Completeness", "", "1,234"), ("volume", "API", "Completed", 2, "GIS Issues", "1,234", ""),
    }
