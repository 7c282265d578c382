"""Report tables in wide form, ready to print: one row per standard, party or retailer, one column per month,
standard or wholesaler, and cells as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benchmarq.functions.formats import pounds_label, thousands_label, whole_pct_label
from benchmarq.operators.prepare import order_standards

TOTAL = "Total"
TABLE_KEYS = ("report_table", "family", "measure", "standard")


def widen(cells: DataFrame, keys, column: str, names, cell: str) -> DataFrame:
    """One row per ``keys`` and one text column for each of ``names``, the values of ``column`` to show. A cell without
    a value is empty. The names are given, so no job has to look for them."""
    wide = cells.groupBy(*keys).pivot(column, list(names)).agg(F.max(cell))
    return wide.na.fill("", [str(n) for n in names])


def headings(cells: DataFrame, column: str) -> list[str]:
    """The different values of ``column``: standards in report order, others by name, the total last. For columns such
    as parties, whose number is small but whose names only the data knows."""
    found = order_standards(cells.select(F.col(column).alias("standard")).where("standard is not null").distinct())
    return [r.standard for r in found.orderBy(F.col("standard") == TOTAL, "standard_order", "standard").collect()]


def report_cells(charges: DataFrame, rates: DataFrame, metrics: DataFrame) -> DataFrame:
    """The market's charges, rates, means, medians and volumes as text, one row per table, standard and month.
    Sources without a measure count completed tasks. Missing values give no row."""
    completed = F.lit("Completed").alias("measure")
    volume = F.col("metric") == "volume"
    parts = (
        charges.select(F.lit("charges").alias("report_table"), "family", completed, "standard", "period",
                       pounds_label("charges").alias("cell"), F.col("charges").isNotNull().alias("present")),
        rates.select(F.lit("performance").alias("report_table"), "family", completed, "standard", "period",
                     whole_pct_label("rate").alias("cell"), F.col("rate").isNotNull().alias("present")),
        metrics.select(F.col("metric").alias("report_table"), "family", "measure", "standard", "period",
                       F.when(volume, thousands_label("value")).otherwise(whole_pct_label("value")).alias("cell"),
                       F.col("value").isNotNull().alias("present")),
    )
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).where("present").drop("present")


def report_tables(cells: DataFrame, months) -> DataFrame:
    """The cells of ``report_cells`` with the columns ``month_1`` (the first of ``months``) and so on, and each
    standard's ``position`` in its table: report order, then unknown standards by name, then the total."""
    numbered = F.create_map(*(F.lit(x) for k, m in enumerate(months, 1) for x in (m, f"month_{k}")))
    names = [f"month_{k}" for k in range(1, len(months) + 1)]
    cells = cells.withColumn("month", numbered[F.col("period")]).where(F.col("month").isNotNull())
    wide = order_standards(widen(cells, TABLE_KEYS, "month", names, "cell"))
    order = Window.partitionBy("report_table", "family", "measure").orderBy(
        F.col("standard") == TOTAL, "standard_order", "standard")
    return wide.withColumn("position", F.row_number().over(order)).select(
        "report_table", "family", "measure", "position", "standard", *names)
