"""Analysts' review logs: CSV files edited by hand, in whatever encoding their program saved them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchmarq.functions.periods import parse_month
from benchmarq.sources.files import read_csv_table

TEXTS = ("action", "rationale", "commentary", "template_sent", "response_received")


def read_review_logs(spark: SparkSession, logs: dict[str, str]) -> DataFrame:
    """The rows of several review logs, repeats included. ``logs`` has each log's path by its name.

    Texts keep their case, quotes, commas and lines, which end in line feeds. Spaces and tabs around a value go; what is
    then empty or NA is NULL. Periods are read day first; other texts give NULL."""
    found = None
    for name, path in logs.items():
        rows = read_csv_table(spark, path)
        text = lambda c: F.regexp_replace(F.regexp_replace(c, "\r\n?", "\n"), r"^[ \t]+|[ \t]+\z", "")
        clean = {c: F.when(~text(c).isin("", "NA"), text(c)) for c in ("party_id", "standard", "measure", "period", *TEXTS)}
        clean["period"] = parse_month(clean["period"], ("d/M/yyyy",))
        rows = rows.select(F.lit(name).alias("log"), *(value.alias(c) for c, value in clean.items()))
        found = rows if found is None else found.unionByName(rows)
    return found
