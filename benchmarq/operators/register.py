"""The register of supply points: what the parties' submitted reviews say of each, merged from any number of batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What the accepted spellings of an action mean.
OUTCOMES = {"V": "Verified", "Verified": "Verified", "R": "Removed", "Removed": "Removed",
            "A": "Assured", "Assured": "Assured", "A/ Assured": "Assured"}
REVIEW = ("supply_point", "measure", "party_id", "review_date", "outcome")
REVIEWS_SCHEMA = ("supply_point string, measure string, party_id string, review_date date, outcome string, "
                  "latest struct<created_at: timestamp, file_path: string, line_no: bigint, explanation: string>, batch int")


def judged(rows: DataFrame) -> DataFrame:
    """Validated submission rows with their supply point, measure, outcome and ``set_aside``: why the register doesn't
    take the row, NULL if it does."""
    premises = F.col("assurance_type") == "Premises"
    point = F.regexp_replace(F.when(premises, F.col("Spidcore")).otherwise(F.col("Spid")), r"(?U)^\s+|\s+\z", "")
    outcomes = F.create_map(*(F.lit(x) for pair in OUTCOMES.items() for x in pair))
    failed = F.concat(F.lit("failed checks: "), F.array_join("failure_reasons", ", "))
    reason = (F.when(~F.col("valid_entry"), failed)
              .when(F.col("review_date").isNull(), F.lit("no review date"))
              .when(F.coalesce(point, F.lit("")) == "", F.lit("no supply point")))
    return rows.select(
        "file_path", F.col("line_no").cast("long").alias("line_no"), "created_at", "party_id", "review_date",
        point.alias("supply_point"), F.when(premises, F.col("Measure")).otherwise(F.lit("GIS")).alias("measure"),
        F.col("Action").alias("action"), outcomes[F.col("Action")].alias("outcome"), F.col("Explanation").alias("explanation"),
        reason.alias("set_aside"))


def reviews(accepted: DataFrame) -> DataFrame:
    """One row per party, supply point, measure, date and outcome, however often it was sent, with the latest of its
    rows. Reviews of several batches are merged by ``register``."""
    return accepted.groupBy(*REVIEW).agg(F.max(F.struct("created_at", "file_path", "line_no", "explanation")).alias("latest"))


def register(found: DataFrame) -> DataFrame:
    """One row per supply point and measure: its latest review, the first date, the number of different reviews and
    whether they disagree. The order in which reviews came makes no difference."""
    found = found.groupBy(*REVIEW).agg(F.max("latest").alias("latest"))  # one sent again in a later batch counts once
    last = F.max(F.struct("review_date", "latest", "party_id", "outcome"))
    each = found.groupBy("supply_point", "measure").agg(
        last.alias("last"), F.min("review_date").alias("first_review"), F.count(F.lit(1)).alias("reviews"),
        (F.min("outcome") != F.max("outcome")).alias("disputed"))
    return each.select("supply_point", "measure", "last.party_id", "last.outcome", "last.latest.explanation", "last.review_date",
                       "first_review", "reviews", "disputed")
