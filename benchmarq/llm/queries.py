"""The operators applied to the tables of one folder, with a digest of what they return."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchmarq.llm import classifier, contamination, jaccard, lines, packing, passages, quality, repeats, secrets, tokencount
from benchmarq.llm.tables import staged


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages of 20 words leaves of each document."""
    kept = passages.remove_repeated_passages(_documents(spark, data_dir), 20)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["length"])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def removed_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings of 400 bytes leaves of each document."""
    kept = repeats.remove_repeated_bytes(_documents(spark, data_dir), 400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["length"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their shingles of four words."""
    return jaccard.near_duplicates(_documents(spark, data_dir), length=4, percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of at most 4096 tokens."""
    return packing.pack(_documents(spark, data_dir), _vocabulary(), capacity=4096, end_id=2)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's tokens, and whether they exceed 2048."""
    counts = tokencount.count_tokens(_documents(spark, data_dir), _vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with cutoffs for each language from the labels."""
    documents = _documents(spark, data_dir)
    measured = staged(quality.measure(documents, documents["lang"]).drop("row"))
    cutoffs = quality.cutoffs(measured, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.judge(measured, cutoffs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind and all their places."""
    found = secrets.find_secrets(_documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    fixed = written(F.filter("secrets", lambda x: x["kind"] != "random"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(fixed, 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def removed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that stand elsewhere already, exactly or nearly, by document."""
    gone = lines.repeated_lines(_documents(spark, data_dir))
    return gone.groupBy("doc_id").agg(F.count("*").alias("n_removed"), F.array_sort(F.collect_set("line")).alias("removed_lines"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold test items, with the items and how much of each."""
    return contamination.find_test_items(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels; held_out marks the documents of
    the other fifth."""
    documents, labels = _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights = classifier.train(documents, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    scores = classifier.score(documents, weights)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repetition_digest(found: DataFrame) -> DataFrame:
    """Each document's repetitions in short: how many, the one with most periods, and hashes of all and of the text left.

    found: see repetitions.find_repetitions. Of equally often repeated runs the first counts, then the shortest period."""
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, x: F.when(x["length"] * best["period"] > best["length"] * x["period"], x).otherwise(best))
    written = F.array_join(F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n"))), "")
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("best"), F.sha2(written, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
    times = F.expr("1000 * best.length div best.period").alias("exponent_milli")
    return rows.select("doc_id", "n_runs", "best.start", "best.length", "best.period", times, "runs_sha256", "collapsed_sha256")
