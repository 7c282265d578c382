"""Keeping the register of supply points up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchmarq.jobs.common import output_folder, tables
from benchmarq.operators import assurance as asr
from benchmarq.operators import register as rg
from benchmarq.sources.stage import stage_table, written_batches


def update_register(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Add the files in ``lines`` that the register below ``out`` doesn't hold yet, and return the whole register.

    Only new files are parsed; of earlier ones the register keeps one row per review. A batch counts once its list of
    files is written, which happens last, so a run that failed is simply repeated. Rows that the register doesn't take
    stand in ``set_aside`` with the reason. A file must come whole; lines added to it later are not read."""
    files = written_batches(spark, f"{out}/files", "file_path string, batch int")
    batch = (files.agg(F.max("batch")).first()[0] or 0) + 1
    new = lines.join(files.select("file_path"), "file_path", "left_anti")
    listed = stage_table(asr.manifest(new), f"{out}/manifests/batch={batch}")
    if not listed.isEmpty():
        rows = stage_table(rg.judged(asr.validated_rows(new, listed)), f"{out}/rows/batch={batch}")
        rows.where("set_aside is not null").write.mode("overwrite").parquet(f"{out}/set_aside/batch={batch}")
        rg.reviews(rows.where("set_aside is null")).write.mode("overwrite").parquet(f"{out}/reviews/batch={batch}")
        listed.select("file_path").write.mode("overwrite").parquet(f"{out}/files/batch={batch}")
    return rg.register(written_batches(spark, f"{out}/reviews", rg.REVIEWS_SCHEMA))


def supply_point_register(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The latest valid outcome of every supply point, who reported it, and whether reports disagree."""
    return update_register(spark, tables(spark, data_dir).submission_lines, output_folder(spark, out, "supply_point_register"))
