"""Jobs that start from raw files, as the test benches leave them: one folder of logs, one of telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aitlens.operators.review import reconcile
from aitlens.plans.campaign import Campaign
from aitlens.plans.store import write_table
from aitlens.session import materialize
from aitlens.sources import logs, telemetry


def ingest_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Log events of every ``.log`` file of a folder, rotated pieces included."""
    return logs.file_log_events(spark, folder).select(*logs.LOG_EVENT_COLUMNS)


def ingest_telemetry_files(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of every ``.csv`` file of a folder, written as its samples table; rejected lines are quarantined."""
    rows, rejected = telemetry.read_telemetry_csv(spark, folder)
    write_table(spark, folder, "rejected_lines", rejected)
    samples = telemetry.with_relative_time(rows)
    return write_table(spark, folder, "samples", samples)


def reconcile_archive(spark: SparkSession, base_dir: str, log_folder: str, telemetry_folder: str) -> DataFrame:
    """Per session, how many rows of the raw files and of the landed tables have a match on the other side.

    Log lines are compared by their text, samples by stamp and values; repeats count. Rows without a match are written
    to the table ``archive_differences``, with their number on either side.
    """
    c = Campaign(spark, base_dir)
    samples, _ = telemetry.read_telemetry_csv(spark, telemetry_folder)
    values = [x for x in telemetry.parameter_columns(c.samples) if x in samples.columns]
    compared = {"log": reconcile(logs.file_log_events(spark, log_folder), c.log_events, ["raw"]),
                "telemetry": reconcile(samples, c.samples, ["ts", *values, "obc_frame_counter"])}
    parts = [df.withColumn("kind", F.lit(kind)) for kind, df in compared.items()]
    rows = materialize(parts[0].unionByName(parts[1], allowMissingColumns=True))
    both = F.least("n_files", "n_tables")
    write_table(spark, base_dir, "archive_differences", rows.where("n_files <> n_tables").withColumns(
        {"n_files": F.col("n_files") - both, "n_tables": F.col("n_tables") - both}))
    sums = rows.groupBy("session_id", "kind").agg(F.sum("n_files").alias("n_files"), F.sum("n_tables").alias("n_tables"), F.sum(both).alias("n_matched"))
    return sums.select("*", (F.col("n_files") - F.col("n_matched")).alias("n_only_files"), (F.col("n_tables") - F.col("n_matched")).alias("n_only_tables"))
