"""End-to-end jobs: the full analysis run, reprocessing, per-session documents and maintained tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aitlens.operators import briefing, detect, kb
from aitlens.plans import maintain
from aitlens.plans.campaign import Campaign
from aitlens.plans.log_queries import summarise_log
from aitlens.plans.store import table_location, write_table


def analysis_tables(c: Campaign) -> dict[str, DataFrame]:
    """Every output table of the analysis, each keyed by session_id."""
    channels = c.long.filter(F.col("value").isNotNull()).select("session_id", "parameter").distinct()
    matches = kb.incident_signatures(c.incidents, c.kb, c.hints)
    corr = briefing.correlate(c.incidents, c.anomaly_events, c.multivariate_events)
    rules = briefing.rule_briefings(c.incidents, matches, corr, c.kb)
    return {
        "samples": c.samples,
        "telemetry_quarantine": c.telemetry_quarantine,
        "log_events": c.log_events,
        "log_quarantine": c.log_events.filter(~F.col("parsed")).select("session_id", "file_name", "line_no", "raw"),
        "log_summary": summarise_log(c.log_events),
        "sample_flags": c.sample_flags,
        "anomaly_events": c.anomaly_events,
        "multivariate_events": c.multivariate_events,
        "ool_stats": detect.ool_stats(c.samples, c.sample_flags, c.anomaly_events),
        "incidents": c.incidents,
        "noise_events": c.clustering.noise,
        "briefings": briefing.final_briefings(c.incidents, rules, c.replies),
        "telemetry_preview": detect.preview(c.thinned, c.limits, channels),
    }


def _manifest(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [t.groupBy("session_id").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("table", F.lit(name))
             for name, t in tables.items()]
    return reduce(DataFrame.unionByName, parts).select("table", "session_id", "n_rows")


def run_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analyse every discovered session and write all outputs as session-partitioned tables.

    Returns the manifest of what was written: rows per table and session. Sessions lacking either a
    log or telemetry are left out, as they cannot be analysed together.
    """
    c = Campaign(spark, base_dir)
    ids = c.discovered_sessions
    written = {}
    for name, df in analysis_tables(c).items():
        written[name] = write_table(spark, base_dir, f"analysis/{name}", df.join(ids, "session_id", "left_semi"))
    return _manifest(written)


def reprocess_sessions(spark: SparkSession, base_dir: str, session_ids: list[str] | None = None) -> DataFrame:
    """Recompute every output of the chosen sessions, replacing only their partitions.

    With no list, every discovered session is reprocessed. Filters on the chosen ids reach the
    parquet scans, so the cost follows the chosen sessions rather than the campaign.
    """
    c = Campaign(spark, base_dir)
    if session_ids is not None:
        c = c.select_sessions(session_ids)
    ids = c.discovered_sessions
    written = {}
    replaced = ids if session_ids is None else spark.createDataFrame([(x,) for x in session_ids], "session_id string")
    for name, df in analysis_tables(c).items():
        written[name] = write_table(spark, base_dir, f"analysis/{name}", df.join(ids, "session_id", "left_semi"), replaced=replaced)
    return _manifest({k: v.join(ids, "session_id", "left_semi") for k, v in written.items()})


def analysis_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """One nested JSON result document per analysable session.

    The document holds the parse summary, telemetry statistics, anomaly events, incidents with their
    briefings and the chart preview. Each part is aggregated per session first and then joined, so a
    session's document is assembled from already-reduced rows.
    """
    c = Campaign(spark, base_dir)
    t = analysis_tables(c)
    ids = c.discovered_sessions

    def nest(df: DataFrame, name: str, order: list[str]) -> DataFrame:
        cols = [x for x in df.columns if x != "session_id"]
        return df.groupBy("session_id").agg(
            F.array_sort(F.collect_list(F.struct(*order, *[x for x in cols if x not in order]))).alias(name))

    def one(df: DataFrame, name: str) -> DataFrame:
        return df.select("session_id", F.struct(*[x for x in df.columns if x != "session_id"]).alias(name))

    inc = t["incidents"].join(t["briefings"].withColumnRenamed("severity", "briefing_severity"),
                              ["session_id", "incident_id"], "left")
    parts = [
        one(t["log_summary"], "parse_summary"),
        one(t["ool_stats"], "telemetry_stats"),
        nest(t["anomaly_events"].unionByName(t["multivariate_events"]), "anomaly_events",
             ["t_start_s", "parameter", "first_row_no"]),
        nest(inc, "incidents", ["incident_id"]),
        nest(t["telemetry_preview"], "telemetry_preview", ["parameter"]),
    ]
    doc = reduce(lambda a, b: a.join(b, "session_id", "left"), parts, ids)
    # Every document carries every part: missing lists become empty lists, missing values stay null.
    fields = [F.coalesce(F.col(f.name), F.array().cast(f.dataType)).alias(f.name)
              if f.dataType.typeName() == "array" else F.col(f.name) for f in doc.schema.fields]
    body = F.struct(*fields)
    return doc.select("session_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("document"))


# ---- maintained tables ---------------------------------------------------------------------------------
def log_events_upsert(spark: SparkSession, base_dir: str, n_loads: int = 4) -> DataFrame:
    """Merge shipped lines, load by load in arrival order, into the log events table."""
    c = Campaign(spark, base_dir)
    path = table_location(spark, base_dir, "maintained/log_events")
    return maintain.upsert_log_events(spark, c.log_lines, path, n_loads)


def samples_upsert(spark: SparkSession, base_dir: str, n_loads: int = 4) -> DataFrame:
    """Merge landed telemetry, load by load in arrival order, into the samples table."""
    c = Campaign(spark, base_dir)
    path = table_location(spark, base_dir, "maintained/samples")
    quarantine = table_location(spark, base_dir, "maintained/telemetry_quarantine")
    return maintain.upsert_samples(spark, c.raw_telemetry, path, quarantine, n_loads)


def incremental_anomaly_events(spark: SparkSession, base_dir: str, n_loads: int = 4) -> DataFrame:
    """Keep the anomaly events current load by load, recomputing only the sessions a load touched."""
    c = Campaign(spark, base_dir)
    return maintain.incremental_events(
        spark, c.raw_telemetry, c.limits,
        table_location(spark, base_dir, "incremental/samples"),
        table_location(spark, base_dir, "incremental/telemetry_quarantine"),
        table_location(spark, base_dir, "incremental/anomaly_events"), n_loads)


def catalog_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the session catalogue extract into the catalogue table."""
    c = Campaign(spark, base_dir)
    return maintain.merge_catalog(spark, c.sessions, table_location(spark, base_dir, "catalog"))
