"""Log jobs over a campaign folder: ingest, summaries, templates, vectors, links and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aitlens.functions.text import mask_numbers
from aitlens.operators import cluster, density, kb
from aitlens.plans.campaign import Campaign
from aitlens.plans.store import write_table
from aitlens.session import materialize
from aitlens.sources.config import severity_rank
from aitlens.sources.logs import LOG_EVENT_COLUMNS, LOG_KEY, log_quarantine as quarantine_of


def log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed log events (malformed lines kept as unparsed), written as the log events table."""
    c = Campaign(spark, base_dir)
    return write_table(spark, base_dir, "log_events", c.log_events).select(*LOG_EVENT_COLUMNS)


def log_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that do not follow the log grammar, written as the log quarantine table."""
    rows = quarantine_of(Campaign(spark, base_dir).log_events)
    return write_table(spark, base_dir, "log_quarantine", rows)


def log_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session: events, parsed, unparsed and the time span covered."""
    return summarise_log(Campaign(spark, base_dir).log_events)


def summarise_log(events: DataFrame) -> DataFrame:
    total = F.count(F.lit(1))
    parsed = F.count_if("parsed")
    return events.groupBy("session_id").agg(
        total.alias("total"), parsed.alias("parsed"), (total - parsed).alias("unparsed"),
        F.coalesce(F.max("t_rel_s"), F.lit(0.0)).alias("time_span_s"))


def level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per session and level."""
    ev = Campaign(spark, base_dir).log_events
    return ev.groupBy("session_id", "level").agg(F.count(F.lit(1)).alias("n"))


def subsystem_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per session and subsystem."""
    ev = Campaign(spark, base_dir).log_events
    return ev.groupBy("session_id", "subsystem").agg(F.count(F.lit(1)).alias("n"))


def log_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each session's events in time order (NULL stamps last, then file and line) with a position.

    The position comes from the chunk-parallel dense index over a composite order key
    (stamp first, then file order), so a long session is not sorted in one task.
    """
    from aitlens.operators.ordering import dense_index

    ev = Campaign(spark, base_dir).log_events
    # Order key: stamp micros (NULL -> after every stamp) then a rank of (file, line) inside equal stamps.
    far = F.lit(2**62)
    keyed = ev.withColumn("_k", F.coalesce(F.unix_micros("ts"), far))
    w = Window.partitionBy("session_id", "_k").orderBy("file_name", "line_no")
    keyed = keyed.withColumn("_tie", F.row_number().over(w))
    # Stamps in micros are spread over a few hours per session; chunk by a time span.
    idx = _dense_two_level(keyed)
    return idx.select("session_id", (F.col("seq") + 1).alias("seq"), "file_name", "line_no", "ts", "level", "message")


def _dense_two_level(keyed: DataFrame) -> DataFrame:
    """Dense 0-based ``seq`` by (_k, _tie) within session using chunk counts and prefix sums."""
    span = 3_600_000_000  # one hour of stamp micros per chunk
    chunked = keyed.withColumn("_chunk", F.floor(F.col("_k") / F.lit(span)))
    counts = chunked.groupBy("session_id", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.partitionBy("session_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).drop("_n")
    pos = F.row_number().over(Window.partitionBy("session_id", "_chunk").orderBy("_k", "_tie")) - 1
    return (chunked.withColumn("_pos", pos).join(offsets, ["session_id", "_chunk"])
            .withColumn("seq", (F.col("_off") + F.col("_pos")).cast("long")))


def significant_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events at WARNING, ERROR or CRITICAL with their severity rank."""
    return Campaign(spark, base_dir).significant


def mask_numbers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event's message lower-cased with numbers replaced by ``<num>``."""
    ev = Campaign(spark, base_dir).log_events
    return ev.select(*LOG_KEY, mask_numbers(F.col("message")).alias("masked"))


def message_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Significant events summarised by (session, subsystem, masked template)."""
    sig = Campaign(spark, base_dir).significant.withColumn("masked", mask_numbers(F.col("message")))
    return sig.groupBy("session_id", "subsystem", "masked").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("t_rel_s").alias("first_t_rel_s"),
        F.max("t_rel_s").alias("last_t_rel_s"),
        F.max_by("level", "severity_rank").alias("max_level"),
        F.count_distinct("code").alias("n_codes"),
    )


def event_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF weights of the terms of every significant event, per session."""
    return Campaign(spark, base_dir).vectors


def event_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of significant events close in text, subsystem and time."""
    c = Campaign(spark, base_dir)
    return cluster.event_links(c.significant, c.vectors)


def incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triaged incidents, written as the incidents table; noise events written as their own table."""
    c = Campaign(spark, base_dir)
    write_table(spark, base_dir, "noise_events", c.clustering.noise)
    return write_table(spark, base_dir, "incidents", c.incidents).select(*cluster.INCIDENT_COLUMNS)


def incident_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Significant events that belong to an incident, with its triage number."""
    return Campaign(spark, base_dir).clustering.members


def noise_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Significant events that joined no incident."""
    return Campaign(spark, base_dir).clustering.noise


#: Link distances and least group sizes that are compared when a campaign's clustering is set up.
SWEEP = [(eps, least) for eps in (0.25, 0.35, 0.45) for least in (2, 3, 5)]


def clustering_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents and noise for nine pairs of link distance and least group size."""
    c = Campaign(spark, base_dir)
    nodes = materialize(cluster.event_nodes(c.significant, c.vectors, cluster.TIME_WEIGHT))
    return density.sweep(c.significant, nodes, c.vectors, SWEEP)


def signature_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Knowledge-base signature of every significant event, by code or by keyword."""
    c = Campaign(spark, base_dir)
    return kb.event_signatures(c.significant, c.kb, c.hints)


def code_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per code: events, sessions, first stamp and highest level."""
    ev = Campaign(spark, base_dir).log_events.filter(F.col("code").isNotNull())
    rank = severity_rank("level")
    # Highest rank first, then level name ascending: maximise (rank, inverted name order).
    best = F.min(F.struct((-rank).alias("r"), F.col("level").alias("l")))
    return ev.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("session_id").alias("n_sessions"),
        F.min("ts").alias("first_ts"), best.alias("_b")).select(
        "code", "n_events", "n_sessions", "first_ts", F.col("_b.l").alias("max_level"))


def recurring_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Significant templates seen in at least three sessions."""
    sig = Campaign(spark, base_dir).significant.withColumn("masked", mask_numbers(F.col("message")))
    per_session = sig.groupBy("subsystem", "masked", "session_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_ts"))
    out = per_session.groupBy("subsystem", "masked").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.sum("_n").alias("n_events"), F.min("_ts").alias("first_ts"))
    return out.filter(F.col("n_sessions") >= 3)


def approx_distinct_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per subsystem: exact events and an HyperLogLog++ estimate of distinct masked templates."""
    ev = Campaign(spark, base_dir).log_events
    return ev.groupBy("subsystem").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.approx_count_distinct(mask_numbers(F.col("message")), 0.01).alias("n_templates"))


def approx_top_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes making up at least 1 % of coded events.

    Counting per code is a combinable aggregate (partial counts per task), so its result is exact and
    as large as the number of distinct codes; the threshold is a second pass over that small table.
    """
    ev = Campaign(spark, base_dir).log_events.filter(F.col("code").isNotNull())
    counts = ev.groupBy("code").agg(F.count(F.lit(1)).alias("n_est"))
    total = counts.agg(F.sum("n_est")).scalar()
    return counts.filter(F.col("n_est") >= F.lit(0.01) * total).select("code", "n_est")


def kb_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Knowledge-base problems: hints to unknown prefixes and signatures shadowed by an earlier one."""
    c = Campaign(spark, base_dir)
    return kb.check_knowledge_base(c.kb, c.hints)
