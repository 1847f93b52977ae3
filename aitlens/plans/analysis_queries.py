"""Jobs that combine logs, telemetry and the campaign tables: briefings, isolation forest, scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aitlens.functions.text import mask_numbers, strip_ws
from aitlens.functions.time import seconds_between
from aitlens.operators import briefing, kb, recall, review, shift, trend
from aitlens.operators.intervals import overlap_join
from aitlens.plans.campaign import Campaign
from aitlens.plans.store import write_table


# ---- briefings ------------------------------------------------------------------------------------
def _correlation(c: Campaign) -> DataFrame:
    return briefing.correlate(c.incidents, c.anomaly_events, c.multivariate_events)


def _rule_briefings(c: Campaign) -> DataFrame:
    matches = kb.incident_signatures(c.incidents, c.kb, c.hints)
    return briefing.rule_briefings(c.incidents, matches, _correlation(c), c.kb)


def incident_kb_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Knowledge-base signature of each incident, by its codes first and its message second."""
    c = Campaign(spark, base_dir)
    return kb.incident_signatures(c.incidents, c.kb, c.hints)


def incident_anomaly_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Telemetry anomaly events overlapping each incident's window widened by 30 s."""
    return _correlation(Campaign(spark, base_dir))


def rule_briefings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offline briefing per incident, written as the briefings table."""
    c = Campaign(spark, base_dir)
    return write_table(spark, base_dir, "briefings", _rule_briefings(c)).select(*briefing.BRIEFING_COLUMNS)


def briefing_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grounded prompt text per incident for a language-model briefing."""
    c = Campaign(spark, base_dir)
    return briefing.briefing_prompts(c.incidents, c.anomaly_events, c.kb)


def reply_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored assistant replies parsed into briefing fields, valid or not."""
    return briefing.parse_replies(Campaign(spark, base_dir).replies)


def reply_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final briefing per incident: valid latest reply, else the rule briefing marked as fallback."""
    c = Campaign(spark, base_dir)
    return briefing.final_briefings(c.incidents, _rule_briefings(c), c.replies)


# ---- isolation forest -----------------------------------------------------------------------------
def iforest_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-session isolation forests, one row per tree with its node arrays, written as a table."""
    c = Campaign(spark, base_dir)
    return write_table(spark, base_dir, "iforest_model", c.iforest.model)


def iforest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Isolation-forest score of every sample."""
    return Campaign(spark, base_dir).iforest.scores


def iforest_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2 % highest-scoring samples of each session flagged."""
    return Campaign(spark, base_dir).iforest.outliers


def multivariate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of outlier samples merged into multivariate events (short blips dropped)."""
    return Campaign(spark, base_dir).multivariate_events


def anomaly_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """All anomaly events of a session, per-parameter and multivariate, in reading order."""
    c = Campaign(spark, base_dir)
    orders = c.limits.select("parameter", "param_ord")
    ev = c.anomaly_events.unionByName(c.multivariate_events)
    ev = ev.join(F.broadcast(orders), "parameter", "left").withColumn(
        "_ord", F.coalesce(F.col("param_ord"), F.lit(2**31 - 1)))
    w = Window.partitionBy("session_id").orderBy("t_start_s", "_ord", "first_row_no")
    return ev.select("session_id", F.row_number().over(w).cast("long").alias("seq"), "parameter", "first_row_no",
                     "subsystem", "severity", "method", "t_start_s", "t_end_s", "peak_value", "n_samples")


# ---- sessions and campaign ------------------------------------------------------------------------
def session_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions with both a test log and telemetry."""
    return Campaign(spark, base_dir).discovered_sessions


def session_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per session seen in the catalogue, the log or the telemetry."""
    c = Campaign(spark, base_dir)
    cat = c.sessions.select("session_id", F.upper(strip_ws(F.col("test_type"))).alias("test_type"),
                            F.lit(True).alias("in_catalog"))
    log_n = c.log_lines.select("session_id").distinct().withColumn("has_log", F.lit(True))
    tm_n = c.raw_telemetry.select("session_id").distinct().withColumn("has_telemetry", F.lit(True))
    ev_n = c.log_events.groupBy("session_id").agg(F.count(F.lit(1)).alias("n_log_events"))
    sig_n = c.significant.groupBy("session_id").agg(F.count(F.lit(1)).alias("n_significant"))
    smp = c.samples.groupBy("session_id").agg(F.count(F.lit(1)).alias("n_samples"), F.min("ts").alias("first_sample_ts"),
                                              F.max("ts").alias("last_sample_ts"))
    ids = cat.select("session_id").unionByName(log_n.select("session_id")).unionByName(
        tm_n.select("session_id")).distinct()
    d = ids
    for t in (cat, log_n, tm_n, ev_n, sig_n, smp):
        d = d.join(t, "session_id", "left")
    z = F.lit(0).cast("long")
    return d.select(
        "session_id", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "test_type",
        F.coalesce("has_log", F.lit(False)).alias("has_log"),
        F.coalesce("has_telemetry", F.lit(False)).alias("has_telemetry"),
        F.coalesce("n_log_events", z).alias("n_log_events"), F.coalesce("n_significant", z).alias("n_significant"),
        F.coalesce("n_samples", z).alias("n_samples"), "first_sample_ts", "last_sample_ts")


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key figures per analysable session."""
    from aitlens.operators import detect
    from aitlens.plans.log_queries import summarise_log

    c = Campaign(spark, base_dir)
    inc = c.incidents.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_incidents"), F.count_if(F.col("severity") == "CRITICAL").alias("n_critical"))
    stats = detect.ool_stats(c.samples, c.sample_flags, c.anomaly_events)
    logs = summarise_log(c.log_events)
    d = (c.discovered_sessions.join(inc, "session_id", "left").join(stats, "session_id", "left")
         .join(logs, "session_id", "left"))
    z = F.lit(0).cast("long")
    return d.select(
        "session_id", F.coalesce("n_incidents", z).alias("n_incidents"), F.coalesce("n_critical", z).alias("n_critical"),
        F.coalesce("n_samples", z).alias("n_samples"), F.coalesce("n_ool_red", z).alias("n_red_samples"),
        F.coalesce("n_param_events", z).alias("n_param_events"), F.coalesce("parsed", z).alias("log_parsed"),
        F.coalesce("total", z).alias("log_total"))


def _fault_detection(c: Campaign) -> DataFrame:
    f = c.faults.select("fault_id", "session_id", "subsystem", "label",
                        F.col("start_s").cast("double").alias("start_s"), F.col("end_s").cast("double").alias("end_s"))
    e = c.anomaly_events.select("session_id", "subsystem", "t_start_s", "t_end_s")
    hits = overlap_join(f.select("fault_id", "session_id", "subsystem", "start_s", "end_s"), e,
                        ["session_id", "subsystem"], ("start_s", "end_s"), ("t_start_s", "t_end_s"))
    per = hits.groupBy("fault_id").agg(F.count(F.lit(1)).alias("_n"), F.min("t_start_s").alias("first_start_s"))
    d = f.join(per, "fault_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return d.select(
        "fault_id", "session_id", "label", (n > 0).alias("detected"), n.alias("n_events"), "first_start_s",
        F.greatest(F.lit(0.0), F.col("first_start_s") - F.col("start_s")).alias("delay_s"))


def fault_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each injected fault: detected by a telemetry event of its subsystem, and how soon."""
    return _fault_detection(Campaign(spark, base_dir))


def detection_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recall and median detection delay per fault label.

    The median is ``percentile`` over detected faults of one label: faults are few per label
    (about one per session), so the exact aggregate stays small.
    """
    fd = _fault_detection(Campaign(spark, base_dir))
    out = fd.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_faults"), F.count_if("detected").alias("n_detected"),
        F.percentile(F.when(F.col("detected"), F.col("delay_s")), 0.5).alias("median_delay_s"))
    return out.select("label", "n_faults", "n_detected", (F.col("n_detected") / F.col("n_faults")).alias("recall"),
                      "median_delay_s")


def false_alarm_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anomaly events overlapping no injected fault of their session and subsystem."""
    c = Campaign(spark, base_dir)
    ev = c.anomaly_events
    f = c.faults.select("session_id", "subsystem", F.col("start_s").cast("double").alias("start_s"),
                        F.col("end_s").cast("double").alias("end_s"))
    key = ["session_id", "parameter", "first_row_no"]
    covered = overlap_join(ev.select(*key, "subsystem", "t_start_s", "t_end_s"), f, ["session_id", "subsystem"],
                           ("t_start_s", "t_end_s"), ("start_s", "end_s")).select(*key).distinct()
    return ev.join(covered, key, "left_anti").select(
        "session_id", "parameter", "first_row_no", "severity", "t_start_s", "t_end_s", "n_samples")


def fault_incident_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each injected fault: did a log incident of its subsystem cover its window (±30 s)."""
    c = Campaign(spark, base_dir)
    f = c.faults.select("fault_id", "session_id", "subsystem", "start_s", "end_s")
    inc = c.incidents.select("session_id", "incident_id", "subsystems", "t_start_s", "t_end_s")
    j = f.join(inc, "session_id", "left").withColumn(
        "_hit", F.coalesce(F.array_contains("subsystems", F.col("subsystem"))
                           & (F.col("t_start_s") - 30 <= F.col("end_s")) & (F.col("t_end_s") + 30 >= F.col("start_s")),
                           F.lit(False)))
    per = j.groupBy("fault_id", "session_id").agg(
        F.count_if("_hit").alias("n_incidents"), F.min(F.when(F.col("_hit"), F.col("incident_id"))).alias("first_incident_id"))
    return per.select("fault_id", "session_id", (F.col("n_incidents") > 0).alias("matched"), "n_incidents",
                      F.col("first_incident_id").cast("int").alias("first_incident_id"))


def log_telemetry_offset(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each session's first log stamp is from its first telemetry sample."""
    c = Campaign(spark, base_dir)
    lg = c.log_events.groupBy("session_id").agg(F.min("ts").alias("first_log_ts")).filter(
        F.col("first_log_ts").isNotNull())
    tm = c.samples.groupBy("session_id").agg(F.min("ts").alias("first_sample_ts"))
    return lg.join(tm, "session_id").select(
        "session_id", "first_log_ts", "first_sample_ts",
        seconds_between(F.col("first_log_ts"), F.col("first_sample_ts")).alias("offset_s"))


def unit_fault_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unit under test: catalogued sessions, with samples, with red events, and red events."""
    c = Campaign(spark, base_dir)
    cat = c.sessions.select("session_id", "unit_id")
    has = c.samples.select("session_id").distinct().withColumn("_s", F.lit(1))
    red = (c.anomaly_events.filter(F.col("severity") == "RED").groupBy("session_id")
           .agg(F.count(F.lit(1)).alias("_red")))
    d = cat.join(has, "session_id", "left").join(red, "session_id", "left")
    return d.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.count("_s").alias("n_with_samples"),
        F.count("_red").alias("n_with_red"), F.coalesce(F.sum("_red"), F.lit(0)).cast("long").alias("n_red_events"))


def campaign_subsystem_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anomaly events of catalogued sessions by campaign and subsystem."""
    c = Campaign(spark, base_dir)
    ev = c.anomaly_events.join(c.sessions.select("session_id", "campaign"), "session_id")
    return ev.groupBy("campaign", "subsystem").agg(
        F.count_if(F.col("severity") == "RED").alias("n_red"), F.count_if(F.col("severity") == "YELLOW").alias("n_yellow"),
        F.sum(F.col("t_end_s") - F.col("t_start_s")).alias("total_duration_s"),
        F.count_distinct("session_id").alias("n_sessions"))


def _incident_events(c: Campaign) -> DataFrame:
    """The events of all incidents with their templates."""
    key = ["session_id", "file_name", "line_no"]
    return c.clustering.members.join(c.significant, key).select(
        "session_id", "incident_id", "subsystem", mask_numbers(F.col("message")).alias("masked"), "ts")


def incident_telemetry_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parameter during each incident compared with the rest of the session."""
    c = Campaign(spark, base_dir)
    return shift.incident_shift(c.incidents, c.long, c.limits)


def similar_past_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most similar earlier incidents of other sessions for each incident."""
    return recall.similar_earlier(_incident_events(Campaign(spark, base_dir)))


def unit_parameter_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slow drifts of every unit's parameters from session to session."""
    c = Campaign(spark, base_dir)
    return trend.unit_trend(c.sessions, c.samples, c.long, c.limits)


def incident_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents, noise events and telemetry anomalies of every session in one time-ordered list."""
    c = Campaign(spark, base_dir)
    noise = c.clustering.noise.join(c.significant.select("session_id", "file_name", "line_no", "ts"), ["session_id", "file_name", "line_no"])
    return review.timeline(c.incidents, _incident_events(c), noise, c.anomaly_events, c.samples)


def channel_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range and quantiles of every parameter per test type against its yellow limits."""
    c = Campaign(spark, base_dir)
    return review.envelopes(c.classified, c.sessions)


def telemetry_rollups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minute, hour and day summaries of every channel, written as the rollup table."""
    return write_table(spark, base_dir, "telemetry_rollups", review.rollups(Campaign(spark, base_dir).classified))


def incident_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents of the whole campaign grouped by fault."""
    c = Campaign(spark, base_dir)
    return review.families(c.incidents, _incident_events(c), c.sessions, kb.incident_signatures(c.incidents, c.kb, c.hints))


def procedure_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parameter during each test procedure, compared over all sessions that ran it."""
    c = Campaign(spark, base_dir)
    return review.procedures(c.log_events, c.samples, c.limits)


def critical_precursors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log messages that tend to come within ten minutes before critical events."""
    return review.precursors(Campaign(spark, base_dir).log_events)
