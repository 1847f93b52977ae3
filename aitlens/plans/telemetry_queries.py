"""Telemetry jobs over a campaign folder: ingest, classification, drift, flags, events and checks.

Each function takes the session and the campaign folder and returns a DataFrame. Jobs whose result
is a maintained table (samples, anomaly events, quarantine) also write it, partitioned by
``session_id``, under the session's work folder and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aitlens.operators import detect
from aitlens.plans.campaign import Campaign
from aitlens.plans.store import write_table
from aitlens.session import materialize
from aitlens.sources.config import subsystem_of
from aitlens.sources.telemetry import sample_columns
from aitlens.functions.time import seconds_between


def telemetry_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed samples (valid stamps, repeats dropped) written as the samples table; bad rows quarantined."""
    c = Campaign(spark, base_dir)
    write_table(spark, base_dir, "telemetry_quarantine", c.telemetry_quarantine)
    return write_table(spark, base_dir, "samples", c.samples).select(*sample_columns(c.samples))


def telemetry_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose stamp cannot be read (one per distinct row), written as the quarantine table."""
    c = Campaign(spark, base_dir)
    return write_table(spark, base_dir, "telemetry_quarantine", c.telemetry_quarantine).select(
        "session_id", "row_no", "ts")


def telemetry_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per sample and limited parameter."""
    return Campaign(spark, base_dir).long.drop("sample_idx")


def limit_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every telemetry value against its parameter's yellow and red limits."""
    rows = Campaign(spark, base_dir).classified
    return rows.select("session_id", "row_no", "parameter", "subsystem", "value", "status")


def rolling_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Z-score of each value against its trailing 60-sample window."""
    rows = Campaign(spark, base_dir).detector_rows
    return rows.select("session_id", "row_no", "parameter", "z", "z_flag")


def sample_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sample: any parameter out of limits, red, or drifting."""
    return Campaign(spark, base_dir).sample_flags


def anomaly_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged samples merged into per-parameter events, written as the anomaly events table."""
    events = Campaign(spark, base_dir).anomaly_events
    return write_table(spark, base_dir, "anomaly_events", events).select(*detect.EVENT_COLUMNS)


def ool_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session telemetry statistics."""
    c = Campaign(spark, base_dir)
    return detect.ool_stats(c.samples, c.sample_flags, c.anomaly_events)


def channel_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic-light status per channel with data."""
    c = Campaign(spark, base_dir)
    return detect.channel_status(c.long, c.anomaly_events)


def telemetry_downsample(spark: SparkSession, base_dir: str) -> DataFrame:
    """About 600 evenly spaced samples per session for charting."""
    return Campaign(spark, base_dir).thinned


def telemetry_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart series per channel with its limits."""
    c = Campaign(spark, base_dir)
    channels = c.long.filter(F.col("value").isNotNull()).select("session_id", "parameter").distinct()
    return detect.preview(c.thinned, c.limits, channels)


def standardise_telemetry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (session, parameter) standardised values, the multivariate detector's input."""
    return Campaign(spark, base_dir).standardised.select("session_id", "row_no", "parameter", "std_value")


def first_red_crossing(spark: SparkSession, base_dir: str) -> DataFrame:
    """First red sample per session and parameter, and its side."""
    return detect.first_red_crossing(Campaign(spark, base_dir).classified)


def _previous_sample(samples: DataFrame) -> DataFrame:
    """Each sample with the row_no and ts of the sample before it in row order (same session).

    Uses the chunked dense index: the predecessor of position i is position i - 1, found by an
    equi-join, so no window spans a whole session.
    """
    idx = detect.sample_index(samples).select("session_id", "row_no", "ts", "sample_idx")
    prev = idx.select("session_id", (F.col("sample_idx") + 1).alias("sample_idx"),
                      F.col("row_no").alias("prev_row_no"), F.col("ts").alias("prev_ts"))
    return idx.join(prev, ["session_id", "sample_idx"])


def clock_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples stamped earlier than the sample before them."""
    pairs = _previous_sample(Campaign(spark, base_dir).samples)
    return pairs.filter(F.col("ts") < F.col("prev_ts")).select(
        "session_id", "row_no", "prev_row_no", "ts", seconds_between(F.col("ts"), F.col("prev_ts")).alias("step_s"))


def sample_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dropouts: consecutive samples more than ten seconds apart."""
    pairs = _previous_sample(Campaign(spark, base_dir).samples)
    gap = seconds_between(F.col("ts"), F.col("prev_ts"))
    return pairs.filter(gap > 10).select("session_id", "row_no", "prev_row_no", gap.alias("gap_s"))


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session: rows, distinct rows, repeats, re-sent rows and rows with an invalid stamp.

    Two aggregation levels: per (session, row_no) first (spreads even a huge session), then per session.
    """
    c = Campaign(spark, base_dir)
    from aitlens.functions.time import parse_stamp

    per_row = c.raw_telemetry.groupBy("session_id", "row_no").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("received_at").alias("_arrivals"),
        F.bool_or(parse_stamp(F.col("ts")).isNull()).alias("_invalid"),
    )
    return per_row.groupBy("session_id").agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("n_repeats"),
        F.count_if(F.col("_arrivals") >= 2).alias("n_resent"),
        F.count_if("_invalid").alias("n_invalid_ts"),
    )


def limits_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the limits: ordered thresholds, positive spread, and a matching telemetry column."""
    c = Campaign(spark, base_dir)
    columns = set(c.raw_telemetry.columns) - {"session_id", "row_no", "ts", "received_at"}
    ordered = ((F.col("red_low") < F.col("yellow_low")) & (F.col("yellow_low") <= F.col("nominal"))
               & (F.col("nominal") <= F.col("yellow_high")) & (F.col("yellow_high") < F.col("red_high"))
               & (F.col("std") > 0))
    return c.limits.select(
        "parameter", subsystem_of("parameter").alias("subsystem"),
        F.coalesce(ordered, F.lit(False)).alias("ordered"),
        F.col("parameter").isin(sorted(columns)).alias("has_column"),
    )


def approx_param_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles per (session, parameter); exact counts.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches, so a huge
    session costs no more memory than a small one. Accuracy 1000 gives a rank error of about 0.1 %.
    """
    long = Campaign(spark, base_dir).long.filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.01, 0.5, 0.99], 1000)
    return long.groupBy("session_id", "parameter").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "session_id", "parameter", "n", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p99"))


def detect_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole detection job: flags of every sample, merged events and statistics, from one run of the detectors.

    ``events`` lists the events, multivariate ones included, that begin with the sample. ``statistics`` describes the
    sample's session: its samples, those out of limits, drifting or unusual, and its events. Both are written as
    tables of their own, ``detected_events`` and ``detection_statistics``.
    """
    c = Campaign(spark, base_dir)
    outliers = c.iforest.outliers.select("session_id", "row_no", "iso_score", "iso_outlier")
    flags = materialize(c.sample_flags.join(outliers, ["session_id", "row_no"], "left")
                        .withColumn("iso_outlier", F.coalesce("iso_outlier", F.lit(False))))
    events = c.anomaly_events.unionByName(c.multivariate_events.select(*detect.EVENT_COLUMNS))
    events = write_table(spark, base_dir, "detected_events", events)
    unusual = flags.groupBy("session_id").agg(F.count_if("iso_outlier").alias("n_iso_outliers"))
    statistics = detect.ool_stats(c.samples, flags, events).withColumnRenamed("n_param_events", "n_events").join(unusual, "session_id")
    statistics = write_table(spark, base_dir, "detection_statistics", statistics)
    beginning = events.groupBy("session_id", F.col("first_row_no").alias("row_no")).agg(F.array_sort(F.collect_list(F.struct(
        "parameter", "severity", "method", "t_start_s", "t_end_s", "peak_value", "n_samples"))).alias("events"))
    per_session = statistics.select("session_id", F.struct(*[x for x in statistics.columns if x != "session_id"]).alias("statistics"))
    return flags.join(beginning, ["session_id", "row_no"], "left").join(per_session, "session_id").select(
        "session_id", "row_no", "ts", "t_rel_s", "ool_any", "ool_red", "zscore_any", "iso_score", "iso_outlier",
        F.coalesce("events", F.array().cast(beginning.schema["events"].dataType)).alias("events"), "statistics")


def drift_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detected faults and false alarms for nine pairs of drift window and threshold."""
    c = Campaign(spark, base_dir)
    return detect.drift_sweep(c.samples, c.long, c.limits, c.faults, [30, 60, 120], [3.0, 4.0, 5.0])


# DuckDB statements of some of the jobs above, used by the tests as independent checks. Each reads the
# landed tables registered as views under their own names.
_VALID_SAMPLES_SQL = """
  WITH t AS (
    SELECT *, try_cast(CASE WHEN regexp_matches(ts, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN ts ELSE ts || 'Z' END
                       AS TIMESTAMPTZ) AS tsp
    FROM telemetry
    WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
  )
  SELECT session_id, row_no, arg_min(tsp, received_at) FILTER (WHERE tsp IS NOT NULL) AS ts,
         arg_min(eps_bus_voltage_v, received_at) FILTER (WHERE eps_bus_voltage_v IS NOT NULL AND NOT isnan(eps_bus_voltage_v)) AS eps_bus_voltage_v,
         arg_min(eps_load_current_a, received_at) FILTER (WHERE eps_load_current_a IS NOT NULL AND NOT isnan(eps_load_current_a)) AS eps_load_current_a,
         arg_min(eps_soc_pct, received_at) FILTER (WHERE eps_soc_pct IS NOT NULL AND NOT isnan(eps_soc_pct)) AS eps_soc_pct,
         arg_min(tcs_radiator_temp_c, received_at) FILTER (WHERE tcs_radiator_temp_c IS NOT NULL AND NOT isnan(tcs_radiator_temp_c)) AS tcs_radiator_temp_c,
         arg_min(tcs_cpu_temp_c, received_at) FILTER (WHERE tcs_cpu_temp_c IS NOT NULL AND NOT isnan(tcs_cpu_temp_c)) AS tcs_cpu_temp_c,
         arg_min(aocs_wheel_speed_rpm, received_at) FILTER (WHERE aocs_wheel_speed_rpm IS NOT NULL AND NOT isnan(aocs_wheel_speed_rpm)) AS aocs_wheel_speed_rpm,
         arg_min(comms_rx_power_dbm, received_at) FILTER (WHERE comms_rx_power_dbm IS NOT NULL AND NOT isnan(comms_rx_power_dbm)) AS comms_rx_power_dbm
  FROM t
  GROUP BY session_id, row_no
"""

_SAMPLES_SQL = f"""
WITH v AS ({_VALID_SAMPLES_SQL}), s AS (SELECT * FROM v WHERE ts IS NOT NULL)
"""

LIMIT_CLASSIFY_SQL = _SAMPLES_SQL + """
, l AS (
  SELECT session_id, row_no, parameter, value FROM s UNPIVOT INCLUDE NULLS (value FOR parameter IN (
     eps_bus_voltage_v, eps_load_current_a, eps_soc_pct, tcs_radiator_temp_c, tcs_cpu_temp_c,
     aocs_wheel_speed_rpm, comms_rx_power_dbm))
)
SELECT l.session_id, l.row_no, l.parameter, upper(split_part(l.parameter, '_', 1)) AS subsystem,
       CASE WHEN isnan(l.value) THEN NULL ELSE l.value END AS value,
       CASE WHEN l.value IS NULL OR isnan(l.value) THEN 'NOMINAL'
            WHEN l.value <= p.red_low OR l.value >= p.red_high THEN 'RED'
            WHEN l.value <= p.yellow_low OR l.value >= p.yellow_high THEN 'YELLOW'
            ELSE 'NOMINAL' END AS status
FROM l JOIN param_limits p ON p.parameter = l.parameter
"""

SAMPLE_GAPS_SQL = _SAMPLES_SQL + """
, o AS (
  SELECT session_id, row_no, ts, lag(row_no) OVER w AS prev_row_no, lag(ts) OVER w AS prev_ts
  FROM s WINDOW w AS (PARTITION BY session_id ORDER BY row_no)
)
SELECT session_id, row_no, prev_row_no, (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS gap_s
FROM o WHERE prev_ts IS NOT NULL AND (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 > 10
"""

TELEMETRY_DOWNSAMPLE_SQL = _SAMPLES_SQL + """
, i AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY row_no) - 1 AS k,
         count(*) OVER (PARTITION BY session_id) AS n,
         min(ts) OVER (PARTITION BY session_id) AS t0
  FROM s
)
SELECT session_id, row_no, round_even((epoch_us(ts) - epoch_us(t0)) / 1e6, 1) AS t_rel_s,
       round_even(CASE WHEN isnan(eps_bus_voltage_v) THEN NULL ELSE eps_bus_voltage_v END, 4) AS eps_bus_voltage_v,
       round_even(CASE WHEN isnan(eps_load_current_a) THEN NULL ELSE eps_load_current_a END, 4) AS eps_load_current_a,
       round_even(CASE WHEN isnan(eps_soc_pct) THEN NULL ELSE eps_soc_pct END, 4) AS eps_soc_pct,
       round_even(CASE WHEN isnan(tcs_radiator_temp_c) THEN NULL ELSE tcs_radiator_temp_c END, 4) AS tcs_radiator_temp_c,
       round_even(CASE WHEN isnan(tcs_cpu_temp_c) THEN NULL ELSE tcs_cpu_temp_c END, 4) AS tcs_cpu_temp_c,
       round_even(CASE WHEN isnan(aocs_wheel_speed_rpm) THEN NULL ELSE aocs_wheel_speed_rpm END, 4) AS aocs_wheel_speed_rpm,
       round_even(CASE WHEN isnan(comms_rx_power_dbm) THEN NULL ELSE comms_rx_power_dbm END, 4) AS comms_rx_power_dbm
FROM i WHERE k % greatest(1, n // 600) = 0
"""

DUPLICATE_REPORT_SQL = """
WITH r AS (
  SELECT session_id, row_no, count(*) AS rows_, count(DISTINCT received_at) AS arrivals,
         bool_or(NOT coalesce(regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
                 AND try_cast(CASE WHEN regexp_matches(ts, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN ts ELSE ts || 'Z' END
                              AS TIMESTAMPTZ) IS NOT NULL, false)) AS invalid
  FROM telemetry GROUP BY session_id, row_no
)
SELECT session_id, sum(rows_)::BIGINT AS n_rows, count(*) AS n_distinct, (sum(rows_) - count(*))::BIGINT AS n_repeats,
       count(*) FILTER (WHERE arrivals >= 2) AS n_resent, count(*) FILTER (WHERE invalid) AS n_invalid_ts
FROM r GROUP BY session_id
"""

SESSION_DISCOVERY_SQL = """
SELECT DISTINCT session_id FROM log_lines WHERE session_id IN (SELECT session_id FROM telemetry)
"""
