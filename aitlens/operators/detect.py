"""Telemetry detectors: limit classification, rolling z-score, per-sample flags and merged events.

Input is the long form (one row per sample and limited parameter). Classification is a projection
after a broadcast join with the limits. The rolling z-score needs the 59 previous samples of the same
parameter; it runs on a dense sample index cut into blocks with a 59-row halo, so a single long
session is spread over many tasks yet every window is exact. Flagged samples merge into events with
the chunked gaps-and-islands helper.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aitlens.operators.intervals import overlap_join
from aitlens.operators.ordering import dense_index, gap_runs, with_halo
from aitlens.session import materialize
from aitlens.sources.config import bounded_broadcast, subsystem_of
from aitlens.sources.telemetry import parameter_columns

#: Detector defaults.
Z_WINDOW = 60
Z_THRESHOLD = 4.0
EVENT_GAP_S = 15.0
#: Positions per block of the rolling window (each block is one window partition).
Z_BLOCK = 131_072

EVENT_COLUMNS = ["session_id", "parameter", "first_row_no", "unit", "subsystem", "severity", "method",
                 "t_start_s", "t_end_s", "peak_value", "nominal", "n_samples"]


def status_of(value: F.Column) -> F.Column:
    """RED / YELLOW / NOMINAL against the limit columns; bounds inclusive, NULL is NOMINAL."""
    return (F.when((value <= F.col("red_low")) | (value >= F.col("red_high")), F.lit("RED"))
            .when((value <= F.col("yellow_low")) | (value >= F.col("yellow_high")), F.lit("YELLOW"))
            .otherwise(F.lit("NOMINAL")))


def classify(long: DataFrame, limits: DataFrame) -> DataFrame:
    """Add the parameter's limits, ``subsystem`` and ``status`` to every long-form row."""
    dims = bounded_broadcast(limits.drop("param_ord", "description"))
    return (long.join(dims, "parameter")
            .withColumn("subsystem", subsystem_of("parameter"))
            .withColumn("status", status_of(F.col("value"))))


def sample_index(samples: DataFrame) -> DataFrame:
    """Samples with ``sample_idx``: 0-based position in row_no order within the session.

    Samples that already carry the index (the staged samples table does) are returned unchanged.
    """
    if "sample_idx" in samples.columns:
        return samples
    return dense_index(samples, ["session_id"], "row_no", out="sample_idx")


def rolling_scores(long_idx: DataFrame, windows: list[int], min_count: int | None = None, block: int = Z_BLOCK,
                   values: list[str] | None = None) -> DataFrame:
    """Add ``z_<size>`` for every window size to long-form rows that carry ``sample_idx``.

    With ``values``, the rows are samples instead, and every column named there gets its own ``<column>_z_<size>``.

    The window of a sample is itself and the ``size - 1`` samples before it (NULL values take a place). Mean and sample
    standard deviation come from the window's non-NULL values; the score is NULL for a NULL value, fewer than
    ``min_count`` values (by default half the window), or a zero deviation. All sizes share one sort of the rows.
    """
    halo = max(windows) - 1
    framed = with_halo(long_idx, "sample_idx", halo, max(block, halo + 1))
    series = ["session_id"] if values else ["session_id", "parameter"]
    framed = framed.withColumn("_group", F.xxhash64(*series, "_block")).drop("_block")
    framed = framed.repartition("_group").sortWithinPartitions("_group", "sample_idx")
    columns, prefix = (values, "{}_") if values else (["value"], "")
    scores = [T.StructField(f"{prefix.format(c)}z_{size}", T.DoubleType()) for c in columns for size in windows]
    kept = [f for f in framed.schema if f.name not in ("_group", "_is_halo")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last rows of the batches before, which windows of the next batch reach back to.
        groups, before = np.zeros(halo, np.int64), {c: (np.zeros(halo), np.zeros(halo, bool)) for c in columns}
        for batch in batches:
            groups = np.concatenate([groups, batch.column("_group").to_numpy()])
            own = pa.array(~batch.column("_is_halo").to_numpy(zero_copy_only=False))
            found = []
            for c in columns:
                column = batch.column(c)
                value = np.concatenate([before[c][0], column.fill_null(0.0).to_numpy()])
                known = np.concatenate([before[c][1], column.is_valid().to_numpy(zero_copy_only=False)])
                found += [window_scores(groups, value, known, halo, size, min_count or size // 2) for size in windows]
                before[c] = value[len(value) - halo:], known[len(known) - halo:]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], *found],
                                             [f.name for f in [*kept, *scores]]).filter(own)
            groups = groups[len(groups) - halo:]

    return framed.mapInArrow(score, T.StructType([*kept, *scores]))


def window_scores(groups: np.ndarray, values: np.ndarray, known: np.ndarray, first: int, size: int, least: int) -> pa.Array:
    """Score of every value from position ``first`` on against the last ``size`` places of its group.

    Rows of a group follow each other. All windows advance together, one place at a time from their oldest value, with
    the running mean and squared deviation that Spark's own aggregates keep, so that equal values have no deviation.
    Windows without a gap, nearly all, need no test of each place; the others are added up again with one.
    """
    total, mean, squares, delta, step = np.zeros((5, len(values) - first))
    n = np.full(len(total), float(size))
    seen = np.concatenate([[0], np.cumsum(known)])
    whole = groups[first - size + 1:len(groups) - size + 1] == groups[first:]
    whole &= seen[first + 1:] - seen[first - size + 1:len(seen) - size] == size
    with np.errstate(all="ignore"):
        for count in range(1, size + 1):
            value = values[first - size + count:len(values) - size + count]
            np.subtract(value, mean, out=delta)
            np.divide(delta, count, out=step)
            total += value
            mean += step
            np.subtract(delta, step, out=step)
            step *= delta
            squares += step
        rest = np.flatnonzero(~whole)
        some, sums, means, squared = np.zeros((4, len(rest)))
        for back in range(size - 1, -1, -1):
            place = rest + first - back
            use = known[place] & (groups[place] == groups[rest + first])
            value = values[place]
            some += use
            gap = value - means
            part = gap / some
            np.add(sums, value, out=sums, where=use)
            np.add(means, part, out=means, where=use)
            np.add(squared, gap * (gap - part), out=squared, where=use)
        n[rest], total[rest], squares[rest] = some, sums, squared
        deviation = np.sqrt(squares / (n - 1))
        score = (values[first:] - total / n) / deviation
    # An infinite value in the window leaves no number for the deviation, nor for the score.
    scored = known[first:] & (n >= least) & (n > 1) & ((deviation > 0) | np.isnan(deviation))
    return pa.array(score, mask=~scored)


def rolling_z(long_idx: DataFrame, window: int = Z_WINDOW, min_count: int | None = None,
              threshold: float = Z_THRESHOLD, block: int = Z_BLOCK) -> DataFrame:
    """Add ``z``, the score of ``rolling_scores`` for one window, and ``z_flag``, which is |z| > threshold."""
    return (rolling_scores(long_idx, [window], min_count, block).withColumnRenamed(f"z_{window}", "z")
            .withColumn("z_flag", F.coalesce(F.abs(F.col("z")) > F.lit(threshold), F.lit(False))))


def z_rows(samples: DataFrame, long: DataFrame, **z_args) -> DataFrame:
    """Long-form rows with z and z_flag (sample positions joined in when the long form lacks them)."""
    if "sample_idx" in long.columns:
        long_idx = long
    else:
        idx = sample_index(samples).select("session_id", "row_no", "sample_idx")
        long_idx = long.join(idx, ["session_id", "row_no"])
    return rolling_z(long_idx, **z_args)


def detector_rows(samples: DataFrame, long: DataFrame, limits: DataFrame, **z_args) -> DataFrame:
    """Long-form rows with limits, status, z and z_flag: the shared input of flags and events."""
    return classify(z_rows(samples, long, **z_args), limits)


def scored_samples(samples: DataFrame) -> DataFrame:
    """Samples with the drift score of every parameter. Seven parameters of a sample travel as one row here, not as seven."""
    values = parameter_columns(samples)
    rows = sample_index(samples).select("session_id", "row_no", "ts", "t_rel_s", "sample_idx", *values)
    return rolling_scores(rows, [Z_WINDOW], values=values)


def scored_rows(scored: DataFrame, limits: DataFrame) -> DataFrame:
    """The rows of ``detector_rows`` from ``scored_samples``."""
    values = [c for c in parameter_columns(scored) if f"{c}_z_{Z_WINDOW}" in scored.columns]
    each = F.array(*[F.struct(F.lit(c).alias("parameter"), F.col(c).alias("value"), F.col(f"{c}_z_{Z_WINDOW}").alias("z")) for c in values])
    rows = scored.select("session_id", "row_no", "ts", "t_rel_s", "sample_idx", F.inline(each))
    flag = F.coalesce(F.abs(F.col("z")) > F.lit(Z_THRESHOLD), F.lit(False))
    rows = rows.join(bounded_broadcast(limits.select("parameter", "param_ord")), "parameter").select(
        "session_id", "row_no", "ts", "t_rel_s", "parameter", "param_ord", "value", "sample_idx", "z", flag.alias("z_flag"))
    return classify(rows, limits)


def flagged_rows(rows: DataFrame) -> DataFrame:
    """The rows out of limits or drifting, of which events are made."""
    return rows.filter((F.col("status") != "NOMINAL") | F.col("z_flag")).select(
        "session_id", "parameter", "row_no", "t_rel_s", "value", "status", "z_flag", "unit", "nominal")


def sample_flags(samples: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per sample: any non-nominal parameter, any red parameter, any drifting parameter."""
    per_sample = rows.groupBy("session_id", "row_no").agg(
        F.bool_or(F.col("status") != "NOMINAL").alias("ool_any"),
        F.bool_or(F.col("status") == "RED").alias("ool_red"),
        F.bool_or(F.col("z_flag")).alias("zscore_any"),
    )
    out = samples.select("session_id", "row_no", "ts", "t_rel_s").join(per_sample, ["session_id", "row_no"], "left")
    return out.select("session_id", "row_no", "ts", "t_rel_s",
                      *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("ool_any", "ool_red", "zscore_any")])


def anomaly_events(rows: DataFrame, gap: float = EVENT_GAP_S, causes: bool = False) -> DataFrame:
    """Merge flagged samples of each (session, parameter) into events (gap at most ``gap`` seconds).

    With ``causes``, ``n_out_of_limits`` tells how many of an event's samples were YELLOW or RED.
    """
    runs = gap_runs(flagged_rows(rows), ["session_id", "parameter"], "row_no", "t_rel_s", gap, out="first_row_no")
    ev = runs.groupBy("session_id", "parameter", "first_row_no").agg(
        F.first("unit").alias("unit"),
        F.first("nominal").alias("nominal"),
        F.bool_or(F.col("status") == "RED").alias("_red"),
        F.min_by("t_rel_s", "row_no").alias("t_start_s"),
        F.max_by("t_rel_s", "row_no").alias("t_end_s"),
        F.max("value").alias("_max"),
        F.min("value").alias("_min"),
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(F.col("status") != "NOMINAL").alias("n_out_of_limits"),
    )
    peak = F.when(F.abs(F.col("_max") - F.col("nominal")) >= F.abs(F.col("_min") - F.col("nominal")),
                  F.col("_max")).otherwise(F.col("_min"))
    return ev.select(
        "session_id", "parameter", "first_row_no", "unit", subsystem_of("parameter").alias("subsystem"),
        F.when(F.col("_red"), F.lit("RED")).otherwise(F.lit("YELLOW")).alias("severity"),
        F.lit("OOL/z-score").alias("method"), "t_start_s", "t_end_s", peak.alias("peak_value"),
        "nominal", "n_samples", *(["n_out_of_limits"] if causes else []),
    )


def drift_sweep(samples: DataFrame, long: DataFrame, limits: DataFrame, faults: DataFrame, windows: list[int],
                thresholds: list[float]) -> DataFrame:
    """How every pair of drift window and threshold trades detected faults against false alarms.

    One pass over the samples gives the scores of all windows. Only samples that some setting flags go on, once for
    each setting that flags them, so the events of all settings are merged side by side. An event and a fault of one
    subsystem belong together when their times overlap.
    """
    scored = classify(rolling_scores(long if "sample_idx" in long.columns else long.join(
        sample_index(samples).select("session_id", "row_no", "sample_idx"), ["session_id", "row_no"]), windows), limits)
    least = min(thresholds)
    drifting = lambda size, limit: F.coalesce(F.abs(F.col(f"z_{size}")) > limit, F.lit(False))
    flagged = materialize(scored.where((F.col("status") != "NOMINAL") | F.greatest(*[drifting(w, least) for w in windows], F.lit(False))))
    settings = [(w, float(t)) for w in windows for t in thresholds]
    tried = F.array(*[F.struct(F.lit(w).alias("window_size"), F.lit(t).alias("threshold"), drifting(w, t).alias("z_flag"))
                      for w, t in settings])
    setting = F.concat_ws("|", "window_size", "threshold", "session_id")
    rows = flagged.select("*", F.inline(tried)).withColumn("session_id", setting)
    events = materialize(anomaly_events(rows, causes=True))
    truth = F.array(*[F.struct(F.lit(w).alias("window_size"), F.lit(t).alias("threshold")) for w, t in settings])
    truth = faults.select("fault_id", "session_id", F.col("subsystem"), F.col("start_s").cast("double").alias("start_s"),
                          F.col("end_s").cast("double").alias("end_s"), F.inline(truth)).withColumn("session_id", setting)
    met = materialize(overlap_join(events.select("session_id", "parameter", "first_row_no", "subsystem", "t_start_s", "t_end_s"), truth,
                                   ["session_id", "subsystem"], ("t_start_s", "t_end_s"), ("start_s", "end_s")))
    by = [F.substring_index("session_id", "|", 2).alias("setting")]
    counts = [events.groupBy(*by).agg(F.count("*").alias("n_events"), F.count_if(F.col("n_out_of_limits") == 0).alias("n_drift_only")),
              met.select("session_id", "parameter", "first_row_no").distinct().groupBy(*by).agg(F.count("*").alias("n_true")),
              met.select("session_id", "fault_id").distinct().groupBy(*by).agg(F.count("*").alias("n_detected"))]
    out = samples.sparkSession.createDataFrame(settings, "window_size int, threshold double").withColumn(
        "setting", F.concat_ws("|", "window_size", "threshold"))
    for part in counts:
        out = out.join(part, "setting", "left")
    n = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return out.select("window_size", "threshold", n("n_events").alias("n_events"), n("n_drift_only").alias("n_drift_only"),
                      (n("n_events") - n("n_true")).alias("n_false_alarms"), n("n_detected").alias("n_detected"))


def ool_stats(samples: DataFrame, flags: DataFrame, events: DataFrame) -> DataFrame:
    """Per session: samples, red samples, yellow-only samples, drifting samples, parameter events."""
    per = flags.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if("ool_red").alias("n_ool_red"),
        F.count_if(F.col("ool_any") & ~F.col("ool_red")).alias("n_ool_yellow"),
        F.count_if("zscore_any").alias("n_zscore"),
    )
    n_ev = events.groupBy("session_id").agg(F.count(F.lit(1)).alias("n_param_events"))
    return (per.join(n_ev, "session_id", "left")
            .select("session_id", "n_samples", "n_ool_red", "n_ool_yellow", "n_zscore",
                    F.coalesce("n_param_events", F.lit(0)).cast("long").alias("n_param_events")))


def channel_status(long: DataFrame, events: DataFrame) -> DataFrame:
    """Traffic light per channel with data: red (a RED event), amber (any event) or green."""
    channels = long.filter(F.col("value").isNotNull()).select("session_id", "parameter").distinct()
    ev = events.groupBy("session_id", "parameter").agg(
        F.count(F.lit(1)).alias("n_events"), F.bool_or(F.col("severity") == "RED").alias("_red"))
    j = channels.join(ev, ["session_id", "parameter"], "left")
    n = F.coalesce(F.col("n_events"), F.lit(0)).cast("long")
    status = F.when(F.col("_red"), F.lit("red")).when(n > 0, F.lit("amber")).otherwise(F.lit("green"))
    return j.select("session_id", "parameter", status.alias("status"), n.alias("n_events"))


def first_red_crossing(rows: DataFrame) -> DataFrame:
    """First RED sample per (session, parameter) in row order, with the side it crossed."""
    red = rows.filter(F.col("status") == "RED")
    side = F.when(F.col("value") <= F.col("red_low"), F.lit("low")).otherwise(F.lit("high"))
    first = red.groupBy("session_id", "parameter").agg(
        F.min(F.struct("row_no", "ts", "t_rel_s", "value", side.alias("side"))).alias("f"))
    return first.select("session_id", "parameter", "f.row_no", "f.ts", "f.t_rel_s", "f.value", "f.side")


def standardise(long: DataFrame) -> DataFrame:
    """Zero mean, unit population variance per (session, parameter); NULL -> 0.0, zero spread -> divisor 1."""
    stats = long.groupBy("session_id", "parameter").agg(
        F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_sd"), F.count("value").alias("_n"))
    stats = stats.filter(F.col("_n") > 0)
    sd = F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd"))
    std_value = F.coalesce((F.col("value") - F.col("_mean")) / sd, F.lit(0.0))
    return (long.join(stats, ["session_id", "parameter"])
            .select("session_id", "row_no", "parameter", "param_ord", std_value.alias("std_value")))


def downsample(samples: DataFrame, target: int = 600) -> DataFrame:
    """Keep every step-th sample of each session (step = max(1, n // target)), values rounded."""
    idx = sample_index(samples)
    n = idx.groupBy("session_id").agg(F.max("sample_idx").alias("_last")).select(
        "session_id", (F.col("_last") + 1).alias("_n"))
    step = F.greatest(F.lit(1), F.floor(F.col("_n") / F.lit(target)))
    kept = idx.join(n, "session_id").filter((F.col("sample_idx") % step) == 0)
    return kept.select("session_id", "row_no", F.bround("t_rel_s", 1).alias("t_rel_s"),
                       *[F.bround(c, 4).alias(c) for c in parameter_columns(samples)])


def preview(thinned: DataFrame, limits: DataFrame, channels: DataFrame) -> DataFrame:
    """Chart series per channel: thinned t_rel_s and values arrays in row order, with the limits.

    ``channels`` holds the (session_id, parameter) pairs to chart. Each array is at most about
    2 x target long, so collecting it per channel is bounded.
    """
    long = thinned.unpivot(["session_id", "row_no", "t_rel_s"], parameter_columns(thinned), "parameter", "value")
    series = long.join(channels, ["session_id", "parameter"]).groupBy("session_id", "parameter").agg(
        F.sort_array(F.collect_list(F.struct("row_no", "t_rel_s", "value"))).alias("_pts"))
    dims = bounded_broadcast(limits.select("parameter", "unit", "nominal", "yellow_low", "yellow_high",
                                           "red_low", "red_high"))
    return series.join(dims, "parameter").select(
        "session_id", "parameter", "unit", "nominal", "yellow_low", "yellow_high", "red_low", "red_high",
        F.col("_pts.t_rel_s").alias("t_rel_s"), F.col("_pts.value").alias("values"))
