"""Slow drifts of a unit's parameters over its sessions.

Every session gives one point: the exact median of its values, at the time it began. Medians come from counts per value
range, so a months-long session is never sorted in one task; the line through a unit's points needs only sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aitlens.operators.iforest import quantile_per_group
from aitlens.session import materialize
from aitlens.sources.config import bounded_broadcast


def unit_trend(sessions: DataFrame, samples: DataFrame, long: DataFrame, limits: DataFrame) -> DataFrame:
    """Per unit and parameter: sessions, first and last median, slope per day and drift over all of its sessions.

    ``drift`` is the slope times the days between first and last session, in standard deviations of the parameter's
    limits. A single session, or sessions that all began at once, have no slope.
    """
    units = sessions.select("session_id", "unit_id")
    keyed = long.join(units.select("session_id"), "session_id", "left_semi").select(F.struct("session_id", "parameter").alias("series"), "value")
    medians = materialize(quantile_per_group(keyed, "series", "value", 0.5)).select("series.*", F.col("cut").alias("y"))
    days = samples.groupBy("session_id").agg((F.unix_micros(F.min("ts")) / 86_400_000_000).alias("x"))
    points = medians.join(days, "session_id").join(units, "session_id")
    lines = points.groupBy("unit_id", "parameter").agg(
        F.count("*").alias("n_sessions"), F.min_by("y", F.struct("x", "session_id")).alias("first_median"),
        F.min_by("y", F.struct(-F.col("x"), F.col("session_id"))).alias("last_median"),
        F.when(F.max("x") > F.min("x"), F.regr_slope("y", "x")).alias("slope_per_day"), (F.max("x") - F.min("x")).alias("days"))
    drift = F.when(F.col("std") != 0, F.col("slope_per_day") * F.col("days") / F.col("std"))
    return lines.join(bounded_broadcast(limits.select("parameter", "std")), "parameter").select(
        "unit_id", "parameter", "n_sessions", "first_median", "last_median", "slope_per_day", drift.alias("drift"))
