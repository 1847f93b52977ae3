"""Telemetry during an incident compared with the rest of its session.

Incidents may be long and overlap, so a sample can lie in many of them. To keep the work in proportion to samples plus
incidents, samples are summed up once, in blocks of ``BLOCK_S`` seconds and in ever larger blocks of blocks. The middle of
an incident's window is then made up of a few of these summaries, ``2 * (GROUP - 1)`` at most of each size, and only the
two blocks at its ends are looked at sample by sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aitlens.session import materialize
from aitlens.sources.config import bounded_broadcast

#: Seconds of the smallest block, blocks that make up a block of the next size, and number of sizes.
BLOCK_S, GROUP, SIZES = 60.0, 8, 9
SERIES = ["session_id", "parameter"]


def _summary(value: str = "value") -> list[Column]:
    return [F.count(value).alias("n"), F.sum(value).alias("sum"), F.min(value).alias("min"), F.max(value).alias("max")]


def _combined() -> list[Column]:
    return [F.sum("n").alias("n"), F.sum("sum").alias("sum"), F.min("min").alias("min"), F.max("max").alias("max")]


def _cover(first: Column, last: Column) -> Column:
    """(size, block) of the summaries that make up the smallest blocks from ``first`` to ``last``, none twice.

    At each size the blocks before the next multiple of ``GROUP`` and after the last one are taken singly; what lies
    between is left to the larger sizes.
    """
    parts = []
    blocks = lambda a, b, size: F.when(a < b, F.transform(F.sequence(a, b - 1), lambda k: F.struct(F.lit(size).alias("size"), k.alias("block"))))
    whole = lambda size: (F.ceil(first / float(GROUP**size)), F.floor((last + 1) / float(GROUP**size)))
    for size in range(SIZES):
        (low, high), (up, down) = whole(size), whole(size + 1)
        if size == SIZES - 1:
            parts.append(blocks(low, high, size))
        else:
            parts += [F.when(up < down, blocks(low, up * GROUP, size)).otherwise(blocks(low, high, size)),
                      F.when(up < down, blocks(down * GROUP, high, size))]
    kind = "array<struct<size:int,block:bigint>>"
    return F.concat(*[F.coalesce(x.cast(kind), F.array().cast(kind)) for x in parts])


def incident_shift(incidents: DataFrame, long: DataFrame, limits: DataFrame, pad: float = 30.0) -> DataFrame:
    """One row per incident and parameter with values in the incident's window, ``pad`` seconds wider on both sides.

    ``shift`` is the difference of the means inside and outside, in standard deviations of the parameter's limits.
    Incidents without times have no window.
    """
    values = long.where("value is not null").select(*SERIES, "t_rel_s", "value", F.floor(F.col("t_rel_s") / BLOCK_S).alias("block"))
    smallest = materialize(values.groupBy(*SERIES, "block").agg(*_summary()))
    sizes = smallest.select(*SERIES, "n", "sum", "min", "max", F.posexplode(F.array(
        *[F.floor(F.col("block") / float(GROUP**k)) for k in range(SIZES)])).alias("size", "block"))
    summaries = sizes.groupBy(*SERIES, "size", "block").agg(*_combined())

    windows = materialize(incidents.where("t_start_s is not null and t_end_s is not null").select(
        "session_id", "incident_id", F.greatest(F.col("t_start_s") - pad, F.lit(0.0)).alias("low"), (F.col("t_end_s") + pad).alias("high"))
        .where("high >= low"))
    first, last = F.floor(F.col("low") / BLOCK_S), F.floor(F.col("high") / BLOCK_S)
    middle = (windows.select("session_id", "incident_id", F.inline(_cover(first + 1, last - 1)))
              .join(summaries, ["session_id", "size", "block"]).select("session_id", "incident_id", "parameter", "n", "sum", "min", "max"))
    ends = windows.select("*", F.explode(F.array_distinct(F.array(first, last))).alias("block"))
    edge = (values.join(bounded_broadcast(ends), ["session_id", "block"]).where("t_rel_s between low and high")
            .groupBy("session_id", "incident_id", "parameter").agg(*_summary()))
    inside = middle.unionByName(edge).groupBy("session_id", "incident_id", "parameter").agg(*_combined())
    whole = smallest.groupBy(*SERIES).agg(F.sum("n").alias("n_all"), F.sum("sum").alias("sum_all"))
    joined = inside.join(whole, SERIES).join(bounded_broadcast(limits.select("parameter", "std")), "parameter")
    n_rest = F.col("n_all") - F.col("n")
    mean_in, mean_rest = F.col("sum") / F.col("n"), F.when(n_rest > 0, (F.col("sum_all") - F.col("sum")) / n_rest)
    return joined.select("session_id", "incident_id", "parameter", F.col("n").alias("n_in"), mean_in.alias("mean_in"),
                         F.col("min").alias("min_in"), F.col("max").alias("max_in"), n_rest.alias("n_rest"), mean_rest.alias("mean_rest"),
                         F.when(F.col("std") != 0, (mean_in - mean_rest) / F.col("std")).alias("shift"))
