"""Order-dependent building blocks that stay parallel inside one huge group.

A months-long test can hold a large share of all rows in a single session. A window partitioned by
session alone would sort that whole session in one task, so these helpers cut each group into chunks
of the ordering key, do the row-level work per chunk, and stitch the chunks together through a small
per-chunk summary table (one row per chunk, not per row):

* ``dense_index``: 0-based position of every row within its group (counts per chunk, prefix sums
  over chunks, row number within the chunk).
* ``rolling_window_frame``: attaches to each row the rows of the ``size - 1`` previous positions by
  copying the tail of every chunk into the next chunk (a halo); exact because chunks of a dense index
  are full.
* ``gap_runs``: gaps-and-islands; consecutive rows whose time step is at most ``gap`` form one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ordering-key span handled by one chunk. Bounded work per window partition, few summary rows.
CHUNK_SPAN = 262_144


def dense_index(df: DataFrame, keys: list[str], order: str, out: str = "idx",
                span: int = CHUNK_SPAN) -> DataFrame:
    """Add ``out``: the 0-based rank of each row by ``order`` within ``keys`` (``order`` unique per group)."""
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(span)))
    counts = chunked.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.partitionBy(*keys).orderBy("_chunk")
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    in_chunk = F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy(order)) - 1
    return (chunked.withColumn("_pos", in_chunk)
            .join(offsets, [*keys, "_chunk"])
            .withColumn(out, (F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_chunk", "_offset", "_pos"))


def with_halo(df: DataFrame, idx: str, halo: int, block: int) -> DataFrame:
    """Split rows into blocks of ``block`` consecutive positions and copy the last ``halo`` rows of
    every block into the next one. Adds ``_block`` and ``_is_halo``; windows over
    (keys, ``_block``) then see the ``halo`` rows before every row, and halo copies are dropped after.
    """
    if halo >= block:
        raise ValueError("halo must be shorter than a block")
    blk = F.floor(F.col(idx) / F.lit(block))
    tail = (F.col(idx) % F.lit(block)) >= F.lit(block - halo)
    targets = F.when(tail, F.array(F.struct(blk.alias("b"), F.lit(False).alias("h")),
                                   F.struct((blk + 1).alias("b"), F.lit(True).alias("h"))))\
        .otherwise(F.array(F.struct(blk.alias("b"), F.lit(False).alias("h"))))
    return (df.withColumn("_t", F.explode(targets))
            .withColumn("_block", F.col("_t.b")).withColumn("_is_halo", F.col("_t.h")).drop("_t"))


def gap_runs(df: DataFrame, keys: list[str], order: str, time: str, gap: float, out: str = "run_start",
             span: int = CHUNK_SPAN) -> DataFrame:
    """Label each row with the ``order`` value of the first row of its run.

    Rows of a group, in ``order``, continue the current run when ``time`` minus the previous row's
    ``time`` is at most ``gap`` (negative steps continue it); otherwise they start a new run.
    """
    w_chunk = Window.partitionBy(*keys, "_chunk").orderBy(order)
    d = (df.withColumn("_chunk", F.floor(F.col(order) / F.lit(span)))
         .withColumn("_prev_t", F.lag(time).over(w_chunk)))
    # Per chunk: time of its last row, so the first row of the next non-empty chunk finds its predecessor.
    summary = d.groupBy(*keys, "_chunk").agg(F.max_by(time, order).alias("_last_t"))
    summary = summary.withColumn(
        "_carry_t", F.lag("_last_t").over(Window.partitionBy(*keys).orderBy("_chunk"))).drop("_last_t")
    d = d.join(summary, [*keys, "_chunk"])
    prev_t = F.coalesce(F.col("_prev_t"), F.col("_carry_t"))
    d = d.withColumn("_start", prev_t.isNull() | ((F.col(time) - prev_t) > F.lit(gap)))
    d = d.withColumn("_start_here", F.max(F.when(F.col("_start"), F.col(order))).over(
        w_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    # Per chunk: its last run start; rows before the first start of a chunk continue an earlier run.
    starts = d.groupBy(*keys, "_chunk").agg(F.max(F.when(F.col("_start"), F.col(order))).alias("_last_start"))
    starts = starts.withColumn("_carry_start", F.max("_last_start").over(
        Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))).drop("_last_start")
    d = d.join(starts, [*keys, "_chunk"])
    return (d.withColumn(out, F.coalesce(F.col("_start_here"), F.col("_carry_start")))
            .drop("_chunk", "_prev_t", "_carry_t", "_start", "_start_here", "_carry_start"))
