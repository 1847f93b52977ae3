"""Mixing sources to target weights by temperature.

A source's share of all tokens is raised to an exponent between 0 (all sources alike) and 1 (shares as they
are) and normalised. The exponent is found by bisection: the largest one that reaches a wanted entropy, or
the smallest one at which no source is repeated more than a limit allows.

The weights become a sequence of documents within a token budget. A source is passed over as often as its
part of the budget asks for. Every pass goes through the source's blocks in an order of its own, and the
last pass stops in the block where the budget is used up. Whether a row belongs to a pass follows from
hashes of its key and one small row per source, so texts are neither sorted nor shuffled for it.

Defined results: rows without a source form a source of their own; NULL and empty texts have no tokens and
go along with their block; rows with the same key are taken together. An empty table gives an empty one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aitlens.session import materialize

BLOCKS = 1024
#: Up to so many sources (one short row each) their plan is sent to every task, so no source is gathered in one task.
BROADCAST_SOURCES = 100_000


def temperature_weights(tokens: np.ndarray, most_repeats: float = 2.0, entropy: float | None = None) -> np.ndarray:
    """Weights of sources with so many tokens; ``entropy`` (in bits), if given, replaces the repetition limit."""
    share = tokens / tokens.sum()

    def weights(exponent: float) -> np.ndarray:
        raised = share**exponent
        return raised / raised.sum()

    def flat_enough(exponent: float) -> bool:
        w = weights(exponent)
        if entropy is not None:
            return -(w * np.log2(w)).sum() >= entropy
        passes = w / share
        return passes.max() > most_repeats * passes.min()

    if flat_enough(1.0) or not flat_enough(0.0):
        return weights(1.0 if flat_enough(1.0) else 0.0)
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if flat_enough(middle) else (low, middle)
    return weights(low if entropy is not None else high)


def _cut(rows: DataFrame, unit: str, order: str) -> DataFrame:
    """Per source, the unit in which the ``left`` tokens are used up, and what is left of them there."""
    units = rows.groupBy("#source", "left", unit).agg(F.sum("tokens").alias("tokens"), F.min(order).alias("order"))
    before = F.sum("tokens").over(Window.partitionBy("#source").orderBy("order", unit)) - F.col("tokens")
    return (units.withColumn("before", before).where(F.col("before") < F.col("left")).groupBy("#source")
            .agg(F.max_by(F.struct("order", (F.col("left") - F.col("before")).alias("left")), "before").alias("cut"))
            .select("#source", F.col("cut.order").alias("last"), F.col("cut.left").alias("left")))


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", budget: int | None = None,
        most_repeats: float = 2.0, entropy: float | None = None, most_sources: int = 1_000_000) -> DataFrame:
    """The rows of the mixture: every row once for each pass that takes it.

    Added columns: ``weight`` of its source, ``pass_no``, and ``position``; ordered by pass and position, the
    rows of a source are in mixed order. A token is a word. Without a ``budget`` in tokens the mixture is just
    large enough that every source is passed over completely at least once, so that no row is lost.
    """
    named = docs.withColumn("#source", F.coalesce(F.col(source).cast("string"), F.lit("")))
    words = F.size(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+")).cast("long")
    block = F.pmod(F.xxhash64(F.col(key)), F.lit(BLOCKS))
    sizes = materialize(named.select("#source", F.xxhash64(F.col(key)).alias("row"), block.alias("block"), words.alias("tokens")))
    totals = sizes.groupBy("#source").agg(F.sum("tokens").alias("tokens")).limit(most_sources + 1).toArrow()
    if totals.num_rows > most_sources:
        raise ValueError(f"more than {most_sources} sources")
    names, tokens = totals.column(0).to_pylist(), totals.column(1).to_numpy().astype(float)
    weight = temperature_weights(tokens, most_repeats, entropy) if names else tokens
    wanted = weight * (budget if budget is not None else (tokens / weight).max() if names else 0)
    full = np.floor(wanted / tokens + 1e-9)
    left = np.where(wanted - full * tokens > 1e-6 * tokens, wanted - full * tokens, 0)
    plan = docs.sparkSession.createDataFrame(
        list(zip(names, weight.tolist(), full.astype(int).tolist(), left.tolist(), strict=True)),
        "`#source` string, weight double, full int, left double")
    order = F.xxhash64("#source", "block", "full")
    small = F.broadcast if len(names) <= BROADCAST_SOURCES else lambda sources: sources
    last = sizes.join(small(plan.where("left > 0")), "#source").withColumn("of_block", order)
    blocks = _cut(last, "block", "of_block").withColumnRenamed("last", "last_block")
    within = last.drop("left").join(small(blocks), "#source").where("of_block = last_block")
    step = F.shiftright(F.xxhash64("row", "full"), 44)
    rows = _cut(within.withColumn("step", step), "step", "step").select("#source", F.col("last").alias("last_step"))
    plan = plan.join(blocks.select("#source", "last_block"), "#source", "left").join(rows, "#source", "left")

    joined = named.select(F.struct(*docs.columns).alias("#row"), "#source", block.alias("block"),
                          F.xxhash64(F.col(key)).alias("row")).join(small(plan), "#source")
    taken = (order < F.col("last_block")) | ((order == F.col("last_block")) & (step <= F.col("last_step")))
    passes = F.col("full") + F.coalesce(taken, F.lit(False)).cast("int")
    repeated = joined.where(passes > 0).withColumn("pass_no", F.explode(F.sequence(F.lit(0), passes - 1)))
    position = F.struct(F.xxhash64("#source", "block", "pass_no").alias("block"), F.xxhash64("row", "pass_no").alias("row"))
    kept = [c for c in docs.columns if c.lower() not in ("weight", "pass_no", "position")]
    return repeated.select(*[F.col("#row")[c].alias(c) for c in kept], "weight", "pass_no", position.alias("position"))


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixture of all documents in which small sources come up to twice as often."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs).drop("text")
