"""Shards of bounded size by extendible hashing.

Every row has a code of hash bits. A directory over the first bits names the shard of each row; it starts
with one shard for all. A shard that exceeds its byte limit is split on its next bit, alone, until all fit:
shards with different numbers of bits stand side by side, and growth moves only the rows of split shards.

The first 40 bits come from the key, the rest from the row, so that even copies of one key in any number can
be split. Splitting happens on byte totals per hash prefix; rows and texts are not moved for it.

Defined results: NULL texts have no bytes; a text larger than the limit has a shard of its own, or shares it
with empty texts. An empty table gives an empty one. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aitlens.session import materialize

MOST_BITS = 62


def _prefix(bits) -> object:
    return F.expr(f"shiftright(`#code`, {MOST_BITS} - {bits})")


def directory(coded: DataFrame, limit: int, ahead: int = 10) -> DataFrame:
    """(depth, prefix, shard_bytes) of every shard for rows with ``#code`` and ``n_bytes``.

    Totals are formed for prefixes of ``ahead`` more bits at a time, and only below shards that still exceed
    the limit.
    """
    found, depth, rows = None, 0, coded
    while True:
        deepest = min(depth + ahead, MOST_BITS)
        cells = rows.groupBy(_prefix(deepest).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
        levels = (cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deepest))))
                  .groupBy("depth", F.expr(f"shiftright(cell, {deepest} - depth)").alias("prefix"))
                  .agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n").alias("n")))
        levels = materialize(levels.withColumn("fits", (F.col("shard_bytes") <= limit) | (F.col("n") == 1)
                                               | (F.col("depth") == MOST_BITS)))
        split = levels.where("not fits").select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        parent = F.shiftright("prefix", 1).alias("parent")
        shards = levels.where("fits").select("*", parent).join(split, ["depth", "parent"], "left_semi")
        if depth == 0:
            shards = shards.unionByName(levels.where("fits and depth = 0").select("*", parent))
        shards = shards.select("depth", "prefix", "shard_bytes")
        found = shards if found is None else found.unionByName(shards)
        too_large = levels.where(f"not fits and depth = {deepest}").select(F.col("prefix").alias("cell"))
        if too_large.isEmpty():
            return found
        rows = rows.withColumn("cell", _prefix(deepest)).join(too_large, "cell", "left_semi").drop("cell")
        depth = deepest


def assign_shards(docs: DataFrame, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace the text by ``n_bytes``, ``shard`` (its hash bits), ``depth`` (their number) and ``shard_bytes``.

    These replace input columns of the same names; all other columns stay.
    """
    of_key = F.shiftrightunsigned(F.xxhash64(F.col(key)), 24)
    of_row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 42)
    others = [c for c in docs.columns if c.lower() not in (text.lower(), "n_bytes", "shard", "depth", "shard_bytes")]
    coded = materialize(docs.select(*others, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                                    F.shiftleft(of_key, 22).bitwiseOR(of_row).alias("#code")))
    shards = materialize(directory(coded.select("#code", "n_bytes"), limit)).withColumnRenamed("prefix", "#prefix")
    depths = sorted(r[0] for r in shards.select("depth").distinct().collect())
    tried = F.explode(F.array(*[F.lit(d) for d in depths])) if depths else F.lit(0)
    placed = coded.withColumn("depth", tried).withColumn("#prefix", _prefix("depth")).join(shards, ["depth", "#prefix"])
    bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(`#prefix`), depth, '0')"))
    return placed.select(*others, "n_bytes", bits.alias("shard"), "depth", "shard_bytes")


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write the rows into one folder per shard under ``path``; ``key`` must be unique."""
    shard = assigned.select(F.col(key).alias("#key"), "shard")
    (docs.drop("shard").join(shard, F.col(key).eqNullSafe(F.col("#key"))).drop("#key")
     .repartition("shard").write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, sf_dir: str, limit: int = 32 << 20) -> DataFrame:
    """Deal all documents into shards of up to 32 MiB of text."""
    return assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), limit)
