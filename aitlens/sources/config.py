"""Configuration dimensions: parameter limits and the fault-signature knowledge base.

These tables are small and fixed in size (a handful of parameters, signatures and keyword hints), so
they are broadcast to every task. ``bounded_broadcast`` checks that promise at run time instead of
trusting it: a dimension that has grown past its bound is joined by a normal shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LIMITS_SCHEMA = T.StructType([
    T.StructField("param_ord", T.IntegerType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("nominal", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("yellow_low", T.DoubleType()),
    T.StructField("yellow_high", T.DoubleType()),
    T.StructField("red_low", T.DoubleType()),
    T.StructField("red_high", T.DoubleType()),
    T.StructField("description", T.StringType()),
])

KB_SCHEMA = T.StructType([
    T.StructField("kb_ord", T.IntegerType()),
    T.StructField("prefix", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("causes", T.ArrayType(T.StringType())),
    T.StructField("actions", T.ArrayType(T.StringType())),
    T.StructField("refs", T.ArrayType(T.StringType())),
])

HINTS_SCHEMA = T.StructType([
    T.StructField("kw_ord", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("prefix", T.StringType()),
])

#: Largest dimension (rows) that is broadcast without a shuffle.
BROADCAST_ROW_LIMIT = 100_000

#: Level name -> severity rank; other levels rank 0.
SEVERITY_RANK = {"DEBUG": 0, "INFO": 1, "WARNING": 2, "ERROR": 3, "CRITICAL": 4}

#: Levels that make a log event significant for incident triage.
SIGNIFICANT_LEVELS = ("WARNING", "ERROR", "CRITICAL")


def read_limits(spark: SparkSession, path: str) -> DataFrame:
    """Parameter limits, one row per parameter with its configuration order."""
    return spark.read.schema(LIMITS_SCHEMA).parquet(path)


def read_kb(spark: SparkSession, path: str) -> DataFrame:
    """Fault signatures: code prefix, summary, causes, actions and references, in match order."""
    return spark.read.schema(KB_SCHEMA).parquet(path)


def read_hints(spark: SparkSession, path: str) -> DataFrame:
    """Keyword hints: lower-case keyword -> signature prefix, in match order."""
    return spark.read.schema(HINTS_SCHEMA).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a dimension for broadcast after checking that it is small.

    The count runs on the dimension only (a few rows); above the bound the frame is returned as is
    and the optimizer chooses the join from measured sizes.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def subsystem_of(parameter) -> F.Column:
    """Subsystem of a parameter: its name up to the first underscore, upper-cased."""
    col = F.col(parameter) if isinstance(parameter, str) else parameter
    return F.upper(F.substring_index(col, "_", 1))


def severity_rank(level) -> F.Column:
    """Rank of a log level (DEBUG 0 ... CRITICAL 4, anything else 0)."""
    col = F.col(level) if isinstance(level, str) else level
    mapping = F.create_map(*[x for k, v in SEVERITY_RANK.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(mapping[col], F.lit(0))
