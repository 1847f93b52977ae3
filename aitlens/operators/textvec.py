"""TF-IDF vectors of significant log events, per session.

The corpus of a session is its significant events. Terms are the tokens (runs of two or more word
characters) of the number-masked, lower-cased message plus every pair of adjacent tokens. Weights are
raw term frequency times the smoothed idf ``ln((1 + N) / (1 + df)) + 1``, L2-normalised per event.

Vectors are kept sparse as rows ``(event, term, weight)``; document frequencies and norms are plain
aggregations, so no matrix is ever built and no session is handled by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aitlens.functions.text import mask_numbers, terms

EVENT_KEY = ["session_id", "file_name", "line_no"]


def event_terms(significant: DataFrame) -> DataFrame:
    """Term frequencies: one row per (event, term) with ``tf``."""
    exploded = significant.select(*EVENT_KEY, F.explode(terms(mask_numbers(F.col("message")))).alias("term"))
    return exploded.groupBy(*EVENT_KEY, "term").agg(F.count(F.lit(1)).alias("tf"))


def event_vectors(significant: DataFrame) -> DataFrame:
    """One row per (event, term): the event's L2-normalised TF-IDF weight of the term."""
    tf = event_terms(significant)
    n_docs = significant.groupBy("session_id").agg(F.count(F.lit(1)).alias("_N"))
    df = tf.groupBy("session_id", "term").agg(F.count(F.lit(1)).alias("_df"))
    idf = F.log((F.lit(1.0) + F.col("_N")) / (F.lit(1.0) + F.col("_df"))) + F.lit(1.0)
    w = tf.join(df, ["session_id", "term"]).join(n_docs, "session_id").withColumn("_w", F.col("tf") * idf)
    norms = w.groupBy(*EVENT_KEY).agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
    return (w.join(norms, EVENT_KEY)
            .select(*EVENT_KEY, "term", (F.col("_w") / F.col("_norm")).alias("weight")))
