"""Quality rules judged per document and per host.

Every document is measured by a few rules. A host whose documents fail too often is dropped as a whole:
the documents that pass there by luck are seldom worth keeping. The failure rate of a host with few
documents says little, so it is shrunk towards the usual rate with a beta prior, which is fitted to the
hosts' own rates by the method of moments.

Only built-in functions are used. Measures are staged without texts, so that texts are read once and never
shuffled; a busy host is summed up in every task before its rows meet.

Defined results: NULL and empty texts have no words and fail; documents without a host are judged by the
document rules alone. Repeated rows are judged alike and each counts for its host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aitlens.session import materialize

BLANK = r"[\x20\x09-\x0D]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its measures.

    ``n_words`` words without ASCII white space, ``word_chars`` characters in them, ``n_symbols`` characters
    of ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line, and ``n_repeat_words``
    words within windows of three words that occur at least twice in the text.
    """
    others = [c for c in docs.columns if c not in (text, *MEASURES)]
    value = F.coalesce(F.col(text), F.lit(""))
    cut = docs.select(*others, value.alias("#text"),
                      F.filter(F.split(value, BLANK), lambda w: w != "").alias("#words"),
                      F.filter(F.split(value, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("#lines"))
    size = F.size("#words")
    # Each window is one number: its hash, with the low bits replaced by its place. Sorted, equal windows adjoin.
    low = F.ceil(F.log2(size + 1)).cast("int")
    windows = F.transform(F.sequence(F.lit(0), size - 3), lambda i: F.xxhash64(
        F.get("#words", i), F.get("#words", i + 1), F.get("#words", i + 2)))
    counted = cut.select(
        *others, size.cast("long").alias("n_words"),
        F.length(F.regexp_replace("#text", BLANK, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("#text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("#lines") - F.size(F.array_distinct("#lines"))).cast("long").alias("n_dup_lines"),
        low.alias("#low"), F.when(size >= 3, windows).otherwise(F.array().cast("array<long>")).alias("#windows"))
    placed = counted.withColumn("#windows", F.sort_array(F.transform(
        "#windows", lambda h, i: F.expr("shiftleft(-1L, `#low`)").bitwiseAND(h).bitwiseOR(i.cast("long")))))
    same = lambda x, i: F.expr("shiftleft(-1L, `#low`)").bitwiseAND(x.bitwiseXOR(F.get("#windows", i))) == 0
    repeated = placed.withColumn("#windows", F.sort_array(F.transform(
        F.filter("#windows", lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False))),
        lambda x: x.bitwiseAND(F.expr("~shiftleft(-1L, `#low`)")))))
    covered = F.aggregate(F.transform("#windows", lambda x, i: F.least(
        F.lit(3).cast("long"), x - F.coalesce(F.get("#windows", i - 1), F.lit(-3)))), F.lit(0).cast("long"), lambda a, x: a + x)
    return repeated.withColumn("n_repeat_words", covered).select(*others, *MEASURES)


def fails_base() -> Column:
    """Too short, or more than half of the words stand in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def fails_any() -> Column:
    """Fails the base rule, or consists of symbols or repeated lines to a large part."""
    return fails_base() | (10 * F.col("n_symbols") > 3 * F.col("word_chars")) | (5 * F.col("n_dup_lines") > F.col("n_words"))


def host_verdicts(measured: DataFrame, host: str, most_failures: float = 0.5) -> DataFrame:
    """One row per host: ``n_docs``, ``n_failed``, the shrunk ``failure_rate`` and whether the host is kept."""
    hosts = measured.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("n_docs"), F.sum(fails_any().cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    mean, spread, inverse = hosts.select(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_docs"))).first()
    mean = min(max(mean or 0.0, 1e-3), 1 - 1e-3)
    # What the rates vary beyond the chance of drawing few documents is the spread of the prior.
    within = mean * (1 - mean) * (inverse or 0.0)
    strength = min(max(mean * (1 - mean) / max((spread or 0.0) - within, 1e-6) - 1, 1.0), 1e4)
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_kept", shrunk <= most_failures)


def judge(docs: DataFrame, host: str = "source", text: str = "text", most_failures: float = 0.5) -> DataFrame:
    """Replace the text by its measures and add ``base_failed``, the host's ``failure_rate`` and ``kept``.

    These replace input columns of the same names.
    """
    measured = materialize(measure(docs.drop("base_failed", "failure_rate", "kept"), text))
    verdicts = (host_verdicts(measured, host, most_failures)
                .select(host, "failure_rate", F.col("host_kept").alias("#host_kept")))
    failed = fails_base()
    return (measured.join(verdicts, host, "left").withColumn("base_failed", failed)
            .withColumn("kept", ~failed & F.coalesce("#host_kept", F.lit(True))).drop("#host_kept"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document by its own measures and by the host (``source``) it comes from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return judge(docs).select("doc_id", *MEASURES, "base_failed", "kept", "failure_rate")
