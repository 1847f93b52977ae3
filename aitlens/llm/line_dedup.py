"""Common lines: lines that stand in many documents, such as licence texts and menus, leave all of them.

What has been seen is kept in runs: tables of line hashes with the number of documents that hold the line, each
sorted by hash. Documents arrive in batches. A new batch leaves out the lines that some run already knows to be
common (a merge anti join), counts the rest and adds them as a small run of its own. As soon as a level holds
``FAN_OUT`` runs, they are merged into one run of the next level, so every hash is rewritten only a few times
however many batches arrive, and few runs have to be read.

A line is compared without white space around it and with A to Z in lower case; blank lines always stay. It is
identified by two 64-bit hashes. All work is done by DataFrame functions. A line found in a large share of all
documents is counted before rows are exchanged, and its matches are looked up in a broadcast table of bounded size.

Defined results: a NULL or empty text is one empty line; repeated rows count as documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aitlens.session import materialize

FAN_OUT = 4
#: Common lines that are broadcast; if there are more, the most frequent of them.
BROADCAST_LINES = 200_000
WHITE_SPACE = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HASHES = ["#one", "#two"]


def compared_lines(text: Column) -> Column:
    """The lines of a text as they are compared with each other."""
    folded = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.transform(F.split(folded, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


def _hashed(line: str) -> list[Column]:
    return [F.xxhash64(line).alias(HASHES[0]), F.xxhash64(F.lit("second"), line).alias(HASHES[1])]


class LineRuns:
    """In how many documents each line stands, kept in levels of sorted runs."""

    def __init__(self, least: int = 10):
        self.least = least
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, docs: DataFrame, text: str = "text") -> None:
        """Count the lines of a batch of documents, apart from those already known to be common."""
        lines = docs.select(F.explode(F.array_distinct(compared_lines(F.col(text)))).alias("#line")).where("`#line` <> ''")
        counted = lines.groupBy(*_hashed("#line")).agg(F.count("*").alias("#n"))
        for run in self.runs():
            counted = counted.join(run.where(F.col("#n") >= self.least), HASHES, "left_anti")
        self._store(counted, 0)

    def _store(self, rows: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(materialize(rows.sortWithinPartitions(*HASHES)))
        if len(self.levels[level]) == FAN_OUT:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._store(merged, level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy(*HASHES).agg(F.sum("#n").alias("#n"))

    def common(self) -> DataFrame:
        """Hashes of the lines that stand in at least ``least`` documents, and in how many at least."""
        return materialize(self._merged(self.runs()).where(F.col("#n") >= self.least))


def _matches(lines: DataFrame, common: DataFrame) -> DataFrame:
    """The lines that are common. No task gets all rows of a line that stands in a large share of the documents."""
    count, total = common.select(F.count("*"), F.sum("#n")).first()
    if count <= BROADCAST_LINES:
        return lines.join(F.broadcast(common.select(*HASHES)), HASHES, "left_semi")
    often = F.col("#n") > total // BROADCAST_LINES  # fewer than BROADCAST_LINES lines can stand in so many documents
    hot = F.broadcast(common.where(often).select(*HASHES))
    return (lines.join(hot, HASHES, "left_semi")
            .unionByName(lines.join(hot, HASHES, "left_anti").join(common.where(~often).select(*HASHES), HASHES, "left_semi")))


def drop_common_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", least: int = 10, batches: int = 4) -> DataFrame:
    """Take lines that stand in at least ``least`` documents out of all documents.

    The text is replaced by the lines that stay. ``n_lines`` and ``n_dropped`` are added: lines before, and lines
    taken out. Documents are counted in ``batches`` parts by their key.
    """
    runs = LineRuns(least)
    for batch in range(batches):
        runs.add(docs.where(F.pmod(F.xxhash64(key), F.lit(batches)) == batch), text)
    return without_lines(docs, runs.common(), text, key)


def without_lines(docs: DataFrame, common: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Take the lines with the given hashes out of documents; see ``drop_common_lines``."""
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    row = [F.xxhash64(key, content).alias("#row"), F.xxhash64(content, key).alias("#other")]
    lines = docs.select(*row, F.posexplode(compared_lines(F.col(text))).alias("#at", "#line")).where("`#line` <> ''")
    found = _matches(lines.select("#row", "#other", "#at", *_hashed("#line")), common)
    # One bit for each line of a document, in words of 64 lines.
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("#at") % 64)
    words = found.groupBy("#row", "#other", F.floor(F.col("#at") / 64).cast("int").alias("#word")).agg(F.bit_or(bit).alias("#bits"))
    marks = words.groupBy("#row", "#other").agg(F.map_from_entries(F.collect_list(F.struct("#word", "#bits"))).alias("#map"),
                                                F.max("#word").alias("#last"))
    marks = marks.select("#row", "#other", F.transform(F.sequence(F.lit(0), "#last"), lambda word: F.coalesce(
        F.element_at("#map", word), F.lit(0).cast("long"))).alias("#marks"))
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text.lower(), "n_lines", "n_dropped")]
    split = F.split("#text", "\n")
    stays = F.filter(split, lambda _, at: F.coalesce(F.getbit(F.get("#marks", F.floor(at / 64).cast("int")), at % 64), F.lit(0)) == 0)
    kept = (docs.select(*others, content.alias("#text"), *row).join(marks, ["#row", "#other"], "left")
            .select(*others, F.size(split).cast("long").alias("n_lines"),
                    F.when(F.col("#marks").isNull(), split).otherwise(stays).alias("#kept")))
    return kept.select(*others, F.array_join("#kept", "\n").alias(text), "n_lines",
                       (F.col("n_lines") - F.size("#kept")).alias("n_dropped"))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take lines found in ten or more documents out of every document and report what is left of each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
