"""Phrases: pairs and triples of words that occur together far more often than apart.

Counting every pair and triple of a corpus takes a suffix tree cut off at three words. It is built in parts, as
ERA builds suffix trees on disk:

1. Vertical partitioning. Words are counted first. A word that begins up to ``BUDGET`` suffixes is a prefix, a more
   frequent one is extended by its next word, and a frequent pair by the word after it. Prefixes are dealt into
   groups that hold about ``BUDGET`` suffixes each.
2. Subtrees. Every word sends the three words that start there to the group of its prefix; suffixes end before a word
   that is too rare for any phrase. A group sorts its suffixes: equal ones are one leaf, and the leaves below a pair
   add up to the pair's count. Groups know nothing of each other.
3. Phrases are weighed by how often their two parts occur, and give way to longer ones that mostly explain them.

Words are told apart by 64-bit hashes of language and spelling. No task holds more than one group.

Defined results: a NULL text is empty, a NULL language is ``und``. Phrases cross neither punctuation nor the ends
of lines and texts. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aitlens.llm.columns import may_be_present, pieces, presence, rows_per_batch
from aitlens.llm.textbytes import LOWER, RangeHash, mix, text_bytes
from aitlens.session import materialize

#: Suffixes that one group should hold, and words that a task counts at a time.
BUDGET, WORDS_AT_ONCE = 500_000, 500_000
#: Rows that Python gets at a time: texts, or packed suffixes of up to some hundred kilobytes each.
ROWS = 200
#: Texts are read in stretches of about so many bytes.
STRETCH = 1 << 20
ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[[*b".,;:!?", *range(10, 14)]] = True
ENDS_WORD = ENDS_PIECE.copy()
ENDS_WORD[[32, 9]] = True


class Words:
    """The words of some texts of one language: hash, place in ``data``, and whether the next one follows on."""

    def __init__(self, data: np.ndarray, language: int):
        self.data = LOWER[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~ENDS_WORD[self.data]
        self.start = np.flatnonzero(inside[1:-1] & ~inside[:-2])
        self.end = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
        self.hash = mix(RangeHash(self.data).ranges(self.start, self.end) + np.uint64(language)) | np.uint64(1)
        cuts = np.cumsum(ENDS_PIECE[self.data], dtype=np.int32)
        self.joined = np.append(cuts[self.start[1:]] == cuts[self.end[:-1] - 1], False)

    def spelled(self, which: np.ndarray) -> pa.Array:
        """The words at some positions as strings."""
        size = self.end[which] - self.start[which]
        offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
        letters = self.data[np.repeat(self.start[which] - offsets[:-1], size) + np.arange(offsets[-1])]
        return pa.StringArray.from_buffers(len(which), pa.py_buffer(offsets), pa.py_buffer(letters))


def words_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of all texts, a stretch at a time; stretches end between pieces."""
    for whole in batches:
        for batch in pieces(whole, "text", STRETCH):
            languages = batch.column("lang").dictionary_encode()
            for code, language in enumerate(languages.dictionary.to_pylist()):
                texts = batch.column("text").filter(pa.array(languages.indices.to_numpy() == code))
                data, offsets = text_bytes(texts)
                data = np.insert(data, offsets[1:], 10)
                seed = int(RangeHash(np.frombuffer(f"{language}".encode() + b"\n", np.uint8)).grams(len(language.encode()) + 1)[0])
                start = 0
                while start < len(data):
                    ends = ENDS_PIECE[data[start + STRETCH:]]
                    end = start + STRETCH + int(ends.argmax()) + 1 if ends.any() else len(data)
                    words = Words(data[start:end], seed)
                    if len(words.start):
                        yield language, words
                    start = end


def count_words(texts: DataFrame, least: int) -> DataFrame:
    """(w, lang, word, n) of words that occur ``least`` times; the row without a word holds a language's total."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words in words_by_language(batches):
            found, first, n = np.unique(words.hash, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found.view(np.int64), 0)), pa.array([language] * (len(found) + 1)),
                 pa.concat_arrays([words.spelled(first), pa.nulls(1, pa.string())]), pa.array(np.append(n, n.sum()).astype(np.int64))],
                ["w", "lang", "word", "n"])

    counts = texts.mapInArrow(count, "w long, lang string, word string, n long").groupBy("w", "lang", "word").agg(F.sum("n").alias("n"))
    return materialize(counts.where(F.col("word").isNull() | (F.col("n") >= least)))


def suffixes(batches: Iterator[pa.RecordBatch], frequent: Broadcast) -> Iterator[np.ndarray]:
    """Distinct suffixes of up to three words, in four rows: the words, 0 where there is none, and the count."""
    def distinct(parts: list[np.ndarray]) -> np.ndarray:
        return summed(np.concatenate([np.concatenate(parts, axis=1), np.ones((1, held), np.uint64)]))

    parts, held = [], 0
    for _, words in words_by_language(batches):
        use = may_be_present(frequent, words.hash.view(np.int64))
        follows = words.joined & use & np.append(use[1:], False)
        second = np.append(words.hash[1:], np.uint64(0))
        third = np.where(np.append(follows[1:], False), np.append(second[1:], np.uint64(0)), np.uint64(0))
        parts.append(np.stack([words.hash, second, third])[:, follows])
        held += parts[-1].shape[1]
        if held >= WORDS_AT_ONCE:
            yield distinct(parts)
            parts, held = [], 0
    if held:
        yield distinct(parts)


def summed(rows: np.ndarray) -> np.ndarray:
    """Sort suffixes and add up the counts of equal ones: the leaves of a subtree, from left to right."""
    rows = rows[:, np.lexsort(rows[2::-1])]
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)
    starts = np.flatnonzero(new)
    return np.concatenate([rows[:3, starts], np.add.reduceat(rows[3], starts)[None]]) if len(starts) else rows


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is among some sorted ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def pair_code(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(3) + mix(second))


def _frequent_pairs(texts: DataFrame, frequent: Broadcast, long_words: np.ndarray, total: int) -> np.ndarray:
    """Codes of pairs that begin more than ``BUDGET`` suffixes; their first word does too.

    A pair counts only where it makes up its share of the limit, so few rows leave each task.
    """
    share = max(1, BUDGET * WORDS_AT_ONCE // (4 * total))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in suffixes(batches, frequent):
            rows = rows[:, among(rows[0], long_words)]
            code, place = np.unique(pair_code(rows[0], rows[1]), return_inverse=True)
            n = np.bincount(place, rows[3], len(code)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(code[n >= share].view(np.int64)), pa.array(n[n >= share])], ["code", "n"])

    counts = texts.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    return np.sort(counts.where(F.col("n") > BUDGET // 2).select("code").toArrow().column(0).to_numpy().view(np.uint64))


def count_phrases(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """(w1, w2, w3, n) of pairs (w3 is 0) and triples that occur ``least`` times, from subtrees built per group."""
    context = texts.sparkSession.sparkContext
    frequent = presence(words.where("word is not null").select("w"))
    total = words.where("word is null").agg(F.sum("n")).first()[0] or 1
    long_words = np.sort(words.where(F.col("word").isNotNull() & (F.col("n") > BUDGET)).select("w").toArrow().column(0).to_numpy().view(np.uint64))
    long_pairs = _frequent_pairs(texts, frequent, long_words, total) if len(long_words) else long_words
    extended, groups = context.broadcast((long_words, long_pairs)), -(-total // BUDGET)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in suffixes(batches, frequent):
            pair = pair_code(rows[0], rows[1])
            prefix = np.where(among(rows[0], extended.value[0]), pair, rows[0])
            prefix = np.where(among(pair, extended.value[1]), pair_code(pair, rows[2]), prefix)
            group = (mix(prefix) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order])) + 1
            parts = [np.ascontiguousarray(x) for x in np.split(rows[:, order], cuts, axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(group[order][[0, *cuts]]), pa.array([x.tobytes() for x in parts], pa.binary())],
                                             ["group", "suffixes"])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(parts: list[np.ndarray]) -> pa.RecordBatch:
            leaves = summed(np.concatenate(parts, axis=1))
            new = np.ones(leaves.shape[1], bool)
            new[1:] = (leaves[:2, 1:] != leaves[:2, :-1]).any(axis=0)
            starts = np.flatnonzero(new)
            pairs = np.stack([*leaves[:2, starts], np.zeros(len(starts), np.uint64), np.add.reduceat(leaves[3], starts)])
            # The leaves of an extended pair lie in several groups, so its parts are added up later.
            pairs = pairs[:, (pairs[3] >= least) | among(pair_code(pairs[0], pairs[1]), extended.value[1])]
            found = np.concatenate([pairs, leaves[:, (leaves[2] > 0) & (leaves[3] >= least)]], axis=1).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["w1", "w2", "w3", "n"])

        parts, current = [], None
        for batch in batches:
            for group, rows in zip(batch.column("group").to_pylist(), batch.column("suffixes"), strict=True):
                if parts and group != current:
                    yield read(parts)
                    parts = []
                current = group
                parts.append(np.frombuffer(rows.as_buffer(), np.uint64).reshape(4, -1))
        if parts:
            yield read(parts)
        parts.clear()
        pa.default_memory_pool().release_unused()

    dealt = texts.mapInArrow(deal, "group long, suffixes binary").repartition("group").sortWithinPartitions("group")
    counts = dealt.mapInArrow(grow, "w1 long, w2 long, w3 long, n long").groupBy("w1", "w2", "w3").agg(F.sum("n").alias("n"))
    return materialize(counts.where(F.col("n") >= least))


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", least: int = 10, top: int = 2000,
                 percent: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase occurs ``a`` times, at least ``least``. Cut in two, its parts occur ``l`` and ``r`` times; its score is a
    million times a * a / (l * r) at the cut where that is lowest. Phrases of which ``percent`` in a hundred
    occurrences lie within one longer phrase are left out. ``n`` counts all words of the language.
    """
    texts = docs.select(F.col(text).cast("string").alias("text"), F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("lang"))
    with rows_per_batch(docs.sparkSession, ROWS):
        words = count_words(texts, least)
        counts = count_phrases(texts, words, least)
    word = lambda k: words.where("word is not null").select(F.col("w").alias(f"w{k}"), F.col("n").alias(f"n{k}"), F.col("word").alias(f"word{k}"),
                                                            *(["lang"] if k == 1 else []))
    pair = lambda a, b: counts.where("w3 = 0").select(F.col("w1").alias(f"w{a}"), F.col("w2").alias(f"w{b}"), F.col("n").alias(f"n{a}{b}"))
    triples = counts.where("w3 <> 0").join(pair(1, 2), ["w1", "w2"]).join(pair(2, 3), ["w2", "w3"])
    inside = triples.select(F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("part"), "n")
    longer = inside.groupBy("part.w1", "part.w2").agg(F.max("n").alias("longer"))
    pairs = (counts.where("w3 = 0").join(longer, ["w1", "w2"], "left")
             .where(F.coalesce(F.col("longer") * 100 < F.col("n") * percent, F.lit(True))).drop("longer"))
    whole = (pairs.unionByName(triples, allowMissingColumns=True).withColumnRenamed("n", "a")
             .join(word(1), "w1").join(word(2), "w2").join(word(3), "w3", "left"))
    exact = lambda x: x.cast("decimal(15,0)")

    def cut(place: int, left: str, right: str):
        parts = exact(F.col(left)) * exact(F.col(right))
        score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * exact(F.col("a")) * exact(F.col("a")), parts)
        return F.struct(score.alias("score"), F.lit(place).alias("place"), F.col(left).alias("l"), F.col(right).alias("r"))

    best = F.when(F.col("w3") == 0, cut(1, "n1", "n2")).otherwise(F.least(cut(1, "n1", "n23"), cut(2, "n12", "n3")))
    weighed = whole.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", best.alias("best"))
    # The best of each of some parts first, so that no task gets all phrases of a language.
    order = [F.desc("best.score"), F.desc("a"), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(32))
    few = (weighed.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
           .where(F.col("rank") <= top).drop("part", "rank"))
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = words.where("word is null").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n",
                                              "best.score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet").select("text", "lang"))
