"""Language identification by prediction by partial matching (PPM).

Every language gets a context tree over bytes: how often each byte followed the last three, two, one and
zero bytes. The tree prices a text exactly: a byte seen in the longest known context costs its share there;
otherwise an escape is paid and the next shorter context decides, down to 8 bits for a byte never seen. The
statistics are frozen after training, so the code length of a text depends on nothing but the text. The
language with the shortest code wins.

Training uses about ``sample`` texts of every language, chosen by a hash of the key; only the counts of
their four-byte strings reach Spark's driver. Scoring walks all trees at once with table lookups on whole
columns.

Defined results: a NULL text or one without letters is ``und`` with score 0; ties go to the language first
in alphabetical order; without any labelled text everything is ``und``. Repeated rows score alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aitlens.llm.columns import append, fold, sampled
from aitlens.llm.textbytes import blocks

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: A text starts after this many line breaks, so that its first bytes have contexts too.
LEAD = np.full(3, 10, np.uint8)


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes with a lead before every text, and the new offsets (each text includes its lead)."""
    shifted = offsets + 3 * np.arange(len(offsets))
    out = np.full(len(data) + 3 * (len(offsets) - 1), 10, np.uint8)
    where = np.ones(len(out), bool)
    where[(shifted[:-1, None] + np.arange(3)).ravel()] = False
    out[where] = data
    return out, shifted


def _gram_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct four-byte strings of some texts, as integers, and how often each occurs."""
    data, offsets = _windows(data, offsets)
    wide = data.astype(np.uint32)
    grams = wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]
    own = np.ones(len(data), bool)
    own[(offsets[:-1, None] + np.arange(3)).ravel()] = False
    return np.unique(grams[own[3:]], return_counts=True)


@dataclass
class ContextTrees:
    """Frozen trees of several languages, merged into shared lookup tables.

    ``ids[k]`` maps (number of the k-byte string before, next byte) to the number of the (k+1)-byte string,
    0 if no language has it. ``bits[k]`` holds the full price of the last byte of that string per language,
    ``escapes[k]`` the price of leaving the k-byte context.
    """

    languages: list[str]
    ids: list[np.ndarray]
    bits: list[np.ndarray]
    escapes: list[np.ndarray]

    @classmethod
    def fit(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> ContextTrees:
        """Build the trees from each language's four-byte strings and their counts."""
        languages = sorted(counts)
        ids, bits, escapes = [], [], []
        known = np.zeros(1, np.int64)
        shorter = None
        for order in range(4):
            mask = (1 << 8 * (order + 1)) - 1
            tables = {x: np.unique(counts[x][0].astype(np.int64) & mask, return_inverse=True) for x in languages}
            # Every part of a four-byte string counts, so that each context has a number as well.
            parts = [counts[x][0].astype(np.int64) >> 8 * k & mask for x in languages for k in range(4 - order)]
            strings = np.unique(np.concatenate([known[:0], *parts]))
            context = strings >> 8
            before = np.searchsorted(known, context) + (order > 0)
            table = np.zeros((len(known) + (order > 0), 256), np.int32)
            table[before, strings & 255] = np.arange(1, len(strings) + 1)
            price = np.zeros((len(strings) + 1, len(languages)), np.float32)
            leave = np.zeros((len(table), len(languages)), np.float32)
            suffix = np.searchsorted(shorter[0], strings & (mask >> 8)) + 1 if order else None
            for k, x in enumerate(languages):
                own, inverse = tables[x]
                seen = np.zeros(len(strings))
                seen[np.searchsorted(strings, own)] = np.bincount(inverse, counts[x][1])
                total = np.bincount(before, seen, len(table))
                distinct = np.bincount(before, seen > 0, len(table))
                used = total > 0
                leave[used, k] = np.log2((total[used] + distinct[used]) / distinct[used])
                below = shorter[1][suffix, k] if order else np.full(len(strings), 8.0)
                price[1:, k] = np.where(seen > 0, np.log2(np.maximum((total + distinct)[before], 1) / np.maximum(seen, 1)),
                                        leave[before, k] + below)
            ids.append(table)
            bits.append(price)
            escapes.append(leave)
            known = strings
            shorter = (strings, price)
        return cls(languages, ids, bits, escapes)

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray, most: int = 1 << 18) -> np.ndarray:
        """Bits that each language's tree needs for each text: one row per text, one column per language.

        The bytes are priced in stretches of ``most``, so that memory does not grow with the length of a text.
        """
        data, offsets = _windows(data, offsets)
        bits = np.zeros((len(offsets) - 1, len(self.languages)))
        lead = np.zeros(len(data), bool)
        lead[(offsets[:-1, None] + np.arange(3)).ravel()] = True
        for start in range(0, len(data), most):
            end, before = min(start + most, len(data)), min(start, 3)
            price = self._prices(data[start - before:end])[before:]
            price[lead[start:end]] = 0
            first, last = np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, end)
            cuts = np.maximum(offsets[first:last], start) - start
            bits[first:last] += np.add.reduceat(price, cuts, axis=0, dtype=np.float64)
        return bits

    def _prices(self, data: np.ndarray) -> np.ndarray:
        """Bits for each byte and language; right from the fourth byte on, when all contexts are known."""
        level = [self.ids[0][0][data]]
        for order in (1, 2, 3):
            previous = np.zeros(len(data), np.int32)
            previous[1:] = level[-1][:-1]
            level.append(self.ids[order].ravel()[previous.astype(np.int64) * 256 + data])
        price = self.bits[3][level[3]]
        missing = np.flatnonzero(level[3] == 0)
        for order in (3, 2, 1):
            missing = missing[missing >= order]
            price[missing] += self.escapes[order][level[order - 1][missing - 1]]
            found = level[order - 1][missing] > 0
            price[missing[found]] += self.bits[order - 1][level[order - 1][missing[found]]]
            missing = missing[~found]
        price[missing] += self.escapes[0][0] + 8
        return price


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
          sample: int = 3000) -> ContextTrees:
    """Fit the trees on about ``sample`` texts of each language; rows without language or text don't count."""
    labelled = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(language).count().collect()}
    if not sizes:
        return ContextTrees.fit({})
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / n))])
    chosen = labelled.where(sampled(key, shares[F.col(language)])).select(F.col(language).alias("language"),
                                                                          F.col(text).alias("text"))

    def count(batches):
        for batch in batches:
            for start, end, data, offsets in blocks(batch.column("text")):
                names = np.array(batch.column("language").slice(start, end - start).to_pylist(), object)
                for name in set(names):
                    rows = np.flatnonzero(names == name)
                    own = np.concatenate([data[offsets[r]:offsets[r + 1]] for r in rows])
                    ends = np.concatenate([[0], np.cumsum(np.diff(offsets)[rows])])
                    grams, n = _gram_counts(own, ends)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams)), pa.array(grams.astype(np.int64)),
                                                      pa.array(n)], ["language", "gram", "n"])

    table = (chosen.mapInArrow(count, "language string, gram long, n long")
             .groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow())
    names = table.column("language").to_numpy()
    grams, n = table.column("gram").to_numpy(), table.column("n").to_numpy()
    counts = {}
    for name in set(names):
        order = np.flatnonzero(names == name)
        order = order[np.argsort(grams[order])]
        counts[name] = (grams[order], n[order])
    return ContextTrees.fit(counts)


def identify(docs: DataFrame, trees: ContextTrees, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and ``bits_per_byte`` to every row.

    ``score`` is the language's share of probability when all languages are equally likely beforehand.
    ``bits_per_byte`` is the price of the text in that language: 8 or more means that the tree predicts the
    text no better than chance, as for a language it never saw. It is NULL for ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def start():
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)

        def compute(column: pa.Array) -> dict[str, object]:
            best = np.full(len(column), len(names) - 1)
            score, rate = np.zeros(len(column)), np.full(len(column), np.nan)
            lettered = np.array([x is not None and LETTER.search(x) is not None for x in column.to_pylist()], bool)
            for first, end, data, offsets in blocks(column) if model.languages else ():
                bits = model.code_lengths(data, offsets)
                own = np.argmin(bits, axis=1)
                least = bits[np.arange(len(own)), own]
                rows = np.flatnonzero(lettered[first:end])
                best[first + rows] = own[rows]
                odds = np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
                score[first + rows] = 1 / odds[rows]
                rate[first + rows] = least[rows] / np.diff(offsets)[rows]
            return {"lang_pred": pa.array(names[best], pa.string()), "score": score,
                    "bits_per_byte": pa.array(rate, mask=np.isnan(rate))}

        return compute

    return append(docs, text, "lang_pred string, score double, bits_per_byte double", start, keep_text)


def recognised(docs: DataFrame, trees: ContextTrees, text: str = "text", most_bits: float = 10.0) -> DataFrame:
    """The rows whose text is in one of the languages, with their columns unchanged.

    Rows go when the text has no letters, or when even the best tree needs more than ``most_bits`` bits for a
    byte. Plain storage takes 8; a few rare bytes, such as a key within a short text, may cost a little more.
    """
    others = [c for c in docs.columns if c != text]
    judged = identify(docs.select(F.struct(*others).alias("#row"), text), trees, text)
    return judged.where(F.col("bits_per_byte") <= most_bits).select(
        *[F.col(text) if c == text else F.col("#row")[c].alias(c) for c in docs.columns])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of them, held out, takes no part in training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", fold("doc_id", 4) == 2)
    trees = train(docs.where("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), trees, keep_text=False)
