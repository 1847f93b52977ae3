"""Personal data: patterns, and terms that give a protected value away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form. Around them stand
words that may reveal the value even where it is removed, such as the owner's name. How strongly a term
reveals a value is measured over the whole corpus: the information that both share (pointwise mutual
information) as a part of the information in the value itself. A term that always stands beside one value
reaches 1; a common word stays near 0. Terms from ``disclosure`` on are treated like the value, wherever
they occur.

Few or repeated sightings prove nothing: a term must stand beside the value in ``support`` places whose wider
surroundings, some fifty words on either side, differ from each other. Exact and near copies of a text count as
one place, however many there are, so they neither turn their ordinary words into secrets nor outweigh other
texts. The nearest words may always be the same, as in a signature.

Terms travel as 64-bit hashes. Only words that hit a fixed-size bit table of candidates are counted in the
corpus; the count itself is exact for them.

Defined results: NULL counts as empty; a text without findings has counts of 0 and an empty list. Repeated
rows are judged alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aitlens.llm.columns import append, may_be_present, presence
from aitlens.llm.textbytes import RangeHash, blocks, lower_case, mix, text_bytes, word_shingles, word_spans
from aitlens.session import materialize

KINDS = ("email", "ip", "card", "phone", "term")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")
WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
#: Characters on either side of a value that count as its surroundings, and the size of their sketches.
AROUND, SLOTS, NOTHING = 300, 64, 0xFFFF


def _passes_luhn(digits: str) -> bool:
    values = [int(x) for x in reversed(digits)]
    return sum(values[::2] + [2 * x - 9 * (x > 4) for x in values[1::2]]) % 10 == 0


def find_patterns(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of e-mail, IP, card and phone numbers, ordered by kind and start."""
    found = []
    if "@" in text:
        free = 0
        for match in DOMAIN.finditer(text):
            start = free + len(text[free:match.start()].rstrip(MAILBOX))
            if start < match.start():
                found.append((0, start, match.end()))
                free = match.end()
            else:
                free = match.start() + 1
    for match in ADDRESS.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in match[0].split(".")):
            found.append((1, *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = NO_DIGIT.sub("", match[0])
            if 13 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((2, *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= len(NO_DIGIT.sub("", match[0])) <= 15:
                found.append((3, *match.span()))
    return found


def _hashes(terms: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(terms, pa.large_string()))
    return RangeHash(data).ranges(offsets[:-1], offsets[1:]).view(np.int64)


def _sketches(texts: list[str]) -> list[bytes]:
    """The least hash in each of ``SLOTS`` classes of a text's three-word shingles; similar texts agree in many."""
    out = []
    for first, end, data, offsets in blocks(pa.array(texts, pa.large_string())):
        hashes, starts = word_shingles(data, offsets, 3)
        hashes = mix(hashes)
        row = np.repeat(np.arange(end - first), np.diff(starts))
        least = np.full((end - first) * SLOTS, NOTHING, np.uint16)
        np.minimum.at(least, row * SLOTS + (hashes % np.uint64(SLOTS)).astype(np.int64), (hashes >> np.uint64(48)).astype(np.uint16))
        out += [x.tobytes() for x in least.reshape(-1, SLOTS)]
    return out


def _alike(one: bytes, other: bytes) -> bool:
    """Whether two sketches agree in a third of the classes that either text has shingles in."""
    a, b = np.frombuffer(one, np.uint16), np.frombuffer(other, np.uint16)
    filled = (a != NOTHING) | (b != NOTHING)
    return 3 * np.count_nonzero((a == b) & filled) >= np.count_nonzero(filled)


def _sightings(docs: DataFrame, reach: int) -> DataFrame:
    """Each protected value with the words within ``reach`` words of it and a sketch of its surroundings."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, terms)]).astype(np.int32)
            flat = pa.array(_hashes([x for near in terms for x in near]))
            return pa.RecordBatch.from_arrays([pa.array(_hashes(values)), pa.ListArray.from_arrays(pa.array(ends), flat),
                                               pa.array(_sketches(around), pa.binary())], ["value", "terms", "around"])

        values, terms, around = [], [], []
        for batch in batches:
            for text in batch.column("text").to_pylist():
                spans = sorted(x[1:] for x in find_patterns(text))
                for k, (start, end) in enumerate(spans):
                    left = text[max(spans[k - 1][1] if k else 0, start - 40 * reach):start]
                    right = text[end:min(spans[k + 1][0] if k + 1 < len(spans) else len(text), end + 40 * reach)]
                    values.append(text[start:end])
                    terms.append(WORD.findall(left.lower())[-reach:] + WORD.findall(right.lower())[:reach])
                    around.append(text[max(0, start - AROUND):end + AROUND])
                    if len(values) == 5000:
                        yield made()
                        values, terms, around = [], [], []
        if values:
            yield made()

    return docs.mapInArrow(look, "value long, terms array<long>, around binary")


def _well_supported(sightings: DataFrame, support: int) -> DataFrame:
    """The (value, term) that stand together in ``support`` surroundings of which no two are alike."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], list[bytes]] = {}
        for batch in batches:
            for value, term, around in zip(*[x.to_pylist() for x in batch.columns], strict=True):
                known = held.setdefault((value, term), [])
                if len(known) < support and not any(_alike(around, x) for x in known):
                    known.append(around)
        rows = [(*pair, x) for pair, known in held.items() for x in known]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in rows], kind) for k, kind in enumerate(
            (pa.int64(), pa.int64(), pa.binary()))], ["value", "term", "around"])

    # Each task hands on a few surroundings of a pair, so a frequent pair is not gathered in one task.
    columns = ["value", "term", "around"]
    few = sightings.select(*columns).sortWithinPartitions(*columns).mapInArrow(keep, "value long, term long, around binary")
    last = few.repartition("value", "term").sortWithinPartitions(*columns).mapInArrow(keep, few.schema)
    return last.groupBy("value", "term").count().where(F.col("count") >= support).select("value", "term")


SPANS = "array<struct<kind:int,start:int,end:int>>"


def _words(column: pa.Array, table: Broadcast) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, bytes and offsets of each block of texts, with the hashes, starts and ends of words that may be in the table."""
    for first, _, data, offsets in blocks(lower_case(column)):
        starts, ends = word_spans(data)
        terms = RangeHash(data).ranges(starts, ends).view(np.int64)
        hit = np.flatnonzero(may_be_present(table, terms))
        yield first, data, offsets, terms[hit], starts[hit], ends[hit]


def _word_counts(texts: DataFrame, table: Broadcast) -> DataFrame:
    """(term, often): how often the words that may be in the table occur. Their places are not kept."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if table.value.any() else ():
            for _, _, _, terms, _, _ in _words(batch.column("text"), table):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(terms, return_counts=True)], ["term", "often"])

    return texts.select("text").mapInArrow(count, "term long, often long").groupBy("term").agg(F.sum("often").alias("often"))


def _places(texts: DataFrame, table: Broadcast) -> DataFrame:
    """(text_id, term, start, end) of every word that may be in the table."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if table.value.any() else ():
            for first, data, offsets, terms, starts, ends in _words(batch.column("text"), table):
                place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                rows = np.searchsorted(offsets, starts, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column("text_id").take(pa.array(first + rows)), pa.array(terms),
                    pa.array((place[starts] - place[offsets[rows]]).astype(np.int32)),
                    pa.array((place[ends] - place[offsets[rows]]).astype(np.int32))],
                    ["text_id", "term", "start", "end"])

    return texts.mapInArrow(find, "text_id long, term long, start int, end int")


def _telling_terms(texts: DataFrame, reach: int, support: int, disclosure: float) -> DataFrame:
    """(text_id, terms): where terms that give a value away stand, for the texts that hold any."""
    sightings = materialize(_sightings(texts.select("text"), reach))
    each = sightings.select("value", F.explode("terms").alias("term"), "around")
    seen = materialize(each.groupBy("value", "term", F.xxhash64("around").alias("place")).count().groupBy("value", "term")
                       .agg(F.sum("count").alias("together"), F.count("*").alias("places")))
    candidates = seen.where(F.col("places") >= support)
    often = _word_counts(texts, presence(candidates.select("term")))
    values = seen.groupBy("value").agg(F.max("together").alias("sightings"))
    information = -F.log(F.least(F.lit(0.5), F.col("sightings") / F.lit(max(texts.count(), 1))))
    shared_part = 1 + F.log(F.least(F.lit(1.0), F.col("together") / F.col("often"))) / information
    telling = materialize(candidates.join(often, "term").join(values, "value").where(shared_part >= disclosure)
                          .select("value", "term"))
    telling = materialize(_well_supported(each.join(telling, ["value", "term"]), support).select("term").distinct())
    words = _places(texts, presence(telling))
    return (words.join(telling, "term").select("text_id", "start", "end").distinct().groupBy("text_id")
            .agg(F.sort_array(F.collect_list(F.struct(F.lit(4).alias("kind"), "start", "end"))).alias("terms")))


def find_personal_data(docs: DataFrame, text: str = "text", reach: int = 5, support: int = 3,
                       disclosure: float = 0.95, keep_text: bool = True) -> DataFrame:
    """Add ``found``, the list of (kind, start, end) of personal data, ordered by kind and start.

    ``kind`` is a position in ``KINDS``; starts and ends count characters. Words within ``reach`` words of a
    protected value are checked as terms. Without ``keep_text`` the text column goes, and no text is shuffled.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    terms = _telling_terms(docs.select(F.xxhash64(content).alias("text_id"), content.alias("text")),
                           reach, support, disclosure)

    def start():
        item = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
        return lambda column: {"found": pa.array(
            [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_patterns(t or "")]
             for t in column.to_pylist()], pa.list_(item))}

    judged = append(docs.withColumn("#id", F.xxhash64(content)), text, f"found {SPANS}", start, keep_text)
    return (judged.join(terms.select(F.col("text_id").alias("#id"), F.col("terms").alias("#terms")), "#id", "left")
            .withColumn("found", F.concat("found", F.coalesce("#terms", F.array().cast(SPANS)))).drop("#id", "#terms"))


def sanitise(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Replace personal data in the text by the name of its kind, such as ``[email]``; all rows stay.

    Overlapping findings become one replacement, named after the one that starts first.
    """
    def start():
        def compute(batch: pa.Array) -> dict[str, object]:
            out = []
            for row in batch.to_pylist():
                value, end, kept = row["text"], 0, []
                for span in sorted(row["found"], key=lambda x: (x["start"], -x["end"])) if value else ():
                    if span["start"] >= end:
                        kept += [value[end:span["start"]], f"[{KINDS[span['kind']]}]"]
                    end = max(end, span["end"])
                out.append(value if not value else "".join([*kept, value[end:]]))
            return {text: pa.array(out, pa.string())}
        return compute

    own = {c: f"#{c}" for c in docs.columns if c.lower() == "found"}
    found = find_personal_data(docs.withColumnsRenamed(own), text, **options)
    both = found.withColumn("#both", F.struct(F.col(text).alias("text"), "found")).drop("found")
    return append(both, "#both", f"`{text}` string", start).select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and list the personal data of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, keep_text=False)
    names = F.array(*[F.lit(x) for x in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", names[x["kind"]], x["start"], x["end"])), ",")
    count = lambda k: F.size(F.filter("found", lambda x: x["kind"] == k)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{KINDS[k]}") for k in range(5)],
                        F.sha2(listed(F.filter("found", lambda x: x["kind"] < 4)), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
