"""Repeated passages: every byte covered by a long string that also starts somewhere else goes.

The corpus is treated like a suffix array that is refined only where something can repeat:

1. Initial buckets. Every window of ``LENGTH`` bytes names one anchor, the string of ``GRAM`` bytes in it with
   the least hash. Equal windows have equal anchors, so only anchors are sorted, about one in fifty bytes.
   Consecutive windows with the same anchor form a run. Runs are sorted by anchor and by the bytes that all
   their windows cover. In sorted order, equal neighbours make a bucket; runs that are alone with their anchor
   are finished, and runs that equal a neighbour as a whole are repeats as a whole.
2. Refinement. Runs that share an anchor but differ elsewhere are sorted again, by the identifiers of their
   single windows, that is, by what follows at later offsets. Neighbours again decide.

Sorting is Spark's distributed sort, and rows are only compared with their neighbours: a passage that stands
in a third of all documents is spread over as many tasks as it needs. Strings are identified by 64-bit hashes.

Defined results: NULL counts as empty; texts shorter than ``LENGTH`` bytes lose nothing; repeated rows lose
everything if they are long enough. Matches never cross texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aitlens.llm.textbytes import RangeHash, blocks
from aitlens.session import materialize

LENGTH, GRAM = 200, 100
#: Texts are scanned in stretches of up to so many bytes.
STRETCH = 1 << 22
PLACE_BITS = np.uint64(24)


def _stretches(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, offset within its text, bytes, offsets); long texts come in overlapping stretches."""
    for first, _, data, offsets in blocks(column):
        for start in range(0, max(1, len(data) - LENGTH + 1), STRETCH):
            part = data[start:start + STRETCH + LENGTH - 1]
            yield first, start, part, offsets if len(offsets) > 2 else np.array([0, len(part)])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each ``width`` consecutive ones."""
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(values.dtype).max)]).reshape(-1, width)
    from_left = np.minimum.accumulate(padded, axis=1).ravel()
    from_right = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:len(values) - width + 1], from_left[width - 1:len(values)])


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first window, number of windows, anchor and content of every run of windows with one anchor."""
    windows = len(data) - LENGTH + 1
    if windows <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = RangeHash(data)
    grams = hashes.grams(GRAM)
    keyed = grams >> PLACE_BITS << PLACE_BITS | np.arange(len(grams), dtype=np.uint64)
    anchor = (_sliding_minimum(keyed, LENGTH - GRAM + 1) & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    crossing = np.zeros(len(data) + 1, np.int32)
    np.add.at(crossing, np.maximum(offsets[:-1], offsets[1:] - LENGTH + 1), 1)
    np.add.at(crossing, offsets[1:], -1)
    inside = np.cumsum(crossing)[:windows] == 0
    changes = np.flatnonzero((anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])) + 1
    start, end = np.concatenate([[0], changes]), np.concatenate([changes, [windows]])
    start, end = start[inside[start]], end[inside[start]]
    place = anchor[start]
    content = hashes.ranges(start, end - 1 + LENGTH) ^ (place - start).astype(np.uint64)
    row = np.searchsorted(offsets, start, "right") - 1
    return row, start - offsets[row], end - start, grams[place].view(np.int64), content.view(np.int64)


def _with_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bool, bool]]:
    """Sorted rows with the row before and the row after them; the flags tell whether these two exist."""
    before = held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if len(rows) > 1:
            yield rows if before is None else pa.concat_tables([before, rows]), before is not None, True
            before = rows.slice(len(rows) - 2, 1)
        held = rows.slice(len(rows) - 1)
    if held is not None:
        yield held if before is None else pa.concat_tables([before, held]), before is not None, False


def _equal(table: pa.Table, column: str, before: bool, after: bool) -> tuple[np.ndarray, np.ndarray]:
    """Whether each row equals the one before and the one after; False at the ends of a task's range."""
    values = table.column(column).to_numpy()
    same = np.concatenate([[False], values[1:] == values[:-1], [False]])
    rows = slice(int(before), len(values) - int(after))
    return same[:-1][rows], same[1:][rows]


def _marked_runs(texts: DataFrame) -> DataFrame:
    """Runs that repeat (``whole``) or share their anchor with different runs (``open``)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, base, data, offsets in _stretches(batch.column("text")):
                row, start, size, anchor, content = anchored_runs(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(first + row)), pa.array(start + base),
                                                  pa.array(size.astype(np.int32)), pa.array(anchor), pa.array(content)],
                                                 ["row", "start", "size", "anchor", "content"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, before, after in _with_neighbours(batches):
            anchor, content = (_equal(table, x, before, after) for x in ("anchor", "content"))
            whole = content[0] & anchor[0] | content[1] & anchor[1]
            opened = anchor[0] & ~content[0] | anchor[1] & ~content[1]
            # What lies beyond the range of this task is unknown, so its outermost rows stay open.
            opened[0] |= not before
            opened[-1] |= not after
            rows = table.slice(int(before), len(whole))
            keep = np.flatnonzero(whole | opened)
            yield pa.RecordBatch.from_arrays([*[rows.column(x).combine_chunks().take(pa.array(keep)) for x in ("row", "start", "size")],
                                              pa.array(whole[keep]), pa.array(opened[keep])],
                                             ["row", "start", "size", "whole", "open"])

    runs = texts.mapInArrow(scan, "row long, start long, size int, anchor long, content long")
    ordered = runs.repartitionByRange("anchor", "content", "row", "start").sortWithinPartitions("anchor", "content")
    return materialize(ordered.mapInArrow(mark, "row long, start long, size int, whole boolean, open boolean"))


def _repeated_windows(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """(row, start) of the single windows of open runs that also stand elsewhere."""
    lists = runs.where("open").groupBy("row").agg(F.collect_list(F.struct("start", "size")).alias("runs"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                runs_here = batch.column("runs").slice(k, 1).flatten()
                start, size = (runs_here.field(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in (0, 1))
                ends = np.cumsum(size)
                places = np.unique(np.repeat(start - ends + size, size) + np.arange(ends[-1]))
                for _, base, data, _ in _stretches(batch.column("text").slice(k, 1)):
                    own = places[(places >= base) & (places < min(base + STRETCH, base + len(data) - LENGTH + 1))]
                    hashes = RangeHash(data).ranges(own - base, own - base + LENGTH).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.full(len(own), batch.column("row")[k].as_py())),
                                                      pa.array(own)], ["window", "row", "start"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, before, after in _with_neighbours(batches):
            same = np.logical_or(*_equal(table, "window", before, after))
            edge = np.zeros(len(same), bool)
            edge[0] |= not before
            edge[-1] |= not after
            keep = pa.array(np.flatnonzero(same | edge))
            rows = table.slice(int(before), len(same))
            yield pa.RecordBatch.from_arrays([*[rows.column(x).combine_chunks().take(keep) for x in ("window", "row", "start")],
                                              pa.array(same).take(keep), pa.array(edge).take(keep)],
                                             ["window", "row", "start", "same", "edge"])

    schema = "window long, row long, start long"
    windows = texts.join(lists, "row").mapInArrow(spell, schema)
    ordered = windows.repartitionByRange("window", "row", "start").sortWithinPartitions("window")
    marked = materialize(ordered.mapInArrow(mark, f"{schema}, same boolean, edge boolean"))
    # The outermost windows of each task's range may have their equals in the next one.
    edges = marked.where("edge").groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    across = marked.where("edge and not same").join(edges, "window", "left_semi")
    return marked.where("same").select("row", "start").unionByName(across.select("row", "start"))


def _covered(runs: DataFrame, windows: DataFrame) -> DataFrame:
    """(row, #runs) of all that repeats. Copies of a text share its row, and each run is listed once for all of them."""
    whole = runs.where("whole").select("row", "start", "size").distinct()
    return (whole.unionByName(windows.select("row", "start", F.lit(1).alias("size"))).groupBy("row")
            .agg(F.collect_list(F.struct("start", "size")).alias("#runs")))


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``removed`` (their starts and ends) and ``kept``.

    ``kept`` holds the remaining bytes; where a removed run cuts a character, they are no valid text there.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    number = F.xxhash64(content)
    texts = docs.select(number.alias("row"), content.alias("text"))
    runs = _marked_runs(texts)
    single = texts.where(F.octet_length("text") >= LENGTH).dropDuplicates(["row"])
    covered = _covered(runs, _repeated_windows(single, runs))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for value, found in zip(batch.column("#text"), batch.column("#runs"), strict=True):
                data = np.frombuffer(value.as_buffer() if value.as_py() else b"", np.uint8)
                change = np.zeros(len(data) + 1, np.int32)
                if found.is_valid:
                    start, size = (found.values.field(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in (0, 1))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + size - 1 + LENGTH, -1)
                gone = np.cumsum(change)[:-1] > 0
                ends = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                made.append((len(data), int(gone.sum()), len(ends) // 2, ends, data[~gone].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *[pa.array([x[k] for x in made], kind) for k, kind in enumerate(kinds)]],
                                             [*batch.schema.names[:-2], *NEW])

    others = [c for c in docs.columns if c.lower() not in NEW]
    joined = (docs.select(*others, content.alias("#text"), number.alias("#row")).join(covered.withColumnRenamed("row", "#row"), "#row", "left")
              .select(*others, "#text", "#runs"))
    schema = ", ".join(f"`{c}` {kind}" for c, kind in docs.select(*others).dtypes)
    return joined.mapInArrow(cut, f"{schema}, n_bytes long, n_removed long, n_spans long, removed array<long>, kept binary")


NEW = ("n_bytes", "n_removed", "n_spans", "removed", "kept")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages from every document and report what is left of each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
