"""Applying a function on whole Arrow columns of text to a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Rows that Spark hands to Python at a time. Its own default suits numbers: so many texts fill tens of megabytes.
TEXTS_PER_BATCH = 1000
ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand up to ``rows`` rows at a time to Python in the jobs that run within this context."""
    before = spark.conf.get(ROWS_PER_BATCH)
    spark.conf.set(ROWS_PER_BATCH, rows)
    try:
        yield
    finally:
        spark.conf.set(ROWS_PER_BATCH, before)


def fold(key: str, parts: int):
    """Deal rows into ``parts`` folds by the CRC-32 of the key written as text; NULL goes to fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts, F.lit(0))


def sampled(key: str, share):
    """True for about ``share`` of all rows, chosen by a hash of the key, the same ones on every run."""
    return F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < share * F.lit(float(1 << 30))


def append(docs: DataFrame, column: str, results: str,
           start: Callable[[], Callable[[pa.Array], dict[str, object]]], keep: bool = True) -> DataFrame:
    """Add columns computed from one column, usually the text, batch by batch.

    ``results`` declares the new columns (``"score double, n long"``). ``start`` runs once per task and
    returns the function that turns the column into the new columns. A new column replaces an
    input column of the same name. The column computed from goes unless ``keep``; it crosses to Python once.

    Unless the session is set to smaller batches, its batches become ``TEXTS_PER_BATCH`` rows from here on.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(ROWS_PER_BATCH)) <= TEXTS_PER_BATCH:
        conf.set(ROWS_PER_BATCH, TEXTS_PER_BATCH)
    new = T.StructType.fromDDL(results)
    names = {f.name.lower() for f in new}
    own = column.lower()
    kept = [f for f in docs.schema if f.name.lower() not in names and (keep or f.name.lower() != own)]
    source = docs.select(*[F.col(f"`{f.name}`") for f in kept if f.name.lower() != own], F.col(f"`{column}`").alias("#input"))
    returned = ["#input" if f.name.lower() == own else f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in pieces(batch, "#input"):
                made = compute(part.column("#input"))
                columns = [*[part.column(x) for x in returned], *[made[f.name] for f in new]]
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns],
                                                 [f.name for f in [*kept, *new]])
        pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, T.StructType([*kept, *new]))


def pieces(batch: pa.RecordBatch, column: str, limit: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose texts sum up to about ``limit`` bytes."""
    rows = max(1, int(batch.num_rows * limit / max(limit, batch.column(column).nbytes)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


#: Bits of a presence table, 1 MB.
PRESENCE = 1 << 23


def presence(values: DataFrame) -> Broadcast:
    """A table of fixed size that tells of 64-bit numbers whether they may be among those of a one-column frame."""
    value = F.col(values.columns[0])
    bit = F.pmod(value, F.lit(PRESENCE))
    filled = (values.groupBy(F.shiftright(bit, 6).cast("int").alias("slot"))
              .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
              .toArrow())
    table = np.zeros(PRESENCE // 64, np.int64)
    table[filled.column("slot").to_numpy()] = filled.column("bits").to_numpy()
    return values.sparkSession.sparkContext.broadcast(table)


def may_be_present(table: Broadcast, values: np.ndarray) -> np.ndarray:
    """Whether each number may be among those of the table; False is certain."""
    place = values.astype(np.int64) % PRESENCE
    return (table.value[place >> 6] >> (place & 63)) & 1 == 1


def where_present(rows: DataFrame, column: str, table: Broadcast) -> DataFrame:
    """The rows whose number in ``column`` may be in the table, to spare a join the others."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_be_present(table, batch.column(column).to_numpy())))

    return rows.mapInArrow(keep, rows.schema)
