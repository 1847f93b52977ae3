"""Documents whose word n-grams overlap: a grouped prefix join on Jaccard similarity.

Order the shingles of all documents from rare to common, and take each with the one that follows it in its
document. A shingle that only one of two sets holds spoils few of these runs, so two sets that are similar
enough must share one of the first runs of each, its prefix. Single shingles would do as well, but the larger
the corpus, the more texts share one of them by chance; two in a row are shared by copies and hardly by others.
Documents with the same prefix and size form one group, and only groups take part in the join on prefix runs.

Pairs of groups must share enough of their prefixes to be similar at all. A run in many prefixes is not
spelled out in pairs; its groups are tied to one of them instead. What hangs together becomes a family: every
possible link lies within one. A family is then expanded to its members,
once for each different set, and their true overlap is counted. A large family is cut into blocks by size
and hash, and pairs of blocks whose sizes fit are verified side by side, so no task grows with a family. From
each block pair come the number of links of every set and those links that connect something new; components
are complete all the same. A pair of sets is counted in one task only, and once for each copy of the other set.

How common a shingle is comes from a table of ``CELLS`` counters over all documents; any order gives right
results, a good one keeps families small.

Defined results: NULL, empty and blank texts have no shingles and no links; texts with fewer words than a
shingle consist of one shingle; repeated rows and equal texts are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aitlens.llm.columns import append, pieces, presence, where_present
from aitlens.llm.components import components
from aitlens.llm.textbytes import blocks, mix, word_shingles
from aitlens.session import materialize

CELLS = 1 << 20
SLOTS = 16
#: Runs in up to so many prefixes are joined to pairs.
FEW = 32
#: The most different sets, and the most shingles, that one block holds.
MEMBERS, SHINGLES = 1000, 1_500_000


def _shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """The row and the sorted distinct shingles of each text that has any."""
    for first, _, data, offsets in blocks(column):
        hashes, starts = word_shingles(data, offsets, words)
        for row in np.flatnonzero(np.diff(starts)):
            yield first + int(row), np.unique(hashes[starts[row]:starts[row + 1]])


def shingle_counts(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """How many shingles of the corpus fall into each of ``CELLS`` cells."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                np.add.at(cells, (word_shingles(data, offsets, words)[0] % np.uint64(CELLS)).astype(np.int64), 1)
        parts = np.minimum(cells, 2**32 - 1).astype(np.uint32).reshape(SLOTS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(SLOTS), pa.int32()), pa.array([x.tobytes() for x in parts])],
                                         ["slot", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for slot, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = np.frombuffer(cells.as_buffer(), np.uint32).astype(np.int64)
                sums[slot] = sums[slot] + own if slot in sums else own
        for slot, cells in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([slot], pa.int32()), pa.array([cells.tobytes()])], ["slot", "cells"])

    schema = "slot int, cells binary"
    parts = docs.select(text).mapInArrow(count, schema).repartition("slot").mapInArrow(add, schema).collect()
    total = np.zeros((SLOTS, CELLS // SLOTS), np.int64)
    for slot, cells in parts:
        total[slot] += np.frombuffer(cells, np.int64)
    return np.minimum(total.ravel(), 2**32 - 1).astype(np.uint32)


def _width(percent: int) -> int:
    """Shingles in a run: two, unless so many may differ that no run need be left."""
    return 2 if percent > 50 else 1


def _prefixes(docs: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """Per row: number of shingles, two hashes of the whole set, the group, and the prefix."""
    width = _width(percent)
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, text, words))

    def start():
        def compute(column: pa.Array) -> dict[str, object]:
            size = np.zeros(len(column), np.int64)
            one, two, group = (np.zeros(len(column), np.uint64) for _ in range(3))
            prefixes: list = [[]] * len(column)
            for row, own in _shingle_sets(column, words):
                size[row] = len(own)
                one[row], two[row] = own.sum(), np.bitwise_xor.reduce(mix(own))
                length = width * (100 - percent) * len(own) // 100 + 1
                common = counts.value[(own % np.uint64(CELLS)).astype(np.int64)]
                chosen = np.lexsort((own, common))[:length + width - 1]
                runs, shared = own[chosen], common[chosen] > 1
                group[row] = mix(runs).sum() + np.uint64(len(own))
                if width == 2:
                    # The last shingle of a set is followed by its end, which all sets have.
                    runs = mix(mix(runs[:length]) + np.append(runs[1:], np.uint64(0))[:length])
                    shared = shared[:length] & np.append(shared[1:], True)[:length]
                prefixes[row] = runs[shared].view(np.int64)
            return {"n_shingles": size, "one": one.view(np.int64), "two": two.view(np.int64),
                    "group_id": group.view(np.int64), "prefix": pa.array(prefixes, pa.list_(pa.int64()))}
        return compute

    return append(docs, text, "n_shingles long, one long, two long, group_id long, prefix array<long>", start,
                  keep=False)


def _families(rows: DataFrame, percent: int) -> DataFrame:
    """(group_id, family) for groups that may hold similar documents.

    Runs in a few prefixes are joined to pairs of groups. Similar groups share many of them: a shingle that
    only one of two sets holds spoils at most ``width`` runs there and one less in the other set, and all
    other runs of the prefixes are the same. Runs in many prefixes tie all their groups to one.
    """
    width = _width(percent)
    of_run = Window.partitionBy("run")
    held = rows.select("group_id", "n_shingles", F.explode("prefix").alias("run"))
    held = (held.withColumns({"b": F.min("group_id").over(of_run), "last": F.max("group_id").over(of_run)})
            .where("b < last").drop("last").distinct())
    held = materialize(held.withColumn("groups", F.count("*").over(of_run)))
    few = held.where(F.col("groups") <= FEW).select("run", F.col("group_id").alias("a"), F.col("n_shingles").alias("n"))
    other = few.select("run", F.col("a").alias("b"), F.col("n").alias("m"))
    both = F.ceil((F.col("n") + F.col("m")) * percent / (100 + percent))
    left = lambda own, met: (F.floor(F.col(own) * (width * (100 - percent)) / 100) + 1
                             - width * (F.col(own) - both) - (width - 1) * (F.col(met) - both))
    pairs = (few.join(other, "run").where((F.col("a") < F.col("b")) & (F.least("n", "m") * 100 >= F.greatest("n", "m") * percent))
             .groupBy("a", "b", "n", "m").count().where(F.col("count") >= F.least(left("n", "m"), left("m", "n"))).select("a", "b"))
    ties = pairs.unionByName(held.where(F.col("groups") > FEW).select(F.col("group_id").alias("a"), "b"))
    return components(ties).select(F.col("node").alias("group_id"), F.col("component").alias("family"))


def _verify(table: pa.Table, words: int, percent: int) -> tuple[list[tuple], list[tuple]]:
    """Links between texts that connect parts not connected before, and the number of links of each set.

    Rows of ``side`` 0 are counted with all others, rows of side 1 and 2 only with those of the other side.
    """
    keys, wanted = table.column("key").to_pylist(), table.column("one").to_numpy()
    # A key may have several rows: each set is taken once, from a row that holds it.
    held = {}
    for row, own in _shingle_sets(table.column("text").chunk(0), words):
        if own.sum().view(np.int64) == wanted[row]:
            held.setdefault(int(wanted[row]), (row, own))
    sets = list(held.values())
    if not sets:
        return [], []
    links = []
    side, copies = (table.column(x).to_numpy()[[row for row, _ in sets]] for x in ("side", "copies"))
    n_links = np.zeros(len(sets), np.int64)
    size = np.array([len(x) for _, x in sets], np.int64)
    rows = np.repeat(np.arange(len(sets)), size)
    _, shingle, often = np.unique(np.concatenate([x for _, x in sets]), return_inverse=True, return_counts=True)
    holders = rows[np.argsort(shingle, kind="stable")]
    begins = np.cumsum(often) - often
    ends = np.cumsum(size)
    part = np.arange(len(sets))
    for k in range(1, len(sets)):
        own = shingle[ends[k] - size[k]:ends[k]]
        own = own[often[own] > 1]
        places = np.cumsum(often[own])
        met = holders[np.repeat(begins[own] - places + often[own], often[own]) + np.arange(places[-1] if len(own) else 0)]
        both = np.bincount(met[met < k], minlength=k)
        linked = np.flatnonzero(100 * both >= percent * (size[:k] + size[k] - both))
        _, example = np.unique(part[linked], return_index=True)
        for other in linked[example]:
            links.append((keys[sets[k][0]], keys[sets[other][0]]))
        counted = linked[(side[linked] != side[k]) | (side[k] == 0)]
        n_links[k] += copies[counted].sum()
        n_links[counted] += copies[k]
        part[np.isin(part, part[linked])] = part[k] = part[linked].min() if len(linked) else k
    return links, [(one, int(n)) for one, n in zip(held, n_links, strict=True) if n]


def _links(docs: DataFrame, members: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """(a, b) keys of linked members, enough to connect all that belong together, and (one, n) links of each set."""
    step = -float(np.log(percent / 100))
    level = F.floor(F.log("n_shingles") / F.lit(step)).cast("int") if step else F.col("n_shingles").cast("int")
    members = members.withColumn("level", level)
    load = F.greatest(F.count("*") / F.lit(MEMBERS), F.sum("n_shingles") / F.lit(SHINGLES))
    levels = members.groupBy("family", "level").agg(F.count("*").alias("n"), load.alias("load"))
    parts = levels.groupBy("family").agg(F.sum("n").alias("n"), F.sum("load").alias("all"), F.max("load").alias("most"))
    # A family that fits one block is one task; else blocks of a size level meet those of the same and the next level.
    cut = members.join(parts.where("n > 1"), "family").withColumn("cuts", F.when(F.col("all") <= 1, 0).otherwise(
        F.ceil("most").cast("int"))).withColumn("part", F.pmod(F.xxhash64("key"), F.greatest("cuts", F.lit(1))).cast("int"))
    each = F.sequence(F.lit(0), F.col("cuts") - 1)
    pair = lambda low, p, high, q: F.concat_ws(":", low, p, high, q)
    on = lambda side, task: F.struct(task.alias("task"), side.cast("int").alias("side"))
    same = F.transform(each, lambda q: on(F.when(F.col("part") == q, 0).when(F.col("part") < q, 1).otherwise(2), pair(
        F.col("level"), F.least("part", q), F.col("level"), F.greatest("part", q))))
    above = F.transform(each, lambda q: on(F.lit(1), pair(F.col("level"), F.col("part"), F.col("level") + 1, q)))
    below = F.transform(each, lambda q: on(F.lit(2), pair(F.col("level") - 1, q, F.col("level"), F.col("part"))))
    tasks = F.when(F.col("cuts") == 0, F.array(on(F.lit(0), F.lit("")))).otherwise(F.concat(same, above, below))
    cut = materialize(cut.select("key", "family", "one", "copies", tasks.alias("tasks")))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(F.col(key)).alias("hash"))
    texts = where_present(texts, "hash", presence(cut.select(F.xxhash64("key"))))
    dealt = (texts.join(cut, "key")
             .select("key", "text", "one", "copies", F.explode("tasks").alias("of"), "family")
             .select("key", "text", "one", "copies", "of.side", F.xxhash64("family", "of.task").alias("task"))
             .repartition("task").sortWithinPartitions("task"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).combine_chunks()
            found, counts = _verify(table, words, percent)
            rows = [*[(*x, None, None) for x in found], *[(None, None, *x) for x in counts]]
            kinds = (*[table.schema.field("key").type] * 2, pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in rows], kind) for k, kind in enumerate(kinds)],
                                              ["a", "b", "one", "n"])

        held, task = [], None
        for batch in batches:
            for piece in pieces(batch, "text"):
                tasks = piece.column("task").to_numpy()
                starts = [0, *(np.flatnonzero(tasks[1:] != tasks[:-1]) + 1).tolist(), len(tasks)]
                for start, end in zip(starts[:-1], starts[1:], strict=True):
                    if held and tasks[start] != task:
                        yield links(held)
                        held = []
                    task = tasks[start]
                    held.append(piece.slice(start, end - start))
        if held:
            yield links(held)

    kind = dict(texts.dtypes)["key"]
    return materialize(dealt.mapInArrow(verify, f"a {kind}, b {kind}, one long, n long"))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                      percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``n_links`` of every row.

    Two documents are linked when their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` in a hundred. ``component_id`` is the least key that a document reaches over links,
    ``n_links`` the number of other rows that it is linked with itself.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    rows = materialize(_prefixes(texts, "text", words, percent))
    whole = ["one", "two", "n_shingles", "group_id"]
    sets = materialize(rows.where("n_shingles > 0").groupBy(*whole).agg(
        F.min("key").alias("first"), F.count("*").alias("copies")))
    members = (sets.join(_families(rows, percent), "group_id", "left")
               .select(F.col("first").alias("key"), "n_shingles", "one", "copies", F.coalesce("family", "group_id").alias("family")))
    links = _links(texts, members, "key", "text", words, percent)
    joined = components(links.where("one is null"))
    counts = links.where("one is not null").groupBy("one").agg(F.sum("n").alias("n"))
    named = sets.join(joined.withColumnRenamed("node", "first"), "first", "left").join(counts, "one", "left").select(
        *whole, F.coalesce("component", "first").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    return (rows.drop("prefix").join(named, whole, "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row of each component, that with the least key, and all rows that are linked with nothing."""
    found = similar_documents(docs, key, text, **options)
    copies = found.where(F.col("component_id") != F.col(key)).select(key).distinct()
    return docs.join(copies, key, "left_anti").select(*docs.columns).dropDuplicates([key, text])


def document_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return similar_documents(docs, words=4, percent=85)
