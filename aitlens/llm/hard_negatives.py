"""Hard negatives: vectors of another label that lie almost as close to an anchor as its best matches.

Training a retrieval model needs, for an anchor and one of its positives (near vectors of the same label),
vectors of other labels whose score comes close to the positive's without passing it. Scores are inner products
of vectors scaled to whole numbers, so they are exact.

The search tree is of the GNAT kind. An inner node holds a few split points, and every vector belongs to the
nearest of them. Between each split point and the vectors below each of its siblings the node keeps the least
and the largest distance. A window of scores is an annulus around the query; a subtree whose distance range from
any split point misses that annulus holds no result. Leaves that remain are compared vector by vector.

1. The tree's split points come from a sample of at most about ``SAMPLE`` vectors. The distance ranges come from
   all of them, so nothing is lost.
2. Leaves are packed into chunks of bounded size, and a leaf with many vectors, say equal ones, is split over
   several. A query goes to those chunks only that its window reaches. Within a task the chunk is held and the
   queries stream past it.
3. The sample also gives every query a floor: with enough sampled results at some score, no lower one matters.

Defined results: rows with a NULL key, label or vector, with NULL or non-finite components, or so long that
scores leave 64 bits take no part. Shorter vectors count as padded with zeros. Repeated rows are different rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aitlens.session import materialize

#: Vectors that split points are chosen from, split points of a node, and vectors that a leaf should hold.
SAMPLE, DEGREE, LEAF = 8192, 12, 2000
#: The most vectors that one task holds, and the queries that it compares at a time.
CHUNK, QUERIES = 32_768, 256
HIGHEST = 2**62


def exact_type(largest_square: int) -> type:
    """The fastest number type in which inner products up to this size are exact."""
    return np.float32 if largest_square < 2**24 else np.float64 if largest_square < 2**53 else np.int64


@dataclass
class Node:
    """Split points, what lies below each of them (a node or a leaf number), and distance ranges between them."""

    points: np.ndarray
    lift: np.ndarray
    below: list[Node | int]
    number: int
    low: np.ndarray = field(init=False)
    high: np.ndarray = field(init=False)

    def __post_init__(self):
        self.low = np.full((len(self.points), len(self.points)), np.inf)
        self.high = -self.low


class HyperplaneTree:
    """A multiway tree over vectors, all lifted to one length so that scores and distances say the same."""

    def __init__(self, sample: np.ndarray, square: float, total: int):
        self.square, self.nodes, self.leaves = square, [], 0
        self.random = np.random.default_rng(5)
        self.root = self._grow(sample.astype(np.float64), total / max(1, len(sample)), 0)

    def _grow(self, rows: np.ndarray, weight: float, depth: int) -> Node | int:
        if len(rows) * weight > LEAF and len(rows) >= 4 * DEGREE and depth < 12:
            chosen = self._spread_points(rows)
            if len(chosen) > 1:
                node = Node(rows[chosen], self._lift(rows[chosen]), [], len(self.nodes))
                self.nodes.append(node)
                nearest = self.distances(node, rows, self._lift(rows)).argmin(axis=1)
                node.below = [self._grow(rows[nearest == k], weight, depth + 1) for k in range(len(chosen))]
                return node
        self.leaves += 1
        return self.leaves - 1

    def _lift(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, self.square - (rows * rows).sum(axis=1)))

    def _spread_points(self, rows: np.ndarray) -> list[int]:
        """Up to ``DEGREE`` of some random rows, each the farthest from those before."""
        pool = self.random.choice(len(rows), min(len(rows), 3 * DEGREE), replace=False)
        own, lift = rows[pool], self._lift(rows[pool])
        apart = np.sqrt(np.maximum(0, 2 * self.square - 2 * (own @ own.T + np.outer(lift, lift))))
        chosen, gap = [0], apart[0]
        while len(chosen) < DEGREE and gap.max() > 1e-6 * np.sqrt(self.square):
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, apart[chosen[-1]])
        return [int(pool[k]) for k in chosen]

    def distances(self, node: Node, rows: np.ndarray, lift: np.ndarray | float) -> np.ndarray:
        """Distances of lifted rows to the split points of a node."""
        square = (rows * rows).sum(axis=1) + np.square(lift)
        inner = rows @ node.points.T + np.multiply.outer(np.broadcast_to(lift, len(rows)), node.lift)
        return np.sqrt(np.maximum(0, square[:, None] + self.square - 2 * inner))

    def place(self, rows: np.ndarray, ranges: dict | None = None) -> np.ndarray:
        """The leaf of every row. ``ranges`` collects (number, least, largest distance) per node and point."""
        rows = rows.astype(np.float64)
        lift, leaf = self._lift(rows), np.zeros(len(rows), np.int64)
        todo = [(self.root, np.arange(len(rows)))]
        while todo:
            node, own = todo.pop()
            if isinstance(node, int):
                leaf[own] = node
                continue
            apart = self.distances(node, rows[own], lift[own])
            nearest = apart.argmin(axis=1)
            for k in np.unique(nearest):
                inside = apart[nearest == k]
                if ranges is not None:
                    old = ranges.get((node.number, int(k)), (0, np.inf, -np.inf))
                    ranges[node.number, int(k)] = (old[0] + len(inside), np.minimum(old[1], inside.min(axis=0)),
                                                   np.maximum(old[2], inside.max(axis=0)))
                todo.append((node.below[k], own[nearest == k]))
        return leaf

    def reached(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves may hold rows that score from ``low`` to ``high`` with each query."""
        queries = queries.astype(np.float64)
        square = (queries * queries).sum(axis=1) + self.square
        near, far = (np.sqrt(np.maximum(0, square - 2 * np.asarray(x, np.float64))) for x in (high, low))
        slack = 1e-6 * np.sqrt(square)
        reached = np.zeros((len(queries), self.leaves), bool)
        todo = [(self.root, np.flatnonzero(np.asarray(low) <= high))]
        while todo:
            node, own = todo.pop()
            if isinstance(node, int):
                reached[own, node] = True
                continue
            apart = self.distances(node, queries[own], 0.0)
            least = np.maximum(apart - far[own, None], near[own, None] - apart) - slack[own, None]
            most = apart + (far + slack)[own, None]
            for k, child in enumerate(node.below):
                meets = ((least <= node.high[:, k]) & (most >= node.low[:, k])).all(axis=1)
                if meets.any():
                    todo.append((child, own[meets]))
        return reached


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("v").flatten().to_numpy().reshape(batch.num_rows, width)


def _scaled_rows(vectors: DataFrame, key: str, vector: str, label: str, scale: float, anchors: Column) -> DataFrame:
    """row, key, label, v (whole numbers) and whether the row is an anchor, without those that take no part."""
    numbers = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < 2.0**31))
    short = F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x * x * scale * scale) < float(HIGHEST)
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).alias("label"), numbers.alias("numbers"),
                          F.coalesce(anchors, F.lit(False)).alias("anchor"), usable.alias("usable"), short.alias("short"))
    return materialize(rows.where("key is not null and label is not null and usable and short").select(
        F.monotonically_increasing_id().alias("row"), "key", F.xxhash64("label").alias("label"), "anchor",
        F.transform("numbers", lambda x: F.floor(x * scale).cast("int")).alias("v")))


class VectorIndex:
    """All rows of a table behind one tree, ready for searches by windows of scores."""

    def __init__(self, rows: DataFrame):
        square = F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
        total, self.width, largest = rows.select(F.count("*"), F.max(F.size("v")), F.max(square)).first()
        self.width, self.kind = self.width or 0, exact_type(largest or 0)
        missing = F.lit(self.width) - F.size("v")
        self.rows = rows.withColumn("v", F.when(missing > 0, F.concat("v", F.array_repeat(F.lit(0), missing))).otherwise(F.col("v")))
        share = min(1.0, SAMPLE / max(1, total))
        picked = F.pmod(F.xxhash64("row", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))
        sample = self.rows.where(picked).select("row", "label", "v").toArrow().combine_chunks().to_batches()
        sample = sample[0] if sample else pa.RecordBatch.from_pylist([], pa.schema([("row", pa.int64()), ("label", pa.int64()), ("v", pa.list_(pa.int32()))]))
        self.sample = _matrix(sample, self.width).astype(self.kind)
        self.sample_row, self.sample_label = (sample.column(x).to_numpy() for x in ("row", "label"))
        self.tree = HyperplaneTree(self.sample, float(largest or 0), total)
        self._measure(total)
        self.shared = rows.sparkSession.sparkContext.broadcast((self.tree, self.first, self.parts))

    def _measure(self, total: int) -> None:
        """Distance ranges and leaf sizes over all rows; from these, the chunks of every leaf."""
        shared, width = self.rows.sparkSession.sparkContext.broadcast(self.tree), self.width

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree, ranges, sizes = shared.value, {}, np.zeros(shared.value.leaves, np.int64)
            for batch in batches:
                sizes += np.bincount(tree.place(_matrix(batch, width), ranges), minlength=tree.leaves)
            found = [(node, k, point, float(low[point]), float(high[point]), 0)
                     for (node, k), (_, low, high) in ranges.items() for point in range(len(low))]
            found += [(-1, leaf, 0, 0.0, 0.0, int(n)) for leaf, n in enumerate(sizes) if n]
            kinds = [pa.int32()] * 3 + [pa.float64()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], kind) for i, kind in enumerate(kinds)],
                                             ["node", "child", "point", "low", "high", "n"])

        measured = (self.rows.select("v").mapInArrow(measure, "node int, child int, point int, low double, high double, n long")
                    .groupBy("node", "child", "point").agg(F.min("low"), F.max("high"), F.sum("n")).collect())
        sizes = np.zeros(self.tree.leaves, np.int64)
        for node, child, point, low, high, n in measured:
            if node < 0:
                sizes[child] = n
            else:
                self.tree.nodes[node].low[point, child], self.tree.nodes[node].high[point, child] = low, high
        tasks = 3 * self.rows.sparkSession.sparkContext.defaultParallelism
        chunk = int(np.clip(total / tasks, LEAF, CHUNK))
        self.parts = np.maximum(1, -(-sizes // chunk))
        self.first = np.zeros(len(sizes), np.int64)
        number, held = 0, 0
        for leaf, size in enumerate(sizes):
            if held and held + size > chunk:
                number, held = number + 1, 0
            self.first[leaf], held = number, held + size
            number += int(self.parts[leaf]) - 1

    def floors(self, queries: np.ndarray, row: np.ndarray, label: np.ndarray, low: np.ndarray, high: np.ndarray,
               same: bool, k: int) -> np.ndarray:
        """Raise the lower end of every window to the ``k``-th best sampled result in it."""
        if len(self.sample) < k or not len(queries):
            return low
        scores = queries.astype(self.kind) @ self.sample.T
        fits = ((self.sample_label == label[:, None]) == same) & (self.sample_row != row[:, None])
        low = low.copy()
        for w in range(low.shape[1]):
            inside = np.where(fits & (scores >= low[:, w, None]) & (scores <= high[:, w, None]), scores, -np.inf)
            best = np.partition(inside, -k, axis=1)[:, -k]
            low[np.isfinite(best), w] = best[np.isfinite(best)].astype(np.int64)
        return low

    def search(self, queries: DataFrame, same: bool, k: int) -> DataFrame:
        """(row, w, rank, key, score): the ``k`` best rows of each window of each query.

        ``queries`` has row, label, v and the arrays low and high, one entry per window. With ``same`` the results
        carry the query's label, else another one. Higher scores come first, ties by smaller key.
        """
        context, width, kind = self.rows.sparkSession.sparkContext, self.width, self.kind
        index, shared = context.broadcast(_Floors(self)), self.shared

        def deal_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree, first, parts = shared.value
            for batch in batches:
                leaf = tree.place(_matrix(batch, width))
                chunk = first[leaf] + batch.column("row").to_numpy() % parts[leaf]
                yield pa.RecordBatch.from_arrays([pa.array(chunk), *[batch.column(x) for x in ("row", "key", "label", "v")],
                                                  pa.array(leaf)], ["chunk", "row", "key", "label", "v", "leaf"])

        def deal_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree, first, parts = shared.value
            for whole in batches:
                for start in range(0, whole.num_rows, QUERIES):
                    batch = whole.slice(start, QUERIES)
                    windows = batch.column("low").value_lengths().to_numpy()
                    most = max(1, int(windows.max()))
                    low, high = np.full((2, len(windows), most), HIGHEST)
                    high[:] = -HIGHEST
                    used = np.arange(most) < windows[:, None]
                    low[used], high[used] = (batch.column(x).flatten().to_numpy() for x in ("low", "high"))
                    v = _matrix(batch, width)
                    low = index.value.floors(v, *(batch.column(x).to_numpy() for x in ("row", "label")), low, high, same, k)
                    reached = tree.reached(v, low.min(axis=1), high.max(axis=1))
                    row, leaf = np.nonzero(reached)
                    spread = parts[leaf]
                    row, chunk = np.repeat(row, spread), np.repeat(first[leaf], spread)
                    chunk = chunk + np.arange(len(chunk)) - np.repeat(np.cumsum(spread) - spread, spread)
                    row, chunk = np.unique(np.stack([row, chunk]), axis=1)
                    taken = batch.take(pa.array(row))
                    offsets = pa.array(np.arange(len(row) + 1) * most, pa.int32())
                    ends = [pa.ListArray.from_arrays(offsets, pa.array(x[row].ravel())) for x in (low, high)]
                    yield pa.RecordBatch.from_arrays([pa.array(chunk), *[taken.column(x) for x in ("row", "label", "v")], *ends],
                                                     ["chunk", "row", "label", "v", "low", "high"])

        own = self.rows.select("row", "key", "label", "v").mapInArrow(
            deal_rows, "chunk long, row long, key long, label long, v array<int>, leaf long")
        asked = queries.select("row", "label", "v", "low", "high").mapInArrow(
            deal_queries, "chunk long, row long, label long, v array<int>, low array<long>, high array<long>")
        dealt = (own.unionByName(asked, allowMissingColumns=True).withColumn("asks", F.col("low").isNotNull())
                 .repartition("chunk").sortWithinPartitions("chunk", "asks", "leaf", "key"))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree, held, chunk, at = shared.value[0], [], None, None
            for batch in batches:
                chunks, asks = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("chunk", "asks"))
                cuts = np.flatnonzero((np.diff(chunks) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
                for start, end in zip([0, *cuts], [*cuts, len(chunks)], strict=True):
                    piece = batch.slice(start, end - start)
                    if chunks[start] != chunk:
                        held, at, chunk = [], None, chunks[start]
                    if not asks[start]:
                        held.append(piece)
                        continue
                    if held:
                        at, held = _Held(held, width, kind), []
                    for k0 in range(0, piece.num_rows if at else 0, QUERIES):
                        yield at.best(piece.slice(k0, QUERIES), tree, same, k)

        found = dealt.mapInArrow(compare, "row long, w int, key long, score long")
        order = Window.partitionBy("row", "w").orderBy(F.desc("score"), "key")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


class _Floors:
    """What ``VectorIndex.floors`` needs, without the session's objects."""

    floors = VectorIndex.floors

    def __init__(self, index: VectorIndex):
        self.sample, self.sample_row, self.sample_label, self.kind = index.sample, index.sample_row, index.sample_label, index.kind


class _Held:
    """The rows of one chunk, leaf by leaf."""

    def __init__(self, batches: list[pa.RecordBatch], width: int, kind: type):
        self.width, self.kind = width, kind
        self.v = np.concatenate([_matrix(x, width) for x in batches]).astype(kind)
        self.row, self.key, self.label, leaf = (np.concatenate([x.column(c).to_numpy() for x in batches])
                                                for c in ("row", "key", "label", "leaf"))
        starts = [0, *(np.flatnonzero(np.diff(leaf)) + 1)]
        self.leaves = [(int(leaf[a]), a, b) for a, b in zip(starts, [*starts[1:], len(leaf)], strict=True)]

    def best(self, queries: pa.RecordBatch, tree: HyperplaneTree, same: bool, k: int) -> pa.RecordBatch:
        """The ``k`` best rows of this chunk for every window of every query."""
        v = _matrix(queries, self.width)
        row, label = (queries.column(x).to_numpy() for x in ("row", "label"))
        low, high = (queries.column(x).flatten().to_numpy().reshape(len(row), -1) for x in ("low", "high"))
        least, most = low.min(axis=1), high.max(axis=1)
        reached = tree.reached(v, least, most)
        hits = []
        for leaf, start, end in self.leaves:
            own = np.flatnonzero(reached[:, leaf])
            if len(own):
                scores = v[own].astype(self.kind) @ self.v[start:end].T
                fits = (scores >= least[own, None]) & (scores <= most[own, None])
                fits &= ((self.label[start:end] == label[own, None]) == same) & (self.row[start:end] != row[own, None])
                q, x = np.nonzero(fits)
                hits.append(np.stack([own[q], start + x, scores[q, x].astype(np.int64)]))
        q, x, score = np.concatenate(hits, axis=1) if hits else np.zeros((3, 0), np.int64)
        out = []
        for w in range(low.shape[1]):
            inside = np.flatnonzero((score >= low[q, w]) & (score <= high[q, w]))
            inside = inside[np.lexsort((self.key[x[inside]], -score[inside], q[inside]))]
            begins = np.searchsorted(q[inside], q[inside])
            inside = inside[np.arange(len(inside)) - begins < k]
            out.append((row[q[inside]], np.full(len(inside), w, np.int32), self.key[x[inside]], score[inside]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([x[i] for x in out])) for i in range(4)],
                                          ["row", "w", "key", "score"])


def mine(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
         scale: float = 256, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``anchors`` marks the anchor rows. Positives are an anchor's ``positives`` best rows of its label. Their
    negatives are the ``negatives`` best rows of other labels that score at least ``percent`` in a hundred of the
    positive's score and at most that score. Components are scaled and rounded down to whole numbers first.
    """
    rows = _scaled_rows(vectors, key, vector, label, scale, anchors)
    index = VectorIndex(rows)
    asking = index.rows.where("anchor")
    anywhere = [F.array(F.lit(x).cast("long")) for x in (-HIGHEST, HIGHEST)]
    near = materialize(index.search(asking.select("*", anywhere[0].alias("low"), anywhere[1].alias("high")), True, positives))
    # Whole-number arithmetic: the least score with 100 * score >= percent * positive score.
    least = F.expr(f"-((-{percent} * score) div 100) + if(score > 0 and ({percent} * score) % 100 > 0, 1, 0)")
    windows = (near.where("score >= 0").groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "rank", "key", "score", least.alias("low")))).alias("found")))
    windows = windows.select("row", "found", F.col("found.low").alias("low"), F.col("found.score").alias("high"))
    asked = materialize(asking.join(windows, "row"))
    hits = index.search(asked, False, negatives)
    positive = F.element_at("found", F.col("w") + 1)
    return (hits.withColumnRenamed("key", "negative_id").withColumnRenamed("score", "negative_score")
            .join(asked.select("row", F.col("key").alias("anchor_id"), "found"), "row")
            .select("anchor_id", positive["key"].alias("positive_id"), F.col("rank").cast("int").alias("rank"), "negative_id",
                    positive["score"].alias("positive_score"), "negative_score"))
