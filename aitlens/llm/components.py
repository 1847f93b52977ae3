"""Connected components of graphs whose edges do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aitlens.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its least node.

    In each round every node joins the neighbour, or itself, that comes first in a random order of this
    round, and nodes that joined the same one become one node. That leaves a fraction of the nodes each time,
    whatever the shape of the graph, until no edge is left.
    """
    edges = materialize(edges.select("a", "b").where("a <> b").distinct())
    moves = []
    while not edges.isEmpty():
        order = lambda node: F.struct(F.xxhash64(node, F.lit(len(moves))).alias("order"), F.col(node).alias("to"))
        ends = edges.unionByName(edges.select(F.col("a").alias("b"), F.col("b").alias("a")))
        move = (ends.groupBy("a").agg(F.min(order("b")).alias("best"))
                .select(F.col("a").alias("node"), F.least(order("a"), "best")["to"].alias("to")))
        move = materialize(move)
        moves.append(move)
        edges = materialize(edges.join(move.select(F.col("node").alias("a"), F.col("to").alias("c")), "a")
                            .join(move.select(F.col("node").alias("b"), F.col("to").alias("d")), "b")
                            .where("c <> d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct())
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    final = moves[0]
    for move in moves[1:]:
        later = move.select(F.col("node").alias("to"), F.col("to").alias("next"))
        final = final.join(later, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    least = final.groupBy("to").agg(F.min("node").alias("component"))
    return materialize(final.join(least, "to").select("node", "component"))
