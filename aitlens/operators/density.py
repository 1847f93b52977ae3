"""Density clustering of log events for any group size, for many settings at once.

An event is a core event when at least ``min_samples`` events, itself included, lie within distance ``eps``. Core
events within ``eps`` of each other belong together; an event without enough neighbours of its own joins a core event
next to it; the rest is noise.

Neighbours are counted without listing pairs of events. All events of a template (subsystem and masked message) are
neighbours of each other, so only events of templates with fewer than ``min_samples`` events have to look further. For
such an event and another template, the distance depends on the other event's time alone and stays within ``eps`` on one
interval of it. The number of events in that interval is the difference of two ranks among the template's sorted times.
A template's core events form one node of the graph, which keeps the graph as small as the number of templates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aitlens.operators.cluster import (CELLS, TIME_WEIGHT, clique_bound, connected_components, linked_templates, template_pairs,
                                       time_cell)
from aitlens.session import materialize

TEMPLATE = ["session_id", "subsystem", "masked"]


def _reach(dot: Column, own_time: Column, own_norm: Column, norm: Column, eps: Column) -> tuple[Column, Column]:
    """Ends of the interval of times at which another event is within ``eps``; NULL when there is none.

    ``dot`` is what the two events share besides time, the norms are the squared lengths without it. The condition
    (dot + ta t)^2 >= (1 - eps)^2 (na + ta^2) (n + t^2) is quadratic in t.
    """
    need = (1 - eps) * (1 - eps) * (own_norm + own_time * own_time)
    square, linear, fixed = own_time * own_time - need, dot * own_time, dot * dot - need * norm
    root = F.sqrt(F.when(linear * linear >= square * fixed, linear * linear - square * fixed))
    # Opening downwards the condition holds between the roots, else from the larger one on.
    low = (F.when(square < 0, (root - linear) / square).when(square > 0, F.coalesce((root - linear) / square, F.lit(-1.0)))
           .when(linear > 0, -fixed / (2 * linear)).when(fixed >= 0, F.lit(-1.0)))
    high = F.when(square < 0, (-root - linear) / square).when(low.isNotNull(), F.lit(float("inf")))
    return low, high


def events_within(asks: DataFrame, events: DataFrame, time_weight: float) -> DataFrame:
    """``asks`` with ``n``, the events of a template whose scaled time lies from ``low`` to ``high``.

    Both sides carry the template. Times are ranked per cell of time; the counts of earlier cells are added.
    """
    placed = events.select(*TEMPLATE, "tau", time_cell(F.col("tau"), time_weight).alias("cell"))
    per_cell = placed.groupBy(*TEMPLATE, "cell").agg(F.count("*").alias("n"))
    before = (per_cell.groupBy(*TEMPLATE).agg(F.collect_list(F.struct("cell", "n")).alias("cells")))
    asks = asks.withColumn("_ask", F.monotonically_increasing_id())
    asks = materialize(asks)
    ends = asks.select("_ask", *TEMPLATE, F.explode(F.array(
        F.struct(F.col("low").alias("tau"), F.lit(0).alias("turn"), F.lit(-1).alias("sign")),
        F.struct(F.least("high", F.lit(time_weight * 2)).alias("tau"), F.lit(2).alias("turn"), F.lit(1).alias("sign")))).alias("end"))
    ends = ends.select("_ask", *TEMPLATE, "end.*").withColumn("cell", time_cell(F.col("tau"), time_weight))
    both = placed.withColumns({"turn": F.lit(1), "one": F.lit(1)}).unionByName(ends.withColumn("one", F.lit(0)), allowMissingColumns=True)
    upto = Window.partitionBy(*TEMPLATE, "cell").orderBy("tau", "turn").rowsBetween(Window.unboundedPreceding, 0)
    ranked = both.withColumn("rank", F.sum("one").over(upto)).where("_ask is not null").join(before, TEMPLATE)
    earlier = F.aggregate("cells", F.lit(0).cast("long"), lambda total, x: total + F.when(x["cell"] < F.col("cell"), x["n"]).otherwise(0))
    counts = ranked.groupBy("_ask").agg(F.sum(F.col("sign") * (F.col("rank") + earlier)).alias("n"))
    return asks.join(counts, "_ask").drop("_ask")


def _asks(events: DataFrame, pairs: DataFrame, norms: DataFrame) -> DataFrame:
    """Each event with the templates that it may have neighbours in, and the interval of their times."""
    own = events.select("session_id", F.col("subsystem").alias("own_subsystem"), F.col("masked").alias("own_masked"), "node",
                        F.col("tau").alias("own_time"), (F.col("h") + 1).alias("own_norm"))
    sides = [("a", "b"), ("b", "a")]
    directed = [pairs.select("session_id", F.col(f"sub_{x}").alias("own_subsystem"), F.col(f"msg_{x}").alias("own_masked"),
                             F.col(f"sub_{y}").alias("subsystem"), F.col(f"msg_{y}").alias("masked"), "eps",
                             (F.col("dot") + (F.col("sub_a") == F.col("sub_b")).cast("double")).alias("dot")) for x, y in sides]
    met = (own.join(directed[0].unionByName(directed[1]), ["session_id", "own_subsystem", "own_masked"])
           .join(norms.select(*TEMPLATE, (F.col("h") + 1).alias("norm")), TEMPLATE))
    low, high = _reach(F.col("dot"), F.col("own_time"), F.col("own_norm"), F.col("norm"), F.col("eps"))
    return (met.select(*TEMPLATE, "node", low.alias("low"), high.alias("high"))
            .where(F.col("low").isNotNull() & (F.col("high") >= 0) & (F.col("low") <= F.col("high"))))


def density_labels(nodes: DataFrame, vectors: DataFrame, settings: list[tuple[float, int]],
                   time_weight: float = TIME_WEIGHT) -> DataFrame:
    """(eps, min_samples, session_id, node, label) of every event in an incident, for each setting.

    Events of one incident share the label. All settings are computed side by side in the same jobs.
    """
    eps_values = sorted({float(eps) for eps, _ in settings})
    if eps_values[0] < clique_bound(time_weight):
        raise ValueError("eps this small separates events of one template; they can no longer be counted as neighbours")
    plan = F.array(*[F.struct(F.lit(f"{k}").alias("setting"), F.lit(float(e)).alias("eps"), F.lit(int(m)).alias("min_samples"))
                     for k, (e, m) in enumerate(settings)])
    per_setting = lambda df: df.select("*", F.inline(plan))
    most = max(m for _, m in settings)
    nodes = nodes.withColumn("node", F.struct("file_name", "line_no"))
    pairs = materialize(template_pairs(nodes, vectors, eps_values[-1], time_weight))
    sizes = materialize(nodes.groupBy(*TEMPLATE).agg(F.max("h").alias("h"), F.count("*").alias("size")))

    # Neighbours in other templates, for events whose own template does not make them core events anyway.
    small = nodes.join(sizes.where(F.col("size") < most).select(*TEMPLATE, "size"), TEMPLATE)
    per_eps = lambda df: df.select("*", F.explode(F.array(*[F.lit(x) for x in eps_values])).alias("eps"))
    keyed = lambda df, key: df.withColumn("session_id", F.concat_ws("|", key, "session_id"))
    by_eps = lambda df: keyed(per_eps(df), F.col("eps").cast("string"))
    found = events_within(_asks(by_eps(small), by_eps(pairs), by_eps(sizes)), by_eps(nodes), time_weight)
    counted = found.groupBy("session_id", "node").agg(F.sum("n").alias("others"))

    # From here on every setting has its own copy of the events, told apart by the session key.
    sized = nodes.join(sizes.select(*TEMPLATE, "size"), TEMPLATE)
    sized = per_setting(sized).withColumn("by_eps", F.concat_ws("|", F.col("eps").cast("string"), "session_id"))
    sized = sized.join(counted.withColumnRenamed("session_id", "by_eps"), ["by_eps", "node"], "left").drop("by_eps")
    core = F.col("size") + F.coalesce("others", F.lit(0)) >= F.col("min_samples")
    events = materialize(keyed(sized.withColumn("core", core).withColumn("session", F.col("session_id")), F.col("setting")))
    cores = events.where("core")
    own_pairs = keyed(per_setting(pairs), F.col("setting"))
    templates = materialize(cores.groupBy(*TEMPLATE).agg(F.min("node").alias("root"), F.max("h").alias("h")))
    joined = connected_components(linked_templates(cores, own_pairs, templates, time_weight))
    labels = materialize(templates.join(joined.withColumnRenamed("node", "root"), ["session_id", "root"], "left")
                         .select(*TEMPLATE, "h", F.coalesce("label", "root").alias("label")))

    # The other events: next to a core event of their own template, else of another one.
    inside = events.join(labels.select(*TEMPLATE, "label"), TEMPLATE)
    outside = events.where("not core").join(labels, TEMPLATE, "left_anti")
    near = events_within(_asks(outside, own_pairs, labels), cores, time_weight).where("n > 0").join(labels.drop("h"), TEMPLATE)
    border = outside.join(near.groupBy("session_id", "node").agg(F.min("label").alias("label")), ["session_id", "node"])
    columns = ["eps", "min_samples", F.col("session").alias("session_id"), "node", "label"]
    return inside.select(*columns).unionByName(border.select(*columns))


def sweep(sig: DataFrame, nodes: DataFrame, vectors: DataFrame, settings: list[tuple[float, int]],
          time_weight: float = TIME_WEIGHT) -> DataFrame:
    """Incidents, events in incidents and noise for each pair of ``eps`` and ``min_samples``."""
    spark = sig.sparkSession
    labels = materialize(density_labels(nodes, vectors, settings, time_weight))
    grouped = labels.groupBy("eps", "min_samples", "session_id", "label").agg(F.count("*").alias("n"))
    per_setting = grouped.groupBy("eps", "min_samples").agg(F.count("*").alias("n_incidents"), F.sum("n").alias("n_clustered"))
    critical = sig.where("level = 'CRITICAL'").select("session_id", F.struct("file_name", "line_no").alias("node"))
    held = labels.join(critical, ["session_id", "node"]).groupBy("eps", "min_samples").agg(F.count("*").alias("held"))
    total, critical_total = sig.agg(F.count("*"), F.count_if(F.col("level") == "CRITICAL")).first()
    plan = spark.createDataFrame([(float(e), int(m)) for e, m in settings], "eps double, min_samples int")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return (plan.join(per_setting, ["eps", "min_samples"], "left").join(held, ["eps", "min_samples"], "left")
            .select("eps", "min_samples", zero("n_incidents").alias("n_incidents"), zero("n_clustered").alias("n_clustered"),
                    (F.lit(total) - zero("n_clustered")).alias("n_noise"), (F.lit(critical_total) - zero("held")).alias("n_critical_noise")))
