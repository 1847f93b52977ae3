"""Incident clustering of significant log events.

Two significant events of a session are linked when their cosine distance is at most ``eps`` over the
feature vector [TF-IDF of the masked message | one-hot subsystem | scaled time]. Incidents are the
connected components of two or more linked events (every event with a neighbour is a core point when
a point needs one other point, so density clustering reduces to components); events without a link
are kept as noise rather than dropped.

Scale plan, without comparing all event pairs:

* Events collapse to templates (session, subsystem, masked message): all events of a template share
  one text vector. Candidate template pairs share a term (equi-join on term) or a subsystem; a pair with
  neither has similarity at most w^2/(1+w^2) for time weight w, far below any useful threshold, and this
  bound is checked at run time.
* Event pairs are expanded only from candidate template pairs and filtered by the exact distance. The
  best similarity an event can reach with any partner of a given template grows with its scaled time,
  so each side is first cut at an exact lower bound (closed form for term-sharing pairs, bisection for
  pairs sharing only a subsystem); only events that can still link are paired.
* Incidents need no event pairs: the events of a template all link for any ``eps`` above the template's own
  bound (checked at run time), so components are found between templates, by iterative minimum-label
  propagation with pointer jumping; each round is staged so lineage stays short.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aitlens.functions.text import mask_numbers
from aitlens.sources.config import SIGNIFICANT_LEVELS, severity_rank
from aitlens.session import materialize

EPS = 0.45
TIME_WEIGHT = 0.6
#: Parts that scaled time is cut into, so that no task gets all events of a frequent template.
CELLS = 64
EVENT_KEY = ["session_id", "file_name", "line_no"]

SIGNIFICANT_COLUMNS = ["session_id", "file_name", "line_no", "ts", "t_rel_s", "level", "severity_rank",
                       "subsystem", "message", "code"]
INCIDENT_COLUMNS = ["session_id", "incident_id", "subsystems", "severity", "n_events", "t_start_s", "t_end_s",
                    "duration_s", "representative_message", "codes", "sample_messages"]


def significant_events(events: DataFrame) -> DataFrame:
    """Events at WARNING, ERROR or CRITICAL with their severity rank."""
    return (events.filter(F.col("level").isin(*SIGNIFICANT_LEVELS))
            .withColumn("severity_rank", severity_rank("level").cast("int"))
            .select(*SIGNIFICANT_COLUMNS))


def with_scaled_time(sig: DataFrame, time_weight: float = TIME_WEIGHT) -> DataFrame:
    """Add ``tau``: time min-max scaled over the session's significant events times ``time_weight``."""
    t = F.coalesce(F.col("t_rel_s"), F.lit(0.0))
    d = sig.withColumn("_t", t)
    stats = d.groupBy("session_id").agg(F.min("_t").alias("_tmin"), F.max("_t").alias("_tmax"))
    span = F.when(F.col("_tmax") == F.col("_tmin"), F.lit(1.0)).otherwise(F.col("_tmax") - F.col("_tmin"))
    return (d.join(stats, "session_id")
            .withColumn("tau", F.lit(time_weight) * (F.col("_t") - F.col("_tmin")) / span)
            .drop("_t", "_tmin", "_tmax"))


def time_cell(tau: F.Column, time_weight: float, cells: int = CELLS) -> F.Column:
    """The part of scaled time that ``tau`` lies in."""
    return F.least(F.greatest(F.floor(tau / F.lit(time_weight) * cells), F.lit(0)), F.lit(cells - 1)).cast("int")


def event_nodes(sig: DataFrame, vectors: DataFrame, time_weight: float) -> DataFrame:
    """Significant events with template key, scaled time and whether they have any term."""
    has = vectors.select(*EVENT_KEY).distinct().withColumn("h", F.lit(1.0))
    return (with_scaled_time(sig, time_weight)
            .withColumn("masked", mask_numbers(F.col("message")))
            .join(has, EVENT_KEY, "left")
            .select(*EVENT_KEY, "subsystem", "masked", "tau", F.coalesce("h", F.lit(0.0)).alias("h")))


def clique_bound(time_weight: float) -> float:
    """Largest distance between two events of one template (token-less templates are the worst case)."""
    with_terms = 1 - math.sqrt(2 / (2 + time_weight ** 2))
    token_less = 1 - math.sqrt(1 / (1 + time_weight ** 2))
    return max(with_terms, token_less)


def unrelated_bound(time_weight: float) -> float:
    """Smallest distance between events sharing neither a term nor a subsystem."""
    w2 = time_weight ** 2
    return 1 - w2 / (1 + w2)


def min_scaled_time(h_a: int, h_b: int, eps: float = EPS, time_weight: float = TIME_WEIGHT) -> float:
    """Smallest scaled time of an event (with terms if ``h_a``) that can link to a same-subsystem event
    (with terms if ``h_b``) sharing no term with it; ``inf`` when no such link is possible.

    With no shared term the similarity is (1 + ta tb) / sqrt((h_a + 1 + ta^2)(h_b + 1 + tb^2)). For a
    fixed ta it peaks at tb = ta (h_b + 1) (clipped to the time weight), and that peak grows with ta,
    so the feasible ta form an interval [t_min, w] found by bisection. Used only to prune candidates.
    """
    w, need = time_weight, 1.0 - eps

    def peak(ta: float) -> float:
        tb = min(w, ta * (h_b + 1))
        return (1 + ta * tb) / math.sqrt((h_a + 1 + ta * ta) * (h_b + 1 + tb * tb))

    if peak(0.0) >= need:
        return 0.0
    if peak(w) < need:
        return math.inf
    lo, hi = 0.0, w
    for _ in range(60):
        mid = (lo + hi) / 2
        lo, hi = (lo, mid) if peak(mid) >= need else (mid, hi)
    return max(0.0, lo - 1e-9)


def _distance(dot, same, ta, tb, ha, hb) -> F.Column:
    na = F.sqrt(ha + F.lit(1.0) + ta * ta)
    nb = F.sqrt(hb + F.lit(1.0) + tb * tb)
    return F.lit(1.0) - (dot + same + ta * tb) / (na * nb)


def template_pairs(nodes: DataFrame, vectors: DataFrame, eps: float,
                    time_weight: float) -> DataFrame:
    """Pairs of templates whose events can link: those sharing terms (with their product ``dot``) or a subsystem.

    ``need`` is the smallest scaled time an event must have to link across the pair.
    """
    if eps >= unrelated_bound(time_weight):
        raise ValueError("eps this large links events that share nothing; candidate pruning would be inexact")
    tkey = ["session_id", "subsystem", "masked"]
    tv = (vectors.join(nodes.select(*EVENT_KEY, "subsystem", "masked"), EVENT_KEY)
          .select(*tkey, "term", "weight").dropDuplicates([*tkey, "term"]))
    a, b = tv.alias("a"), tv.alias("b")
    text_pairs = (a.join(b, (F.col("a.session_id") == F.col("b.session_id")) & (F.col("a.term") == F.col("b.term"))
                         & (F.struct("a.subsystem", "a.masked") < F.struct("b.subsystem", "b.masked")))
                  .groupBy(F.col("a.session_id").alias("session_id"),
                           F.col("a.subsystem").alias("sub_a"), F.col("a.masked").alias("msg_a"),
                           F.col("b.subsystem").alias("sub_b"), F.col("b.masked").alias("msg_b"))
                  .agg(F.sum(F.col("a.weight") * F.col("b.weight")).alias("dot")))
    # Same-subsystem template pairs sharing no term: two templates with terms can only link events whose
    # scaled times both reach an exact bound, so only templates (and events) that late are paired;
    # pairs involving a token-less template (rare) can link at any time and are kept whole.
    t11 = min_scaled_time(1, 1, eps, time_weight)
    tmpl = nodes.groupBy(*tkey).agg(F.max("h").alias("th"), (F.max("tau") >= F.lit(t11)).alias("tl"))
    ta_, tb_ = tmpl.alias("a"), tmpl.alias("b")
    pairable = ((F.col("a.th") + F.col("b.th")) < 2) | (F.col("a.tl") & F.col("b.tl"))
    sub_pairs = (ta_.join(tb_, (F.col("a.session_id") == F.col("b.session_id"))
                          & (F.col("a.subsystem") == F.col("b.subsystem")) & (F.col("a.masked") < F.col("b.masked"))
                          & pairable)
                 .select(F.col("a.session_id").alias("session_id"), F.col("a.subsystem").alias("sub_a"),
                         F.col("a.masked").alias("msg_a"), F.col("b.subsystem").alias("sub_b"),
                         F.col("b.masked").alias("msg_b"), (F.col("a.th") + F.col("b.th")).alias("_hh")))
    pkey = ["session_id", "sub_a", "msg_a", "sub_b", "msg_b"]
    sub_only = sub_pairs.join(text_pairs, pkey, "left_anti")
    # Term-sharing pairs: with D = dot + same and both norms 2 + tau^2, the best similarity an event can
    # reach grows with its scaled time, so tau >= sqrt(max(0, (4c^2 - D^2) / (2 (1 - c^2)))) (c = 1 - eps)
    # is necessary on both sides; events below it are dropped before pairs are formed.
    c2 = (1.0 - eps) ** 2
    dd = F.col("dot") + (F.col("sub_a") == F.col("sub_b")).cast("double")
    t_need = F.sqrt(F.greatest(F.lit(0.0), (F.lit(4 * c2) - dd * dd) / F.lit(2 * (1 - c2)))) - F.lit(1e-9)
    late = F.when(F.col("_hh") == 2, F.lit(t11)).otherwise(F.lit(0.0))
    return text_pairs.withColumn("need", t_need).unionByName(
        sub_only.select(*pkey, F.lit(0.0).alias("dot"), late.alias("need")))


def event_links(sig: DataFrame, vectors: DataFrame, eps: float = EPS, time_weight: float = TIME_WEIGHT,
                nodes: DataFrame | None = None) -> DataFrame:
    """Unordered pairs of significant events of a session with distance <= ``eps``."""
    nodes = nodes if nodes is not None else event_nodes(sig, vectors, time_weight)
    pairs_of_templates = template_pairs(nodes, vectors, eps, time_weight)
    pkey = ["session_id", "sub_a", "msg_a", "sub_b", "msg_b"]

    ev = nodes.select("session_id", "subsystem", "masked", "file_name", "line_no", "tau", "h")
    ea = ev.select("session_id", F.col("subsystem").alias("sub_a"), F.col("masked").alias("msg_a"),
                   F.col("file_name").alias("fa"), F.col("line_no").alias("la"), F.col("tau").alias("ta"),
                   F.col("h").alias("ha"))
    eb = ev.select("session_id", F.col("subsystem").alias("sub_b"), F.col("masked").alias("msg_b"),
                   F.col("file_name").alias("fb"), F.col("line_no").alias("lb"), F.col("tau").alias("tb"),
                   F.col("h").alias("hb"))
    side_a = (pairs_of_templates.join(ea, ["session_id", "sub_a", "msg_a"]).filter(F.col("ta") >= F.col("need"))
              .drop("need"))
    side_b = (pairs_of_templates.select(*pkey, "need").join(eb, ["session_id", "sub_b", "msg_b"])
              .filter(F.col("tb") >= F.col("need")).drop("need"))
    cross = side_a.join(side_b, pkey).withColumn("same", (F.col("sub_a") == F.col("sub_b")).cast("double"))
    eb_same = eb.withColumnRenamed("sub_b", "sub_a").withColumnRenamed("msg_b", "msg_a")
    within = (ea.join(eb_same, ["session_id", "sub_a", "msg_a"]).filter(F.struct("fa", "la") < F.struct("fb", "lb"))
              .select("session_id", "fa", "la", "fb", "lb", "ta", "tb", "ha", "hb",
                      F.col("ha").alias("dot"), F.lit(1.0).alias("same")))
    cols = ["session_id", "fa", "la", "fb", "lb", "ta", "tb", "ha", "hb", "dot", "same"]
    pairs = cross.select(*cols).unionByName(within.select(*cols))
    dist = _distance(F.col("dot"), F.col("same"), F.col("ta"), F.col("tb"), F.col("ha"), F.col("hb"))
    linked = pairs.withColumn("distance", dist).filter(F.col("distance") <= F.lit(eps))
    swap = F.struct("fa", "la") > F.struct("fb", "lb")
    return linked.select(
        "session_id",
        F.when(swap, F.col("fb")).otherwise(F.col("fa")).alias("file_a"),
        F.when(swap, F.col("lb")).otherwise(F.col("la")).alias("line_a"),
        F.when(swap, F.col("fa")).otherwise(F.col("fb")).alias("file_b"),
        F.when(swap, F.col("la")).otherwise(F.col("lb")).alias("line_b"),
        "distance",
    )


def linked_templates(nodes: DataFrame, pairs: DataFrame, templates: DataFrame, time_weight: float,
                     cells: int = CELLS) -> DataFrame:
    """Edges (session_id, u, v) between the roots of templates of which any two events link.

    ``pairs`` are pairs of templates with the distance ``eps`` up to which their events link.

    A template's own events all link, so one link settles a pair of templates. Moving the earlier event of a
    pair towards the later one never lowers the similarity, so the best pair is an event with the last event
    of the other template at or before it. That event is looked up per cell of scaled time; the latest time
    of the cells before is carried in. The work grows with the events, not with their pairs.
    """
    tkey = ["session_id", "subsystem", "masked"]
    times = nodes.select(*tkey, "tau").distinct().withColumn("cell", time_cell(F.col("tau"), time_weight, cells))
    carried = (times.groupBy(*tkey, "cell").agg(F.max("tau").alias("tau"))
               .withColumn("next", F.lead("cell", 1, cells - 1).over(Window.partitionBy(*tkey).orderBy("cell")))
               .where("next > cell").withColumn("cell", F.explode(F.sequence(F.col("cell") + 1, F.col("next"))))
               .select(*times.columns))
    times = times.unionByName(carried)

    def side(x: str) -> DataFrame:
        keys = {"subsystem": f"sub_{x}", "masked": f"msg_{x}"}
        return (pairs.join(times.withColumnsRenamed(keys), ["session_id", *keys.values()]).where("tau >= need")
                .select(*pairs.columns, "cell", "tau", F.col("tau").alias(f"t{x}")))

    pkey = ["session_id", "sub_a", "msg_a", "sub_b", "msg_b"]
    upto = Window.partitionBy(*pkey, "cell").orderBy("tau").rangeBetween(Window.unboundedPreceding, 0)
    met = side("a").unionByName(side("b"), allowMissingColumns=True).select(
        *pkey, "dot", "eps", F.coalesce("ta", F.max("ta").over(upto)).alias("ta"),
        F.coalesce("tb", F.max("tb").over(upto)).alias("tb")).where("ta IS NOT NULL AND tb IS NOT NULL")
    roots = {x: templates.select("session_id", F.col("subsystem").alias(f"sub_{x}"), F.col("masked").alias(f"msg_{x}"),
                                 F.col("root").alias(end), F.col("h").alias(f"h{x}")) for x, end in (("a", "u"), ("b", "v"))}
    same = (F.col("sub_a") == F.col("sub_b")).cast("double")
    distance = _distance(F.col("dot"), same, F.col("ta"), F.col("tb"), F.col("ha"), F.col("hb"))
    return (met.join(roots["a"], ["session_id", "sub_a", "msg_a"]).join(roots["b"], ["session_id", "sub_b", "msg_b"])
            .where(distance <= F.col("eps")).select("session_id", "u", "v").distinct())


def incident_labels(nodes: DataFrame, vectors: DataFrame, eps: float = EPS,
                    time_weight: float = TIME_WEIGHT) -> DataFrame:
    """(session_id, node, label) of every event with a link; events of one incident share the label."""
    node = F.struct("file_name", "line_no")
    if eps < clique_bound(time_weight):
        links = event_links(nodes, vectors, eps, time_weight, nodes=nodes)
        return connected_components(links.select(
            "session_id", F.struct(F.col("file_a").alias("file_name"), F.col("line_a").alias("line_no")).alias("u"),
            F.struct(F.col("file_b").alias("file_name"), F.col("line_b").alias("line_no")).alias("v")))
    tkey = ["session_id", "subsystem", "masked"]
    templates = materialize(nodes.groupBy(*tkey).agg(
        F.min(node).alias("root"), F.max("h").alias("h"), F.count(F.lit(1)).alias("n")))
    pairs = materialize(template_pairs(nodes, vectors, eps, time_weight).withColumn("eps", F.lit(eps)))
    joined = connected_components(linked_templates(nodes, pairs, templates, time_weight))
    label = F.coalesce(F.col("label"), F.when(F.col("n") > 1, F.col("root")))
    labels = (templates.join(joined.withColumnRenamed("node", "root"), ["session_id", "root"], "left")
              .select(*tkey, label.alias("label")).where("label IS NOT NULL"))
    return nodes.join(labels, tkey).select("session_id", node.alias("node"), "label")


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(session_id, node, label): label = smallest node of the node's component (nodes on edges only).

    Minimum-label propagation with pointer jumping; each round's labels are staged in the shared
    folder (cutting lineage) and the loop stops when no label changes (one count per round).
    """
    und = materialize(edges.select("session_id", "u", "v").unionByName(
        edges.select("session_id", F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
    labels = und.groupBy("session_id", "u").agg(F.least(F.min("v"), F.first("u")).alias("label"))
    labels = materialize(labels.withColumnRenamed("u", "node"))
    for _ in range(max_rounds):
        nb = (und.join(labels.withColumnRenamed("node", "v").withColumnRenamed("label", "_lv"), ["session_id", "v"])
              .groupBy("session_id", "u").agg(F.min("_lv").alias("_m")).withColumnRenamed("u", "node"))
        step = labels.join(nb, ["session_id", "node"]).select(
            "session_id", "node", F.least("label", "_m").alias("label"))
        hop = step.select("session_id", F.col("node").alias("label"), F.col("label").alias("_ll"))
        jumped = materialize(step.join(hop, ["session_id", "label"], "left").select(
            "session_id", "node", F.least("label", F.coalesce("_ll", "label")).alias("label")))
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), ["session_id", "node"])
                   .filter(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels
    raise RuntimeError(f"components still change after {max_rounds} rounds")


def top_k_per_group(df: DataFrame, keys: list[str], order: list[F.Column], k: int, out: str,
                    value: str, salt_buckets: int = 64) -> DataFrame:
    """First ``k`` values per group in ``order``, as an array, without sorting a whole group in one task.

    Rows are first cut to their top ``k`` per (group, salt bucket); the final top ``k`` is then taken from
    at most ``k * salt_buckets`` rows per group.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    rank1 = F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order))
    pre = df.withColumn("_salt", salt).withColumn("_r", rank1).filter(F.col("_r") <= k).drop("_r")
    ordered = F.struct(*[o for o in order], F.col(value).alias("_v"))
    return pre.groupBy(*keys).agg(F.slice(F.array_sort(F.collect_list(ordered)), 1, k).alias("_top")).select(
        *keys, F.col("_top._v").alias(out))


@dataclass
class Clustering:
    members: DataFrame
    incidents: DataFrame
    noise: DataFrame


def cluster_incidents(sig: DataFrame, vectors: DataFrame, events: DataFrame | None = None,
                      eps: float = EPS, time_weight: float = TIME_WEIGHT, min_samples: int = 2) -> Clustering:
    """Incident membership, incidents and noise events of the significant events.

    With ``min_samples`` above 2 an incident needs an event with so many neighbours, itself included.
    """
    nodes = materialize(event_nodes(sig, vectors, time_weight))
    if min_samples <= 2:
        labels = materialize(incident_labels(nodes, vectors, eps, time_weight))
    else:
        from aitlens.operators.density import density_labels

        labels = materialize(density_labels(nodes, vectors, [(eps, min_samples)], time_weight).select("session_id", "node", "label"))
    node = F.struct("file_name", "line_no")
    members = sig.withColumn("node", node).join(labels, ["session_id", "node"])
    null_last_t = [F.col("t_rel_s").isNull(), F.col("t_rel_s")]
    member_order = [-F.col("severity_rank"), *null_last_t, F.col("file_name"), F.col("line_no")]
    first = F.min(F.struct(*[o for o in member_order], F.col("message").alias("_msg")))
    agg = members.groupBy("session_id", "label").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.array_sort(F.collect_set("subsystem")).alias("subsystems"),
        F.max("severity_rank").alias("_rank"),
        F.max_by("level", "severity_rank").alias("severity"),
        F.min("t_rel_s").alias("t_start_s"),
        F.max("t_rel_s").alias("t_end_s"),
        F.array_sort(F.collect_set("code")).alias("codes"),
        first.alias("_first"),
        F.min(F.struct(F.col("ts").isNull(), F.col("ts"), F.col("file_name"), F.col("line_no"))).alias("_earliest"),
    )
    samples = top_k_per_group(members.select("session_id", "label", "severity_rank", "t_rel_s", "file_name",
                                             "line_no", "message"),
                              ["session_id", "label"], member_order, 4, "sample_messages", "message")
    triage = Window.partitionBy("session_id").orderBy(F.col("_rank").desc(), F.col("t_start_s").asc_nulls_last(),
                                                      F.col("_earliest"))
    inc = (agg.join(samples, ["session_id", "label"])
           .withColumn("incident_id", F.row_number().over(triage).cast("int"))
           .withColumn("duration_s", F.bround(F.col("t_end_s") - F.col("t_start_s"), 1))
           .withColumn("representative_message", F.col("_first._msg")))
    incidents = inc.select(*INCIDENT_COLUMNS)
    member_ids = (members.join(inc.select("session_id", "label", "incident_id"), ["session_id", "label"])
                  .select("session_id", "file_name", "line_no", "incident_id"))
    noise = (sig.join(member_ids.select(*EVENT_KEY), EVENT_KEY, "left_anti")
             .select("session_id", "file_name", "line_no", "level", "subsystem", "message", "code", "t_rel_s"))
    return Clustering(members=member_ids, incidents=incidents, noise=noise)
