"""Isolation forest per session, fitted and applied as Spark jobs.

Features of a sample are the standardised values of the parameters present in its session (NULL as
0), in configuration order. For every session the forest has ``n_trees`` trees; each tree is grown on
``min(256, n)`` samples drawn without replacement, splitting on a uniformly chosen feature at a uniform
value inside the node's range, up to depth ``ceil(log2(psi))``. A sample's score is
``2 ** (-E[h(x)] / c(psi))`` (Liu, Ting and Zhou, 2008).

Spark plan:

* Sampling: a seeded hash of each sample decides whether it belongs to its session's pool of about ``POOL``
  samples, a filter inside the scan. Every tree draws its subsample from the pool by a second hash. Results do
  not depend on the partitioning.
* Fit: ``groupBy(session).applyInPandas`` grows the session's trees from its pool, whatever the session size.
* Score: samples are cut into chunks of bounded size; each chunk is cogrouped with its session's forest
  and scored by vectorised numpy traversal. The forest is copied once per chunk, not once per sample.
* Outliers: the exact 0.98 quantile per session with linear interpolation, found by counting scores in
  value buckets and ranking only inside the buckets that hold the two order statistics.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aitlens.operators.ordering import gap_runs
from aitlens.session import materialize

N_TREES = 200
MAX_SAMPLES = 256
#: Samples of a session that its trees draw from.
POOL = 16_384
SEED = 0
CONTAMINATION = 0.02
SCORE_CHUNK = 65_536
MULTIVARIATE_GAP_S = 15.0
MIN_RUN = 3

MODEL_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("psi", T.LongType()),
    T.StructField("n_features", T.IntegerType()),
    T.StructField("feature", T.ArrayType(T.IntegerType())),
    T.StructField("threshold", T.ArrayType(T.DoubleType())),
    T.StructField("left", T.ArrayType(T.IntegerType())),
    T.StructField("right", T.ArrayType(T.IntegerType())),
    T.StructField("leaf_path", T.ArrayType(T.DoubleType())),
])

SCORE_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("iso_score", T.DoubleType()),
])


def average_path_length(m) -> np.ndarray:
    """c(m) = 2 H(m - 1) - 2 (m - 1) / m, with c(1) = c(0) = 0 (H = harmonic number)."""
    m = np.asarray(m, dtype=np.float64)
    k = np.maximum(m - 1.0, 0.0)
    small = k < 1e5
    kk = np.where(small, k, 0).astype(np.int64)
    top = int(kk.max()) if kk.size else 0
    harmonic_table = np.concatenate([[0.0], np.cumsum(1.0 / np.arange(1, top + 1))]) if top > 0 else np.array([0.0])
    h = np.where(small, harmonic_table[np.minimum(kk, top)], np.log(np.maximum(k, 1.0)) + np.euler_gamma + 0.5 / np.maximum(k, 1.0))
    c = 2.0 * h - 2.0 * k / np.maximum(m, 1.0)
    return np.where(m <= 1.0, 0.0, c)


_MASK64 = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: a fast, well-mixed 64-bit hash of 64-bit integers (vectorised)."""
    with np.errstate(over="ignore"):
        z = (x + np.uint64(0x9E3779B97F4A7C15)) & _MASK64
        z = ((z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)) & _MASK64
        z = ((z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) & _MASK64
        return z ^ (z >> np.uint64(31))


def _tree_keys(row_hash: np.ndarray, n_trees: int) -> np.ndarray:
    """Uniform [0, 1) key of every (row, tree): shape (rows, n_trees), a function of the row hash only."""
    trees = np.arange(n_trees, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
    with np.errstate(over="ignore"):
        h = _mix64(row_hash.astype(np.uint64)[:, None] ^ trees[None, :])
    return (h >> np.uint64(11)).astype(np.float64) / float(1 << 53)


def _grow_forest(x: np.ndarray, subsets: list[np.ndarray], rng: np.random.Generator, max_depth: int):
    """Grow one isolation tree per subset, all trees together, level by level.

    Nodes of every tree share one numbering while growing; each depth is one set of vectorised
    operations over all trees' samples (per-node ranges via ``reduceat`` on samples sorted by node).
    Returns per-tree (feature, threshold, left, right, leaf_path) lists with tree-local node ids.
    """
    n_trees = len(subsets)
    rows = np.concatenate(subsets) if subsets else np.zeros(0, dtype=np.int64)
    node_of = np.repeat(np.arange(n_trees), [len(s_) for s_ in subsets]).astype(np.int64)
    cap = 2 * rows.size + n_trees + 1
    feature = np.full(cap, -1, dtype=np.int64)
    threshold = np.zeros(cap)
    left = np.full(cap, -1, dtype=np.int64)
    right = np.full(cap, -1, dtype=np.int64)
    leaf_path = np.zeros(cap)
    tree_of = np.full(cap, -1, dtype=np.int64)
    tree_of[:n_trees] = np.arange(n_trees)
    n_nodes = n_trees
    active = np.arange(rows.size)
    for depth in range(max_depth + 1):
        if active.size == 0:
            break
        order = active[np.argsort(node_of[active], kind="stable")]
        nodes, starts, sizes = np.unique(node_of[order], return_index=True, return_counts=True)
        xs = x[rows[order]]
        mins = np.minimum.reduceat(xs, starts, axis=0)
        spans = np.maximum.reduceat(xs, starts, axis=0) - mins
        cand = spans > 0
        n_cand = cand.sum(axis=1)
        r_feat = rng.random(nodes.size)
        r_cut = rng.random(nodes.size)
        split = (n_cand > 0) & (sizes > 1) & (depth < max_depth)
        leaf_path[nodes[~split]] = depth + average_path_length(sizes[~split])
        if not split.any():
            break
        pick = np.minimum((r_feat * n_cand).astype(np.int64), np.maximum(n_cand - 1, 0))
        chosen = np.argmax(cand & ((np.cumsum(cand, axis=1) - 1) == pick[:, None]), axis=1)
        idx = np.arange(nodes.size)
        cut = mins[idx, chosen] + r_cut * spans[idx, chosen]
        sn = nodes[split]
        k = sn.size
        feature[sn] = chosen[split]
        threshold[sn] = cut[split]
        left[sn] = n_nodes + 2 * np.arange(k)
        right[sn] = n_nodes + 2 * np.arange(k) + 1
        tree_of[left[sn]] = tree_of[sn]
        tree_of[right[sn]] = tree_of[sn]
        n_nodes += 2 * k
        moving = active[feature[node_of[active]] >= 0]
        cur = node_of[moving]
        go_left = x[rows[moving], feature[cur]] < threshold[cur]
        node_of[moving] = np.where(go_left, left[cur], right[cur])
        active = moving
    tree_of = tree_of[:n_nodes]
    by_tree = np.argsort(tree_of, kind="stable")
    counts = np.bincount(tree_of, minlength=n_trees)
    first = np.cumsum(counts) - counts
    local = np.empty(n_nodes, dtype=np.int64)
    local[by_tree] = np.arange(n_nodes) - first[tree_of[by_tree]]
    lft = np.where(left[:n_nodes] >= 0, local[np.maximum(left[:n_nodes], 0)], -1)
    rgt = np.where(right[:n_nodes] >= 0, local[np.maximum(right[:n_nodes], 0)], -1)
    out = []
    for t in range(n_trees):
        ids = by_tree[first[t]:first[t] + counts[t]]
        out.append((feature[ids].tolist(), threshold[ids].tolist(), lft[ids].tolist(), rgt[ids].tolist(),
                    leaf_path[ids].tolist()))
    return out


def _fit_session(pdf: pd.DataFrame, n_trees: int = N_TREES) -> pd.DataFrame:
    """Grow every tree of one session: tree t takes the psi samples of the pool with the smallest keys for t."""
    session = pdf["session_id"].iloc[0]
    psi = int(pdf["_psi"].iloc[0])
    base_seed = int(pdf["_tree_seed"].iloc[0]) & ((1 << 63) - 1)
    pdf = pdf.sort_values("row_no", kind="stable")
    x_all = np.vstack(pdf["features"].to_numpy()).astype(np.float64)
    keys = _tree_keys(pdf["_row_hash"].to_numpy().astype(np.int64).view(np.uint64), n_trees)
    take = min(psi, keys.shape[0])
    part = np.argpartition(keys, take - 1, axis=0)[:take] if take < keys.shape[0] else \
        np.tile(np.arange(keys.shape[0])[:, None], (1, n_trees))
    subsets = [np.sort(part[:, t]) for t in range(n_trees)]
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    trees = _grow_forest(x_all, subsets, np.random.default_rng(base_seed), max_depth)
    out = [{"session_id": session, "tree_id": t, "psi": psi, "n_features": x_all.shape[1], "feature": f,
            "threshold": th, "left": lf, "right": rg, "leaf_path": lp}
           for t, (f, th, lf, rg, lp) in enumerate(trees)]
    return pd.DataFrame(out, columns=[f.name for f in MODEL_SCHEMA.fields])


def _score_group(samples: pd.DataFrame, forest: pd.DataFrame) -> pd.DataFrame:
    """Score one chunk of a session's samples with that session's forest."""
    if samples.empty:
        return pd.DataFrame({"session_id": [], "row_no": [], "iso_score": []})
    x = np.vstack(samples["features"].to_numpy()).astype(np.float64)
    total = np.zeros(x.shape[0])
    rows = np.arange(x.shape[0])
    psi = int(forest["psi"].iloc[0])
    for feat, thr, lft, rgt, path in zip(forest["feature"], forest["threshold"], forest["left"],
                                         forest["right"], forest["leaf_path"]):
        feat, thr = np.asarray(feat), np.asarray(thr)
        lft, rgt, path = np.asarray(lft), np.asarray(rgt), np.asarray(path)
        node = np.zeros(x.shape[0], dtype=np.int64)
        active = feat[node] >= 0
        while active.any():
            idx = rows[active]
            f = feat[node[idx]]
            go_left = x[idx, f] < thr[node[idx]]
            node[idx] = np.where(go_left, lft[node[idx]], rgt[node[idx]])
            active = feat[node] >= 0
        total += path[node]
    mean_path = total / len(forest)
    # A forest grown on one sample tells nothing: its score is that of an average path.
    usual = float(average_path_length(psi))
    score = np.power(2.0, -mean_path / usual) if usual > 0 else np.full(len(samples), 0.5)
    return pd.DataFrame({"session_id": samples["session_id"].to_numpy(),
                         "row_no": samples["row_no"].to_numpy(), "iso_score": score})


def wide_features(samples: DataFrame, limits: DataFrame) -> DataFrame:
    """One row per sample: standardised values of the limited parameters, in configuration order.

    Computed from the wide samples with one per-session aggregate (partial, map-side) and a
    projection. A parameter the session never recorded becomes a constant 0: trees only split on
    features that vary, so it takes no part, exactly as if it were left out. NULL values are 0 (the
    session mean after standardising); zero spread divides by 1.
    """
    order = sorted((r.param_ord, r.parameter) for r in limits.select("param_ord", "parameter")
                   .where(F.col("parameter").isin(samples.columns)).distinct().collect())
    cols = [p for _, p in order]
    stats = samples.groupBy("session_id").agg(
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(cols)])
    feats = [F.coalesce((F.col(c) - F.col(f"_m{i}"))
                        / F.when(F.col(f"_s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"_s{i}")), F.lit(0.0))
             for i, c in enumerate(cols)]
    return samples.join(stats, "session_id").select("session_id", "row_no", F.array(*feats).alias("features"))


def feature_rows(standardised: DataFrame) -> DataFrame:
    """One row per sample: its feature vector (parameters present in the session, configuration order)."""
    return standardised.groupBy("session_id", "row_no").agg(
        F.sort_array(F.collect_list(F.struct("param_ord", "std_value"))).alias("_f")).select(
        "session_id", "row_no", F.col("_f.std_value").alias("features"))


CANDIDATE_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()), T.StructField("row_no", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())), T.StructField("_psi", T.LongType()),
    T.StructField("_row_hash", T.LongType()), T.StructField("_tree_seed", T.LongType()),
])


def candidates(features: DataFrame, max_samples: int = MAX_SAMPLES, seed: int = SEED, pool: int = POOL) -> DataFrame:
    """The pool of each session: all samples of a small one, about ``pool`` of a large one, chosen by their hash.

    The margin keeps a pool from falling short of ``max_samples`` by chance.
    """
    n = features.groupBy("session_id").agg(F.count(F.lit(1)).alias("_n"))
    row_hash = F.xxhash64(F.lit(seed), F.col("session_id"), F.col("row_no"))
    share = F.lit(pool + 10 * math.sqrt(pool)) / F.col("_n")
    return (features.join(n, "session_id").where(F.pmod(F.xxhash64(F.lit("pool"), row_hash), F.lit(1 << 40)) < share * float(1 << 40))
            .withColumn("_psi", F.least(F.col("_n"), F.lit(max_samples)).cast("long"))
            .withColumn("_row_hash", row_hash)
            .withColumn("_tree_seed", F.xxhash64(F.lit(seed), F.lit("tree"), F.col("session_id")))
            .select(*CANDIDATE_SCHEMA.fieldNames()))


def fit(features: DataFrame, n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES, seed: int = SEED) -> DataFrame:
    """The forest table: one row per (session, tree) with node arrays.

    Explicit hash partitioning by session keeps the Python work spread over all cores; adaptive
    execution would otherwise merge these small-but-CPU-heavy partitions into one or two.
    """
    rows = candidates(features, max_samples, seed)
    parts = max(1, rows.sparkSession.sparkContext.defaultParallelism * 2)
    return rows.repartition(parts, "session_id").groupBy("session_id").applyInPandas(
        lambda pdf: _fit_session(pdf, n_trees), MODEL_SCHEMA)


def score(features: DataFrame, model: DataFrame, chunk: int = SCORE_CHUNK) -> DataFrame:
    """Isolation score of every sample, scoring bounded chunks of each session."""
    parts = max(1, features.sparkSession.sparkContext.defaultParallelism * 2)
    samples = features.withColumn("_chunk", F.floor(F.col("row_no") / F.lit(chunk)))
    chunks = features.select("session_id", F.floor(F.col("row_no") / F.lit(chunk)).alias("_chunk")).distinct()
    forest = model.join(chunks, "session_id").repartition(parts, "session_id", "_chunk")
    samples = samples.repartition(parts, "session_id", "_chunk")
    return (samples.groupBy("session_id", "_chunk")
            .cogroup(forest.groupBy("session_id", "_chunk"))
            .applyInPandas(lambda a, b: _score_group(a, b), SCORE_SCHEMA))


def quantile_per_group(df: DataFrame, key: str, value: str, q: float, buckets: int = 1 << 20) -> DataFrame:
    """Exact ``q`` quantile per group with linear interpolation (position q * (n - 1), 0-based).

    Values are counted in equal-width buckets over each group's range; prefix sums over the (small)
    bucket table locate the two order statistics, and only the different values of their buckets are ranked.
    """
    stats = df.groupBy(key).agg(F.count(value).alias("_n"), F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(buckets))
    b = F.when(F.col("_hi") > F.col("_lo"),
               F.least(F.floor((F.col(value) - F.col("_lo")) / width), F.lit(buckets - 1))).otherwise(F.lit(0))
    d = df.filter(F.col(value).isNotNull()).join(stats, key).withColumn("_b", b.cast("long"))
    counts = d.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy("_b")
    counts = counts.withColumn("_end", F.sum("_c").over(w)).withColumn("_start", F.col("_end") - F.col("_c"))
    pos = F.lit(q) * (F.col("_n") - 1)
    targets = stats.withColumn("_k0", F.floor(pos).cast("long")).withColumn(
        "_k1", F.least(F.col("_k0") + 1, F.col("_n") - 1)).withColumn("_frac", pos - F.floor(pos))
    need = (targets.join(counts, key)
            .filter(((F.col("_k0") >= F.col("_start")) & (F.col("_k0") < F.col("_end")))
                    | ((F.col("_k1") >= F.col("_start")) & (F.col("_k1") < F.col("_end"))))
            .select(key, "_b", "_start"))
    equal = d.join(need, [key, "_b"]).groupBy(key, "_b", "_start", value).agg(F.count(F.lit(1)).alias("_equal"))
    ranked = equal.withColumn("_next", F.col("_start") + F.sum("_equal").over(Window.partitionBy(key, "_b").orderBy(value)))
    picks = ranked.join(targets.select(key, "_k0", "_k1", "_frac"), key)
    at = lambda k: (F.col(k) < F.col("_next")) & (F.col(k) >= F.col("_next") - F.col("_equal"))
    v = picks.groupBy(key).agg(F.max(F.when(at("_k0"), F.col(value))).alias("_v0"),
                               F.max(F.when(at("_k1"), F.col(value))).alias("_v1"), F.first("_frac").alias("_frac"))
    return v.select(key, (F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0"))).alias("cut"))


def outliers(scores: DataFrame, contamination: float = CONTAMINATION) -> DataFrame:
    """Flag samples scoring strictly above their session's (1 - contamination) quantile."""
    cut = quantile_per_group(scores, "session_id", "iso_score", 1.0 - contamination)
    return scores.join(cut, "session_id").select(
        "session_id", "row_no", "iso_score", (F.col("iso_score") > F.col("cut")).alias("iso_outlier"))


def multivariate_events(flags: DataFrame, samples: DataFrame, gap: float = MULTIVARIATE_GAP_S,
                        min_run: int = MIN_RUN) -> DataFrame:
    """Runs of outlier samples (gap at most ``gap`` s) with at least ``min_run`` samples."""
    out = flags.filter("iso_outlier").join(samples.select("session_id", "row_no", "t_rel_s"), ["session_id", "row_no"])
    runs = gap_runs(out, ["session_id"], "row_no", "t_rel_s", gap, out="first_row_no")
    ev = runs.groupBy("session_id", "first_row_no").agg(
        F.min_by("t_rel_s", "row_no").alias("t_start_s"), F.max_by("t_rel_s", "row_no").alias("t_end_s"),
        F.count(F.lit(1)).alias("n_samples")).filter(F.col("n_samples") >= min_run)
    return ev.select(
        "session_id", F.lit("multivariate").alias("parameter"), "first_row_no", F.lit("").alias("unit"),
        F.lit("SYSTEM").alias("subsystem"), F.lit("YELLOW").alias("severity"),
        F.lit("IsolationForest").alias("method"), "t_start_s", "t_end_s",
        F.lit(None).cast("double").alias("peak_value"), F.lit(None).cast("double").alias("nominal"), "n_samples")


@dataclass
class IsolationForestJob:
    """Features, model, scores and outlier flags of the per-session forests."""

    samples: DataFrame
    limits: DataFrame
    n_trees: int = N_TREES
    max_samples: int = MAX_SAMPLES
    seed: int = SEED
    contamination: float = CONTAMINATION

    @cached_property
    def features(self) -> DataFrame:
        return materialize(wide_features(self.samples, self.limits))

    @cached_property
    def model(self) -> DataFrame:
        return materialize(fit(self.features, self.n_trees, self.max_samples, self.seed))

    @cached_property
    def scores(self) -> DataFrame:
        return materialize(score(self.features, self.model))

    @cached_property
    def outliers(self) -> DataFrame:
        return outliers(self.scores, self.contamination)
