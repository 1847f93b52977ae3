"""Hard negatives against a comparison of all pairs, on vectors made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aitlens.llm import hard_negatives


def all_pairs(rows, is_anchor, scale=256, positives=5, negatives=5, percent=80):
    """The same result from every pair of rows, in plain Python."""
    usable = [(k, lab, [math.floor(scale * x) for x in v]) for k, v, lab in rows
              if k is not None and lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, (anchor, label, v) in enumerate(usable):
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), k, lab) for j, (k, lab, w) in enumerate(usable) if j != i)
        for score, positive, _ in [x for x in scored if x[2] == label][:positives]:
            fits = [x for x in scored if x[2] != label and percent * -score <= 100 * -x[0] <= 100 * -score]
            out += [(anchor, positive, n + 1, x[1], -score, -x[0]) for n, x in enumerate(fits[:negatives])]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("row", F.lit("mine")).repartition(3)


@pytest.mark.parametrize("leaf", [20, 2000])
def test_equals_all_pairs(spark, monkeypatch, leaf):
    monkeypatch.setattr(hard_negatives, "LEAF", leaf)
    monkeypatch.setattr(hard_negatives, "CHUNK", max(leaf, 150))
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(k, [float(np.float32(x)) for x in centres[k % 6] + rng.normal(size=8) * 0.3], int(rng.integers(3))) for k in range(600)]
    same = rows[0][1]
    rows += [(k, same, k % 2) for k in range(600, 900)]                       # one vector many times: ties
    rows += [(900, None, 1), (901, [None] + same[1:], 1), (902, [math.nan] + same[1:], 1), (903, [math.inf] + same[1:], 1),
             (904, same, None), (1000, [0.0] * 8, 1), rows[5], (1010, [-x for x in same], 77)]
    found = hard_negatives.mine(table(spark, rows), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == all_pairs(rows, lambda k: k % 10 == 0)


def test_large_components_and_few_rows(spark):
    rows = [(k, [float(3000 * k + 1), 7.5], k % 2) for k in range(12)]
    found = hard_negatives.mine(table(spark, rows), F.col("vec_id") >= 0, percent=50)
    assert sorted(tuple(r) for r in found.collect()) == all_pairs(rows, lambda k: True, percent=50)
    for few in ([], rows[:1], rows[:2]):
        assert hard_negatives.mine(table(spark, few), F.lit(True)).collect() == []


def test_subtrees_are_ruled_out():
    rng = np.random.default_rng(4)
    rows = np.concatenate([rng.normal(size=(500, 4)) + 40 * np.eye(4)[k] for k in range(4)])
    tree = hard_negatives.HyperplaneTree(rows, float((rows * rows).sum(axis=1).max()), 100_000)
    ranges = {}
    leaf = tree.place(rows, ranges)
    for (node, k), (_, low, high) in ranges.items():
        tree.nodes[node].low[:, k], tree.nodes[node].high[:, k] = low, high
    scores = rows[:50] @ rows.T
    low, high = np.sort(scores, axis=1)[:, -5], scores.max(axis=1)
    reached = tree.reached(rows[:50], low, high)
    assert all(reached[q, leaf[x]] for q, x in zip(*np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]))))
    assert reached.mean() < 0.5
