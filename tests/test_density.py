"""Density clustering against plain neighbour lists, on log lines made up for the test."""

from datetime import datetime, timedelta

import numpy as np

import bruteforce as bf
from aitlens.operators import cluster, density, textvec
from aitlens.sources import logs

SETTINGS = [(eps, least) for eps in (0.25, 0.35, 0.45) for least in (2, 3, 5)]


def plain_clusters(events, links, eps, least):
    """Clusters (sets of core and border events) from the list of all links; a border event may join any neighbour's."""
    near = {e: {e} for e in events}
    for a, b, distance in links:
        if distance <= eps:
            near[a].add(b)
            near[b].add(a)
    core = {e for e in events if len(near[e]) >= least}
    clusters, seen = [], set()
    for start in sorted(core):
        if start not in seen:
            todo, found = [start], {start}
            while todo:
                found |= (new := (near[todo.pop()] & core) - found)
                todo += new
            seen |= found
            clusters.append(found)
    border = {e: {k for k, c in enumerate(clusters) if near[e] & c} for e in events if e not in core and near[e] & core}
    return clusters, border


def test_sweep_equals_plain_clustering(spark):
    rng = np.random.default_rng(12)
    words = ["valve", "pump", "bus", "link", "lost", "high", "low", "reset"]
    lines = []
    for session, size in (("A", 90), ("B", 60), ("C", 1)):
        for i in range(size):
            message = " ".join(rng.choice(words, size=int(rng.integers(1, 5)))) if rng.random() < 0.9 else "!!"
            stamp = datetime(2026, 3, 1) + timedelta(seconds=int(rng.integers(0, 5000)))
            lines.append((len(lines), session, f"test_session_{session}.log", i + 1,
                          f"{stamp:%Y-%m-%dT%H:%M:%S} [{rng.choice(['WARNING', 'CRITICAL'])}] {rng.choice(['EPS', 'TCS', 'COMMS'])} | {message}", stamp))
    frame = spark.createDataFrame(lines, logs.LOG_LINES_SCHEMA)
    sig = cluster.significant_events(logs.log_events(frame)).cache()
    vectors = textvec.event_vectors(sig).cache()
    nodes = cluster.event_nodes(sig, vectors, cluster.TIME_WEIGHT).cache()
    links = [((s, a), (s, b), d) for s, _, a, _, b, d in bf.incidents(bf.log_events(frame.toPandas()))[0]]
    levels = {(r.session_id, r.line_no): r.level for r in sig.collect()}

    found = {}
    for r in density.density_labels(nodes, vectors, SETTINGS).collect():
        found.setdefault((r.eps, r.min_samples), {}).setdefault((r.session_id, r.label), set()).add((r.session_id, r.node.line_no))
    counts = {(r.eps, r.min_samples): tuple(r)[2:] for r in density.sweep(sig, nodes, vectors, SETTINGS).collect()}
    assert len(counts) == 9
    for setting in SETTINGS:
        clusters, border = plain_clusters(levels, links, *setting)
        got = sorted(found.get(setting, {}).values(), key=lambda c: min(c - set(border)))
        assert [c - set(border) for c in got] == clusters
        assert all(sum(e in c for c in got) == 1 and any(e in got[k] for k in near) for e, near in border.items())
        held = set().union(*clusters, border)
        assert counts[setting] == (len(clusters), len(held), len(levels) - len(held),
                                   sum(level == "CRITICAL" for e, level in levels.items() if e not in held))
    assert any(plain_clusters(levels, links, *s)[1] for s in SETTINGS)
    incidents = cluster.cluster_incidents(sig, vectors, eps=0.35, min_samples=3)
    assert incidents.incidents.count() == counts[0.35, 3][0] and incidents.noise.count() == counts[0.35, 3][2]
