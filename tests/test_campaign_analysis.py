"""Campaign-wide analyses against plain versions of the same rules, on rows made up for the test."""

import math
from datetime import datetime, timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from aitlens.operators import detect, recall, shift, trend
from aitlens.sources.config import LIMITS_SCHEMA

T0 = datetime(2026, 3, 1)
LONG = "session_id string, row_no long, ts timestamp, t_rel_s double, parameter string, param_ord int, value double, sample_idx long"


@pytest.fixture(scope="module")
def limits(spark):
    return spark.createDataFrame([(1, "eps_v", "V", 28.0, 0.5, 27.0, 29.0, 26.0, 30.0, None), (2, "tcs_t", "C", 20.0, 0.0, 10.0, 30.0, 5.0, 35.0, None)],
                                 LIMITS_SCHEMA)


def series(rng, session, size, step=1.0, start=T0):
    rows = []
    for k in range(size):
        for order, (parameter, level) in enumerate((("eps_v", 28.0), ("tcs_t", 20.0)), 1):
            value = None if rng.random() < 0.1 else float(level + rng.normal() * 0.2 + (3 if k % 500 in (100, 101, 102, 350) else 0))
            rows.append((session, k + 2, start + timedelta(seconds=k * step), k * step, parameter, order, value, k))
    return rows


def near(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_telemetry_shift_equals_plain_windows(spark, limits, monkeypatch):
    monkeypatch.setattr(shift, "GROUP", 3)
    monkeypatch.setattr(shift, "SIZES", 4)
    rng = np.random.default_rng(1)
    rows = series(rng, "A", 4000, 2.5) + series(rng, "B", 90) + [("C", 2, T0, 0.0, "eps_v", 1, 28.0, 0)]
    windows = [("A", k, float(a), float(a + rng.choice([0, 5, 70, 900, 6000]))) for k, a in enumerate(rng.uniform(0, 11000, 40))]
    windows += [("A", 90, 0.0, 1e6), ("A", 91, 30.0, 90.0), ("A", 92, None, None), ("B", 1, 200.0, 300.0), ("B", 2, 0.0, 10.0), ("C", 1, 0.0, 0.0)]
    incidents = spark.createDataFrame(windows, "session_id string, incident_id int, t_start_s double, t_end_s double")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in shift.incident_shift(incidents, spark.createDataFrame(rows, LONG), limits).collect()}
    want = {}
    for session, incident, start, end in windows:
        for parameter, std in (("eps_v", 0.5), ("tcs_t", 0.0)):
            own = [(r[3], r[6]) for r in rows if r[0] == session and r[4] == parameter and r[6] is not None]
            inside = [v for t, v in own if start is not None and start - 30 <= t <= end + 30]
            rest = [v for t, v in own if start is not None and not start - 30 <= t <= end + 30]
            if inside:
                mean, other = sum(inside) / len(inside), sum(rest) / len(rest) if rest else None
                want[session, incident, parameter] = (len(inside), mean, min(inside), max(inside), len(rest), other,
                                                      (mean - other) / std if rest and std else None)
    assert set(found) == set(want)
    assert all(near(a, b) for key in want for a, b in zip(found[key], want[key])), "values differ"


def test_similar_earlier_incidents_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    events, sets = [], {}
    for s in range(60):
        free = list(range(12))                         # a template belongs to one incident of a session
        rng.shuffle(free)
        for incident in range(1, 4):
            templates = [free.pop() for _ in range(int(rng.integers(1, 5)))] if s % 5 else [free.pop(free.index(incident))]
            start = None if rng.random() < 0.05 else T0 + timedelta(hours=int(rng.integers(0, 90)))
            sets[f"S{s}", incident] = (start, {(f"sub{t % 3}", f"message {t}") for t in templates})
            for t in templates:
                events += [(f"S{s}", incident, f"sub{t % 3}", f"message {t}", start), (f"S{s}", incident, f"sub{t % 3}", f"message {t}", None)]
    frame = spark.createDataFrame(events, "session_id string, incident_id int, subsystem string, masked string, ts timestamp")
    want = []
    for (session, incident), (start, own) in sets.items():
        past = []
        for (other, number), (began, templates) in sets.items():
            likeness = len(own & templates) / len(own | templates)
            if start and began and other != session and began < start and likeness >= 0.5:
                past.append((-likeness, -began.timestamp(), other, number, began))
        want += [(session, incident, k + 1, p[2], p[3], p[4], -p[0]) for k, p in enumerate(sorted(past)[:3])]
    assert sorted(tuple(r) for r in recall.similar_earlier(frame).collect()) == sorted(want) and len(want) > 200


def test_unit_trend_equals_plain_lines(spark, limits):
    rng = np.random.default_rng(7)
    rows, starts = [], {}
    for k, (session, size) in enumerate([("A", 51), ("B", 40), ("C", 7), ("D", 30), ("E", 30), ("F", 12)]):
        starts[session] = T0 + timedelta(days=5 * min(k, 3), hours=k if k < 3 else 0)
        rows += series(rng, session, size, start=starts[session])
    units = {"A": "u1", "B": "u1", "C": " u1", "D": "u2", "E": "u2", "missing": "u3", "F": "u1"}
    long = spark.createDataFrame(rows, LONG)
    found = trend.unit_trend(spark.createDataFrame(list(units.items()), "session_id string, unit_id string"), long, long, limits).collect()
    want = {}
    for unit in set(units.values()):
        for parameter, std in (("eps_v", 0.5), ("tcs_t", 0.0)):
            points = []
            for session in sorted(x for x, u in units.items() if u == unit and x in starts):
                values = [r[6] for r in rows if r[0] == session and r[4] == parameter and r[6] is not None]
                points.append(((starts[session] - datetime(1970, 1, 1)) / timedelta(days=1), session, median(values)))
            if points:
                x, y = np.array([p[0] for p in points]), np.array([p[2] for p in points])
                slope = float(((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()) if np.ptp(x) else None
                last = min(points, key=lambda p: (-p[0], p[1]))[2]
                want[unit, parameter] = (len(points), min(points)[2], last, slope, slope * float(np.ptp(x)) / std if slope is not None and std else None)
    assert {(r.unit_id, r.parameter) for r in found} == set(want)
    for r in found:
        assert all(near(a, b) or abs(a - b) < 1e-7 for a, b in zip(tuple(r)[2:], want[r.unit_id, r.parameter])), r


def test_drift_sweep_equals_separate_runs(spark, limits):
    rng = np.random.default_rng(9)
    long = spark.createDataFrame(series(rng, "A", 900) + series(rng, "B", 70), LONG).cache()
    windows = [("A", 90, 110, "EPS"), ("A", 340, 345, "TCS"), ("A", 700, 720, "EPS"), ("B", 0, 5, "EPS"), ("A", 95, 400, "EPS")]
    faults = spark.createDataFrame([(k, s, a, b, sub) for k, (s, a, b, sub) in enumerate(windows)],
                                   "fault_id long, session_id string, start_s int, end_s int, subsystem string")
    found = {(r.window_size, r.threshold): tuple(r)[2:] for r in detect.drift_sweep(long, long, limits, faults, [30, 60], [2.0, 4.0]).collect()}
    assert len(found) == 4
    for (size, threshold), got in found.items():
        rows = detect.classify(detect.rolling_z(long, window=size, threshold=threshold), limits)
        limit_hits = {(r.session_id, r.parameter, r.row_no) for r in rows.where("status <> 'NOMINAL'").collect()}
        events = detect.anomaly_events(rows).collect()
        meets = lambda e, f: e.session_id == f[0] and e.subsystem == f[3] and e.t_end_s >= f[1] and e.t_start_s <= f[2]
        drift_only = [e for e in events if not any(s == e.session_id and p == e.parameter and e.t_start_s <= no - 2 <= e.t_end_s
                                                   for s, p, no in limit_hits)]
        assert got == (len(events), len(drift_only), sum(not any(meets(e, f) for f in windows) for e in events),
                       sum(any(meets(e, f) for e in events) for f in windows))
    assert detect.drift_sweep(long.limit(0), long.limit(0), limits, faults, [30], [4.0]).collect()[0][2:] == (0, 0, 0, 0)
