"""The Spark jobs against straightforward pandas versions on small campaign folders (odd rows included)."""

import math

import pandas as pd
import pytest

import bruteforce as bf
from conftest import dataset_dirs
from aitlens.operators import cluster
from aitlens.plans import log_queries, telemetry_queries
from aitlens.plans.campaign import Campaign


def _pdf(df):
    return df.toPandas()


def _bases(root):
    bases = dataset_dirs(root)
    if not bases:
        pytest.skip("no small campaign folder")
    return bases


def _eq(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float):
        return b is not None and not (isinstance(b, float) and math.isnan(b)) and abs(a - b) <= tol * max(1, abs(a))
    return a == b


def _compare(got: pd.DataFrame, want: pd.DataFrame, key, cols, tol=1e-9):
    g = {tuple(r[k] for k in key): r for r in got.to_dict("records")}
    w = {tuple(r[k] for k in key): r for r in want.to_dict("records")}
    assert set(g) == set(w), (sorted(set(g) - set(w))[:5], sorted(set(w) - set(g))[:5])
    bad = [(k, c, g[k][c], w[k][c]) for k in w for c in cols if not _eq(w[k][c], g[k][c], tol)]
    assert not bad, bad[:10]


def test_log_events(spark, data_root):
    for base in _bases(data_root):
        c = Campaign(spark, base)
        got = _pdf(c.log_events)
        want = bf.log_events(pd.read_parquet(f"{base}/log_lines.parquet"))
        got["ts"] = [None if pd.isna(x) else pd.Timestamp(x).tz_localize("UTC") if pd.Timestamp(x).tzinfo is None
                     else pd.Timestamp(x) for x in got.ts]
        want["ts"] = [None if x is None else pd.Timestamp(x) for x in want.ts]
        _compare(got, want, ["session_id", "file_name", "line_no"],
                 ["level", "subsystem", "message", "code", "raw", "parsed", "t_rel_s"], tol=1e-6)


def test_samples_and_detectors(spark, data_root):
    for base in _bases(data_root):
        c = Campaign(spark, base)
        smp = bf.samples(pd.read_parquet(f"{base}/telemetry.parquet"))
        got = _pdf(c.samples)
        _compare(got, smp, ["session_id", "row_no"], ["t_rel_s", *bf.PARAMS], tol=1e-9)
        limits = pd.read_parquet(f"{base}/param_limits.parquet")
        rows = bf.detector_rows(smp, limits)
        got_rows = _pdf(c.detector_rows.select("session_id", "row_no", "parameter", "value", "status", "z", "z_flag"))
        _compare(got_rows, rows, ["session_id", "row_no", "parameter"], ["value", "status", "z", "z_flag"], tol=1e-6)
        ev = bf.anomaly_events(rows)
        got_ev = _pdf(c.anomaly_events)
        _compare(got_ev, ev, ["session_id", "parameter", "first_row_no"],
                 ["unit", "subsystem", "severity", "method", "t_start_s", "t_end_s", "peak_value", "nominal", "n_samples"])


def test_incidents_match_all_pairs(spark, data_root):
    for base in _bases(data_root):
        c = Campaign(spark, base)
        ev = bf.log_events(pd.read_parquet(f"{base}/log_lines.parquet"))
        links, incs, members = bf.incidents(ev)
        got_links = _pdf(cluster.event_links(c.significant, c.vectors))
        want_links = pd.DataFrame(links, columns=["session_id", "file_a", "line_a", "file_b", "line_b", "distance"])
        _compare(got_links, want_links, ["session_id", "file_a", "line_a", "file_b", "line_b"], ["distance"], tol=1e-9)
        got_inc = _pdf(c.incidents)
        want_inc = pd.DataFrame(incs)
        for col in ("subsystems", "codes", "sample_messages"):
            got_inc[col] = got_inc[col].map(list)
        _compare(got_inc, want_inc, ["session_id", "incident_id"],
                 ["severity", "n_events", "t_start_s", "t_end_s", "duration_s", "representative_message", "subsystems",
                  "codes", "sample_messages"])
        got_m = _pdf(c.clustering.members)
        want_m = pd.DataFrame(members, columns=["session_id", "file_name", "line_no", "incident_id"])
        _compare(got_m, want_m, ["session_id", "file_name", "line_no"], ["incident_id"])


def test_quarantines(spark, data_root):
    for base in _bases(data_root):
        q = _pdf(telemetry_queries.telemetry_quarantine(spark, base))
        raw = pd.read_parquet(f"{base}/telemetry.parquet").drop_duplicates(["session_id", "row_no"])
        bad = raw[[bf.parse_iso(x) is None for x in raw.ts]]
        assert sorted(zip(q.session_id, q.row_no)) == sorted(zip(bad.session_id, bad.row_no))
        lq = _pdf(log_queries.log_quarantine(spark, base))
        ev = bf.log_events(pd.read_parquet(f"{base}/log_lines.parquet"))
        assert len(lq) == int((~ev.parsed).sum())
