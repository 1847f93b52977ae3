"""Straightforward single-machine versions of the jobs, used only as test oracles.

They follow the rules row by row with pandas and Python's ``re`` so the Spark jobs can be checked
against an independent formulation on small inputs.
"""

from __future__ import annotations

import math
import re
from datetime import datetime, timezone

import numpy as np
import pandas as pd

PARAMS = ["eps_bus_voltage_v", "eps_load_current_a", "eps_soc_pct", "tcs_radiator_temp_c", "tcs_cpu_temp_c",
          "aocs_wheel_speed_rpm", "comms_rx_power_dbm"]

_STAMP = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$", re.ASCII)
_LINE = re.compile(
    r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?)\s+\[([A-Z]+)\s*\]\s+"
    r"([A-Z0-9_]+)\s*\|(.*?)(?:\s+\(([A-Z]+-\d+)\))?\s*$", re.S)


def parse_iso(text):
    """Strict stamp -> aware UTC datetime, or None."""
    if text is None:
        return None
    m = _STAMP.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        micro = int((frac[1:] + "000000")[:6]) if frac else 0
        dt = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micro, tzinfo=timezone.utc)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18:
            return None
        dt = dt - sign * pd.Timedelta(hours=hh, minutes=mm).to_pytimedelta()
    return dt


def log_events(lines: pd.DataFrame) -> pd.DataFrame:
    d = lines.sort_values(["received_at", "line_id"]).drop_duplicates(["session_id", "file_name", "line_no"]).copy()
    rows = []
    for r in d.itertuples():
        raw = r.line[:-1] if r.line.endswith("\r") else r.line
        st = raw.lstrip()
        if st == "" or st.startswith("#") or raw.strip() == "":
            continue
        m = _LINE.match(raw)
        if m:
            stamp, level, sub, msg, code = m.groups()
            ts = parse_iso(stamp) if re.fullmatch(r"[0-9T :.+\-Z]+", stamp) else None
            rows.append((r.session_id, r.file_name, r.line_no, ts, level, sub, msg.strip(), code or None, raw, True))
        else:
            rows.append((r.session_id, r.file_name, r.line_no, None, "UNKNOWN", "UNKNOWN", raw.strip(), None, raw, False))
    ev = pd.DataFrame(rows, columns=["session_id", "file_name", "line_no", "ts", "level", "subsystem", "message",
                                     "code", "raw", "parsed"])
    first = {}
    for sid, ts in zip(ev.session_id, ev.ts):
        if not pd.isna(ts) and (sid not in first or ts < first[sid]):
            first[sid] = ts
    ev["t_rel_s"] = [None if pd.isna(t) else (t - first[s]).total_seconds() for s, t in zip(ev.session_id, ev.ts)]
    return ev


def samples(tm: pd.DataFrame) -> pd.DataFrame:
    tm = tm.sort_values(["received_at", "ts"]).copy()
    for p in PARAMS:
        tm[p] = tm[p].astype(float)
    first = tm.groupby(["session_id", "row_no"])[PARAMS].first()          # first non-NaN per column
    d = tm.drop_duplicates(["session_id", "row_no"]).drop(columns=PARAMS).merge(
        first.reset_index(), on=["session_id", "row_no"])
    d["ts_p"] = [parse_iso(x) for x in d.ts]
    d = d[d.ts_p.notna()].copy()
    d["ts"] = d.ts_p
    t0 = d.groupby("session_id")["ts"].transform("min")
    d["t_rel_s"] = [(a - b).total_seconds() for a, b in zip(d.ts, t0)]
    for p in PARAMS:
        d[p] = d[p].astype(float)
    return d.drop(columns=["ts_p", "received_at"]).sort_values(["session_id", "row_no"]).reset_index(drop=True)


def detector_rows(smp: pd.DataFrame, limits: pd.DataFrame) -> pd.DataFrame:
    params = [p for p in limits.parameter if p in PARAMS]
    out = []
    for sid, g in smp.groupby("session_id"):
        g = g.sort_values("row_no")
        for p in params:
            lim = limits[limits.parameter == p].iloc[0]
            v = g[p].to_numpy(dtype=float)
            z = np.full(len(v), np.nan)
            for i in range(len(v)):
                w = v[max(0, i - 59): i + 1]
                w = w[~np.isnan(w)]
                if np.isnan(v[i]) or len(w) < 30:
                    continue
                sd = w.std(ddof=1)
                if sd > 0:
                    z[i] = (v[i] - w.mean()) / sd
            for i, (rn, t) in enumerate(zip(g.row_no, g.t_rel_s)):
                x = v[i]
                if np.isnan(x):
                    st = "NOMINAL"
                elif x <= lim.red_low or x >= lim.red_high:
                    st = "RED"
                elif x <= lim.yellow_low or x >= lim.yellow_high:
                    st = "YELLOW"
                else:
                    st = "NOMINAL"
                out.append((sid, rn, t, p, None if np.isnan(x) else x, st, None if np.isnan(z[i]) else z[i],
                            bool(not np.isnan(z[i]) and abs(z[i]) > 4.0), lim.unit, lim.nominal))
    return pd.DataFrame(out, columns=["session_id", "row_no", "t_rel_s", "parameter", "value", "status", "z", "z_flag",
                                      "unit", "nominal"])


def anomaly_events(rows: pd.DataFrame) -> pd.DataFrame:
    f = rows[(rows.status != "NOMINAL") | rows.z_flag].sort_values(["session_id", "parameter", "row_no"])
    out = []
    for (sid, p), g in f.groupby(["session_id", "parameter"]):
        cur = []
        prev_t = None
        groups = []
        for r in g.itertuples():
            if prev_t is not None and r.t_rel_s - prev_t <= 15.0:
                cur.append(r)
            else:
                if cur:
                    groups.append(cur)
                cur = [r]
            prev_t = r.t_rel_s
        if cur:
            groups.append(cur)
        for grp in groups:
            vals = [x.value for x in grp]
            nom = grp[0].nominal
            mx, mn = max(vals), min(vals)
            peak = mx if abs(mx - nom) >= abs(mn - nom) else mn
            out.append((sid, p, grp[0].row_no, grp[0].unit, p.split("_")[0].upper(),
                        "RED" if any(x.status == "RED" for x in grp) else "YELLOW", "OOL/z-score",
                        grp[0].t_rel_s, grp[-1].t_rel_s, peak, nom, len(grp)))
    return pd.DataFrame(out, columns=["session_id", "parameter", "first_row_no", "unit", "subsystem", "severity",
                                      "method", "t_start_s", "t_end_s", "peak_value", "nominal", "n_samples"])


RANK = {"DEBUG": 0, "INFO": 1, "WARNING": 2, "ERROR": 3, "CRITICAL": 4}


def mask(msg: str) -> str:
    return re.sub(r"[-+]?\d+(\.\d+)?", "<num>", msg.lower())


def terms(text: str) -> list[str]:
    toks = re.findall(r"[^\W]{2,}", text)
    return toks + [a + " " + b for a, b in zip(toks, toks[1:])]


def incidents(ev: pd.DataFrame, eps: float = 0.45, w: float = 0.6):
    """All-pairs links, union-find components and incident rows."""
    sig = ev[ev.level.isin(["WARNING", "ERROR", "CRITICAL"])].copy()
    links, inc_rows, members = [], [], []
    for sid, g in sig.groupby("session_id"):
        g = g.sort_values(["file_name", "line_no"]).reset_index(drop=True)
        tl = [terms(mask(m)) for m in g.message]
        n = len(g)
        dfc = {}
        for t in tl:
            for term in set(t):
                dfc[term] = dfc.get(term, 0) + 1
        vecs = []
        for t in tl:
            tf = {}
            for term in t:
                tf[term] = tf.get(term, 0) + 1
            v = {k: c * (math.log((1 + n) / (1 + dfc[k])) + 1) for k, c in tf.items()}
            norm = math.sqrt(sum(x * x for x in v.values()))
            vecs.append({k: x / norm for k, x in v.items()} if norm > 0 else {})
        t = [0.0 if pd.isna(x) else x for x in g.t_rel_s]
        tmin, tmax = min(t), max(t)
        span = (tmax - tmin) or 1.0
        tau = [w * (x - tmin) / span for x in t]
        parent = list(range(n))

        def find(a):
            while parent[a] != a:
                parent[a] = parent[parent[a]]
                a = parent[a]
            return a

        for i in range(n):
            for j in range(i + 1, n):
                dot = sum(x * vecs[j].get(k, 0.0) for k, x in vecs[i].items())
                same = 1.0 if g.subsystem[i] == g.subsystem[j] else 0.0
                na = math.sqrt((1 if vecs[i] else 0) + 1 + tau[i] ** 2)
                nb = math.sqrt((1 if vecs[j] else 0) + 1 + tau[j] ** 2)
                dist = 1 - (dot + same + tau[i] * tau[j]) / (na * nb)
                if dist <= eps:
                    links.append((sid, g.file_name[i], g.line_no[i], g.file_name[j], g.line_no[j], dist))
                    parent[find(i)] = find(j)
        comps = {}
        for i in range(n):
            comps.setdefault(find(i), []).append(i)
        incs = []
        for idxs in comps.values():
            if len(idxs) < 2:
                continue
            m = g.loc[idxs].copy()
            m["rank"] = m.level.map(RANK)
            m["_tnull"] = m.t_rel_s.isna()
            m = m.sort_values(["rank", "_tnull", "t_rel_s", "file_name", "line_no"],
                              ascending=[False, True, True, True, True])
            tr = m.t_rel_s.dropna()
            tsv = m.sort_values(["ts", "file_name", "line_no"], na_position="last")
            incs.append(dict(session_id=sid, subsystems=sorted(set(m.subsystem)), severity=m.level.iloc[0],
                             rank=int(m["rank"].iloc[0]), n_events=len(m),
                             t_start_s=tr.min() if len(tr) else None, t_end_s=tr.max() if len(tr) else None,
                             representative_message=m.message.iloc[0], codes=sorted(set(m.code.dropna())),
                             sample_messages=list(m.message.iloc[:4]),
                             first=(tsv.ts.isna().iloc[0], tsv.ts.iloc[0], tsv.file_name.iloc[0], tsv.line_no.iloc[0]),
                             keys=list(zip(m.file_name, m.line_no))))
        incs.sort(key=lambda r: (-r["rank"], r["t_start_s"] is None, r["t_start_s"] or 0.0,
                                 r["first"][0], r["first"][1] if r["first"][1] is not None else 0, r["first"][2], r["first"][3]))
        for k, r in enumerate(incs, 1):
            r["incident_id"] = k
            d = None if r["t_start_s"] is None else round(r["t_end_s"] - r["t_start_s"], 1)
            r["duration_s"] = d
            inc_rows.append(r)
            members.extend((sid, f, ln, k) for f, ln in r["keys"])
    return links, inc_rows, members
