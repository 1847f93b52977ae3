"""Operator-level tests on small frames built here (all rows below are made up for the tests)."""

import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import bruteforce as bf
from aitlens.functions.text import mask_numbers, terms
from aitlens.operators import cluster, detect, iforest
from aitlens.operators.ordering import dense_index, gap_runs
from aitlens.sources import logs, telemetry
from aitlens.sources.config import HINTS_SCHEMA, KB_SCHEMA, LIMITS_SCHEMA

T0 = datetime(2026, 3, 14, 9, 0, 0, tzinfo=timezone.utc)


def _lines(spark, texts, session="S1"):
    rows = [(i, session, "test_session_S1.log", i + 1, t, T0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, logs.LOG_LINES_SCHEMA)


# ---- log grammar ------------------------------------------------------------------------------------
ODD_LINES = [
    "# header comment",
    "   ",
    "",
    "2026-03-14T09:00:00 [INFO    ] EPS     | Bus voltage 30.91 V (EPS-4000)",
    "2026-03-14T09:00:30Z [DEBUG   ] EGSE    | Ground station heartbeat ok, round trip 5 ms (EGSE-3000)",
    "2026-03-14 09:01:02.500+01:00 [WARNING] TCS | glued code(TCS-5000)",
    "2026-13-14T09:01:02 [ERROR   ] COMMS   | impossible month keeps parsed (COMMS-611)",
    "2026-03-14T09:01:05 [error   ] COMMS   | lower-case level",
    "  2026-03-14T09:01:05 [INFO    ] COMMS   | indented",
    "2026-03-14T09:01:06 [FATAL   ] OBC     | fatal is a level (OBC-2110)\r",
    "Traceback (most recent call last):",
    "2026-03-14T09:01:07 [INFO    ] PL      | Temperatur 5 °C erreicht, Gerät ok (PL-8000)   ",
    "2026-03-14T09:01:08 [CRITICAL] AOCS    | (AOCS-6110)",
]


def test_log_grammar_matches_python_rules(spark):
    df = _lines(spark, ODD_LINES)
    got = logs.log_events(df).toPandas().set_index("line_no").sort_index()
    want = bf.log_events(df.toPandas()).set_index("line_no").sort_index()
    assert list(got.index) == list(want.index)
    for col in ("level", "subsystem", "message", "code", "raw", "parsed"):
        assert [None if pd.isna(x) else x for x in got[col]] == [None if pd.isna(x) else x for x in want[col]], col
    assert got.loc[7, "parsed"] and pd.isna(got.loc[7, "ts"])          # impossible month: parsed, no stamp
    assert got.loc[6, "code"] is None and "(TCS-5000)" in got.loc[6, "message"]
    assert got.loc[10, "level"] == "FATAL" and got.loc[10, "raw"].endswith(")")
    assert got.loc[6, "t_rel_s"] == 0.0                                # +01:00 makes it the earliest stamp
    assert got.loc[4, "t_rel_s"] == pytest.approx(3600 - 62.5)


def test_mask_and_terms(spark):
    df = spark.createDataFrame([("Bus voltage RED LOW limit violated (27.4 V)",), ("Step 12 started",),
                                ("band(TCS-5000)",), ("x y",)], "m string")
    out = df.select(mask_numbers(F.col("m")).alias("k")).select("k", terms(F.col("k")).alias("t")).collect()
    assert out[0].k == "bus voltage red low limit violated (<num> v)"
    assert out[1].k == "step <num> started"
    assert out[2].k == "band(tcs<num>)"
    assert out[1].t == ["step", "num", "started", "step num", "num started"]
    assert out[3].t == []


# ---- chunked ordering helpers agree with plain windows -------------------------------------------------
def test_dense_index_and_gap_runs_across_chunks(spark):
    rng = np.random.default_rng(3)
    rows = []
    for s in ("A", "B"):
        row_nos = np.sort(rng.choice(np.arange(2, 400), size=150, replace=False))
        t = np.cumsum(rng.choice([1.0, 2.0, 20.0, -3.0], size=150, p=[0.6, 0.2, 0.15, 0.05]))
        rows += [(s, int(r), float(x)) for r, x in zip(row_nos, t)]
    df = spark.createDataFrame(rows, "session_id string, row_no long, t double")
    got = dense_index(df, ["session_id"], "row_no", span=16).toPandas()
    want = df.withColumn("w", F.row_number().over(Window.partitionBy("session_id").orderBy("row_no")) - 1).toPandas()
    m = got.merge(want, on=["session_id", "row_no"])
    assert len(m) == 300 and (m.idx == m.w).all()
    runs = gap_runs(df, ["session_id"], "row_no", "t", 15.0, span=16).toPandas()
    for s, g in runs.sort_values("row_no").groupby("session_id"):
        starts, prev = [], None
        for r in g.itertuples():
            if prev is None or r.t - prev > 15.0:
                starts.append(r.row_no)
            assert r.run_start == starts[-1]
            prev = r.t


def test_rolling_z_blocks_match_single_block(spark):
    rng = np.random.default_rng(5)
    vals = rng.normal(10, 1, 500)
    vals[100:110] = np.nan
    vals[200:260] = 7.0                      # constant window: zero spread -> no z
    vals[300] = 30.0
    rows = [("S", i, "p", None if np.isnan(v) else float(v)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "session_id string, sample_idx long, parameter string, value double")
    big = detect.rolling_z(df).toPandas().sort_values("sample_idx")
    small = detect.rolling_z(df, block=64).toPandas().sort_values("sample_idx")
    assert np.allclose(big.z.astype(float).fillna(-999), small.z.astype(float).fillna(-999))
    assert big.z.iloc[259] is None or math.isnan(big.z.iloc[259])
    assert bool(big.z_flag.iloc[300]) and not big.z_flag.iloc[299]
    assert big.z.iloc[28] is None or math.isnan(big.z.iloc[28])     # 29 values: too few


def test_drift_scores_equal_window_aggregates_across_batches(spark):
    rng = np.random.default_rng(8)
    rows = [(s, i, p, None if rng.random() < 0.1 else float("inf") if (s, i) == ("B", 60) else 0.1 if i % 150 > 90 else rng.normal(5, 1))
            for s, n in (("A", 400), ("B", 90), ("C", 3)) for p in ("p", "q") for i in range(n)]
    df = spark.createDataFrame(rows, "session_id string, sample_idx long, parameter string, value double")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 7)
    try:
        scored = detect.rolling_scores(df, [5, 40], block=64)
        got = {tuple(r)[:3]: tuple(r)[3:] for r in scored.select("session_id", "parameter", "sample_idx", "z_5", "z_40").collect()}
    finally:
        spark.conf.set(setting, before)
    assert "Window" not in scored._jdf.queryExecution().executedPlan().toString()
    order = "OVER (PARTITION BY session_id, parameter ORDER BY sample_idx ROWS BETWEEN {} PRECEDING AND CURRENT ROW)"
    z = [f"CASE WHEN value IS NOT NULL AND count(value) {w} >= {size // 2} AND stddev_samp(value) {w} > 0 "
         f"THEN (value - avg(value) {w}) / stddev_samp(value) {w} END AS z_{size}" for size in (5, 40) for w in [order.format(size - 1)]]
    want = {tuple(r)[:3]: tuple(r)[3:] for r in df.selectExpr("session_id", "parameter", "sample_idx", *z).collect()}
    assert len(got) == len(rows) and repr(sorted(got.items())) == repr(sorted(want.items()))


def test_limit_bounds_and_gap_boundary(spark):
    limits = spark.createDataFrame([(1, "eps_bus_voltage_v", "V", 31.0, 0.1, 29.5, 32.5, 28.0, 33.6, None)],
                                   LIMITS_SCHEMA)
    vals = [28.0, 28.01, 29.5, 31.0, 32.5, 33.6, None]
    long = spark.createDataFrame([("S", i, float(i), "eps_bus_voltage_v", 1, v) for i, v in enumerate(vals)],
                                 "session_id string, row_no long, t_rel_s double, parameter string, param_ord int, value double")
    got = [r.status for r in detect.classify(long, limits).orderBy("row_no").collect()]
    assert got == ["RED", "YELLOW", "YELLOW", "NOMINAL", "YELLOW", "RED", "NOMINAL"]
    rows = spark.createDataFrame(
        [("S", "eps_bus_voltage_v", r, t, 27.0, "RED", False, "V", 31.0) for r, t in ((1, 0.0), (2, 15.0), (3, 31.0))],
        "session_id string, parameter string, row_no long, t_rel_s double, value double, status string, "
        "z_flag boolean, unit string, nominal double")
    ev = detect.anomaly_events(rows).orderBy("first_row_no").collect()
    assert [(e.first_row_no, e.n_samples) for e in ev] == [(1, 2), (3, 1)]


# ---- knowledge base and briefings ------------------------------------------------------------------------
def _kb(spark):
    kb_rows = [(1, "EPS-410", "power", ["c1"], ["a1"], ["r1"]), (2, "COMMS-611", "rf", ["c2"], ["a2"], []),
               (3, "EGSE-311", "ground", ["c3"], ["a3"], []), (4, "EPS-4101", "hidden", ["c"], ["a"], [])]
    hints = [(1, "downlink", "COMMS-611"), (2, "link", "EGSE-311"), (3, "voltage", "EPS-410"), (4, "ghost", "XX-1")]
    return spark.createDataFrame(kb_rows, KB_SCHEMA), spark.createDataFrame(hints, HINTS_SCHEMA)


# ---- isolation forest ----------------------------------------------------------------------------------------
def test_quantile_per_group_is_exact(spark):
    rng = np.random.default_rng(9)
    rows = [("A", i, float(v)) for i, v in enumerate(rng.random(1001))]
    rows += [("B", i, float(v)) for i, v in enumerate(np.round(rng.random(37), 2))]
    rows += [("C", 0, 0.5)]
    df = spark.createDataFrame(rows, "session_id string, row_no long, iso_score double")
    got = {r.session_id: r.cut for r in iforest.quantile_per_group(df, "session_id", "iso_score", 0.98, buckets=64).collect()}
    pdf = pd.DataFrame(rows, columns=["s", "r", "v"])
    for s, g in pdf.groupby("s"):
        assert got[s] == pytest.approx(np.percentile(g.v, 98), abs=1e-12)


def test_a_session_of_one_sample_has_a_score(spark):
    one = spark.createDataFrame([("S", 1, [0.0, 0.0])], "session_id string, row_no long, features array<double>")
    flags = iforest.outliers(iforest.score(one, iforest.fit(one, n_trees=5))).collect()
    assert [(r.iso_score, r.iso_outlier) for r in flags] == [(0.5, False)]


def test_trees_draw_from_a_bounded_pool(spark, monkeypatch):
    feats = spark.range(5000).selectExpr("'S' session_id", "id row_no", "array(cast(id as double)) features")
    pool = iforest.candidates(feats, pool=400)
    assert 400 <= pool.count() <= 800 and pool.select("_psi").distinct().collect()[0][0] == 256
    assert {r.row_no for r in pool.collect()} == {r.row_no for r in iforest.candidates(feats.repartition(9), pool=400).collect()}


def test_iforest_deterministic_and_finds_outliers(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(600):
        x = rng.normal(0, 1, 3)
        if 300 <= i < 310:
            x = x + 8.0
        rows += [("S", i, p, j, float(v)) for j, (p, v) in enumerate(zip(["a", "b", "c"], x))]
    std = spark.createDataFrame(rows, "session_id string, row_no long, parameter string, param_ord int, std_value double")
    feats = iforest.feature_rows(std)
    s1 = iforest.score(feats, iforest.fit(feats, n_trees=50)).toPandas().sort_values("row_no")
    s2 = iforest.score(feats.repartition(7), iforest.fit(feats.repartition(3), n_trees=50)).toPandas().sort_values("row_no")
    assert np.allclose(s1.iso_score.to_numpy(), s2.iso_score.to_numpy())
    assert s1.iso_score.between(0, 1).all()
    inside = s1.row_no.between(300, 309)
    assert s1.iso_score[inside].mean() > s1.iso_score[~inside].mean() + 0.1
    flags = iforest.outliers(spark.createDataFrame(s1)).toPandas()
    n = len(flags)
    assert flags.iso_outlier.sum() == n - 1 - math.floor(0.98 * (n - 1))


# ---- clustering against all pairs on generated logs ----------------------------------------------------
def test_links_match_all_pairs_on_generated_logs(spark):
    """Made-up log lines: few words, shared and disjoint vocabularies, token-less messages, NULL stamps."""
    from aitlens.operators import cluster, textvec

    rng = np.random.default_rng(21)
    words = ["valve", "pump", "bus", "link", "lost", "high", "low", "reset", "temp", "rate"]
    lines = []
    for s in ("A", "B"):
        for i in range(70):
            k = int(rng.integers(0, 4))
            msg = " ".join(rng.choice(words, size=k)) if k else str(rng.choice(["!!", "-", "x"]))
            if rng.random() < 0.3:
                msg += f" {int(rng.integers(0, 99))}"
            level = str(rng.choice(["WARNING", "ERROR", "CRITICAL"]))
            sub = str(rng.choice(["EPS", "TCS", "COMMS"]))
            stamp = (T0 + timedelta(seconds=int(rng.integers(0, 5000)))).strftime("%Y-%m-%dT%H:%M:%S")
            if rng.random() < 0.05:
                stamp = "2026-13-01T00:00:00"
            lines.append((len(lines), s, f"test_session_{s}.log", i + 1, f"{stamp} [{level}] {sub} | {msg}", T0))
    df = spark.createDataFrame(lines, logs.LOG_LINES_SCHEMA)
    ev = logs.log_events(df)
    sig = cluster.significant_events(ev)
    vec = textvec.event_vectors(sig)
    got = {(r.session_id, r.file_a, r.line_a, r.file_b, r.line_b) for r in cluster.event_links(sig, vec).collect()}
    want_links, _, want_members = bf.incidents(bf.log_events(df.toPandas()))
    want = {tuple(x[:5]) for x in want_links}
    assert got == want and len(want) > 50
    members = cluster.cluster_incidents(sig, vec).members.collect()
    assert {(r.session_id, r.file_name, r.line_no, r.incident_id) for r in members} == set(want_members)
    assert len({(s, k) for s, _, _, k in want_members}) > 3


def test_template_pairs_link_like_all_event_pairs(spark):
    """Two templates belong together exactly if any two of their events link, whatever their times."""
    rng = np.random.default_rng(5)
    rows, weights = [], []
    for s in range(60):                       # two templates a session: same terms in part, few events each
        shared = float(rng.uniform(0.0, 0.9))
        subs = ("EPS", "EPS" if s % 2 else "TCS")
        for t in range(2):
            for i in range(int(rng.integers(1, 5))):
                key = (f"S{s}", f"f{t}", i)
                rows.append((*key, subs[t], f"m{t}", float(rng.uniform(0, 0.6)), 1.0))
                weights += [(*key, "both", shared ** 0.5), (*key, f"own{t}", (1 - shared) ** 0.5)]
    nodes = spark.createDataFrame(rows, "session_id string, file_name string, line_no long, subsystem string, "
                                        "masked string, tau double, h double")
    vectors = spark.createDataFrame(weights, "session_id string, file_name string, line_no long, term string, weight double")
    links = cluster.event_links(nodes, vectors, nodes=nodes).where("file_a <> file_b")
    want = {r.session_id for r in links.select("session_id").distinct().collect()}
    labels = cluster.incident_labels(nodes, vectors).collect()
    files = {}
    for r in labels:
        files.setdefault((r.session_id, r.label), set()).add(r.node.file_name)
    assert {s for (s, _), f in files.items() if len(f) == 2} == want and 5 < len(want) < 55


def test_new_parameter_needs_only_a_column_and_limits(spark):
    rows = spark.createDataFrame([("S", i + 2, f"2026-01-05T00:00:0{i}Z", 20.0 + i, i, T0) for i in range(3)],
                                 "session_id string, row_no long, ts string, pl_ccd_temp_c double, "
                                 "obc_frame_counter long, received_at timestamp")
    limits = spark.createDataFrame([("pl_ccd_temp_c", 8), ("eps_soc_pct", 3)], "parameter string, param_ord int")
    long = telemetry.telemetry_long(telemetry.telemetry_samples(telemetry.landed_rows(rows)), limits)
    assert sorted((r.parameter, r.value) for r in long.collect()) == [("pl_ccd_temp_c", v) for v in (20.0, 21.0, 22.0)]


def test_drift_scores_of_whole_samples_equal_those_of_single_values(spark):
    # Made-up values with missing ones, a constant stretch, and a session shorter than the window.
    rows = [(name, i + 2 * (i > 70), float(i), None if i % 17 == 3 else float(i * i % 23), 5.0 if i < 100 else float(i % 7))
            for name, n in (("a", 200), ("b", 40)) for i in range(n)]
    samples = spark.createDataFrame(rows, "session_id string, row_no long, t_rel_s double, p double, q double").withColumn(
        "ts", F.timestamp_seconds("row_no"))
    limits = spark.createDataFrame([(c, i, "V", 3.0, 1.0, 0.0, 20.0, 1.0, 21.0, c) for i, c in enumerate("pq")],
                                   "parameter string, param_ord int, unit string, nominal double, std double, red_low double, "
                                   "yellow_high double, yellow_low double, red_high double, description string")
    scored = detect.scored_samples(samples)
    assert scored.count() == len(rows)
    want = detect.detector_rows(samples, telemetry.telemetry_long(samples, limits), limits)
    got = detect.scored_rows(scored, limits).select(*want.columns)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    assert got.where("z is not null").count() > 200
