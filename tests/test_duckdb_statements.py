"""Jobs compared with their DuckDB statements on small campaign folders (odd rows included)."""

import duckdb
import pytest

from conftest import dataset_dirs
from aitlens.plans import analysis_queries, telemetry_queries as tq

TABLES = ["telemetry", "log_lines", "param_limits", "test_sessions"]

CASES = [
    (tq.limit_classify, tq.LIMIT_CLASSIFY_SQL, ["session_id", "row_no", "parameter"]),
    (tq.sample_gaps, tq.SAMPLE_GAPS_SQL, ["session_id", "row_no"]),
    (tq.telemetry_downsample, tq.TELEMETRY_DOWNSAMPLE_SQL, ["session_id", "row_no"]),
    (tq.duplicate_report, tq.DUPLICATE_REPORT_SQL, ["session_id"]),
    (analysis_queries.session_discovery, tq.SESSION_DISCOVERY_SQL, ["session_id"]),
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    return v


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, job, sql, key):
    bases = dataset_dirs(data_root)
    if not bases:
        pytest.skip("no small campaign folder")
    for base in bases:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
        want = con.execute(sql).fetchdf()
        got = job(spark, base).toPandas()
        cols = list(got.columns)
        assert sorted(cols) == sorted(want.columns)
        g = {tuple(r[k] for k in key): tuple(_norm(r[c]) for c in cols) for r in got.to_dict("records")}
        w = {tuple(r[k] for k in key): tuple(_norm(r[c]) for c in cols) for r in want.to_dict("records")}
        assert g == w
