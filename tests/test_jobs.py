"""End-to-end jobs on the smallest campaign folder."""

import json

import pytest

from conftest import dataset_dirs
from aitlens.plans import jobs


def _base(root):
    bases = [b for b in dataset_dirs(root) if b.endswith("sf0.001")]
    if not bases:
        pytest.skip("no small campaign folder")
    return bases[0]


def test_documents_carry_every_part(spark, data_root):
    docs = jobs.analysis_document(spark, _base(data_root)).collect()
    assert docs
    for d in docs:
        doc = json.loads(d.document)
        assert set(doc) == {"session_id", "parse_summary", "telemetry_stats", "anomaly_events", "incidents",
                            "telemetry_preview"}
        assert isinstance(doc["incidents"], list) and isinstance(doc["anomaly_events"], list)
        for chart in doc["telemetry_preview"]:
            assert len(chart["t_rel_s"]) == len(chart["values"])


def test_run_writes_every_table(spark, data_root):
    manifest = jobs.run_analysis(spark, _base(data_root))
    tables = {r.table for r in manifest.select("table").distinct().collect()}
    assert {"samples", "log_events", "anomaly_events", "incidents", "briefings", "telemetry_preview"} <= tables
