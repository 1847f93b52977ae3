"""Maintained tables: idempotent merges and resuming after a stop."""

import tempfile
from datetime import datetime, timedelta

import pytest

from conftest import dataset_dirs
from aitlens.plans.store import read_partitions, read_path
from aitlens.session import table_root
from aitlens.sources import telemetry


def _base(root):
    bases = [b for b in dataset_dirs(root) if b.endswith("sf0.001")]
    if not bases:
        pytest.skip("no small campaign folder")
    return bases[0]


def _rows(df, key):
    return sorted(tuple(r) for r in df.select(*key, "t_rel_s").collect())


def test_tables_of_folders_with_one_name_stay_apart(spark):
    assert table_root(spark, "/a/data") != table_root(spark, "/b/data") and table_root(spark, "/a/data/") == table_root(spark, "/a/data")


def _telemetry(spark, rows):
    """Landed telemetry made up for the test: (row, second, bus voltage, arrival minute) of one session."""
    start = datetime(2026, 3, 1, 10)
    return telemetry.landed_rows(spark.createDataFrame(
        [("LONG.1", n, str(start + timedelta(seconds=s)), v, n, datetime(2026, 3, 1, 12, m)) for n, s, v, m in rows],
        "session_id string, row_no long, ts string, eps_bus_voltage_v double, obc_frame_counter long, received_at timestamp"))
