"""Written tables: replacing sessions, and stops half-way."""

import tempfile

import pytest

from aitlens.plans import store

SCHEMA = "session_id string, value int"


def rows_of(spark, path, schema=None):
    return sorted(tuple(r) for r in store.read_path(spark, path, schema).select("session_id", "value").collect())


@pytest.fixture()
def table(spark):
    path = tempfile.mkdtemp(prefix="aitlens-store-") + "/t"
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert rows_of(spark, path, frame([]).schema) == []
    store.replace_table(frame([("a", 1), ("b", 2), ("c d/é", 3), ("007", 4)]), path)
    return path, frame


def test_sessions_are_replaced_and_emptied(spark, table):
    path, frame = table
    schema = frame([]).schema
    store.replace_partitions(frame([("b", 5)]), path, spark.createDataFrame([("a",), ("b",)], "session_id string"))
    assert rows_of(spark, path, schema) == [("007", 4), ("b", 5), ("c d/é", 3)]
    store.replace_partitions(frame([("b", 6), ("e", 7)]), path)
    assert rows_of(spark, path, schema) == [("007", 4), ("b", 6), ("c d/é", 3), ("e", 7)]
    assert len({r.version for r in store.obsolete(spark, path).collect()}) == 2
    store.replace_partitions(frame([]), path, spark.createDataFrame([(x,) for x in ("007", "b", "c d/é", "e")], "session_id string"))
    assert rows_of(spark, path, schema) == []
    store.replace_table(frame([("z", 1)]), path)
    assert rows_of(spark, path) == [("z", 1)]


@pytest.mark.parametrize("step", ["_parts", "_switch"])
def test_a_stop_half_way_leaves_the_old_table(spark, table, monkeypatch, step):
    path, frame = table
    before = rows_of(spark, path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(store, step, stop)
        with pytest.raises(KeyboardInterrupt):
            store.replace_partitions(frame([("a", 9)]), path)
    assert rows_of(spark, path) == before
    # A state whose write did not finish has no marker file and does not count.
    spark.createDataFrame([], store.STATE).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/states/2")
    assert rows_of(spark, path) == before
    store.replace_partitions(frame([("a", 9)]), path)
    assert rows_of(spark, path, frame([]).schema) == [("007", 4), ("a", 9), ("b", 2), ("c d/é", 3)]


def test_a_partition_is_one_file_however_many_tasks_hold_its_rows(spark, tmp_path):
    rows = spark.range(400).selectExpr("concat('S', id % 4) AS session_id", "id AS row_no").repartition(7)
    for name, write in (("all", store.replace_table), ("some", store.replace_partitions)):
        path = f"{tmp_path}/{name}"
        write(rows, path)
        files = [f.parent.name for f in (tmp_path / name / "data").rglob("*.parquet")]
        assert sorted(files) == [f"session_id=S{k}" for k in range(4)]
        assert store.read_path(spark, path, rows.schema).count() == 400


def test_reading_lists_only_versions_in_use(spark, table):
    path, frame = table
    store.replace_partitions(frame([("a", 5), (None, 6)]), path)
    store.replace_partitions(frame([("a", 7), ("b, {x}%=", 8), (None, 9)]), path)
    current = {r.version for r in store._state(spark, path).collect()}
    for rows in (store.read_path(spark, path, frame([]).schema),
                 store.read_partitions(spark, path, frame([]).schema, spark.createDataFrame([("a",), ("b",)], "part string"), "session_id")):
        assert {x.split("/version=")[1].split("/")[0] for x in rows.inputFiles() if "/version=" in x} <= current
    assert set(map(tuple, store.read_path(spark, path).select("session_id", "value").collect())) == {
        ("007", 4), ("a", 7), ("b", 2), ("c d/é", 3), ("b, {x}%=", 8), (None, 9)}
