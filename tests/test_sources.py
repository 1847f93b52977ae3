"""File readers against plain parsing of the same bytes; file contents are made up for the test."""

import csv
import re
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from aitlens.plans import file_jobs
from aitlens.plans.store import read_table
from aitlens.sources import files, logs
from bruteforce import parse_iso


@pytest.fixture()
def small_ranges(spark):
    """Byte ranges so small that every file is read by many tasks."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2500")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for key, value in old.items():
        spark.conf.set(key, value)


def folder_of(contents):
    folder = Path(tempfile.mkdtemp(prefix="aitlens-files-"))
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return str(folder)


def test_line_numbers_across_byte_ranges(spark, small_ranges):
    lines = [f"line {k} " + "x" * (k % 37) if k % 5 else "" for k in range(300)]
    contents = {f"{name}.log": end.join(lines).encode() + tail for name, end, tail in
                [("lf", "\n", b"\n"), ("crlf", "\r\n", b""), ("cr", "\r", b"\r")]}
    contents["mixed.log"] = b"\xef\xbb\xbfone\r\ntwo\r\rfour\n\nsix \xff\xfe\x0bstill six"
    contents["empty.log"] = b""
    folder = folder_of(contents)
    assert spark.read.text(folder).rdd.getNumPartitions() > 8
    found = {}
    for r in files.numbered_lines(spark, folder).collect():
        found.setdefault(r.file_name, {})[r.line_no] = r.line
    for name in ("lf.log", "crlf.log", "cr.log"):
        assert found[name] == {k + 1: line for k, line in enumerate(lines)}
    assert found["mixed.log"] == {1: "one", 2: "two", 3: "", 4: "four", 5: "", 6: "six ��\x0bstill six"}
    assert "empty.log" not in found


def test_log_files_of_a_session_share_one_clock(spark, small_ranges):
    first = "# header\n2026-03-01T10:00:00Z [INFO ] EPS | bus at 28 V (EPS-1000)\n\nno grammar here\n"
    second = "2026-03-01 10:01:02.5 [ERROR] TCS | too hot\n2026-13-01T10:00:00Z [INFO] EPS | no such month\n"
    results = []
    for end in ("\n", "\r\n", "\r"):
        folder = folder_of({"test_session_A-1.log.000": first.replace("\n", end).encode(),
                            "test_session_A-1.log": second.replace("\n", end).encode(), "notes.txt": b"not a log"})
        rows = file_jobs.ingest_log_files(spark, folder).collect()
        results.append(sorted((r.file_name, r.line_no, r.t_rel_s, r.level, r.message, r.code, r.parsed) for r in rows))
        assert {r.session_id for r in rows} == {"A-1"}
    assert results[0] == results[1] == results[2] == [
        ("test_session_A-1.log", 1, 62.5, "ERROR", "too hot", None, True),
        ("test_session_A-1.log", 2, None, "INFO", "no such month", None, True),
        ("test_session_A-1.log.000", 2, 0.0, "INFO", "bus at 28 V", "EPS-1000", True),
        ("test_session_A-1.log.000", 4, None, "UNKNOWN", "no grammar here", None, False)]


HEADER = ["obc_frame_counter", "timestamp", "eps_soc_pct", "recorder_slot", "pl_ccd_temp_c"]


def plain_samples(content):
    """Samples and rejected line numbers of one file, by Python's csv module and the stated rules."""
    number = re.compile(r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", re.ASCII)
    samples, rejected = [], []
    lines = re.split(r"\r\n|\n|\r", content.decode("utf-8-sig"))
    names = next(csv.reader([lines[0]]))
    for line_no, line in enumerate(lines[1:], 2):
        if line.strip():
            fields = next(csv.reader([line]))
            row = dict(zip(names, fields))
            ts = parse_iso(row.get("timestamp"))
            if len(fields) > len(names) or ts is None:
                rejected.append((line_no, line))
            else:
                value = lambda c: float(row[c]) if number.fullmatch(row.get(c) or "") else None
                samples.append((line_no, ts.timestamp(), value("eps_soc_pct"), value("pl_ccd_temp_c"), value("obc_frame_counter")))
    return samples, rejected


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("quote", ["", '"'])
def test_damaged_telemetry_lines(spark, small_ranges, end, quote):
    stamp = lambda k: f"2026-03-01T10:{k // 60:02}:{k % 60:02}+02:00"
    rows = [[str(k), stamp(k), f"{80 - k / 10}", "7", "-3.5e1"] for k in range(120)]
    rows[5], rows[6] = rows[5][:2], rows[6][:3]                                # cut off
    rows[7].append("9")                                                       # one field too many
    rows[8][2], rows[9][2], rows[10][2] = "ERR", "nan", ""
    rows[11][1], rows[12][1] = "2026-02-30T10:00:00Z", ""
    rows[13] = rows[13][:1]
    lines = [",".join(quote + x + quote for x in row) for row in [HEADER, *rows]]
    lines.insert(20, "")
    content = b"\xef\xbb\xbf" + end.join(lines).encode()
    folder = folder_of({"telemetry_B-2.csv": content, "telemetry_C-3.csv": b"timestamp\n", "telemetry_D-4.csv": b""})
    found = file_jobs.ingest_telemetry_files(spark, folder).collect()
    samples, rejected = plain_samples(content)
    first = min(x[1] for x in samples)
    assert sorted((r.row_no, r.t_rel_s, r.eps_soc_pct, r.pl_ccd_temp_c, r.obc_frame_counter) for r in found) == [
        (no, ts - first, soc, ccd, counter) for no, ts, soc, ccd, counter in samples]
    assert {r.session_id for r in found} == {"B-2"} and all(r.tcs_cpu_temp_c is None for r in found)
    kept = read_table(spark, folder, "rejected_lines").collect()
    assert sorted((r.line_no, r.line) for r in kept) == rejected and {r.file_name for r in kept} == {"telemetry_B-2.csv"}


def test_quoted_fields(spark):
    lines = ['a,,"b ""c"", d",', '"x" ,"unclosed,1', "", '"",""""']
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(files.csv_fields(F.col("line")).alias("f"))
    assert [r.f for r in rows.collect()] == [["a", "", 'b "c", d', ""], ["x", '"unclosed', "1"], [""], ["", '"']]


def test_a_log_line_is_matched_once(spark):
    stamp = "2026-07-03T13:32:54Z"
    # Made-up lines: one with the mark between groups in its message, one that looks like marked groups.
    lines = [f"{stamp} [INFO] EPS | a{logs.MARK}b (EPS-1)", logs.MARK.join([stamp, "INFO", "EPS", "", "m"])]
    events = logs.parse_lines(spark.createDataFrame([("s", "f", n, x) for n, x in enumerate(lines)],
                                                    "session_id string, file_name string, line_no long, line string"))
    found = {r.line_no: (r.level, r.message, r.code, r.parsed) for r in events.collect()}
    assert found == {0: ("INFO", f"a{logs.MARK}b", "EPS-1", True), 1: ("UNKNOWN", lines[1], None, False)}
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(r"\|(.*?)") == 1
