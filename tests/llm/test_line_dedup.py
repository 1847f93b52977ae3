"""Common lines against a plain count, on texts made up for the test."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aitlens.llm import line_dedup


def key_of(line):
    return line.strip(" \t\n\x0b\f\r").translate({65 + k: 97 + k for k in range(26)})


def plain(rows, least=10):
    """doc_id, text without common lines, lines before, lines dropped."""
    seen = Counter(k for _, text in rows for k in {key_of(x) for x in (text or "").split("\n")} if k)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if seen[key_of(x)] < least]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def corpus():
    rng = random.Random(2)
    pool = [f"Line {k} of all" for k in range(60)] + ["", " ", "\xa0", "É", "é", "\tLINE 3 of ALL \r", "x" * 500]
    rows = [(k, "\n".join(rng.choice(pool) if rng.random() < 0.6 else f"own {k} {n}" for n in range(rng.randrange(12)))) for k in range(200)]
    rows += [(200, None), (201, ""), (202, "\n\n"), rows[3], rows[3], (None, "Line 1 of all\nlast")]
    return rows + [(300, "\n".join(f"own {k % 190} {k % 7}" if k % 3 else "line 1 OF all" for k in range(1000)))]


@pytest.mark.parametrize("bound", [200_000, 5])
def test_equals_plain_count(spark, monkeypatch, bound):
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", bound)
    rows = corpus()
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_lines int").repartition(3)
    found = line_dedup.drop_common_lines(docs).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted((tuple(r) for r in found), key=repr) == plain(rows)


def test_runs_are_merged_and_know_all_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "FAN_OUT", 2)
    runs = line_dedup.LineRuns(least=3)
    for batch in range(5):
        runs.add(spark.createDataFrame([(f"in all\nonly {batch}\ntwice {batch // 2}",)], "text string"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert runs.common().count() == 1
    # Once a run knows a line as common, later batches leave it out.
    assert runs.levels[0][0].count() == 2


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_common_lines(empty).collect() == []
    assert line_dedup.drop_common_lines(empty).columns == ["doc_id", "text", "n_lines", "n_dropped"]
