"""Test-session logs: shipped lines -> typed log events.

A good line reads ``<ISO stamp> [LEVEL   ] SUBSYS  | message (CODE)``. Lines that do not follow the
grammar are kept as unparsed events (level and subsystem ``UNKNOWN``) rather than dropped, so nothing a
test operator wrote is lost; comment (``#``) and blank lines are skipped. Lines shipped twice count
once. ``t_rel_s`` counts seconds from the session's earliest readable stamp.

Everything here is a projection, a filter, a de-duplication by key and a per-session minimum, so the
work spreads over all sessions and lines; no step groups a whole session into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aitlens.functions.text import WS, drop_one_trailing_cr, strip_ws
from aitlens.functions.time import iso_to_utc, seconds_between
from aitlens.session import materialize
from aitlens.sources.files import numbered_lines

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

LOG_EVENT_COLUMNS = ["session_id", "file_name", "line_no", "ts", "t_rel_s", "level", "subsystem",
                     "message", "code", "raw", "parsed"]

LOG_KEY = ["session_id", "file_name", "line_no"]

_STAMP = (r"\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}[T ]\p{Nd}{2}:\p{Nd}{2}:\p{Nd}{2}(?:\.\p{Nd}+)?"
          r"(?:Z|[+-]\p{Nd}{2}:\p{Nd}{2})?")

#: The log line grammar. Groups: 1 stamp, 2 level, 3 subsystem, 4 message (shortest), 5 code.
#: ``(?s)`` lets the message hold any character; white space is Unicode white space.
LOG_LINE_PATTERN = (
    rf"(?s)^({_STAMP}){WS}+\[([A-Z]+){WS}*\]{WS}+([A-Z0-9_]+){WS}*\|(.*?)"
    rf"(?:{WS}+\(([A-Z]+-\p{{Nd}}+)\))?{WS}*$"
)

#: Stands between the groups of a matched line.
MARK = "\x01"

_SKIP_PATTERN = rf"(?s)^{WS}*(?:#|$)"


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Shipped log lines with their explicit schema."""
    return spark.read.schema(LOG_LINES_SCHEMA).parquet(path)


def read_log_files(spark: SparkSession, paths: list[str] | str,
                   session_pattern: str = r"test_session_(.+?)\.log") -> DataFrame:
    """Lines of raw log files, rotated ones included, in the layout of shipped lines.

    ``line_no`` counts all lines of a file from 1; the session id comes from the file name.
    """
    lines = numbered_lines(spark, paths, "*.log*")
    return lines.select(
        F.xxhash64("path", "line_no").alias("line_id"), F.regexp_extract("file_name", session_pattern, 1).alias("session_id"),
        "file_name", "line_no", "line", F.col("modified_at").alias("received_at"))


def file_log_events(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Log events parsed straight from raw log files; all files of a session share one clock.

    Lines need no de-duplication here: each stands once at its place in its file.
    """
    return with_relative_time(materialize(parse_lines(read_log_files(spark, paths))))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (session_id, file_name, line_no): the text of the earliest shipment.

    A line shipped twice carries the same text; taking the earliest arrival (then the lowest line id)
    keeps the choice deterministic even if it did not.
    """
    return lines.groupBy(*LOG_KEY).agg(F.min_by("line", F.struct("received_at", "line_id")).alias("line"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse distinct lines into events without ``t_rel_s`` (comment and blank lines skipped)."""
    line = drop_one_trailing_cr(F.col("line"))
    kept = lines.select(*LOG_KEY, line.alias("raw")).filter(~F.col("raw").rlike(_SKIP_PATTERN))
    # The grammar is matched once per line: its groups, the message last, with a mark between them that no other group
    # can hold. The mark follows the stamp, where a good line has white space, so only malformed lines stay as they are.
    marked = F.regexp_replace("raw", LOG_LINE_PATTERN, MARK.join(["$1", "$2", "$3", "$5", "$4"]))
    kept = kept.select(*LOG_KEY, "raw", marked.alias("_marked"))
    kept = kept.select(*LOG_KEY, "raw", (F.col("_marked") != F.col("raw")).alias("_matched"), F.split("_marked", MARK, 5).alias("_groups"))
    matched = F.col("_matched")

    def group(i: int) -> F.Column:
        return F.get("_groups", F.lit([1, 2, 3, 5, 4].index(i)))

    code = group(5)
    return kept.select(
        *LOG_KEY,
        F.when(matched, iso_to_utc(group(1))).alias("ts"),
        F.when(matched, group(2)).otherwise(F.lit("UNKNOWN")).alias("level"),
        F.when(matched, group(3)).otherwise(F.lit("UNKNOWN")).alias("subsystem"),
        F.when(matched, strip_ws(group(4))).otherwise(strip_ws(F.col("raw"))).alias("message"),
        F.when(matched & (code != ""), code).alias("code"),
        "raw",
        matched.alias("parsed"),
    )


def with_relative_time(events: DataFrame) -> DataFrame:
    """Add ``t_rel_s``: seconds from the session's earliest non-NULL stamp (NULL for NULL stamps).

    The per-session minimum is a partial (map-side) aggregate joined back by session.
    """
    starts = events.groupBy("session_id").agg(F.min("ts").alias("_t0"))
    return (events.join(starts, "session_id", "left")
            .withColumn("t_rel_s", seconds_between(F.col("ts"), F.col("_t0")))
            .select(*LOG_EVENT_COLUMNS))


def log_events(lines: DataFrame) -> DataFrame:
    """Shipped lines -> the log events table (one row per distinct line, comments/blanks skipped)."""
    return with_relative_time(parse_lines(distinct_lines(lines)))


def log_quarantine(events: DataFrame) -> DataFrame:
    """Events whose line does not follow the grammar, with the raw text for review."""
    return events.filter(~F.col("parsed")).select(*LOG_KEY, "raw")
