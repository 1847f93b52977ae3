"""Text files as rows: every line with its exact number in its file, however large the file is.

Spark cuts a large file into byte ranges and reads them in parallel. A line belongs to the range in which it
begins, and within a range lines come in file order. The lines of each range are counted, the counts of the
ranges before it give the number of its first line, and no range waits for another.

Lines end with LF, CR LF or CR. A byte order mark at the start of a file is left out, bytes that are not valid
UTF-8 become replacement characters, and the last line may lack its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aitlens.session import materialize
from aitlens.sources.config import bounded_broadcast


def numbered_lines(spark: SparkSession, paths: list[str] | str, file_pattern: str | None = None) -> DataFrame:
    """(path, file_name, line_no, line, modified_at) of every line of the files at ``paths``.

    ``file_pattern`` is a glob on file names. The lines are staged first: their order within a byte range is only
    known to the task that reads it, and a second read could cut the files elsewhere.
    """
    reader = spark.read.option("pathGlobFilter", file_pattern) if file_pattern else spark.read
    lines = materialize(reader.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_range"), F.monotonically_increasing_id().alias("_id"),
        F.col("_metadata.file_modification_time").alias("modified_at"), F.make_valid_utf8("value").alias("line")))
    ranges = lines.groupBy("path", "_range").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("path").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("path", "_range", "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"))
    return lines.join(bounded_broadcast(ranges), ["path", "_range"]).select(
        "path", "file_name", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line", "modified_at")


def csv_fields(line: F.Column) -> F.Column:
    """The fields of one CSV record; a field may stand in double quotes, with doubled quotes inside."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',(\s*"[^"]*+(?:""[^"]*+)*+"|[^,]*+)'), F.lit(1))
    quoted = lambda x: F.trim(x).startswith('"') & F.trim(x).endswith('"') & (F.length(F.trim(x)) >= 2)
    inside = lambda x: F.replace(F.trim(x).substr(F.lit(2), F.length(F.trim(x)) - 2), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda x: F.when(quoted(x), inside(x)).otherwise(x))
