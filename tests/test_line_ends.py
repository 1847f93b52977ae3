"""Line ends at the very end of a text."""

from pyspark.sql import functions as F

from aitlens.functions.text import drop_one_trailing_cr
from aitlens.functions.time import parse_stamp


def test_one_carriage_return_goes(spark):
    row = spark.range(1).select(drop_one_trailing_cr(F.lit("a\r\r")), drop_one_trailing_cr(F.lit("a\r"))).first()
    assert tuple(row) == ("a\r", "a")


def test_a_stamp_with_a_line_break_is_invalid(spark):
    row = spark.range(1).select(parse_stamp(F.lit("2026-03-14T09:15:00Z\n")), parse_stamp(F.lit("2026-03-14T09:15:00Z"))).first()
    assert row[0] is None and row[1] is not None
