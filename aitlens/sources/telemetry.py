"""Telemetry: landed CSV rows -> typed samples, the long form, and quarantined rows.

A sample is one distinct (session_id, row_no) with a valid stamp. Copies of a row (identical repeats
or rows re-sent later) carry the same values, so de-duplication keeps any one. Rows whose stamp cannot
be read go to the quarantine instead of the samples. ``t_rel_s`` counts from the session's earliest
valid stamp; samples keep file order through ``row_no``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aitlens.functions.time import parse_stamp, seconds_between
from aitlens.session import materialize
from aitlens.sources.config import bounded_broadcast
from aitlens.sources.files import csv_fields, numbered_lines

#: Measured parameters of landed telemetry, in file order.
PARAMETER_COLUMNS = [
    "eps_bus_voltage_v", "eps_load_current_a", "eps_soc_pct", "tcs_radiator_temp_c",
    "tcs_cpu_temp_c", "aocs_wheel_speed_rpm", "comms_rx_power_dbm",
]

#: Parameters that telemetry CSV files are read for.
CSV_PARAMETERS = [*PARAMETER_COLUMNS, "pl_ccd_temp_c"]

#: Columns of telemetry and sample tables that are never measurements, even where they hold numbers.
NOT_MEASURED = ["session_id", "row_no", "t_rel_s", "sample_idx", "obc_frame_counter"]

SAMPLE_KEY = ["session_id", "row_no"]


def parameter_columns(rows: DataFrame) -> list[str]:
    """Measured parameters of a telemetry or samples table: its numeric columns, in table order."""
    return [f.name for f in rows.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in NOT_MEASURED]


def sample_columns(rows: DataFrame) -> list[str]:
    """Columns of the samples of a telemetry or samples table."""
    return ["session_id", "row_no", "ts", "t_rel_s", *parameter_columns(rows), "obc_frame_counter"]


def read_telemetry(spark: SparkSession, path: str) -> DataFrame:
    """Landed telemetry rows of a Parquet table."""
    return landed_rows(spark.read.parquet(path))


def landed_rows(rows: DataFrame) -> DataFrame:
    """Rows with their types; every numeric column besides the row and frame numbers is a parameter."""
    return rows.select("session_id", F.col("row_no").cast("long"), "ts",
                       *[F.col(c).cast("double").alias(c) for c in parameter_columns(rows)],
                       F.col("obc_frame_counter").cast("long"), F.col("received_at").cast("timestamp"))


def nan_to_null(col: str) -> F.Column:
    """NaN and NULL both mean 'no value'; Spark orders NaN above every number, so map it to NULL."""
    return F.when(~F.isnan(F.col(col)), F.col(col)).alias(col)


def typed_rows(raw: DataFrame) -> DataFrame:
    """Parse the stamp of every landed row (``ts_utc`` NULL when invalid); values NaN -> NULL."""
    return raw.select(
        "session_id", "row_no", F.col("ts").alias("ts_text"), parse_stamp(F.col("ts")).alias("ts"),
        *[nan_to_null(c) for c in parameter_columns(raw)], "obc_frame_counter", "received_at",
    )


def earliest_values(copies: DataFrame, values: list[str], arrived: Callable[[str], F.Column]) -> DataFrame:
    """One row per sample key; ``arrived`` gives the arrival time of a copy's value in a column.

    Copies of a sample may disagree. Each column takes the value that arrived first, the smallest of those that
    arrived together, so a later copy fills what the first one lacked and the order of rows does not matter. The
    struct ``arrived`` keeps the arrival time of every value, for merges with copies still to come.
    """
    first = [F.min(F.when(F.col(c).isNotNull(), F.struct(arrived(c).alias("at"), F.col(c).alias("value")))).alias(c) for c in values]
    return copies.groupBy(*SAMPLE_KEY).agg(*first).select(
        *SAMPLE_KEY, *[F.col(c)["value"].alias(c) for c in values], F.struct(*[F.col(c)["at"].alias(c) for c in values]).alias("arrived"))


def samples_with_arrivals(raw: DataFrame) -> DataFrame:
    """Distinct valid samples without ``t_rel_s``, and the arrival time of each of their values."""
    rows = typed_rows(raw).filter(F.col("ts").isNotNull())
    values = [c for c in rows.columns if c not in (*SAMPLE_KEY, "ts_text", "received_at")]
    return earliest_values(rows, values, lambda _: F.col("received_at"))


def samples_without_time(raw: DataFrame) -> DataFrame:
    """Distinct valid samples (no ``t_rel_s`` yet)."""
    return samples_with_arrivals(raw).drop("arrived")


def with_relative_time(samples: DataFrame, others: list[str] | None = None) -> DataFrame:
    """Add ``t_rel_s`` from the session's earliest valid stamp (partial aggregate + join).

    Columns that no sample has are left out, apart from ``others``.
    """
    starts = samples.groupBy("session_id").agg(F.min("ts").alias("_t0"))
    out = samples.join(starts, "session_id").withColumn("t_rel_s", seconds_between(F.col("ts"), F.col("_t0")))
    return out.select(*sample_columns(out), *(others or []))


def telemetry_samples(raw: DataFrame) -> DataFrame:
    """Landed rows -> the samples table: one row per distinct valid (session_id, row_no)."""
    return with_relative_time(samples_without_time(raw))


def telemetry_quarantine(raw: DataFrame) -> DataFrame:
    """Distinct rows whose stamp is not a valid ISO stamp of a real date-time; stamp text unchanged."""
    rows = typed_rows(raw).filter(F.col("ts").isNull())
    return rows.groupBy(*SAMPLE_KEY).agg(F.min_by("ts_text", F.struct("received_at", "ts_text")).alias("ts"))


def telemetry_long(samples: DataFrame, limits: DataFrame) -> DataFrame:
    """One row per sample and limited parameter (parameters named in the limits and present as columns).

    The wide-to-long step is ``unpivot`` over the measured columns followed by an inner join with the
    broadcast limits, so only parameters that are both measured and limited survive and no
    configuration is collected to the driver.
    """
    ids = ["session_id", "row_no", "ts", "t_rel_s"] + (["sample_idx"] if "sample_idx" in samples.columns else [])
    long = samples.unpivot(ids, parameter_columns(samples), "parameter", "value")
    dims = bounded_broadcast(limits.select("parameter", "param_ord"))
    return long.join(dims, "parameter").select(*ids[:4], "parameter", "param_ord", "value", *ids[4:])


#: A plain decimal number; words such as nan or ERR are no values.
NUMBER = r"^\s*[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\s*$"


def read_telemetry_csv(spark: SparkSession, paths: list[str] | str, parameters: list[str] = CSV_PARAMETERS,
                       session_pattern: str = r"telemetry_(.+?)\.csv") -> tuple[DataFrame, DataFrame]:
    """Raw telemetry CSV files, one per session -> (samples without ``t_rel_s``, rejected lines).

    ``row_no`` is the line number in the file, whose header is line 1 and names its columns in any order. Columns
    that a file lacks are NULL, as are fields missing at a line's end and values that are no numbers. Lines with
    more fields than the header or without a valid stamp are rejected; blank lines are neither.
    """
    lines = numbered_lines(spark, paths, "*.csv").where(~F.col("line").rlike(r"^\s*$") | (F.col("line_no") == 1))
    fields = lines.select("path", "file_name", "line_no", "line", csv_fields(F.col("line")).alias("fields"))
    names = F.transform("fields", lambda name: F.trim(name))
    header = materialize(fields.where("line_no = 1").select("path", names.alias("names")))
    records = fields.where("line_no > 1").join(bounded_broadcast(header), "path")

    def field(name: str) -> F.Column:
        place = F.array_position("names", name).cast("int")
        return F.when(place > 0, F.get("fields", place - 1))

    def number(name: str) -> F.Column:
        return F.when(field(name).rlike(NUMBER), F.trim(field(name)).try_cast("double"))

    rows = materialize(records.select(
        F.regexp_extract("file_name", session_pattern, 1).alias("session_id"), F.col("line_no").alias("row_no"),
        F.when(F.size("fields") <= F.size("names"), parse_stamp(field("timestamp"))).alias("ts"),
        *[number(c).alias(c) for c in parameters], F.trim(field("obc_frame_counter")).try_cast("long").alias("obc_frame_counter"),
        "file_name", "line"))
    rejected = rows.where("ts is null").select("session_id", "file_name", F.col("row_no").alias("line_no"), "line")
    return rows.where("ts is not null").drop("file_name", "line"), rejected
