"""Written tables: a stop at any moment leaves either the old table or the new one.

A table is a folder. ``data/version=<id>`` holds what one write produced, partitioned by session, and is never
changed afterwards. ``states/<n>`` is a small table that says which partitions of which versions make up the table;
the latest complete one counts. A write adds its data first and a state last, so until that moment readers see the
old rows, and what an interrupted write left behind is never read. Replacing the sessions of a load also removes
rows of sessions whose new result is empty.

Data of replaced versions stays, because a running reader may still need it. ``obsolete`` names it, so that a clean-up
job can delete it after a while.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aitlens.session import FREE_SHUFFLES, materialize, setting, table_root
from aitlens.sources.config import BROADCAST_ROW_LIMIT, bounded_broadcast

#: A state row names one partition of a version, or with ``whole`` all of it.
STATE = "version string, part string, whole boolean"

#: Folder name of the partition without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

#: Row or line numbers of a partition that one task writes.
ROWS_PER_FILE = 1 << 20


def table_location(spark: SparkSession, base_dir: str, name: str) -> str:
    return f"{table_root(spark, base_dir)}/{name}"


def _state_number(spark: SparkSession, path: str) -> int:
    """Number of the latest complete state, 0 if there is none."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/states/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((int(x.getPath().getParent().getName()) for x in found or []), default=0)


def _state(spark: SparkSession, path: str) -> DataFrame:
    number = _state_number(spark, path)
    return spark.read.schema(STATE).parquet(f"{path}/states/{number}") if number else spark.createDataFrame([], STATE)


def _switch(spark: SparkSession, path: str, state: DataFrame) -> None:
    """Make ``state`` the current one. The marker file that ends the write is what readers look for."""
    state.coalesce(1).write.mode("overwrite").parquet(f"{path}/states/{_state_number(spark, path) + 1}")


def _parts(spark: SparkSession, path: str, version: str, partition_by: str) -> DataFrame:
    """State rows of the partitions that a version holds, by the names of their folders."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/data/version={version}/{partition_by}=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    # One call for all folders gives {<folder>,<folder>}. What stands before a name is the same in all of them.
    listed = jvm.org.apache.commons.lang3.ArrayUtils.toString(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found))[1:-1] + ","
    before = f"{listed.split(version)[0]}{version}/{partition_by}="
    names = [unquote(x[:-1]) for x in listed.split(before)[1:]]
    return spark.createDataFrame([(version, None if x == NO_VALUE else x, False) for x in names], STATE)


def _read_versions(reader: DataFrameReader, spark: SparkSession, path: str, versions: list[str]) -> DataFrame:
    """Data of some versions. Their folders are listed by a few tasks; Spark would start one for each folder."""
    tasks = str(4 * spark.sparkContext.defaultParallelism)
    with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks):
        return reader.option("basePath", f"{path}/data").parquet(*[f"{path}/data/version={x}" for x in versions])


def _write_data(df: DataFrame, path: str, version: str, partition_by: str | None) -> None:
    """Write the rows of a version, each partition from as few tasks as its rows need.

    Without dealing the rows first, every task would write a small file for every partition that it has rows of.
    Only partitions with very many rows or lines are shared between tasks. Tasks put their files in place themselves
    (the second commit algorithm): nobody reads a version before the state names it, and the driver need not move
    the files of all partitions one by one.
    """
    target = f"{path}/data/version={version}"
    if not partition_by:
        df.write.parquet(target)
        return
    spread = [F.floor(F.col(c) / ROWS_PER_FILE) for c in ("row_no", "line_no") if c in df.columns]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with setting(df.sparkSession, FREE_SHUFFLES, "true"):
        (df.repartition(tasks, partition_by, *spread).write.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
         .partitionBy(partition_by).parquet(target))


def replace_table(df: DataFrame, path: str, partition_by: str | None = "session_id") -> None:
    """Replace all rows of the table at ``path``."""
    version = uuid.uuid4().hex
    _write_data(df, path, version, partition_by)
    _switch(df.sparkSession, path, df.sparkSession.createDataFrame([(version, None, True)], STATE))


def replace_partitions(df: DataFrame, path: str, replaced: DataFrame | None = None, partition_by: str = "session_id") -> None:
    """Replace the rows of some sessions: those in ``replaced``, a one-column frame, and those present in ``df``."""
    spark, version = df.sparkSession, uuid.uuid4().hex
    _write_data(df, path, version, partition_by)
    added = _parts(spark, path, version, partition_by)
    state = _state(spark, path)
    for row in state.where("whole").collect():  # one at most: the version that last replaced the whole table
        state = state.where("not whole").unionByName(_parts(spark, path, row.version, partition_by))
    gone = added.select("part")
    if replaced is not None:
        gone = gone.unionByName(replaced.select(F.col(replaced.columns[0]).cast("string").alias("part"))).distinct()
    kept = state.alias("s").join(gone.alias("g"), F.col("s.part").eqNullSafe(F.col("g.part")), "left_anti")
    _switch(spark, path, kept.unionByName(added))


def read_path(spark: SparkSession, path: str, schema: T.StructType | None = None, partition_by: str = "session_id") -> DataFrame:
    """The current rows of the table at ``path``; with a ``schema``, a table never written is empty."""
    number = _state_number(spark, path)
    if not number and schema is not None:
        return spark.createDataFrame([], schema)
    state = _state(spark, path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    size, whole, versions = state.agg(F.count("*"), F.max(F.when(F.col("whole"), F.col("version"))), F.collect_set("version")).first()
    if whole:
        data = _read_versions(reader, spark, path, [whole])
        data = data.drop("version")
        return data.select(*schema.fieldNames()) if schema is not None else data
    if schema is not None:
        reader = spark.read.schema(T.StructType([*schema.fields, T.StructField("version", T.StringType())]))
    if not size:
        return (reader.parquet(f"{path}/data")).where(F.lit(False)).drop("version")
    data = _read_versions(reader, spark, path, versions)
    current = state.select(F.col("version").alias("_version"), F.col("part").alias("_part"))
    current = F.broadcast(current) if size <= BROADCAST_ROW_LIMIT else current
    rows = data.join(current, (F.col("version") == F.col("_version")) & F.col(partition_by).cast("string").eqNullSafe(F.col("_part")), "left_semi")
    return rows.select(*schema.fieldNames()) if schema is not None else rows.drop("version")


def partition_names(spark: SparkSession, path: str) -> DataFrame:
    """``part``: names of the partitions that make up a table whose partitions are replaced one by one."""
    return _state(spark, path).where("not whole").select("part")


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, wanted: DataFrame, partition_by: str) -> DataFrame:
    """The current rows of the partitions that ``wanted``, a one-column frame without NULL, names.

    The join is on folder columns alone, so Spark opens only the files of these partitions. It prunes folders at run
    time only where the small side is filtered by a comparison, hence the one on ``version``.
    """
    if not _state_number(spark, path):
        return spark.createDataFrame([], schema)
    names = wanted.select(F.col(wanted.columns[0]).alias("part")).distinct()
    current = materialize(_state(spark, path).join(names, "part", "left_semi")).where("not whole and version > ''")
    versions = [x.version for x in current.select("version").distinct().collect()]
    if not versions:
        return spark.createDataFrame([], schema)
    current = bounded_broadcast(current.select(F.col("version").alias("_version"), F.col("part").alias("_part")))
    stored = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
    data = _read_versions(spark.read.schema(stored), spark, path, versions)
    here = (F.col("version") == F.col("_version")) & (F.col(partition_by) == F.col("_part"))
    return data.join(current, here, "left_semi").select(*schema.fieldNames())


def obsolete(spark: SparkSession, path: str) -> DataFrame:
    """(version, part) folders under ``data`` that the current table does not use."""
    state = _state(spark, path)
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{path}/data").select("path")
    here = listed.select(F.regexp_extract("path", "/version=([^/]+)/", 1).alias("version"),
                         F.url_decode(F.regexp_extract("path", "/version=[^/]+/[^/=]+=([^/]+)/", 1)).alias("part")).distinct()
    whole = state.where("whole").select("version")
    return here.join(whole, "version", "left_anti").join(state.select("version", "part"), ["version", "part"], "left_anti")


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """A table written for the input folder ``base_dir``."""
    return read_path(spark, table_location(spark, base_dir, name), schema)


def write_table(spark: SparkSession, base_dir: str, name: str, df: DataFrame, partition_by: str | None = "session_id",
                replaced: DataFrame | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` and return the written table with ``df``'s schema.

    Without ``replaced`` the whole table is replaced; with it only the sessions it names, whether or not ``df`` still
    has rows of them.
    """
    path = table_location(spark, base_dir, name)
    if replaced is None:
        replace_table(df, path, partition_by)
    else:
        replace_partitions(df, path, replaced, partition_by)
    return read_path(spark, path, df.schema, partition_by)
