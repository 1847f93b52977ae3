"""Session settings and the shared work folder.

Jobs read their shared folder (for checkpoints and written tables) from the session's
``spark.checkpoint.dir``. On a cluster that folder must be a shared file system path; only when it is
unset (local runs and tests) does ``work_dir`` create a private one.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings the jobs rely on. AQE re-plans joins from measured sizes (small per-session tables become
#: broadcast joins, skewed partitions are split) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

#: Layout version of the written tables. Maintained tables resume from their stored state, so a
#: change in how a table is computed gets a new version folder instead of resuming older state.
TABLE_LAYOUT = "v6"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "aitlens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is set, a
    private folder is created and registered as the checkpoint folder. Only a local session may do
    that: executors on other machines would not see the folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="aitlens-work-")
        spark.sparkContext.setCheckpointDir(path)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def table_root(spark: SparkSession, base_dir: str) -> str:
    """Folder for the tables written from the input folder ``base_dir``.

    Each input folder gets its own subfolder, named by a digest of its whole path, so runs over
    different inputs never mix partitions.
    """
    path = base_dir.rstrip("/")
    key = f"{os.path.basename(path) or 'input'}-{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    return f"{work_dir(spark)}/aitlens-tables/{TABLE_LAYOUT}/{key}"


#: Deletes the shuffle files of a plan as soon as it has run, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run a block with one session setting changed."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def materialize(df):
    """Write ``df`` as a staging table in the shared work folder and return it read back.

    Used at the boundaries of derived tables (samples, log events, detector rows, text vectors) that
    several later steps read. The plan runs once, lineage is cut, and the staged files survive the
    loss of executors (unlike executor-memory caching). Shuffle files of the plan go once it has run, so the
    disk that a job needs is that of its largest step, not the sum of all.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/aitlens-stage/{uuid.uuid4().hex}"
    with setting(spark, FREE_SHUFFLES, "true"):
        df.write.parquet(path)
    _STAGED.append(path)
    return spark.read.schema(df.schema).parquet(path)


#: Staging folders written by this process, in creation order.
_STAGED: list[str] = []


def release_staging(spark: SparkSession) -> int:
    """Delete the staging folders this process wrote with ``materialize``; returns how many.

    Call it once every DataFrame derived from staged tables has been consumed (written or collected).
    Only folders created by this process are removed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _STAGED:
        path = jvm.org.apache.hadoop.fs.Path(_STAGED.pop())
        if path.getFileSystem(conf).delete(path, True):
            removed += 1
    return removed
