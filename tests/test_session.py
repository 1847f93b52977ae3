"""Staged tables leave no shuffle files behind."""

import time

from pyspark.sql import functions as F

from aitlens import session


def test_shuffle_files_go_once_a_table_is_staged(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {str(x) for x in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in str(x)}
    before, setting = files(), spark.conf.get(session.FREE_SHUFFLES, None)
    staged = session.materialize(spark.range(1000).repartition(3, F.col("id") % 7))
    until = time.time() + 20
    while files() - before and time.time() < until:  # they are deleted in the background
        time.sleep(0.2)
    assert not files() - before
    assert staged.count() == 1000 and spark.conf.get(session.FREE_SHUFFLES, None) == setting
