"""Rows kept on disk between the steps of an operator."""

import time

from pyspark.sql import functions as F

from tripmart.llm.frames import CLEANUP, written


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {name for name in files.split("\n") if "shuffle_" in name}


def test_written_rows_leave_no_shuffle_files(spark):
    rows = spark.range(10_000).groupBy((F.col("id") % 100).alias("part")).count()
    before, setting = shuffle_files(spark), spark.conf.get(CLEANUP, None)
    found = written(rows, "counts")
    assert spark.conf.get(CLEANUP, None) == setting
    for _ in range(50):
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert found.count() == 100
