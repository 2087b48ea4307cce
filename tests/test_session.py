"""The written copies that jobs go on from."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from gasledger.session import REMOVE_SHUFFLE_FILES, materialise


def _shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_a_written_copy_leaves_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(REMOVE_SHUFFLE_FILES, None)
    copy = materialise(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count())
    for _ in range(50):  # they are deleted in the background
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert copy.count() == 7
    assert spark.conf.get(REMOVE_SHUFFLE_FILES, None) == setting
