"""Spark session defaults and shared scratch locations.

Jobs that cut lineage or stage tables write under the folder named by the
session's ``spark.checkpoint.dir`` (a shared file system on a cluster). Only
when the setting is absent, as in local runs and tests, a private folder is
created and registered as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: instants are UTC, AQE re-plans joins and
#: splits skewed partitions at run time, checkpoint files a session wrote are
#: deleted once no DataFrame refers to them, and nothing starts a web server.
DEFAULT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Spark's setting to delete a query's shuffle files as soon as it ends. A DataFrame takes it over when it is made.
REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING = threading.Lock()


def build_session(master: str | None = None, app_name: str = "gasledger",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset, creates a
    private folder, registers it and returns it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="gasledger-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate result feeds several branches of a plan (so it is
    computed once) and where a job must stop reading a table it is about to replace. The
    shuffle files behind the copy are deleted at once: jobs of many steps would fill the disks with them.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    with _SETTING:
        before = spark.conf.get(REMOVE_SHUFFLE_FILES, None)
        spark.conf.set(REMOVE_SHUFFLE_FILES, "true")
        try:
            df = df.select("*")
        finally:
            if before is None:
                spark.conf.unset(REMOVE_SHUFFLE_FILES)
            else:
                spark.conf.set(REMOVE_SHUFFLE_FILES, before)
    return df.checkpoint(eager=True)


def side_by_side(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark jobs at the same time; returns their results, or raises an error once all have ended.

    Short jobs mostly wait for the driver, so together they take little longer than the longest one.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), "gasledger", f"{name}-{uuid.uuid4().hex[:12]}")
