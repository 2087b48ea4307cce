"""Stored tables as Parquet folders under one root, with the write modes the jobs need.

* append and current-state tables are written whole or by gas-day partition;
* day replacement uses Spark's dynamic partition overwrite, so only the days
  present in the fresh data are replaced and every other day stays untouched;
* a missing or empty table reads as no rows with its declared schema.

Paths may be on any Hadoop-compatible file system.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gasledger.specs import STORED_TABLES, TableSpec


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate data; only for one that the calling job made itself."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file whole: it is written under a hidden name and then renamed.

    A marker is written once; an existing one is an error. A stop before the rename leaves no marker.
    """
    fs, p = _fs_path(spark, path)
    _, hidden = _fs_path(spark, f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(p) or not fs.rename(hidden, p):
        fs.delete(hidden, False)
        raise FileExistsError(path)


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


#: Lines of one CSV file. Text with line breaks can't be split for reading, so one task reads a whole file.
CSV_ROWS_PER_FILE = 250_000


class TableStore:
    """The five stored tables (or any :class:`TableSpec`) under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}"

    def exists(self, spec: TableSpec) -> bool:
        return path_exists(self.spark, self.path(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        """The stored rows, or no rows when the table is missing or empty."""
        if not self.exists(spec):
            return self.spark.createDataFrame([], spec.schema)
        return self.spark.read.schema(spec.schema).parquet(self.path(spec)).select(*spec.columns)

    def read_keys(self, spec: TableSpec) -> DataFrame:
        """Only the key columns of the stored rows (the scan prunes every other column)."""
        return self.read(spec).select(*spec.key).distinct()

    def initialise(self, spec: TableSpec) -> bool:
        """Create the table empty; never touch an existing one. Returns whether it was created."""
        if self.exists(spec):
            return False
        writer = self.spark.createDataFrame([], spec.schema).write.mode("ignore")
        if spec.partition:
            writer = writer.partitionBy(spec.partition)
        writer.parquet(self.path(spec))
        return True

    def overwrite(self, spec: TableSpec, rows: DataFrame) -> None:
        """Replace the whole table with ``rows`` (which must not read from it; checkpoint first)."""
        out = rows.select(*spec.columns)
        out = out.hint("rebalance", spec.partition) if spec.partition else out.hint("rebalance")
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if spec.partition:
            writer = writer.partitionBy(spec.partition)
        writer.parquet(self.path(spec))

    def replace_days(self, spec: TableSpec, rows: DataFrame, day: str = "gas_day") -> None:
        """Replace every stored row of each day present in ``rows``; other days stay.

        The table is partitioned by ``day`` and written with dynamic partition
        overwrite, so no stored row is read and empty ``rows`` removes nothing.
        A rebalance on the day keeps file counts per partition small.
        """
        (rows.select(*spec.columns).hint("rebalance", day).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(self.path(spec)))

    def export_csv(self, spec: TableSpec, out_root: str) -> str:
        """Publish the table as a headed CSV folder for BI tools, in files of bounded length; returns its path.

        Text keeps its white space, quotes and line breaks, times their microseconds; NULL and
        empty text are empty fields.
        """
        out = f"{out_root.rstrip('/')}/{spec.name}"
        (self.read(spec).write.mode("overwrite")
         .options(header=True, maxRecordsPerFile=CSV_ROWS_PER_FILE, quoteAll=True, escape='"', nullValue="", emptyValue="", ignoreLeadingWhiteSpace=False,
                  ignoreTrailingWhiteSpace=False, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                  timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(out))
        return out


def stored_specs() -> list[TableSpec]:
    return list(STORED_TABLES.values())
