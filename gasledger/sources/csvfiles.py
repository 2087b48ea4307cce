"""CSV inputs: downloaded per-item files kept as text, and headed CSV copies of stored tables."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gasledger.operators.writes import conform
from gasledger.sources.store import list_names
from gasledger.specs import LANDED_SCHEMAS, TableSpec

#: Header names of a downloaded file and the landed columns they fill; a usable file has them all.
REQUIRED_HEADERS = {"Applicable For": "applicable_for", "Applicable At": "applicable_at", "Value": "value",
                    "Generated Time": "generated_time"}
QUALITY_HEADER = "Quality Indicator"

#: Quoting that brings any text back as it was; an empty field stands for NULL.
EXACT_TEXT = {"header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def file_lines(body: str | None) -> Iterator[dict[str, str | None]]:
    """The data lines of one downloaded file as landed columns.

    Lines of a file without one of the required columns have no gas day, so the file is set aside
    like one with an invalid gas day. A file without data lines gives nothing.
    """
    csv.field_size_limit(sys.maxsize)
    rows = (r for r in csv.reader(io.StringIO((body or "").lstrip("﻿"), newline="")) if len(r) > 1 or "".join(r).strip())
    places = {name.strip(): at for at, name in reversed(list(enumerate(next(rows, []))))}
    usable = places.keys() >= REQUIRED_HEADERS.keys()
    for row in rows:
        field = lambda name: row[places[name]] if places.get(name, len(row)) < len(row) else None
        line = {column: field(name) for name, column in REQUIRED_HEADERS.items()}
        if not usable:
            line["applicable_for"] = None
        yield line | {"quality_indicator": (field(QUALITY_HEADER) or "").strip() or None}


def landed_lines(files: DataFrame) -> DataFrame:
    """Files (file_id, pubob_id, fetched_at, body) as landed observation lines, numbered from 1."""
    schema = LANDED_SCHEMAS["gas_readings_landed"]

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                lines = list(file_lines(batch.column("body")[at].as_py()))
                if lines:
                    whole = {c: pa.array([batch.column(c)[at].as_py()] * len(lines), batch.schema.field(c).type)
                             for c in ("file_id", "pubob_id", "fetched_at")}
                    texts = {c: pa.array([line[c] for line in lines], pa.string()) for c in lines[0]}
                    columns = whole | texts | {"line_no": pa.array(range(1, len(lines) + 1), pa.int32())}
                    yield pa.RecordBatch.from_arrays([columns[c] for c in schema.names], names=schema.names)

    return files.select("file_id", "pubob_id", "fetched_at", "body").mapInArrow(explode, schema)


def read_table(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """A headed CSV copy of a stored table in its declared columns and types.

    Columns are matched by header name; missing ones are NULL, others are dropped. A missing or
    empty copy gives no rows.
    """
    if not [name for name in list_names(spark, path) if not name.startswith(("_", "."))]:
        return spark.createDataFrame([], spec.schema)
    rows = spark.read.options(**EXACT_TEXT, multiLine=True).csv(path)
    return conform(rows.toDF(*[c.strip() for c in rows.columns]), spec.schema)
