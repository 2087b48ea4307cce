"""Typing of landed observation lines and quarantine of unusable files.

A landed file (one ``file_id``: one item, one landing run) is usable only when
every line carries a valid day-first gas day and revision time; otherwise the
whole file is set aside. Bad values or generation times only null that field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gasledger.functions.parsing import day_first_date, day_first_timestamp, plain_number
from gasledger.functions.units import mcm_divisor, unit_key
from gasledger.operators.joins import broadcast_bounded
from gasledger.session import materialise

#: Catalogues beyond this many items are joined without a broadcast.
MAX_BROADCAST_ITEMS = 2_000_000
MAX_BROADCAST_FILES = 2_000_000

PARSED_COLUMNS = ["file_id", "line_no", "pubob_id", "fetched_at", "gas_day", "applicable_at",
                  "generated_time", "value_raw", "unit_raw", "value_mcm", "quality_indicator"]


def type_lines(landed: DataFrame) -> DataFrame:
    """Add typed columns and a ``line_ok`` flag to landed lines (narrow, no shuffle)."""
    return (landed
            .withColumn("gas_day", day_first_date("applicable_for"))
            .withColumn("applicable_at", day_first_timestamp(F.col("applicable_at")))
            .withColumn("generated_time", day_first_timestamp(F.col("generated_time")))
            .withColumn("value_raw", plain_number("value"))
            .withColumn("line_ok", F.col("gas_day").isNotNull() & F.col("applicable_at").isNotNull()))


def bad_file_ids(typed: DataFrame) -> DataFrame:
    """Distinct ids of files holding at least one line without a valid gas day or revision time.

    They are found once, by a pass over two columns, and broadcast up to MAX_BROADCAST_FILES, so
    that the landed lines themselves need no shuffle to drop a few files.
    """
    found = materialise(typed.filter(~F.col("line_ok")).select("file_id").distinct())
    return broadcast_bounded(found, MAX_BROADCAST_FILES)


def usable_lines(typed: DataFrame) -> DataFrame:
    """Typed lines of usable files only."""
    return typed.join(bad_file_ids(typed), "file_id", "left_anti")


def item_units(catalogue: DataFrame) -> DataFrame:
    """Each item's unit and its divisor to mcm. The unit spelling is normalised once per item, not once per line."""
    return broadcast_bounded(catalogue.select("pubob_id", F.col("native_unit").alias("unit_raw"),
                                              mcm_divisor(unit_key("native_unit")).alias("_divisor")), MAX_BROADCAST_ITEMS)


def convert_values(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Attach each line's unit from :func:`item_units` and convert its value to mcm."""
    return (lines.join(units, "pubob_id", "left")
            .withColumn("value_mcm", F.col("value_raw") / F.col("_divisor")).drop("_divisor"))


def with_units(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Attach the catalogue unit of each line's item and convert its value to mcm."""
    return convert_values(lines, item_units(catalogue))


def parse_observations(landed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every line of every usable file as a typed revision row (repeated lines kept)."""
    return with_units(usable_lines(type_lines(landed)), catalogue).select(*PARSED_COLUMNS)


def quarantined_lines(landed: DataFrame) -> DataFrame:
    """The landed lines of unusable files, as landed, for the quarantine table."""
    return landed.join(bad_file_ids(type_lines(landed)), "file_id", "left_semi")


def quarantined_files(lines: DataFrame) -> DataFrame:
    """One row per file of the quarantine table: its item, landing time, line count and failing-line count."""
    return (type_lines(lines).groupBy("file_id")
            .agg(F.min("pubob_id").alias("pubob_id"),
                 F.min("fetched_at").alias("fetched_at"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_if(~F.col("line_ok")).alias("bad_lines")))
