"""Typed readers for the landed inputs and configuration tables.

Each table is read with its declared schema, so no inference pass runs and
Parquet can push filters and prune columns from the first operator on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gasledger.specs import COMPONENT_MODES, LANDED_SCHEMAS


def read_landed(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read landed table ``name`` from ``folder`` (``<folder>/<name>.parquet`` or a directory)."""
    return spark.read.schema(LANDED_SCHEMAS[name]).format(fmt).load(f"{folder.rstrip('/')}/{name}.{fmt}")


def catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "gas_items")


def catalogue_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "gas_item_updates")


def landed_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "gas_readings_landed")


def generation_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "generation_docs")


def drilldown_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed drill-down members, one row per (group, item)."""
    return read_landed(spark, folder, "drilldown_sites").dropDuplicates(["drill_group", "pubob_id"])


def storage_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Site and direction of each storage item."""
    return read_landed(spark, folder, "storage_sites").distinct()


def item_files(spark: SparkSession, folder: str) -> DataFrame:
    """Downloaded per-item CSV files as text."""
    return read_landed(spark, folder, "gas_item_files")


def balance_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Component rules, one row per (component, item); an unknown mode fails the job when read."""
    return validate_rules(read_landed(spark, folder, "balance_rules"))


def validate_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by (component, pubob_id) and raise on a mode outside the known set."""
    allowed = F.col("mode").isin(*COMPONENT_MODES)
    # The check guards the component, which every plan reads; the mode column may be pruned.
    checked = F.when(allowed, F.col("component")).otherwise(
        F.raise_error(F.concat(F.lit("unknown component mode: "), F.coalesce(F.col("mode"), F.lit("NULL")))))
    return rules.dropDuplicates(["component", "pubob_id"]).withColumn("component", checked.cast("string"))
