"""Reports on single items: monthly figures by value type, and volumes by the day's calorific value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gasledger.functions.units import unit_key
from gasledger.operators import observations as obs
from gasledger.operators.joins import broadcast_bounded
from gasledger.plans.inputs import REVISION_LOG_CTES, active_lines, latest
from gasledger.operators.revisions import latest_landed
from gasledger.sources import landed as src
from gasledger.specs import COLLECTED_CATEGORIES, GWH_PER_MCM

CALORIFIC_CATEGORY = "Calorific Value"
#: Energy content behind the fixed conversion, in MJ per standard cubic metre.
FIXED_CALORIFIC_VALUE = GWH_PER_MCM * 3.6
ENERGY_UNITS = ("kwh", "kwhd", "gwh", "gwhd", "gwhday")


def monthly_item_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's figures by calendar month, in its own unit: flows add up over time, stock levels and prices don't."""
    types = broadcast_bounded(src.catalogue(spark, folder).select("pubob_id", "value_type"), obs.MAX_BROADCAST_ITEMS)
    months = (latest(spark, folder).filter(F.col("value_raw").isNotNull())
              .groupBy("pubob_id", F.trunc("gas_day", "month").alias("month"))
              .agg(F.max("unit_raw").alias("unit_raw"), F.count(F.lit(1)).alias("gas_days"), F.sum("value_raw").alias("sum_raw"),
                   F.avg("value_raw").alias("mean_raw"), F.max_by("value_raw", "gas_day").alias("closing_raw")))
    return months.join(types, "pubob_id").select("pubob_id", "month", "value_type", "unit_raw", "gas_days",
                                                 F.when(F.col("value_type") == "flow", F.col("sum_raw")).alias("total_raw"), "mean_raw", "closing_raw")


def calorific_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Energy figures as volumes by the gas day's median calorific value, next to the volume by the fixed factor."""
    items = src.catalogue(spark, folder).select("pubob_id", "category")
    figures = (latest_landed(active_lines(spark, folder, categories=(*COLLECTED_CATEGORIES, CALORIFIC_CATEGORY)))
               .join(broadcast_bounded(items, obs.MAX_BROADCAST_ITEMS), "pubob_id").withColumn("unit", unit_key("unit_raw")))
    calorific = F.col("category") == CALORIFIC_CATEGORY
    published = figures.filter(calorific & (F.col("unit") == "mjscm") & (F.col("value_raw") > 0))
    by_day = published.groupBy("gas_day").agg(F.median("value_raw").alias("calorific_value"))
    return (figures.filter(~calorific & F.col("unit").isin(*ENERGY_UNITS)).join(by_day, "gas_day", "left")
            .select("gas_day", "pubob_id", "calorific_value", F.col("value_mcm").alias("fixed_mcm"),
                    (F.col("value_mcm") * FIXED_CALORIFIC_VALUE / F.col("calorific_value")).alias("calorific_mcm")))


#: Reference SQL (DuckDB) of both reports.
MONTHLY_ITEM_REPORT_SQL = "WITH " + REVISION_LOG_CTES + """
SELECT l.pubob_id, CAST(date_trunc('month', l.gas_day) AS DATE) AS month, any_value(i.value_type) AS value_type, max(l.unit_raw) AS unit_raw,
  count(*) AS gas_days, CASE WHEN any_value(i.value_type) = 'flow' THEN sum(l.value_raw) END AS total_raw, avg(l.value_raw) AS mean_raw,
  arg_max(l.value_raw, l.gas_day) AS closing_raw
FROM latest l JOIN gas_items i ON i.pubob_id = l.pubob_id WHERE l.value_raw IS NOT NULL GROUP BY l.pubob_id, date_trunc('month', l.gas_day)"""
CALORIFIC_CONVERSION_SQL = "WITH " + REVISION_LOG_CTES.replace("'Shrinkage'", "'Shrinkage', 'Calorific Value'") + """,
figures AS (
  SELECT l.*, i.category, regexp_replace(lower(l.unit_raw), '[^a-z0-9]', '', 'g') AS unit
  FROM latest l JOIN gas_items i ON i.pubob_id = l.pubob_id),
by_day AS (
  SELECT gas_day, median(value_raw) AS calorific_value FROM figures
  WHERE category = 'Calorific Value' AND unit = 'mjscm' AND value_raw > 0 GROUP BY gas_day)
SELECT f.gas_day, f.pubob_id, d.calorific_value, f.value_mcm AS fixed_mcm, f.value_mcm * 40.176 / d.calorific_value AS calorific_mcm
FROM figures f LEFT JOIN by_day d ON d.gas_day = f.gas_day
WHERE f.category <> 'Calorific Value' AND f.unit IN ('kwh', 'kwhd', 'gwh', 'gwhd', 'gwhday')"""
