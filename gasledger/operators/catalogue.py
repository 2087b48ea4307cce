"""Catalogue operators: item selection, unit conversion table, labels, drill-down
members, the catalogue merge and its audit.

The catalogue is a dimension (tens of thousands of items at most); joins against
it are left to the planner, which broadcasts it while its estimated size is
under the broadcast threshold and falls back to a shuffled join beyond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gasledger.functions.labels import prettify, slug
from gasledger.functions.units import mcm_divisor, unit_key
from gasledger.specs import (CATALOGUE_ATTRIBUTES, COLLECTED_CATEGORIES, POWER_EXCLUDE, POWER_GROUP,
                             POWER_PATTERN, POWER_PREFIX, POWER_SUFFIX, STORAGE_PREFIX,
                             STORAGE_WITHDRAWAL_GROUP, ZONE_DEMAND_GROUP, ZONE_DEMAND_PATTERN)


def is_collected(categories: tuple[str, ...] = COLLECTED_CATEGORIES) -> Column:
    """Relevant and in a collected category (exact, case-sensitive); NULL category excludes."""
    return F.coalesce(F.col("relevant") & F.col("category").isin(*categories), F.lit(False))


def active_items(items: DataFrame, categories: tuple[str, ...] = COLLECTED_CATEGORIES) -> DataFrame:
    """The items the refresh collects."""
    cond = is_collected(categories) if "category" in items.columns else F.coalesce(F.col("relevant"), F.lit(False))
    return items.filter(cond).select("pubob_id", "key_name", "category", "native_unit", "frequency")


def convert_units(items: DataFrame) -> DataFrame:
    """Per item: normalised unit spelling, divisor to mcm (or NULL) and whether it converts."""
    key = F.coalesce(unit_key("native_unit"), F.lit(""))
    return (items.select("pubob_id", "native_unit", key.alias("unit_key"))
            .withColumn("divisor", mcm_divisor(F.col("unit_key")))
            .withColumn("convertible", F.col("divisor").isNotNull()))


def unit_coverage(items: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Per normalised unit: catalogue items, landed lines of those items and convertibility."""
    units = convert_units(items)
    lines_per_item = parsed_lines.groupBy("pubob_id").agg(F.count(F.lit(1)).alias("n"))
    return (units.join(lines_per_item, "pubob_id", "left")
            .groupBy("unit_key")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("landed_lines"),
                 F.first("divisor").alias("divisor"))
            .withColumn("convertible", F.col("divisor").isNotNull()))


def power_station_items(items: DataFrame) -> DataFrame:
    """Power-station offtake items by key-name pattern, labelled; no limit on the count."""
    kn = F.col("key_name")
    return (items.filter(kn.rlike(POWER_PATTERN) & ~kn.rlike(POWER_EXCLUDE))
            .select("pubob_id", "key_name", prettify(kn, POWER_PREFIX, POWER_SUFFIX).alias("label")))


def zone_demand_items(items: DataFrame) -> DataFrame:
    """Zone demand items (``DM_XX`` / ``NDM_XX`` exactly), labelled with a space for the underscore."""
    kn = F.col("key_name")
    return (items.filter(kn.rlike(ZONE_DEMAND_PATTERN))
            .select("pubob_id", "key_name", F.translate(kn, "_", " ").alias("label")))


def label_items(sites: DataFrame, items: DataFrame) -> DataFrame:
    """Labels of storage-withdrawal sites: the fixed label wins, else the prettified key name
    (the item id stands in for a missing key name)."""
    members = sites.filter(F.col("drill_group") == STORAGE_WITHDRAWAL_GROUP)
    names = items.select("pubob_id", "key_name")
    derived = prettify(F.coalesce(F.col("key_name"), F.col("pubob_id")), STORAGE_PREFIX)
    return (members.join(names, "pubob_id", "left")
            .select("pubob_id", F.coalesce(F.col("label"), derived).alias("label")))


def drilldown_members(sites: DataFrame, items: DataFrame) -> DataFrame:
    """Members of the eight drill-down groups with display labels."""
    fixed = (sites.filter(F.col("drill_group") != STORAGE_WITHDRAWAL_GROUP)
             .select("drill_group", "pubob_id", "label"))
    storage = label_items(sites, items).select(F.lit(STORAGE_WITHDRAWAL_GROUP).alias("drill_group"),
                                               "pubob_id", "label")
    power = power_station_items(items).select(F.lit(POWER_GROUP).alias("drill_group"), "pubob_id", "label")
    zones = zone_demand_items(items).select(F.lit(ZONE_DEMAND_GROUP).alias("drill_group"), "pubob_id", "label")
    return fixed.unionByName(storage).unionByName(power).unionByName(zones)


def latest_deliveries(updates: DataFrame) -> DataFrame:
    """The newest delivered line per item: latest delivered_at, then highest line_no."""
    payload = F.struct(*[F.col(c) for c in CATALOGUE_ATTRIBUTES])
    return (updates.groupBy("pubob_id")
            .agg(F.max_by(payload, F.struct("delivered_at", "line_no")).alias("_row"))
            .select("pubob_id", "_row.*"))


def merge_catalogue(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Current-state catalogue: delivered items take their newest line whole, others keep theirs."""
    newest = latest_deliveries(updates)
    kept = items.join(newest.select("pubob_id"), "pubob_id", "left_anti")
    return kept.select("pubob_id", *CATALOGUE_ATTRIBUTES).unionByName(newest)


def catalogue_changes(items: DataFrame, merged: DataFrame) -> DataFrame:
    """Items new to the catalogue, or whose merged row differs, with the changed column names."""
    old = items.select("pubob_id", *[F.col(c).alias(f"_old_{c}") for c in CATALOGUE_ATTRIBUTES],
                       F.lit(True).alias("_known"))
    joined = merged.join(old, "pubob_id", "left")
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in sorted(CATALOGUE_ATTRIBUTES)]
    is_new = F.col("_known").isNull()
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    return (joined.select("pubob_id", is_new.alias("is_new"),
                          F.when(is_new, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"))
            .filter(F.col("is_new") | (F.size("changed_columns") > 0)))


def catalogue_slug(items: DataFrame, max_len: int = 80) -> DataFrame:
    """Slug of each described item and whether its key name equals it."""
    s = slug("description", max_len)
    return (items.filter(F.col("description").isNotNull())
            .select("pubob_id", s.alias("slug"), F.coalesce(F.col("key_name") == s, F.lit(False)).alias("matches")))


def item_category_summary(items: DataFrame) -> DataFrame:
    """Per category (NULL is a category): items, relevant items and collected items."""
    return (items.groupBy("category")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count_if(F.coalesce(F.col("relevant"), F.lit(False))).alias("relevant_items"),
                 F.count_if(is_collected()).alias("collected_items")))


def orphan_readings(parsed_lines: DataFrame, items: DataFrame) -> DataFrame:
    """Landed lines of items the catalogue does not know, summarised per item id."""
    return (parsed_lines.join(items.select("pubob_id"), "pubob_id", "left_anti")
            .groupBy("pubob_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("file_id").alias("files"),
                 F.min("gas_day").alias("first_gas_day"), F.max("gas_day").alias("last_gas_day")))
