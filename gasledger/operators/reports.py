"""Report tables: drill-downs, the subterminal split, summaries, ranking and the
nested per-day report document.

Everything stays partitioned by gas day; the values a report needs from all days (the latest day,
the default day) come from the table of one row per gas day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gasledger.operators.balance import ordered_sum, over_all_days
from gasledger.operators.joins import broadcast_bounded
from gasledger.specs import (NORWAY_ITEM, NORWAY_LABEL, OTHER_ENTRY_GROUP, SUBTERMINAL_COMPONENT, UKCS_GROUP)

#: Drill-down member lists beyond this many rows are joined without a broadcast.
MAX_BROADCAST_MEMBERS = 1_000_000


def drilldown(latest: DataFrame, members: DataFrame) -> DataFrame:
    """Labelled latest site values per (gas_day, group): NULL and exact zero dropped before
    rounding to 4 places, ranked by volume descending, ties by label then item."""
    v = F.col("value_mcm")
    rows = (latest.filter(v.isNotNull() & (v != 0)).select("gas_day", "pubob_id", "value_mcm")
            .join(broadcast_bounded(members.select("drill_group", "pubob_id", "label"), MAX_BROADCAST_MEMBERS),
                  "pubob_id")
            .withColumn("volume_mcm", F.bround(v, 4)))
    w = Window.partitionBy("gas_day", "drill_group").orderBy(
        F.col("volume_mcm").desc(), F.col("label").asc_nulls_first(), F.col("pubob_id").asc())
    return (rows.withColumn("rank", F.row_number().over(w).cast("int"))
            .select("gas_day", "drill_group", "pubob_id", "label", "volume_mcm", "rank"))


def split_residual(breakdown: DataFrame, latest: DataFrame, sites: DataFrame) -> DataFrame:
    """Replace each day's subterminal row by UKCS production, Norway and the clamped residual."""
    ukcs_ids = sites.filter(F.col("drill_group") == UKCS_GROUP).select("pubob_id").distinct()
    ukcs = (latest.join(broadcast_bounded(ukcs_ids, MAX_BROADCAST_MEMBERS), "pubob_id", "left_semi")
            .groupBy("gas_day").agg(ordered_sum(F.coalesce("value_mcm", F.lit(0.0))).alias("_u")))
    norway = (latest.filter(F.col("pubob_id") == NORWAY_ITEM)
              .groupBy("gas_day").agg(F.sum(F.coalesce("value_mcm", F.lit(0.0))).alias("_n")))
    parent = breakdown.filter(F.col("component") == SUBTERMINAL_COMPONENT)
    parts = (parent.join(ukcs, "gas_day", "left").join(norway, "gas_day", "left")
             .withColumn("_u", F.coalesce("_u", F.lit(0.0))).withColumn("_n", F.coalesce("_n", F.lit(0.0)))
             .withColumn("_o", F.greatest(F.coalesce("volume_mcm", F.lit(0.0)) - F.col("_u") - F.col("_n"),
                                          F.lit(0.0))))
    split = parts.select("gas_day", F.inline(F.array(
        F.struct(F.lit(UKCS_GROUP).alias("component"), F.col("_u").alias("volume_mcm")),
        F.struct(F.lit(NORWAY_LABEL).alias("component"), F.col("_n").alias("volume_mcm")),
        F.struct(F.lit(OTHER_ENTRY_GROUP).alias("component"), F.col("_o").alias("volume_mcm")),
    ))).withColumn("side", F.lit("supply"))
    rest = breakdown.filter(F.col("component") != SUBTERMINAL_COMPONENT)
    return rest.select("gas_day", "component", "side", "volume_mcm").unionByName(
        split.select("gas_day", "component", "side", "volume_mcm"))


def default_day(balance: DataFrame) -> DataFrame:
    """One row: the latest gas day and the latest complete day (else the latest day)."""
    latest_day = F.max("gas_day")
    return (balance.agg(latest_day.alias("latest_day"),
                        F.coalesce(F.max(F.when(F.col("complete"), F.col("gas_day"))), latest_day).alias("default_day"))
            .filter(F.col("latest_day").isNotNull()))


def day_summary(balance: DataFrame) -> DataFrame:
    """Rounded totals, status, completeness, days behind the latest day and freshness."""
    latest_day = over_all_days(F.max("gas_day"))
    behind = F.datediff(latest_day, F.col("gas_day")).cast("int")
    fresh = (F.when(~F.col("complete"), F.lit("partial")).when(F.col("days_behind") > 0, F.lit("behind"))
             .otherwise(F.lit("current")))
    return (balance.select("gas_day",
                           F.bround("total_supply", 3).alias("total_supply_mcm"),
                           F.bround("total_demand", 3).alias("total_demand_mcm"),
                           F.bround("balance_mcm", 3).alias("balance_mcm"),
                           "status", "complete")
            .withColumn("days_behind", behind).withColumn("freshness", fresh))


def ranked_breakdown(split: DataFrame, balance: DataFrame) -> DataFrame:
    """Split breakdown of balance days, ranked by volume, with supply-first display order."""
    rows = split.join(balance.select("gas_day"), "gas_day", "left_semi")
    by_volume = Window.partitionBy("gas_day").orderBy(F.col("volume_mcm").desc(), F.col("component").asc())
    display = Window.partitionBy("gas_day").orderBy(
        F.when(F.col("side") == "supply", F.lit(0)).otherwise(F.lit(1)), F.col("volume_mcm").desc(),
        F.col("component").asc())
    return (rows.withColumn("rank", F.row_number().over(by_volume).cast("int"))
            .withColumn("display_rank", F.row_number().over(display).cast("int"))
            .withColumn("volume_mcm", F.bround("volume_mcm", 3))
            .select("gas_day", "component", "side", "volume_mcm", "rank", "display_rank"))


def balance_trend(balance: DataFrame) -> DataFrame:
    """Day-ordered balance rounded to 2 places with the complete flag."""
    return balance.select("gas_day", F.bround("balance_mcm", 2).alias("balance_mcm"), "complete").orderBy("gas_day")


def report_overview(balance: DataFrame) -> DataFrame:
    """One row for the whole report: latest day, the day it opens on and the balance trend in day order."""
    point = F.struct("gas_day", F.bround("balance_mcm", 2).alias("balance_mcm"), "complete")
    latest_day = F.max("gas_day")
    return (balance.agg(latest_day.alias("latest_day"),
                        F.coalesce(F.max(F.when(F.col("complete"), F.col("gas_day"))), latest_day).alias("default_day"),
                        F.sort_array(F.collect_list(point)).alias("trend"))
            .filter(F.col("latest_day").isNotNull()))


def report_documents(summary: DataFrame, ranked: DataFrame, drill: DataFrame, defaults: DataFrame,
                     trend: DataFrame) -> DataFrame:
    """One JSON report document per gas day.

    Each document nests the day's summary, its ranked split breakdown, its
    drill-down by group, the report's default and latest day, and the balance
    trend point of that day. Nested lists are built per day, so no step gathers
    more than one day's rows.
    """
    breakdown_lists = (ranked.groupBy("gas_day").agg(F.sort_array(F.collect_list(F.struct(
        "display_rank", "component", "side", "volume_mcm", "rank"))).alias("breakdown")))
    group_lists = (drill.groupBy("gas_day", "drill_group")
                   .agg(F.sort_array(F.collect_list(F.struct("rank", "label", "pubob_id", "volume_mcm"))).alias("rows")))
    drill_maps = (group_lists.groupBy("gas_day")
                  .agg(F.map_from_entries(F.collect_list(F.struct("drill_group", "rows"))).alias("drilldown")))
    # The report's days are the same single row for every document.
    report = defaults.select(F.struct("latest_day", "default_day").alias("report"))
    docs = (summary.join(F.broadcast(report)).join(breakdown_lists, "gas_day", "left").join(drill_maps, "gas_day", "left")
            .join(trend.select("gas_day", F.col("balance_mcm").alias("trend_balance_mcm")), "gas_day", "left"))
    body = F.struct(
        F.col("gas_day"), F.col("report.latest_day").alias("latest_gas_day"),
        F.col("report.default_day").alias("default_day"),
        F.struct("total_supply_mcm", "total_demand_mcm", "balance_mcm", "status", "complete", "days_behind",
                 "freshness").alias("balance"),
        F.col("breakdown"),
        F.col("drilldown"),
        F.struct(F.col("trend_balance_mcm").alias("balance"), F.col("complete")).alias("trend"),
    )
    return docs.select("gas_day", F.to_json(body).alias("document"))
