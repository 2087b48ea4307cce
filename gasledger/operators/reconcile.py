"""Consistency checks: published totals against their sites, and the balance against
the change in linepack."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gasledger.operators.balance import MAX_BROADCAST_RULES, component_tiers, ordered_sum
from gasledger.operators.joins import broadcast_bounded
from gasledger.operators.reports import MAX_BROADCAST_MEMBERS
from gasledger.specs import (EXPORTS_GROUP, EXPORTS_TOTAL_ITEM, LINEPACK_CLOSING_ITEM, LINEPACK_OPENING_ITEM,
                             STORAGE_INJECTION_GROUP, STORAGE_INJECTION_TOTAL_ITEM)


def sites_against_total(latest: DataFrame, sites: DataFrame, total_item: str, group: str) -> DataFrame:
    """Daily published total of ``total_item`` against the sum of the ``group`` sites.

    One row per gas day on which the total or any site has a latest row; a site
    without a value counts 0, and ``sites_mcm`` is NULL on days without any site.
    """
    site_ids = sites.filter(F.col("drill_group") == group).select("pubob_id").distinct()
    members = broadcast_bounded(site_ids.withColumn("_site", F.lit(True)), MAX_BROADCAST_MEMBERS)
    rows = latest.select("gas_day", "pubob_id", "value_mcm").join(members, "pubob_id", "left")
    is_total = F.col("pubob_id") == total_item
    is_site = F.coalesce(F.col("_site"), F.lit(False))
    return (rows.filter(is_total | is_site)
            .groupBy("gas_day")
            .agg(F.max(F.when(is_total, F.col("value_mcm"))).alias("total_mcm"),
                 F.when(F.count_if(is_site) > 0, ordered_sum(F.when(is_site, F.coalesce("value_mcm", F.lit(0.0)))))
                 .alias("sites_mcm"))
            .withColumn("diff_mcm", F.col("total_mcm") - F.col("sites_mcm")))


def export_sites_reconcile(latest: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily published interconnector export total against the sum of the export sites."""
    return sites_against_total(latest, sites, EXPORTS_TOTAL_ITEM, EXPORTS_GROUP)


def storage_injection_reconcile(latest: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily published storage injection total against the sum of the injection sites.

    The balance takes storage injection from the published total alone; this check
    shows the days on which the per-site figures disagree with it.
    """
    return sites_against_total(latest, sites, STORAGE_INJECTION_TOTAL_ITEM, STORAGE_INJECTION_GROUP)


def reconcile_aggregate(latest: DataFrame, rules: DataFrame, tolerance_mcm: float = 0.5) -> DataFrame:
    """Each published aggregate against the plain sum of its fallback sites, on days with both."""
    with_sites = rules.filter(F.col("tier") == 2).select("component").distinct()
    scoped = rules.join(broadcast_bounded(with_sites, MAX_BROADCAST_RULES), "component", "left_semi")
    t = component_tiers(latest, scoped, mode="sum")
    return (t.filter((F.col("t1_rows") > 0) & (F.col("t2_rows") > 0))
            .select("gas_day", "component", F.col("t1_volume").alias("aggregate_mcm"),
                    F.col("t2_volume").alias("sites_mcm"))
            .withColumn("diff_mcm", F.col("aggregate_mcm") - F.col("sites_mcm"))
            .withColumn("within", F.abs("diff_mcm") <= tolerance_mcm))


def linepack_check(latest: DataFrame, balance: DataFrame, opening: str = LINEPACK_OPENING_ITEM,
                   closing: str = LINEPACK_CLOSING_ITEM) -> DataFrame:
    """Balance against closing minus opening linepack on days where both are published."""
    v = F.col("value_mcm")
    pack = (latest.filter(F.col("pubob_id").isin(opening, closing) & v.isNotNull())
            .groupBy("gas_day")
            .agg(F.max(F.when(F.col("pubob_id") == opening, v)).alias("opening_mcm"),
                 F.max(F.when(F.col("pubob_id") == closing, v)).alias("closing_mcm"))
            .filter(F.col("opening_mcm").isNotNull() & F.col("closing_mcm").isNotNull()))
    return (pack.join(balance.select("gas_day", "balance_mcm"), "gas_day")
            .withColumn("linepack_change_mcm", F.col("closing_mcm") - F.col("opening_mcm"))
            .withColumn("gap_mcm", F.col("balance_mcm") - F.col("linepack_change_mcm"))
            .select("gas_day", "opening_mcm", "closing_mcm", "linepack_change_mcm", "balance_mcm", "gap_mcm"))
