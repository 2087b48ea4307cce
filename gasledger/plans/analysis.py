"""Analyses in time and over periods: figures as known at a moment, figures valid together, period
estimates from stored day summaries, totals at every level, full item lists and derived series."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from gasledger.operators import series, summaries, timelines
from gasledger.operators.balance import MAX_BROADCAST_RULES
from gasledger.operators.joins import broadcast_bounded
from gasledger.operators.revisions import first_landed
from gasledger.plans.balance import BREAKDOWN_CTES, component_breakdown
from gasledger.plans.generation import GENERATION_RECORDS_CTES, current_gas_fired
from gasledger.plans.inputs import REVISION_LOG_CTES, active_lines, latest
from gasledger.session import materialise, scratch_dir
from gasledger.sources import landed as src

#: Within-day demand of the distribution zones, republished every few minutes.
WITHIN_DAY_DEMAND = "PUBOBJ1015"
FORMULAS = {
    "power_share": "100 * [Power generation] / [own_use]",
    "own_use": "[Residential/commercial] + [Industrial (NTS-connected)] + [Power generation]",
    "storage_net": "[Storage withdrawal] - [Storage injection]",
    "loop_a": "[loop_b] + 1",
    "loop_b": "[loop_a] - 1",
}


def known_demand_at_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Each gas-fired generation reading with the within-day gas demand published by then, for studies without hindsight."""
    item = src.catalogue(spark, folder).filter(F.col("pubob_id") == WITHIN_DAY_DEMAND)
    figures = first_landed(active_lines(spark, folder, only=item)).filter(F.col("value_mcm").isNotNull())
    figures = figures.select("gas_day", "applicable_at", "generated_time", "value_mcm", timelines.utc_instant(F.col("applicable_at")).alias("published"))
    found = timelines.as_of_join(current_gas_fired(spark, folder), figures, ["gas_day"], "start_time", "published", [F.col("generated_time")])
    return found.select("settlement_date", "settlement_period", "fuel_type", "gas_day", "start_time", "generation_mw",
                        F.col("matched.value_mcm").alias("demand_mcm"), F.col("matched.applicable_at").alias("demand_published_at"))


def concurrent_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Published totals and site figures that were valid at the same time, to trace a gap between them to a stale figure."""
    rules = src.balance_rules(spark, folder)
    with_sites = rules.join(broadcast_bounded(rules.filter("tier = 2").select("component").distinct(), MAX_BROADCAST_RULES), "component", "left_semi")
    return timelines.concurrent_figures(materialise(first_landed(active_lines(spark, folder, only=with_sites))), rules)


def period_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct items and value quantiles of every month and the whole span, from summaries stored for each gas day."""
    path = scratch_dir(spark, "day-summaries")
    summaries.day_summaries(latest(spark, folder)).write.parquet(path)
    stored = spark.read.parquet(path)
    return summaries.period_estimates(stored, summaries.calendar_periods(stored))


def volume_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Component volumes totalled by side, component, month and every combination, for reports that drill up and down."""
    return summaries.volume_cube(component_breakdown(spark, folder))


def full_member_days(spark: SparkSession, folder: str) -> DataFrame:
    """Gas days on which every item of a component has a figure; a day can count as complete with sites missing."""
    rules = src.balance_rules(spark, folder)
    return summaries.full_member_days(latest(spark, folder, rules), rules)


def derived_series(spark: SparkSession, folder: str, formulas: dict[str, str] | None = None) -> DataFrame:
    """Daily series from formulas over component volumes and other series; invalid ones are logged with the reason."""
    formulas = FORMULAS if formulas is None else formulas
    components = {row["component"] for row in src.balance_rules(spark, folder).select("component").distinct().collect()}
    for name, reason in series.check_series(formulas, components)[1].items():
        logging.getLogger(__name__).warning("series %s is left out: %s", name, reason)
    return series.derived_series(component_breakdown(spark, folder), formulas, components)


#: Reference SQL (DuckDB) of the analyses whose results are exact.
KNOWN_DEMAND_SQL = "WITH " + REVISION_LOG_CTES + "," + GENERATION_RECORDS_CTES + f""",
demand AS (SELECT gas_day, value_mcm, applicable_at, generated_time FROM log
           WHERE pubob_id = '{WITHIN_DAY_DEMAND}' AND value_mcm IS NOT NULL)
SELECT * EXCLUDE (rn) FROM (
  SELECT g.settlement_date, g.settlement_period, g.fuel_type, g.gas_day, g.start_time, g.generation_mw,
    d.value_mcm AS demand_mcm, d.applicable_at AS demand_published_at,
    row_number() OVER (PARTITION BY g.settlement_date, g.settlement_period, g.fuel_type
                       ORDER BY d.applicable_at DESC NULLS LAST, d.generated_time DESC NULLS LAST) AS rn
  FROM current_gas g LEFT JOIN demand d ON d.gas_day = g.gas_day AND timezone('UTC', d.applicable_at) <= g.start_time)
WHERE rn = 1"""
CONCURRENT_FIGURES_SQL = "WITH " + REVISION_LOG_CTES + """,
valid AS (
  SELECT gas_day, pubob_id, value_mcm, applicable_at AS valid_from,
    lead(applicable_at) OVER (PARTITION BY gas_day, pubob_id ORDER BY applicable_at, generated_time NULLS FIRST) AS valid_to
  FROM log),
spans AS (SELECT * FROM valid WHERE valid_to IS NULL OR valid_to > valid_from)
SELECT r1.component, t.gas_day, t.pubob_id AS total_id, s.pubob_id AS site_id,
  greatest(t.valid_from, s.valid_from) AS valid_from,
  CASE WHEN t.valid_to IS NULL THEN s.valid_to WHEN s.valid_to IS NULL THEN t.valid_to ELSE least(t.valid_to, s.valid_to) END AS valid_to,
  t.value_mcm AS total_mcm, s.value_mcm AS site_mcm
FROM (SELECT DISTINCT component, pubob_id FROM balance_rules WHERE tier = 1) r1
JOIN (SELECT DISTINCT component, pubob_id FROM balance_rules WHERE tier = 2) r2 ON r1.component = r2.component
JOIN spans t ON t.pubob_id = r1.pubob_id
JOIN spans s ON s.pubob_id = r2.pubob_id AND s.gas_day = t.gas_day
WHERE (t.valid_to IS NULL OR s.valid_from < t.valid_to) AND (s.valid_to IS NULL OR t.valid_from < s.valid_to)"""
VOLUME_CUBE_SQL = "WITH " + REVISION_LOG_CTES + "," + BREAKDOWN_CTES + """
SELECT CAST(grouping(side, component, month) AS INTEGER) AS level, side, component, month, sum(volume_mcm) AS volume_mcm,
  count(DISTINCT gas_day) AS gas_days
FROM (SELECT *, CAST(date_trunc('month', gas_day) AS DATE) AS month FROM breakdown)
GROUP BY CUBE (side, component, month)"""
FULL_MEMBER_DAYS_SQL = "WITH " + REVISION_LOG_CTES + """,
members AS (SELECT DISTINCT component, tier, pubob_id FROM balance_rules)
SELECT m.component, m.tier, l.gas_day, n.items FROM members m
JOIN latest l ON l.pubob_id = m.pubob_id AND l.value_mcm IS NOT NULL
JOIN (SELECT component, tier, count(*) AS items FROM members GROUP BY ALL) n ON n.component = m.component AND n.tier = m.tier
GROUP BY m.component, m.tier, l.gas_day, n.items HAVING count(*) = n.items"""

DERIVED_SERIES_SQL = "WITH " + REVISION_LOG_CTES + "," + BREAKDOWN_CTES + """,
volumes AS (
  SELECT gas_day, sum(volume_mcm) FILTER (WHERE component = 'Power generation') AS power,
    sum(volume_mcm) FILTER (WHERE component = 'Residential/commercial') AS homes,
    sum(volume_mcm) FILTER (WHERE component = 'Industrial (NTS-connected)') AS industry,
    sum(volume_mcm) FILTER (WHERE component = 'Storage withdrawal') AS withdrawn,
    sum(volume_mcm) FILTER (WHERE component = 'Storage injection') AS injected
  FROM breakdown GROUP BY gas_day)
SELECT 'power_share' AS series, gas_day, 100 * power / nullif(homes + industry + power, 0) AS value FROM volumes
UNION ALL SELECT 'own_use', gas_day, homes + industry + power FROM volumes
UNION ALL SELECT 'storage_net', gas_day, withdrawn - injected FROM volumes"""
