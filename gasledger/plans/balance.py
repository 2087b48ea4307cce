"""Balance queries: component volumes, side totals, completeness and the daily balance,
all computed from the latest revisions of the log built from a folder's landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasledger.operators import balance as bal
from gasledger.operators.revisions import first_landed, latest_only
from gasledger.plans.inputs import REVISION_LOG_CTES, active_lines, latest
from gasledger.session import materialise
from gasledger.sources import landed as src


def _latest_and_rules(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    rules = src.balance_rules(spark, folder)
    return latest(spark, folder, rules), rules


def component_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sum of the latest mcm values of each component's primary items."""
    return bal.component_sum(*_latest_and_rules(spark, folder))


def component_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sum of the positive latest values of each component's primary items."""
    return bal.component_positive(*_latest_and_rules(spark, folder))


def component_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Daily negated sum of the negative latest values of each component's primary items."""
    return bal.component_negative(*_latest_and_rules(spark, folder))


def component_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Published aggregate where it has a row, else the sum of its fallback sites."""
    return bal.component_fallback(*_latest_and_rules(spark, folder))


def component_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume of every balance component with its side."""
    return bal.component_breakdown(*_latest_and_rules(spark, folder))


def side_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total supply and total demand per gas day."""
    return bal.side_totals(component_breakdown(spark, folder))


def day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each gas day has every component seen anywhere in the breakdown."""
    return bal.day_completeness(component_breakdown(spark, folder))


def daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily supply minus demand with status and completeness."""
    return bal.daily_balance(component_breakdown(spark, folder))


#: Reference SQL pieces (DuckDB): breakdown and daily balance over the latest rows.
BREAKDOWN_CTES = r"""
rules AS (SELECT DISTINCT component, side, mode, tier, pubob_id FROM balance_rules),
tiers AS (
  SELECT l.gas_day, r.component, max(r.side) AS side,
    count(*) FILTER (WHERE r.tier = 1 AND (r.mode = 'sum' OR (r.mode = 'sign_positive' AND l.value_mcm > 0)
                                           OR (r.mode = 'sign_negative' AND l.value_mcm < 0))) AS t1_rows,
    sum(CASE WHEN r.tier = 1 AND r.mode = 'sum' THEN coalesce(l.value_mcm, 0)
             WHEN r.tier = 1 AND r.mode = 'sign_positive' AND l.value_mcm > 0 THEN l.value_mcm
             WHEN r.tier = 1 AND r.mode = 'sign_negative' AND l.value_mcm < 0 THEN -l.value_mcm END) AS t1_volume,
    count(*) FILTER (WHERE r.tier = 2) AS t2_rows,
    sum(CASE WHEN r.tier = 2 THEN coalesce(l.value_mcm, 0) END) AS t2_volume
  FROM latest l JOIN rules r ON l.pubob_id = r.pubob_id
  GROUP BY l.gas_day, r.component),
breakdown AS (
  SELECT gas_day, component, side,
    CASE WHEN t1_rows > 0 THEN t1_volume ELSE t2_volume END AS volume_mcm,
    CASE WHEN t1_rows > 0 THEN 1 ELSE 2 END AS tier
  FROM tiers WHERE t1_rows > 0 OR t2_rows > 0),
balance AS (
  SELECT gas_day,
    coalesce(sum(volume_mcm) FILTER (WHERE side = 'supply'), 0.0) AS total_supply,
    coalesce(sum(volume_mcm) FILTER (WHERE side = 'demand'), 0.0) AS total_demand,
    count(DISTINCT component) = (SELECT count(DISTINCT component) FROM breakdown) AS complete
  FROM breakdown GROUP BY gas_day),
daily AS (
  SELECT gas_day, total_supply, total_demand, total_supply - total_demand AS balance_mcm,
    CASE WHEN total_supply - total_demand > 2.0 THEN 'surplus'
         WHEN total_supply - total_demand < -2.0 THEN 'deficit' ELSE 'balanced' END AS status,
    complete
  FROM balance)
"""


def _tier1_sql(mode_filter: str, contribution: str) -> str:
    return ("WITH " + REVISION_LOG_CTES + r""",
rules AS (SELECT DISTINCT component, pubob_id FROM balance_rules WHERE tier = 1)
SELECT l.gas_day, r.component, sum(""" + contribution + """) AS volume_mcm
FROM latest l JOIN rules r ON l.pubob_id = r.pubob_id
WHERE """ + mode_filter + """
GROUP BY l.gas_day, r.component""")


COMPONENT_SUM_SQL = _tier1_sql("TRUE", "coalesce(l.value_mcm, 0.0)")
COMPONENT_POSITIVE_SQL = _tier1_sql("l.value_mcm > 0", "l.value_mcm")
COMPONENT_NEGATIVE_SQL = _tier1_sql("l.value_mcm < 0", "-l.value_mcm")


def _balance_sql(select: str) -> str:
    return "WITH " + REVISION_LOG_CTES + "," + BREAKDOWN_CTES + select


COMPONENT_BREAKDOWN_SQL = _balance_sql("SELECT gas_day, component, side, volume_mcm FROM breakdown")
COMPONENT_FALLBACK_SQL = _balance_sql(
    "SELECT gas_day, component, tier, volume_mcm FROM breakdown "
    "WHERE component IN (SELECT component FROM rules WHERE tier = 2)")
SIDE_TOTALS_SQL = _balance_sql("SELECT gas_day, total_supply, total_demand FROM balance")
DAY_COMPLETENESS_SQL = _balance_sql(
    "SELECT gas_day, CAST(count(DISTINCT component) AS INTEGER) AS components_present, "
    "CAST((SELECT count(DISTINCT component) FROM breakdown) AS INTEGER) AS components_expected, "
    "count(DISTINCT component) = (SELECT count(DISTINCT component) FROM breakdown) AS complete "
    "FROM breakdown GROUP BY gas_day")
DAILY_BALANCE_SQL = _balance_sql("SELECT * FROM daily")


def balance_revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How far each day's balance moved from the first published figures to the latest ones."""
    rows = materialise(first_landed(active_lines(spark, folder)))
    rules = src.balance_rules(spark, folder)
    first = bal.daily_balance(bal.component_breakdown(bal.first_only(rows), rules))
    last = bal.daily_balance(bal.component_breakdown(latest_only(rows), rules))
    return bal.balance_revision_impact(first, last)


def rolling_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day trailing sums of supply, demand and balance over complete gas days."""
    return bal.rolling_balance(daily_balance(spark, folder))


def component_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each component in its side's daily total."""
    return bal.component_share(component_breakdown(spark, folder))


_FIRST_LATEST = REVISION_LOG_CTES.replace(
    "latest AS (\n  SELECT * FROM log WHERE is_latest)",
    "latest AS (\n  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY gas_day, pubob_id ORDER BY applicable_at "
    "ASC NULLS FIRST, generated_time ASC NULLS FIRST) AS first_rank FROM log) WHERE first_rank = 1)")
BALANCE_REVISION_IMPACT_SQL = (
    "WITH first_daily AS (WITH " + _FIRST_LATEST + "," + BREAKDOWN_CTES + " SELECT * FROM daily), "
    "latest_daily AS (WITH " + REVISION_LOG_CTES + "," + BREAKDOWN_CTES + " SELECT * FROM daily) "
    "SELECT coalesce(f.gas_day, l.gas_day) AS gas_day, f.balance_mcm AS first_balance_mcm, "
    "l.balance_mcm AS latest_balance_mcm, l.balance_mcm - f.balance_mcm AS revision_mcm, "
    "f.status AS first_status, l.status AS latest_status, l.complete "
    "FROM first_daily f FULL JOIN latest_daily l ON f.gas_day = l.gas_day")
ROLLING_BALANCE_SQL = _balance_sql(
    "SELECT gas_day, CAST(count(*) OVER w AS INTEGER) AS days_in_window, sum(total_supply) OVER w AS supply_mcm, "
    "sum(total_demand) OVER w AS demand_mcm, sum(balance_mcm) OVER w AS balance_mcm FROM daily WHERE complete "
    "WINDOW w AS (ORDER BY gas_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)")
COMPONENT_SHARE_SQL = _balance_sql(
    "SELECT gas_day, component, side, volume_mcm, CASE WHEN sum(volume_mcm) OVER (PARTITION BY gas_day, side) <> 0 "
    "THEN volume_mcm / sum(volume_mcm) OVER (PARTITION BY gas_day, side) END AS share FROM breakdown")
