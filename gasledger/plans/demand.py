"""Demand and storage queries: weather against demand, the demand forecast and storage flows by site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasledger.operators import balance as bal
from gasledger.operators import demand
from gasledger.operators.balance import storage_net_flow as net_flow
from gasledger.plans.balance import BREAKDOWN_CTES, daily_balance
from gasledger.plans.inputs import REVISION_LOG_CTES, latest
from gasledger.session import materialise
from gasledger.sources import landed as src


def storage_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Withdrawal minus injection per gas day and storage site."""
    return net_flow(latest(spark, folder), src.storage_sites(spark, folder))


def weather_demand_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How closely each weather series moves with total demand."""
    rows = materialise(latest(spark, folder))
    balance = bal.daily_balance(bal.component_breakdown(rows, src.balance_rules(spark, folder)))
    return demand.weather_demand_correlation(rows, src.catalogue(spark, folder), balance)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of the next gas day's demand, and what earlier forecasts would have been."""
    return demand.demand_forecast(materialise(daily_balance(spark, folder)))


#: Reference SQL (DuckDB).
STORAGE_NET_FLOW_SQL = "WITH " + REVISION_LOG_CTES + r""",
flows AS (
  SELECT gas_day, site, coalesce(sum(value_mcm) FILTER (WHERE direction = 'withdrawal'), 0) AS withdrawal_mcm,
    coalesce(sum(value_mcm) FILTER (WHERE direction = 'injection'), 0) AS injection_mcm
  FROM latest JOIN (SELECT DISTINCT * FROM storage_sites) USING (pubob_id) GROUP BY gas_day, site)
SELECT *, withdrawal_mcm - injection_mcm AS net_mcm FROM flows
"""
WEATHER_DEMAND_CORRELATION_SQL = "WITH " + REVISION_LOG_CTES + "," + BREAKDOWN_CTES + r"""
SELECT pubob_id, i.native_unit, count(*) AS days,
  CASE WHEN min(value_raw) < max(value_raw) AND min(total_demand) < max(total_demand)
       THEN corr(value_raw, total_demand) END AS correlation
FROM latest JOIN gas_items i USING (pubob_id) JOIN daily USING (gas_day)
WHERE i.category = 'Weather' AND value_raw IS NOT NULL AND complete GROUP BY pubob_id, i.native_unit
"""
