"""Report and cross-check queries built on the daily balance, the breakdown and the
latest revisions: drill-downs, the subterminal split, summaries, ranking, the
report document, reconciliations, as-of balances and generation against gas burn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from gasledger.functions.gasday import gas_day_end, gas_day_start
from gasledger.operators import balance as bal
from gasledger.operators import catalogue as cat
from gasledger.operators import reconcile as rec
from gasledger.operators import reports as rep
from gasledger.operators.generation import energy_by_gas_day
from gasledger.operators.revisions import latest_landed
from gasledger.operators.writes import replace_days
from gasledger.plans.balance import BREAKDOWN_CTES
from gasledger.plans.catalogue import DRILLDOWN_MEMBERS_CTES
from gasledger.plans.generation import GENERATION_RECORDS_CTES, current_gas_fired
from gasledger.plans.inputs import REVISION_LOG_CTES, active_lines, latest, utc
from gasledger.session import materialise
from gasledger.sources import landed as src
from gasledger.specs import POWER_COMPONENT

#: Revision time (naive, publisher clock) at which the as-of balance is taken.
BALANCE_AS_OF = dt.datetime(2026, 3, 25)
#: Landing cut of the stored breakdown, and first fresh gas day, in the day-replacement example.
REPLACE_STORED_CUT = utc(2026, 3, 20)
REPLACE_FRESH_FROM = dt.date(2026, 3, 15)


class _Inputs:
    """Latest rows, rules, sites and catalogue of one folder, built once per query.

    The latest rows (one per item and gas day) feed several branches of each
    report, so they are materialised once instead of being derived from the
    landed lines again in every branch. The breakdown, bounded by days times
    components, is materialised too when a report uses it in more than one
    branch (balance, split, summary, ranking, trend).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.latest = materialise(latest(spark, folder))
        self.rules = src.balance_rules(spark, folder)
        self.sites = src.drilldown_sites(spark, folder)
        self.items = src.catalogue(spark, folder)

        self._breakdown = self._balance = self._split = None

    def breakdown(self) -> DataFrame:
        if self._breakdown is None:
            self._breakdown = materialise(bal.component_breakdown(self.latest, self.rules))
        return self._breakdown

    def balance(self) -> DataFrame:
        if self._balance is None:
            self._balance = bal.daily_balance(self.breakdown())
        return self._balance

    def split(self) -> DataFrame:
        if self._split is None:
            self._split = rep.split_residual(self.breakdown(), self.latest, self.sites)
        return self._split


def drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled latest site values per gas day and drill-down group, largest first."""
    i = _Inputs(spark, folder)
    return rep.drilldown(i.latest, cat.drilldown_members(i.sites, i.items))


def split_residual(spark: SparkSession, folder: str) -> DataFrame:
    """Breakdown with the subterminal row split into UKCS, Norway and other entry sites."""
    return _Inputs(spark, folder).split()


def default_day(spark: SparkSession, folder: str) -> DataFrame:
    """The latest gas day and the day a report opens on."""
    return rep.default_day(_Inputs(spark, folder).balance())


def day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded totals, status, completeness, days behind and freshness per gas day."""
    return rep.day_summary(_Inputs(spark, folder).balance())


def ranked_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Split breakdown of each balance day with volume rank and supply-first display rank."""
    i = _Inputs(spark, folder)
    return rep.ranked_breakdown(i.split(), i.balance())


def balance_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Day-ordered balance rounded to two places with the complete flag."""
    return rep.balance_trend(_Inputs(spark, folder).balance())


def report_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The report's latest day, the day it opens on and the balance trend as one series."""
    return rep.report_overview(_Inputs(spark, folder).balance())


def report_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON report document per gas day."""
    i = _Inputs(spark, folder)
    balance = i.balance()
    return rep.report_documents(rep.day_summary(balance), rep.ranked_breakdown(i.split(), balance),
                                rep.drilldown(i.latest, cat.drilldown_members(i.sites, i.items)),
                                rep.default_day(balance), rep.balance_trend(balance))


def export_sites_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Interconnector export sites against the published export total, daily."""
    i = _Inputs(spark, folder)
    return rec.export_sites_reconcile(i.latest, i.sites)


def storage_injection_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Storage injection sites against the published storage injection total, daily."""
    i = _Inputs(spark, folder)
    return rec.storage_injection_reconcile(i.latest, i.sites)


def reconcile_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Published aggregates against their fallback sites within 0.5 mcm."""
    i = _Inputs(spark, folder)
    return rec.reconcile_aggregate(i.latest, i.rules)


def linepack_check(spark: SparkSession, folder: str) -> DataFrame:
    """Daily balance against the change in linepack."""
    i = _Inputs(spark, folder)
    return rec.linepack_check(i.latest, i.balance())


def balance_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = BALANCE_AS_OF) -> DataFrame:
    """Daily balance from the revisions applicable at ``as_of`` (naive publisher time)."""
    lines = active_lines(spark, folder).filter(F.col("applicable_at") <= F.lit(as_of).cast("timestamp_ntz"))
    breakdown = bal.component_breakdown(latest_landed(lines), src.balance_rules(spark, folder))
    return bal.daily_balance(breakdown)


def replace_breakdown_days(spark: SparkSession, folder: str, cut: dt.datetime = REPLACE_STORED_CUT,
                           fresh_from: dt.date = REPLACE_FRESH_FROM) -> DataFrame:
    """Stored breakdown (files before ``cut``) with every day of the fresh breakdown replaced."""
    rules = src.balance_rules(spark, folder)
    stored = bal.component_breakdown(latest_landed(active_lines(spark, folder, cut)), rules)
    fresh = bal.component_breakdown(latest(spark, folder), rules).filter(F.col("gas_day") >= F.lit(fresh_from))
    return replace_days(stored, fresh)


def _generation_with_power(spark: SparkSession, folder: str) -> DataFrame:
    energy = energy_by_gas_day(current_gas_fired(spark, folder), "generation_mwh")
    power = (_Inputs(spark, folder).breakdown().filter(F.col("component") == POWER_COMPONENT)
             .select("gas_day", F.col("volume_mcm").alias("power_gas_mcm")))
    return energy.join(power, "gas_day", "left")


def generation_by_gas_day(spark: SparkSession, folder: str) -> DataFrame:
    """Gas-fired electricity per gas day and fuel with the power stations' gas demand that day."""
    return _generation_with_power(spark, folder).select("gas_day", "fuel_type", "periods", "generation_mwh",
                                                        "power_gas_mcm")


def gas_burn_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Gas-fired electricity produced per mcm of gas burnt in power stations, per gas day."""
    g = generation_by_gas_day(spark, folder)
    return (g.groupBy("gas_day")
            .agg(F.sum("generation_mwh").alias("gas_fired_mwh"), F.max("power_gas_mcm").alias("power_gas_mcm"))
            .filter(F.col("gas_fired_mwh").isNotNull() & F.col("power_gas_mcm").isNotNull())
            .withColumn("mwh_per_mcm", F.when(F.col("power_gas_mcm") != 0,
                                              F.col("gas_fired_mwh") / F.col("power_gas_mcm"))))


def gas_burn_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of power-station gas demand (mcm) on gas-fired generation (GWh)."""
    e = gas_burn_efficiency(spark, folder)
    y, x = F.col("power_gas_mcm"), F.col("gas_fired_mwh") / 1000.0
    fit = e.agg(F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"),
                F.regr_intercept(y, x).alias("intercept"), F.var_pop(x).alias("_vx"),
                F.regr_syy(y, x).alias("_syy"), F.regr_sxy(y, x).alias("_sxy"), F.regr_sxx(y, x).alias("_sxx"))
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    # r2 = 1 - SSres / SStot, with SSres = Syy - Sxy^2 / Sxx for the least-squares line.
    r2 = 1 - (F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx")) / F.col("_syy")
    return fit.select(F.col("n"), F.when(ok, F.col("slope")).alias("slope"),
                      F.when(ok, F.col("intercept")).alias("intercept"),
                      F.when(ok & (F.col("_syy") != 0), r2).alias("r2"))


def generation_in_gas_day_window(spark: SparkSession, folder: str) -> DataFrame:
    """Each current generation reading placed in the gas day whose UTC window holds its start.

    The window of an instant can only be its own gas day, so the range join is an
    equi-join on that day with the window bounds checked as a residual filter.
    """
    days = active_lines(spark, folder).select("gas_day").distinct()
    bounds = days.select(F.col("gas_day").alias("window_day"), gas_day_start("gas_day").alias("_start"),
                         gas_day_end("gas_day").alias("_end"))
    readings = current_gas_fired(spark, folder)
    joined = readings.join(bounds, (readings.gas_day == bounds.window_day)
                           & (readings.start_time >= bounds._start) & (readings.start_time < bounds._end))
    return joined.select("settlement_date", "settlement_period", "fuel_type", "start_time", "window_day")


# ------------------------------------------------------------ reference SQL (DuckDB)
def _with(select: str, *ctes: str) -> str:
    return "WITH " + ",".join((REVISION_LOG_CTES, BREAKDOWN_CTES) + ctes) + "\n" + select


_SPLIT_CTE = r"""
split AS (
  SELECT gas_day, component, side, volume_mcm FROM breakdown WHERE component <> 'Subterminal entry (UKCS + Norway)'
  UNION ALL
  SELECT b.gas_day, x.component, 'supply', x.v FROM breakdown b
    LEFT JOIN (SELECT gas_day, sum(coalesce(value_mcm, 0)) AS u FROM latest
               WHERE pubob_id IN (SELECT pubob_id FROM drilldown_sites WHERE drill_group = 'UKCS production')
               GROUP BY gas_day) uk ON uk.gas_day = b.gas_day
    LEFT JOIN (SELECT gas_day, sum(coalesce(value_mcm, 0)) AS n FROM latest WHERE pubob_id = 'PUBOB452'
               GROUP BY gas_day) no ON no.gas_day = b.gas_day,
    LATERAL (VALUES ('UKCS production', coalesce(uk.u, 0)), ('Norway (Langeled)', coalesce(no.n, 0)),
                    ('Other entry sites', greatest(b.volume_mcm - coalesce(uk.u, 0) - coalesce(no.n, 0), 0)))
      x(component, v)
  WHERE b.component = 'Subterminal entry (UKCS + Norway)')
"""

SPLIT_RESIDUAL_SQL = _with("SELECT * FROM split", _SPLIT_CTE)
DEFAULT_DAY_SQL = _with("SELECT max(gas_day) AS latest_day, coalesce(max(gas_day) FILTER (WHERE complete), "
                        "max(gas_day)) AS default_day FROM daily HAVING max(gas_day) IS NOT NULL")
REPORT_OVERVIEW_SQL = _with(
    "SELECT max(gas_day) AS latest_day, coalesce(max(gas_day) FILTER (WHERE complete), max(gas_day)) AS default_day, "
    "list({'gas_day': gas_day, 'balance_mcm': round_even(balance_mcm, 2), 'complete': complete} ORDER BY gas_day) AS trend "
    "FROM daily HAVING max(gas_day) IS NOT NULL")
DAY_SUMMARY_SQL = _with(
    "SELECT gas_day, round_even(total_supply, 3) AS total_supply_mcm, round_even(total_demand, 3) AS total_demand_mcm, "
    "round_even(balance_mcm, 3) AS balance_mcm, status, complete, "
    "CAST((SELECT max(gas_day) FROM daily) - gas_day AS INTEGER) AS days_behind, "
    "CASE WHEN NOT complete THEN 'partial' WHEN (SELECT max(gas_day) FROM daily) - gas_day > 0 THEN 'behind' "
    "ELSE 'current' END AS freshness FROM daily")
RANKED_BREAKDOWN_SQL = _with(
    "SELECT gas_day, component, side, round_even(volume_mcm, 3) AS volume_mcm, "
    "CAST(row_number() OVER (PARTITION BY gas_day ORDER BY volume_mcm DESC, component) AS INTEGER) AS rank, "
    "CAST(row_number() OVER (PARTITION BY gas_day ORDER BY side <> 'supply', volume_mcm DESC, component) AS INTEGER) "
    "AS display_rank FROM split WHERE gas_day IN (SELECT gas_day FROM daily)", _SPLIT_CTE)
BALANCE_TREND_SQL = _with("SELECT gas_day, round_even(balance_mcm, 2) AS balance_mcm, complete FROM daily")
DRILLDOWN_SQL = _with(
    "SELECT l.gas_day, m.drill_group, m.pubob_id, m.label, round_even(l.value_mcm, 4) AS volume_mcm, "
    "CAST(row_number() OVER (PARTITION BY l.gas_day, m.drill_group ORDER BY round_even(l.value_mcm, 4) DESC, "
    "m.label NULLS FIRST, m.pubob_id) AS INTEGER) AS rank FROM latest l JOIN members m ON l.pubob_id = m.pubob_id "
    "WHERE l.value_mcm IS NOT NULL AND l.value_mcm <> 0", DRILLDOWN_MEMBERS_CTES)


def _sites_against_total_sql(total_item: str, group: str) -> str:
    total = f"max(value_mcm) FILTER (WHERE pubob_id = '{total_item}')"
    sites = "CASE WHEN count(*) FILTER (WHERE site) > 0 THEN sum(coalesce(value_mcm, 0)) FILTER (WHERE site) END"
    return _with(
        f"SELECT gas_day, {total} AS total_mcm, {sites} AS sites_mcm, {total} - {sites} AS diff_mcm "
        f"FROM (SELECT *, pubob_id IN (SELECT pubob_id FROM drilldown_sites WHERE drill_group = '{group}') "
        f"AS site FROM latest) WHERE site OR pubob_id = '{total_item}' GROUP BY gas_day")


EXPORT_SITES_RECONCILE_SQL = _sites_against_total_sql("PUBOBJ1020", "Interconnector exports")
STORAGE_INJECTION_RECONCILE_SQL = _sites_against_total_sql("PUBOBJ1016", "Storage injection")
RECONCILE_AGGREGATE_SQL = _with(
    "SELECT l.gas_day, r.component, sum(coalesce(l.value_mcm, 0)) FILTER (WHERE r.tier = 1) AS aggregate_mcm, "
    "sum(coalesce(l.value_mcm, 0)) FILTER (WHERE r.tier = 2) AS sites_mcm, "
    "sum(coalesce(l.value_mcm, 0)) FILTER (WHERE r.tier = 1) - sum(coalesce(l.value_mcm, 0)) FILTER (WHERE r.tier = 2) "
    "AS diff_mcm, abs(sum(coalesce(l.value_mcm, 0)) FILTER (WHERE r.tier = 1) "
    "- sum(coalesce(l.value_mcm, 0)) FILTER (WHERE r.tier = 2)) <= 0.5 AS within "
    "FROM latest l JOIN rules r ON l.pubob_id = r.pubob_id "
    "WHERE r.component IN (SELECT component FROM rules WHERE tier = 2) GROUP BY l.gas_day, r.component "
    "HAVING count(*) FILTER (WHERE r.tier = 1) > 0 AND count(*) FILTER (WHERE r.tier = 2) > 0")
LINEPACK_CHECK_SQL = _with(
    "SELECT d.gas_day, o.value_mcm AS opening_mcm, c.value_mcm AS closing_mcm, "
    "c.value_mcm - o.value_mcm AS linepack_change_mcm, d.balance_mcm, "
    "d.balance_mcm - (c.value_mcm - o.value_mcm) AS gap_mcm FROM daily d "
    "JOIN latest o ON o.gas_day = d.gas_day AND o.pubob_id = 'PUBOB693' AND o.value_mcm IS NOT NULL "
    "JOIN latest c ON c.gas_day = d.gas_day AND c.pubob_id = 'PUBOB694' AND c.value_mcm IS NOT NULL")
_GENERATION_POWER_CTE = (
    "gen_power AS (SELECT g.gas_day, g.fuel_type, CAST(count(*) AS INTEGER) AS periods, "
    "sum(g.generation_mw * 0.5) AS generation_mwh, max(b.volume_mcm) AS power_gas_mcm FROM current_gas g "
    "LEFT JOIN breakdown b ON b.gas_day = g.gas_day AND b.component = 'Power generation' "
    "GROUP BY g.gas_day, g.fuel_type)")
GENERATION_BY_GAS_DAY_SQL = _with("SELECT * FROM gen_power", GENERATION_RECORDS_CTES, _GENERATION_POWER_CTE)
GAS_BURN_EFFICIENCY_SQL = _with(
    "SELECT gas_day, sum(generation_mwh) AS gas_fired_mwh, max(power_gas_mcm) AS power_gas_mcm, "
    "CASE WHEN max(power_gas_mcm) <> 0 THEN sum(generation_mwh) / max(power_gas_mcm) END AS mwh_per_mcm "
    "FROM gen_power GROUP BY gas_day "
    "HAVING sum(generation_mwh) IS NOT NULL AND max(power_gas_mcm) IS NOT NULL",
    GENERATION_RECORDS_CTES, _GENERATION_POWER_CTE)
GENERATION_IN_GAS_DAY_WINDOW_SQL = _with(
    "SELECT g.settlement_date, g.settlement_period, g.fuel_type, g.start_time, d.gas_day AS window_day "
    "FROM current_gas g JOIN (SELECT DISTINCT gas_day FROM log) d "
    "ON g.start_time >= timezone('Europe/London', CAST(d.gas_day AS TIMESTAMP) + INTERVAL 6 HOUR) "
    "AND g.start_time < timezone('Europe/London', CAST(d.gas_day + 1 AS TIMESTAMP) + INTERVAL 6 HOUR)",
    GENERATION_RECORDS_CTES)
BALANCE_AS_OF_SQL = "WITH " + REVISION_LOG_CTES.replace(
    "latest AS (\n  SELECT * FROM log WHERE is_latest)",
    "latest AS (\n  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY gas_day, pubob_id ORDER BY applicable_at "
    "DESC, generated_time DESC NULLS LAST) AS asof_rn FROM log WHERE applicable_at <= TIMESTAMP '2026-03-25 00:00:00') "
    "WHERE asof_rn = 1)") + "," + BREAKDOWN_CTES + "\nSELECT * FROM daily"


def _renamed(ctes: str, prefix: str, landed_filter: str) -> str:
    """The log and breakdown expressions under prefixed names, over a filtered landed table."""
    import re
    names = ["lines", "bad_files", "parsed", "active", "active_lines", "firsts", "log", "latest", "rules", "tiers",
             "breakdown", "balance", "daily"]
    out = re.sub(r"\b(" + "|".join(names) + r")\b", lambda m: prefix + m.group(1), ctes)
    return out.replace("FROM gas_readings_landed", f"FROM gas_readings_landed WHERE {landed_filter}")


REPLACE_BREAKDOWN_DAYS_SQL = (
    "WITH " + REVISION_LOG_CTES + "," + BREAKDOWN_CTES + ","
    + _renamed(REVISION_LOG_CTES + "," + BREAKDOWN_CTES, "stored_", "fetched_at < TIMESTAMPTZ '2026-03-20 00:00:00+00'")
    + "\nSELECT gas_day, component, side, volume_mcm FROM stored_breakdown WHERE gas_day NOT IN "
      "(SELECT gas_day FROM breakdown WHERE gas_day >= DATE '2026-03-15') "
      "UNION ALL SELECT gas_day, component, side, volume_mcm FROM breakdown WHERE gas_day >= DATE '2026-03-15'")
GAS_BURN_REGRESSION_SQL = _with(
    "SELECT count(*) AS n, "
    "CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope, "
    "CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept, "
    "CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND regr_syy(y, x) <> 0 "
    "THEN 1 - (regr_syy(y, x) - regr_sxy(y, x) * regr_sxy(y, x) / regr_sxx(y, x)) / regr_syy(y, x) END AS r2 "
    "FROM (SELECT sum(generation_mwh) / 1000.0 AS x, max(power_gas_mcm) AS y FROM gen_power GROUP BY gas_day "
    "HAVING sum(generation_mwh) IS NOT NULL AND max(power_gas_mcm) IS NOT NULL)",
    GENERATION_RECORDS_CTES, _GENERATION_POWER_CTE)
