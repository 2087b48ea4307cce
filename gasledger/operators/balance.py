"""Balance analytics: component volumes, side totals, completeness and the daily balance.

Rules are a configuration table of a few dozen rows ``(component, side, mode,
tier, pubob_id)``; it is broadcast to the latest rows after a size check, so
the only shuffle is the aggregation by (gas_day, component), which combines
map-side.

Component volume on a day, under the component's mode for tier-1 members:
``sum`` (all values, NULL as 0; present whenever a member has a row),
``sign_positive`` (values above 0) or ``sign_negative`` (minus the values below
0). With no tier-1 volume, the plain sum of tier-2 fallback sites is used when
any of them has a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from gasledger.operators.joins import broadcast_bounded
from gasledger.specs import STATUS_THRESHOLD_MCM

BREAKDOWN_COLUMNS = ["gas_day", "component", "side", "volume_mcm"]
BALANCE_COLUMNS = ["total_supply_mcm", "total_demand_mcm", "balance_mcm", "status", "complete"]
#: Rule tables beyond this many rows are joined without a broadcast.
MAX_BROADCAST_RULES = 100_000


def ordered_sum(values: Column, over: WindowSpec | None = None) -> Column:
    """Sum of the non-NULL ``values`` of a group added in ascending order; NULL when there are none.

    A plain double ``sum`` adds in whatever order rows reach the aggregate, so
    its last bits, and a status right at a threshold, can change with the
    cluster layout. Adding the sorted values gives one answer everywhere. Only
    for groups bounded by configuration: a component's member items on one day,
    the components of one day, or a site list's items on one day. With ``over``
    it is a window aggregate.
    """
    listed = F.collect_list(values)
    collected = F.array_sort(listed if over is None else listed.over(over))
    return F.when(F.size(collected) > 0,
                  F.aggregate(collected, F.lit(0.0).cast("double"), lambda acc, x: acc + x))


def _member_rows(latest: DataFrame, rules: DataFrame, versions: tuple[str, ...] = ()) -> DataFrame:
    r = rules.select("component", "side", "mode", "tier", "pubob_id")
    return latest.select("gas_day", *versions, "pubob_id", "value_mcm").join(
        broadcast_bounded(r, MAX_BROADCAST_RULES), "pubob_id")


def _qualifies(mode: Column, v: Column) -> Column:
    return ((mode == "sum")
            | ((mode == "sign_positive") & F.coalesce(v > 0, F.lit(False)))
            | ((mode == "sign_negative") & F.coalesce(v < 0, F.lit(False))))


def _contribution(mode: Column, v: Column) -> Column:
    return F.when(mode == "sign_negative", -v).otherwise(F.coalesce(v, F.lit(0.0)))


def component_tiers(latest: DataFrame, rules: DataFrame, mode: str | None = None,
                    versions: tuple[str, ...] = ()) -> DataFrame:
    """Per (gas_day, component): tier-1 volume under the mode and tier-2 plain sum, with presence counts.

    ``mode`` overrides the rules' mode for every component. ``versions`` are columns that tell apart
    several states of the same gas days; each state is computed by itself.
    """
    rows = _member_rows(latest, rules, versions)
    m = F.lit(mode) if mode else F.col("mode")
    v = F.col("value_mcm")
    t1 = (F.col("tier") == 1) & _qualifies(m, v)
    t2 = F.col("tier") == 2
    return (rows.groupBy("gas_day", *versions, "component")
            .agg(F.max("side").alias("side"),
                 F.count_if(t1).alias("t1_rows"),
                 ordered_sum(F.when(t1, _contribution(m, v))).alias("t1_volume"),
                 F.count_if(t2).alias("t2_rows"),
                 ordered_sum(F.when(t2, F.coalesce(v, F.lit(0.0)))).alias("t2_volume")))


def component_volumes(latest: DataFrame, rules: DataFrame, mode: str) -> DataFrame:
    """Tier-1 volume of each component under ``mode`` (sum, sign_positive or sign_negative)."""
    t = component_tiers(latest, rules.filter(F.col("tier") == 1), mode)
    return (t.filter(F.col("t1_rows") > 0)
            .select("gas_day", "component", F.col("t1_volume").cast("double").alias("volume_mcm")))


def component_sum(latest: DataFrame, rules: DataFrame) -> DataFrame:
    return component_volumes(latest, rules, "sum")


def component_positive(latest: DataFrame, rules: DataFrame) -> DataFrame:
    return component_volumes(latest, rules, "sign_positive")


def component_negative(latest: DataFrame, rules: DataFrame) -> DataFrame:
    return component_volumes(latest, rules, "sign_negative")


def _with_choice(t: DataFrame) -> DataFrame:
    tier = F.when(F.col("t1_rows") > 0, F.lit(1)).when(F.col("t2_rows") > 0, F.lit(2))
    volume = F.when(F.col("t1_rows") > 0, F.col("t1_volume")).when(F.col("t2_rows") > 0, F.col("t2_volume"))
    return t.withColumn("tier", tier.cast("int")).withColumn("volume_mcm", volume.cast("double"))


def component_fallback(latest: DataFrame, rules: DataFrame) -> DataFrame:
    """Components with fallback sites: the published aggregate when it has a row, else the site sum."""
    with_sites = rules.filter(F.col("tier") == 2).select("component").distinct()
    scoped = rules.join(broadcast_bounded(with_sites, MAX_BROADCAST_RULES), "component", "left_semi")
    return (_with_choice(component_tiers(latest, scoped))
            .filter(F.col("tier").isNotNull())
            .select("gas_day", "component", "tier", "volume_mcm"))


def component_breakdown(latest: DataFrame, rules: DataFrame, versions: tuple[str, ...] = ()) -> DataFrame:
    """Daily volume of every component with its side; empty input gives an empty table."""
    return (_with_choice(component_tiers(latest, rules, versions=versions))
            .filter(F.col("tier").isNotNull())
            .select(*versions, *BREAKDOWN_COLUMNS))


def side_totals(breakdown: DataFrame) -> DataFrame:
    """Total supply and demand per gas day; a side without rows is 0.0."""
    side = F.col("side")
    supply = F.coalesce(ordered_sum(F.when(side == "supply", F.col("volume_mcm"))), F.lit(0.0))
    demand = F.coalesce(ordered_sum(F.when(side == "demand", F.col("volume_mcm"))), F.lit(0.0))
    return breakdown.groupBy("gas_day").agg(supply.alias("total_supply"), demand.alias("total_demand"))


def over_all_days(agg: Column, versions: tuple[str, ...] = ()) -> Column:
    """``agg`` over every row of a per-gas-day table.

    Only used on tables with one row per gas day, whose size is bounded by the
    calendar, so the single window partition stays small while the breakdown is
    computed once instead of again for a global subquery.
    """
    return agg.over(Window.partitionBy(*versions))


def _per_day(breakdown: DataFrame, *aggs: Column, versions: tuple[str, ...] = ()) -> DataFrame:
    return (breakdown.groupBy("gas_day", *versions)
            .agg(F.array_sort(F.collect_set("component")).alias("_components"), *aggs)
            # Most days have the same components, so the set of these lists stays short.
            .withColumn("_expected", F.size(F.array_distinct(F.flatten(over_all_days(F.collect_set("_components"), versions)))))
            .withColumn("_present", F.size("_components")))


def day_completeness(breakdown: DataFrame) -> DataFrame:
    """A day is complete when it has every component seen anywhere in the breakdown."""
    return (_per_day(breakdown)
            .select("gas_day", F.col("_present").cast("int").alias("components_present"),
                    F.col("_expected").cast("int").alias("components_expected"))
            .withColumn("complete", F.col("components_present") == F.col("components_expected")))


def status(balance: Column, threshold: float = STATUS_THRESHOLD_MCM) -> Column:
    """surplus above the threshold, deficit below its negative, else balanced (bounds included)."""
    return (F.when(balance > threshold, F.lit("surplus"))
            .when(balance < -threshold, F.lit("deficit"))
            .otherwise(F.lit("balanced")))


def daily_balance(breakdown: DataFrame, threshold: float = STATUS_THRESHOLD_MCM,
                  totals_suffix: str = "", versions: tuple[str, ...] = ()) -> DataFrame:
    """Supply minus demand per gas day, with status and completeness, in one aggregation.

    With ``versions``, as in :func:`component_tiers`, each state's days are judged by that state alone.
    """
    side = F.col("side")
    supply = F.coalesce(ordered_sum(F.when(side == "supply", F.col("volume_mcm"))), F.lit(0.0))
    demand = F.coalesce(ordered_sum(F.when(side == "demand", F.col("volume_mcm"))), F.lit(0.0))
    s, d = f"total_supply{totals_suffix}", f"total_demand{totals_suffix}"
    return (_per_day(breakdown, supply.alias(s), demand.alias(d), versions=versions)
            .withColumn("balance_mcm", F.col(s) - F.col(d))
            .withColumn("status", status(F.col("balance_mcm"), threshold))
            .withColumn("complete", F.col("_present") == F.col("_expected"))
            .select(*versions, "gas_day", s, d, "balance_mcm", "status", "complete"))


def is_restated(old: Column, tolerance: float = 1e-6) -> Column:
    """Whether a balance row is new or differs from its earlier state ``old``, a struct (NULL: none).

    Volumes differ when they are more than ``tolerance`` apart.
    """
    found = old.isNull()
    for name in BALANCE_COLUMNS:
        differs = F.col(name) != old[name]
        found = found | (differs & (F.abs(F.col(name) - old[name]) > tolerance) if name.endswith("_mcm") else differs)
    return found


def changed_days(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Rows of ``fresh`` that ``stored`` lacks or holds with other values, with the stored row as ``old``.

    Days that only ``stored`` has give no row.
    """
    earlier = stored.select("gas_day", F.struct(*BALANCE_COLUMNS).alias("old"))
    return fresh.join(earlier, "gas_day", "left").filter(is_restated(F.col("old")))


def first_only(rows: DataFrame) -> DataFrame:
    """The first published revision of each figure (least applicable_at, then generated_time, NULL first)."""
    w = Window.partitionBy("gas_day", "pubob_id").orderBy(F.col("applicable_at").asc_nulls_first(),
                                                         F.col("generated_time").asc_nulls_first())
    return (rows.withColumn("_rn", F.row_number().over(w))
            .filter((F.col("_rn") == 1) & F.col("gas_day").isNotNull() & F.col("pubob_id").isNotNull())
            .drop("_rn"))


def balance_revision_impact(first_balance: DataFrame, latest_balance: DataFrame) -> DataFrame:
    """Per gas day, the balance from first-published figures against the balance from the latest ones."""
    first = first_balance.select("gas_day", F.col("balance_mcm").alias("first_balance_mcm"),
                                 F.col("status").alias("first_status"))
    latest = latest_balance.select("gas_day", F.col("balance_mcm").alias("latest_balance_mcm"),
                                   F.col("status").alias("latest_status"), "complete")
    return (first.join(latest, "gas_day", "full")
            .withColumn("revision_mcm", F.col("latest_balance_mcm") - F.col("first_balance_mcm"))
            .select("gas_day", "first_balance_mcm", "latest_balance_mcm", "revision_mcm", "first_status",
                    "latest_status", "complete"))


def rolling_balance(balance: DataFrame, days: int = 7) -> DataFrame:
    """Sums of supply, demand and balance over the complete gas days of each trailing ``days``-day window."""
    complete = balance.filter(F.col("complete")).withColumn("_d", F.unix_date("gas_day"))
    w = Window.orderBy("_d").rangeBetween(-(days - 1), 0)  # one row per gas day: a small table
    return complete.select(
        "gas_day", F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
        F.sum("total_supply").over(w).alias("supply_mcm"), F.sum("total_demand").over(w).alias("demand_mcm"),
        F.sum("balance_mcm").over(w).alias("balance_mcm"))


def storage_net_flow(latest: DataFrame, sites: DataFrame) -> DataFrame:
    """Withdrawal, injection and their difference per gas day and storage site.

    NULL values and directions without rows count 0; a site has a row on days on which one of its items has.
    """
    rows = latest.select("gas_day", "pubob_id", "value_mcm").join(broadcast_bounded(sites, MAX_BROADCAST_RULES), "pubob_id")
    total = lambda direction: F.coalesce(ordered_sum(F.when(F.col("direction") == direction, F.col("value_mcm"))), F.lit(0.0))
    return (rows.groupBy("gas_day", "site").agg(total("withdrawal").alias("withdrawal_mcm"), total("injection").alias("injection_mcm"))
            .withColumn("net_mcm", F.col("withdrawal_mcm") - F.col("injection_mcm")))


def component_share(breakdown: DataFrame) -> DataFrame:
    """Each component's share of its side's total on its gas day (NULL when the side totals 0)."""
    side_total = ordered_sum(F.col("volume_mcm"), Window.partitionBy("gas_day", "side"))
    return breakdown.select("gas_day", "component", "side", "volume_mcm",
                            F.when(side_total != 0, F.col("volume_mcm") / side_total).alias("share"))
