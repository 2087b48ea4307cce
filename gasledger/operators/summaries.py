"""Summaries over days, items and components: mergeable sketches, totals at every level, and full item lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gasledger.operators.balance import MAX_BROADCAST_RULES
from gasledger.operators.joins import broadcast_bounded

#: Sizes of the sketches: distinct counts are within about 2 %, ranks within about 0.5 % of the figures.
HLL_BITS = 14
KLL_SIZE = 800


def day_summaries(latest: DataFrame) -> DataFrame:
    """One row for each gas day, from which any period can be answered: figures, and sketches of items and values."""
    return (latest.filter(F.col("value_mcm").isNotNull()).groupBy("gas_day")
            .agg(F.count("*").alias("figures"), F.hll_sketch_agg("pubob_id", F.lit(HLL_BITS)).alias("items"),
                 F.kll_sketch_agg_double("value_mcm", F.lit(KLL_SIZE)).alias("values")))


def calendar_periods(summaries: DataFrame) -> DataFrame:
    """first_day and last_day of every calendar month with a summary, and of the whole span."""
    months = summaries.select(F.trunc("gas_day", "month").alias("first_day"), F.last_day("gas_day").alias("last_day"))
    span = summaries.agg(F.min("gas_day").alias("first_day"), F.max("gas_day").alias("last_day")).filter("first_day is not null")
    return months.union(span).distinct()


def period_estimates(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Figures, distinct items and value quantiles of ``periods`` (first_day, last_day, both included), by merging day summaries.

    A period without any figure gives no row.
    """
    days = periods.distinct().filter("first_day <= last_day").withColumn("gas_day", F.explode(F.sequence("first_day", "last_day")))
    merged = (days.join(summaries, "gas_day").groupBy("first_day", "last_day")
              .agg(F.sum("figures").alias("figures"), F.hll_sketch_estimate(F.hll_union_agg("items")).cast("double").alias("distinct_items"),
                   F.kll_merge_agg_double("values", F.lit(KLL_SIZE)).alias("_values")))
    quantile = lambda share: F.kll_sketch_get_quantile_double("_values", F.lit(share))
    return merged.select("first_day", "last_day", "figures", "distinct_items", quantile(0.5).alias("median_mcm"), quantile(0.95).alias("p95_mcm"))


def volume_cube(breakdown: DataFrame) -> DataFrame:
    """Volumes totalled by side, component, month and every combination of them.

    ``level`` tells which columns are totalled over: 4 for side, plus 2 for component, plus 1 for month.
    """
    months = breakdown.withColumn("month", F.trunc("gas_day", "month"))
    return (months.cube("side", "component", "month")
            .agg(F.grouping_id().cast("int").alias("level"), F.sum("volume_mcm").alias("volume_mcm"), F.count_distinct("gas_day").alias("gas_days"))
            .select("level", "side", "component", "month", "volume_mcm", "gas_days"))


def full_member_days(latest: DataFrame, rules: DataFrame) -> DataFrame:
    """Gas days on which every item of a component's tier has a figure (0 and negative ones are figures)."""
    members = rules.select("component", "tier", "pubob_id").distinct()
    lists = members.groupBy("component", "tier").agg(F.count("*").alias("items"))
    present = (latest.filter(F.col("value_mcm").isNotNull()).select("gas_day", "pubob_id").distinct()
               .join(broadcast_bounded(members, MAX_BROADCAST_RULES), "pubob_id").groupBy("component", "tier", "gas_day").agg(F.count("*").alias("_present")))
    return (present.join(broadcast_bounded(lists, MAX_BROADCAST_RULES), ["component", "tier"])
            .filter(F.col("_present") == F.col("items")).select("component", "tier", "gas_day", "items"))
