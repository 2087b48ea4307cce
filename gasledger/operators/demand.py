"""Gas demand: how weather moves with it, and a forecast of the next gas day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

WEATHER = "Weather"
#: Days a forecast needs before it.
HISTORY_DAYS = 7


def weather_demand_correlation(latest: DataFrame, items: DataFrame, balance: DataFrame) -> DataFrame:
    """Pearson correlation of each weather item's latest values with total demand on complete gas days.

    NULL with fewer than two days or when either side doesn't vary.
    """
    weather = items.filter(F.col("category") == WEATHER).select("pubob_id", "native_unit")
    demand = balance.filter("complete").select("gas_day", "total_demand")
    pairs = latest.filter("value_raw is not null").join(weather, "pubob_id").join(demand, "gas_day")
    x, y = "value_raw", "total_demand"
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # Built from parts because a constant side makes the built-in correlation divide by zero.
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return pairs.groupBy("pubob_id", "native_unit").agg(
        F.count(F.lit(1)).alias("days"), F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))


def demand_forecast(balance: DataFrame) -> DataFrame:
    """Forecast of total demand for each complete gas day and the day after the last, from earlier days only.

    Several simple forecasts compete: the last day's demand, means of the last three and seven days, the
    same place a week ago, and the last day moved half-way to the weekly mean. Each day takes the one with
    the smallest mean error so far. The windows run over one row per gas day, a table bounded by the calendar.
    """
    series = balance.filter("complete").select("gas_day", F.col("total_demand").alias("actual_mcm"))
    after = series.agg(F.date_add(F.max("gas_day"), 1).alias("gas_day")).filter("gas_day is not null")
    days = series.unionByName(after, allowMissingColumns=True)
    order = Window.orderBy("gas_day")
    mean = lambda n: F.avg("actual_mcm").over(order.rowsBetween(-n, -1))
    last = F.lag("actual_mcm").over(order)
    forecasts: dict[str, Column] = {"_week": mean(7), "_half": (last + mean(7)) / 2, "_three": mean(3),
                                    "_same": F.lag("actual_mcm", 7).over(order), "_last": last}
    days = days.withColumns(forecasts | {"previous_mcm": last, "_before": F.row_number().over(order) - 1})
    days = days.filter(F.col("_before") >= HISTORY_DAYS)
    so_far = order.rowsBetween(Window.unboundedPreceding, -1)
    errors = {f"{c}_error": F.coalesce(F.avg(F.abs(F.col(c) - F.col("actual_mcm"))).over(so_far), F.lit(0.0)) for c in forecasts}
    days = days.withColumns(errors)
    least = F.least(*errors)
    chosen = reduce(lambda rest, c: F.when(F.col(f"{c}_error") == least, F.col(c)).otherwise(rest), reversed(forecasts), F.col("_week"))
    return days.select("gas_day", chosen.alias("forecast_mcm"), "actual_mcm", "previous_mcm")
