"""Column functions on small hand-built rows: gas days around clock changes, day bounds,
unit normalisation, day-first parsing, labels and slugs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gasledger.functions import gasday, parsing, units

UTC = dt.timezone.utc


def _one_col(spark, values, type_, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_gas_day_wall_clock_rule(spark):
    cases = {
        dt.datetime(2026, 1, 15, 5, 59, 59, tzinfo=UTC): dt.date(2026, 1, 14),
        dt.datetime(2026, 1, 15, 6, 0, 0, tzinfo=UTC): dt.date(2026, 1, 15),
        dt.datetime(2026, 7, 5, 4, 59, 59, tzinfo=UTC): dt.date(2026, 7, 4),
        dt.datetime(2026, 7, 5, 5, 0, 0, tzinfo=UTC): dt.date(2026, 7, 5),
        # 00:30 local on the day after the spring change: previous date, not two back.
        dt.datetime(2026, 3, 29, 23, 30, 0, tzinfo=UTC): dt.date(2026, 3, 29),
        dt.datetime(2026, 10, 25, 5, 30, 0, tzinfo=UTC): dt.date(2026, 10, 24),
    }
    got = _one_col(spark, list(cases), "timestamp", gasday.gas_day_of_instant)
    assert got == list(cases.values())


def test_gas_day_bounds_follow_clock_changes(spark):
    days = [dt.date(2026, 3, 28), dt.date(2026, 3, 29), dt.date(2026, 7, 5), dt.date(2026, 10, 24),
            dt.date(2026, 10, 25)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(gasday.gas_day_start("d").alias("s"), gasday.gas_day_end("d").alias("e")).select(
        F.date_format("s", "MM-dd HH:mm").alias("s"), F.date_format("e", "MM-dd HH:mm").alias("e"),
        gasday.hours_between("s", "e").alias("h")).collect()
    assert [tuple(r) for r in rows] == [
        ("03-28 06:00", "03-29 05:00", 23), ("03-29 05:00", "03-30 05:00", 24), ("07-05 05:00", "07-06 05:00", 24),
        ("10-24 05:00", "10-25 06:00", 25), ("10-25 06:00", "10-26 06:00", 24)]


def test_half_hours_in_local_day(spark):
    got = _one_col(spark, [dt.date(2026, 3, 29), dt.date(2026, 10, 25), dt.date(2026, 6, 1)], "date",
                   gasday.local_day_half_hours)
    assert got == [46, 50, 48]


def test_unit_conversion(spark):
    df = spark.createDataFrame([(11160000.0, "kw/h"), (11.16, "GWh/day"), (1.0, " mscm/d "), (5.0, "p/kWh"),
                                (5.0, "kWh/day"), (5.0, None), (11.16, "GWh/d")], "v double, u string")
    got = [r[0] for r in df.select(units.to_mcm("v", "u")).collect()]
    assert got[:3] == [1.0, 1.0, 1.0]
    assert got[3:6] == [None, None, None]
    assert got[6] == 1.0


def test_day_first_parsing(spark):
    dates = _one_col(spark, ["01/02/2026", "31/02/2026", "1/2/2026", None, "2026-02-01"], "string",
                     parsing.day_first_date)
    assert dates == [dt.date(2026, 2, 1), None, None, None, None]
    stamps = _one_col(spark, ["01/02/2026 10:11:12", "01/02/2026 10:11", "01/02/2026 25:00", "N/A", ""],
                      "string", parsing.day_first_timestamp)
    assert stamps == [dt.datetime(2026, 2, 1, 10, 11, 12), dt.datetime(2026, 2, 1, 10, 11), None, None, None]


def test_plain_numbers(spark):
    got = _one_col(spark, [" 22.5 ", "-1.2e3", "1,234.50", "n/a", "NaN", "", None, ".5", "Infinity"], "string",
                   parsing.plain_number)
    assert got == [22.5, -1200.0, None, None, None, None, None, 0.5, None]
