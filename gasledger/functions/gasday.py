"""Gas-day arithmetic on the Europe/London wall clock.

The gas day starting at 06:00 local time on date D is "gas day D". Day lengths
follow the wall clock, so the day holding the spring clock change lasts 23 hours
and the autumn one 25. All expressions are independent of the session time zone
except where noted.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from gasledger.specs import GAS_DAY_START_HOUR, GAS_DAY_ZONE


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wall_clock(instant: Column | str, zone: str = GAS_DAY_ZONE) -> Column:
    """The local wall-clock time (TIMESTAMP_NTZ) of a UTC instant in ``zone``."""
    return F.convert_timezone(None, F.lit(zone), _c(instant).cast("timestamp_ntz"))


def utc_date(instant: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.convert_timezone(None, F.lit("UTC"), _c(instant).cast("timestamp_ntz")).cast("date")


def gas_day_of_wall_clock(local: Column | str, start_hour: int = GAS_DAY_START_HOUR) -> Column:
    """Gas day of a local wall-clock time: its date, or the previous date before the start hour."""
    return (_c(local) - F.make_dt_interval(hours=F.lit(start_hour))).cast("date")


def gas_day_of_instant(instant: Column | str, zone: str = GAS_DAY_ZONE,
                       start_hour: int = GAS_DAY_START_HOUR) -> Column:
    """Gas day of a UTC instant by the wall-clock rule.

    00:30 local on the day after a clock change belongs to the previous date,
    never two dates back, because the hours are subtracted on the wall clock.
    """
    return gas_day_of_wall_clock(wall_clock(instant, zone), start_hour)


def gas_day_start(day: Column | str, zone: str = GAS_DAY_ZONE, start_hour: int = GAS_DAY_START_HOUR) -> Column:
    """The instant (TIMESTAMP) at which gas day ``day`` starts: start hour local time on that date."""
    d = _c(day)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(start_hour), F.lit(0),
                            F.lit(0).cast("decimal(8,6)"), F.lit(zone))


def gas_day_end(day: Column | str, zone: str = GAS_DAY_ZONE, start_hour: int = GAS_DAY_START_HOUR) -> Column:
    """The instant at which gas day ``day`` ends: the start of the next gas day."""
    return gas_day_start(F.date_add(_c(day), 1), zone, start_hour)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole hours between two instants."""
    return F.floor((F.unix_seconds(_c(end)) - F.unix_seconds(_c(start))) / 3600).cast("int")


def local_day_half_hours(day: Column | str, zone: str = GAS_DAY_ZONE) -> Column:
    """Number of half hours in a local calendar day: 46, 48 or 50 around clock changes."""
    d = _c(day)
    start = F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0),
                             F.lit(0).cast("decimal(8,6)"), F.lit(zone))
    nxt = F.date_add(d, 1)
    end = F.make_timestamp(F.year(nxt), F.month(nxt), F.dayofmonth(nxt), F.lit(0), F.lit(0),
                           F.lit(0).cast("decimal(8,6)"), F.lit(zone))
    return ((F.unix_seconds(end) - F.unix_seconds(start)) / 1800).cast("int")
