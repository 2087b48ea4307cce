"""Strict parsing of landed text fields (day-first dates, numbers, ISO instants).

Invalid text becomes NULL instead of failing the job, so callers can decide what
an unparseable field means (a bad revision time makes a whole file unusable; a
bad value only nulls that value).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

DAY_FIRST_DATE = r"^(\d{2})/(\d{2})/(\d{4})\z"
DAY_FIRST_TIME = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})(?::([0-5]\d))?\z"
#: A plain decimal or scientific number with optional sign and surrounding white space.
PLAIN_NUMBER = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _digits(col: Column, pos: int, length: int) -> Column:
    return F.substring(col, pos, length).try_cast("int")


def day_first_date(col: Column | str) -> Column:
    """``dd/mm/yyyy`` to DATE; anything else, including impossible dates, to NULL.

    One regular-expression test validates the layout; the fixed-width fields
    are then cut out with ``substring``.
    """
    c = _c(col)
    ts = F.try_make_timestamp_ntz(_digits(c, 7, 4), _digits(c, 4, 2), _digits(c, 1, 2), F.lit(0), F.lit(0),
                                  F.lit(0).cast("decimal(8,6)"))
    return F.when(c.rlike(DAY_FIRST_DATE), ts.cast("date"))


def day_first_timestamp(col: Column | str) -> Column:
    """``dd/mm/yyyy HH:MM[:SS]`` to a naive TIMESTAMP_NTZ; anything else to NULL."""
    c = _c(col)
    seconds = F.when(F.length(c) == 19, F.substring(c, 18, 2)).otherwise(F.lit("0")).try_cast("decimal(8,6)")
    ts = F.try_make_timestamp_ntz(_digits(c, 7, 4), _digits(c, 4, 2), _digits(c, 1, 2), _digits(c, 12, 2),
                                  _digits(c, 15, 2), seconds)
    return F.when(c.rlike(DAY_FIRST_TIME), ts)


def plain_number(col: Column | str) -> Column:
    """A decimal or scientific number to DOUBLE; blank, NaN, n/a, separators or text to NULL."""
    c = _c(col)
    return F.when(c.rlike(PLAIN_NUMBER), F.trim(c, F.lit(" \t\n\r\f\u000b")).cast("double"))


def json_number(col: Column | str) -> Column:
    """A JSON scalar read as text to DOUBLE when it is a finite number, else NULL."""
    return plain_number(col)


def iso_instant(col: Column | str) -> Column:
    """An ISO-8601 instant such as ``2026-03-29T00:00:00Z`` to TIMESTAMP, else NULL."""
    return _c(col).try_cast("timestamp")


def iso_date(col: Column | str) -> Column:
    """``yyyy-mm-dd`` to DATE, else NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), c.try_cast("date"))
