"""Unit normalisation and conversion of published values to mcm."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from gasledger.specs import UNIT_DIVISORS


def unit_key(unit: Column | str) -> Column:
    """Lower-case the unit spelling and drop every character outside a-z and 0-9.

    ``' kWh/d'`` and ``'kwh-d'`` both become ``'kwhd'``. NULL stays NULL.
    """
    return F.regexp_replace(F.lower(F.col(unit) if isinstance(unit, str) else unit), "[^a-z0-9]", "")


def mcm_divisor(key: Column, divisors: dict[str, float] | None = None) -> Column:
    """Divisor that converts a value in the normalised unit ``key`` to mcm, else NULL."""
    table = divisors or UNIT_DIVISORS
    expr = None
    for spelling, divisor in table.items():
        cond = key == F.lit(spelling)
        expr = F.when(cond, F.lit(float(divisor))) if expr is None else expr.when(cond, F.lit(float(divisor)))
    return expr.otherwise(F.lit(None).cast("double"))


def to_mcm(value: Column | str, unit: Column | str, divisors: dict[str, float] | None = None) -> Column:
    """``value`` in mcm given its published unit; NULL when the unit does not convert."""
    value = F.col(value) if isinstance(value, str) else value
    return value / mcm_divisor(unit_key(unit), divisors)
