"""Join helpers with explicit size bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def broadcast_bounded(small: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``small`` for broadcast only after proving it holds at most ``max_rows`` rows.

    Meant for configuration tables (rules, site lists) and other short lists; they are
    counted first. Beyond the bound the table is returned unmarked and the planner picks a
    shuffled join.
    """
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small
