"""The revision log: one row per published revision, and the latest-revision flag.

A revision is identified by ``(gas_day, pubob_id, applicable_at, generated_time)``
with NULL equal to NULL. The same revision usually lands several times (each
landing run re-reads recent days); the first landed line wins. The latest
revision of a figure ``(gas_day, pubob_id)`` is the one with the greatest
``applicable_at``, then the greatest ``generated_time`` with NULL lowest.

Deduplication is an aggregation with map-side combining, so a revision landed
many times never piles up in one task. The latest flag is then a window over a
figure's distinct revisions of one gas day, a group whose size is set by how
often the publisher revises a figure, not by how much data landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gasledger.functions.gasday import gas_day_end, gas_day_start
from gasledger.specs import FIGURE_KEY, LANDING_ORDER, REVISION_KEY, REVISION_LOG

LOG_VALUE_COLUMNS = ["value_raw", "unit_raw", "value_mcm", "quality_indicator"]


def first_per_key(rows: DataFrame, key: list[str], order: list[str], columns: list[str],
                  keep_order: bool = False) -> DataFrame:
    """One row per ``key``: the values of the row that sorts first by ``order``.

    Grouping treats NULL key parts as equal. With ``keep_order`` the winning
    ``order`` columns are returned too.
    """
    payload = F.struct(*[F.col(c) for c in columns + (order if keep_order else [])])
    picked = rows.groupBy(*key).agg(F.min_by(payload, F.struct(*[F.col(c) for c in order])).alias("_first"))
    return picked.select(*key, "_first.*")


def first_landed(lines: DataFrame, keep_order: bool = False) -> DataFrame:
    """Revision rows from typed lines: one per revision key, the first landed line winning."""
    return first_per_key(lines, REVISION_KEY, LANDING_ORDER, LOG_VALUE_COLUMNS, keep_order)


def _latest_window() -> Window:
    return Window.partitionBy(*FIGURE_KEY).orderBy(F.col("applicable_at").desc_nulls_last(),
                                                   F.col("generated_time").desc_nulls_last())


def mark_latest(rows: DataFrame) -> DataFrame:
    """Flag exactly one row per (gas_day, pubob_id) as latest; keep every row.

    Runs on revision rows (one per key), so a figure's window holds its distinct
    revisions of one gas day, not every landed copy. A row whose gas day or
    item is NULL is never flagged.
    """
    first = F.row_number().over(_latest_window()) == 1
    known = F.col("gas_day").isNotNull() & F.col("pubob_id").isNotNull()
    return rows.withColumn("is_latest", first & known)


def latest_only(rows: DataFrame) -> DataFrame:
    """Only the latest revision of each figure.

    Filtering ``row_number() == 1`` lets Spark keep a per-partition top-1 before
    the shuffle, so at most one row per figure and map task is exchanged.
    """
    return (rows.withColumn("_rn", F.row_number().over(_latest_window()))
            .filter((F.col("_rn") == 1) & F.col("gas_day").isNotNull() & F.col("pubob_id").isNotNull())
            .drop("_rn").withColumn("is_latest", F.lit(True)))


def latest_landed(lines: DataFrame) -> DataFrame:
    """Latest revision of each figure straight from typed lines, valued by its first landed line.

    Equivalent to ``latest_only(first_landed(lines))`` without deduplicating every
    revision first: one ``row_number`` orders a figure's lines by revision time
    (newest first, NULL lowest) and then by landing order, and the ``= 1`` filter
    lets Spark keep a top-1 per figure in every map task, so the shuffle carries
    at most one row per figure and task however often a revision landed.
    """
    w = Window.partitionBy(*FIGURE_KEY).orderBy(
        F.col("applicable_at").desc_nulls_last(), F.col("generated_time").desc_nulls_last(),
        *[F.col(c).asc() for c in LANDING_ORDER])
    return (lines.withColumn("_rn", F.row_number().over(w))
            .filter((F.col("_rn") == 1) & F.col("gas_day").isNotNull() & F.col("pubob_id").isNotNull())
            .select(*REVISION_KEY, *LOG_VALUE_COLUMNS)
            .withColumn("is_latest", F.lit(True)))


def with_day_bounds(log: DataFrame) -> DataFrame:
    """Add the UTC start and end instants of each row's gas day."""
    return (log.withColumn("gas_day_start_utc", gas_day_start("gas_day"))
            .withColumn("gas_day_end_utc", gas_day_end("gas_day")))


def build_log(usable_active_lines: DataFrame, run_time: Column | None = None) -> DataFrame:
    """The complete revision log from typed, usable lines of collected items."""
    now = run_time if run_time is not None else F.current_timestamp()
    log = mark_latest(first_landed(usable_active_lines))
    log = with_day_bounds(log).withColumn("ingested_at", now).withColumn("updated_at", now)
    return log.select(*REVISION_LOG.columns)


def latest_rows(log: DataFrame) -> DataFrame:
    """The current best estimate: rows of the log flagged latest."""
    return log.filter(F.col("is_latest"))
