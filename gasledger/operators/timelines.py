"""Joins in time: the figure known at a moment, and figures that were valid at the same time.

Both merge their inputs into one time order within a key and carry the last row of one side forward. That
takes one sort of each side's rows, however many revisions a figure has; no row is paired with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gasledger.operators.balance import MAX_BROADCAST_RULES
from gasledger.operators.joins import broadcast_bounded
from gasledger.specs import FIGURE_KEY


def utc_instant(naive: Column) -> Column:
    """The instant of a naive time that is meant as UTC, whatever the session's time zone."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), naive).cast("timestamp")


def as_of_join(left: DataFrame, right: DataFrame, key: list[str], left_time: str, right_time: str,
               tie: list[Column] | None = None, strict: bool = False) -> DataFrame:
    """Each row of ``left`` with the last row of ``right`` of the same ``key`` at or before its time.

    The right row is the struct column ``matched``, NULL where there is none or the left time is NULL; no
    left row is dropped. Of right rows at one time, the last by ``tie`` counts. With ``strict``
    only earlier rows match. Keys match if equal or both NULL. Rows with a NULL right time never match.
    """
    rows = right.filter(F.col(right_time).isNotNull()).select(
        *key, F.col(right_time).alias("_time"), F.lit(0).alias("_side"), F.struct(*tie or [F.lit(0)]).alias("_tie"), F.struct("*").alias("_right"))
    asked = left.select(*key, F.col(left_time).alias("_time"), F.lit(-1 if strict else 1).alias("_side"), F.struct("*").alias("_left"))
    order = Window.partitionBy(*key).orderBy(F.col("_time").asc_nulls_first(), "_side", F.col("_tie").asc_nulls_first())
    known = F.last("_right", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = asked.unionByName(rows, allowMissingColumns=True).withColumn("matched", known)
    return merged.filter(F.col("_left").isNotNull()).select("_left.*", "matched")


def validity(revisions: DataFrame) -> DataFrame:
    """Add ``valid_from`` and ``valid_to`` to revisions: each is valid until the next of its figure applies.

    The last one stays valid (NULL). One followed by another with the same time was never valid and is dropped.
    """
    order = Window.partitionBy(*FIGURE_KEY).orderBy("applicable_at", F.col("generated_time").asc_nulls_first())
    return (revisions.withColumn("valid_from", F.col("applicable_at")).withColumn("valid_to", F.lead("applicable_at").over(order))
            .filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))


def concurrent_figures(revisions: DataFrame, rules: DataFrame) -> DataFrame:
    """Pairs of a published total's and a site's revisions that were valid at the same time.

    Of two revisions that overlap, the later one begins while the other is valid. Looking up, for each
    revision, the other side's one valid when it begins thus finds every pair once.
    """
    tier = lambda number, name: rules.filter(F.col("tier") == number).select("component", F.col("pubob_id").alias(name)).distinct()
    pairs = tier(1, "total_id").join(tier(2, "site_id"), "component")
    valid = validity(revisions).select("gas_day", "pubob_id", "valid_from", "valid_to", "value_mcm")
    side = lambda name: valid.join(broadcast_bounded(pairs, MAX_BROADCAST_RULES), F.col("pubob_id") == F.col(name)).drop("pubob_id")
    totals, sites = side("total_id"), side("site_id")
    key = ["component", "gas_day", "total_id", "site_id"]

    def overlaps(later: DataFrame, earlier: DataFrame, strict: bool, total: str, site: str) -> DataFrame:
        found = as_of_join(later, earlier, key, "valid_from", "valid_from", strict=strict).filter(F.col("matched").isNotNull())
        return found.select(*key, "valid_from", F.least("valid_to", "matched.valid_to").alias("valid_to"),
                            F.col(total).alias("total_mcm"), F.col(site).alias("site_mcm"))

    return (overlaps(sites, totals, False, "matched.value_mcm", "value_mcm")
            .unionByName(overlaps(totals, sites, True, "value_mcm", "matched.value_mcm")))
