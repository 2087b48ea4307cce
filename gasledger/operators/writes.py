"""Keyed writes: conform to a schema, append unseen keys, upsert, stamp lineage and
replace whole days. Each returns the rows to store; jobs do the writing.

Keys compare NULL-safely (a NULL ``generated_time`` equals NULL), so a replayed
batch never re-appends a revision whose key has a NULL part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T


def conform(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly the schema's columns in order: present ones cast, missing ones NULL, extras dropped."""
    present = set(rows.columns)
    return rows.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in schema.fields])


def null_safe_on(left: DataFrame, right: DataFrame, key: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in key])


def new_keys_only(incoming: DataFrame, stored_keys: DataFrame, key: list[str]) -> DataFrame:
    """Incoming rows whose key (NULL-safe) is not among the stored keys."""
    right = stored_keys.select(*key).alias("_stored")
    left = incoming.alias("_in")
    return left.join(right, null_safe_on(left, right, key), "left_anti")


def upsert(stored: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Current state after an upsert: incoming rows replace stored rows of the same key whole."""
    kept = new_keys_only(stored, incoming.select(*key), key)
    return kept.unionByName(incoming.select(*stored.columns), allowMissingColumns=True)


def stamp_lineage(merged: DataFrame, stored: DataFrame, touched_keys: DataFrame, key: list[str],
                  now: Column) -> DataFrame:
    """Lineage after one write at ``now``.

    Keys touched by the write and already stored keep ``ingested_at`` and get
    ``updated_at = now`` even when nothing changed; new keys get ``now`` twice;
    untouched keys keep both stored values.
    """
    lineage = stored.select(*key, F.col("ingested_at").alias("_ing"), F.col("updated_at").alias("_upd"))
    touched = touched_keys.select(*key).distinct().withColumn("_touched", F.lit(True))
    out = merged.drop("ingested_at", "updated_at").join(lineage, key, "left").join(touched, key, "left")
    is_touched = F.coalesce(F.col("_touched"), F.lit(False))
    return (out.withColumn("ingested_at", F.coalesce(F.col("_ing"), now))
            .withColumn("updated_at", F.when(is_touched | F.col("_upd").isNull(), now).otherwise(F.col("_upd")))
            .drop("_ing", "_upd", "_touched"))


def replace_days(stored: DataFrame, fresh: DataFrame, day: str = "gas_day") -> DataFrame:
    """Stored rows of days without fresh rows, plus all fresh rows (empty fresh data removes nothing)."""
    fresh_days = fresh.select(day).distinct()
    return stored.join(fresh_days, day, "left_anti").unionByName(fresh, allowMissingColumns=True)
