"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gasledger.session import materialise

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE = " \t\n\x0b\f\r"
#: Between words made of ASCII letters, digits and all non-ASCII characters (A-Z lower-cased before).
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the much faster built-in."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def count_white_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space, as long; NULL text has none."""
    trimmed = F.btrim(text, F.lit(WHITE))
    return (F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, r"[\x20\x09-\x0D]+")))
            .otherwise(0).cast("long"))


def row_key(doc_id: Column, text: Column) -> Column:
    """A 64-bit key over id and text: repeated ids with other texts stay apart."""
    return F.xxhash64(doc_id, text)


def wrapped(docs: DataFrame) -> DataFrame:
    """``docs`` as _doc (all columns, whatever their names) and _key; select ``_doc.*`` to get them back."""
    return docs.select(F.struct("*").alias("_doc"), row_key(F.col("doc_id"), F.col("text")).alias("_key"))


def sample_by_hash(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, those with the smallest hashes of ``key``; all rows if there are no more.

    Where there are more, rows beyond a hash that about that many fall below are dropped before sorting, so
    tasks don't each hand on as many as the whole sample has.
    """
    n, value = rows.count(), F.xxhash64(key)
    if n > most:
        share = min(1.0, (most + 5 * most**0.5) / n)
        rows = rows.filter(value <= F.lit(min(int(-(2**63) + share * 2**64), 2**63 - 1)))
    return rows.orderBy(value, *rows.columns).limit(most)


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's place from 0 in ``order``, without one task seeing all rows.

    Rows are range-partitioned and written once; the places then are the place within a
    partition plus the number of rows in the partitions before it.
    """
    parts = materialise(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    before, offsets = 0, []
    for part, n in sorted(tuple(r) for r in parts.groupBy("_part").count().collect()):
        offsets += [F.lit(part), F.lit(before)]
        before += n
    if not offsets:
        return parts.withColumn(name, F.lit(0).cast("long")).drop("_part")
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    start = F.element_at(F.create_map(*offsets), F.col("_part"))
    return parts.withColumn(name, (within + start).cast("long")).drop("_part")
