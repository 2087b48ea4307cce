"""Operators as stages of a corpus pipeline: (spark, docs, folder) -> documents that go on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gasledger.llm import decontamination, mixing, near_duplicates, quality, sharding
from gasledger.llm.statistics import STATISTICS, add_statistics
from gasledger.llm.texts import wrapped
from gasledger.operators.joins import broadcast_bounded
from gasledger.session import materialise

MAX_BROADCAST_KEYS = 2_000_000


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fixed or learned quality rules reject, such as those without text; repeated rows fare alike."""
    rules = quality.fit(materialise(quality.measure(docs)), spark.read.parquet(f"{folder}/labels.parquet"))
    whole = docs.select(F.struct("*").alias("_doc"), "text")
    kind = whole.schema["_doc"].dataType.simpleString()
    measured = whole.mapInArrow(add_statistics, f"_doc {kind}, {STATISTICS}")
    return measured.filter(~quality.base_failed() & ~quality.rejected(rules)).select("_doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id.

    Of repeated rows one stays. Documents without words are in no group and all stay.
    """
    groups = near_duplicates.find(docs)
    extra = (groups.filter("`group` is not null").groupBy("group")
             .agg(F.min_by("row_key", F.struct("doc_id", "row_key")).alias("_key")).select("_key", F.lit(True).alias("_words")))
    wordless = groups.filter("`group` is null").select(F.col("row_key").alias("_key"), F.lit(False).alias("_words")).distinct()
    own = F.when(F.col("_words"), F.lit(-1)).otherwise(F.monotonically_increasing_id())
    return wrapped(docs).join(extra.union(wordless), "_key").withColumn("_own", own).dropDuplicates(["_key", "_own"]).select("_doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage word for word; those without text stay."""
    _, found = decontamination.find(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = broadcast_bounded(materialise(found.filter("n_hit > 0").select("_key")), MAX_BROADCAST_KEYS)
    return wrapped(docs).join(hit, "_key", "left_anti").select("_doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights; NULL is a source of its own."""
    return mixing.take(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard (in place of a column of that name); shards are near equal in bytes, equal texts share one."""
    return sharding.sharded(docs)
