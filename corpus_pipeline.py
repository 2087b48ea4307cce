"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

Each stage takes all documents its predecessor kept, and its decisions take effect. Stages are
written as Parquet in the shared checkpoint folder, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasledger.llm import stages
from gasledger.session import scratch_dir

STAGES = [
    ("quality rules", stages.keep_good),
    ("near duplicates", stages.keep_one_of_each_group),
    ("decontamination", stages.drop_contaminated),
    ("mixing", stages.mix_sources),
    ("sharding", stages.assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the mixed documents with their shard."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
