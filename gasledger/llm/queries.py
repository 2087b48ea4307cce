"""The operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gasledger.llm import (decontamination, html_text, licenses, mixing, near_duplicates, ngram_join, quality, secrets, sharding, token_alignment,
                           toxicity, urls, whitening)
from gasledger.session import materialise


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix in which sources meet target weights."""
    return mixing.mix(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether fixed and learned rules keep it."""
    measured = materialise(quality.measure(_table(spark, folder, "documents")))
    rules = quality.fit(measured, _table(spark, folder, "labels"))
    failed = quality.base_failed()
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & ~quality.rejected(rules)).alias("kept"))


def reshard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A shard near equal in bytes and a slot for each document, moving few bytes."""
    return sharding.reshard(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract(_table(spark, folder, "pages"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and passages in each document."""
    return licenses.summarise(*licenses.scan(_table(spark, folder, "documents")))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts, a digest of the basic kinds' places, and all places."""
    found = secrets.scan(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    basic = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(secrets.listed(basic), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict for the URL of every page."""
    return urls.judge(_table(spark, folder, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "block_score")


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words hit and items found."""
    docs, found = decontamination.find(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    ids = F.coalesce("item_ids", F.array().cast("array<long>"))
    joined = F.array_join(F.array_sort(F.transform(ids, lambda i: i.cast("string"))), ",")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return docs.join(found, "_key", "left").select(
        "doc_id", "n_words", n_hit.cast("long").alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(joined, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.coalesce(F.size("near_ids"), F.lit(0)).alias("n_near_items"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document and whether it is the one to keep."""
    return near_duplicates.find(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels; the rest is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    machine = toxicity.fit(docs, _table(spark, folder, "labels").filter(~held_out))
    return toxicity.score(docs, machine).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual its pairs of tokens are."""
    aligned = token_alignment.align(_table(spark, folder, "documents"), token_alignment.Tokenizers.load())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    written = materialise(aligned.select(F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
                                         digest.alias("groups_sha256"), "pairs", "times"))
    return token_alignment.add_pair_counts(written).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def join_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by sharing 80 % of their five-word shingles, with the number of documents each links with."""
    return ngram_join.join(_table(spark, folder, "documents"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """First eight whitened coordinates of every embedding."""
    return whitening.whiten(_table(spark, folder, "embeddings"))
