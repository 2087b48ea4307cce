"""Allow or block URLs: a short rule list first, gradient-boosted trees for the rest.

The trees see how a URL is written (length, depth, digits, entropy, parameters) and how often its
suffix was blocked among the labelled URLs, never the rule list itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from gasledger.llm.texts import ascii_lower, sample_by_hash

#: Host (with its subdomains), start of the path, verdict.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
#: Labelled URLs the trees are trained on, at most; chosen by hash.
MAX_TRAINING_ROWS = 20_000
MAX_SUFFIXES = 1_000
FEATURES = ("length", "host_length", "path_length", "depth", "labels", "digits", "hyphens", "entropy", "parameters",
            "longest_label", "suffix_blocked")


def split_url(urls: DataFrame) -> DataFrame:
    """Add host (A-Z lower-cased) and path; both are empty for NULL and for URLs without ``://``."""
    rest = F.coalesce(F.when(F.contains("url", F.lit("://")), F.regexp_replace("url", r"(?s)\A.*?://", "")), F.lit(""))
    return (urls.withColumn("_rest", rest)
            .withColumn("host", ascii_lower(F.regexp_extract("_rest", r"\A([^/?#]*)", 1)))
            .withColumn("path", F.regexp_extract("_rest", r"\A[^/?#]*([^?#]*)", 1)).drop("_rest"))


def rule_columns(rules: tuple[tuple[str, str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits host and path, and its verdict; both NULL if none does."""
    rule = verdict = F.when(F.lit(False), F.lit(None).cast("string"))
    for host, path, says in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        rule, verdict = rule.when(fits, F.lit(host + path)), verdict.when(fits, F.lit(says))
    return rule, verdict


def lexical(urls: DataFrame) -> DataFrame:
    """Add _features (without the suffix statistic) and _suffix to split URLs."""
    url = F.coalesce("url", F.lit(""))
    chars = F.split(url, "")
    share = lambda pattern: F.length(F.regexp_replace(url, pattern, "")) / F.greatest(F.length(url), F.lit(1))
    counts = F.transform(F.array_distinct(chars), lambda c: F.length(url) - F.length(F.replace(url, c, F.lit(""))))
    entropy = F.aggregate(counts, F.lit(0.0), lambda total, n: total - F.when(n > 0, n / F.length(url) * F.log2(n / F.length(url))).otherwise(0.0))
    labels = F.split("host", r"\.")
    values = {"length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
              "depth": F.size(F.split("path", "/")) - 1, "labels": F.size(labels), "digits": share("[^0-9]"), "hyphens": share("[^-]"),
              "entropy": entropy, "parameters": F.length(F.regexp_replace(url, "[^=&]", "")), "longest_label": F.array_max(F.transform(labels, F.length))}
    return urls.withColumns({f"_{k}": F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in values.items()}).withColumn(
        "_suffix", F.element_at(labels, -1))


class UrlModel:
    """Trees and suffix statistics learned from labelled URLs (url, blocked: 0 or 1)."""

    def __init__(self, labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS):
        known = labelled.select("url", F.col("blocked").cast("double").alias("label")).dropna()
        rows = lexical(split_url(sample_by_hash(known, "url", max_rows))).coalesce(1).cache()
        seen = rows.groupBy("_suffix").agg(F.sum("label"), F.count("*")).orderBy(F.desc("count(1)"), "_suffix").limit(MAX_SUFFIXES).collect()
        n, bad = sum(r[2] for r in seen), sum(r[1] for r in seen)
        self.usual = bad / n if n else 0.0
        self.suffixes = {s: (b + 5 * self.usual) / (k + 5) for s, b, k in seen}
        self.vector = VectorAssembler(inputCols=[f"_{f}" for f in FEATURES], outputCol="_vector")
        self.trees = None
        if 0 < bad < n:
            self.trees = GBTClassifier(featuresCol="_vector", labelCol="label", maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(
                self.vector.transform(self._with_suffix(rows)))
        rows.unpersist()

    def _with_suffix(self, rows: DataFrame) -> DataFrame:
        known = reduce(lambda c, kv: c.when(F.col("_suffix") == kv[0], F.lit(kv[1])), self.suffixes.items(), F.when(F.lit(False), F.lit(0.0)))
        return rows.withColumn("_suffix_blocked", known.otherwise(F.lit(self.usual)))

    def score(self, urls: DataFrame) -> DataFrame:
        """Add block_score (0 to 1) to split URLs. With labels of one kind, or none, it is their share."""
        names = urls.columns
        if self.trees is None:
            return urls.withColumn("block_score", F.lit(float(self.usual)))
        scored = self.trees.transform(self.vector.transform(self._with_suffix(lexical(urls))))
        return scored.withColumn("block_score", F.get(vector_to_array("probability"), F.lit(1))).select(*names, "block_score")


def judge(urls: DataFrame, labelled: DataFrame | None = None, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Add host, path, rule, block_score and verdict to ``urls`` (url).

    Without ``labelled`` URLs, those that a rule judges serve as labels. A NULL or malformed URL has an
    empty host and path, fits no rule and is judged by the trees. Repeated rows stay.
    """
    split = split_url(urls.drop("host", "path", "rule", "verdict", "block_score"))
    rule, says = rule_columns(rules)
    if labelled is None:
        labelled = split.withColumn("_says", says).filter("_says is not null").select("url", (F.col("_says") == "block").cast("int").alias("blocked"))
    own = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return UrlModel(labelled).score(split).withColumn("rule", rule).withColumn("verdict", F.coalesce(says, own))
