"""Find license phrases and license texts by diagonal voting.

Every document word k-gram that occurs in a template votes for the diagonal ``document
position - template position``. A verbatim copy puts all its votes on one diagonal, an edited copy
on neighbouring ones. Votes are joined to template positions, counted by diagonal, neighbouring
diagonals are merged, and a span counts if enough of its template is covered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from gasledger.session import materialise

GRAM = 3
#: Exact phrases and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Passages of common licenses; an edited copy with at least COVERAGE of the passage's k-grams counts.
PASSAGES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files to deal in the software without restriction",
    "apache-2": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met",
    "gpl": "under the terms of the gnu general public license as published by the free software foundation",
    "gpl-3": "licensed under the gnu general public license version 3",
    "mpl-2": "subject to the terms of the mozilla public license v 2 0",
    "cc-by-sa": "licensed under a creative commons attribution share alike license",
}
COVERAGE = 0.7
#: Words that may be inserted or missing between merged diagonals.
SLACK = 4

#: A-Z to a-z, other ASCII characters that aren't letters or digits to spaces.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TO_WORDS).split()


class Templates:
    """Numbered words, and the positions of every k-gram of every template."""

    def __init__(self, phrases: dict[str, str], passages: dict[str, str]):
        texts = [(label, words_of(p), True) for p, label in phrases.items()]
        texts += [(label, words_of(p), False) for label, p in passages.items()]
        self.numbers = {w: i for i, w in enumerate(sorted({w for _, words, _ in texts for w in words}))}
        self.base = len(self.numbers)
        self.rows = [(t, label, exact, len(words) - GRAM + 1, place, int(gram)) for t, (label, words, exact) in enumerate(texts)
                     for place, gram in enumerate(self.grams(words))]

    def grams(self, words: list[bytes]) -> np.ndarray:
        """An exact number for each run of GRAM words; -1 where a word is in no template."""
        ids = np.array([self.numbers.get(w, -1) for w in words], dtype=np.int64)
        n = max(0, len(ids) - GRAM + 1)
        code, known = np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
        for k in range(GRAM):
            code = code * self.base + ids[k : k + n]
            known &= ids[k : k + n] >= 0
        return np.where(known, code, -1)


def _voter(templates: Templates):
    wanted = np.unique([r[-1] for r in templates.rows])

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, votes = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                grams = templates.grams(words)
                at = np.flatnonzero(grams >= 0)
                at = at[np.isin(grams[at], wanted)]
                counts.append(len(words))
                votes.append([{"place": int(i), "gram": int(grams[i])} for i in at])
            kind = pa.list_(pa.struct([("place", pa.int64()), ("gram", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(votes, kind)],
                                             names=["doc_id", "n_words", "votes"])

    return vote


def scan(docs: DataFrame, phrases: dict[str, str] | None = None, passages: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Documents (doc_id, text) with their word counts, and the license spans found in them.

    The first table has a row for each row of ``docs``: row, doc_id, n_words. The second has row,
    label, exact (a phrase's words stand consecutively), first_word, last_word and coverage. NULL
    and empty texts have no words and no spans. Each phrase needs at least GRAM words.
    """
    templates = Templates(PHRASES if phrases is None else phrases, PASSAGES if passages is None else passages)
    counted = materialise(docs.select("doc_id", "text").mapInArrow(
        _voter(templates), f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, votes array<struct<place:long,gram:long>>")
        .withColumn("row", F.monotonically_increasing_id()))  # fixed by the checkpoint
    places = docs.sparkSession.createDataFrame(
        templates.rows, "template int, label string, exact boolean, n_grams int, at long, gram long")
    votes = (counted.select("row", F.inline("votes")).join(F.broadcast(places), "gram")
             .groupBy("row", "template", "label", "exact", "n_grams", (F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.collect_set("at").alias("at")))
    one = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(one) > F.when(F.col("exact"), 0).otherwise(SLACK)
    merged = (votes.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("_span", F.sum("_new").over(one))
              .groupBy("row", "template", "label", "exact", "n_grams", "_span")
              .agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("at"), F.min("diagonal").alias("_low"), F.max("diagonal").alias("_high"))
              .withColumn("coverage", F.size("at") / F.col("n_grams")))
    spans = merged.filter(F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(COVERAGE)).select(
        "row", "label", "exact", (F.col("_low") + F.array_min("at")).alias("first_word"),
        (F.col("_high") + F.array_max("at") + GRAM - 1).alias("last_word"), "coverage")
    return counted.drop("votes"), spans


def summarise(counted: DataFrame, spans: DataFrame) -> DataFrame:
    """One row for each document: counts and places of exact phrases, labels, and the best coverage."""
    exact = F.col("exact")
    found = spans.groupBy("row").agg(
        F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("first_word"))).alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(exact, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("coverage").alias("score"))
    return counted.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
