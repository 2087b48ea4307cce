"""Mix document sources to target weights by pivotal (dependent) rounding.

A source that is to give ``r`` times its words gives every document ``floor(r)`` copies and
one more with probability ``r - floor(r)``. Drawing these extra copies independently would
miss the target by chance. Pivotal rounding does not: two undecided documents exchange words
at random until one of them is decided, so their expected words stay and so does the sum.
Each task settles a bounded chunk of one source. A source that fits one chunk is decided at once.
Chunks of a larger one leave a document undecided, and some of all sizes besides; these are settled
the same way in the next, much smaller round. In the end a source misses its target by less than
one document, and its last chunk makes up for it by turning documents of about the missing size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from gasledger.llm.texts import count_white_words, numbered, row_key, wrapped
from gasledger.operators.joins import broadcast_bounded
from gasledger.session import materialise

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
CHUNK_ROWS = 5_000
#: Documents that a chunk passes on undecided, so that the last one has some to turn; a quarter of it at most.
PASSED_ON = 64
MAX_BROADCAST_SOURCES = 1_000_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words for each source of ``sizes`` (source, size).

    Sources in code-point order, NULL last, take ``weights`` in turn and share the sum of
    all sizes by weight. No target exceeds ``max_repeats`` times its source's size; what is
    cut off is shared again by weight among the others until no source is above its limit.
    Returns source, source_size, n_docs, target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    ranked = numbered(totals, [F.col("source").asc_nulls_last()], "_place")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = materialise(ranked.select("source", "source_size", "n_docs",
                                       F.get(turn, (F.col("_place") % len(weights)).cast("int")).alias("_weight")))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    most, share, full = F.col("source_size") * float(max_repeats), 0.0, -1
    while total:
        above = most < F.col("_weight") * share
        n, given, weight = ranked.agg(F.count_if(above), F.sum(F.when(above, most).otherwise(0.0)),
                                      F.sum(F.when(above, 0.0).otherwise(F.col("_weight")))).first()
        if n == full or not weight:
            break
        full, share = n, (total - given) / weight
    return ranked.select("source", "source_size", "n_docs",
                         F.least(most, F.col("_weight") * F.lit(share)).alias("target"))


def settle(rows: pd.DataFrame, last: bool, seed: int = 0, passed_on: int = 0) -> pd.DataFrame:
    """Decide all but one and ``passed_on`` of ``rows`` (size, open: probability of one more copy); ``last``: all.

    Words move between the undecided document and the next one until either has none or all
    of its own. Random numbers follow from the rows, so a repeated task decides alike.
    """
    rows = rows.sort_values(["size", "row_key"], ascending=[False, True], kind="stable").reset_index(drop=True)
    size, p = rows["size"].to_numpy(float), rows["open"].to_numpy(float).copy()
    wanted, undecided = p @ size, (p > 0) & (p < 1)
    draws = np.random.default_rng([seed, len(rows), int(rows["row_key"].iloc[0]) & (2**63 - 1)]).random(len(rows) + 1)
    held, waiting = -1, set()
    if not last and passed_on and len(can := np.flatnonzero(undecided & (size > 0))):
        waiting = set(can[np.linspace(0, len(can) - 1, passed_on).astype(int)].tolist())
    for i in range(len(p)):
        if p[i] <= 0 or p[i] >= 1 or i in waiting:
            continue
        if size[i] == 0:
            p[i] = float(draws[i] < p[i])
            continue
        if held < 0:
            held = i
            continue
        mine, other = p[held] * size[held], p[i] * size[i]
        up, down = min(size[held] - mine, other), min(mine, size[i] - other)
        if draws[i] * (up + down) < down:  # the held document gains with this chance: expectations stay
            full, empty = size[held] - mine <= other, other <= size[held] - mine
            p[held], p[i] = (1.0 if full else (mine + up) / size[held]), (0.0 if empty else (other - up) / size[i])
        else:
            full, empty = size[i] - other <= mine, mine <= size[i] - other
            p[held], p[i] = (0.0 if empty else (mine - down) / size[held]), (1.0 if full else (other + down) / size[i])
        if not 0 < p[held] < 1:
            held = i if 0 < p[i] < 1 else -1
    if last and held >= 0:
        p[held] = float(draws[-1] < p[held])
        # The last document may be long. Turn others, nearest in size to what is missing or over.
        while (gap := p @ size - wanted) and len(can := np.flatnonzero(undecided & (p == (gap > 0)))):
            i = can[np.argmin(np.abs(abs(gap) - size[can]))]
            if abs(abs(gap) - size[i]) >= abs(gap):
                break
            p[i] = 1 - p[i]
        # What is left is less than a document: exchange two whose sizes differ by about as much.
        taken, free = (np.flatnonzero(undecided & (p == n)) for n in (1, 0))
        if gap and len(taken) and len(free):
            free = free[np.argsort(size[free], kind="stable")]
            near = np.searchsorted(size[free], size[taken] - gap)
            _, i, j = min((abs(gap - size[i] + size[free[k]]), i, free[k]) for i, at in zip(taken, near, strict=True)
                          for k in (max(at - 1, 0), min(at, len(free) - 1)))
            if abs(gap - size[i] + size[j]) < abs(gap):
                p[i], p[j] = 0.0, 1.0
    rows["copies"] += (p >= 1).astype("int64")
    rows["open"] = np.where((p > 0) & (p < 1), p, 0.0)
    return rows


def settler(chunk_rows: int, seed: int, passed_on: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def settle_chunk(rows: pd.DataFrame) -> pd.DataFrame:
        return settle(rows, rows["n_docs"].iloc[0] <= chunk_rows, seed, passed_on)

    return settle_chunk


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
        chunk_rows: int = CHUNK_ROWS, seed: int = 0) -> DataFrame:
    """How many copies of each document (doc_id, text, source) the mix takes.

    Returns one row for each row of ``docs``: doc_id, row_key, source, size (words), source_size,
    target, copies, taken (``copies * size``). NULL and empty texts have size 0 and add no words;
    NULL is a source of its own; repeated rows count each; other columns are ignored; an empty
    table gives no rows.
    """
    sized = materialise(docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row_key"), "source",
                                    count_white_words(F.col("text")).alias("size")))
    targets = broadcast_bounded(source_targets(sized, weights, max_repeats), MAX_BROADCAST_SOURCES)
    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.floor(repeats)).withColumn("open", repeats - F.floor(repeats))
            .select("doc_id", "row_key", "source", "size", "source_size", "n_docs", "target", "copies", "open"))
    done, left = None, targets.agg(F.max("n_docs")).first()[0] or 0
    passed_on = min(PASSED_ON, chunk_rows // 4)
    while True:
        chunks = F.ceil(F.col("n_docs") / chunk_rows)
        chunk = F.pmod(F.xxhash64("row_key", F.lit(left)), chunks).alias("chunk")
        rows = materialise(rows.groupBy("source", chunk).applyInPandas(settler(chunk_rows, seed, passed_on), rows.schema))
        settled = rows.filter("open = 0")
        done = settled if done is None else done.unionByName(settled)
        if left <= chunk_rows:
            return done.select("doc_id", "row_key", "source", "size", "source_size", "target", "copies",
                               (F.col("copies") * F.col("size")).alias("taken"))
        left = -(-left // chunk_rows) * (passed_on + 1)
        rows = rows.filter("open > 0").withColumn("n_docs", chunks * (passed_on + 1))


def take(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as :func:`mix` takes it, same columns."""
    copies = (mix(docs, **options).groupBy("row_key")
              .agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows")).withColumnRenamed("row_key", "_key"))
    joined = wrapped(docs).join(copies.filter("_copies > 0"), "_key")
    # Rows that repeat in the input share their copies: one of them stands for all.
    once = joined.filter("_rows = 1").unionByName(joined.filter("_rows > 1").dropDuplicates(["_key"]))
    return once.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_doc.*")
