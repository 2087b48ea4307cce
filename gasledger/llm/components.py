"""Connected components of a graph given as pairs, by contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gasledger.session import materialise

#: So many pairs take one task a few seconds and some 100 MB.
PAIRS_IN_TASK = 1_000_000


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node and label for the nodes of all pairs (a, b) of one task."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    pairs = pa.Table.from_batches(batches)
    nodes, places = np.unique(np.concatenate([pairs["a"].to_numpy(), pairs["b"].to_numpy()]), return_inverse=True)
    a, b = places.reshape(2, -1)
    low = np.arange(len(nodes))
    while (apart := low[a] != low[b]).any():
        x, y = low[a[apart]], low[b[apart]]
        np.minimum.at(low, np.maximum(x, y), np.minimum(x, y))
        while (further := low[low] != low).any():
            low[further] = low[low[further]]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[low])], names=["node", "label"])


def components(edges: DataFrame, in_task: int = PAIRS_IN_TASK) -> DataFrame:
    """node and label (the smallest node it is connected with) for each node of ``edges`` (a, b).

    While more than ``in_task`` pairs are left, each round hooks every node to its smallest neighbour
    if that is smaller, follows these pointers to their ends, and replaces the nodes of the remaining
    pairs by them. Pairs within a tree vanish, so each round works on far fewer; neighbours are
    combined before the shuffle. One task connects the last pairs. ``edges`` is read more than once.
    """
    left = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b")
    labels = None
    while left.count() > in_task:
        if labels is None:
            labels = left.select(F.col("a").alias("node")).union(left.select("b")).distinct().withColumn("label", F.col("node"))
        # a is the smaller end: a node's smaller neighbours are the a of pairs in which it is b.
        ends = left.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("to"))
        while True:
            ends = materialise(ends)
            further = ends.select(F.col("node").alias("to"), F.col("to").alias("next"))
            if not ends.join(further, "to", "left_semi").limit(1).count():
                break
            ends = ends.join(further, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
        for end in ("a", "b"):
            left = (left.join(ends, F.col(end) == F.col("node"), "left").withColumn(end, F.coalesce("to", end)).select("a", "b"))
        left = materialise(left.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        labels = materialise(labels.join(ends.withColumnRenamed("node", "label"), "label", "left")
                             .select("node", F.coalesce("to", "label").alias("label")))
    last = left.repartition(1).mapInArrow(_connect, "node long, label long")
    if labels is None:
        return materialise(last)
    return materialise(labels.join(last.select(F.col("node").alias("label"), F.col("label").alias("to")), "label", "left")
                       .select("node", F.coalesce("to", "label").alias("label")))
