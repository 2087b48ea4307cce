"""Near-duplicate documents by a chosen-path set similarity join.

A document's set holds its distinct word shingles. Documents with equal sets form one class, and only
classes are compared. In each of several independent trees a class descends from the root along
chosen tokens: the path so far picks one or two positions of the class's minwise sketch, and the
tokens found there lead to the next nodes. Similar classes pick equal tokens and stay together.
Nodes of few classes are compared exhaustively, larger ones branch again. A large node that hardly
shrinks any more holds texts with much in common, which no token tells apart: it is crowded. So is one that
consists mostly of texts similar to a representative, which large nodes are compared with at the roots. Chunks of a
crowded node are compared first, then all of it, block against block, but for pairs connected by then.

Comparing is done on sketches first, then on the full sets. Of the similar pairs in each node, those of
a spanning forest are listed, most similar first: for a share of the nodes, then for the others, where
only pairs not yet connected count. They connect nearly all that is to be connected without listing a
large group's pairs again in each tree. Once these pairs are confirmed on the full sets, a last pass
lists and confirms every similar pair whose ends are still apart. In crowded nodes such pairs can be
nearly all, so there the full sets themselves are compared and only links are listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame, functions as F

from gasledger.llm.components import components
from gasledger.llm.texts import row_key
from gasledger.operators.joins import broadcast_bounded
from gasledger.session import materialise

SHINGLE_WORDS = 5
#: Percent of the union that two linked sets share at least.
SIMILARITY = 75
#: Minwise tokens: the first TOKENS of them choose paths, one byte of each of SKETCH is compared.
TOKENS = 64
SKETCH = 128
TREES = 16
SMALL_NODE = 64
#: A large node with more than this share of its parent's classes is crowded: branching on would save few comparisons.
CROWDED = 0.8
#: Classes in a block of a crowded node, and shingles that two blocks are compared by at a time.
BLOCK = 512
BLOCK_SHINGLES = 4096
FORESTS = 1
#: One node in so many is compared first; the others skip what these connect.
FIRST_NODES = 4
#: Pairs whose sketches agree less aren't compared in full: 3.4 standard deviations below SIMILARITY.
SKETCH_AGREEMENT = 0.62
MAX_BROADCAST_KEYS = 2_000_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_RANDOM = np.random.default_rng(20_240_517)
_FACTORS = _RANDOM.integers(1, 2**63, SKETCH, dtype=np.uint64) | np.uint64(1)
_PLACES = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Distinct 64-bit hashes of the text's runs of SHINGLE_WORDS words, sorted; a shorter text is one run."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    ids = hash_array(np.array(words, dtype=object), categorize=False)
    width = min(SHINGLE_WORDS, len(ids))
    n = len(ids) - width + 1
    found = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        found = (found ^ (found >> np.uint64(29)) ^ ids[k : k + n]) * _PLACES[k]
    found = _mixed(found)
    found.sort()
    return found[np.concatenate(([True], found[1:] != found[:-1]))]


def sketch(found: np.ndarray) -> np.ndarray:
    """For each of SKETCH hash functions, the token with the smallest hash, as its upper 32 bits."""
    low = np.empty(SKETCH, dtype=np.uint32)
    for k in range(0, SKETCH, 8):
        # A block of functions at a time keeps the products in the processor's cache for most texts.
        low[k : k + 8] = ((found[None, :] * _FACTORS[k : k + 8, None]) >> np.uint64(32)).min(axis=1).astype(np.uint32)
    return low.view(np.int32)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, tokens, sketches = [], [], [], []
        for text in batch.column(batch.num_columns - 1):
            found = shingles(text.as_py())
            sizes.append(len(found))
            sets.append(int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True) if len(found) else None)
            low = sketch(_mixed(found)) if len(found) else None
            tokens.append(None if low is None else low[:TOKENS].tobytes())
            sketches.append(None if low is None else low.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                                          pa.array(tokens, pa.binary()), pa.array(sketches, pa.binary())],
                                         names=[*batch.schema.names[:-1], "n_shingles", "class", "tokens", "sketch"])


def roots_of(classes: DataFrame) -> DataFrame:
    """node, class and _first (the position looked at) for each of ``classes`` in each tree."""
    # The trees' roots look at different positions, so no two trees begin alike.
    rows = classes.withColumn("_first", F.explode(F.array(*[F.lit(tree * (TOKENS // TREES)) for tree in range(TREES)])))
    return rows.withColumn("node", F.xxhash64("_first", F.substring("tokens", F.col("_first") * 4 + 1, F.lit(4)))).select("node", "class", "_first")


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of rows (a, b, sketch_a, sketch_b) whose sketches agree enough."""
    for batch in batches:
        one, other = (np.frombuffer(b"".join(batch.column(k).to_pylist()), dtype=np.uint8).reshape(-1, SKETCH) for k in (2, 3))
        yield batch.select(["a", "b"]).filter(pa.array((one == other).mean(axis=1) >= SKETCH_AGREEMENT))


def represented(classes: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes and similar representatives of the large nodes that they begin in."""
    roots = roots_of(classes)
    large = roots.groupBy("node").agg(F.min("class").alias("b"), F.count("*").alias("_n")).filter(F.col("_n") > SMALL_NODE)
    chosen = materialise(large.join(classes.select(F.col("class").alias("b"), F.col("sketch").alias("sketch_b")), "b").select("node", "b", "sketch_b"))
    pairs = roots.join(broadcast_bounded(chosen, MAX_BROADCAST_KEYS // 10), "node").filter("class <> b").join(classes.select("class", "sketch"), "class")
    return pairs.select(F.col("class").alias("a"), "b", F.col("sketch").alias("sketch_a"), "sketch_b").mapInArrow(_alike, "a long, b long").distinct()


def paths(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """node, class and count (the node's classes) for the small and for the crowded nodes of every tree.

    ``classes`` has class, tokens and group, a first guess at what belongs together.
    """
    token = lambda at: F.substring("tokens", at * 4 + 1, F.lit(4))
    bit = lambda at: F.call_function("shiftleft", F.lit(1).cast("long"), at)

    def descend(rows: DataFrame) -> DataFrame:
        """Children of (node, class, tokens, used, above): one position not used so far, and a second one for every third node."""
        free = F.filter(F.sequence(F.lit(0), F.lit(TOKENS - 1)), lambda at: F.col("used").bitwiseAND(bit(at)) == 0)
        branch = lambda k: F.get("_free", F.pmod(F.xxhash64("node", F.lit(k)), F.size("_free")).cast("int"))
        at = F.array(branch(1), F.when(F.pmod(F.xxhash64("node"), F.lit(3)) == 0, branch(2)))
        return (rows.withColumn("_free", free).withColumn("_at", F.explode(F.array_compact(F.array_distinct(at))))
                .select(F.xxhash64("node", "_at", token(F.col("_at"))).alias("node"), "class",
                        F.col("used").bitwiseOR(bit(F.col("_at"))).alias("used"), "above", "group"))

    rows = roots_of(classes).select("node", "class", bit(F.col("_first")).alias("used"), F.lit(None).cast("long").alias("above")).join(classes.select("class", "group"), "class")
    small = crowded = None
    while True:
        counts = (rows.groupBy("node", "group").count().groupBy("node")
                  .agg(F.sum("count").alias("count"), F.max("count").alias("most")).filter("count > 1"))
        rows = materialise(rows.join(counts, "node"))
        together = (F.col("most") > CROWDED * F.col("count")) | F.coalesce(F.col("count") > CROWDED * F.col("above"), F.lit(False))
        full = (F.col("count") > SMALL_NODE) & (together | (F.col("used") == -1))
        few, many = (rows.filter(kind).select("node", "class", "count") for kind in (F.col("count") <= SMALL_NODE, full))
        small, crowded = (few, many) if small is None else (small.unionByName(few), crowded.unionByName(many))
        large = rows.filter((F.col("count") > SMALL_NODE) & ~full)
        if not large.limit(1).count():
            return small, crowded
        # Written before their nodes are counted, or each branching would be done twice.
        rows = materialise(descend(large.select("node", "class", "used", F.col("count").alias("above")).join(classes, "class")))


def block_pairs(crowded: DataFrame) -> DataFrame:
    """node (one for each two blocks to compare), class, group and block, from crowded nodes' (node, class, group).

    A node's largest group has blocks of its own, which aren't compared with each other.
    """
    sizes = (crowded.groupBy("node", "group").count().groupBy("node")
             .agg(F.max_by("group", "count").alias("_main"), F.max("count").alias("_most"), F.sum("count").alias("_all")).filter("_all > _most")
             .select("node", "_main", F.ceil(F.col("_most") / BLOCK).alias("_own"), F.ceil((F.col("_all") - F.col("_most")) / BLOCK).alias("_others")))
    main, place = F.col("group") == F.col("_main"), F.xxhash64("class", "node")
    block = F.when(main, F.pmod(place, F.col("_own"))).otherwise(F.col("_own") + F.pmod(place, F.col("_others")))
    partners = F.sequence(F.when(main, F.col("_own")).otherwise(F.lit(0).cast("long")), F.col("_own") + F.col("_others") - 1)
    return (crowded.join(broadcast_bounded(materialise(sizes), MAX_BROADCAST_KEYS), "node")
            .select("node", "class", "group", block.alias("block"), F.explode(partners).alias("_with"))
            .select(F.xxhash64("node", F.least("block", "_with"), F.greatest("block", "_with")).alias("node"), "class", "group", "block"))


def similar_pairs(sketches: np.ndarray, groups: np.ndarray) -> list[tuple[int, int]]:
    """Similar pairs of rows in different groups, most similar first."""
    a, b = np.triu_indices(len(sketches), 1)
    apart = groups[a] != groups[b]
    a, b = a[apart], b[apart]
    alike = (sketches[a] == sketches[b]).mean(axis=1)
    order = np.argsort(-alike, kind="stable")
    return [(int(a[i]), int(b[i])) for i in order[: int((alike >= SKETCH_AGREEMENT).sum())]]


def forests(left: list[tuple[int, int]], n: int) -> list[tuple[int, int]]:
    """The pairs of FORESTS edge-disjoint spanning forests of a graph of ``n`` nodes, first pairs first."""
    if n <= FORESTS:
        return left
    kept: list[tuple[int, int]] = []
    for _ in range(FORESTS):
        root, rest = list(range(n)), []
        for x, y in left:
            i, j = x, y
            while root[i] != i:
                root[i] = i = root[root[i]]
            while root[j] != j:
                root[j] = j = root[root[j]]
            if i == j:
                rest.append((x, y))
            else:
                root[i] = j
                kept.append((x, y))
        left = rest
    return kept


def shared_shingles(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``one`` shares with each of ``other``."""
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])) for sets in (one, other)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    if one is other:  # a shingle of a single set is shared with none
        found, times = np.unique(sides[0][0], return_counts=True)
        common = found[times > 1]
    both = np.zeros((len(one), len(other)), dtype=np.int64)
    for k in range(0, len(common), BLOCK_SHINGLES):
        some, has = common[k : k + BLOCK_SHINGLES], []
        for found, rows in sides:
            at = np.minimum(np.searchsorted(some, found), len(some) - 1)
            there = some[at] == found
            has.append(np.zeros((rows[-1] + 1, len(some)), dtype=np.float32))
            has[-1][rows[there], at[there]] = 1
        both += (has[0] @ has[1].T).astype(np.int64)
    return both


def linked_pairs(sets: list[np.ndarray], groups: np.ndarray, blocks: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of rows in different groups whose full sets are similar enough: between two blocks, or within a single one."""
    one, other = np.flatnonzero(blocks == blocks.min()), np.flatnonzero(blocks == blocks.max())
    left = [sets[i] for i in one]
    right = left if blocks.min() == blocks.max() else [sets[i] for i in other]
    both = shared_shingles(left, right)
    sizes = np.array([len(x) for x in sets])
    linked = 100 * both >= SIMILARITY * (sizes[one][:, None] + sizes[other][None, :] - both)
    a, b = np.nonzero(linked & (groups[one][:, None] != groups[other][None, :]))
    return [(int(x), int(y)) for x, y in zip(one[a], other[b], strict=True) if left is not right or x < y]


def _by_node(pairs: Callable[[pa.Table], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``pairs`` to whole nodes of rows that come sorted by node."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                table = table if held is None else pa.concat_tables([held, table])
                nodes = table["node"].to_numpy()
                whole = int(np.flatnonzero(nodes == nodes[-1])[0])  # the last node may go on in the next batch
                held = table.slice(whole)
                if whole:
                    yield pairs(table.slice(0, whole))
        if held is not None:
            yield pairs(held)

    return compare


def _cuts(nodes: np.ndarray) -> Iterator[tuple[int, int]]:
    cuts = [0, *(np.flatnonzero(nodes[1:] != nodes[:-1]) + 1), len(nodes)]
    return zip(cuts[:-1], cuts[1:], strict=True)


def _batch(out: list[tuple[int, int]]) -> pa.RecordBatch:
    both = np.array(out, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])


def _comparer(all_pairs: bool):
    """Similar pairs (a, b) within the nodes of rows (node, class, sketch, group) that come sorted by node."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()

        def pairs(table: pa.Table) -> pa.RecordBatch:
            nodes, classes, groups = (table[c].to_numpy() for c in ("node", "class", "group"))
            data = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint8).reshape(-1, SKETCH)
            out = []
            for i, j in _cuts(nodes):
                if j - i == 2:  # most nodes
                    found = [(0, 1)] if groups[i] != groups[i + 1] and (data[i] == data[i + 1]).mean() >= SKETCH_AGREEMENT else []
                else:
                    found = similar_pairs(data[i:j], groups[i:j])
                    found = found if all_pairs else forests(found, j - i)
                for x, y in found:
                    pair = (int(min(classes[i + x], classes[i + y])), int(max(classes[i + x], classes[i + y])))
                    if pair not in seen:
                        out.append(pair)
                        if len(seen) < 1_000_000:  # repeats beyond are dropped after the shuffle
                            seen.add(pair)
            return _batch(out)

        return _by_node(pairs)(batches)

    return compare


def _link_blocks(table: pa.Table) -> pa.RecordBatch:
    """Links (a, b) that connect what is linked within the nodes of rows (node, class, group, block, shingles)."""
    nodes, classes, groups, blocks = (table[c].to_numpy() for c in ("node", "class", "group", "block"))
    out = []
    for i, j in _cuts(nodes):
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table["shingles"].slice(i, j - i).to_pylist()]
        out += [(int(classes[i + x]), int(classes[i + y])) for x, y in forests(linked_pairs(sets, groups[i:j], blocks[i:j]), j - i)]
    return _batch(out)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([shingles(text.as_py()).tobytes() for text in batch.column(1)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["class", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of rows (a, b, text_a, text_b) whose full sets are similar enough."""
    last: tuple[int | None, np.ndarray | None] = (None, None)
    for batch in batches:
        keep = []
        for a, x, y in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3), strict=True):
            if a != last[0]:
                last = (a, shingles(x.as_py()))
            one, other = last[1], shingles(y.as_py())
            both = len(np.intersect1d(one, other, assume_unique=True))
            keep.append(100 * both >= SIMILARITY * (len(one) + len(other) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def find(docs: DataFrame) -> DataFrame:
    """Group of each document (doc_id, text).

    Returns doc_id, row_key, n_shingles, group (one number for all documents connected by links; NULL
    for documents without words, which link with nothing), component_id (the group's smallest doc_id, its
    own without a group) and kept. Rows with one doc_id and other texts are documents of their own.
    """
    described = materialise(docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row_key"), "text").mapInArrow(
        _describe, f"doc_id {dict(docs.dtypes)['doc_id']}, row_key long, n_shingles long, class long, tokens binary, sketch binary"))
    classes = materialise(described.filter("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.first("tokens").alias("tokens"), F.first("sketch").alias("sketch")))
    near_copies = materialise(represented(classes))
    guessed = components(near_copies).select(F.col("node").alias("class"), F.col("label").alias("group"))
    small, crowded = paths(classes.select("class", "tokens").join(guessed, "class", "left").withColumn("group", F.coalesce("group", "class")))
    chunk = F.pmod(F.xxhash64("class", "node"), F.ceil(F.col("count") / (SMALL_NODE // 2)))
    chunks = crowded.select(F.xxhash64("node", chunk).alias("node"), "class")
    sketches = classes.select("class", "sketch")
    members = small.select("node", "class").unionByName(chunks).join(sketches, "class")

    def compare(rows: DataFrame, all_pairs: bool) -> DataFrame:
        return (rows.select("node", "class", "sketch", "group").repartition("node").sortWithinPartitions("node")
                .mapInArrow(_comparer(all_pairs), "a long, b long").distinct())

    early = F.pmod("node", F.lit(FIRST_NODES)) == 0
    similar = materialise(compare(members.filter(early).withColumn("group", F.col("class")), False))
    together = components(similar).select(F.col("node").alias("class"), F.col("label").alias("group"))
    others = members.filter(~early).join(together, "class", "left").withColumn("group", F.coalesce("group", "class"))
    # One representative for each class is enough to connect near copies.
    similar = materialise(similar.union(compare(others, False)).union(near_copies.groupBy("a").agg(F.min("b").alias("b"))).distinct())

    def texts_of(some: DataFrame) -> DataFrame:
        wanted = broadcast_bounded(materialise(some.distinct().join(classes.select("class", "row_key"), "class")), MAX_BROADCAST_KEYS)
        return (docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row_key"), "text")
                .join(wanted, "row_key").dropDuplicates(["class"]).select("class", "text"))

    texts = materialise(texts_of(similar.select(F.col("a").alias("class")).union(similar.select("b"))))

    def confirm(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(texts.select(F.col("class").alias("b"), F.col("text").alias("text_b")), "b")
                .join(texts.select(F.col("class").alias("a"), F.col("text").alias("text_a")), "a"))
        return materialise(both.select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long"))

    links = confirm(similar)
    labels = components(links)

    def in_groups(rows: DataFrame) -> DataFrame:
        return rows.join(labels.withColumnRenamed("node", "class"), "class", "left").withColumn("group", F.coalesce("label", "class"))

    def connect(more: DataFrame) -> DataFrame:
        return components(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).union(more)) if more.limit(1).count() else labels

    # In small nodes, only classes with a similar one can gain a link; the rest of the members is left out.
    some = small.join(texts.select("class"), "class").join(sketches, "class")
    labels = connect(confirm(compare(in_groups(some), True).join(similar, ["a", "b"], "left_anti")))
    if crowded.limit(1).count():
        blocks = materialise(block_pairs(materialise(in_groups(crowded).select("node", "class", "group"))))
        sets = texts_of(blocks.select("class")).mapInArrow(_sets, "class long, shingles binary")
        labels = connect(materialise(blocks.join(sets, "class").repartition("node").sortWithinPartitions("node")
                                     .mapInArrow(_by_node(_link_blocks), "a long, b long")))
    labels = labels.withColumnRenamed("node", "class")
    grouped = classes.select("class", "first_id").join(labels, "class", "left").withColumn("group", F.coalesce("label", "class"))
    smallest = grouped.filter("label is not null").groupBy("group").agg(F.min("first_id").alias("low"))
    of_class = grouped.join(smallest, "group", "left").select("class", "group", F.coalesce("low", "first_id").alias("low"))
    own = F.coalesce("low", "doc_id")
    return described.drop("tokens", "sketch").join(of_class, "class", "left").select(
        "doc_id", "row_key", "n_shingles", "group", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))
