"""Join documents that share most of their word n-grams, by searching inverted lists for T occurrences.

A document's set holds its distinct n-grams; documents with equal sets form one class, and only classes
are searched. Two sets that are similar enough share most of their n-grams, so

1. postings are dealt by n-gram to tasks that tell which n-grams several classes have. Each becomes a token
   whose number rises with the number of its classes. A class with too few tokens can't link and is dropped;
2. of any two classes that link, both have one of their first (rarest) tokens in common. Classes connected by
   such tokens form a cluster. Large clusters are cut into blocks, and each two blocks meet in a task;
3. a task keeps an inverted list of classes for each token and looks for classes that occur in at least T
   lists of the one searched for. The shortest lists are merged by a heap: a class must be in one of them.
   The others then only matter for the few candidates, which are looked up in long lists by binary search.

All links are found and counted, while only those of a spanning forest are listed.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gasledger.llm.components import components
from gasledger.llm.near_duplicates import shingles
from gasledger.operators.joins import broadcast_bounded
from gasledger.session import materialise

#: Percent of the union that two linked sets share at least.
SIMILARITY = 80
#: N-grams that one task of step 1 looks at, and n-grams that a task collects before it hands them on.
BUCKET = 1_000_000
COLLECTED = 4_000_000
#: Classes and tokens of a block.
BLOCK = 1024
BLOCK_TOKENS = 4_000_000
#: Longer merges count in an array instead of a heap.
HEAP_ENTRIES = 512
#: A binary search costs about as much as so many entries of a list that is merged.
SEARCH_COST = 32
MAX_BROADCAST_KEYS = 2_000_000

LOW_BITS = np.uint64(48)


def class_of(found: np.ndarray) -> int | None:
    """A number for the set; None for an empty one."""
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True) if len(found) else None


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(map(class_of, sets), pa.int64())],
                                         names=["doc_id", "n_shingles", "class"])


def packed(numbers: np.ndarray) -> bytes:
    """The lower 48 bits of each number."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpacked(raw: bytes) -> np.ndarray:
    wide = np.zeros((len(raw) // 6, 8), dtype=np.uint8)
    wide[:, :6] = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def _postings(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """For each bucket of n-grams and each lot of texts: classes with their set sizes, n-grams there, and these n-grams."""
    seen: set[int] = set()
    held: list[tuple[int, np.ndarray]] = []
    size = 0

    def flush() -> pa.RecordBatch:
        lengths = np.array([len(found) for _, found in held])
        classes = np.array([number for number, _ in held], dtype=np.int64)
        ngrams, owner = np.concatenate([found for _, found in held]), np.repeat(np.arange(len(held)), lengths)
        bucket = ((ngrams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(bucket * len(held) + owner, kind="stable")
        there = np.bincount(bucket * len(held) + owner, minlength=buckets * len(held)).reshape(buckets, len(held))
        ngrams, stops, rows, at = ngrams[order], np.cumsum(there.sum(axis=1)), [], 0
        for k, stop in enumerate(stops.tolist()):
            if stop > at:
                some = np.flatnonzero(there[k])
                rows.append((k, classes[some].tobytes(), lengths[some].astype(np.int32).tobytes(), there[k][some].astype(np.int32).tobytes(), packed(ngrams[at:stop])))
            at = stop
        types = (pa.int32(), *[pa.binary()] * 4)
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)],
                                          names=["bucket", "classes", "sizes", "counts", "ngrams"])

    for batch in batches:
        for text in batch.column(0):
            found = shingles(text.as_py())
            number = class_of(found)
            if number is None or number in seen:
                continue
            if len(seen) < 1_000_000:  # copies beyond are dropped with those of other tasks
                seen.add(number)
            held.append((number, found))
            size += len(found)
            if size >= COLLECTED:
                yield flush()
                held, size = [], 0
    if held:
        yield flush()


def _joined(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), dtype=kind)


def shared_ngrams(bucket: pa.Table, lots: int) -> pa.Table:
    """Tokens (n-grams that several classes have) from the postings of one bucket, a row for each of ``lots`` lots of classes.

    A class has tokens in as many buckets as there are, so a row for each class and bucket would be far too many.
    """
    classes, sizes, counts = _joined(bucket, "classes", np.int64), _joined(bucket, "sizes", np.int32), _joined(bucket, "counts", np.int32)
    ngrams = np.concatenate([unpacked(raw) for raw in bucket["ngrams"].to_pylist()])
    known, first = np.unique(classes, return_index=True)
    once = np.zeros(len(classes), dtype=bool)
    once[first] = True
    owner, kept = np.repeat(np.searchsorted(known, classes), counts), np.repeat(once, counts)
    owner, ngrams = owner[kept], ngrams[kept]
    order = np.argsort(ngrams, kind="stable")
    owner, ngrams = owner[order], ngrams[order]
    starts = np.flatnonzero(np.concatenate(([True], ngrams[1:] != ngrams[:-1])))
    times = np.diff(np.append(starts, len(ngrams)))
    # The upper byte rises with the number of classes, so tokens sort from rare to frequent.
    level = np.minimum(np.log2(times) * 8, 127).astype(np.uint64)
    place = np.uint64(bucket["bucket"][0].as_py() % 256) << LOW_BITS
    tokens = np.repeat(level << np.uint64(56), times) | place | ngrams
    several = np.repeat(times > 1, times)
    owner, tokens = owner[several], tokens[several]
    lot = known % lots
    order = np.lexsort((owner, lot[owner]))
    owner, tokens = owner[order], tokens[order]
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    some, stops = owner[starts], np.append(starts[1:], len(owner))
    found, begin = np.unique(lot[some], return_index=True)
    rows = [(int(k), known[some[i:j]].tobytes(), sizes[first][some[i:j]].tobytes(), (stops - starts)[i:j].astype(np.int32).tobytes(),
             tokens[starts[i] : stops[j - 1]].tobytes()) for k, i, j in zip(found, begin, np.append(begin[1:], len(some)), strict=True)]
    names, types = ("lot", "classes", "sizes", "counts", "tokens"), (pa.int64(), *[pa.binary()] * 4)
    return pa.table({name: pa.array([row[k] for row in rows], kind) for k, (name, kind) in enumerate(zip(names, types, strict=True))})


def candidates_of(lot: pa.Table, similarity: int) -> pa.Table:
    """class, size, all tokens and the rarest ones of each class of a lot that has enough tokens to link."""
    classes, sizes, counts = _joined(lot, "classes", np.int64), _joined(lot, "sizes", np.int32), _joined(lot, "counts", np.int32)
    known, first, place = np.unique(classes, return_index=True, return_inverse=True)
    needed = -(-similarity * sizes[first].astype(np.int64) // 100)
    has = np.bincount(place, counts, len(known)).astype(np.int64)
    kept = np.repeat((has >= needed)[place], counts)
    owner, tokens = np.repeat(place, counts)[kept], _joined(lot, "tokens", np.int64)[kept]
    tokens = tokens[np.argsort(owner, kind="stable")]
    some = np.flatnonzero(has >= needed)
    sets = [np.sort(part) for part in np.split(tokens, np.cumsum(has[some])[:-1])] if len(some) else []
    return pa.table({"class": pa.array(known[some]), "size": pa.array(sizes[first][some].astype(np.int64)),
                     "tokens": pa.array([part.tobytes() for part in sets], pa.binary()),
                     "rarest": pa.array([part[: len(part) - n + 1] for part, n in zip(sets, needed[some], strict=True)], pa.list_(pa.int64()))})


class InvertedLists:
    """For each token, the places of the sets that have it, in rising order."""

    def __init__(self, sets: list[np.ndarray]):
        self.n = len(sets)
        lengths = [len(tokens) for tokens in sets]
        self.tokens, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        self.of_set = np.split(numbers, np.cumsum(lengths)[:-1])
        #: Token and place as one rising number.
        self.entries = np.sort(numbers * self.n + np.repeat(np.arange(self.n), lengths))
        self.places = self.entries % self.n
        self.starts = np.searchsorted(self.entries, np.arange(len(self.tokens) + 1) * self.n)
        self.listed = self.places.tolist()

    def _merged(self, lists: np.ndarray) -> np.ndarray:
        """In how many of ``lists`` each place occurs."""
        starts, stops = self.starts[lists], self.starts[lists + 1]
        lengths = stops - starts
        if lengths.sum() <= HEAP_ENTRIES:
            merged = heapq.merge(*[self.listed[i:j] for i, j in zip(starts.tolist(), stops.tolist(), strict=True)])
            return np.bincount(np.fromiter(merged, dtype=np.int64), minlength=self.n)
        return np.bincount(self.places[np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())], minlength=self.n)

    def search(self, place: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Earlier places that share at least ``least`` tokens with the set at ``place``, and how many they share."""
        lists = self.of_set[place]
        lengths = self.starts[lists + 1] - self.starts[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        merged = len(lists) - least + 1
        if merged < 1:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        times = self._merged(lists[:merged])
        found = np.flatnonzero(times[:place])
        others = lists[merged:]
        if len(found) and len(others):
            long = self.starts[others + 1] - self.starts[others] > SEARCH_COST * len(found)
            if not long.all():
                times = times + self._merged(others[~long])
            wanted = others[long][:, None] * self.n + found[None, :]
            at = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            shared = times[found] + (self.entries[at] == wanted).sum(axis=0)
        else:
            shared = times[found]
        enough = shared >= least
        return found[enough], shared[enough]


def links_within(sets: list[np.ndarray], sizes: np.ndarray, copies: np.ndarray, blocks: np.ndarray, similarity: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """How many documents each class links with in a task, and links that connect what is linked.

    ``sizes`` must rise. Between two blocks, only pairs of both count.
    """
    lists = InvertedLists(sets)
    links, group, forest = np.zeros(len(sets), dtype=np.int64), np.arange(len(sets)), []
    across = blocks.min() != blocks.max()
    for place in range(1, len(sets)):
        # The smaller set of two that link has at least this share of the larger one.
        found, shared = lists.search(place, int(-(-similarity * sizes[place] // 100)))
        linked = 100 * shared >= similarity * (sizes[place] + sizes[found] - shared)
        if across:
            linked &= blocks[found] != blocks[place]
        found = found[linked]
        if len(found):
            links[found] += copies[place]
            links[place] += copies[found].sum()
            groups, first = np.unique(group[found], return_index=True)
            forest += [(place, int(found[k])) for k in first]
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
            group[place] = groups[0]
    return links, forest


def _linker(similarity: int) -> Callable[[pa.Table], pa.Table]:
    """From the classes of one node: a, b (equal, or ends of a link) and links (documents that a links with, where b is a)."""

    def link(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "ascending"), ("class", "ascending")])
        classes, sizes, copies, blocks = (rows[name].to_numpy() for name in ("class", "size", "copies", "block"))
        sets = [np.frombuffer(raw, dtype=np.int64) for raw in rows["tokens"].to_pylist()]
        links, forest = links_within(sets, sizes, copies, blocks, similarity)
        some = np.flatnonzero(links)
        a, b = np.array(forest, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": np.concatenate([classes[some], classes[a]]), "b": np.concatenate([classes[some], classes[b]]),
                         "links": np.concatenate([links[some], np.zeros(len(a), dtype=np.int64)])})

    return link


def nodes_of(candidates: DataFrame) -> DataFrame:
    """Deal ``candidates`` (class, tokens, rarest, ...) to nodes (node, block): classes that can link share one."""
    rarest = candidates.select("class", F.explode("rarest").alias("token"))
    hubs = rarest.groupBy("token").agg(F.min("class").alias("hub"), F.max("class").alias("_last")).filter("hub <> _last").drop("_last")
    edges = materialise(rarest.join(hubs, "token").filter("class <> hub").select(F.col("class").alias("a"), F.col("hub").alias("b")).distinct())
    clusters = materialise(candidates.drop("rarest").join(components(edges).select(F.col("node").alias("class"), F.col("label").alias("cluster")), "class"))
    sizes = clusters.groupBy("cluster").agg(F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum(F.octet_length("tokens")) / (8 * BLOCK_TOKENS))).alias("_blocks"))
    large = broadcast_bounded(materialise(sizes.filter("_blocks > 1")), MAX_BROADCAST_KEYS)
    blocks = F.coalesce("_blocks", F.lit(1))
    return (clusters.join(large, "cluster", "left").withColumn("block", F.pmod(F.xxhash64("class"), blocks))
            .withColumn("_with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("node", F.xxhash64("cluster", F.least("block", "_with"), F.greatest("block", "_with"))).drop("cluster", "_blocks", "_with"))


def join(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Link documents (doc_id, text) whose sets share ``similarity`` percent of their union or more.

    Returns doc_id, n_shingles (size of the set), component_id (the smallest doc_id that links reach, its own
    included) and n_links (documents that it links with). A text of fewer than five words is one n-gram; NULL,
    empty and blank texts have none and link with nothing. Equal texts link, also in repeated rows; other
    columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    described = materialise(texts.mapInArrow(_describe, f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, class long"))
    classes = materialise(described.filter("class is not null").groupBy("class").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size")))
    ngrams = classes.agg(F.sum("size")).head()[0] or 0
    buckets, lots = 1 + ngrams // BUCKET, 1 + ngrams // COLLECTED
    postings = texts.select("text").mapInArrow(partial(_postings, buckets=buckets), "bucket int, classes binary, sizes binary, counts binary, ngrams binary")
    # Plain functions of one argument: Spark tells by the number of arguments whether they want the key too.
    shared = postings.groupBy("bucket").applyInArrow(lambda bucket: shared_ngrams(bucket, lots), "lot long, classes binary, sizes binary, counts binary, tokens binary")
    candidates = materialise(shared.groupBy("lot").applyInArrow(lambda lot: candidates_of(lot, similarity), "class long, size long, tokens binary, rarest array<long>"))
    dealt = nodes_of(candidates).join(classes.select("class", "copies"), "class")
    found = materialise(dealt.groupBy("node").applyInArrow(_linker(similarity), "a long, b long, links long"))
    labels = components(found.filter("a <> b").select("a", "b")).withColumnRenamed("node", "class")
    links = found.filter("a = b").groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    grouped = classes.join(labels, "class", "left").withColumn("label", F.coalesce("label", "class"))
    lowest = grouped.groupBy("label").agg(F.min("first_id").alias("low"), F.sum("copies").alias("_all")).filter("_all > 1")
    several = grouped.join(lowest, "label").join(links, "class", "left").select("class", "low", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (described.join(broadcast_bounded(materialise(several), MAX_BROADCAST_KEYS), "class", "left")
            .select("doc_id", "n_shingles", F.coalesce("low", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
