"""Reshard documents to equal sizes while moving as few bytes as possible.

Documents are grouped into blocks by a hash of their text, so equal texts share one and stay together. The
sizes of the blocks in each present shard, a table bounded by the shard counts, go to the driver, where a
minimum-cost flow tells how many bytes each shard hands to each other one. Blocks are then chosen to fill
these transfers. A document's shard follows from its block, so documents themselves are never
shuffled to find it. Only a text whose copies fill more than a whole shard is spread over several.

The present shard is read from a column. A table without one is taken as dealt by the texts' hash, as
a partitioned write leaves it; hot texts and very long documents make such shards uneven.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gasledger.llm.flow import transfers
from gasledger.session import materialise

SHARDS = 24
BLOCKS_PER_SHARD = 256
BLOCK_ROWS = 100_000
#: A piece of a block has the block's number plus a multiple of this.
PIECE = 2**40
#: A table whose shards differ from equal sizes by no more than this share fits.
TOLERANCE = 0.05


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of the text (NULL: none) plus 8 for the record's length."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def hashed(docs: DataFrame, present: str | None = None) -> DataFrame:
    """_id, _hash (of the text), _bytes and _old (shard in column ``present``, if given) of each row, and the row as _doc."""
    old = F.col(present).cast("int") if present else F.lit(None).cast("int")
    return docs.select(F.struct("*").alias("_doc"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), byte_size(F.col("text")).alias("_bytes"), old.alias("_old"))


def assign_blocks(blocks: list[tuple[int, int, int]], capacities: list[int]) -> dict[int, int]:
    """New shard for each of ``blocks`` (block, old shard, bytes), by flow and then by fit.

    Old shards beyond the new ones have no capacity and are emptied.
    """
    shards = len(capacities)
    capacities = capacities + [0] * (max((old for _, old, _ in blocks), default=0) + 1 - shards)
    loads = [0] * len(capacities)
    by_old: dict[int, list[tuple[int, int]]] = {}
    for block, old, size in blocks:
        by_old.setdefault(old, []).append((size, block))
        loads[old] += size
    flow = transfers(loads, capacities)
    where, weight = {}, {block: size for block, _, size in blocks}
    for old, own in by_old.items():
        room = sorted(([n, new] for (a, new), n in flow.items() if a == old and new != old), reverse=True)
        for size, block in sorted(own, reverse=True):
            fits = next((r for r in room if size <= r[0]), None)
            if fits:
                fits[0] -= size
                loads[old] -= size
                loads[fits[1]] += size
            if not fits and old >= shards:
                new = min(range(shards), key=lambda s: loads[s] - capacities[s])
                loads[old] -= size
                loads[new] += size
                old = new
            where[block] = fits[1] if fits else old
    # Whole blocks leave small differences: move single blocks from the fullest shard to the emptiest.
    loads, capacities = loads[:shards], capacities[:shards]
    held: dict[int, set[int]] = {s: set() for s in range(shards)}
    for block, shard in where.items():
        held[shard].add(block)
    over = [load - room for load, room in zip(loads, capacities, strict=True)]
    for _ in range(16 * len(capacities)):
        high, low = max(range(len(over)), key=over.__getitem__), min(range(len(over)), key=over.__getitem__)
        gap = over[high] - over[low]
        best = min(((abs(gap - 2 * weight[b]), b) for b in held[high] if 0 < weight[b] < gap), default=None)
        if best is None:
            break
        held[high].remove(best[1])
        held[low].add(best[1])
        over[high] -= weight[best[1]]
        over[low] += weight[best[1]]
    return {block: shard for shard, own in held.items() for block in own}


class Layout:
    """Blocks of a table made by :func:`hashed` and the shard of each, with ``shards`` of equal capacity."""

    def __init__(self, rows: DataFrame, shards: int = SHARDS):
        self.shards, self.blocks = shards, shards * BLOCKS_PER_SHARD
        base = F.pmod("_hash", F.lit(self.blocks)).cast("int")
        sums = F.sum("_bytes").alias("bytes"), F.count("*").alias("n")
        sizes = rows.groupBy(base.alias("b")).agg(*sums).collect()  # at most one row a block
        total = sum(size for _, size, _ in sizes)
        most = max(1, 4 * total // self.blocks)
        # Large blocks are cut by further bits of the hash, which leaves copies of one text together.
        self.text = (base + F.pmod(F.shiftrightunsigned("_hash", 32), self._known({b: -(-size // most) for b, size, _ in sizes if size > most}, base)) * self.blocks).cast("long")
        texts = [tuple(row) for row in rows.groupBy(self.text.alias("b"), self._old().alias("old")).agg(*sums).collect()]
        whole: dict[int, list[int]] = {}
        for b, _, size, n in texts:
            held = whole.setdefault(b, [0, 0])
            held[0] += size
            held[1] += n
        # Rows of a large block are numbered in pieces, which only part where they don't fit into one shard.
        apart = {b for b, (size, _) in whole.items() if size > total // shards}
        pieces = {b: max(-(-n // BLOCK_ROWS), -(-size // most) if b in apart else 1) for b, (size, n) in whole.items()}
        self.pieces = {b: k for b, k in pieces.items() if k > 1}
        self.block = self.text + F.pmod(F.xxhash64("_id"), self._known(self.pieces, self.text)) * PIECE
        counted = sorted(tuple(row) for row in rows.groupBy(self.block.alias("b")).agg(*sums).collect())
        home: dict[int, tuple[int, int]] = {}  # a block comes from the shard that holds most of it
        for b, old, size, _ in texts:
            home[b] = max(home.get(b, (-1, 0)), (size, old))
        units: dict[int, int] = {}
        for b, size, _ in counted:
            unit = b if b % PIECE in apart else b % PIECE
            units[unit] = units.get(unit, 0) + size
        capacities = [total // shards + (i < total % shards) for i in range(shards)]
        place = assign_blocks(sorted((u, home[u % PIECE][1], size) for u, size in units.items()), capacities)
        before, listed = dict.fromkeys(range(shards), 0), []
        for b, _, n in counted:
            shard = place[b if b % PIECE in apart else b % PIECE]
            listed.append((b, shard, before[shard]))
            before[shard] += n
        self.moved = {(old, place[b]) for b, old, _, _ in texts if b not in apart and old != place[b]}
        self.moved |= {(old, shard) for b, old, _, _ in texts if b in apart for u, shard in place.items() if u % PIECE == b}
        self.table = rows.sparkSession.createDataFrame(listed, "_block long, _shard int, _first long")

    @staticmethod
    def _known(counts: dict[int, int], key: Column) -> Column:
        """The count of each key, 1 for those not listed."""
        if not counts:
            return F.lit(1)
        return F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in counts.items() for x in pair]), key), F.lit(1))

    def _old(self) -> Column:
        return F.coalesce(F.when(F.col("_old") >= 0, F.col("_old")), F.pmod("_hash", F.lit(self.blocks)).cast("int") % self.shards)

    def place(self, rows: DataFrame) -> DataFrame:
        """``rows`` with _block, _present and _shard (old and new shard) and _first (place of the block's first row in the shard)."""
        return rows.withColumns({"_block": self.block, "_present": self._old()}).join(F.broadcast(self.table), "_block")


def reshard(docs: DataFrame, shards: int = SHARDS, present: str | None = None) -> DataFrame:
    """Shard and slot of each document (doc_id, text and, if named, the shard column ``present``).

    Returns doc_id, size (:func:`byte_size`), text_crc32 (NULL text: that of no bytes, 0),
    old_shard, shard (0 to ``shards - 1``, near equal in bytes) and slot (gapless from 0 in each
    shard). Repeated rows keep a slot each, other columns are ignored, an empty table gives no rows.
    """
    crc = F.coalesce(F.crc32("_doc.text"), F.lit(0)).cast("long")
    narrow = materialise(hashed(docs, present).select("_id", crc.alias("text_crc32"), "_hash", "_bytes", "_old"))
    order = Window.partitionBy("_block").orderBy("_hash", "_id", "_bytes")
    return (Layout(narrow, shards).place(narrow)
            .withColumn("slot", (F.row_number().over(order) - 1 + F.col("_first")).cast("long"))
            .select(F.col("_id").alias("doc_id"), F.col("_bytes").alias("size"), "text_crc32",
                    F.col("_present").alias("old_shard"), F.col("_shard").alias("shard"), "slot"))


def _layout(docs: DataFrame, shards: int, present: str | None = None) -> Layout:
    return Layout(materialise(hashed(docs, present).drop("_doc")), shards)


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with its shard added (a column of that name is replaced), same rows."""
    docs = docs.drop("shard")
    return _layout(docs, shards).place(hashed(docs)).select("_doc.*", F.col("_shard").alias("shard"))


def rewrite_affected(docs: DataFrame, root: str, shards: int = SHARDS) -> list[int]:
    """Bring the table under ``root`` (folders ``shard=N``) to ``shards`` shards of near equal size.

    ``docs`` are the table's rows with their ``shard``, checkpointed or read from a copy. Only shards that gain or lose a
    block are written, by partition overwrite; those beyond the new count are left empty. A table
    that already fits is left alone. Returns the shards written.
    """
    spark = docs.sparkSession
    sizes = {row[0]: row[1] for row in docs.groupBy("shard").agg(F.sum(byte_size(F.col("text")))).collect()}
    fair = sum(sizes.values()) / shards
    if set(sizes) <= set(range(shards)) and all(abs(sizes.get(s, 0) - fair) <= TOLERANCE * fair for s in range(shards)):
        return []
    layout = _layout(docs, shards, "shard")
    affected = sorted({s for pair in layout.moved for s in pair})
    rows = layout.place(hashed(docs, "shard")).filter(F.col("_shard").isin(affected)).select("_doc.*", "_shard").drop("shard")
    (rows.withColumnRenamed("_shard", "shard").repartition("shard").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("shard").parquet(root))
    for emptied in set(sizes) - set(range(shards)):
        spark.createDataFrame([], docs.drop("shard").schema).write.mode("overwrite").parquet(f"{root}/shard={emptied}")
    return affected
