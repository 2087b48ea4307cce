"""Find benchmark passages in documents with a positional inverted index, in DataFrame operations only.

A benchmark item is split into windows of WINDOW consecutive words. The terms of each window are
ranked by how often the corpus has them, and positions are indexed for the RAREST rarest only: when two
words of a window are replaced, two of these four are still there. The index keeps one row for each document, with
the places of all indexed terms in order. Places of two terms of a window that stand as far apart as in the
window are looked up; the few that match are compared word by word. A place where all words stand in line is an exact match,
one where they stand close together, with words put in or left out between, a proximity match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from gasledger.llm.texts import NOT_WORD, ascii_lower, row_key
from gasledger.operators.joins import broadcast_bounded
from gasledger.session import materialise

WINDOW = 10
RAREST = 4
#: Words that may come between two of the rarest terms, or be missing there, in a proximity match.
SLACK = 1
#: Share of a window's words that a proximity match must have.
NEAR_SHARE = 0.8
MAX_BROADCAST_TERMS = 1_000_000
#: Length of the table that tells indexed words from others; a power of 2.
SLOTS = 2**16


def split_words(text: Column) -> Column:
    """Words with an empty string before or after them where the text begins or ends with other characters."""
    return F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD)


def windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """window (a number), words and item_ids for each distinct run of words of ``items`` (item_id, text)."""
    words = items.select("item_id", F.array_remove(split_words(F.col("text")), "").alias("all")).filter("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    return (words.select("item_id", "all", F.explode(starts).alias("at"))
            .groupBy(F.slice("all", F.col("at"), size).alias("words")).agg(F.collect_set("item_id").alias("item_ids"))
            .withColumn("window", F.monotonically_increasing_id()))


def number(term: Column) -> Column:
    """31 bits for a term. Terms that share a number only add places to look at."""
    return F.pmod(F.xxhash64(term), F.lit(2**31))


def number_of(posting: Column) -> Column:
    return posting.bitwiseAND(F.lit(2**31 - 1))


def among(terms: DataFrame) -> Callable[[Column], Column]:
    """A quick test whether a number can be one of ``terms`` (term): a byte for each value of its last bits says so."""
    flags = bytearray(SLOTS)
    for row in terms.select((number(F.col("term")) % SLOTS).cast("int").alias("slot")).distinct().collect():
        flags[row["slot"]] = 1
    return lambda value: F.substring(F.lit(flags), value.bitwiseAND(F.lit(SLOTS - 1)).cast("int") + 1, F.lit(1)) == F.lit(b"\x01")


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """doc_id, _key, n_words and postings for each of ``docs`` (doc_id, text).

    A posting is the place of a word (from 0) times 2**32, plus the word's number. Postings are in order of place
    and cover ``terms`` and a few other words.
    """
    split = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("_key"), split_words(F.col("text")).alias("_words"))
    lead, last = (F.get("_words", F.lit(0)) == "").cast("int"), (F.element_at("_words", -1) == "").cast("int")
    postings = F.transform("_words", lambda word, at: F.shiftleft((at - F.col("_lead")).cast("long"), 32) + number(word))
    known = among(terms)
    return split.withColumn("_lead", lead).select("doc_id", "_key", F.greatest(F.size("_words") - lead - last, F.lit(0)).cast("long").alias("n_words"),
                                                  F.filter(postings, known).alias("postings"))


def find(docs: DataFrame, items: DataFrame, size: int = WINDOW, slack: int = SLACK) -> tuple[DataFrame, DataFrame]:
    """Documents (doc_id, text) with their word counts, and what each holds of ``items``.

    The first table has doc_id, _key, n_words for each row of ``docs``; the second, one row for each
    _key with a match: n_hit (words inside exact matches), item_ids and near_ids (items with exact
    and with other proximity matches). An item of fewer than ``size`` words is one window. NULL and
    empty texts have no words and match nothing; equal rows share a _key.
    """
    runs = materialise(windows(items, size))
    words = runs.select("window", F.posexplode("words").alias("offset", "term"))
    vocabulary = materialise(words.select("term").distinct())
    index = materialise(positional_index(docs, vocabulary))
    counts = index.select(F.explode("postings").alias("_one")).select(number_of(F.col("_one")).alias("number")).groupBy("number").count()
    counts = vocabulary.withColumn("number", number(F.col("term"))).join(counts, "number").select("term", "count")
    rank = F.row_number().over(Window.partitionBy("window").orderBy(F.coalesce("count", F.lit(0)), "term", "offset"))
    rarest = (words.join(counts, "term", "left").withColumn("_rank", rank).filter(F.col("_rank") <= RAREST).groupBy("window")
              .agg(F.array_sort(F.collect_list(F.struct("_rank", "term", "offset"))).alias("_terms")))
    # Of two terms, the one that comes first leads. A window of one word is looked up by that word alone.
    lead = rarest.select("window", "_terms", F.explode("_terms").alias("_one"))
    partners = F.filter("_terms", lambda t: (t["offset"] > F.col("_one.offset")) | (F.size("_terms") == 1))
    # Windows that overlap share most of their pairs of terms; each pair is looked up once.
    pairs = materialise(lead.select("window", "_one", F.explode(partners).alias("_next"))
                        .groupBy(number(F.col("_one.term")).alias("one_id"), number(F.col("_next.term")).alias("next_id"), (F.col("_next.offset") - F.col("_one.offset")).alias("gap"))
                        .agg(F.collect_list(F.struct("window", F.col("_one.offset").alias("offset"))).alias("uses")))
    rare = among(rarest.select(F.explode("_terms.term").alias("term")))
    near_by = (index.select("_key", F.filter("postings", rare).alias("postings")).select("_key", "postings", F.posexplode("postings").alias("_at", "_one"))
               .select("_key", "_one", F.explode(F.slice("postings", F.col("_at") + 1, size + slack)).alias("_next"))
               .select("_key", F.shiftright("_one", 32).alias("_at"), number_of(F.col("_one")).alias("one_id"), number_of(F.col("_next")).alias("next_id"),
                       (F.shiftright("_next", 32) - F.shiftright("_one", 32)).alias("_gap"))
               .filter(F.col("_gap") < size + slack))
    both = (near_by.join(broadcast_bounded(pairs, MAX_BROADCAST_TERMS), ["one_id", "next_id"]).filter(F.abs(F.col("_gap") - F.col("gap")) <= slack)
            .select("_key", "_at", F.explode("uses").alias("_use"))
            .select("_key", F.col("_use.window").alias("window"), (F.col("_at") - F.col("_use.offset")).cast("int").alias("start")).distinct()
            .join(broadcast_bounded(runs, MAX_BROADCAST_TERMS), "window")
            .groupBy("_key").agg(F.collect_set(F.struct("start", "words", "item_ids")).alias("_places")))
    both = materialise(both)
    some = (docs.select(row_key(F.col("doc_id"), F.col("text")).alias("_key"), "text")
            .join(broadcast_bounded(both.select("_key"), MAX_BROADCAST_TERMS), "_key", "left_semi").dropDuplicates(["_key"])
            .select("_key", F.array_remove(split_words(F.col("text")), "").alias("_all")).join(both, "_key"))

    def there(p: Column, wider: int = 0) -> Column:
        low = F.greatest(p["start"] - wider, F.lit(0))
        return F.slice("_all", low + 1, F.greatest(p["start"] + F.size(p["words"]) + wider - low, F.lit(0)))

    exact = F.filter("_places", lambda p: (p["start"] >= 0) & (there(p) == p["words"]))
    near = F.filter("_places", lambda p: F.size(F.array_intersect(there(p, slack), p["words"]))
                    >= NEAR_SHARE * F.size(F.array_distinct(p["words"])))
    spans = F.array_sort(F.transform("_exact", lambda p: F.struct(p["start"].alias("a"), (p["start"] + F.size(p["words"])).alias("b"))))
    covered = F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")), lambda acc, s: F.struct(
        (acc["n"] + F.greatest(s["b"] - F.greatest(s["a"], acc["to"]), F.lit(0))).alias("n"), F.greatest(acc["to"], s["b"]).alias("to")))
    items_of = lambda places: F.array_distinct(F.flatten(F.transform(places, lambda p: p["item_ids"])))
    found = (some.withColumns({"_exact": exact, "_near": near})
             .select("_key", covered["n"].cast("long").alias("n_hit"), items_of("_exact").alias("item_ids"),
                     F.array_except(items_of("_near"), items_of("_exact")).alias("near_ids")))
    return index.select("doc_id", "_key", "n_words"), found
