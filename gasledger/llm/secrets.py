"""Find secrets with regular expressions behind a trigram index, in DataFrame operations only.

From each rule's expression follow the trigrams that every match must contain, as a conjunction
of alternatives. An inverted index of these trigrams gives the documents each rule can match;
only those are searched with the expression. Rules without mandatory trigrams search all documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_tree

from pyspark.sql import Column, DataFrame, functions as F

from gasledger.llm.texts import row_key
from gasledger.operators.joins import broadcast_bounded
from gasledger.session import materialise

MAX_BROADCAST_CANDIDATES = 1_000_000


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``shortest`` characters are secrets."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


#: In the order in which spans with the same start are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),  # the same runs as those of [0-9a-f]+ with 16 characters or more
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings; every match contains one string of each set."""
    found: list[set[str]] = []

    def read(items, runs: set[str]) -> set[str]:
        """Extend each of ``runs`` by what must follow; an open end closes them and starts anew."""
        for op, value in items:
            name = str(op)
            if name == "LITERAL":
                more = {chr(value).lower()}
            elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value) and len(value) <= 8:
                more = {chr(c).lower() for _, c in value}
            elif name == "SUBPATTERN":
                runs = read(value[3], runs)
                continue
            elif name == "BRANCH" and all(str(o) == "LITERAL" or str(o) == "MAX_REPEAT" and v[:2] == (0, 1) for b in value[1] for o, v in b):
                more = {s for branch in value[1] for s in read(branch, {""})}
            elif name == "MAX_REPEAT" and value[:2] == (0, 1) and all(str(o) == "LITERAL" for o, _ in value[2]):
                more = {"", *read(value[2], {""})}
            else:
                found.append(runs)
                runs = {""}
                continue
            runs = {a + b for a in runs for b in more}
        return runs

    found.append(read(regex_tree.parse(pattern), {""}))
    return [s for s in found if min(map(len, s)) >= 3]


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """AND over OR over AND of trigrams that a text matching ``pattern`` contains, in lower case."""
    return [[{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted(strings)] for strings in mandatory_strings(pattern)]


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """_key and _kinds: the rules with mandatory trigrams that each document can match."""
    query = [(rule.kind, len(clauses), c, a, t, len(alternative)) for rule in rules for clauses in [trigram_query(rule.pattern)]
             for c, clause in enumerate(clauses) for a, alternative in enumerate(clause) for t in sorted(alternative)]
    terms = docs.sparkSession.createDataFrame(query, "kind string, clauses int, clause int, choice int, term string, terms int")
    # lower() may turn a few other letters into ASCII ones, which adds candidates and loses none.
    lower = docs.select("_key", F.lower("text").alias("_lower"))
    index = lower.select("_key", F.explode(F.array_compact(F.array(
        *[F.when(F.contains("_lower", F.lit(t)), F.lit(t)) for t in sorted({q[4] for q in query})]))).alias("term"))
    return (index.join(F.broadcast(terms), "term")
            .groupBy("_key", "kind", "clauses", "clause", "choice", "terms").agg(F.count_distinct("term").alias("n"))
            .filter("n = terms").groupBy("_key", "kind", "clauses").agg(F.count_distinct("clause").alias("n"))
            .filter("n = clauses").groupBy("_key").agg(F.collect_set("kind").alias("_kinds")))


def _spans(rule: Rule, order: int, matches: Column, values: Column, between: Column) -> Column:
    """Places of the matches, from the texts between them."""
    zipped = F.zip_with(F.slice(between, 1, F.size(matches)), F.arrays_zip(matches.alias("m"), values.alias("v")),
                        lambda gap, x: F.struct(F.length(gap).alias("gap"), F.length(x["m"]).alias("n"), F.length(x["v"]).alias("v")))
    none = F.array().cast("array<struct<start:int,rank:int,stop:int,kind:string>>")
    walked = F.aggregate(zipped, F.struct(F.lit(0).alias("at"), none.alias("out")), lambda acc, x: F.struct(
        (acc["at"] + x["gap"] + x["n"]).alias("at"),
        F.when(x["v"] >= rule.shortest, F.concat(acc["out"], F.array(F.struct(
            (acc["at"] + x["gap"]).alias("start"), F.lit(order).alias("rank"), (acc["at"] + x["gap"] + x["n"]).alias("stop"),
            F.lit(rule.kind).alias("kind"))))).otherwise(acc["out"]).alias("out")))
    return F.when(F.size(matches) > 0, walked["out"]).otherwise(none)


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of each document (doc_id, text): start, rank, stop, kind, by start and rule.

    Places are code points, ends exclusive; matches of one rule don't overlap. NULL and empty
    texts have no spans, repeated rows stay, other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), row_key(F.col("doc_id"), text).alias("_key"))
    indexed = [rule.kind for rule in rules if trigram_query(rule.pattern)]
    found = docs
    if indexed:
        some = broadcast_bounded(materialise(candidates(docs, rules)), MAX_BROADCAST_CANDIDATES)
        found = docs.join(some, "_key", "left")
    none = F.array().cast("array<string>")
    searched = {rule.kind: F.array_contains("_kinds", rule.kind) if rule.kind in indexed else F.lit(True) for rule in rules}
    found = found.withColumns({f"_m_{r.kind}": F.when(searched[r.kind], F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)))
                               .otherwise(none) for r in rules})
    some = {r.kind: F.size(f"_m_{r.kind}") > 0 for r in rules}
    found = found.withColumns({f"_b_{r.kind}": F.when(some[r.kind], F.split("text", r.pattern)).otherwise(none) for r in rules})
    spans = [_spans(r, i, F.col(f"_m_{r.kind}"), F.when(some[r.kind], F.regexp_extract_all("text", F.lit(r.pattern), F.lit(r.group)))
                    .otherwise(none) if r.group else F.col(f"_m_{r.kind}"), F.col(f"_b_{r.kind}")) for i, r in enumerate(rules)]
    return found.select("doc_id", F.array_sort(reduce(F.concat, spans)).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
