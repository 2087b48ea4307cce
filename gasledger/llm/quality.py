"""Quality rules learned as a decision list and applied as one Spark expression.

Sequential covering: a rule is a conjunction of thresholds on text statistics. It is grown on
two thirds of the labelled documents, one condition at a time, for the best information gain
on low-quality documents, then pruned on the last third. What it covers is taken out, and the
next rule is grown, until no rule is precise enough. The list is readable, for example
``symbols > 0.11 AND distinct > 0.4 -> reject``, and becomes an ordered CASE expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from gasledger.llm.statistics import STATISTICS, add_statistics
from gasledger.llm.texts import sample_by_hash

#: Share or mean of each statistic; the learned conditions compare these.
FEATURES = {
    "words": "cast(n_words as double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_neighbours": "n_repeat_neighbours / greatest(n_words, 1)",
    "upper_case": "n_upper / greatest(word_chars, 1)",
    "distinct": "n_distinct / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}
#: Labelled documents the list is learned from, at most; the choice is by hash of the id.
MAX_TRAINING_ROWS = 20_000
MAX_RULES = 12
MIN_PRECISION = 0.9


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


def _holds(x: np.ndarray, rule: list[tuple[int, bool, float]]) -> np.ndarray:
    found = np.ones(len(x), dtype=bool)
    for f, above, t in rule:
        found &= (x[:, f] > t) if above else (x[:, f] <= t)
    return found


def _grow(x: np.ndarray, bad: np.ndarray) -> list[tuple[int, bool, float]]:
    """Add the condition of most gain (in bits, for the bad rows it keeps) until only bad rows are left."""
    rule: list[tuple[int, bool, float]] = []
    inside = np.ones(len(x), dtype=bool)
    while len(rule) < 4 and (~bad & inside).any():
        p, n = (bad & inside).sum(), (~bad & inside).sum()
        before, best = np.log2(p / (p + n)) if p else 0.0, (1e-9, None)
        for f in range(x.shape[1]):
            values = x[inside, f]
            order = np.argsort(values, kind="stable")
            v, low_p = values[order], np.cumsum(bad[inside][order])
            cuts = np.flatnonzero(v[1:] > v[:-1])
            if not len(cuts):
                continue
            for above in (False, True):
                kept_p = p - low_p[cuts] if above else low_p[cuts]
                kept = len(v) - cuts - 1 if above else cuts + 1
                gain = kept_p * (np.log2(np.maximum(kept_p, 1e-9) / kept) - before)
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (gain[k], (f, above, float((v[cuts[k]] + v[cuts[k] + 1]) / 2)))
        if best[1] is None:
            break
        rule.append(best[1])
        inside = _holds(x, rule)
    return rule


def learn(x: np.ndarray, bad: np.ndarray, names: list[str], max_rules: int = MAX_RULES,
          min_precision: float = MIN_PRECISION) -> list[list[Condition]]:
    """Ordered rules for rejecting; a rule must be precise on rows it wasn't grown on."""
    rules, prune = [], np.arange(len(x)) % 3 == 2
    left = np.ones(len(x), dtype=bool)
    while len(rules) < max_rules and (bad & left & ~prune).sum() >= 3:
        rule = _grow(x[left & ~prune], bad[left & ~prune])
        if not rule:
            break

        def worth(r: list) -> float:
            held = _holds(x, r) & left & prune
            p, n = (held & bad).sum(), (held & ~bad).sum()
            return (p - n) / (p + n) if p + n else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        held = _holds(x, rule) & left
        if not held.any() or bad[held].mean() < min_precision or worth(rule) < 2 * min_precision - 1:
            break
        rules.append([Condition(names[f], above, t) for f, above, t in rule])
        left &= ~held
    return rules


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each whole text; NULL and empty texts have no words."""
    return docs.select("doc_id", "text").mapInArrow(add_statistics, f"doc_id {dict(docs.dtypes)['doc_id']}, {STATISTICS}")


def fit(measured: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> list[list[Condition]]:
    """Learn the list from measured documents with a label (doc_id, quality: 1 good, 0 bad)."""
    known = labels.select("doc_id", "quality").dropna().dropDuplicates(["doc_id"])
    rows = (sample_by_hash(measured.join(known, "doc_id"), "doc_id", max_rows)
            .select("quality", *[F.expr(e).cast("double") for e in FEATURES.values()]).collect())
    data = np.array([tuple(r) for r in rows], dtype=float).reshape(-1, 1 + len(FEATURES))
    return learn(data[:, 1:], data[:, 0] == 0, list(FEATURES))


def rejected(rules: list[list[Condition]]) -> Column:
    """The list as an ordered CASE: the first rule that fits rejects, else the document stays."""
    found = F.when(F.lit(False), F.lit(True))
    for rule in rules:
        fits = rule[0].column()
        for condition in rule[1:]:
            fits = fits & condition.column()
        found = found.when(fits, F.lit(True))
    return found.otherwise(F.lit(False))


def base_failed() -> Column:
    """Fixed limits: under 50 words, or over half of the words in repeated three-word windows."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
