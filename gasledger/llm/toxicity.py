"""Toxic documents by a support vector machine over a subsequence string kernel.

Two words are alike as far as they share subsequences of three letters, gaps allowed but
discounted, so ``idiot`` still meets ``id-i0ot``. A Nyström map turns the kernel into coordinates: similarities
to landmark words. Labels are of documents, yet a few words make one toxic. Training thus starts
with the words that tell toxic sentences from clean ones and then alternates: fit the machine, take
each toxic document's highest-scoring word as its witness and the clean sentences' highest-scoring
words as counterexamples, and fit again. A document scores as its highest-scoring word does.

The kernel is a sum over letter triples, so the fitted machine folds into one weight for each triple,
and scoring a word means adding up a few dozen table entries.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gasledger.llm.near_duplicates import shingles, sketch

#: Labelled documents of each kind used for training, at most; chosen by hash of the id.
MAX_TOXIC = 1_500
MAX_CLEAN = 4_500
LANDMARKS = 400
#: Letters from the first to the last of a subsequence, at most, and the discount for each letter of that span.
SPAN = 6
DECAY = 0.7
#: Longer words are scored in overlapping pieces, so an insult inside a long word isn't diluted.
PIECE = 14
LETTERS = 29  # a to z, a word's begin and end, and 0 for none
TRIPLES = LETTERS**3
SHAPES = [(i, j) for i in range(1, SPAN - 1) for j in range(1, SPAN - i)]
_LOOKALIKE = {ord(a): b for a, b in zip("013457@", "oieasta", strict=True)}


class _Fold(dict):
    """Letters to a-z without accents, look-alike digits to letters, white space to a space, all else to nothing."""

    def __missing__(self, code: int) -> str | None:
        char = chr(code)
        base = unicodedata.normalize("NFKD", char)[0].lower()
        if char.isspace():
            value = " "
        elif "a" <= base <= "z":
            value = base
        else:
            value = _LOOKALIKE.get(code) or (chr(97 + code % 26) if char.isalpha() else None)
        self[code] = value
        return value


_FOLD = _Fold()


def words_in(text: str | None) -> set[str]:
    """The text's distinct words as plain letters. Letters written one by one (``i d i o t``) are joined."""
    words = (text or "").translate(_FOLD).split()
    found = set(words)
    if sum(len(w) == 1 for w in found) > 2:
        run: list[str] = []
        for w in [*words, "  "]:
            if len(w) == 1:
                run.append(w)
            else:
                if len(run) > 3:
                    found.add("".join(run))
                run = []
    return {w for w in found if len(w) > 2}


def pieces(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters (0 to 28) of each piece, padded, and the word each piece is of."""
    parts, owner = [], []
    for i, w in enumerate(words):
        w = "{" + w + "|"  # the characters after z
        for k in range(0, max(1, len(w) - PIECE // 2), PIECE // 2) if len(w) > PIECE else (0,):
            parts.append(w[k : k + PIECE])
            owner.append(i)
    raw = np.array(parts, dtype=f"S{PIECE}")
    codes = raw.view(np.uint8).reshape(len(parts), PIECE).astype(np.int32) - 96
    return np.maximum(codes, 0), np.array(owner, dtype=np.int64)


def first_pieces(words: list[str]) -> np.ndarray:
    codes, owner = pieces(words)
    return codes[np.unique(owner, return_index=True)[1]]


def triples(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Number and weight of each gapped triple; triples that reach beyond the word have number 0."""
    for i, j in SHAPES:
        for at in range(PIECE - i - j):
            a, b, c = codes[:, at], codes[:, at + i], codes[:, at + i + j]
            yield np.where(c > 0, (a * LETTERS + b) * LETTERS + c, 0), DECAY ** (i + j)


def lengths(codes: np.ndarray) -> np.ndarray:
    """Norm of each word's subsequences."""
    total = np.zeros(len(codes))
    for number, weight in triples(codes):
        total += weight * weight * (number > 0)
    return np.sqrt(np.maximum(total, 1e-12))


def look_up(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sum of ``table`` (one row or number a triple) over each word's triples, by the word's norm."""
    total = np.zeros((len(codes), *table.shape[1:]), dtype=np.float32)
    for number, weight in triples(codes):
        total += np.float32(weight) * table[number]
    norm = lengths(codes)
    return total / norm.reshape(-1, *[1] * (table.ndim - 1))


def fit_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 100.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss by Newton steps; the last weight is the offset."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(float)
    w = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        return w @ w / 2 + cost * weight @ np.maximum(0, 1 - y * (x @ w)) ** 2

    now = loss(w)
    for _ in range(40):
        margin = 1 - y * (x @ w)
        on = margin > 0
        weighted = x[on] * (2 * cost * weight[on])[:, None]
        step = np.linalg.solve(np.eye(len(w)) + weighted.T @ x[on], w - weighted.T @ (y[on] * margin[on]))
        size = 1.0
        while (then := loss(w - size * step)) > now and size > 1e-4:
            size /= 2
        w = w - size * step
        if now - then < 1e-5 * now:
            break
        now = then
    return w


def nystrom_map(marks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Triple weights of each landmark word, and the map from similarities with them to coordinates."""
    codes = first_pieces(marks)
    landmarks, norm = np.zeros((TRIPLES, len(codes)), dtype=np.float32), lengths(codes)
    for number, weight in triples(codes):
        np.add.at(landmarks, (number, np.arange(len(codes))), weight / norm)
    landmarks[0] = 0
    values, vectors = np.linalg.eigh(look_up(codes, landmarks).astype(float))
    some = values > 1e-4 * values.max()
    return landmarks, vectors[:, some] / np.sqrt(values[some])


@dataclass
class Machine:
    """One weight for each triple, an offset, and the logistic scale from a document's best word to its score."""

    table: np.ndarray
    offset: float
    slope: float = 4.0
    shift: float = 0.0

    def margins(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.zeros(0)
        codes, owner = pieces(words)
        best = np.full(len(words), -np.inf)
        np.maximum.at(best, owner, look_up(codes, self.table) + self.offset)
        return best

    def score(self, best: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * (best - self.shift), -30, 30))))


def without_copies(texts: list[str]) -> list[int]:
    """Places of the texts that aren't near copies of earlier ones; copies would lend weight to chance words."""
    seen: set[tuple[int, int]] = set()
    kept = []
    for i, text in enumerate(texts):
        if len(found := shingles(text)):
            tokens = list(enumerate(sketch(found)[:16].tolist()))
            if sum(t in seen for t in tokens) < 6:
                kept.append(i)
            seen.update(tokens)
    return kept


def learn(texts: list[str], toxic: np.ndarray, rounds: int = 3) -> Machine | None:
    """Train on labelled texts; None if they don't hold both kinds or no word tells them apart."""
    if not toxic.any() or toxic.all():
        return None
    new = without_copies(texts)
    texts, toxic = [texts[i] for i in new], np.asarray(toxic)[new]
    if not toxic.any() or toxic.all():
        return None
    bags = [words_in(t) for t in texts]
    bad, good = Counter(), Counter()
    for words, label in zip(bags, toxic, strict=True):
        (bad if label else good).update(words)
    share = toxic.mean()
    # Words in toxic documents far more often than chance has it.
    excess = {w: (a - (n := a + good[w]) * share) / np.sqrt(n * share * (1 - share)) for w, a in bad.items()}
    witnesses = {w for w, z in excess.items() if z > 4.5 and bad[w] > 2 and good[w] <= 0.1 * bad[w]}
    if not witnesses:
        return None
    common = [w for w, _ in sorted(good.items(), key=lambda kv: (-kv[1], kv[0]))]
    plain = common[:2000] + common[2000 :: max(1, len(common) // 2000)]
    labelled, known = np.array(toxic, dtype=bool), sorted(set().union(*bags))
    hard: list[str] = []
    for _ in range(rounds):
        marks = sorted(witnesses, key=lambda w: (-bad[w], w))[: LANDMARKS // 3]
        marks += hard[: LANDMARKS // 2]
        marks += [w for w in common[: 20 * LANDMARKS : 20] if w not in marks][: LANDMARKS - len(marks)]
        landmarks, nystrom = nystrom_map(marks)
        yes, no = sorted(witnesses), sorted({*plain, *hard} - witnesses)
        x = look_up(first_pieces(yes + no), landmarks) @ nystrom
        y = np.array([1.0] * len(yes) + [-1.0] * len(no))
        w = fit_machine(x, y, np.where(y > 0, max(1.0, len(no) / len(yes) / 4), 1.0))
        machine = Machine((landmarks @ (nystrom @ w[:-1])).astype(np.float32), float(w[-1]))
        values = machine.margins(known)
        margin = dict(zip(known, values.tolist(), strict=True))
        top = [max(((margin[w], w) for w in words), default=(-9.0, "")) for words in bags]
        # A toxic document without a witness names its best word as one, if several documents do.
        named = Counter(w for (m, w), words, label in zip(top, bags, labelled, strict=True)
                        if label and m > 0 and not good[w] and not words & witnesses)
        witnesses |= {w for w, n in named.items() if n > 2}
        # The clean documents' highest-scoring words so far are the counterexamples.
        above = [known[i] for i in np.argsort(-values, kind="stable")[:4000] if values[i] > -0.9]
        hard = list(dict.fromkeys([w for w in above if good[w]] + hard))[:6000]
    best = np.array([m for m, _ in top])
    # The threshold that errs least on the training documents, halfway between its neighbours.
    order = np.argsort(best, kind="stable")
    errors = np.concatenate(([0], np.cumsum(labelled[order]))) + (~labelled).sum() - np.concatenate(([0], np.cumsum(~labelled[order])))
    edges = np.concatenate(([best[order[0]] - 1], best[order], [best[order[-1]] + 1]))
    cuts = np.flatnonzero(errors == errors.min())
    machine.shift = float((edges[cuts[0]] + edges[cuts[-1] + 1]) / 2)
    return machine


def _scorer(machine: Machine):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            values = []
            for start in range(0, batch.num_rows, 500):  # few texts at a time: their words are held in memory
                bags = [words_in(t.as_py()) for t in batch.column(batch.num_columns - 1)[start : start + 500]]
                if len(known) > 1_000_000:
                    known.clear()
                new = list(set().union(*bags).difference(known))
                for i in range(0, len(new), 20_000):
                    known.update(zip(new[i : i + 20_000], machine.margins(new[i : i + 20_000]).tolist(), strict=True))
                values += [machine.score(max(map(known.__getitem__, words), default=-9.0)) for words in bags]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values, pa.float64())], names=[*batch.schema.names[:-1], "score"])

    return score


def fit(docs: DataFrame, labels: DataFrame) -> Machine | None:
    """Train on documents (doc_id, text) with a label (doc_id, toxic)."""
    known = labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", "text").dropna()
    chosen = [known.filter(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for kind, n in (("toxic = 1", MAX_TOXIC), ("toxic = 0", MAX_CLEAN))]
    sample = rows.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "toxic").collect()
    sample.sort(key=lambda r: (r[0], r[1]))
    return learn([r[1] for r in sample], np.array([r[2] == 1 for r in sample], dtype=bool))


def score(docs: DataFrame, machine: Machine | None) -> DataFrame:
    """``doc_id`` and score (0 to 1) of each whole text. Without a machine, and for texts without words, it is near 0."""
    if machine is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    return docs.select("doc_id", "text").mapInArrow(_scorer(machine), f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
