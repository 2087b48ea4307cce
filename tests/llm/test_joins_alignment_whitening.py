"""N-gram join, token alignment and whitening against plain Python versions, on texts and vectors made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from gasledger.llm import near_duplicates, ngram_join, token_alignment, whitening

from tests.llm.test_near_duplicates import labels, word_sets


def family(draw: random.Random, size: int, length: int, changed: float) -> list[str]:
    core = [f"w{draw.randrange(10**6)}" for _ in range(length)]
    return [" ".join(f"x{draw.randrange(10**6)}" if draw.random() < changed else w for w in core) for _ in range(size)]


def check_join(spark, texts):
    rows = [(i * 3 % 9973, text, i) for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in ngram_join.join(spark.createDataFrame(rows, "doc_id long, text string, class int").repartition(3)).collect()}
    sets = {i: word_sets(t) for i, t, _ in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    times = Counter(x for pair in links for x in pair)
    assert len(links) > 20
    assert {i: (r.n_shingles, r.component_id, r.n_links) for i, r in got.items()} == \
        {i: (len(sets[i]), low, times[i]) for i, low in labels(sets, links).items()}


def test_join_agrees_with_all_pairs(spark):
    draw = random.Random(4)
    texts = [t for _ in range(30) for t in family(draw, draw.randrange(1, 5), draw.randrange(6, 150), 0.02)]
    passage = " ".join(family(draw, 1, 60, 0))
    texts += [f"{t} {passage}" for t in texts[:20]] + texts[:5] + [None, "", " \n", "one two", "ONE  two", "a b c d e"]
    check_join(spark, texts)


def test_join_counts_all_links_of_clusters_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 20)
    monkeypatch.setattr(ngram_join, "BUCKET", 3000)
    monkeypatch.setattr(ngram_join, "SEARCH_COST", 1)
    check_join(spark, family(random.Random(6), 90, 120, 0.015) + family(random.Random(7), 30, 400, 0.01))


def test_rows_between_buckets_and_lots_do_not_grow_with_the_texts():
    texts = family(random.Random(8), 60, 100, 0.005) + family(random.Random(9), 20, 80, 0)
    buckets, lots = 12, 3
    postings = pa.Table.from_batches(ngram_join._postings(iter([pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])]), buckets))
    shared = pa.concat_tables([ngram_join.shared_ngrams(postings.filter(pc.equal(postings["bucket"], k)), lots) for k in range(buckets)])
    assert 0 < len(shared) <= buckets * lots
    found = pa.concat_tables([ngram_join.candidates_of(shared.filter(pc.equal(shared["lot"], k)), 80) for k in range(lots)])
    sets = {ngram_join.class_of(s): set(s.tolist()) for s in map(near_duplicates.shingles, texts)}
    times = Counter(x for s in sets.values() for x in s)
    several = {c: sum(times[x] > 1 for x in s) for c, s in sets.items()}
    assert {r["class"]: (r["size"], len(r["tokens"]) // 8) for r in found.to_pylist()} == \
        {c: (len(s), several[c]) for c, s in sets.items() if several[c] and 100 * several[c] >= 80 * len(s)}


def test_join_agrees_with_all_pairs_over_several_lots(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BUCKET", 900)
    monkeypatch.setattr(ngram_join, "COLLECTED", 2000)
    draw = random.Random(10)
    check_join(spark, [t for _ in range(30) for t in family(draw, draw.randrange(1, 5), draw.randrange(6, 150), 0.01)])


def test_join_of_an_empty_table_is_empty(spark):
    assert ngram_join.join(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_alignment(text, byte_tokenizer, pieces):
    """Link tokens one by one, with encoders of the libraries the files are made for."""
    letters = token_alignment._byte_letters()
    a = [(i, bytes(letters[c] for c in byte_tokenizer.id_to_token(i))) for i in byte_tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    if {b"".join(t for _, t in side) for side in (a, b)} != {(" " + text).encode()}:
        return [], [], []
    ends = [{end: i for (i, _), end in zip(side, np.cumsum([len(t) for _, t in side]), strict=True)} for side in (a, b)]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups = ["|".join(",".join(str(i) for end, i in side.items() if low < end <= high) for side in ends) for low, high in zip([0, *cuts], cuts, strict=False)]
    return a, groups, [(ends[0][c], ends[1][c]) for c in cuts]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_alignment_agrees_with_linking_tokens_one_by_one(spark, monkeypatch):
    import sentencepiece
    import tokenizers

    monkeypatch.setattr(token_alignment, "BATCH_BYTES", 3000)
    monkeypatch.setattr(token_alignment, "STRETCH", 64)
    folder = os.environ["TOKENIZER_DIR"]
    byte_tokenizer = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    draw = random.Random(2)
    alphabet = ["a", "B", "é", "ß", "字", "🎉", " ", "  ", "\n", "\t", "1", "22", "'s", "don't", "the", " of", "<|endoftext|>", "<s>", "<0x41>", " ", "\x00"]
    texts = ["".join(draw.choices(alphabet, k=draw.randrange(1, 80))) for _ in range(150)]
    texts += [None, "", " ", "a▁b", "The cat sat. " * 800, "x" * 700, "same", "same"]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    aligned = token_alignment.align(spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(3), token_alignment.Tokenizers.load()).cache()
    got = {r.doc_id: r for r in aligned.collect()}
    counted = {r.doc_id: r for r in token_alignment.add_pair_counts(aligned.drop("groups")).collect()}
    want = {i: plain_alignment(text, byte_tokenizer, pieces) if text else ([], [], []) for i, text, _ in rows}
    counts = Counter(pair for _, _, links in want.values() for pair in links)
    best: dict[int, int] = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    for i, (a, groups, links) in want.items():
        assert (got[i].n_a, got[i].n_links, got[i].groups) == (len(a), len(links), ";".join(groups))
        assert (counted[i].count_sum, counted[i].n_best) == (sum(counts[p] for p in links), sum(counts[p] == best[p[1]] for p in links))
    assert not got[len(texts) - 5].n_a and got[len(texts) - 4].n_a > 800


def whitened_plainly(vectors):
    x = np.floor(1024 * np.array(vectors, dtype=float)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:8]
    return centred @ components[:, order] / np.sqrt(values[order]), values[order] / values.sum(), [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, total, strict=True)) for row in x]


def test_whitening_agrees_with_an_eigendecomposition(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(300, 12)) * np.arange(1, 13) + 5).astype(np.float32).tolist()
    vectors[7] = vectors[3]
    odd = [None, [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [], [1.0, 2.0]]
    rows = [(i, v, i) for i, v in enumerate(vectors + odd)]
    out = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").repartition(5)).toPandas()
    assert len(out) == 300 * 8 and (out["n"] == 300).all() and out["identity_error"].nunique() == 1 and out["identity_error"][0] < 1e-9
    out = out.sort_values(["vec_id", "component"])
    want, explained, deviation = whitened_plainly(vectors)
    got = out["whitened"].to_numpy().reshape(300, 8)
    assert np.allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-9)
    assert np.allclose(out["explained"][:8], explained) and out["deviation"][::8].tolist() == deviation


@pytest.mark.parametrize(("vectors", "components"), [([], 0), ([[1.0, 2.0]] * 4, 0), ([[1.0, 2.0, 1.0], [3.0, 5.0, 3.0], [2.0, 0.0, 2.0], [9.0, 1.0, 9.0]], 2)])
def test_whitening_leaves_out_directions_without_variance(spark, vectors, components):
    out = whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).toPandas()
    assert len(out) == len(vectors) * components
    if components:
        assert out["identity_error"][0] < 1e-6 and abs(out["explained"][:components].sum() - 1) < 1e-9
