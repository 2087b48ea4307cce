"""Align the tokens that two tokenizers make of the same text, in lockstep over whole batches.

Both tokenizers cut the same bytes, so a token of one and a token of the other are linked where they end
at the same byte. Such places cut a text into the smallest groups of tokens that cover equal bytes.
All texts of a batch are merged at once: one state vector holds the next token of either side for every
text, each step compares all of them, emits the links found and moves on the side that ended first. Texts
that are done leave the vector; long texts take several places in it, so that none keeps a batch waiting.

A pair of linked token ids always has one token's bytes at the end of the other's. The table of pair counts is
thus bounded by the length of both vocabularies (some 500,000 pairs), whatever the size of the corpus.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: How byte-level BPE files split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts that are merged at once have so many bytes, or are a single one.
BATCH_BYTES = 2_000_000
#: Bytes of a text that one place of the state vector merges.
STRETCH = 1024
ALIGNED = "n_a long, n_b long, n_links long, groups string, pairs binary, times binary"
SEPARATORS = (",", "|", ";")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level BPE files write for each byte: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@dataclass(frozen=True)
class Tokenizers:
    """Contents of a byte-level BPE file (JSON) and of a sentencepiece model, to travel with tasks."""

    byte_bpe: bytes
    piece_model: bytes

    @classmethod
    def load(cls, byte_bpe: str = "byte_bpe_50k.json", piece_model: str = "piece_bpe_32k.model", folder: str | None = None) -> Tokenizers:
        """Read both files from ``folder``, by default the one that TOKENIZER_DIR names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        contents = []
        for name in (byte_bpe, piece_model):
            with open(os.path.join(folder, name), "rb") as file:
                contents.append(file.read())
        return cls(*contents)


class Vocabulary:
    """Encoder of one side with the bytes of all its tokens."""

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], tokens: dict[int, bytes]):
        self.encode = encode
        listed = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.array([len(token) for token in listed], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(listed), dtype=np.uint8)
        #: Each id as text, followed by each of SEPARATORS in turn.
        self.texts = np.array([f"{i}{sep}" for sep in SEPARATORS for i in range(len(listed))], dtype=object)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens in line."""
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.bytes[np.repeat(shift, lengths) + np.arange(lengths.sum())]


def byte_level(content: bytes) -> Vocabulary:
    """Encoder for a byte-level BPE file. Its merges must be numbered in order, which makes ids usable as ranks.

    Special tokens are left out, so their strings in a text are ordinary text. A space precedes each text.
    """
    import tiktoken

    data = json.loads(content)
    vocab, letters = data["model"]["vocab"], _byte_letters()
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in data["model"]["merges"])
    merged = [vocab["".join(pair)] for pair in pairs]
    if merged != sorted(merged):
        raise ValueError("the tokens of this file aren't numbered in the order of its merges")
    special = {token["content"] for token in data.get("added_tokens", [])}
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in special}
    coder = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(lambda texts: [coder.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64) for text in texts],
                      {i: token for token, i in ranks.items()})


def pieces(content: bytes) -> Vocabulary:
    """Encoder for a sentencepiece model, which puts a space before each text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    tokens = {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        tokens[i] = bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
    return Vocabulary(lambda texts: [np.array(ids, dtype=np.int64) for ids in model.encode(texts, num_threads=1)], tokens)


def merge_ends(ends_a: np.ndarray, ends_b: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (in ``ends_a``, in ``ends_b``) of equal values of two rising lists, in order.

    ``cuts`` are rising values, the first below all others: the stretches between them are merged side by side.
    """
    a, b = np.searchsorted(ends_a, cuts, side="right"), np.searchsorted(ends_b, cuts, side="right")
    state = np.array([a, b, [*a[1:], len(ends_a)], [*b[1:], len(ends_b)]], dtype=np.int64)
    found = [np.zeros((2, 0), dtype=np.int64)]
    while True:
        going = (state[0] < state[2]) & (state[1] < state[3])
        if not going.all():
            state = state[:, going]
        if not state.shape[1]:
            break
        x, y = ends_a[state[0]], ends_b[state[1]]
        found.append(state[:2, x == y])
        state[0] += x <= y
        state[1] += y <= x
    links = np.concatenate(found, axis=1)
    links = links[:, np.argsort(links[0], kind="stable")]
    return links[0], links[1]


def align_texts(texts: list[str | None], a: Vocabulary, b: Vocabulary) -> list[tuple]:
    """The values of ALIGNED for each text; one whose tokens don't give back its bytes has no tokens."""
    nothing = (0, 0, 0, "", b"", b"")
    out: list[tuple] = [nothing] * len(texts)
    some = [i for i, text in enumerate(texts) if text]
    plain = [texts[i] for i in some]
    kept = []
    for i, x, y in zip(some, a.encode(plain), b.encode(plain), strict=True):
        raw = np.frombuffer(b" " + texts[i].encode(), dtype=np.uint8)
        if np.array_equal(a.joined(x), raw) and np.array_equal(b.joined(y), raw):
            kept.append((i, x, y))
    if not kept:
        return out
    all_a, all_b = (np.concatenate([row[side] for row in kept]) for side in (1, 2))
    to_a, to_b = (np.cumsum([len(row[side]) for row in kept]) for side in (1, 2))
    ends_a, ends_b = np.cumsum(a.lengths[all_a]), np.cumsum(b.lengths[all_b])
    stops = ends_a[to_a - 1]
    cuts = np.concatenate([np.arange(start, stop, STRETCH) for start, stop in zip([0, *stops[:-1]], stops, strict=True)])
    link_a, link_b = merge_ends(ends_a, ends_b, cuts)

    # In the list of groups, a group's A ids come before its B ids.
    last_a, last_b = np.zeros(len(all_a), dtype=np.int64), np.zeros(len(all_b), dtype=np.int64)
    last_a[link_a], last_b[link_b] = 1, 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    listed = np.empty(len(all_a) + len(all_b), dtype=object)
    listed[np.arange(len(all_a)) + np.concatenate(([0], link_b + 1))[group_a]] = a.texts[all_a + len(a.lengths) * last_a]
    listed[np.arange(len(all_b)) + link_a[group_b] + 1] = b.texts[all_b + len(b.lengths) * 2 * last_b]

    pairs = (all_a[link_a] << 32) | all_b[link_b]
    to_link = np.searchsorted(link_a, to_a)
    from_a = from_b = from_link = 0
    for (i, _, _), end_a, end_b, end_link in zip(kept, to_a.tolist(), to_b.tolist(), to_link.tolist(), strict=True):
        own, times = np.unique(pairs[from_link:end_link], return_counts=True)
        groups = "".join(listed[from_a + from_b : end_a + end_b].tolist())[:-1]
        out[i] = (end_a - from_a, end_b - from_b, end_link - from_link, groups, own.tobytes(), times.astype(np.int32).tobytes())
        from_a, from_b, from_link = end_a, end_b, end_link
    return out


def _aligner(tokenizers: Tokenizers) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level(tokenizers.byte_bpe), pieces(tokenizers.piece_model)
        types = [pa.int64()] * 3 + [pa.string()] + [pa.binary()] * 2
        names = [column.split()[0] for column in ALIGNED.split(", ")]
        for batch in batches:
            sizes = np.array([len(text.as_buffer() or b"") if text.is_valid else 0 for text in batch.column(1)], dtype=np.int64)
            portion, start = (np.cumsum(sizes) - sizes) // BATCH_BYTES, 0
            while start < batch.num_rows:
                stop = int(np.searchsorted(portion, portion[start], side="right"))
                part = batch.slice(start, stop - start)
                found = zip(*align_texts(part.column(1).to_pylist(), a, b), strict=True)
                columns = [pa.array(values, kind) for values, kind in zip(found, types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", *names])
                start = stop

    return run


def align(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Groups of aligned tokens for each document (doc_id, text), A being the byte-level tokenizer and B the other.

    Returns doc_id, n_a and n_b (tokens), n_links, groups (``a1,a2|b1;a3|b2,b3``: ids in order) and, for
    :func:`add_pair_counts`, pairs and times (the linked id pairs and how often each occurs). NULL and
    empty texts have no tokens, nor have texts that either tokenizer alters, such as those that hold
    U+2581. Repeated rows are kept, other columns ignored.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(_aligner(tokenizers), f"doc_id {kind}, {ALIGNED}")


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """pair and n for all rows (pairs, times) of one task."""
    pairs, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for batch in batches:
        more = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.int64)
        times = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.int32)
        both, places = np.unique(np.concatenate([pairs, more]), return_inverse=True)
        counts = np.bincount(places, np.concatenate([counts, times]), len(both)).astype(np.int64)
        pairs = both
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the whole corpus hold each pair of token ids: a_id, b_id, pair and n."""
    return (aligned.select("pairs", "times").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
            .select(F.shiftright("pair", 32).cast("int").alias("a_id"), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("b_id"), "pair", "n"))


def add_pair_counts(aligned: DataFrame) -> DataFrame:
    """Replace pairs and times by n_best and count_sum.

    count_sum adds the corpus-wide count of each link's pair; n_best counts the links whose pair is the
    most frequent one of its B id (ties included). ``aligned`` is read twice, so write it first.
    """
    rows = pair_counts(aligned).toPandas()  # bounded by the two vocabularies, see above
    rows = rows.sort_values("pair")
    best = (rows["n"] == rows.groupby("b_id")["n"].transform("max")).to_numpy()
    table = aligned.sparkSession.sparkContext.broadcast((rows["pair"].to_numpy(), rows["n"].to_numpy(), best))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, is_best = table.value
        for batch in batches:
            n_best, count_sum = [], []
            for pairs, times in zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist(), strict=True):
                at, n = np.searchsorted(known, np.frombuffer(pairs, dtype=np.int64)), np.frombuffer(times, dtype=np.int32)
                n_best.append(int(n[is_best[at]].sum()) if len(n) else 0)
                count_sum.append(int((counts[at] * n).sum()) if len(n) else 0)
            kept = batch.drop_columns(["pairs", "times"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64())],
                                             names=[*kept.schema.names, "n_best", "count_sum"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in aligned.dtypes if name not in ("pairs", "times"))
    return aligned.mapInArrow(add, f"{schema}, n_best long, count_sum long")
