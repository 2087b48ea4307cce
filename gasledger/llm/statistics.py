"""Word and line statistics of whole texts, computed in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: What :func:`text_statistics` returns for each text, as DDL.
STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, "
              "n_upper long, n_distinct long, n_repeat_neighbours long")
SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
_NOT_UPPER = bytes(set(range(256)) - set(range(65, 91)))
_NOT_SYMBOL = bytes(set(range(256)) - set(SYMBOLS))


def repeated_windows(words: np.ndarray, n_distinct: int, width: int = 3) -> int:
    """Words inside any window of ``width`` words that occurs at least twice (first one included)."""
    if len(words) <= width:
        return 0
    n = len(words) - width + 1
    windows = np.zeros(n, dtype=np.int64)
    for k in range(width):
        if n_distinct ** (k + 1) >= 2**62:  # too many words to number windows directly: number what there is so far
            windows = np.unique(windows, return_inverse=True)[1]
        windows = windows * n_distinct + words[k : k + n]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(n, dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    hit = np.zeros(len(words), dtype=bool)
    for k in range(width):
        hit[k : k + n] |= twice
    return int(hit.sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The columns of ``STATISTICS``. Words are runs of characters other than ASCII white space."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes split at exactly the six ASCII white-space characters
    if not words:
        return (0, 0, len(raw.translate(None, _NOT_SYMBOL)), 0, 0, 0, 0, 0, 0)
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return (len(words), len(b"".join(words).translate(None, _CONTINUATION)), len(raw.translate(None, _NOT_SYMBOL)),
            len(lines) - len(set(lines)), repeated_windows(ids, len(numbers)), len(lines),
            len(raw.translate(None, _NOT_UPPER)), len(numbers), int((ids[1:] == ids[:-1]).sum()))


def add_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the text, by its statistics."""
    names = [x.split()[0] for x in STATISTICS.split(",")]
    for batch in batches:
        found = np.array([text_statistics(t.as_py()) for t in batch.column(batch.num_columns - 1)],
                         dtype=np.int64).reshape(-1, len(names))
        kept = batch.schema.names[:-1]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found.T)], names=[*kept, *names])
