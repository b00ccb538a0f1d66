"""Counts that quality rules look at, computed over whole texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANKS = " \t\n\r\v\f"
SYMBOLS = "#*$%&|<>"
#: Words of a passage that counts as repeated when a text has it twice.
SPAN = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["words", "word_length", "symbols_per_word", "repeated_line_share", "repeated_word_share", "distinct_word_share",
            "capital_share", "digit_share", "mark_share", "words_per_line"]


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in passages of ``SPAN`` words that the text has more than once, the first one included."""
    last = len(words) - SPAN + 1
    if last < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    passages = np.zeros(last, np.uint64)
    for k in range(SPAN):
        passages = passages * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + last]
    _, group, times = np.unique(passages, return_inverse=True, return_counts=True)
    repeated = times[group] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:last] += repeated
    edges[SPAN:] -= repeated
    return int(np.count_nonzero(np.cumsum(edges)))


def text_statistics(text: str) -> tuple[list[int], list[float]]:
    """The ``COUNTS`` and ``FEATURES`` of a text. Words lie between spaces, tabs and line breaks."""
    raw = text.encode()
    words = raw.split()
    bytes_of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    among = lambda marks: int(bytes_of[[ord(mark) for mark in marks]].sum())
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    n_words, word_chars, symbols = len(words), len(text) - among(BLANKS), among(SYMBOLS)
    repeated_lines, repeats = len(lines) - len(set(lines)), repeated_words(words)
    some_words, some_chars = max(1, n_words), max(1, word_chars)
    capitals, digits = int(bytes_of[65:91].sum()), int(bytes_of[48:58].sum())
    marks = int(bytes_of[33:127].sum()) - capitals - digits - int(bytes_of[97:123].sum())
    features = [np.log1p(n_words), word_chars / some_words, symbols / some_words, repeated_lines / max(1, len(lines)), repeats / some_words,
                len(set(words)) / some_words, capitals / some_chars, digits / some_chars, marks / some_chars, np.log1p(n_words / max(1, len(lines)))]
    return [n_words, word_chars, symbols, repeated_lines, repeats], features


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, the ``COUNTS`` and an array of the ``FEATURES`` for batches of ``doc_id`` and ``text``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [text_statistics(text or "") for text in batch["text"].to_pylist()]
        counts = np.array([row[0] for row in rows], np.int64)
        features = pa.array([row[1] for row in rows], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, counts.T), features], names=["doc_id", *COUNTS, "features"])
