"""Token counts at every prefix of a text, for a SentencePiece BPE vocabulary."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of known words and number of known pairs that a worker process keeps.
_KEPT_CHARS, _KEPT_PAIRS = 4_000_000, 1_000_000

#: Characters of the texts whose words are worked out together.
_TOGETHER_CHARS = 4_000_000


class PrefixCounter:
    """Counts the tokens of every prefix by dynamic programming over the last token.

    The tokens of a prefix are those of a shorter prefix and one more piece. That piece is the one which the vocabulary
    leaves as it is after the shorter prefix's own last piece, so the count of a prefix follows from an earlier count
    in one step. No piece spans the end of a word, so each distinct word is worked out once and kept. New words are
    taken in alphabetical order, and each goes on from the prefix that it shares with the word before.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        self._model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        self._pieces = {model.id_to_piece(i).replace("▁", " ") for i in range(model.get_piece_size()) if not special(i)}
        if any(re.search("[^ ] |\n", piece) for piece in self._pieces):
            raise ValueError("the vocabulary has pieces that span the end of a word")
        self._lengths: dict[str, tuple[int, ...]] = {}  # of the pieces that end with the same three characters, longest first
        for length in sorted({len(piece) for piece in self._pieces if len(piece) > 2}):
            for tail in {piece[-3:] for piece in self._pieces if len(piece) == length}:
                self._lengths[tail] = (length, *self._lengths.get(tail, (2, 1)))
        self._words: dict[str, bytes] = {}
        self._kept_chars = 0
        self._pairs: dict[tuple[str, str], bool] = {}

    def _stay_apart(self, left: str, right: str) -> bool:
        if left and left not in self._pieces or right not in self._pieces:
            return True
        found = self._model.encode("\n" + left + right, out_type=str)[2:]
        return found == [piece.replace(" ", "▁") for piece in (left, right) if piece]

    def _learn(self, words: set[str]) -> None:
        pieces, pairs, lengths = self._pieces, self._pairs, self._lengths
        counts, last, steps, before = [0], [""], bytearray(), ""
        for word in sorted(words):
            shared = len(commonprefix((before, word)))
            del counts[shared + 1 :], last[shared + 1 :], steps[shared:]
            for end in range(shared + 1, len(word) + 1):
                for length in lengths.get(word[max(0, end - 3) : end], (2, 1)):
                    start = end - length
                    piece = word[start:end]
                    if start < 0 or length > 1 and piece not in pieces:
                        continue
                    pair = last[start], piece
                    apart = pairs.get(pair)
                    if apart is None:
                        if len(pairs) >= _KEPT_PAIRS:
                            pairs.clear()
                        apart = pairs[pair] = self._stay_apart(*pair)
                    if apart:
                        count = counts[start] + (1 if piece in pieces else len(piece.encode("utf-8", "replace")))
                        steps.append((count - counts[-1]) & 255)
                        counts.append(count)
                        last.append(piece)
                        break
            self._words[word] = bytes(steps)
            self._kept_chars += len(word)
            before = word

    def steps(self, texts: list[str]) -> list[bytes]:
        """How the count changes with each character of each text, one signed byte for each."""
        split = [re.findall(r" *[^ \n]+|\n| +", " " + text.replace("▁", " ")) if text else [] for text in texts]
        words = set().union(*split)
        if self._kept_chars > _KEPT_CHARS:
            self._words.clear()
            self._kept_chars = 0
        self._learn(words - self._words.keys())
        found = []
        for parts in split:
            steps = b"".join(map(self._words.__getitem__, parts))
            first = np.frombuffer(steps[:2], np.int8).sum(dtype=np.int8)  # the space that the vocabulary puts before a text
            found.append(first.tobytes() + steps[2:] if steps else b"")
        return found


def _together(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in runs of about ``_TOGETHER_CHARS`` characters; a longer text is a run of its own."""
    run, chars = [], 0
    for text in texts:
        if run and chars + len(text) > _TOGETHER_CHARS:
            yield run
            run, chars = [], 0
        run.append(text)
        chars += len(text)
    if run:
        yield run


@lru_cache(maxsize=2)
def _counter(model_file: str) -> PrefixCounter:
    """One counter for each worker process, so that its known words serve all of its tasks."""
    return PrefixCounter(model_file)


def prefix_token_counts(documents: DataFrame, model_file: str) -> DataFrame:
    """Exact token counts of every prefix of every text.

    Reads ``doc_id`` and ``text`` and returns a row for each row: ``doc_id``, ``n_bytes`` (of the text in UTF-8),
    ``n_tokens`` (of the whole text, without special tokens) and ``prefix_steps``, a byte for each character that says
    how the count changes with it; ``tokens_in_prefix`` and ``longest_prefix`` read it. Null counts as empty and has no
    tokens. Other columns are not read. ``model_file`` is the vocabulary's path on every executor.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(model_file)
        for batch in batches:
            texts = batch["text"].fillna("")
            steps = [found for run in _together(texts) for found in counter.steps(run)]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_bytes": [len(t.encode("utf-8", "replace")) for t in texts],
                                "n_tokens": [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps], "prefix_steps": steps})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(count, "doc_id long, n_bytes long, n_tokens long, prefix_steps binary")


def tokens_in_prefix(prefix_steps: Column, n_chars: Column) -> Column:
    """The tokens of the first ``n_chars`` characters; those of the whole text where it is shorter."""
    @F.pandas_udf("long")
    def count(steps: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(s, np.int8)[:max(0, e)].sum(dtype=np.int64)) for s, e in zip(steps, ends)])

    return count(prefix_steps, n_chars)


def longest_prefix(prefix_steps: Column, budget: Column) -> Column:
    """The most characters from the start of the text that take at most ``budget`` tokens."""
    @F.pandas_udf("long")
    def cut(steps: pd.Series, budgets: pd.Series) -> pd.Series:
        fits = (np.flatnonzero(np.cumsum(np.frombuffer(s, np.int8), dtype=np.int64) <= b) for s, b in zip(steps, budgets))
        return pd.Series([int(f[-1]) + 1 if len(f) else 0 for f in fits])

    return cut(prefix_steps, budget)
