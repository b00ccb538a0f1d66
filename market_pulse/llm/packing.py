"""Packing documents into training sequences of a fixed length with little padding."""

from __future__ import annotations

import base64
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_pulse.llm.storage import staged

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

#: Rows that one task packs together. Padding is at most a few sequences for each such bundle.
BUNDLE_ROWS = 50_000


@lru_cache(maxsize=2)
def _encoding(ranks_file: str):
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_file: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def token_ids(text: str, ranks_file: str, tokenizer_file: str) -> list[int]:
    """The text's ids. Runs of about a million blanks are too long for the faster library; the slower one takes such texts."""
    try:
        return _encoding(ranks_file).encode(text, allowed_special="all")
    except ValueError:
        return _tokenizer(tokenizer_file).encode(text, add_special_tokens=False).ids


def combinations(lengths: np.ndarray, window: int) -> list[tuple[int, ...]]:
    """Shallow combinations of the given lengths that fill a window: all pairs, and a few triples for each length."""
    there, found = set(lengths.tolist()), set()
    for a in lengths.tolist():
        if window - a in there:
            found.add(tuple(sorted((a, window - a))))
        rest = window - a
        for b in {rest // 2, rest // 3, rest // 4, rest * 2 // 5}:
            if b in there and rest - b in there:
                found.add(tuple(sorted((a, b, rest - b))))
    return sorted(found)


def repeat_counts(columns: list[tuple[int, ...]], histogram: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """Non-negative least squares by coordinate descent: how often to repeat each combination to use up the histogram."""
    uses = [tuple(Counter(column).items()) for column in columns]
    counts, left = [0.0] * len(columns), histogram.astype(float).tolist()
    for _ in range(sweeps):
        moved = 0.0
        for j, use in enumerate(uses):
            step = sum(n * left[length] for length, n in use) / sum(n * n for _, n in use)
            step = max(step, -counts[j])
            if step:
                counts[j] += step
                for length, n in use:
                    left[length] -= n * step
                moved = max(moved, abs(step))
        if moved < 0.05:
            break
    return np.array(counts)


def pack(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset there of each piece, given lengths from 1 to ``window``.

    Repeats combinations that fill the window exactly as often as least squares says, rounded down; the pieces left
    over go, longest first, to the sequence with the least room that holds them.
    """
    histogram = np.bincount(lengths, minlength=window + 1)
    waiting = [list(rows) for rows in np.split(np.argsort(lengths, kind="stable"), np.cumsum(histogram)[:-1])]
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0
    columns = [(window,), *combinations(np.flatnonzero(histogram[:window]), window)]
    counts = np.floor(repeat_counts(columns, histogram) + 1e-6).astype(int)
    for j in np.argsort(-counts, kind="stable"):
        need = Counter(columns[j])
        for _ in range(min(counts[j], *(len(waiting[length]) // n for length, n in need.items()))):
            at = 0
            for length in columns[j]:
                row = waiting[length].pop()
                sequence[row], offset[row] = made, at
                at += length
            made += 1
    open_by_room: list[list[int]] = [[] for _ in range(window + 1)]
    rooms = 0  # bit r is set while a sequence has room for r more
    for length in range(window, 0, -1):
        for row in waiting[length]:
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                place = open_by_room[room].pop()
                if not open_by_room[room]:
                    rooms ^= 1 << room
            else:
                room, place, made = window, made, made + 1
            sequence[row], offset[row] = place, window - room
            if room > length:
                open_by_room[room - length].append(place)
                rooms |= 1 << (room - length)
    return sequence, offset


def packed_sequences(documents: DataFrame, ranks_file: str, tokenizer_file: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Where every token of every document lies in sequences of at most ``window`` tokens.

    Reads ``doc_id`` and ``text``. A document is the token ids of its text followed by ``end_id``; a null text is empty
    and gives that id alone. Full windows are cut off its start, and the rest, if any, is packed whole with others.
    Returns a row for each piece: ``doc_id``, ``start`` and ``length`` (in the document's ids), ``ids_crc32`` (of the
    ids as little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (in the sequence,
    without gaps from 0). Rows that repeat a ``doc_id``, or have none, are packed like any other. Other columns are
    not read. ``ranks_file`` lists the byte-level vocabulary by rank, and ``tokenizer_file`` describes the same vocabulary for
    the tokenizers library; both paths must be valid on every executor.

    The lengths are spread at random over bundles of bounded size, so each has the shape of the whole histogram and is
    packed on its own.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*token_ids(text or "", ranks_file, tokenizer_file), end_id], "<u4")
                rows += [(doc_id, at, len(part := ids[at : at + window]), zlib.crc32(part.tobytes()), len(ids)) for at in range(0, len(ids), window)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]).astype({"doc_id": "Int64"})

    def place(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        sequence, offset = pack(pieces["length"].to_numpy(), window)
        return pieces.drop(columns="bundle").assign(sequence_id=pieces["bundle"].astype("int64") * 2**32 + sequence, offset=offset)

    piece = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = staged(documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, piece), "pieces")
    bundles = max(1, -(-pieces.count() // BUNDLE_ROWS))
    bundle = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(bundles)).alias("bundle")
    return pieces.select("*", bundle).groupBy("bundle").applyInPandas(place, f"{piece}, sequence_id long, offset long")
