"""Passages that repeat across documents, found as windows of three lines in a row."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from market_pulse.llm.storage import staged
from market_pulse.llm.text_lines import line_windows, without_words

#: Fewest words of a cut passage whose lines end by content. Every repeat of 50 words covers at least that many.
LEAST_WORDS = 26
#: Repeats of a passage that begins within so many words of its first place in the same text stay.
APART = 50
#: Size of the map of repeated hashes that every task gets. Where it fills up, more windows are compared, and none is missed.
MAP_BITS = 1 << 26
_BUCKET = 1 << 15
#: Windows that occur more often than this are compared in so many shares, each in a task of its own.
FREQUENT, SHARES = 1000, 64
_TEXTS = 30


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Rows with their texts, a few at a time, which keeps numpy's arrays in the processor's cache."""
    for batch in batches:
        for at in range(0, batch.num_rows, _TEXTS):
            part = batch.slice(at, _TEXTS)
            yield part, part["text"].to_pylist()


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in _parts(batches):
        yield pa.RecordBatch.from_arrays([pa.array(line_windows(texts).a)], names=["a"])


def _windows_in(repeated: np.ndarray, frequent: np.ndarray) -> Callable:
    """The windows whose hash is on the map ``repeated``, with their places, and a ``share`` from 1 for those on the map ``frequent``."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _parts(batches):
            found = line_windows(texts)
            bit = found.a % MAP_BITS
            on = lambda seen, at: seen[at >> 3] >> (at & 7).astype(np.uint8) & 1
            hit = np.flatnonzero(on(repeated, bit))
            doc_id = part["doc_id"].to_numpy()[found.text[hit]]
            share = np.where(on(frequent, bit[hit]), 1 + doc_id % SHARES, 0).astype(np.int32)
            columns = [doc_id, share, *[values[hit] for values in (found.start, found.stop, found.by_feed, found.a, found.b)]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["doc_id", "share", "start", "stop", "by_feed", "a", "b"])

    return windows


def _map_of(hashes: DataFrame) -> np.ndarray:
    """A map of fixed size with a bit for each hash ``a``."""
    bit = F.pmod("a", F.lit(MAP_BITS)) + 1
    buckets = hashes.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    seen = np.zeros((MAP_BITS // _BUCKET, _BUCKET // 8), np.uint8)
    for row in buckets.toLocalIterator():
        seen[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return seen.ravel()


def merged_spans(windows: list) -> list[tuple[int, int]]:
    """The spans of words that the windows (``start``, ``stop``, ``by_feed``) cover, without short ones of lines that end by content."""
    spans: list[list[int]] = []
    for by_feed in (False, True):
        merged: list[list[int]] = []
        for start, stop in sorted((w["start"], w["stop"]) for w in windows if w["by_feed"] == by_feed):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], stop)
            else:
                merged.append([start, stop])
        spans += [span for span in merged if by_feed or span[1] - span[0] >= LEAST_WORDS]
    cuts: list[list[int]] = []
    for start, stop in sorted(spans):
        if cuts and start <= cuts[-1][1]:
            cuts[-1][1] = max(cuts[-1][1], stop)
        else:
            cuts.append([start, stop])
    return [tuple(cut) for cut in cuts]


@F.pandas_udf(StringType())
def _without(texts: pd.Series, windows: pd.Series) -> pd.Series:
    """The texts without what their windows cover."""
    return pd.Series([None if text is None else without_words(text, merged_spans(found)) for text, found in zip(texts, windows)], dtype=object)


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """Cut every later occurrence of three lines in a row that occur more than once.

    Lines end at line feeds. So that a passage is also found on one line, in the middle of a line or wrapped anew, lines
    are formed a second time by content: they end at words picked by their hash, at most 12 words apart. Any 50 words that
    repeat hold three such lines, and all but at most 12 words at either end are cut; of such lines, passages of fewer than
    26 words stay. Lines are equal if their words are; lines without words are passed over when lines are counted, and go
    with the passage around them. The occurrence that stays is the first in the document with the smallest ``doc_id``.

    Reads ``doc_id`` and ``text``; returns all columns and rows with the shorter ``text`` and a column ``cut_windows``
    with the number of repeated windows found in it. Texts with fewer than three lines of either kind, null texts and
    rows without a ``doc_id`` stay as they are. Rows that repeat a ``doc_id`` count as one document. A column
    ``cut_windows`` of the input is replaced.

    Texts are scanned twice: once to count hashes of windows, with partial counts first, and once for the places of
    those that repeat. Texts are shuffled once, to meet their cuts.
    """
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = staged(texts.select("text").mapInArrow(_window_hashes, "a long").groupBy("a").count().where("count > 1"), "counts")
    windows = staged(texts.mapInArrow(_windows_in(_map_of(counts), _map_of(counts.where(F.col("count") > FREQUENT))),
                                      "doc_id long, share int, start int, stop int, by_feed boolean, a long, b long"), "windows")
    place = F.struct("doc_id", "start")
    repeated = windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.max("share").alias("shares")).where("first != last")
    repeated = repeated.select("a", "b", "first", F.explode(F.when(F.col("shares") > 0, F.sequence(F.lit(1), F.lit(SHARES))).otherwise(F.array(F.lit(0)))).alias("share"))
    apart = F.when(F.col("by_feed"), 1).otherwise(APART)
    later = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") >= F.col("first.start") + apart)
    cuts = windows.join(repeated, ["a", "b", "share"]).where(later).groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("start", "stop", "by_feed")).alias("windows"))
    cuts = staged(cuts, "cuts")

    row = documents.withColumn("cut_windows", F.lit(0))
    joined = row.select(F.col("doc_id").alias("id"), F.struct("*").alias("row")).join(cuts, "id", "left")
    cut = F.col("windows").isNotNull() & F.col("row.text").isNotNull()
    new = {"text": F.when(cut, _without(F.when(cut, F.col("row.text")), "windows")).otherwise(F.col("row.text")), "cut_windows": F.when(cut, F.size("windows")).otherwise(0)}
    return joined.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in row.columns])
