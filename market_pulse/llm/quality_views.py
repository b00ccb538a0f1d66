"""What the quality classifiers see of a document, and their scores, computed with numpy inside tasks."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from market_pulse.llm.shingles import word_hashes

VIEWS = ("content", "metadata")
_LETTER_GROUPS, _NAMES = 256, 16


def content_view(text: str) -> np.ndarray:
    """Hashed frequencies of three bytes in a row, how evenly they are spread, and how often words repeat."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    groups = raw[:-2] * np.uint8(31) + raw[1:-1] * np.uint8(57) + raw[2:] * np.uint8(113)
    shares = np.bincount(groups, minlength=_LETTER_GROUPS) / max(1, len(groups))
    words = word_hashes(text)
    again = (words[1:] == words[:-1]).mean() if len(words) > 1 else 0.0
    return np.concatenate((shares * 16, [float(np.square(shares).sum()) * 16, again, len(np.unique(words)) / max(1, len(words))]))


def metadata_view(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """Source and language by hash, and the page's layout: size, lines, and shares of blanks, digits and marks."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    size, named = max(1, len(raw)), np.zeros(2 * _NAMES)
    for k, name in enumerate((source, lang)):
        named[k * _NAMES + zlib.crc32(name.encode()) % _NAMES if name else k * _NAMES] = 1.0
    counts = np.bincount(raw, minlength=128)
    lines, blanks, digits = 1 + counts[10], counts[32], counts[48:58].sum()
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()
    layout = [np.log(size) / 8, np.log(lines) / 4, np.log(size / lines) / 8, *(np.array([blanks, digits, size - letters - blanks - digits]) / size * 4)]
    return np.concatenate((named, layout))


#: Rows whose texts are decoded at a time.
_ROWS = 500


def document_views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and both views for batches of ``doc_id``, ``text``, ``source`` and ``lang``."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.slice(at, _ROWS)
            texts = [text or "" for text in part["text"].to_pylist()]
            content = np.array([content_view(text) for text in texts], np.float32)
            metadata = np.array([metadata_view(*row) for row in zip(texts, part["source"].to_pylist(), part["lang"].to_pylist())], np.float32)
            yield pa.RecordBatch.from_arrays([part["doc_id"], _lists(content), _lists(metadata)], names=["doc_id", *VIEWS])


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)), pa.array(rows.ravel()))


#: Weights and intercept of a linear classifier.
Linear = tuple[np.ndarray, float]


def _log_odds(model: Linear, rows: np.ndarray) -> np.ndarray:
    """Log-odds of good quality, within bounds that keep certain cases finite."""
    return np.clip(rows @ model[0] + model[1], -20.0, 20.0)


def _view_odds(models: dict[str, Linear], batch: pa.RecordBatch) -> np.ndarray:
    rows = lambda view: batch[view].flatten().to_numpy().reshape(batch.num_rows, -1)
    return np.column_stack([_log_odds(models[view], rows(view)) for view in VIEWS])


def view_odds(models: dict[str, Linear]) -> Callable:
    """Both views' log-odds, behind the first column of the batches."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, _view_odds(models, batch).T)], names=[batch.schema.names[0], *VIEWS])

    return score


def view_scores(models: dict[str, Linear], judge: Linear) -> Callable:
    """The chance of good quality by each view, and by the ``judge`` of both."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                odds = _view_odds(models, batch)
                chances = 1 / (1 + np.exp(-np.column_stack((odds, _log_odds(judge, odds)))))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, chances.T)], names=["doc_id", "content_score", "metadata_score", "quality_score"])

    return score
