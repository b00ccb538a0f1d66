"""Word shingles of whole texts as 64-bit hashes, computed with numpy inside tasks."""

from __future__ import annotations

import numpy as np

_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_POSITIONS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                       0xE7037ED1A0B428DB], dtype=np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = []


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that near values become unrelated."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> list[np.ndarray]:
    """Running powers of the hash base and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < size:
        size = max(size, 1 << 16)
        ones = np.ones(size, dtype=np.uint64)
        tables = []
        for step in (_BASE, _INVERSE):
            factors = ones * np.uint64(step)
            factors[0] = 1
            tables.append(np.cumprod(factors, dtype=np.uint64))
        _powers[:] = tables
    return _powers


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word: runs between spaces, tabs and line breaks, with A-Z read as a-z."""
    raw = text.encode("utf-8", "replace")
    parts, start = [], 0
    while start < len(raw):
        end = min(start + _SEGMENT, len(raw))
        while end < len(raw) and not _IS_SPACE[raw[end]]:
            end += 1
        parts.append(_segment_hashes(np.frombuffer(raw, np.uint8, end - start, start)))
        start = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _segment_hashes(raw: np.ndarray) -> np.ndarray:
    forward, backward = _power_tables(len(raw) + 1)
    edge = np.flatnonzero(np.diff(np.concatenate(([True], _IS_SPACE[raw], [True])).view(np.int8)))
    begins, ends = edge[::2], edge[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * forward[: len(raw)], out=sums[1:])
    values = (sums[ends] - sums[begins]) * backward[begins]
    return mix(values + (ends - begins).astype(np.uint64) * np.uint64(_BASE))


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted set of hashes of five words in a row; of all words together where there are fewer than five."""
    words = word_hashes(text) if text else np.empty(0, np.uint64)
    if not len(words):
        return words
    width = min(len(_POSITIONS), len(words))
    last = len(words) - width + 1
    rows = np.full(last, width, np.uint64)
    for k in range(width):
        rows += words[k : k + last] * _POSITIONS[k]
    return np.unique(mix(rows))
