"""Words of a text, its lines, and windows of three lines, as hashes and places; computed with numpy inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from market_pulse.llm.shingles import _power_tables as power_tables
from market_pulse.llm.shingles import mix

WINDOW = 3
#: A long line also ends before the word with the least hash of every so many words in a row.
REACH = 12
#: Scripts that set no spaces between words (Thai to Burmese, Khmer, kana, Han): each character counts as a word.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]


class Words:
    """Where the words of a text begin and end (in code points), their hashes, and the number of the line each is in."""

    def __init__(self, text: str) -> None:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        blank = (points == 32) | ((points >= 9) & (points <= 13))
        edge = np.ones(len(points) + 1, bool)  # between a blank and a word, and around characters that are words themselves
        edge[1:-1] = blank[1:] != blank[:-1]
        if len(points) and points.max() >= UNSPACED[0][0]:
            alone = np.zeros(len(points), bool)
            for first, last in UNSPACED:
                alone |= (points >= first) & (points <= last)
            edge[:-1] |= alone
            edge[1:] |= alone
        places = np.flatnonzero(edge)
        is_word = ~blank[places[:-1]]
        self.begins, self.ends = places[:-1][is_word], places[1:][is_word]
        self.lines = np.cumsum(points == 10)[self.begins]
        self.hashes = np.empty(0, np.uint64)
        if len(self.begins):
            # Each code point is scrambled with its place in the word, and a word is the sum of its code points.
            place = np.arange(len(points), dtype=np.uint64) - np.repeat(places[:-1], np.diff(places)).astype(np.uint64)
            values = (points + place * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
            values ^= values >> np.uint64(32)
            self.hashes = mix(np.add.reduceat(values * values, places[:-1])[is_word])

    def __len__(self) -> int:
        return len(self.begins)


@dataclass
class Windows:
    """Windows of three lines in several texts, as columns: the text's number, first word, word after the last, whether lines end at line feeds, and two hashes."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    by_feed: np.ndarray
    a: np.ndarray
    b: np.ndarray


def line_windows(texts: list[str]) -> Windows:
    """All windows of three lines in each text. Words are numbered in every text anew.

    Lines end at line feeds, and those without words are passed over. A second set of windows has lines that end by
    content, so that a passage has the same lines wherever it stands and however it is wrapped: a line begins with the
    word with the least hash of every ``REACH`` words in a row. Equal passages have these words in equal places.
    """
    words = Words("\n".join(texts))
    count = len(words)
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    text = np.searchsorted(text_ends, words.begins, side="right")
    real = np.append(np.flatnonzero(np.diff(words.lines, prepend=-1)), count)
    found = np.append(np.flatnonzero(np.diff(text, prepend=-1)), count)  # a text's first line begins with it, and its last ends with it
    if count >= REACH:
        least = sliding_window_view(words.hashes, REACH).argmin(axis=1) + np.arange(count - REACH + 1)
        least = least[text[: count - REACH + 1] == text[REACH - 1 :]]
        found = np.union1d(found, least)
    starts, stops = np.concatenate((real[:-WINDOW], found[:-WINDOW])), np.concatenate((real[WINDOW:], found[WINDOW:]))
    by_feed = np.arange(len(starts)) < max(0, len(real) - WINDOW)
    within = text[starts] == text[stops - 1]
    starts, stops, by_feed = starts[within], stops[within], by_feed[within]
    forward, backward = power_tables(count + 1)
    hashes = []
    for values in (words.hashes, words.hashes * (words.hashes | np.uint64(1))):
        sums = np.zeros(count + 1, np.uint64)
        np.cumsum(values * forward[:count], out=sums[1:])
        hashes.append(mix((sums[stops] - sums[starts]) * backward[starts] + by_feed).view(np.int64))
    first_words = np.searchsorted(text, np.arange(len(texts)))[text[starts]]
    return Windows(text[starts], (starts - first_words).astype(np.int32), (stops - first_words).astype(np.int32), by_feed, *hashes)


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the given spans, which don't touch each other and are in order."""
    words = Words(text)
    kept, end = [], 0
    for first, after in spans:
        before = words.ends[first - 1] if first else 0
        behind = words.begins[after] if after < len(words) else len(text)
        kept.append(text[end:before])
        if first and after < len(words):  # of the two gaps around a cut, the one with more line ends stays
            kept.append(max(text[before : words.begins[first]], text[words.ends[after - 1] : behind], key=lambda gap: gap.count("\n")))
        end = behind
    return "".join(kept) + text[end:]
