"""Boosted trees as flat numpy arrays that score many rows at once and keep to the direction of chosen features."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

#: No leaf moves the log-odds by more than this.
LARGEST_STEP = 3.0


@dataclass
class Trees:
    """The nodes of all trees in one set of arrays; a leaf leads to itself. ``roots`` are the trees' first nodes."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """The summed leaf values of each row: in all trees at once, one level after the other."""
        at = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            low = np.take_along_axis(rows, self.feature[at], axis=1) <= self.threshold[at]
            at = np.where(low, self.left[at], self.right[at])
        return self.value[at].sum(axis=1)

    def chances(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(rows)))

    def __add__(self, other: Trees) -> Trees:
        join, shift = np.concatenate, len(self.value)
        return Trees(join((self.roots, other.roots + shift)), join((self.feature, other.feature)), join((self.threshold, other.threshold)),
                     join((self.left, other.left + shift)), join((self.right, other.right + shift)), join((self.value, other.value)), max(self.depth, other.depth))


def constant(value: float) -> Trees:
    """A single leaf."""
    zero = np.zeros(1, np.int64)
    return Trees(zero, zero, np.full(1, np.inf), zero, zero, np.full(1, value), 0)


def flat_tree(nodes: pd.DataFrame, rate: float, depth: int, directions: dict[int, int]) -> Trees:
    """Lay out a tree that never runs against ``directions``, its leaves scaled by ``rate``.

    ``nodes`` has Spark ML's ``id``, ``prediction``, ``leftChild``, ``rightChild`` and ``split``. ``directions`` gives 1 for features
    that may only raise the value and -1 for those that may only lower it. At a split on such a feature, the mean of both
    sides becomes a bound between them that all leaves below are held to.
    """
    nodes = nodes.sort_values("id", ignore_index=True)
    inner, own = (nodes["leftChild"] >= 0).to_numpy(), np.arange(len(nodes))
    left, right = [np.where(inner, nodes[side], own) for side in ("leftChild", "rightChild")]
    feature = np.where(inner, [split["featureIndex"] for split in nodes["split"]], 0)
    threshold = np.array([split["leftCategoriesOrThreshold"][0] if is_inner else np.inf for split, is_inner in zip(nodes["split"], inner)])
    means = nodes["prediction"].to_numpy()
    least, most = np.full(len(nodes), -LARGEST_STEP), np.full(len(nodes), LARGEST_STEP)
    for node in np.flatnonzero(inner):  # parents come before their children
        low, high = left[node], right[node]
        least[[low, high]], most[[low, high]] = least[node], most[node]
        direction = directions.get(int(feature[node]), 0)
        if direction:
            between = np.clip((means[low] + means[high]) / 2, least[node], most[node])
            below, above = (low, high) if direction > 0 else (high, low)
            most[below], least[above] = between, between
    return Trees(np.zeros(1, np.int64), feature.astype(np.int64), threshold, left, right, rate * np.clip(means, least, most), depth)


def _features(batch: pa.RecordBatch) -> np.ndarray:
    return batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)


def unexplained(trees: Trees) -> Callable:
    """For batches of ``features`` and ``label``, the step in log-odds that each row still asks for, as ``label``, and its ``weight``."""
    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                chances = trees.chances(_features(batch))
                weights = np.maximum(chances * (1 - chances), 1e-3)
                yield pa.RecordBatch.from_arrays([batch["features"], pa.array((batch["label"].to_numpy() - chances) / weights), pa.array(weights)], names=["features", "label", "weight"])

    return steps


def scored_rows(trees: Trees) -> Callable:
    """Replace the last column, ``features``, by the chance that the trees give, as ``score``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(trees.chances(_features(batch)))], names=[*batch.schema.names[:-1], "score"])

    return score
