"""Approximate nearest neighbours by cosine, from windows along shifted Hilbert curves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_pulse.llm.storage import staged

#: Curves through random projections of so many dimensions, with so many bits for each.
DIMENSIONS, BITS = 8, 7
#: Vectors that one task holds at a time, and the fewest blocks that the vectors are dealt into.
BLOCK_ROWS, LEAST_BLOCKS = 100_000, 24
#: Vectors whose places set where the windows of each curve begin.
SAMPLE_ROWS = 10_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell of a cube with ``2**bits`` cells a side along its Hilbert curve.

    Goes from the coarsest bit to the finest, turning and mirroring the axes as the curve does in each smaller cube.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        side, below = 1 << bit, (1 << bit) - 1
        for axis in axes:
            upper = (axis & side) != 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flips = np.zeros_like(axes[0])
    for bit in range(1, bits):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= flips
    keys = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Where unit vectors lie along one curve: each has a projection and a shift of its own."""
    random = np.random.default_rng(curve)
    width = vectors.shape[1]
    axes = np.linalg.qr(random.normal(size=(width, min(DIMENSIONS, width))))[0]
    spread = vectors @ axes * (width**0.5 / 8) + 0.5  # most coordinates of unit vectors fall between 0 and 1
    shifted = np.clip(spread, 0, 1) * 0.75 + random.uniform(0, 0.25, axes.shape[1])
    return hilbert_keys((shifted * ((1 << BITS) - 1)).astype(np.int64), BITS)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(embedding: Column) -> Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embedding.isNotNull() & finite & F.exists(embedding, lambda x: x != 0)


def nearest_neighbours(embeddings: DataFrame, asked: Column, k: int = 5, curves: int = 48, window: float = 0.006) -> DataFrame:
    """The ``k`` nearest vectors found for every row that ``asked`` selects, by cosine in double precision.

    Reads ``vec_id`` and ``embedding`` and returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest
    first and ties by the smaller id. A row is no neighbour of itself. Rows without an id, and vectors that are null,
    empty, zero, or hold null or non-finite components, take no part; vectors of different lengths are not compared.
    With fewer than ``k`` others all are returned. Rows that repeat a ``vec_id`` should not occur.

    Equal vectors are searched once. Every other vector has a place along ``curves`` Hilbert curves through random
    projections. Each curve is cut into windows that hold the share ``window`` of the vectors of one length, and a query is compared
    with its own and both neighbouring windows of every curve; the best of all curves are merged.

    The vectors are dealt once into blocks of bounded size, each of which holds its part of every window, and the
    queries visit all blocks. So the vectors are not copied for each curve, and no task holds more than a block.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), asked.alias("asked"))
    rows = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    vectors = staged(rows.groupBy("embedding").agg(F.min("vec_id").alias("group_id"), F.max("asked").alias("asked")), "vectors")
    members = staged(rows.join(vectors.select("embedding", "group_id"), "embedding").select("group_id", "vec_id", "asked"), "members")

    counts = {row["width"]: row["count"] for row in vectors.groupBy(F.size("embedding").alias("width")).count().collect()}
    edges = _window_edges(vectors, counts, curves, window, k)
    blocks = max(LEAST_BLOCKS, -(-sum(counts.values()) // BLOCK_ROWS))
    row = [F.size("embedding").alias("width"), "group_id", "embedding"]
    stored = vectors.select(F.pmod(F.xxhash64("group_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("visits"), *row)
    visiting = vectors.where("asked").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("visits"), *row)
    dealt = stored.union(visiting).repartition("block").sortWithinPartitions("block", "width", "visits")
    found = dealt.mapInPandas(_near_in_blocks(k, edges), "query_group long, group_id long, score double")
    nearest = Window.partitionBy("query_group").orderBy(F.desc("score"), "group_id")
    found = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1).drop("place")

    first = Window.partitionBy("group_id").orderBy("vec_id")
    offered = members.select("group_id", "vec_id", F.row_number().over(first).alias("place")).where(F.col("place") <= k + 1).drop("place")
    queries = members.where("asked").select(F.col("group_id").alias("query_group"), F.col("vec_id").alias("query_id"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = queries.join(found.join(offered, "group_id"), "query_group").where("query_id != vec_id")
    return answers.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _window_edges(vectors: DataFrame, counts: dict[int, int], curves: int, window: float, k: int) -> dict[int, list[np.ndarray]]:
    """For each length of vectors, the keys at which the windows of every curve begin, from a sample of bounded size.

    Windows hold the share ``window`` of the vectors of their length, and more where that would be few.
    """
    draw = F.pmod(F.xxhash64("group_id", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    shares = {width: max(window, 8 * (k + 1) / count) for width, count in counts.items()}
    wide = {width: count for width, count in counts.items() if shares[width] < 0.5}  # the others have one window
    edges: dict[int, list[np.ndarray]] = {0: [np.empty(0)]}
    if wide:
        drawn = F.lit(False)
        for width, count in wide.items():
            drawn = drawn | ((F.size("embedding") == width) & (draw < SAMPLE_ROWS / len(wide) / count))
        sample = vectors.where(drawn).select("embedding").toArrow().to_pandas()["embedding"]
        for width, part in sample.groupby(sample.map(len)):
            units, cuts = _unit(part), np.arange(shares[width], 1, shares[width])
            edges[width] = [np.unique(np.quantile(curve_keys(units, curve), cuts)) for curve in range(curves)]
    return edges


class _Block:
    """The vectors of one block, in the order of their windows along every curve."""

    def __init__(self, parts: list[pd.DataFrame], edges: list[np.ndarray]):
        self.ids = np.concatenate([part["group_id"] for part in parts])
        self.units = np.concatenate([_unit(part["embedding"]) for part in parts])
        self.edges, self.curves = edges, []
        for windows in self._windows(self.units):
            order = np.argsort(windows, kind="stable").astype(np.int32)
            self.curves.append((order, windows[order]))

    def _windows(self, units: np.ndarray) -> Iterator[np.ndarray]:
        for curve, edges in enumerate(self.edges):
            yield np.searchsorted(edges, curve_keys(units, curve), "right").astype(np.int32)

    def nearest(self, queries: pd.DataFrame, k: int) -> pd.DataFrame:
        units, pairs, scores = _unit(queries["embedding"]), [], []
        for (order, windows), own in zip(self.curves, self._windows(units)):
            by_window = np.argsort(own, kind="stable")
            wanted, begins = np.unique(own[by_window], return_index=True)
            lows, highs = np.searchsorted(windows, wanted - 1, "left"), np.searchsorted(windows, wanted + 1, "right")
            for asking, low, high in zip(np.split(by_window, begins[1:]), lows, highs):
                if low == high:
                    continue
                near = order[low:high]
                products = units[asking] @ self.units[near].T
                if len(near) > k + 2:
                    top = np.argpartition(-products, k + 1, axis=1)[:, : k + 2]
                    products, near = np.take_along_axis(products, top, axis=1), near[top]
                pairs.append((asking[:, None] * len(self.ids) + near).ravel())
                scores.append(products.ravel())
        if not pairs:
            return pd.DataFrame({"query_group": np.empty(0, np.int64), "group_id": np.empty(0, np.int64), "score": np.empty(0)})
        pairs, first = np.unique(np.concatenate(pairs), return_index=True)
        query, other = np.divmod(pairs, len(self.ids))
        best = np.lexsort((-np.concatenate(scores)[first], query))
        query, other = query[best], other[best]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < k + 2
        query, other = query[kept], other[kept]
        exact = (units[query] * self.units[other]).sum(axis=1)  # sums in one order, so that a pair scores alike everywhere
        return pd.DataFrame({"query_group": queries["group_id"].to_numpy()[query], "group_id": self.ids[other], "score": exact})


def _near_in_blocks(k: int, edges: dict[int, list[np.ndarray]]):
    """Reads each block's vectors and then the queries that visit it, a batch at a time."""
    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, parts, block = None, [], None
        for batch in batches:
            for (number, width, visits), part in batch.groupby(["block", "width", "visits"]):
                if place != (number, width):
                    place, parts, block = (number, width), [], None
                if not visits:
                    parts.append(part)
                elif parts:
                    block = block or _Block(parts, edges.get(width, edges[0]))
                    yield block.nearest(part, k)

    return near
