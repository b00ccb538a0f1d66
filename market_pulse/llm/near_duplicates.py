"""Near-duplicate documents: a multi-index join of b-bit MinHash signatures, confirmed on full shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_pulse.llm.components import connected_components
from market_pulse.llm.shingles import mix, shingle_set
from market_pulse.llm.storage import staged

#: A signature has 48 16-bit values in 8 chunks of 6. Signatures that differ in at most 15 values have a chunk with at
#: most one error, so they share one of the keys that leave out each value of each chunk in turn.
CHUNKS, CHUNK_SIZE = 8, 6
_SIZE = CHUNKS * CHUNK_SIZE
_random = np.random.default_rng(20240607)
_FACTORS = _random.integers(1, 2**63, _SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, _SIZE, dtype=np.uint64)
_WEIGHTS = _random.integers(1, 2**63, (CHUNKS, CHUNK_SIZE), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_KEY_NAMES = np.arange(_SIZE, dtype=np.uint64).reshape(CHUNKS, CHUNK_SIZE) * np.uint64(0x9E3779B97F4A7C15)

#: Shingles that one comparison task holds of either of its two blocks.
BLOCK_SHINGLES = 1_000_000


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest value of the set under each of 48 random orders."""
    least = np.full(_SIZE, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = (shingles[at : at + 4096, None] ^ _SHIFTS) * _FACTORS
        np.minimum(least, part.min(axis=0), out=least)
    return least & np.uint64(0xFFFF)


def chunk_keys(values: np.ndarray) -> np.ndarray:
    """48 keys of a signature: each chunk with each of its values left out."""
    terms = values.reshape(CHUNKS, CHUNK_SIZE) * _WEIGHTS
    return mix(terms.sum(axis=1, keepdims=True) - terms + _KEY_NAMES).view(np.int64).ravel()


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            found = shingle_set(text)
            if len(found):
                content = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(found), content, chunk_keys(signature(found))))
            else:
                rows.append((doc_id, 0, None, None))
        frame = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "content", "keys"])
        yield frame.astype({"doc_id": "Int64"})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.drop(columns="text").assign(shingles=[shingle_set(t).tobytes() for t in batch["text"]])


def _links(percent: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(linked_pairs(rows["doc_id"].to_numpy(), rows["shingles"], percent), columns=["a", "b"], dtype="int64")

    return links


def linked_pairs(ids: np.ndarray, sets: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that join up all sets whose similarity reaches ``percent``, without links inside what is joined already.

    Compares each set with the larger ones that can still reach the similarity, by exact intersection sizes.
    """
    arrays = [np.frombuffer(s, np.uint64) for s in sets]
    order = sorted(range(len(arrays)), key=lambda i: len(arrays[i]))
    ids, arrays = ids[order], [arrays[i] for i in order]
    sizes = np.array([len(a) for a in arrays])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    values, codes = np.unique(np.concatenate(arrays), return_inverse=True)
    marks = np.zeros(len(values), np.int32)
    groups, found = np.arange(len(ids)), []
    reach = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    for i, end in enumerate(reach):
        if end <= i + 1 or (groups[i + 1 : end] == groups[i]).all():
            continue
        own = codes[starts[i] : starts[i + 1]]
        marks[own] = 1
        shared = np.add.reduceat(marks[codes[starts[i + 1] : starts[end]]], starts[i + 1 : end] - starts[i + 1])
        marks[own] = 0
        near = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[i + 1 : end] - shared)) + i + 1
        for j in near:
            if groups[j] != groups[i]:
                groups[groups == groups[j]] = groups[i]
                found.append((int(ids[i]), int(ids[j])))
    return found


def near_duplicate_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The group of near copies that every document belongs to.

    Documents are linked when the Jaccard similarity of their sets of five-word shingles is at least ``percent``
    hundredths; a group is all that links reach. Reads ``doc_id`` and ``text`` and returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` of the group) and ``kept`` (whether it is this document).

    Documents without words (null, empty or blank text) have no shingles and form groups of their own. A row without a
    ``doc_id`` can't be named as a copy: it has no component and is kept. Rows that repeat a ``doc_id`` are taken as
    one document and each get its result. Other columns are not read, whatever their names.

    Equal sets are joined first, so copies cost one comparison. Sets that share a key of the multi-index are gathered
    by connected components; inside those, tasks of bounded size compare full sets and report only the links that
    join something new, so a group of any size sends a number of rows in proportion to its members.
    """
    signed = staged(documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        _sign, "doc_id long, n_shingles long, content binary, keys array<long>"), "signatures")
    contents = signed.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("first_id")).where("first_id is not null")
    contents = staged(contents, "contents")

    firsts = signed.join(contents.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").where("content is not null")
    keys = firsts.select("doc_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("other")).where("hub < other")
    maybe = connected_components(keys.join(shared, "key").select("doc_id", "hub"))
    members = maybe.select(F.col("id").alias("doc_id"), "component").union(maybe.select("component", "component").distinct())
    links = connected_components(_confirmed(documents, members, signed, percent))

    groups = contents.join(links.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "content", F.coalesce("component", "first_id").alias("component"))
    return signed.drop("keys").join(groups, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def _confirmed(documents: DataFrame, members: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Links between members of the same candidate component, confirmed on their whole shingle sets."""
    sized = members.join(signed.select("doc_id", "n_shingles").dropDuplicates(["doc_id"]), "doc_id")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(placed, "doc_id").dropDuplicates(["doc_id"])
    sets = texts.mapInPandas(_sets, "doc_id long, component long, blocks int, block int, shingles binary")
    other = F.explode(F.expr("filter(sequence(0, blocks - 1), other -> blocks = 1 or other != block)"))
    pairs = sets.withColumn("other", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return pairs.select("component", "low", "high", "doc_id", "shingles").groupBy("component", "low", "high").applyInPandas(_links(percent), "a long, b long")
