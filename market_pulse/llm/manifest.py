"""A manifest of a dataset as a Merkle tree: one root stands for all rows, and each row carries its proof."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from market_pulse.llm.storage import staged

#: Neighbours that are hashed together, and the levels of the subtree that one block of rows grows into.
ARITY, LEVELS = 3, 5
BLOCK = ARITY**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: A node's siblings on its way up.
STEPS = ArrayType(StructType().add("left", "string").add("right", "string"))


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else length in UTF-8, ``:`` and the value."""
    def field(column: Column) -> Column:
        text = column.cast("string")
        return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*[field(F.col(c) if isinstance(c, str) else c) for c in columns]), 256)


def folded_root(siblings: Column | str, leaf: Column | str) -> Column:
    """The root that a leaf and the siblings on its way up give."""
    return F.aggregate(siblings, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(siblings: Column | str) -> Column:
    """SHA-256 of all siblings, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda step: F.concat(step["left"], step["right"])), ""), 256)


class _Subtrees:
    """The open subtrees of a block. A node that is appended takes its witness along until the block is finished."""

    def __init__(self) -> None:
        self.open: list[list[tuple[str, list[list[dict]]]]] = [[] for _ in range(LEVELS + 1)]
        self.size = 0

    def append(self, digest: str) -> list[dict]:
        witness: list[dict] = []
        self.open[0].append((digest, [witness]))
        self.size += 1
        for level in range(LEVELS):
            if len(self.open[level]) < ARITY:
                break
            self._complete(level)
        return witness

    def _complete(self, level: int) -> None:
        """Hash the siblings of a run together and extend the witnesses below each by the others."""
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for at, (_, witnesses) in enumerate(run):
            step = {"left": "".join(digests[:at]), "right": "".join(digests[at + 1 :])}
            for witness in witnesses:
                witness.append(step)
        self.open[level + 1].append((hashlib.sha256("".join(digests).encode()).hexdigest(), [w for _, ws in run for w in ws]))

    def finish(self, whole_tree: bool) -> str:
        """The block's root. A tree of one block ends at its first single node, other blocks are all of one height."""
        height = next(h for h in range(LEVELS + 1) if ARITY**h >= self.size) if whole_tree else LEVELS
        for level in range(height):
            if self.open[level]:
                self._complete(level)
        return self.open[height][0][0]


def _witnessed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the nodes of each block in order; add ``steps`` to each row, and the block's root to its first."""
    block, subtrees, waiting = None, _Subtrees(), []
    witnesses: list[list[dict]] = []
    roots: list[str | None] = []

    def finish() -> None:
        roots.extend([subtrees.finish(block[2]), *[None] * (subtrees.size - 1)])

    def given_out(count: int) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(waiting)
        ready = held.slice(0, count).append_column("steps", pa.array(witnesses[:count], to_arrow_type(STEPS))).append_column("top", pa.array(roots[:count], pa.string()))
        yield from ready.combine_chunks().to_batches()
        waiting[:] = held.slice(count).to_batches()
        del witnesses[:count], roots[:count]

    for batch in batches:
        waiting.append(batch)
        for tree, number, size, digest in zip(*[batch[name].to_pylist() for name in ("tree", "block", "size", "digest")]):
            if block != (tree, number, size <= BLOCK):
                if block:
                    finish()
                block, subtrees = (tree, number, size <= BLOCK), _Subtrees()
            witnesses.append(subtrees.append(digest))
        if roots:
            yield from given_out(len(roots))
    if block:
        finish()
        yield from given_out(len(roots))


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's ``place`` in its tree, from 0 by ``order``, and the tree's ``size``; no tree passes through one task."""
    by = ["tree", *order]
    rows = staged(nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("row", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("row", 33).alias("part")
    spans = rows.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = spans.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return rows.withColumn("part", part).join(spans, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _grown(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Grow the trees of numbered nodes; return the nodes with all ``steps`` to their tree's root, and the roots (``tree``, ``digest``).

    Blocks of consecutive nodes grow on their own; their roots are then appended to further blocks like any other node.
    """
    levels = []
    while True:
        blocks = nodes.withColumn("block", F.expr(f"place div {BLOCK}"))
        schema = StructType(blocks.schema.fields).add("steps", STEPS).add("top", "string")
        blocks = blocks.repartition("tree", "block").sortWithinPartitions("tree", "place")
        levels.append(staged(blocks.mapInArrow(_witnessed, schema), "witnesses"))
        nodes = levels[-1].where("top is not null").select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest"))
        if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
            break
    above = None
    for level in reversed(levels):
        if above is not None:
            steps = above.select("tree", F.col("place").alias("block"), F.col("steps").alias("further"))
            level = level.join(steps, ["tree", "block"]).withColumn("steps", F.concat("steps", "further")).drop("further")
        above = level.drop("block", "top")
    return above, nodes.select("tree", "digest")


def merkle_manifest(documents: DataFrame, carried: dict[str, Column] | None = None) -> DataFrame:
    """Every document's leaf, the roots above it, and its proof.

    Reads ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``, which make up the leaf. The leaves of a source, by
    ``doc_id``, form a tree, and the roots of all sources, by name, form the tree above. Returns ``doc_id``, ``source``,
    ``leaf``, ``subroot``, ``root`` and ``siblings``: for each level from the leaf up, the digests ``left`` and ``right`` of the
    node. ``folded_root(siblings, leaf)`` equals ``root`` exactly if the row is unchanged. ``carried`` adds columns, computed
    from the documents, to the result.

    Nulls are values of their own, in every column; a null source comes first, as does a null ``doc_id``. Rows that repeat a
    ``doc_id`` are leaves next to each other. An empty table gives an empty result. Columns other than those named don't count.

    Texts are read once, and only digests are sorted. A source of any size is spread over blocks of consecutive leaves.
    """
    carried = carried or {}
    # The tree's name keeps the order of sources, and sets a null one apart from an empty one.
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = documents.select(name.alias("tree"), F.col("doc_id").cast("long"), row_digest(*FIELDS).alias("digest"), F.struct(
        F.lit(0).alias("none"), *[column.alias(key) for key, column in carried.items()]).alias("carried"))
    rows, subroots = _grown(_numbered(staged(leaves, "leaves"), "doc_id", "digest"))
    sources, roots = _grown(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "source"))
    sources = sources.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), roots.select("digest").scalar().alias("root"), F.col("steps").alias("further"))
    source = F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30))
    return rows.join(sources, "tree").select("doc_id", source.alias("source"), F.col("digest").alias("leaf"), "subroot", "root",
                                             F.concat("steps", "further").alias("siblings"), *[f"carried.`{key}`" for key in carried])
