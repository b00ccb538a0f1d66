"""Exact duplicates of whole texts, compared as recipes of content-defined chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_pulse.llm.storage import staged

#: A chunk ends with the first sentence or line that ends after 1,024 characters, and after 8,192 at the latest. The
#: ends depend on the content alone, so a passage that texts share falls into the same chunks again soon after it begins.
CHUNK_PATTERN = r"(?s).{1024,8190}?(?:[.!?]\s|\n)|.{1,8192}"


def content_chunks(text: Column) -> Column:
    """The text cut into content-defined chunks, in order; none for an empty text."""
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def exact_duplicate_groups(documents: DataFrame, short_id=F.xxhash64) -> DataFrame:
    """Which document of each group of identical texts stays.

    Reads ``doc_id`` and ``text`` and returns, for every row, ``doc_id``, ``keep_id`` (the largest ``doc_id`` with this
    text), ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex of the text in UTF-8).

    A null text counts as empty, and all empty texts are equal. Rows without a ``doc_id`` count in ``group_size`` but
    give way to any row that has one; where no row has one, all are kept, as nothing tells them apart. Rows that
    repeat a ``doc_id`` are kept or dropped together. Other columns are not read, whatever their names.

    Each text is read once and replaced by its recipe: the short ids of its chunks, in order. Chunks are deduplicated
    by short id and SHA-256, and a document that holds a short id with two meanings is compared by SHA-256 instead, so
    equal recipes mean equal texts. Only ids are shuffled, whatever the length of the texts. ``short_id`` makes the
    short id of a chunk.
    """
    text = F.coalesce("text", F.lit(""))
    chunk_ids = F.transform(content_chunks(text), lambda c: F.struct(short_id(c).alias("short"), F.unhex(F.sha2(c, 256)).alias("digest")))
    recipes = staged(documents.select("doc_id", F.sha2(text, 256).alias("text_sha256"), chunk_ids.alias("chunks")), "recipes")

    pieces = recipes.select("doc_id", "text_sha256", F.explode("chunks").alias("chunk")).select("text_sha256", "chunk.*")
    ambiguous = pieces.select("short", "digest").distinct().groupBy("short").agg(F.count("*").alias("meanings")).where("meanings > 1")
    unclear = pieces.join(ambiguous, "short", "left_semi").select("text_sha256").distinct().withColumn("unclear", F.lit(True))

    compared = recipes.join(unclear, "text_sha256", "left").select(
        "doc_id", "text_sha256", F.col("chunks.short").alias("recipe"),
        F.when(F.col("unclear"), F.col("chunks.digest")).alias("digests"))
    by_recipe = ["recipe", F.coalesce("digests", F.array().cast("array<binary>")).alias("digests")]
    compared = compared.select("doc_id", "text_sha256", *by_recipe)
    groups = compared.groupBy("recipe", "digests").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    return compared.join(groups, ["recipe", "digests"], "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"), "text_sha256")
