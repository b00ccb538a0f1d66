"""Jobs that prepare the tables ``documents``, ``pages`` and ``embeddings`` for training, one for each operator.

Each takes ``(spark, tables_dir)``. Jobs that count or pack tokens find the vocabularies in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_pulse.llm import (
    exact_duplicates, fill_in_middle, mixing, near_duplicates, neighbours, packing, quality, quality_rules, repeated_lines, secrets, token_counts,
    warc,
)
from market_pulse.session import scratch_dir
from market_pulse.sources.tables import read_table

#: Training context that longer documents do not fit in.
CONTEXT_TOKENS = 4096


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies, at a similarity of 0.85."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), percent=85)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of identical texts."""
    return exact_duplicates.exact_duplicate_groups(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds the training context."""
    counts = token_counts.prefix_token_counts(read_table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))
    return counts.selectExpr("doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} as over_limit")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and return what the archives hold for each."""
    folder = scratch_dir(spark, "warc")
    return warc.read_archive(warc.write_archive(read_table(spark, tables_dir, "pages"), folder), folder)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in sequences of at most 1,024 tokens."""
    return packing.packed_sequences(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"), vocabulary("byte_bpe_50k.json"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return repeated_lines.drop_repeated_passages(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate for a secret in the documents, judged by a forest that learnt from reviewed findings."""
    return secrets.find_secrets(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "secret_findings"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are sampled for a mix with more even shares of sources, languages and topics."""
    return mixing.mix_documents(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, learnt from the labelled ones."""
    return quality.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's training text with its middle moved behind, by digest, and the text rebuilt from it."""
    return fill_in_middle.checked_transformation(fill_in_middle.transformed_pieces(read_table(spark, tables_dir, "documents")))


def rule_checked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics, and whether the quality rules keep it."""
    return quality_rules.judge_by_rules(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
