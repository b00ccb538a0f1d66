"""The training corpus from raw documents: keep good texts, cut repeats, balance the mix, and pack sequences.

``run(spark, tables_dir)`` applies all stages to the table ``documents`` and returns the packed pieces. Each stage's result is
written to the shared folder in ``spark.checkpoint.dir`` and read again, so a lost executor never costs a finished stage.

All stages but the last return the columns of ``documents``, whatever further ones it has. Rows without a ``doc_id`` can't be
told apart, so none is dropped by a decision on documents. Rows that repeat a ``doc_id`` stay or go together. An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from market_pulse.llm.jobs import vocabulary
from market_pulse.llm.mixing import mix_documents
from market_pulse.llm.near_duplicates import near_duplicate_groups
from market_pulse.llm.packing import packed_sequences
from market_pulse.llm.quality import score_quality
from market_pulse.llm.repeated_lines import drop_repeated_passages
from market_pulse.llm.storage import short_lived, staged
from market_pulse.sources.tables import read_table


#: The sample takes this share of all tokens, which leaves room to thin out what is over-represented; the shares of sources,
#: languages and topics move from their own (power 1) towards equal ones (power 0).
MIX_SHARE, MIX_POWER = 0.9, 0.85
#: Share of a text that must be left once its repeated passages are cut.
LEAST_LEFT = 0.2


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{name}`") for name in docs.columns]


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents that are not among the dropped ids; rows without an id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*_columns(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. Null and empty texts are judged like others."""
    return _without(docs, score_quality(docs, read_table(spark, tables_dir, "labels")).where("not accepted"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut repeated passages, and count the characters of shorter texts anew.

    Documents of which less than a fifth is left were copies of others, and go. Texts in which nothing repeats, null and
    empty ones included, stay as they are.
    """
    cut = drop_repeated_passages(docs.withColumn("chars before", F.length("text"))).where(F.expr(f"cut_windows = 0 or length(trim(text)) >= {LEAST_LEFT} * `chars before`"))
    n_chars = F.when(F.col("cut_windows") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", n_chars).select(*_columns(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies. Texts without words are no copies of each other."""
    return _without(docs, near_duplicate_groups(docs).where("not kept"))


def sample_target_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample nine tenths of all tokens, with somewhat more even shares of sources, languages and topics.

    Texts without tokens, null and empty ones, are never sampled.
    """
    return _without(docs, mix_documents(docs, power=MIX_POWER, keep_share=MIX_SHARE).where("not sampled"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 1,024 tokens; a null text gives its end mark alone."""
    return packed_sequences(docs, vocabulary("byte_bpe_50k.tiktoken"), vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_passages),
    ("near dedup", keep_one_of_near_copies),
    ("source mixing", sample_target_mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        with short_lived():
            docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"), lasting=True)
    return docs
