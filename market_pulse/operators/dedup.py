"""Keep one row per key under an explicit survivor rule.

``row_number() ... = 1`` is planned by Spark with a ``WindowGroupLimit`` on
both sides of the shuffle, so repeated keys are thinned map-side before the
exchange; a key that holds a large share of the rows does not travel whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (nulls form one key value): the first by ``order``.

    ``order`` should end in enough tie-breakers to make the survivor
    repeatable; rows tied on every sort column may resolve to any of them.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _repeatable(df: DataFrame, used: Sequence[str]) -> list[Column]:
    """Every other column, ascending with nulls last: rows tied on the rule
    still resolve the same way on every run and in every merge."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in used]


def latest_wins(df: DataFrame, keys: Sequence[str], at: str = "ingested_at", tiebreak: str = "_source_file") -> DataFrame:
    """Survivor: latest ``at`` (nulls last), then greatest ``tiebreak``, then the rest of the row."""
    rule = [F.col(at).desc_nulls_last(), F.col(tiebreak).desc_nulls_last()]
    return keep_first(df, keys, rule + _repeatable(df, [*keys, at, tiebreak]))


def earliest_wins(df: DataFrame, keys: Sequence[str], at: str = "ingested_at", tiebreak: str = "_source_file") -> DataFrame:
    """Survivor: earliest ``at`` (nulls first), then least ``tiebreak``, then the rest of the row."""
    rule = [F.col(at).asc_nulls_first(), F.col(tiebreak).asc_nulls_last()]
    return keep_first(df, keys, rule + _repeatable(df, [*keys, at, tiebreak]))
