"""Sentiment label rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE_AT = 0.05
NEGATIVE_AT = -0.05
LABELS = ("positive", "neutral", "negative")


def sentiment_label(score: Column, positive_at: float = POSITIVE_AT, negative_at: float = NEGATIVE_AT) -> Column:
    """'positive' at or above +0.05, 'negative' at or below -0.05, else 'neutral'.

    Thresholds are inclusive and apply to any value; a null score gives a
    null label.
    """
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score >= positive_at, F.lit("positive"))
        .when(score <= negative_at, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )
