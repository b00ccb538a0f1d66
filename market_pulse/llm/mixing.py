"""Sampling documents so that sources, languages and topics reach target shares of all tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_pulse.llm.storage import staged

#: Topics by the patterns that mark them; the first that matches counts, and other texts are "general".
TOPICS = {
    "legal": r"(?i)licen[cs]e|copyright|warrant(y|ies)",
    "credentials": r"(?i)\b(token|password|secret|api[_ ]?key)\b\W{1,4}\w",
    "contact": r"\w@\w+\.\w|\+\d+ \(\d+\)",
}


def topic_of(text: Column) -> Column:
    found = F.lit("general")
    for topic, pattern in reversed(TOPICS.items()):
        found = F.when(text.rlike(pattern), topic).otherwise(found)
    return found


def tempered_shares(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares (``value``, ``share``) between those of the corpus (power 1) and equal ones (power 0)."""
    totals = cells.groupBy(F.col(column).alias("value")).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("part"))
    return totals.select("value", (F.col("part") / totals.agg(F.sum("part").alias("all")).select("all").scalar()).alias("share"))


def rake(cells: DataFrame, shares: dict[str, DataFrame], tolerance: float = 1e-4, most_passes: int = 50) -> DataFrame:
    """Iterative proportional fitting: weights for the cells whose sums meet the target shares of every column.

    ``cells`` has the columns that ``shares`` names, and ``tokens``. Each target has ``value`` and ``share``; shares are
    scaled to those values that occur, and a value without a target gets no weight. Returns the cells with ``weight``,
    which adds up to 1. Ends when no share is off by more than ``tolerance``, or after ``most_passes`` where targets
    contradict each other.
    """
    for column, target in shares.items():
        target = target.select(F.col("value").alias("target value"), F.col("share").alias(f"share of {column}"))
        cells = cells.join(target, F.col(column).eqNullSafe(F.col("target value")), "left").drop("target value")
    cells = staged(cells.fillna(0.0, [f"share of {c}" for c in shares]).withColumn("weight", F.col("tokens").cast("double")), "cells")
    total = lambda column: F.sum("weight").over(Window.partitionBy(column))
    for _ in range(most_passes):
        for column in shares:
            cells = cells.withColumn("weight", F.coalesce(F.try_divide(F.col("weight") * F.col(f"share of {column}"), total(column)), F.lit(0.0)))
        cells = staged(cells, "cells")
        off = [F.max(F.abs(F.col(f"share of {c}") - F.col(f"sum of {c}"))) for c in shares]
        sums = cells.where("weight > 0").select("*", *[total(c).alias(f"sum of {c}") for c in shares])
        if (sums.agg(F.greatest(*off, F.lit(0.0))).first()[0] or 0.0) <= tolerance:
            break
    everything = cells.agg(F.sum("weight").alias("all")).select("all").scalar()
    return cells.drop(*[f"share of {c}" for c in shares]).withColumn("weight", F.coalesce(F.try_divide("weight", everything), F.lit(0.0)))


def calibrated_rates(cells: DataFrame, keep_share: float, passes: int = 30) -> DataFrame:
    """The probability of each cell's documents: in proportion to weight for each token, at most 1, for the wanted total."""
    cells = staged(cells.withColumn("rate", F.coalesce(F.try_divide(F.col("weight"), F.col("tokens")), F.lit(0.0))), "rates")
    wanted = keep_share * float(cells.agg(F.sum("tokens")).first()[0] or 0)
    scale = wanted
    for _ in range(passes):
        taken = cells.agg(F.sum(F.col("tokens") * F.least(F.lit(1.0), F.col("rate") * scale))).first()[0] or 0.0
        if taken <= 0 or taken >= 0.999 * wanted:
            break
        scale *= wanted / taken
    return cells.withColumn("probability", F.least(F.lit(1.0), F.col("rate") * scale)).drop("rate")


def mix_documents(documents: DataFrame, shares: dict[str, DataFrame] | None = None, power: float = 0.7, keep_share: float = 0.5, seed: int = 1) -> DataFrame:
    """Decide for every document whether it is sampled, so that the sample has the target shares of tokens.

    Reads ``doc_id``, ``text``, ``source`` and ``lang``. Returns ``doc_id``, ``source``, ``lang``, ``topic``, ``tokens`` (a
    quarter of the bytes in UTF-8, rounded up), ``probability`` and ``sampled``. Without ``shares`` the targets lie between the
    corpus's own shares and equal ones, by ``power``. ``keep_share`` is the share of all tokens to keep; where a small
    group would have to repeat documents to meet its target, it is kept whole and the others fill up.

    A null source, language or topic is a value like any other. Null and empty texts have no tokens: they are never
    sampled. The choice depends on ``doc_id``, size and ``seed`` alone, so it is the same on every run; rows that
    repeat a document are sampled together. An empty table gives an empty result.

    Documents are counted by source, language and topic, and the fitting works on those counts alone.
    """
    tokens = F.ceil(F.octet_length("text") / 4)
    counted = staged(documents.select("doc_id", "source", "lang", F.when(F.col("text").isNotNull(), topic_of(F.col("text"))).alias("topic"),
                                      F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens")), "counted")
    by = ["source", "lang", "topic"]
    cells = staged(counted.groupBy(*by).agg(F.sum("tokens").alias("tokens")), "cells").where("tokens > 0")
    rates = calibrated_rates(rake(cells, shares or {column: tempered_shares(cells, column, power) for column in by}), keep_share)

    draw = F.pmod(F.xxhash64("doc_id", "tokens", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    rate = rates.select(*[F.col(c).alias(f"cell {c}") for c in by], "probability")
    same = [F.col(c).eqNullSafe(F.col(f"cell {c}")) for c in by]
    joined = counted.join(rate, same, "left").withColumn("probability", F.when(F.col("tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(0.0))
    return joined.select("doc_id", *by, "tokens", "probability", (draw < F.col("probability")).alias("sampled"))
