"""News sentiment learnt from prices: which words went with a rise in the day after an article.

A logistic regression over hashed words learns from reactions that were known before a split in time. Articles from the
split on test it. The fitted model is stored, so later runs score new text without training.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_pulse.functions.labels import sentiment_label
from market_pulse.plans import gold
from market_pulse.session import materialize

#: Share of the time span of all reactions that comes before the split, in tenths.
TRAINING_TENTHS = 8
WORD_SLOTS = 1 << 18


def _text() -> Column:
    return F.concat_ws(" ", "title", "summary")


def reactions(articles: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every article row with its coin's price change in the next 24 hours (``reaction``) and the time it was known (``after_at``)."""
    moved = gold.news_price_reaction(articles, snapshots).select("article_id", "coin_id", F.col("price_change").alias("reaction"), "after_at")
    return articles.join(moved, ["article_id", "coin_id"], "left")


def default_split(reacted: DataFrame) -> dt.datetime | None:
    """The second at which four fifths of the time span of all reactions are over; None without any."""
    at = F.unix_micros("event_at")
    first, last = reacted.filter("reaction is not null").agg(F.min(at), F.max(at)).first()
    if first is None:
        return None
    return dt.datetime.fromtimestamp((first + (last - first) * TRAINING_TENTHS // 10) // 1_000_000, dt.timezone.utc)


def with_roles(reacted: DataFrame, split_at: dt.datetime | None) -> DataFrame:
    """Add ``role``: 'train' where the reaction was known before the split, 'test' where the article came after it, else null."""
    known, split = F.col("reaction").isNotNull(), F.lit(split_at).cast("timestamp")
    return reacted.withColumn("role", F.when(known & (F.col("after_at") < split), "train").when(known & (F.col("event_at") >= split), "test"))


def train_scorer(rows: DataFrame) -> PipelineModel | None:
    """Learn how title and summary go with a rise (``reaction`` above 0). None unless there are both rises and others."""
    rows = rows.select(_text().alias("text"), (F.col("reaction") > 0).cast("double").alias("rise"))
    if rows.select("rise").distinct().count() < 2:
        return None
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    counts = HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_SLOTS, binary=True)
    learner = LogisticRegression(featuresCol="counts", labelCol="rise", regParam=0.01, standardization=False, maxIter=50)
    return Pipeline(stages=[words, counts, learner]).fit(rows)


def load_scorer(folder: str) -> PipelineModel:
    """The scorer that ``retuned`` stored."""
    return PipelineModel.load(f"{folder}/scorer")


def score(articles: DataFrame, scorer: PipelineModel | None) -> DataFrame:
    """Replace ``sentiment_compound`` and ``sentiment_label`` by what the scorer says: near 1 if a rise is likely, near -1 if not.

    Null where title and summary are blank, and everywhere without a scorer.
    """
    if scorer is None:
        compound = articles.withColumn("sentiment_compound", F.lit(None).cast("double"))
    else:
        chance = vector_to_array("probability")[1]
        found = F.when(_text().rlike(r"[^\s\p{Z}]"), F.round(2 * chance - 1, 4))
        compound = scorer.transform(articles.withColumn("text", _text())).withColumn("sentiment_compound", found).select(*articles.columns)
    return compound.withColumn("sentiment_label", sentiment_label(F.col("sentiment_compound")))


def agreement(scored: DataFrame) -> DataFrame:
    """On the test rows, how often the ``new`` and the ``stored`` score have the sign of the price move: ``score, articles, agreeing``.

    Rows whose score is null or 0 take no side and are not counted.
    """
    sides = scored.filter("role = 'test'").select(
        "reaction", F.explode(F.create_map(F.lit("new"), "sentiment_compound", F.lit("stored"), "stored_compound")).alias("score", "value"))
    agrees = (F.col("value") > 0) == (F.col("reaction") > 0)
    return sides.filter("value != 0").groupBy("score").agg(F.count("*").alias("articles"), F.avg(agrees.cast("double")).alias("agreeing"))


def retuned(articles: DataFrame, snapshots: DataFrame, folder: str, split_at: dt.datetime | None = None) -> DataFrame:
    """Train on past reactions, store scorer and report in ``folder``, and score all articles anew.

    Returns ``article_id, coin_id, role, sentiment_compound, sentiment_label`` for every row of the silver articles.
    ``folder`` must not hold a scorer yet.
    """
    reacted = materialize(reactions(articles, snapshots))
    rows = with_roles(reacted, split_at or default_split(reacted))
    scorer = train_scorer(rows.filter("role = 'train'"))
    if scorer is not None:
        scorer.save(f"{folder}/scorer")
    scored = score(rows.withColumn("stored_compound", F.col("sentiment_compound")), scorer)
    agreement(scored).write.parquet(f"{folder}/agreement")
    return scored.select("article_id", "coin_id", "role", "sentiment_compound", "sentiment_label")
