"""Document quality by co-training two classifiers: one sees the text's content, the other the page's metadata."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_pulse.llm.quality_views import VIEWS, Linear, document_views, view_odds, view_scores
from market_pulse.llm.storage import staged

_ODDS = ", ".join(f"{view} double" for view in VIEWS)


def _fit(rows: DataFrame, features: Column) -> Linear:
    model = LogisticRegression(regParam=1e-3, maxIter=40).fit(rows.select(F.col("label").cast("double").alias("label"), features.alias("features")))
    return model.coefficients.toArray(), model.intercept


def _draw(column: str, salt: int) -> Column:
    """A fixed random number from 0 to 1 for each id."""
    return F.pmod(F.xxhash64(column, F.lit(salt)), F.lit(1 << 30)) / float(1 << 30)


def _confident_rows(odds: DataFrame, known: DataFrame, least_odds: float, most_rows: int) -> DataFrame:
    """For each teacher (``teacher``), about ``most_rows`` random ids of either class (``label``) that it is sure of and that have no label yet."""
    sure = {(view, label): (F.col(view) >= least_odds) if label else (F.col(view) <= -least_odds) for view in VIEWS for label in (0, 1)}
    counts = odds.agg(*[F.count_if(condition) for condition in sure.values()]).first()
    picks = [odds.where(condition & (_draw("doc_id", 3) < most_rows / max(1, count))).select("doc_id", F.lit(view).alias("teacher"), F.lit(label).alias("label"))
             for ((view, label), condition), count in zip(sure.items(), counts)]
    picks = staged(reduce(DataFrame.union, picks), "confident")
    labelled = known.join(F.broadcast(picks.select("doc_id")), "doc_id", "left_semi").select("doc_id")  # few, as the picks are
    return picks.join(F.broadcast(labelled), "doc_id", "left_anti")


def score_quality(documents: DataFrame, labels: DataFrame, rounds: int = 3, labelled_rows: int = 20_000, exchanged_rows: int = 4_000,
                  confident: float = 0.98, threshold: float = 0.5) -> DataFrame:
    """The probability that each document is of good quality, and whether it is accepted.

    ``documents`` gives ``doc_id``, ``text``, ``source`` and ``lang``; ``labels`` gives ``doc_id`` and ``quality`` (1 good, 0
    poor). Returns ``doc_id``, ``content_score``, ``metadata_score``, ``quality_score`` and ``accepted`` (``quality_score`` of at
    least ``threshold``) for every row.

    Fits on a random sample of at most about ``labelled_rows`` labelled documents; a quarter of it is held out. In each round
    both classifiers score all documents, and each hands the other up to about ``exchanged_rows`` unlabelled ones of either
    class that it is ``confident`` of. On the held-out rows, a last regression calibrates both views into one probability.

    Null and empty texts are scored as texts without words, and null sources and languages are values like others. Rows
    without a ``doc_id`` are scored but never learnt from. Repeated rows get equal scores. Labels that are null are left
    out, as are documents with contradicting labels. Unless the labels hold enough of both classes to fit and hold out,
    nothing can be learnt: all scores are null and all documents are accepted.
    """
    views = staged(documents.select(F.col("doc_id").cast("long"), "text", "source", "lang").mapInArrow(
        document_views, "doc_id long, content array<float>, metadata array<float>"), "views")
    known = staged(labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("quality").alias("label"), F.max("quality").alias("other")).where("label = other").drop("other"), "known")
    share = min(1.0, labelled_rows / max(1, known.count()))
    # Only ids are broadcast, and by the row limits above they are few whatever the size of the tables.
    sample = staged(views.join(F.broadcast(known.where(_draw("doc_id", 1) < share)), "doc_id").withColumn("held_out", _draw("doc_id", 2) < 0.25), "labelled")
    if sample.groupBy("label", "held_out").count().count() < 4:
        score = F.lit(None).cast("double")
        return views.select("doc_id", score.alias("content_score"), score.alias("metadata_score"), score.alias("quality_score"), F.lit(True).alias("accepted"))

    taught = sample.where("not held_out")
    models = {view: _fit(taught, array_to_vector(view)) for view in VIEWS}
    least_odds = float(np.log(confident / (1 - confident)))
    for _ in range(rounds):
        odds = staged(views.where("doc_id is not null").mapInArrow(view_odds(models), f"doc_id long, {_ODDS}"), "odds")
        lessons = staged(views.join(F.broadcast(_confident_rows(odds, known, least_odds, exchanged_rows)), "doc_id"), "lessons")
        for learner, teacher in (VIEWS, VIEWS[::-1]):
            models[learner] = _fit(taught.select("label", learner).union(lessons.where(F.col("teacher") == teacher).select("label", learner)), array_to_vector(learner))

    held_out = sample.where("held_out").select(F.col("label").cast("long"), *VIEWS).mapInArrow(view_odds(models), f"label long, {_ODDS}")
    judge = _fit(held_out, array_to_vector(F.array(*VIEWS)))
    scored = views.mapInArrow(view_scores(models, judge), "doc_id long, content_score double, metadata_score double, quality_score double")
    return scored.withColumn("accepted", F.col("quality_score") >= threshold)
