"""Quality rules: limits on a document's statistics, and boosted trees over them that respect the direction of each rule."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_pulse.llm.storage import staged
from market_pulse.llm.text_statistics import COUNTS, FEATURES, counted
from market_pulse.llm.trees import Trees, constant, flat_tree, scored_rows, unexplained
from market_pulse.session import scratch_dir

#: Features of which more is never better: marks, repeated lines and repeated passages.
FALLING = ("symbols_per_word", "repeated_line_share", "repeated_word_share")
_COUNTED = f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}"


def train(labelled: DataFrame, rounds: int = 8, depth: int = 4, rate: float = 0.5) -> Trees:
    """Boosted trees fitted to ``features`` and ``label`` (1 good, 0 poor), with the ``FALLING`` features held to their direction.

    Each tree is fitted to what the trees before it, as held to their directions, leave unexplained.
    """
    spark, path = labelled.sparkSession, scratch_dir(labelled.sparkSession, "trees")
    trees, directions = constant(0.0), {FEATURES.index(name): -1 for name in FALLING}
    learner = DecisionTreeRegressor(maxDepth=depth, minInstancesPerNode=5, weightCol="weight", seed=5)
    for number in range(rounds):
        rest = labelled.select("features", F.col("label").cast("double")).mapInArrow(unexplained(trees), "features array<double>, label double, weight double")
        learner.fit(rest.withColumn("features", array_to_vector("features"))).save(f"{path}/{number}")
        trees += flat_tree(spark.read.parquet(f"{path}/{number}/data").toPandas(), rate, depth, directions)
    return trees


def judge_by_rules(documents: DataFrame, labels: DataFrame, labelled_rows: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """Every document's statistics, and whether the rules keep it.

    ``documents`` gives ``doc_id`` and ``text``; ``labels`` gives ``doc_id`` and ``quality`` (1 good, 0 poor). Returns ``doc_id``,
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (filled lines equal to an earlier one),
    ``n_repeat_words`` (words in passages of eight that the text has more than once), ``base_failed`` (fewer than 20 words, or
    more than 30 % of them repeated), ``score`` and ``kept``: no document that fails the base rules, and of the others those
    with a score, the chance of good quality, of at least ``threshold``.

    The trees learn from a random sample of at most about ``labelled_rows`` labelled documents. Labels that are null or
    contradict each other are left out. Without labels of both kinds nothing is learnt: the score is null and the base
    rules decide alone. Null texts count as empty. Repeated rows, and rows without a ``doc_id``, each get their result.
    """
    statistics = staged(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        counted, f"{_COUNTED}, features array<double>"), "statistics")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("label"), F.max("quality").alias("other")).where("label = other").drop("other")
    share = min(1.0, labelled_rows / max(1, known.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / float(1 << 30) < share
    few = F.broadcast(known.where(drawn))  # by the row limit, whatever the size of the tables
    sample = staged(statistics.select("doc_id", "features").join(few, "doc_id"), "labelled")
    if sample.select("label").distinct().count() < 2:
        scored = statistics.drop("features").withColumn("score", F.lit(None).cast("double"))
    else:
        scored = statistics.mapInArrow(scored_rows(train(sample)), f"{_COUNTED}, score double")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return scored.select("doc_id", *COUNTS, failed.alias("base_failed"), "score", (~failed & (F.coalesce("score", F.lit(1.0)) >= threshold)).alias("kept"))
