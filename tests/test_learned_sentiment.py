"""The scorer that learns from price moves, on made-up articles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from market_pulse.plans import learned_sentiment

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SPLIT = START + dt.timedelta(days=60)


def history(spark, count=100, late="plain words", late_rise=True):
    """An article a day about a coin that rises after 'gleams' and falls after 'cracks'; hourly prices around it."""
    articles, prices = [], []
    for day in range(count):
        at, rises = START + dt.timedelta(days=2 * day), day % 2 == 0
        before_split = at < SPLIT
        title = f"The stone {'gleams' if rises else 'cracks'} in town {day % 7}" if before_split else late
        if not before_split:
            rises = late_rise
        articles.append((f"a{day}", "opal", "f", title, None if day % 3 else "Short summary", "l", at, 0.3, "positive", at, at))
        for hours, price in ((-1, 100.0), (24, 110.0 if rises else 90.0)):
            prices.append(("opal", price, at + dt.timedelta(hours=hours)))
    articles += [("blank", "opal", "f", " ", None, "l", None, 0.5, "positive", START, START), ("new", None, "f", "it gleams", None, "l", None, None, None, START, START),
                 ("bad", None, "f", "it cracks", None, "l", None, None, None, START, START), ("again", "jade", "f", "it gleams", None, "l", None, None, None, START, START)]
    news = spark.createDataFrame(articles, "article_id string, coin_id string, feed string, title string, summary string, link string, published_at timestamp, "
                                 "sentiment_compound double, sentiment_label string, ingested_at timestamp, event_at timestamp")
    return news, spark.createDataFrame(prices, "coin_id string, price_usd double, last_updated_at timestamp")


def scores(df):
    return {(r["article_id"], r["coin_id"]): (r["role"], r["sentiment_compound"], r["sentiment_label"]) for r in df.collect()}


def test_words_before_rises_score_higher(spark, tmp_root):
    news, prices = history(spark)
    got = scores(learned_sentiment.retuned(news, prices, f"{tmp_root}/a", SPLIT))
    assert len(got) == news.count() and got["blank", "opal"][1:] == (None, None)
    assert got["new", None][1] > 0.05 > -0.05 > got["bad", None][1] and got["new", None][2] == "positive"
    assert got["new", None][1:] == got["again", "jade"][1:]                  # equal texts, equal scores
    roles = {role: sorted(int(i[1:]) for (i, _), v in got.items() if v[0] == role and i[1:].isdigit()) for role in ("train", "test")}
    assert roles == {"train": list(range(30)), "test": list(range(30, 100))}  # the reaction of day 58 is known on day 59
    report = {r["score"]: (r["articles"], r["agreeing"]) for r in spark.read.parquet(f"{tmp_root}/a/agreement").collect()}
    assert report["stored"] == (70, 1.0)

    scorer = learned_sentiment.load_scorer(f"{tmp_root}/a")                    # no training for later text
    assert scores(learned_sentiment.score(news.withColumn("role", F.lit("later")), scorer))["new", None][1] == got["new", None][1]
    other = learned_sentiment.retuned(*history(spark, late="the stone cracks", late_rise=True), f"{tmp_root}/b", SPLIT)
    assert abs(scores(other)["bad", None][1] - got["bad", None][1]) < 2e-4     # rows after the split teach nothing


def test_nothing_is_learnt_without_rises_and_falls(spark, tmp_root):
    news, prices = history(spark)
    got = scores(learned_sentiment.retuned(news, prices.withColumn("price_usd", F.lit(5.0)), tmp_root, SPLIT))
    assert {v[1:] for v in got.values()} == {(None, None)} and {v[0] for v in got.values()} == {"train", "test", None}


def test_the_default_split_lies_at_four_fifths(spark):
    rows = [(START, 0.1), (START + dt.timedelta(seconds=11), 0.2), (START + dt.timedelta(days=9), None)]
    reacted = spark.createDataFrame(rows, "event_at timestamp, reaction double")
    assert learned_sentiment.default_split(reacted) == START + dt.timedelta(seconds=8)
    assert learned_sentiment.default_split(reacted.filter("reaction is null")) is None
