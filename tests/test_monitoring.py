"""Price reactions, the market overview and freshness, with values worked out by hand.

Rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from market_pulse.plans import freshness, gold


def at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def test_price_reaction_looks_across_days(spark):
    snaps = spark.createDataFrame(
        [("fern", at(1, 8), 10.0), ("fern", at(1, 20), 20.0), ("fern", at(2, 20), 30.0), ("fern", at(9), 5.0), ("fern", at(3), -1.0),
         ("moss", at(4), 7.0), ("moss", None, 9.0)], "coin_id string, last_updated_at timestamp, price_usd double")
    arts = spark.createDataFrame(
        [("same times", "fern", at(1, 20), 0.5), ("far snapshots", "fern", at(3, 1), None), ("none before", "fern", at(1, 7), 0.1),
         ("none after", "moss", at(5), 0.1), ("undated", "moss", None, 0.1), ("untagged", None, at(1), 0.1)],
        "article_id string, coin_id string, event_at timestamp, sentiment_compound double")
    got = {r["article_id"]: (r["price_before"], r["before_at"], r["price_after"], r["after_at"], r["price_change"])
           for r in gold.news_price_reaction(arts, snaps).collect()}
    assert got == {
        "same times": (20.0, at(1, 20), 30.0, at(2, 20), 0.5),
        "far snapshots": (30.0, at(2, 20), 5.0, at(9), 5 / 30 - 1),
        "none before": (None, None, 30.0, at(2, 20), None),
        "none after": (7.0, at(4), None, None, None),
        "undated": (None,) * 5,
    }


def test_freshness_counts_each_collection_once(spark):
    ddl = "{} string, _ingested_at string"
    tables = {
        "coin_markets": spark.createDataFrame(
            [("fern", "2026-03-01T00:00:00Z")] * 2 + [("fern", "2026-03-01T06:30:00Z"), ("moss", "2026-03-03T00:00:00Z"), ("reed", "soon")], ddl.format("coin_id")),
        "news_articles": spark.createDataFrame([("daily", "2026-03-02T12:00:00Z")], ddl.format("feed")),
        "forum_posts": spark.createDataFrame([], ddl.format("coin_id")),
    }
    got = {(r[0], r[1]): tuple(r[2:]) for r in freshness.source_freshness(tables).collect()}
    assert got == {
        ("coin_markets", None): (3, at(3), 0.0, 41.5, False),
        ("coin_markets", "fern"): (2, dt.datetime(2026, 3, 1, 6, 30), 41.5, 6.5, True),
        ("coin_markets", "moss"): (1, at(3), 0.0, None, False),
        ("coin_markets", "reed"): (0, None, None, None, True),
        ("news_articles", None): (1, at(2, 12), 12.0, None, False),
        ("news_articles", "daily"): (1, at(2, 12), 12.0, None, False),
        ("forum_posts", None): (0, None, None, None, True),
    }
    early = {(r[0], r[1]): r["collections"] for r in freshness.source_freshness(tables, as_of=at(2)).collect()}
    assert early["coin_markets", None] == 2 and early["coin_markets", "moss"] == 0


def test_overview_counts_articles_and_posts_once(spark):
    snaps = spark.createDataFrame(
        [(c, "x", c, 1, p, cap, 1.0, t, t, "r") for c, p, cap, t in [("fern", 1.0, 10.0, at(1)), ("fern", 2.0, 20.0, at(2)), ("moss", 4.0, None, at(1)), ("moss", 3.0, 5.0, at(2))]],
        "coin_id string, symbol string, name string, market_cap_rank long, price_usd double, market_cap_usd double, volume_24h_usd double, last_updated_at timestamp, ingested_at timestamp, run_id string")
    arts = spark.createDataFrame(
        [("a", "daily", c, at(2), 0.5, "positive") for c in ("fern", "moss")] + [("b", "weekly", None, at(2), -0.1, "neutral"), ("c", "weekly", None, at(5), None, None)],
        "article_id string, feed string, coin_id string, event_at timestamp, sentiment_compound double, sentiment_label string")
    posts = spark.createDataFrame(
        [("p", c, at(2, 3), 1, 1, 0.2) for c in ("fern", "moss")], "post_id string, coin_id string, created_at timestamp, score long, num_comments long, sentiment_compound double")
    got = [tuple(r) for r in gold.market_overview(snaps, arts, posts).orderBy("market_date").collect()]
    assert got == [
        (dt.date(2026, 3, 1), 2, 10.0, 2.0, 0, 0, 0, None, 0),
        (dt.date(2026, 3, 2), 2, 25.0, 2.0, 1, 1, 2, 0.2, 1),
        (dt.date(2026, 3, 5), 0, None, None, 0, 0, 1, None, 0),
    ]
