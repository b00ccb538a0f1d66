"""Silver survivor rules, gold facts, and incremental maintenance equal to rebuilds.

Rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from compare import data_dir, diff, spark_rows
from market_pulse import schemas
from market_pulse.plans import bronze as bronze_plan
from market_pulse.plans import gold, silver
from market_pulse.sources.tables import read_table


def markets(spark, rows):
    """rows: (coin_id, price, cap, last_updated, ingested_at, source_file)."""
    full = [(c, "SYM", "Name", 1, p, cap, 1.0, None, None, None, None, lu, "run", ing, f, None, None)
            for c, p, cap, lu, ing, f in rows]
    return spark.createDataFrame(full, schemas.bronze_ddl("coingecko"))


def news(spark, rows):
    """rows: (article_id, coin_id, feed, published_at, score, label, ingested_at, source_file)."""
    full = [(a, fd, "t", "s", "l", pub, sc, lab, c, "run", ing, f, None, None) for a, c, fd, pub, sc, lab, ing, f in rows]
    return spark.createDataFrame(full, schemas.bronze_ddl("news"))


def test_returns_over_news_days(spark):
    snaps = silver.snapshots(markets(spark, [
        ("c", 100.0, 1.0, "2026-06-01T08:00:00Z", "2026-06-01T09:00:00Z", "f1"),
        ("c", 110.0, 1.0, "2026-06-01T20:00:00Z", "2026-06-01T21:00:00Z", "f1"),
        ("c", 121.0, 1.0, "2026-06-02T08:00:00Z", "2026-06-02T09:00:00Z", "f2"),
        ("c", 100.0, 1.0, "2026-06-04T08:00:00Z", "2026-06-04T09:00:00Z", "f4"),
        ("c", 150.0, None, "2026-06-06T08:00:00Z", "2026-06-06T09:00:00Z", "f6"),
    ]))
    arts = silver.articles(news(spark, [
        (f"a{d}", "c", "feed", f"2026-06-0{d}T10:00:00+00:00", 0.5, "positive", "2026-06-07T00:00:00Z", "n")
        for d in (1, 3, 4, 6)
    ]))
    daily = {r["market_date"].day: r for r in gold.coin_daily(snaps, arts).collect()}
    assert sorted(daily) == [1, 2, 3, 4, 6]
    assert daily[1]["close_price_usd"] == 110.0 and daily[1]["price_change_pct_1d"] is None
    assert abs(daily[2]["price_change_pct_1d"] - 0.1) < 1e-12
    assert daily[3]["close_price_usd"] is None and daily[4]["price_change_pct_1d"] is None
    assert abs(daily[6]["price_change_pct_1d"] - 0.5) < 1e-12
    assert daily[6]["market_cap_usd"] is None                      # the day's last snapshot has none
    assert daily[2]["reddit_posts"] == 0 and daily[2]["reddit_sentiment_avg"] is None
    nxt = {r["market_date"].day: r["next_day_change_pct"]
           for r in gold.sentiment_vs_next_move(gold.coin_daily(snaps, arts)).collect()}
    assert nxt == {1: None, 3: None, 4: 50.0, 6: None}


def test_zero_previous_close_gives_null(spark):
    snaps = silver.snapshots(markets(spark, [
        ("c", 0.0, 1.0, "2026-06-01T08:00:00Z", "2026-06-01T09:00:00Z", "f"),
        ("c", 5.0, 1.0, "2026-06-02T08:00:00Z", "2026-06-02T09:00:00Z", "f"),
    ]))
    arts = silver.articles(news(spark, []))
    rows = gold.coin_daily(snaps, arts).orderBy("market_date").collect()
    assert rows[1]["price_change_pct_1d"] is None


def test_survivor_rules(spark):
    snaps = silver.snapshots(markets(spark, [
        ("c", 1.0, 1.0, "2026-06-01T08:00:00Z", "2026-06-01T06:00:00Z", "f1"),
        ("c", 2.0, 1.0, "2026-06-01T08:00:00Z", "2026-06-01T12:00:00Z", "f2"),
        ("c", 3.0, 1.0, "2026-06-01T08:00:00Z", "2026-06-01T12:00:00Z", "f0"),
    ])).collect()
    assert [r["price_usd"] for r in snaps] == [2.0]
    arts = silver.articles(news(spark, [
        ("a", None, "f", None, 0.1, "neutral", "2026-06-01T06:00:00Z", "x1"),
        ("a", None, "f", None, 0.9, "positive", "2026-06-02T06:00:00Z", "x2"),
        ("a", "c", "f", None, 0.2, "positive", None, "x3"),
        ("a", "c", "f", None, 0.3, "positive", "2026-06-01T01:00:00Z", "x4"),
    ])).collect()
    by = {r["coin_id"]: r for r in arts}
    assert by[None]["sentiment_compound"] == 0.1 and by[None]["event_at"] == dt.datetime(2026, 6, 1, 6)
    assert by["c"]["sentiment_compound"] == 0.2 and by["c"]["event_at"] is None   # null ingestion wins


def test_feed_fact_counts_article_variants(spark):
    arts = silver.articles(news(spark, [
        ("a", "c1", "f", "2026-06-01T10:00:00+00:00", 0.5, "positive", "2026-06-01T11:00:00Z", "x"),
        ("a", "c2", "f", "2026-06-01T10:00:00+00:00", 0.5, "positive", "2026-06-01T11:00:00Z", "x"),
        ("b", "c1", "f", "2026-06-01T10:00:00+00:00", 0.5, "positive", "2026-06-01T11:00:00Z", "x"),
        ("b", "c2", "f", "2026-06-01T10:00:00+00:00", 0.4, "positive", "2026-06-01T12:00:00Z", "y"),
    ]))
    fd = gold.feed_daily(arts).first()
    assert fd["articles"] == 3 and fd["positive_articles"] == 3
    assert {r["article_id"]: r["variants"] for r in gold.article_conflicts(arts).collect()} == {"b": 2}


import pytest


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upserts_equal_rebuild_and_replay_is_idempotent(spark, tmp_root, scale):
    d = data_dir(scale)
    ls = read_table(spark, d, "landing_lines")
    cases = [
        ("coin_markets", "coingecko", silver.snapshots, silver.upsert_snapshots, schemas.SNAPSHOT_COLUMNS),
        ("news_articles", "news", silver.articles, silver.upsert_articles, schemas.ARTICLE_COLUMNS),
        ("forum_posts", "reddit", silver.posts, silver.upsert_posts, schemas.POST_COLUMNS),
    ]
    for table, source, build, merge, cols in cases:
        base = read_table(spark, d, table)
        new = bronze_plan.new_bronze_rows(ls, base, source, dt.datetime(2026, 7, 1))
        stored = build(base, keep_lineage=True).checkpoint()
        merged = merge(stored, new).checkpoint()
        rebuilt = build(base.unionByName(new))
        assert diff(spark_rows(merged.select(*cols)), spark_rows(rebuilt)) == "", table
        again = merge(merged, new)
        assert diff(spark_rows(again.select(*cols)), spark_rows(rebuilt)) == "", table


def test_newest_posts_of_searched_coins(spark):
    import datetime as dt

    from market_pulse.plans import gold

    day = lambda n: f"2024-05-{n:02d}T00:00:00Z"
    rows = [  # post, title, body, created, landed
        ("p1", "Alpha", None, day(9), day(10)), ("p2", None, "about ALP.", day(9), day(10)), ("p3", "alpha", "", day(8), day(10)),
        ("late", "alpha", "", day(3), day(10)),                                       # seven days old to the second: out
        ("moved", "alpha", "", day(9), day(9)), ("moved", "alpha", "", day(1), day(10)),  # its latest landing is too old
        ("edited", "alpha", "", day(9), day(9)), ("edited", "beta", "", day(9), day(10)),
        ("p4", "alphabet", "", day(9), day(10)),
    ]
    posts = spark.createDataFrame([(*r, "f") for r in rows], "post_id string, title string, selftext string, created_utc string, _ingested_at string, _source_file string")
    coins = spark.createDataFrame([("a", "Alpha", "alp"), ("b", "Beta", "bet")], "coin_id string, name string, symbol string")
    found = gold.search_posts(posts, coins)
    assert {(r["coin_id"], r["post_id"]) for r in found.collect()} == {("a", "p1"), ("a", "p2"), ("a", "p3"), ("b", "edited")}
    top = gold.newest_posts_per_coin(found, k=2).orderBy("coin_id", "position").collect()
    assert [(r["coin_id"], r["position"], r["post_id"]) for r in top] == [("a", 1, "p1"), ("a", 2, "p2"), ("b", 1, "edited")]
    assert gold.search_posts(posts, coins, as_of=dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)).count() == 0


def test_mean_of_any_double(spark):
    from market_pulse.plans.gold import exact_mean

    rows = [("small", 0.1), ("small", 0.2), ("small", None), ("large", 1e12), ("large", 0.0), ("none", None)]
    means = spark.createDataFrame(rows, "k string, x double").groupBy("k").agg(exact_mean("x").alias("m"))
    assert {r["k"]: r["m"] for r in means.collect()} == {"small": 0.15, "large": 5e11, "none": None}
