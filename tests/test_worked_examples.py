"""Datasets on a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from market_pulse import schemas
from market_pulse.plans import bronze, gold

UTC = dt.timezone.utc
at = lambda day, hour=0: dt.datetime(2026, 3, day, hour, tzinfo=UTC)
day = lambda n: dt.date(2026, 3, n)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def snapshots(spark):
    values = [  # coin, symbol, name, price, cap, volume, updated, ingested
        ("opal", "opl", "Opal", 10.0, 100.0, 1.0, at(1, 1), at(1, 2)), ("opal", "opl", "Opal", 14.0, 140.0, 2.0, at(1, 9), at(1, 10)),
        ("opal", "opx", "Opal X", 7.0, None, 3.0, at(2, 1), at(2, 2)), ("opal", "old", "Undated", 99.0, 1.0, 1.0, None, at(3, 1)),
        ("jade", "jd", "Opal X", 1.0, 5.0, 1.0, at(2, 5), at(2, 6))]
    df = spark.createDataFrame(values, "coin_id string, symbol string, name string, price_usd double, market_cap_usd double, volume_24h_usd double, last_updated_at timestamp, ingested_at timestamp")
    return df.selectExpr("*", "1 as market_cap_rank", "'r' as run_id")


@pytest.fixture(scope="module")
def articles(spark):
    values = [("a1", "opal", "f", 0.5, "positive", at(1, 3)), ("a2", "opal", "f", -0.1, "negative", at(1, 4)), ("a3", "opal", "g", None, None, at(2, 4)),
              ("a1", "jade", "f", 0.5, "positive", at(1, 3)), ("a4", None, "f", 0.9, "positive", at(1, 3)), ("a5", "onyx", "g", 0.2, "positive", at(4))]
    return spark.createDataFrame(values, "article_id string, coin_id string, feed string, sentiment_compound double, sentiment_label string, event_at timestamp")


@pytest.fixture(scope="module")
def posts(spark):
    values = [("p1", "opal", 5, 2, 0.4, at(1, 3)), ("p2", "opal", -3, None, None, at(1, 23)), ("p3", "opal", 1, 1, 0.1, None)]
    return spark.createDataFrame(values, "post_id string, coin_id string, score int, num_comments int, sentiment_compound double, created_at timestamp")


def test_latest_attributes_of_each_coin(snapshots):
    got = {r["coin_id"]: r for r in gold.coin_dimension(snapshots).collect()}
    assert (got["opal"]["symbol"], got["opal"]["name"], got["opal"]["latest_price_usd"], got["opal"]["latest_market_cap_usd"]) == ("opx", "Opal X", 7.0, None)
    local = lambda t: t.astimezone(UTC)
    assert local(got["opal"]["last_updated_at"]) == at(2, 1) and local(got["opal"]["first_seen_at"]) == at(1, 1)
    assert rows(gold.shared_coin_names(gold.coin_dimension(snapshots)))[0][0] == "Opal X" and len(rows(gold.shared_coin_names(gold.coin_dimension(snapshots)))) == 1


def test_daily_prices(snapshots):
    assert rows(gold.daily_prices(snapshots)) == sorted([
        ("opal", day(1), 14.0, 10.0, 14.0, 140.0, 2.0, 2), ("opal", day(2), 7.0, 7.0, 7.0, None, 3.0, 1),
        ("opal", None, None, 99.0, 99.0, None, None, 1), ("jade", day(2), 1.0, 1.0, 1.0, 5.0, 1.0, 1)], key=str)


def test_daily_news_and_posts(articles, posts):
    assert rows(gold.daily_coin_news(articles)) == sorted([
        ("opal", day(1), 2, 0.2, 1, 1), ("opal", day(2), 1, None, 0, 0), ("jade", day(1), 1, 0.5, 1, 0), ("onyx", day(4), 1, 0.2, 1, 0)], key=str)
    assert rows(gold.daily_coin_posts(posts)) == sorted([("opal", day(1), 2, 2, 2, 0.4), ("opal", None, 1, 1, 1, 0.1)], key=str)


def test_days_of_all_sources_and_coins_without_attributes(snapshots, articles, posts):
    assert rows(gold.coin_day_spine(snapshots, articles, posts)) == sorted([
        ("opal", day(1)), ("opal", day(2)), ("opal", None), ("jade", day(1)), ("jade", day(2)), ("onyx", day(4))], key=str)
    dimension = gold.coin_dimension(snapshots)
    orphans = gold.orphan_coin_days(gold.coin_daily(snapshots, articles, posts, dimension), dimension)
    assert [(r["coin_id"], r["market_date"]) for r in orphans.collect()] == [("onyx", day(4))]


def test_each_coins_share_of_a_days_news(articles):
    assert {(r["market_date"], r["coin_id"]): r["share"] for r in gold.coin_news_share(articles).collect()} == {
        (day(1), "opal"): 2 / 3, (day(1), "jade"): 1 / 3, (day(2), "opal"): 1.0, (day(4), "onyx"): 1.0}


def test_correlation_of_sentiment_and_the_next_move(spark):
    pairs = [("up", 0.1, 1.0), ("up", 0.2, 2.0), ("up", 0.4, 4.0), ("up", None, 9.0), ("down", 0.1, 3.0), ("down", 0.2, 2.0), ("down", 0.3, 1.0),
             ("few", 0.1, 1.0), ("few", 0.2, 2.0), ("flat", 0.1, 5.0), ("flat", 0.2, 5.0), ("flat", 0.3, 5.0)]
    frame = spark.createDataFrame(pairs, "coin_id string, news_sentiment double, next_day_change_pct double")
    got = {r["coin_id"]: r["correlation"] for r in gold.sentiment_price_correlation(frame).collect()}
    assert got["up"] == pytest.approx(1.0) and got["down"] == pytest.approx(-1.0) and got["few"] is None and got["flat"] is None


def landed(spark, source, *records):
    """Bronze rows from dicts; absent fields are null."""
    ddl = schemas.bronze_ddl(source)
    names = [f.split(" ")[0].strip("`") for f in ddl.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], ddl)


def test_checks_of_landed_rows(spark):
    stamp = {"_run_id": "r", "_ingested_at": "2026-03-01T00:00:00Z", "_file_modified_at": at(1), "_loaded_at": at(1, 1), "_source_file": "f1"}
    markets = landed(spark, "coingecko", {**stamp, "coin_id": "a", "last_updated": "yesterday"}, {**stamp, "coin_id": "a", "last_updated": "yesterday", "_loaded_at": at(1, 2)},
                     {**stamp, "current_price": 1.0, "last_updated": ""}, {**stamp, "coin_id": "b", "symbol": "c"}, {**stamp, "coin_id": "b", "name": "c", "_source_file": "f2", "_loaded_at": at(2)})
    news = landed(spark, "news", {**stamp, "article_id": "n", "sentiment_label": "mixed", "sentiment_compound": 0.3}, {**stamp, "sentiment_label": "neutral", "sentiment_compound": 0.05},
                  {**stamp, "article_id": "m", "sentiment_label": "negative", "sentiment_compound": -0.05})
    posts = landed(spark, "reddit", {**stamp, "post_id": "p", "coin_id": "a", "created_utc": "2026-03-01T00:00:00Z"})
    tables = {"coin_markets": markets, "news_articles": news, "forum_posts": posts}
    assert rows(bronze.null_required_fields(tables)) == sorted([
        ("coin_markets", "coin_id", 1), ("coin_markets", "current_price", 4), ("coin_markets", "last_updated", 2),
        ("news_articles", "article_id", 1), ("forum_posts", "post_id", 0), ("forum_posts", "coin_id", 0)], key=str)
    assert rows(bronze.timestamp_quarantine(tables)) == sorted([
        ("coin_markets", "f1", "a", "last_updated", "yesterday"), ("coin_markets", "f1", "a", "last_updated", "yesterday"), ("coin_markets", "f1", None, "last_updated", "")], key=str)
    assert rows(bronze.unknown_sentiment_labels(news, posts)) == [("news_articles", "mixed", 1)]
    assert [(r["record_id"], r["sentiment_label"], r["expected_label"]) for r in bronze.sentiment_label_audit(news, posts).orderBy("sentiment_label").collect()] == [
        ("n", "mixed", "positive"), (None, "neutral", "positive")]
    audit = {(r["table_name"], r["_source_file"]): (r["rows"], r["distinct_rows"], r["loads"], r["load_delay_seconds"]) for r in bronze.landing_file_audit(tables).collect()}
    assert audit["coin_markets", "f1"] == (4, 3, 2, 3600.0) and audit["coin_markets", "f2"] == (1, 1, 1, 86400.0) and len(audit) == 4


def test_growth_of_posts_and_delay_of_feeds(spark):
    seen = lambda hour, score, comments: {"post_id": "p", "coin_id": "a", "score": score, "num_comments": comments, "_ingested_at": f"2026-03-01T{hour:02d}:00:00Z", "_source_file": "f"}
    growth = gold.post_engagement_growth(landed(spark, "reddit", seen(5, 10, 4), seen(1, 2, 1), seen(9, 8, 6), seen(9, 8, 6))).first()
    assert (growth["sightings"], growth["first_score"], growth["last_score"], growth["first_comments"], growth["last_comments"]) == (3, 2, 8, 1, 6)
    article = lambda key, published, hour: {"article_id": key, "feed": "f", "published_at": published, "_ingested_at": f"2026-03-01T{hour:02d}:00:00Z", "_source_file": "f"}
    news = landed(spark, "news", article("x", "2026-03-01T00:00:00Z", 1), article("x", "2026-03-01T00:00:00Z", 7), article("y", "2026-02-28T22:00:00Z", 1), article("z", None, 1))
    assert rows(gold.feed_latency(news)) == [("f", day(1), 2, 7200.0, 10800.0)]
