"""Gold: the coin dimension, daily facts, and the sentiment-versus-price answer.

Days are UTC calendar dates. The daily coin fact is built by one hash
aggregation over the union of the three silver tables (each row tagged by
its source) instead of three aggregates joined onto a spine: a single
shuffle, with partial aggregation map-side, so a coin that holds a large
share of the rows is combined before it crosses the network. The coin's
name and symbol come from the dimension, a small per-coin aggregate of the
snapshots that is joined (broadcast when small) onto the daily rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_pulse import schemas
from market_pulse.functions.times import parse_iso_utc
from market_pulse.operators import quality
from market_pulse.operators.dedup import keep_first
from market_pulse.operators.mentions import find_mentions, name_and_ticker_terms
from market_pulse.operators.sentiment import lexicon_hits
from market_pulse.operators.topk import top_k_per_group

SEARCH_WINDOW_DAYS = 7
NEWEST_POSTS = 300


def exact_mean(c: str | Column) -> Column:
    """Mean of non-null values, computed in decimal, as a double.

    A floating-point sum depends on the order rows arrive in, which changes
    with partitioning; a decimal sum does not, so results (and their
    rounding) are the same on any cluster layout. Groups with a value that
    the decimal cannot hold have the floating-point mean.
    """
    col = F.col(c) if isinstance(c, str) else c
    exact = F.avg(col.try_cast("decimal(28,18)")).cast("double")
    return F.when(F.max(F.abs(col)) < 1e9, exact).otherwise(F.avg(col))


def coin_dimension(snapshots: DataFrame) -> DataFrame:
    """One row per coin: attributes of its latest snapshot and when it was first seen.

    The latest row has the greatest ``last_updated_at``, null times last
    (so a coin with only a null time takes that row); ``first_seen_at`` is
    the least non-null time. One aggregate per coin with partial
    aggregation, rather than a window that ships every snapshot.
    """
    order = _latest_order()
    attrs = F.struct("symbol", "name", "market_cap_rank", "price_usd", "market_cap_usd", "last_updated_at")
    agg = snapshots.groupBy("coin_id").agg(
        F.max_by(attrs, order).alias("x"), F.min("last_updated_at").alias("first_seen_at")
    )
    return agg.select(
        "coin_id", "x.symbol", "x.name", "x.market_cap_rank",
        F.col("x.price_usd").alias("latest_price_usd"), F.col("x.market_cap_usd").alias("latest_market_cap_usd"),
        "x.last_updated_at", "first_seen_at",
    )


def daily_prices(snapshots: DataFrame) -> DataFrame:
    """Per coin and UTC day: the last snapshot's price, cap and volume, the observed range, the count."""
    t = F.col("last_updated_at")
    return snapshots.groupBy("coin_id", F.to_date(t).alias("market_date")).agg(
        F.max_by("price_usd", t).alias("close_price_usd"),
        F.min("price_usd").alias("min_observed_price_usd"),
        F.max("price_usd").alias("max_observed_price_usd"),
        F.max_by("market_cap_usd", t).alias("market_cap_usd"),
        F.max_by("volume_24h_usd", t).alias("volume_24h_usd"),
        F.count(F.lit(1)).alias("price_snapshots"),
    )


def daily_coin_news(articles: DataFrame) -> DataFrame:
    """Per tagged coin and UTC day of ``event_at``: articles, mean score, positive and negative counts.

    Silver articles are unique per (article, coin), so counting rows equals
    counting distinct articles and needs no second shuffle.
    """
    label = F.col("sentiment_label")
    return articles.filter(F.col("coin_id").isNotNull()).groupBy(
        "coin_id", F.to_date("event_at").alias("market_date")
    ).agg(
        F.count(F.lit(1)).alias("news_articles"),
        exact_mean("sentiment_compound").alias("news_sentiment_avg"),
        F.count_if(label == "positive").alias("news_positive"),
        F.count_if(label == "negative").alias("news_negative"),
    )


def daily_coin_posts(posts: DataFrame) -> DataFrame:
    """Per coin and UTC day of post creation: posts, summed score and comments, mean sentiment.

    Silver posts are unique per (post, coin), so counting rows equals
    counting distinct posts.
    """
    return posts.groupBy("coin_id", F.to_date("created_at").alias("market_date")).agg(
        F.count(F.lit(1)).alias("reddit_posts"),
        F.sum(F.col("score").cast("bigint")).alias("reddit_score"),
        F.sum(F.col("num_comments").cast("bigint")).alias("reddit_comments"),
        exact_mean("sentiment_compound").alias("reddit_sentiment_avg"),
    )


def coin_day_spine(snapshots: DataFrame, articles: DataFrame, posts: DataFrame | None = None) -> DataFrame:
    """Every distinct (coin, day) of prices, news and posts; null days kept, one per coin."""
    parts = [
        snapshots.select("coin_id", F.to_date("last_updated_at").alias("market_date")),
        articles.filter(F.col("coin_id").isNotNull()).select("coin_id", F.to_date("event_at").alias("market_date")),
    ]
    if posts is not None:
        parts.append(posts.select("coin_id", F.to_date("created_at").alias("market_date")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _latest_order() -> Column:
    """Ordering of a coin's snapshots for its latest attributes: timed rows first, then time, ingestion, run."""
    return F.struct(
        F.col("last_updated_at").isNotNull().alias("a"), F.col("last_updated_at").alias("b"),
        F.col("ingested_at").alias("c"), F.col("run_id").alias("d"),
    )


def _tagged_union(snapshots: DataFrame, articles: DataFrame, posts: DataFrame | None) -> DataFrame:
    """The three silver tables as one stream of (coin, day, source tag, measures)."""
    def null(t: str) -> Column:
        return F.lit(None).cast(t)

    p = snapshots.select(
        "coin_id", F.to_date("last_updated_at").alias("market_date"), F.lit(1).alias("_src"),
        F.col("last_updated_at").alias("_t"), "price_usd", "market_cap_usd", "volume_24h_usd",
        null("double").alias("_news_score"), null("string").alias("_news_label"),
        null("bigint").alias("_score"), null("bigint").alias("_comments"), null("double").alias("_post_score"),
    )
    n = articles.filter(F.col("coin_id").isNotNull()).select(
        "coin_id", F.to_date("event_at").alias("market_date"), F.lit(2).alias("_src"),
        null("timestamp").alias("_t"), null("double").alias("price_usd"), null("double").alias("market_cap_usd"),
        null("double").alias("volume_24h_usd"),
        F.col("sentiment_compound").alias("_news_score"), F.col("sentiment_label").alias("_news_label"),
        null("bigint").alias("_score"), null("bigint").alias("_comments"), null("double").alias("_post_score"),
    )
    out = p.unionByName(n)
    if posts is not None:
        out = out.unionByName(posts.select(
            "coin_id", F.to_date("created_at").alias("market_date"), F.lit(3).alias("_src"),
            null("timestamp").alias("_t"), null("double").alias("price_usd"), null("double").alias("market_cap_usd"),
            null("double").alias("volume_24h_usd"),
            null("double").alias("_news_score"), null("string").alias("_news_label"),
            F.col("score").cast("bigint").alias("_score"), F.col("num_comments").cast("bigint").alias("_comments"),
            F.col("sentiment_compound").alias("_post_score"),
        ))
    return out


def coin_daily(snapshots: DataFrame, articles: DataFrame, posts: DataFrame | None = None,
               dimension: DataFrame | None = None, built_at: dt.datetime | None = None) -> DataFrame:
    """The daily coin fact: one row per coin-day of the spine.

    Measures of a null-date row are blank: such rows match nothing.
    Unmatched counts and sums are 0; prices and averages stay null.
    ``price_change_pct_1d`` is close over the previous spine row's close,
    minus 1, null when either close is null or the previous close is 0.
    With ``posts=None`` the forum source is off: its counters are 0 and its
    sentiment null. ``symbol`` and ``name`` come from the coin dimension.
    """
    built_at = built_at or dt.datetime.now(dt.timezone.utc)
    src, t = F.col("_src"), F.col("_t")
    is_p, is_n, is_r = src == 1, src == 2, src == 3
    label = F.col("_news_label")
    g = _tagged_union(snapshots, articles, posts).groupBy("coin_id", "market_date").agg(
        F.max_by(F.when(is_p, F.col("price_usd")), F.when(is_p, t)).alias("close_price_usd"),
        F.min(F.when(is_p, F.col("price_usd"))).alias("min_observed_price_usd"),
        F.max(F.when(is_p, F.col("price_usd"))).alias("max_observed_price_usd"),
        F.max_by(F.when(is_p, F.col("market_cap_usd")), F.when(is_p, t)).alias("market_cap_usd"),
        F.max_by(F.when(is_p, F.col("volume_24h_usd")), F.when(is_p, t)).alias("volume_24h_usd"),
        F.count_if(is_p).alias("price_snapshots"),
        F.count_if(is_n).alias("news_articles"),
        exact_mean("_news_score").alias("news_sentiment_avg"),
        F.count_if(is_n & (label == "positive")).alias("news_positive"),
        F.count_if(is_n & (label == "negative")).alias("news_negative"),
        F.count_if(is_r).alias("reddit_posts"),
        F.sum("_score").alias("reddit_score"),
        F.sum("_comments").alias("reddit_comments"),
        exact_mean("_post_score").alias("reddit_sentiment_avg"),
    )
    dated = F.col("market_date").isNotNull()

    def measure(c: str) -> Column:
        return F.when(dated, F.col(c))

    def counter(c: str) -> Column:
        return F.when(dated, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("bigint")

    g = g.select(
        "coin_id", "market_date",
        *[measure(c).alias(c) for c in ("close_price_usd", "min_observed_price_usd", "max_observed_price_usd",
                                       "market_cap_usd", "volume_24h_usd")],
        *[counter(c).alias(c) for c in ("price_snapshots", "news_articles", "news_positive", "news_negative",
                                       "reddit_posts", "reddit_score", "reddit_comments")],
        measure("news_sentiment_avg").alias("news_sentiment_avg"),
        measure("reddit_sentiment_avg").alias("reddit_sentiment_avg"),
    )
    w = Window.partitionBy("coin_id").orderBy(F.col("market_date").asc_nulls_first())
    prev = F.lag("close_price_usd").over(w)
    g = g.withColumn(
        "price_change_pct_1d",
        F.when(prev.isNotNull() & (prev != 0) & F.col("close_price_usd").isNotNull(), F.col("close_price_usd") / prev - 1),
    )
    # Attributes come from the dimension, aggregated from the snapshots (the
    # smallest source): kept out of the grouping above so that it stays a
    # hash aggregate (a struct-valued max_by would force a sort of every row).
    dim = dimension if dimension is not None else coin_dimension(snapshots)
    out = g.join(dim.select("coin_id", "symbol", "name"), "coin_id", "left")
    return out.withColumn("_built_at", F.lit(built_at).cast("timestamp")).select(*schemas.COIN_DAILY_COLUMNS)


def distinct_feed_articles(articles: DataFrame) -> DataFrame:
    """Each article once per feed, day, score and label (nulls equal)."""
    return articles.select(
        "article_id", "feed", F.to_date("event_at").alias("news_date"), "sentiment_compound", "sentiment_label"
    ).distinct()


def feed_daily(articles: DataFrame) -> DataFrame:
    """Market-wide daily sentiment per feed, untagged articles included."""
    label = F.col("sentiment_label")
    return distinct_feed_articles(articles).groupBy("news_date", "feed").agg(
        F.count(F.lit(1)).alias("articles"),
        exact_mean("sentiment_compound").alias("sentiment_avg"),
        F.count_if(label == "positive").alias("positive_articles"),
        F.count_if(label == "neutral").alias("neutral_articles"),
        F.count_if(label == "negative").alias("negative_articles"),
    )


def article_conflicts(articles: DataFrame) -> DataFrame:
    """Articles with more than one distinct (feed, day, score, label) variant."""
    return quality.unique_combination(distinct_feed_articles(articles), ["article_id"], "variants").filter(
        F.col("article_id").isNotNull()
    ).select("article_id", F.col("variants").cast("bigint"))


def sentiment_vs_next_move(daily: DataFrame) -> DataFrame:
    """Each coin-day with news beside the price change of the coin's next day with news.

    Days without news are filtered first, so "next" is the next day with
    news. Sentiment rounds to 3 decimals, the change (in percent) to 2,
    half away from zero.
    """
    news = daily.filter(F.col("news_articles") > 0)
    w = Window.partitionBy("coin_id").orderBy(F.col("market_date").asc_nulls_first())
    nxt = F.lead("price_change_pct_1d").over(w)
    return news.select(
        "coin_id", "market_date", "close_price_usd", "news_articles",
        F.round("news_sentiment_avg", 3).alias("news_sentiment"),
        F.round(nxt * 100, 2).alias("next_day_change_pct"),
    ).orderBy(F.col("market_date").desc_nulls_last(), F.col("news_articles").desc())


def sentiment_price_correlation(pairs: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Per coin, Pearson correlation of news sentiment and the next news day's price change.

    Null below ``min_pairs`` pairs or when either side has zero variance.
    """
    x, y = F.col("news_sentiment"), F.col("next_day_change_pct")
    g = pairs.filter(x.isNotNull() & y.isNotNull()).groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("_r"),
        F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"),
    )
    ok = (F.col("pairs") >= min_pairs) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return g.select("coin_id", F.col("pairs").cast("bigint"), F.when(ok, F.col("_r")).alias("correlation"))


def orphan_coin_days(daily: DataFrame, dimension: DataFrame) -> DataFrame:
    """Daily facts whose non-null coin has no dimension row (null dates included)."""
    return quality.relationship(daily, "coin_id", dimension, "coin_id").select("coin_id", "market_date")


def shared_coin_names(dimension: DataFrame) -> DataFrame:
    """Names held by more than one coin of the dimension (exact text; nulls ignored)."""
    return quality.unique(dimension, "name").select("name", F.col("n").cast("bigint"))


def latest_post_texts(forum_posts: DataFrame) -> DataFrame:
    """One row per post id: title, body and creation time of its latest landed row."""
    df = forum_posts.filter(F.col("post_id").isNotNull()).withColumn("_at", parse_iso_utc(F.col("_ingested_at")))
    latest = keep_first(df, ["post_id"], [F.col("_at").desc_nulls_last(), F.col("_source_file").desc_nulls_last()])
    return latest.select("post_id", "title", "selftext", "created_utc", "_at", "_source_file")


def searched_terms(dimension: DataFrame) -> DataFrame:
    """What the forum search looks for: names and tickers of coins that have both, ignoring case."""
    coins = dimension.filter((F.length("name") > 0) & (F.length("symbol") > 0)).select("coin_id", "name", "symbol")
    return name_and_ticker_terms(coins, ticker_case_sensitive=False)


def search_posts(forum_posts: DataFrame, dimension: DataFrame, as_of: dt.datetime | None = None,
                 days: int = SEARCH_WINDOW_DAYS) -> DataFrame:
    """Per known coin, the posts of the past week mentioning its name or ticker.

    ``as_of`` defaults to the latest ingestion instant of the posts. A post
    is a candidate when its creation time lies in ``(as_of - days, as_of]``;
    it matches a coin whose name or symbol occurs in ``title + ' ' +
    selftext`` as a whole word, ignoring case, at any length.
    """
    created = parse_iso_utc(F.col("created_utc"))
    if as_of is None:
        bound = forum_posts.select(F.max(parse_iso_utc(F.col("_ingested_at"))).alias("m")).first()["m"]
    else:
        bound = as_of
    if bound is None:
        return forum_posts.select(F.lit(None).cast("string").alias("coin_id"), "post_id", created.alias("created_at")).limit(0)
    hi = F.lit(bound).cast("timestamp")
    recent = (created > hi - F.expr(f"INTERVAL {int(days)} DAYS")) & (created <= hi)
    # Older rows still decide which landing of a post is the latest, but their texts never move.
    light = forum_posts.withColumns({c: F.when(recent, F.col(c)) for c in ("title", "selftext")})
    cand = latest_post_texts(light).filter(recent).withColumn("created_at", created).withColumn(
        "_text", F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("selftext", F.lit("")))
    )
    hits = find_mentions(cand, ["post_id"], "_text", searched_terms(dimension), exact=False)
    return hits.join(cand.select("post_id", "created_at"), "post_id").select("coin_id", "post_id", "created_at")


def newest_posts_per_coin(found: DataFrame, k: int = NEWEST_POSTS) -> DataFrame:
    """Per coin, the newest ``k`` posts (ties by post id), numbered from 1."""
    top = top_k_per_group(found, ["coin_id"], [F.col("created_at").desc_nulls_last(), F.col("post_id").asc()], k)
    return top.select("coin_id", F.col("position").cast("int"), "post_id", "created_at")


def coin_news_share(articles: DataFrame) -> DataFrame:
    """Per UTC day, each coin's tagged articles and its share of the day's tagged articles.

    An article tagged to two coins counts once for each. Null days (no event
    time) form their own day.
    """
    per_coin = articles.filter(F.col("coin_id").isNotNull()).groupBy(
        F.to_date("event_at").alias("market_date"), "coin_id"
    ).agg(F.count(F.lit(1)).alias("articles"))
    day_total = F.sum("articles").over(Window.partitionBy("market_date"))
    return per_coin.select("market_date", "coin_id", "articles", (F.col("articles") / day_total).alias("share"))


def post_engagement_growth(forum_posts: DataFrame) -> DataFrame:
    """Per post and coin: how score and comments grew between the first and latest landing.

    A post is re-landed by every daily search that still finds it. Sightings
    count distinct ingestion instants; the first sighting is the earliest
    ingestion (ties: least source file) and the latest the latest (ties:
    greatest source file), the same rule the silver table keeps.
    """
    df = forum_posts.filter(F.col("post_id").isNotNull() & F.col("coin_id").isNotNull()).withColumn(
        "_at", parse_iso_utc(F.col("_ingested_at"))
    ).filter(F.col("_at").isNotNull())
    vals = F.struct(F.col("score").alias("score"), F.col("num_comments").alias("comments"))
    # Sighting order: time, then source file, then the values themselves, so
    # rows tied on time and file still resolve the same way on every run.
    order = F.struct(
        F.unix_micros("_at").alias("t"), F.col("_source_file").alias("f"),
        F.col("score").alias("s"), F.col("num_comments").alias("c"),
    )
    g = df.groupBy("post_id", "coin_id").agg(
        F.count_distinct("_at").alias("sightings"),
        F.min("_at").alias("first_seen_at"), F.max("_at").alias("last_seen_at"),
        F.max_by(vals, order).alias("_last"), F.min_by(vals, order).alias("_first"),
    )
    return g.select(
        "post_id", "coin_id", F.col("sightings").cast("bigint"), "first_seen_at", "last_seen_at",
        F.col("_first.score").alias("first_score"), F.col("_last.score").alias("last_score"),
        F.col("_first.comments").alias("first_comments"), F.col("_last.comments").alias("last_comments"),
    )


def feed_latency(news_articles: DataFrame) -> DataFrame:
    """Per feed and UTC day of first landing: how long articles took from publication to landing.

    Each article counts once, at its first landing (earliest ingestion, ties
    by least source file), and only when its published time and ingestion
    time both parse. Latency is in seconds.
    """
    df = news_articles.filter(F.col("article_id").isNotNull()).select(
        "article_id", "feed", "_source_file",
        parse_iso_utc(F.col("_ingested_at")).alias("_at"), parse_iso_utc(F.col("published_at")).alias("_pub"),
    )
    first = keep_first(df, ["article_id"], [
        F.col("_at").asc_nulls_last(), F.col("_source_file").asc_nulls_last(),
        F.col("feed").asc_nulls_last(), F.col("_pub").asc_nulls_last(),
    ])
    first = first.filter(F.col("_at").isNotNull() & F.col("_pub").isNotNull())
    secs = (F.unix_micros("_at") - F.unix_micros("_pub")) / F.lit(1_000_000.0)
    return first.groupBy("feed", F.to_date("_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg(secs).alias("avg_latency_seconds"),
        F.max(secs).alias("max_latency_seconds"),
    )


def lexicon_coverage(news_articles: DataFrame, forum_posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per source and UTC day of landing: how much landed text the sentiment lexicon reaches.

    News texts are ``title. summary`` (as scored at extraction), post texts
    their titles; each landed row counts. ``covered_texts`` have at least one
    lexicon token; shares are null for a day without tokens.
    """
    news = news_articles.select(
        F.lit("news_articles").alias("table_name"), F.col("_ingested_at"),
        F.when(F.coalesce(F.col("summary"), F.lit("")) == "", F.col("title"))
        .otherwise(F.concat_ws(". ", "title", "summary")).alias("_text"),
    )
    posts = forum_posts.select(F.lit("forum_posts").alias("table_name"), F.col("_ingested_at"), F.col("title").alias("_text"))
    texts = lexicon_hits(news.unionByName(posts), "_text", lexicon)
    g = texts.groupBy("table_name", F.to_date(parse_iso_utc(F.col("_ingested_at"))).alias("landing_date")).agg(
        F.count(F.lit(1)).alias("texts"), F.count_if(F.col("scored_tokens") > 0).alias("covered_texts"),
        F.sum("tokens").alias("tokens"), F.sum("scored_tokens").alias("scored_tokens"),
    )
    return g.select(
        "table_name", "landing_date", "texts", "covered_texts", "tokens", "scored_tokens",
        F.when(F.col("tokens") > 0, F.col("scored_tokens") / F.col("tokens")).alias("token_share"),
    )


def _priced_nearest(snapshots: DataFrame, times: DataFrame, earlier: bool) -> DataFrame:
    """For each (``coin_id``, ``at``) the coin's latest snapshot up to then, or its earliest from then on.

    Works within each coin's days and carries one snapshot per day across
    them, so a coin with very many rows is spread over its days.
    """
    snap = F.struct(F.col("last_updated_at").alias("at"), F.col("price_usd").alias("price"))
    points = snapshots.select("coin_id", F.col("last_updated_at").alias("at"), snap.alias("snap"), F.lit(False).alias("wanted")).unionByName(
        times.select("coin_id", "at", F.lit(None).alias("snap"), F.lit(True).alias("wanted"))
    ).withColumn("day", F.to_date("at"))

    def towards(c: str) -> Column:
        return F.col(c).asc() if earlier else F.col(c).desc()

    same_day = Window.partitionBy("coin_id", "day").orderBy(towards("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    other_days = Window.partitionBy("coin_id").orderBy(towards("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = points.groupBy("coin_id", "day").agg((F.max if earlier else F.min)("snap").alias("edge"))
    days = days.select("coin_id", "day", F.last("edge", ignorenulls=True).over(other_days).alias("carried"))
    found = points.withColumn("near", F.last("snap", ignorenulls=True).over(same_day)).filter("wanted").join(days, ["coin_id", "day"])
    return found.select("coin_id", "at", F.coalesce("near", "carried").alias("near"))


def news_price_reaction(articles: DataFrame, snapshots: DataFrame, hours: int = 24) -> DataFrame:
    """Each tagged article beside its coin's price at the time and ``hours`` later.

    The price before is that of the latest snapshot up to the article, the
    price after that of the earliest snapshot from ``hours`` later on, however
    far away they lie; ``before_at`` and ``after_at`` tell. Prices outside
    0 to 10,000,000 do not count. Without an event time or a snapshot the
    columns are null.
    """
    priced = snapshots.filter("coin_id is not null and last_updated_at is not null and price_usd > 0 and price_usd <= 10000000")
    news = articles.filter("coin_id is not null").select(
        "article_id", "coin_id", "event_at", "sentiment_compound", (F.col("event_at") + F.make_dt_interval(hours=F.lit(hours))).alias("later"))
    for name, time, earlier in (("before", "event_at", True), ("after", "later", False)):
        times = news.filter(F.col(time).isNotNull()).select("coin_id", F.col(time).alias("at")).distinct()
        near = _priced_nearest(priced, times, earlier).select("coin_id", F.col("at").alias(time), F.col("near").alias(name))
        news = news.join(near, ["coin_id", time], "left")
    return news.select(
        "article_id", "coin_id", "event_at", "sentiment_compound",
        F.col("before.price").alias("price_before"), F.col("before.at").alias("before_at"),
        F.col("after.price").alias("price_after"), F.col("after.at").alias("after_at"),
        (F.col("after.price") / F.col("before.price") - 1).alias("price_change"),
    )


def market_overview(snapshots: DataFrame, articles: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per day: the whole market's value and breadth, its news and its forum posts.

    Articles count once per day however many coins they mention, and so do
    posts that were found for several coins.
    """
    change = F.col("price_change_pct_1d")
    market = coin_daily(snapshots, articles, posts).groupBy("market_date").agg(
        F.count("close_price_usd").alias("coins_priced"), F.sum("market_cap_usd").alias("market_cap_usd"),
        F.sum("volume_24h_usd").alias("volume_24h_usd"),
        F.count_if(change > 0).alias("coins_up"), F.count_if(change < 0).alias("coins_down"),
    )
    news = distinct_feed_articles(articles).groupBy(F.col("news_date").alias("market_date")).agg(
        F.count(F.lit(1)).alias("news_articles"), exact_mean("sentiment_compound").alias("news_sentiment_avg"))
    forum = posts.groupBy(F.to_date("created_at").alias("market_date")).agg(F.count_distinct("post_id").alias("reddit_posts"))
    days = market.join(news, "market_date", "full").join(forum, "market_date", "left").filter("market_date is not null")
    return days.fillna(0, ["coins_priced", "coins_up", "coins_down", "news_articles", "reddit_posts"]).select(
        "market_date", "coins_priced", "market_cap_usd", "volume_24h_usd", "coins_up", "coins_down",
        "news_articles", "news_sentiment_avg", "reddit_posts")
