"""Ready-to-run jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the service's tables as Parquet (``coin_markets``,
``news_articles``, ``forum_posts``, ``landing_lines``, ``payloads``,
``lexicon``, ``pages``). Jobs that land files or store tables write them
under a fresh folder in the session's checkpoint root (shared storage on a
cluster), never into ``tables_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_pulse import schemas
from market_pulse.functions.text import clean_text
from market_pulse.operators import quality
from market_pulse.plans import bronze as bronze_plan
from market_pulse.plans import checks, extract, freshness, gold, incremental, learned_sentiment, silver
from market_pulse.plans.forum_index import ForumIndex
from market_pulse.session import materialize, scratch_dir, use_utc
from market_pulse.sources import landing
from market_pulse.sources.day_tables import read_day_table
from market_pulse.sources.tables import read_table
from market_pulse.streaming import bronze_stream
from market_pulse.warehouse import Warehouse


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, d, name)


def _bronze(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return {s: _t(spark, d, schemas.BRONZE_TABLE[s]) for s in schemas.SOURCES}


def _bronze_by_table(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return {schemas.BRONZE_TABLE[s]: df for s, df in _bronze(spark, d).items()}


def _store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Rebuild the stored table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


# ---------------------------------------------------------------- landing and bronze

def unseen_files(spark: SparkSession, d: str) -> DataFrame:
    """Landed files the bronze table of their source has not loaded yet."""
    return bronze_plan.unseen_files(_t(spark, d, "landing_lines"), _bronze(spark, d))


def malformed_landing_lines(spark: SparkSession, d: str) -> DataFrame:
    """Landed lines that are not JSON objects or carry mistyped values; written to a side table."""
    bad = bronze_plan.malformed_lines(_t(spark, d, "landing_lines"))
    return _store(spark, bad, f"{scratch_dir(spark, 'quarantine')}/malformed_landing_lines")


def _bronze_load(spark: SparkSession, d: str, source: str, warehouse: str | None) -> DataFrame:
    """The rows that this load appended. With a lasting ``warehouse`` folder, a file is appended once and never again."""
    house = Warehouse(spark, warehouse or scratch_dir(spark, "bronze"))
    load = house.load(_t(spark, d, "landing_lines"), _now(), {source: _t(spark, d, schemas.BRONZE_TABLE[source])}, (source,))
    return house.bronze(source, load) if load else spark.createDataFrame([], schemas.bronze_ddl(source))


def bronze_markets_load(spark: SparkSession, d: str, warehouse: str | None = None) -> DataFrame:
    """Rows appended to bronze markets from unseen landing files."""
    return _bronze_load(spark, d, schemas.MARKETS, warehouse)


def bronze_news_load(spark: SparkSession, d: str, warehouse: str | None = None) -> DataFrame:
    """Rows appended to bronze news from unseen landing files."""
    return _bronze_load(spark, d, schemas.NEWS, warehouse)


def bronze_posts_load(spark: SparkSession, d: str, warehouse: str | None = None) -> DataFrame:
    """Rows appended to bronze forum posts from unseen landing files."""
    return _bronze_load(spark, d, schemas.POSTS, warehouse)


def _bronze_stream(spark: SparkSession, d: str, source: str, warehouse: str | None) -> DataFrame:
    """Stream the landed lines of ``source`` into the bronze table of a warehouse, and return that table."""
    use_utc(spark)
    root = warehouse or scratch_dir(spark, "stream")
    # As a pattern, the table may be a single file or a folder of files.
    lines = spark.readStream.schema(schemas.LANDING_LINES_DDL).parquet(f"{d.rstrip('/')}/landing_lines*.parquet")
    bronze_stream.load_stream(lines, source, root)
    return Warehouse(spark, root).bronze(source)


def bronze_markets_stream(spark: SparkSession, d: str, warehouse: str | None = None) -> DataFrame:
    """Bronze markets, loaded as a stream."""
    return _bronze_stream(spark, d, schemas.MARKETS, warehouse)


def bronze_news_stream(spark: SparkSession, d: str, warehouse: str | None = None) -> DataFrame:
    """Bronze news, loaded as a stream."""
    return _bronze_stream(spark, d, schemas.NEWS, warehouse)


def bronze_posts_stream(spark: SparkSession, d: str, warehouse: str | None = None) -> DataFrame:
    """Bronze forum posts, loaded as a stream."""
    return _bronze_stream(spark, d, schemas.POSTS, warehouse)


def timestamp_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Bronze time texts that are present but not ISO-8601; written to a side table."""
    bad = bronze_plan.timestamp_quarantine(_bronze_by_table(spark, d))
    return _store(spark, bad, f"{scratch_dir(spark, 'quarantine')}/timestamp_quarantine")


def landing_file_audit(spark: SparkSession, d: str) -> DataFrame:
    """Rows, repeats, loads and load delay of every loaded landing file."""
    return bronze_plan.landing_file_audit(_bronze_by_table(spark, d))


def duplicate_snapshot_keys(spark: SparkSession, d: str) -> DataFrame:
    """Landed (coin, update time) pairs held by more than one market row."""
    return bronze_plan.duplicate_snapshot_keys(_t(spark, d, "coin_markets"))


def null_required_fields(spark: SparkSession, d: str) -> DataFrame:
    """Null counts of fields the typed layer requires."""
    return bronze_plan.null_required_fields(_bronze_by_table(spark, d))


def unknown_sentiment_labels(spark: SparkSession, d: str) -> DataFrame:
    """Landed sentiment labels outside positive/neutral/negative, with row counts."""
    return bronze_plan.unknown_sentiment_labels(_t(spark, d, "news_articles"), _t(spark, d, "forum_posts"))


def sentiment_label_audit(spark: SparkSession, d: str) -> DataFrame:
    """Landed records whose label disagrees with the label rule on their score."""
    return bronze_plan.sentiment_label_audit(_t(spark, d, "news_articles"), _t(spark, d, "forum_posts"))


# ---------------------------------------------------------------- silver

def silver_snapshots(spark: SparkSession, d: str) -> DataFrame:
    """Typed, de-duplicated market snapshots, stored; unparseable times reported."""
    markets = _t(spark, d, "coin_markets")
    root = scratch_dir(spark, "silver")
    bronze_plan.timestamp_quarantine({"coin_markets": markets}).write.mode("overwrite").parquet(f"{root}/timestamp_quarantine")
    return _store(spark, silver.snapshots(markets), f"{root}/silver_snapshots")


def silver_articles(spark: SparkSession, d: str) -> DataFrame:
    """Typed, de-duplicated news, first sighting winning, stored."""
    return _store(spark, silver.articles(_t(spark, d, "news_articles")), f"{scratch_dir(spark, 'silver')}/silver_articles")


def silver_posts(spark: SparkSession, d: str) -> DataFrame:
    """Typed, de-duplicated forum posts, latest engagement winning, stored."""
    return _store(spark, silver.posts(_t(spark, d, "forum_posts")), f"{scratch_dir(spark, 'silver')}/silver_posts")


def _upsert(spark: SparkSession, d: str, source: str) -> DataFrame:
    """Store silver over the given bronze by day, append unseen landing files to bronze, merge them in by key.

    The stored table keeps its ``_source_file`` lineage so the merge applies
    the same tie-break as a rebuild; the returned table drops it.
    """
    root = scratch_dir(spark, "upsert")
    loaded = _t(spark, d, schemas.BRONZE_TABLE[source])
    incremental.create_silver(loaded, source, f"{root}/silver")
    bronze_plan.append_bronze(_t(spark, d, "landing_lines"), source, loaded, f"{root}/bronze", _now())
    incremental.merge_silver(spark, bronze_plan.read_bronze(spark, source, [f"{root}/bronze"]), source, f"{root}/silver")
    return read_day_table(spark, f"{root}/silver").select(*incremental.SILVER[source].columns)


def silver_snapshots_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Stored silver snapshots after merging newly loaded market rows by key."""
    return _upsert(spark, d, schemas.MARKETS)


def silver_articles_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Stored silver articles after merging newly loaded news rows by key."""
    return _upsert(spark, d, schemas.NEWS)


def silver_posts_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Stored silver posts after merging newly loaded forum rows by key."""
    return _upsert(spark, d, schemas.POSTS)


# ---------------------------------------------------------------- gold

def _silver(spark: SparkSession, d: str):
    return (
        silver.snapshots(_t(spark, d, "coin_markets")),
        silver.articles(_t(spark, d, "news_articles")),
        silver.posts(_t(spark, d, "forum_posts")),
    )


def coin_dimension(spark: SparkSession, d: str) -> DataFrame:
    """One row per coin with its latest attributes and first-seen time, stored."""
    snaps = silver.snapshots(_t(spark, d, "coin_markets"))
    return _store(spark, gold.coin_dimension(snaps), f"{scratch_dir(spark, 'gold')}/coin_dimension")


def daily_prices(spark: SparkSession, d: str) -> DataFrame:
    """Daily close, range, cap, volume and snapshot count per coin."""
    return gold.daily_prices(silver.snapshots(_t(spark, d, "coin_markets")))


def daily_coin_news(spark: SparkSession, d: str) -> DataFrame:
    """Daily news volume and sentiment per tagged coin."""
    return gold.daily_coin_news(silver.articles(_t(spark, d, "news_articles")))


def daily_coin_posts(spark: SparkSession, d: str) -> DataFrame:
    """Daily forum activity and sentiment per coin."""
    return gold.daily_coin_posts(silver.posts(_t(spark, d, "forum_posts")))


def coin_day_spine(spark: SparkSession, d: str) -> DataFrame:
    """Every coin-day seen in prices, news or forum posts."""
    return gold.coin_day_spine(*_silver(spark, d))


def coin_daily(spark: SparkSession, d: str) -> DataFrame:
    """The daily coin fact, stored."""
    snaps, arts, posts = _silver(spark, d)
    return _store(spark, gold.coin_daily(snaps, arts, posts, built_at=_now()), f"{scratch_dir(spark, 'gold')}/coin_daily")


def coin_daily_without_posts(spark: SparkSession, d: str) -> DataFrame:
    """The daily coin fact with the forum source switched off."""
    snaps = silver.snapshots(_t(spark, d, "coin_markets"))
    arts = silver.articles(_t(spark, d, "news_articles"))
    return gold.coin_daily(snaps, arts, None, built_at=_now())


def distinct_feed_articles(spark: SparkSession, d: str) -> DataFrame:
    """News without the per-coin fan-out: one row per article variant."""
    return gold.distinct_feed_articles(silver.articles(_t(spark, d, "news_articles")))


def feed_daily(spark: SparkSession, d: str) -> DataFrame:
    """Daily news sentiment per feed, stored."""
    fd = gold.feed_daily(silver.articles(_t(spark, d, "news_articles")))
    return _store(spark, fd, f"{scratch_dir(spark, 'gold')}/feed_daily")


def article_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Articles whose per-coin rows disagree in feed, day, score or label."""
    return gold.article_conflicts(silver.articles(_t(spark, d, "news_articles")))


def sentiment_vs_next_move(spark: SparkSession, d: str) -> DataFrame:
    """Flagship: news sentiment per coin-day beside the next news day's price change."""
    snaps, arts, posts = _silver(spark, d)
    return gold.sentiment_vs_next_move(gold.coin_daily(snaps, arts, posts, built_at=_now()))


def sentiment_price_correlation(spark: SparkSession, d: str) -> DataFrame:
    """Per coin, correlation of news sentiment with the next news day's price change."""
    snaps, arts, posts = _silver(spark, d)
    flagship = gold.sentiment_vs_next_move(gold.coin_daily(snaps, arts, posts, built_at=_now()))
    return gold.sentiment_price_correlation(flagship)


def price_out_of_range(spark: SparkSession, d: str) -> DataFrame:
    """Typed snapshots priced below 0 or above 10,000,000."""
    snaps = silver.snapshots(_t(spark, d, "coin_markets"))
    return quality.value_between(snaps, "price_usd", 0, 10_000_000).select("coin_id", "last_updated_at", "price_usd")


def shared_coin_names(spark: SparkSession, d: str) -> DataFrame:
    """Names held by more than one coin of the dimension."""
    return gold.shared_coin_names(gold.coin_dimension(silver.snapshots(_t(spark, d, "coin_markets"))))


def orphan_coin_days(spark: SparkSession, d: str) -> DataFrame:
    """Daily coin facts whose coin has no dimension row."""
    snaps, arts, posts = _silver(spark, d)
    dim = gold.coin_dimension(snaps)
    return gold.orphan_coin_days(gold.coin_daily(snaps, arts, posts, dim, _now()), dim)


def check_suite(spark: SparkSession, d: str) -> DataFrame:
    """The 25 declared checks over bronze, silver and gold."""
    b = _bronze_by_table(spark, d)
    return checks.check_suite(checks.build_layers(b["coin_markets"], b["news_articles"], b["forum_posts"], _now()))


def build_all(spark: SparkSession, d: str) -> DataFrame:
    """The scheduled build: load unseen files, rebuild silver and gold, report every check."""
    return checks.build_all(spark, _t(spark, d, "landing_lines"), _bronze_by_table(spark, d),
                            scratch_dir(spark, "build"))


def scheduled_cycle(spark: SparkSession, d: str, warehouse: str | None = None) -> DataFrame:
    """The six-hourly cycle: land all responses, load all waiting files, rebuild and check every layer; the daily coin fact.

    Give the same ``warehouse`` folder to successive cycles, which then land and load only what is new.
    """
    house = Warehouse(spark, warehouse or scratch_dir(spark, "warehouse"))
    return house.run_cycle(_t(spark, d, "payloads"), _t(spark, d, "lexicon"), _t(spark, d, "landing_lines"), _bronze_by_table(spark, d))


def coin_daily_incremental(spark: SparkSession, d: str) -> DataFrame:
    """The stored daily coin fact refreshed for newly loaded files, only affected coin-days touched."""
    return incremental.refresh_job(spark, _t(spark, d, "landing_lines"), _bronze_by_table(spark, d),
                                   scratch_dir(spark, "incremental"))


def search_posts(spark: SparkSession, d: str) -> DataFrame:
    """Past-week posts mentioning each known coin's name or ticker."""
    dim = gold.coin_dimension(silver.snapshots(_t(spark, d, "coin_markets")))
    return gold.search_posts(_t(spark, d, "forum_posts"), dim)


def forum_word_index(spark: SparkSession, d: str, folder: str | None = None) -> DataFrame:
    """The word index of all forum posts, stored by day. With a lasting ``folder``, only new and changed posts are indexed."""
    index = ForumIndex(spark, folder or scratch_dir(spark, "forum-index"))
    index.update(_t(spark, d, "forum_posts"))
    return index.words()


def newest_posts_per_coin(spark: SparkSession, d: str) -> DataFrame:
    """Per coin, the newest 300 posts of the past-week search."""
    return gold.newest_posts_per_coin(search_posts(spark, d))


# ---------------------------------------------------------------- extraction

def _requests(spark: SparkSession, d: str, *sources: str) -> DataFrame:
    """De-duplicated requests of the given sources; the bodies of others are not read."""
    return materialize(extract.requests(_t(spark, d, "payloads").where(F.col("source").isin(*sources))))


def extract_run(spark: SparkSession, d: str) -> DataFrame:
    """One collection run per payload run: land healthy sources, report failures."""
    return extract.extract_run(_t(spark, d, "payloads"), _t(spark, d, "lexicon"),
                               landing_root=scratch_dir(spark, "landing"), ingested_at=_now())


def _land(spark: SparkSession, recs: DataFrame, source: str) -> DataFrame:
    root = scratch_dir(spark, "landing")
    landing.land_records(recs, root, source)
    try:
        return spark.read.schema(schemas.landed_ddl(source)).json(f"{root}/{source}/*/*.json")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":      # no run had records to land
            return spark.createDataFrame([], schemas.landed_ddl(source))
        raise


def extract_markets(spark: SparkSession, d: str) -> DataFrame:
    """Landed market records of each run's top 30 coins (files written, then read back)."""
    return _land(spark, extract.market_records(_requests(spark, d, schemas.MARKETS), ingested_at=_now()), schemas.MARKETS)


def extract_news(spark: SparkSession, d: str) -> DataFrame:
    """Landed article records per run (files written, then read back)."""
    recs = extract.article_records(_requests(spark, d, schemas.MARKETS, schemas.NEWS), _t(spark, d, "lexicon"), _now())
    return _land(spark, recs, schemas.NEWS)


def extract_posts(spark: SparkSession, d: str) -> DataFrame:
    """Landed post records per run (files written, then read back)."""
    recs = extract.post_records(_requests(spark, d, schemas.MARKETS, schemas.POSTS), _t(spark, d, "lexicon"), _now())
    return _land(spark, recs, schemas.POSTS)


def coin_universe(spark: SparkSession, d: str) -> DataFrame:
    """Per run, the tracked coins that text is matched against."""
    return extract.coin_universe(_requests(spark, d, schemas.MARKETS))


def top_coins_by_market_cap(spark: SparkSession, d: str) -> DataFrame:
    """Per run, the 30 largest coins by market cap."""
    return extract.top_coins_by_market_cap(_requests(spark, d, schemas.MARKETS))


def feed_entries(spark: SparkSession, d: str) -> DataFrame:
    """Entries of every readable feed; unreadable feeds are written to a side report."""
    reqs = _requests(spark, d, schemas.NEWS)
    report = extract.failed_units(reqs).filter((F.col("source") == "news") & (F.col("reason") == "unparseable"))
    report.write.mode("overwrite").parquet(f"{scratch_dir(spark, 'quarantine')}/unreadable_feeds")
    return extract.feed_entries(reqs)


def feed_dates_utc(spark: SparkSession, d: str) -> DataFrame:
    """Feed entry dates as UTC ISO text."""
    return extract.feed_dates(extract.feed_entries(_requests(spark, d, schemas.NEWS)))


def clean_feed_text(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned feed titles and summaries with scoring and tagging texts."""
    return extract.clean_feed_text(extract.feed_entries(_requests(spark, d, schemas.NEWS)))


def tag_mentions(spark: SparkSession, d: str) -> DataFrame:
    """Coins of the run mentioned by each kept feed entry."""
    reqs = _requests(spark, d, schemas.MARKETS, schemas.NEWS)
    kept = extract.clean_feed_text(extract.feed_entries(reqs)).filter("kept")
    return extract.tag_mentions(kept, extract.coin_universe(reqs))


def listing_posts(spark: SparkSession, d: str) -> DataFrame:
    """Posts of healthy forum page chains, per run and coin."""
    return extract.listing_posts(_requests(spark, d, schemas.POSTS))


def sentiment_scores(spark: SparkSession, d: str) -> DataFrame:
    """Compound sentiment of feed texts and post titles."""
    return extract.sentiment_scores(_requests(spark, d, schemas.NEWS, schemas.POSTS), _t(spark, d, "lexicon"))


def failed_units(spark: SparkSession, d: str) -> DataFrame:
    """Feeds, coin searches and market requests each run drops, with the reason."""
    return extract.failed_units(_requests(spark, d, schemas.MARKETS, schemas.NEWS, schemas.POSTS))


def skipped_payload_items(spark: SparkSession, d: str) -> DataFrame:
    """Single items that extraction passes over inside otherwise healthy responses, with the reason."""
    return extract.skipped_items(_requests(spark, d, *schemas.SOURCES))


def clean_html_text(spark: SparkSession, d: str) -> DataFrame:
    """Raw HTML pages reduced to plain text."""
    return _t(spark, d, "pages").select("page_id", clean_text(F.col("html")).alias("text"))


def coin_news_share(spark: SparkSession, d: str) -> DataFrame:
    """Per day, each coin's share of tagged news."""
    return gold.coin_news_share(silver.articles(_t(spark, d, "news_articles")))


def post_engagement_growth(spark: SparkSession, d: str) -> DataFrame:
    """Per post and coin, score and comment growth between first and latest landing."""
    return gold.post_engagement_growth(_t(spark, d, "forum_posts"))


def feed_latency(spark: SparkSession, d: str) -> DataFrame:
    """Per feed and landing day, delay from publication to first landing."""
    return gold.feed_latency(_t(spark, d, "news_articles"))


def lexicon_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Per source and landing day, the share of landed text the sentiment lexicon reaches."""
    return gold.lexicon_coverage(_t(spark, d, "news_articles"), _t(spark, d, "forum_posts"), _t(spark, d, "lexicon"))


def news_price_reaction(spark: SparkSession, d: str) -> DataFrame:
    """Per tagged article, how its coin's price moved in the next 24 hours."""
    return gold.news_price_reaction(silver.articles(_t(spark, d, "news_articles")), silver.snapshots(_t(spark, d, "coin_markets")))


def price_tuned_sentiment(spark: SparkSession, d: str, split_at: dt.datetime | None = None, folder: str | None = None) -> DataFrame:
    """The whole news history scored by a model that learnt from price reactions.

    The model, and a report on how often it and the stored scores agree with later prices, are kept in ``folder``.
    ``learned_sentiment.load_scorer`` reads the model to score new articles without training.
    """
    articles = silver.articles(_t(spark, d, "news_articles"))
    return learned_sentiment.retuned(articles, silver.snapshots(_t(spark, d, "coin_markets")), folder or scratch_dir(spark, "scorer"), split_at)


def market_overview(spark: SparkSession, d: str) -> DataFrame:
    """Per day, the whole market's value, breadth, news and forum activity."""
    return gold.market_overview(*_silver(spark, d))


def source_freshness(spark: SparkSession, d: str) -> DataFrame:
    """How fresh each landed table, feed and coin is; stale ones are logged as warnings."""
    report = materialize(freshness.source_freshness({name: _t(spark, d, name) for name in freshness.UNITS}))
    freshness.alert_stale(report)
    return report
