"""Fixed, explicit schemas of every layer. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# Sources as named in landing paths and payload rows.
MARKETS = "coingecko"
NEWS = "news"
POSTS = "reddit"
SOURCES = (MARKETS, NEWS, POSTS)

# Landed record fields per source, in file order, before the run stamp.
LANDED_FIELDS: dict[str, list[tuple[str, str]]] = {
    MARKETS: [
        ("coin_id", "STRING"), ("symbol", "STRING"), ("name", "STRING"),
        ("market_cap_rank", "BIGINT"), ("current_price", "DOUBLE"), ("market_cap", "DOUBLE"),
        ("total_volume", "DOUBLE"), ("high_24h", "DOUBLE"), ("low_24h", "DOUBLE"),
        ("price_change_percentage_24h", "DOUBLE"), ("circulating_supply", "DOUBLE"),
        ("last_updated", "STRING"),
    ],
    NEWS: [
        ("article_id", "STRING"), ("feed", "STRING"), ("title", "STRING"), ("summary", "STRING"),
        ("link", "STRING"), ("published_at", "STRING"), ("sentiment_compound", "DOUBLE"),
        ("sentiment_label", "STRING"), ("coin_id", "STRING"),
    ],
    POSTS: [
        ("post_id", "STRING"), ("coin_id", "STRING"), ("subreddit", "STRING"), ("title", "STRING"),
        ("selftext", "STRING"), ("author", "STRING"), ("score", "BIGINT"), ("upvote_ratio", "DOUBLE"),
        ("num_comments", "BIGINT"), ("created_utc", "STRING"), ("url", "STRING"),
        ("permalink", "STRING"), ("sentiment_compound", "DOUBLE"), ("sentiment_label", "STRING"),
    ],
}

RUN_STAMP = [("_run_id", "STRING"), ("_ingested_at", "STRING")]
LINEAGE = [("_source_file", "STRING"), ("_file_modified_at", "TIMESTAMP"), ("_loaded_at", "TIMESTAMP")]

# Bronze table of each source (the names the landed tables carry).
BRONZE_TABLE = {MARKETS: "coin_markets", NEWS: "news_articles", POSTS: "forum_posts"}
# Record id column of each bronze table.
RECORD_ID = {"coin_markets": "coin_id", "news_articles": "article_id", "forum_posts": "post_id"}


def landed_fields(source: str) -> list[tuple[str, str]]:
    """Fields of one landed NDJSON line: the record plus the run stamp."""
    return LANDED_FIELDS[source] + RUN_STAMP


def ddl(fields: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in fields)


def landed_ddl(source: str) -> str:
    return ddl(landed_fields(source))


def bronze_ddl(source: str) -> str:
    return ddl(landed_fields(source) + LINEAGE)


def struct(fields: list[tuple[str, str]]) -> T.StructType:
    return T.StructType.fromDDL(ddl(fields))


LANDING_LINES_DDL = (
    "source STRING, file_path STRING, line_no INT, line STRING, file_modified_at TIMESTAMP"
)

PAYLOADS_DDL = (
    "source STRING, run_id STRING, unit STRING, page_no INT, status INT, body STRING, "
    "fetched_at TIMESTAMP"
)

SNAPSHOT_COLUMNS = [
    "coin_id", "symbol", "name", "market_cap_rank", "price_usd", "market_cap_usd",
    "volume_24h_usd", "high_24h_usd", "low_24h_usd", "price_change_pct_24h",
    "circulating_supply", "last_updated_at", "ingested_at", "run_id",
]
ARTICLE_COLUMNS = [
    "article_id", "coin_id", "feed", "title", "summary", "link", "published_at",
    "sentiment_compound", "sentiment_label", "ingested_at", "event_at",
]
POST_COLUMNS = [
    "post_id", "coin_id", "subreddit", "title", "author", "score", "upvote_ratio",
    "num_comments", "created_at", "permalink", "sentiment_compound", "sentiment_label",
    "ingested_at",
]
COIN_DAILY_COLUMNS = [
    "coin_id", "market_date", "symbol", "name", "close_price_usd", "price_change_pct_1d",
    "min_observed_price_usd", "max_observed_price_usd", "market_cap_usd", "volume_24h_usd",
    "price_snapshots", "news_articles", "news_sentiment_avg", "news_positive", "news_negative",
    "reddit_posts", "reddit_score", "reddit_comments", "reddit_sentiment_avg", "_built_at",
]
