"""Silver: typed, de-duplicated tables, rebuilt in full or merged by key.

Survivor rules (ties on every rule column may resolve to any row):

* snapshots, per ``(coin_id, last_updated_at)``: latest ingestion, then
  greatest ``_source_file``;
* articles, per ``(article_id, coin_id)``: earliest ingestion (nulls first),
  then least ``_source_file``; ``event_at`` follows the survivor;
* posts, per ``(post_id, coin_id)``: latest ingestion, then greatest
  ``_source_file``.

Null key values form one key value each. Stored silver tables keep
``_source_file`` as a trailing lineage column so that a merge can apply the
same tie-break as a rebuild; ``select(schemas.*_COLUMNS)`` drops it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_pulse import schemas
from market_pulse.functions.times import parse_iso_utc
from market_pulse.operators.dedup import earliest_wins, latest_wins

SNAPSHOT_KEY = ["coin_id", "last_updated_at"]
ARTICLE_KEY = ["article_id", "coin_id"]
POST_KEY = ["post_id", "coin_id"]


def typed_snapshots(bronze: DataFrame) -> DataFrame:
    """Market rows with a coin and a price, typed; text times that do not parse become null."""
    return bronze.filter(F.col("coin_id").isNotNull() & F.col("current_price").isNotNull()).select(
        "coin_id", F.lower("symbol").alias("symbol"), "name",
        F.col("market_cap_rank").try_cast("int").alias("market_cap_rank"),
        F.col("current_price").alias("price_usd"), F.col("market_cap").alias("market_cap_usd"),
        F.col("total_volume").alias("volume_24h_usd"), F.col("high_24h").alias("high_24h_usd"),
        F.col("low_24h").alias("low_24h_usd"), F.col("price_change_percentage_24h").alias("price_change_pct_24h"),
        "circulating_supply",
        parse_iso_utc(F.col("last_updated")).alias("last_updated_at"),
        parse_iso_utc(F.col("_ingested_at")).alias("ingested_at"),
        F.col("_run_id").alias("run_id"), "_source_file",
    )


def typed_articles(bronze: DataFrame) -> DataFrame:
    """News rows with an id, typed; ``event_at`` is the published time, else the ingestion time."""
    df = bronze.filter(F.col("article_id").isNotNull()).select(
        "article_id", "coin_id", "feed", "title", "summary", "link",
        parse_iso_utc(F.col("published_at")).alias("published_at"),
        "sentiment_compound", "sentiment_label",
        parse_iso_utc(F.col("_ingested_at")).alias("ingested_at"), "_source_file",
    )
    return df.withColumn("event_at", F.coalesce("published_at", "ingested_at"))


def typed_posts(bronze: DataFrame) -> DataFrame:
    """Forum rows with a post and a coin, typed; counts outside INT become null."""
    return bronze.filter(F.col("post_id").isNotNull() & F.col("coin_id").isNotNull()).select(
        "post_id", "coin_id", "subreddit", "title", "author",
        F.col("score").try_cast("int").alias("score"), "upvote_ratio",
        F.col("num_comments").try_cast("int").alias("num_comments"),
        parse_iso_utc(F.col("created_utc")).alias("created_at"), "permalink",
        "sentiment_compound", "sentiment_label",
        parse_iso_utc(F.col("_ingested_at")).alias("ingested_at"), "_source_file",
    )


def _order_columns(columns: Sequence[str]) -> list[str]:
    return list(columns) + ["_source_file"]


def snapshots(bronze: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Silver market snapshots: one row per coin and source update time, latest ingestion wins."""
    out = latest_wins(typed_snapshots(bronze), SNAPSHOT_KEY)
    return out.select(*(_order_columns(schemas.SNAPSHOT_COLUMNS) if keep_lineage else schemas.SNAPSHOT_COLUMNS))


def articles(bronze: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Silver news: one row per article and tagged coin, first sighting wins."""
    out = earliest_wins(typed_articles(bronze), ARTICLE_KEY)
    return out.select(*(_order_columns(schemas.ARTICLE_COLUMNS) if keep_lineage else schemas.ARTICLE_COLUMNS))


def posts(bronze: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Silver forum posts: one row per post and coin, latest engagement wins."""
    out = latest_wins(typed_posts(bronze), POST_KEY)
    return out.select(*(_order_columns(schemas.POST_COLUMNS) if keep_lineage else schemas.POST_COLUMNS))


def merge_by_key(stored: DataFrame, new_rows: DataFrame, keys: Sequence[str],
                 survivor: Callable[[DataFrame, Sequence[str]], DataFrame]) -> DataFrame:
    """Merge typed ``new_rows`` into a stored silver table (with lineage) by key.

    Only keys present in ``new_rows`` are touched: their stored row competes
    with the new rows under ``survivor``; every other stored row passes
    through unchanged. Keys compare null-safely. Merging the same rows again
    changes nothing, because the stored survivor already beats or equals
    them.
    """
    new_keys = new_rows.select(*keys).distinct()
    cond = [stored[k].eqNullSafe(new_keys[k]) for k in keys]
    touched = stored.join(new_keys, cond, "left_semi")
    untouched = stored.join(new_keys, cond, "left_anti")
    winners = survivor(touched.unionByName(new_rows.select(*stored.columns)), keys)
    return untouched.unionByName(winners)


def upsert_snapshots(stored: DataFrame, new_bronze: DataFrame) -> DataFrame:
    return merge_by_key(stored, typed_snapshots(new_bronze).select(*_order_columns(schemas.SNAPSHOT_COLUMNS)),
                        SNAPSHOT_KEY, latest_wins)


def upsert_articles(stored: DataFrame, new_bronze: DataFrame) -> DataFrame:
    return merge_by_key(stored, typed_articles(new_bronze).select(*_order_columns(schemas.ARTICLE_COLUMNS)),
                        ARTICLE_KEY, earliest_wins)


def upsert_posts(stored: DataFrame, new_bronze: DataFrame) -> DataFrame:
    return merge_by_key(stored, typed_posts(new_bronze).select(*_order_columns(schemas.POST_COLUMNS)),
                        POST_KEY, latest_wins)
