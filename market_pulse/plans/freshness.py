"""Freshness of the landed tables: which sources, feeds and coins stopped arriving."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from market_pulse.functions.times import parse_iso_utc

#: What each landed table is collected by.
UNITS = {"coin_markets": "coin_id", "news_articles": "feed", "forum_posts": "coin_id"}

log = logging.getLogger(__name__)


def source_freshness(tables: Mapping[str, DataFrame], as_of: dt.datetime | None = None, max_age_hours: float = 24) -> DataFrame:
    """Collections, age and longest gap of every table (``unit`` is null) and of every feed or coin in it.

    A collection is a distinct valid ``_ingested_at`` up to ``as_of``, by
    default the latest of all tables. Whatever is older than
    ``max_age_hours``, or was never collected, is stale.
    """
    seen = reduce(DataFrame.unionByName, (
        df.select(F.lit(name).alias("table_name"), F.col(UNITS[name]).alias("unit"), parse_iso_utc(F.col("_ingested_at")).alias("at")).distinct()
        for name, df in tables.items()))
    now = F.lit(as_of).cast("timestamp") if as_of else seen.agg(F.max("at")).scalar()
    spark = seen.sparkSession
    whole = seen.select("table_name", F.lit(None).cast("string").alias("unit"), "at").unionByName(
        spark.createDataFrame([(name, None, None) for name in tables], "table_name string, unit string, at timestamp"))
    seen = seen.filter("unit is not null").unionByName(whole).withColumn("as_of", now)
    seen = seen.withColumn("at", F.when(F.col("at") <= F.col("as_of"), F.col("at"))).distinct()

    def hours(later: str, sooner: str):
        return (F.col(later).cast("double") - F.col(sooner).cast("double")) / 3600

    in_order = Window.partitionBy("table_name", "unit").orderBy("at")
    units = seen.withColumn("before", F.lag("at").over(in_order)).groupBy("table_name", "unit").agg(
        F.count("at").alias("collections"), F.max("at").alias("latest_ingested_at"),
        F.max("as_of").alias("as_of"), F.max(hours("at", "before")).alias("longest_gap_hours"))
    units = units.withColumn("age_hours", hours("as_of", "latest_ingested_at"))
    return units.select("table_name", "unit", "collections", "latest_ingested_at", "age_hours", "longest_gap_hours",
                        F.coalesce(F.col("age_hours") > max_age_hours, F.lit(True)).alias("stale"))


def alert_stale(freshness: DataFrame) -> None:
    """Log a warning for every stale source."""
    for row in freshness.filter("stale").orderBy("table_name", "unit").toLocalIterator():
        log.warning("%s%s is stale: last collected %s", row["table_name"], f" {row['unit']}" if row["unit"] else "", row["latest_ingested_at"] or "never")
