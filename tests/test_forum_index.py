"""The stored word index of forum posts, on made-up posts and against the search over all posts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re

import pytest
from compare import data_dir, diff, spark_rows
from pyspark.sql import functions as F

from market_pulse.functions.times import parse_iso_utc
from market_pulse.plans import gold, silver
from market_pulse.plans.forum_index import ForumIndex
from market_pulse.sources.tables import read_table

COLUMNS = "post_id string, title string, selftext string, created_utc string, _ingested_at string, _source_file string"


def day(n):
    return f"2026-03-{n:02d}T08:00:00Z"


def plain_index(posts):
    found = {}
    for post, title, body, created, *_ in posts:
        words = [w.casefold() for w in re.findall(r"\w+", f"{title or ''} {body or ''}")]
        for at, word in enumerate(words, 1):
            found.setdefault((post, word, created[:10] if created else None), []).append(at)
    return found


def rows_of(index):
    return {(r["post_id"], r["word"], str(r["created_date"]) if r["created_date"] else None): r["positions"] for r in index.words().collect()}


def test_only_days_of_new_and_changed_posts_are_written(spark, tmp_root):
    index = ForumIndex(spark, tmp_root)
    first = [("a", "The STRASSE, the straße", "x_1 the", day(1), day(5), "f"), ("b", None, None, day(2), day(5), "f"), ("c", "stays", "", day(3), day(5), "f"), ("d", "no date", "", None, day(5), "f")]
    assert index.update(spark.createDataFrame(first, COLUMNS)) == 4 and rows_of(index) == plain_index(first)
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{tmp_root}/words/*/*.parquet")}
    before = files()
    later = [("a", "edited text", None, day(2), day(6), "g"), ("c", "stays", "", day(3), day(6), "g"), ("e", "new", None, day(2), day(6), "g"), ("d", "older landing", "", None, day(4), "g")]
    assert index.update(spark.createDataFrame(later, COLUMNS)) == 2     # the day that post a left, and its new one
    assert rows_of(index) == plain_index([later[0], first[1], first[2], first[3], later[2]])
    assert {f for f in before if "03-03" in f or "undated" in f} <= set(files()) and all(files().get(f, t) == t for f, t in before.items())
    assert index.update(spark.createDataFrame(later, COLUMNS)) == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_a_search_of_the_index_equals_a_search_of_all_posts(spark, tmp_root, scale):
    posts = read_table(spark, data_dir(scale), "forum_posts")
    coins = gold.coin_dimension(silver.snapshots(read_table(spark, data_dir(scale), "coin_markets")))
    index = ForumIndex(spark, tmp_root)
    index.update(posts)
    latest = posts.select(F.max(parse_iso_utc(F.col("_ingested_at")))).first()[0].astimezone(dt.timezone.utc)
    for as_of in (latest, latest - dt.timedelta(days=5, hours=3)):
        assert diff(spark_rows(index.search(coins, as_of)), spark_rows(gold.search_posts(posts, coins, as_of))) == ""
    assert index.search(coins, latest).count() > 0
