"""A stored word index of the forum archive, by day of creation, so that a search reads only the days it asks for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_pulse.functions.text import NON_WORD_RUN, casefold
from market_pulse.functions.times import parse_iso_utc
from market_pulse.operators.mentions import find_mentions
from market_pulse.plans import gold
from market_pulse.plans.bronze import read_if_written
from market_pulse.session import materialize
from market_pulse.sources.day_tables import create_day_table, day_name, read_day_table, replace_days

WORDS = ["post_id", "word", "created_date", "positions"]
POSTS = ["post_id", "text", "created_at", "created_date", "landed_at", "landed_in"]


def archived_posts(forum_posts: DataFrame) -> DataFrame:
    """One row per post, from its latest landing: text, creation time, and when and in which file it landed."""
    created = parse_iso_utc(F.col("created_utc"))
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("selftext", F.lit("")))
    return gold.latest_post_texts(forum_posts).select(
        "post_id", text.alias("text"), created.alias("created_at"), F.to_date(created).alias("created_date"),
        F.col("_at").alias("landed_at"), F.col("_source_file").alias("landed_in"))


def indexed_words(posts: DataFrame) -> DataFrame:
    """Every distinct word of each post, in full case folding, with its places among all words of the post (from 1)."""
    runs = F.filter(F.split("text", NON_WORD_RUN), lambda word: word != "")
    folded = posts.select("post_id", "created_date", casefold(F.array_join(runs, " ")).alias("folded")).where("folded != ''")
    words = folded.select("post_id", "created_date", F.posexplode(F.split("folded", " ")).alias("place", "word"))
    return words.groupBy("post_id", "word", "created_date").agg(F.sort_array(F.collect_list((F.col("place") + 1).cast("int"))).alias("positions")).select(*WORDS)


class ForumIndex:
    """The index in a folder: ``words`` and the ``posts`` that it covers, both stored by day of creation."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.words_path, self.posts_path = spark, f"{folder}/words", f"{folder}/posts"

    def words(self, days: list[str] | None = None) -> DataFrame:
        """``post_id, word, created_date, positions`` of all days or the named ones."""
        return read_day_table(self.spark, self.words_path, days).select(*WORDS)

    def posts(self, days: list[str] | None = None) -> DataFrame:
        return read_day_table(self.spark, self.posts_path, days).select(*POSTS)

    def update(self, forum_posts: DataFrame) -> int:
        """Bring the index up to date with landed posts; return how many days were written.

        Only new posts, and those whose text or creation time changed with a later landing, are indexed, and only their
        days are written. Posts that are not in ``forum_posts`` stay. Posts are written last, so an update that broke
        off is made up for by the next.
        """
        landed = materialize(archived_posts(forum_posts))
        day = F.col("created_date")
        if read_if_written(self.spark, self.posts_path, "post_id string") is None:
            create_day_table(indexed_words(landed), self.words_path, day)
            create_day_table(landed, self.posts_path, day)
            return landed.select("created_date").distinct().count()
        stored = self.posts().select("post_id", *[F.col(c).alias(f"old_{c}") for c in POSTS[1:]])
        known = landed.join(stored, "post_id", "left")
        order = lambda at, file: F.struct(F.coalesce(F.unix_micros(at), F.lit(-(1 << 62))), F.coalesce(file, F.lit("")))
        later = order("landed_at", F.col("landed_in")) >= order("old_landed_at", F.col("old_landed_in"))
        differs = ~(F.col("text").eqNullSafe(F.col("old_text")) & F.col("created_at").eqNullSafe(F.col("old_created_at")))
        changed = materialize(known.where(F.col("old_text").isNull() | (later & differs)))
        moved = changed.select(F.explode(F.array(day_name(day), F.when(F.col("old_text").isNotNull(), day_name(F.col("old_created_date"))))).alias("day"))
        days = [row["day"] for row in moved.where("day is not null").distinct().collect()]
        new, ids = changed.select(*POSTS), changed.select("post_id")
        for path, rows, kept in ((self.words_path, indexed_words(new), self.words(days)), (self.posts_path, new, self.posts(days))):
            replace_days(materialize(kept.join(ids, "post_id", "left_anti").unionByName(rows)), path, day, days)
        return len(days)

    def search(self, dimension: DataFrame, as_of: dt.datetime, days: int = gold.SEARCH_WINDOW_DAYS) -> DataFrame:
        """``gold.search_posts`` from the index: reads only the words and posts of the days in question."""
        names = [f"{as_of.astimezone(dt.timezone.utc).date() - dt.timedelta(days=back):%Y-%m-%d}" for back in range(days + 1)]
        at = F.lit(as_of).cast("timestamp")
        posts = self.posts(names).where((F.col("created_at") > at - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("created_at") <= at))
        tokens = self.words(names).select("post_id", F.col("word").alias("token"))
        hits = find_mentions(posts, ["post_id"], "text", gold.searched_terms(dimension), exact=False, tokens=tokens)
        return hits.join(posts.select("post_id", "created_at"), "post_id").select("coin_id", "post_id", "created_at")
