"""Extraction: fetched responses to landed records, per run and source.

Input is the ``payloads`` table (one row per request). Every per-run rule
keys on ``run_id``, so one call handles any number of runs. A run lands news
and posts only when it has a usable market response, because the tracked
coin universe comes from that response.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_pulse import schemas
from market_pulse.functions.labels import sentiment_label
from market_pulse.functions.text import clean_text, truncate
from market_pulse.functions.times import epoch_to_iso, now_iso, parse_feed_date, to_iso_utc_seconds
from market_pulse.operators.dedup import keep_first
from market_pulse.operators.mentions import find_mentions, name_and_ticker_terms
from market_pulse.operators.sentiment import score_texts
from market_pulse.operators.topk import top_k_per_group
from market_pulse.session import materialize
from market_pulse.sources import landing, payloads as pl
from market_pulse.sources.text_files import write_named_text

TOP_COINS = 30
MAX_COINS = 250
SUMMARY_CHARS = 2_000
BODY_CHARS = 5_000
MAX_PAGES = 3
MIN_TICKER = 3
PERMALINK_HOST = "https://forum.example.net"


def requests(payloads: DataFrame) -> DataFrame:
    """De-duplicated requests, hash-partitioned by ``(source, run_id, unit)``.

    Every later window over a unit's pages or posts is keyed by a superset
    of these columns, so this is the only shuffle of the raw bodies.
    """
    return pl.latest_requests(payloads.repartition("source", "run_id", "unit"))


def _ingested_text(ingested_at: dt.datetime | None) -> Column:
    at = ingested_at or dt.datetime.now(dt.timezone.utc)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return F.lit(at.astimezone(dt.timezone.utc).isoformat())


# ---------------------------------------------------------------- markets

def _ranked_markets(reqs: DataFrame, n: int) -> DataFrame:
    n = min(n, MAX_COINS)
    order = [F.col("market_cap").desc_nulls_last(), F.col("id").asc_nulls_last(), F.col("pos")]
    return top_k_per_group(pl.market_objects(reqs), ["run_id"], order, n)


def top_coins_by_market_cap(reqs: DataFrame, n: int = TOP_COINS) -> DataFrame:
    """Per run, objects ranked by market cap (null caps last, ties by id) kept to N (capped at 250)."""
    return _ranked_markets(reqs, n).select(
        "run_id", F.col("position").cast("int"), F.col("id").alias("coin_id"), "market_cap"
    )


def market_records(reqs: DataFrame, n: int = TOP_COINS, ingested_at: dt.datetime | None = None,
                   keep_position: bool = False) -> DataFrame:
    """Landed market records of each run's top N coins, stamped with the run."""
    ranked = _ranked_markets(reqs, n)
    cols = [F.col("id").alias("coin_id")] + [F.col(c) for c, _ in schemas.LANDED_FIELDS[schemas.MARKETS][1:]]
    stamp = [F.col("run_id").alias("_run_id"), _ingested_text(ingested_at).alias("_ingested_at")]
    extra = [F.col("pos")] if keep_position else []
    return ranked.select(*cols, *stamp, *extra)


def coin_universe(reqs: DataFrame, n: int = TOP_COINS) -> DataFrame:
    """Per run, the tracked coins: records with non-empty id, name and symbol.

    Values are taken as given. An id occurring twice in a run keeps the
    object with the larger market cap, then the first in the body.
    """
    recs = market_records(reqs, n, keep_position=True)
    usable = recs.filter(
        (F.length("coin_id") > 0) & (F.length("name") > 0) & (F.length("symbol") > 0)
    )
    best = keep_first(usable, ["_run_id", "coin_id"], [F.col("market_cap").desc_nulls_last(), F.col("pos")])
    return best.select(F.col("_run_id").alias("run_id"), "coin_id", "name", "symbol")


# ---------------------------------------------------------------- news

def feed_entries(reqs: DataFrame) -> DataFrame:
    """Entries of every readable feed document (see ``sources.payloads.feed_entries``)."""
    return pl.feed_entries(pl.feed_documents(reqs)).drop("page_no")


def feed_dates(entries: DataFrame) -> DataFrame:
    """Published date as UTC ISO text: the published value if it parses, else updated."""
    ts = F.coalesce(parse_feed_date(F.col("published")), parse_feed_date(F.col("updated")))
    return entries.select("run_id", "feed", "entry_no", to_iso_utc_seconds(ts).alias("published_at"))


def _clean_columns(summary_chars: int) -> dict[str, Column]:
    title = clean_text(F.col("title"))
    summary = truncate(clean_text(F.col("summary")), summary_chars)
    return {"_title": title, "_summary": summary}


def clean_feed_text(entries: DataFrame, summary_chars: int = SUMMARY_CHARS) -> DataFrame:
    """Cleaned title and summary, the scoring and tagging texts, and the keep flag."""
    df = entries.withColumns(_clean_columns(summary_chars))
    return df.select(
        "run_id", "feed", "entry_no",
        F.col("_title").alias("title"), F.col("_summary").alias("summary"),
        _score_text().alias("score_text"), _tag_text().alias("tag_text"), _kept().alias("kept"),
    )


def _score_text() -> Column:
    return F.when(F.col("_summary") == "", F.col("_title")).otherwise(F.concat_ws(". ", "_title", "_summary"))


def _tag_text() -> Column:
    return F.concat_ws(" ", "_title", "_summary")


def _kept() -> Column:
    return (F.col("_title") != "") & (F.coalesce(F.col("link"), F.lit("")) != "")


def tag_mentions(kept: DataFrame, universe: DataFrame) -> DataFrame:
    """Every tracked coin of the entry's run that its tag text mentions.

    ``kept``: ``run_id, feed, entry_no, tag_text``; ``universe``: ``run_id,
    coin_id, name, symbol``. Names match ignoring case; tickers (upper-cased
    symbols of 3+ characters) match in exactly that case. An entry without a
    match keeps one row with a null coin.
    """
    keys = ["run_id", "feed", "entry_no"]
    terms = name_and_ticker_terms(universe, ["run_id"], ticker_case_sensitive=True, min_ticker_length=MIN_TICKER)
    hits = find_mentions(kept, keys, "tag_text", terms, ["run_id"], exact_upper_only=True)
    return kept.select(*keys).join(hits, keys, "left").select(*keys, "coin_id")


def article_records(reqs: DataFrame, lexicon: DataFrame, ingested_at: dt.datetime | None = None,
                    n: int = TOP_COINS) -> DataFrame:
    """Landed article records: one per kept entry and mentioned coin (null coin when none)."""
    markets = pl.runs_with_markets(reqs)
    entries = feed_entries(reqs).join(markets, "run_id", "left_semi")
    df = entries.withColumns(_clean_columns(SUMMARY_CHARS))
    published = to_iso_utc_seconds(F.coalesce(parse_feed_date(F.col("published")), parse_feed_date(F.col("updated"))))
    arts = df.filter(_kept()).select(
        "run_id", "feed", "entry_no", "link",
        F.col("_title").alias("title"), F.col("_summary").alias("summary"),
        _score_text().alias("score_text"), _tag_text().alias("tag_text"),
        published.alias("published_at"),
        F.sha1(F.encode(F.concat(F.col("link"), F.lit("|"), F.col("_title")), "UTF-8")).alias("article_id"),
    )
    # One exchange by entry feeds both scoring and tagging, so documents are
    # parsed and cleaned once, and the join of scores to tags is co-partitioned.
    arts = score_texts(arts.repartition("run_id", "feed", "entry_no"), "score_text", lexicon)
    tags = tag_mentions(arts.select("run_id", "feed", "entry_no", "tag_text"), coin_universe(reqs, n))
    out = arts.join(tags, ["run_id", "feed", "entry_no"], "inner")
    return out.select(
        "article_id", "feed", "title", "summary", "link", "published_at", "sentiment_compound",
        sentiment_label(F.col("sentiment_compound")).alias("sentiment_label"), "coin_id",
        F.col("run_id").alias("_run_id"), _ingested_text(ingested_at).alias("_ingested_at"),
    )


# ---------------------------------------------------------------- forum posts

def _chains(reqs: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Forum pages with the verdict of their coin's page chain.

    The chain is pages 1, 2, ... ending at the first page whose cursor is
    null, empty or absent, and at most ``max_pages`` pages. The coin fails
    for the run when a chain page is missing, not status 200, or not a JSON
    object; ``reason`` names the first such problem in page order.
    """
    pages = pl.listing_pages(reqs).filter(F.col("page_no") >= 1).withColumn("source", F.lit("reddit"))
    w = Window.partitionBy("source", "run_id", "coin_id")
    ok = (F.col("status") == 200) & F.col("is_object")
    ends = ok & (F.col("after").isNull() | (F.col("after") == ""))
    pages = pages.withColumn("_end", F.least(F.coalesce(F.min(F.when(ends, F.col("page_no"))).over(w), F.lit(max_pages)), F.lit(max_pages)))
    in_chain = F.col("page_no") <= F.col("_end")
    pages = pages.withColumns({
        "_bad_status": F.min(F.when(in_chain & (F.col("status") != 200), F.col("page_no"))).over(w),
        "_unparseable": F.min(F.when(in_chain & (F.col("status") == 200) & ~F.col("is_object"), F.col("page_no"))).over(w),
        "_present": F.collect_set(F.when(in_chain, F.col("page_no"))).over(w),
    })
    missing = F.array_min(F.filter(F.sequence(F.lit(1), F.col("_end")), lambda p: ~F.array_contains(F.col("_present"), p)))
    pages = pages.withColumn("_missing", missing)
    first = F.least(F.col("_bad_status"), F.col("_unparseable"), F.col("_missing"))
    reason = (
        F.when(first.isNull(), F.lit(None).cast("string"))
        .when(F.col("_bad_status") == first, F.lit("status"))
        .when(F.col("_unparseable") == first, F.lit("unparseable"))
        .otherwise(F.lit("missing_page"))
    )
    return pages.withColumns({"reason": reason, "in_chain": in_chain})


def listing_posts(reqs: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Posts of healthy page chains, first occurrence of each id per run and coin."""
    chains = _chains(reqs, max_pages).filter(F.col("reason").isNull() & F.col("in_chain"))
    posts = chains.select(
        "source", "run_id", "coin_id", "page_no", F.posexplode("children").alias("pos", "c")
    ).select("source", "run_id", "coin_id", "page_no", (F.col("pos") + 1).cast("int").alias("position"), "c.data.*")
    posts = posts.filter(F.col("id").isNotNull() & (F.col("id") != "")).withColumnRenamed("id", "post_id")
    first = keep_first(posts, ["source", "run_id", "coin_id", "post_id"], [F.col("page_no"), F.col("position")])
    return first.select(
        "run_id", "coin_id", F.col("page_no").cast("int"), "position", "post_id", "subreddit", "title", "selftext",
        "author", "score", "upvote_ratio", "num_comments", "created_utc", "url", "permalink",
    )


def post_records(reqs: DataFrame, lexicon: DataFrame, ingested_at: dt.datetime | None = None,
                 host: str = PERMALINK_HOST) -> DataFrame:
    """Landed post records: one per listed post and searched coin, title sentiment."""
    markets = pl.runs_with_markets(reqs)
    posts = listing_posts(reqs).join(markets, "run_id", "left_semi")
    posts = score_texts(posts, "title", lexicon)
    return posts.select(
        "post_id", "coin_id", "subreddit", "title", truncate(F.col("selftext"), BODY_CHARS).alias("selftext"),
        "author", "score", "upvote_ratio", "num_comments", epoch_to_iso(F.col("created_utc")).alias("created_utc"),
        "url", F.concat(F.lit(host), F.coalesce(F.col("permalink"), F.lit(""))).alias("permalink"),
        "sentiment_compound", sentiment_label(F.col("sentiment_compound")).alias("sentiment_label"),
        F.col("run_id").alias("_run_id"), _ingested_text(ingested_at).alias("_ingested_at"),
    )


def sentiment_scores(reqs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Scores of every feed entry's scoring text and every listed post title.

    Columns: ``source, run_id, unit, item_id, text, sentiment_compound,
    sentiment_label``; ``item_id`` is the entry number or the post id.
    """
    entries = feed_entries(reqs).withColumns(_clean_columns(SUMMARY_CHARS)).filter(_kept())
    news = entries.select(
        F.lit("news").alias("source"), "run_id", F.col("feed").alias("unit"),
        F.col("entry_no").cast("string").alias("item_id"), _score_text().alias("text"),
    )
    posts = listing_posts(reqs).select(
        F.lit("reddit").alias("source"), "run_id", F.col("coin_id").alias("unit"),
        F.col("post_id").alias("item_id"), F.col("title").alias("text"),
    )
    scored = score_texts(news.unionByName(posts), "text", lexicon)
    return scored.withColumn("sentiment_label", sentiment_label(F.col("sentiment_compound")))


# ---------------------------------------------------------------- failures and runs

def failed_units(reqs: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Units each run drops: ``run_id, source, unit, reason``.

    Market request: status other than 200 ('status') or a body that is not
    a JSON array ('unparseable'). Feed: status ('status') or a document that
    cannot be read ('unparseable'); a readable feed without entries is kept.
    Coin search: the first problem of its page chain ('status',
    'unparseable' or 'missing_page').
    """
    m = reqs.filter(F.col("source") == "coingecko").select(
        "run_id", "source", "unit", "page_no",
        F.when(F.col("status") != 200, F.lit("status"))
        .when(~pl.is_json_array(F.col("body")), F.lit("unparseable")).alias("reason"),
    )
    docs = pl.feed_documents(reqs)
    f = docs.select(
        "run_id", F.lit("news").alias("source"), F.col("feed").alias("unit"), "page_no",
        F.when(F.col("status") != 200, F.lit("status"))
        .when(~F.col("readable"), F.lit("unparseable")).alias("reason"),
    )
    mf = m.unionByName(f).filter(F.col("reason").isNotNull())
    mf = keep_first(mf, ["run_id", "source", "unit"], [F.col("page_no")]).drop("page_no")
    r = (
        _chains(reqs, max_pages).filter(F.col("reason").isNotNull())
        .select("run_id", F.lit("reddit").alias("source"), F.col("coin_id").alias("unit"), "reason")
        .distinct()
    )
    return mf.unionByName(r)


def skipped_items(reqs: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Items that extraction passes over inside healthy responses: ``run_id, source, unit, page_no, position, reason``.

    ``position`` counts from 1 over all items of the body. Market elements and
    listed posts can be 'not_object', posts also have 'no_id', and feed entries
    'no_title' (once cleaned) or 'no_link'. Units that are dropped as a whole
    (see ``failed_units``) have no rows.
    """
    columns = ["run_id", "source", "unit", "page_no", F.col("position").cast("int").alias("position"), "reason"]
    markets = pl.market_elements(reqs).filter("not is_object").select(
        "run_id", F.lit("coingecko").alias("source"), "unit", "page_no", (F.col("pos") + 1).alias("position"), F.lit("not_object").alias("reason"))
    entries = pl.feed_entries(pl.feed_documents(reqs)).withColumns(_clean_columns(SUMMARY_CHARS)).filter(~_kept())
    news = entries.select(
        "run_id", F.lit("news").alias("source"), F.col("feed").alias("unit"), "page_no", F.col("entry_no").alias("position"),
        F.when(F.col("_title") == "", "no_title").otherwise("no_link").alias("reason"))
    pages = _chains(reqs, max_pages).filter(F.col("reason").isNull() & F.col("in_chain")).drop("reason")
    posts = pages.select("run_id", "coin_id", "page_no", F.posexplode("children").alias("pos", "c")).select(
        "run_id", F.lit("reddit").alias("source"), F.col("coin_id").alias("unit"), "page_no", (F.col("pos") + 1).alias("position"),
        F.when(~F.col("c.is_object"), "not_object").when(F.coalesce("c.data.id", F.lit("")) == "", "no_id").alias("reason"))
    found = markets.unionByName(news).unionByName(posts.filter(F.col("reason").isNotNull())).select(*columns)
    return found.join(failed_units(reqs, max_pages).select("run_id", "source", "unit"), ["run_id", "source", "unit"], "left_anti").select(*found.columns)


def extract_report(reqs: DataFrame, lines: DataFrame) -> DataFrame:
    """``run_id, source, rows, failed`` for every run of the requests and each source, given the landing ``lines``.

    Without a usable market response every source fails with 0 rows.
    Otherwise markets never fail, news fails when it yields no rows, and
    forum posts never fail.
    """
    runs = reqs.select("run_id").distinct()
    ok_runs = pl.runs_with_markets(reqs).withColumn("_ok", F.lit(True))
    counts = lines.groupBy("run_id", "source").agg(F.count(F.lit(1)).alias("n"))
    srcs = runs.select("run_id", F.explode(F.array(*[F.lit(s) for s in schemas.SOURCES])).alias("source"))
    rep = srcs.join(ok_runs, "run_id", "left").join(counts, ["run_id", "source"], "left")
    rows = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    failed = F.col("_ok").isNull() | ((F.col("source") == "news") & (rows == 0))
    return rep.select("run_id", "source", rows.alias("rows"), failed.alias("failed"))


def _stamped_when_fetched(records: DataFrame, reqs: DataFrame) -> DataFrame:
    """Records with the latest fetch of their run as ingestion time."""
    at = F.max("fetched_at")
    text = F.when(F.unix_micros(at) % 1_000_000 == 0, to_iso_utc_seconds(at)).otherwise(now_iso(at))
    times = reqs.groupBy(F.col("run_id").alias("_run_id")).agg(text.alias("_ingested_at"))
    return records.drop("_ingested_at").join(times, "_run_id")


def extract_run(payloads: DataFrame, lexicon: DataFrame, landing_root: str | None = None,
                ingested_at: dt.datetime | None = None, n: int = TOP_COINS, when_fetched: bool = False,
                landed: DataFrame | None = None) -> DataFrame:
    """One collection run over the payload table: land every healthy source, report all.

    Each source with records lands one NDJSON file per run under
    ``landing_root``; existing files are never overwritten. All files are
    written by one job, whatever the number of runs. Records are stamped with
    ``ingested_at`` or, with ``when_fetched``, with their run's latest fetch.
    ``landed`` names files (``source``, ``run_id``) that are there already and
    are not written again. Returns the ``(run_id, source, rows, failed)`` report.
    """
    ingested_at = ingested_at or dt.datetime.now(dt.timezone.utc)
    reqs = materialize(requests(payloads))
    records = {
        schemas.MARKETS: market_records(reqs, n, ingested_at),
        schemas.NEWS: article_records(reqs, lexicon, ingested_at, n),
        schemas.POSTS: post_records(reqs, lexicon, ingested_at),
    }
    parts = []
    for source, rows in records.items():
        rows = _stamped_when_fetched(rows, reqs) if when_fetched else rows
        parts.append(landing.landing_rows(rows, source))
    lines = materialize(reduce(DataFrame.unionByName, parts))  # reported and written from one extraction
    report = materialize(extract_report(reqs, lines))
    if landing_root is not None:
        new = lines if landed is None else lines.join(landed, ["source", "run_id"], "left_anti")
        write_named_text(new, landing_root)
    return report
