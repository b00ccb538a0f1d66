"""Sentiment scoring rules, and mention matching against a brute-force twin."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from compare import data_dir
from market_pulse import jobs
from market_pulse.plans import extract
from market_pulse.sources.tables import read_table

LEX = [("good", 1.9), ("great", 3.1), ("bad", -2.5), ("crash", -3.0), (":)", 2.0), ("🚀", 1.0)]


TEXTS = [None, "   ", "nothing here", "good", "not good", "very good", "GOOD news today", "good!!!",
         "good but bad", "crash :) 🚀", "it was not very bad", "Good, great, GREAT!"]


def _matches(term, text, fold):
    if not term:
        return False
    t, x = (term.casefold(), text.casefold()) if fold else (term, text)
    w = r"[\w]"
    pre = r"(?<!\w)" if re.match(w, t[0]) else r"(?<=\w)"
    post = r"(?!\w)" if re.match(w, t[-1]) else r"(?=\w)"
    return re.search(pre + re.escape(t) + post, x) is not None


def test_tag_mentions_equal_brute_force(spark):
    d = data_dir("sf0.1")
    reqs = extract.requests(read_table(spark, d, "payloads"))
    kept = extract.clean_feed_text(extract.feed_entries(reqs)).filter("kept").collect()
    uni = extract.coin_universe(reqs).collect()
    want = set()
    for e in kept:
        hits = {c["coin_id"] for c in uni if c["run_id"] == e["run_id"] and (
            _matches(c["name"], e["tag_text"], True)
            or (len(c["symbol"].upper()) >= 3 and _matches(c["symbol"].upper(), e["tag_text"], False)))}
        for h in hits or {None}:
            want.add((e["run_id"], e["feed"], e["entry_no"], h))
    got = {tuple(r) for r in jobs.tag_mentions(spark, d).collect()}
    assert got == want


def test_search_posts_equal_brute_force(spark):
    d = data_dir("sf0.01")
    got = {(r["coin_id"], r["post_id"]) for r in jobs.search_posts(spark, d).collect()}
    from market_pulse.plans import gold, silver

    dim = gold.coin_dimension(silver.snapshots(read_table(spark, d, "coin_markets"))).collect()
    coins = [c for c in dim if c["name"] and c["symbol"]]
    posts = gold.latest_post_texts(read_table(spark, d, "forum_posts")).withColumn(
        "created_at", F.to_timestamp("created_utc")).collect()
    fp = read_table(spark, d, "forum_posts")
    as_of = fp.select(F.max(F.to_timestamp("_ingested_at"))).first()[0]
    import datetime as dt

    want = set()
    for p in posts:
        if p["created_at"] is None or not (as_of - dt.timedelta(days=7) < p["created_at"] <= as_of):
            continue
        text = (p["title"] or "") + " " + (p["selftext"] or "")
        for c in coins:
            if _matches(c["name"], text, True) or _matches(c["symbol"], text, True):
                want.add((c["coin_id"], p["post_id"]))
    assert got == want and len(got) > 0


def test_lexicon_coverage_equals_python(spark):
    import datetime as dt
    import string

    from compare import normalise

    d = data_dir("sf0.01")
    lex = {r["token"].lower() for r in read_table(spark, d, "lexicon").collect()}

    def counts(text):
        toks = []
        for t in (text or "").split():
            s = t.strip(string.punctuation)
            toks.append(t if len(s) <= 2 else s)
        return len(toks), sum(1 for t in toks if t.lower() in lex)

    agg = {}
    for table, key in (("news_articles", "news"), ("forum_posts", "posts")):
        for r in read_table(spark, d, table).collect():
            if key == "news":
                text = r["title"] if not r["summary"] else f"{r['title']}. {r['summary']}"
            else:
                text = r["title"]
            day = dt.datetime.fromisoformat(r["_ingested_at"]).astimezone(dt.timezone.utc).date()
            n, k = counts(text)
            a = agg.setdefault((table, day), [0, 0, 0, 0])
            a[0] += 1
            a[1] += k > 0
            a[2] += n
            a[3] += k
    want = [(t, day, a, c, n, k, (k / n) if n else None) for (t, day), (a, c, n, k) in agg.items()]
    got = [tuple(r) for r in jobs.lexicon_coverage(spark, d).collect()]
    assert normalise(got) == normalise(want)
