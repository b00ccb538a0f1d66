"""Feed and listing parsing against Python's XML and JSON parsers on the payload tables."""

from __future__ import annotations

import json
import re
import xml.etree.ElementTree as ET

import pytest

from compare import data_dir, normalise
from market_pulse.plans import extract
from market_pulse.sources.tables import read_table

ATOM = "{http://www.w3.org/2005/Atom}"
BARE_AMP = re.compile(r"&(?!#[0-9]+;|#[xX][0-9a-fA-F]+;|[A-Za-z][A-Za-z0-9]*;)")


def _escape(body):
    parts = body.split("<![CDATA[")
    out = [BARE_AMP.sub("&amp;", parts[0])]
    for p in parts[1:]:
        if "]]>" in p:
            inside, rest = p.split("]]>", 1)
            out.append(inside + "]]>" + BARE_AMP.sub("&amp;", rest))
        else:
            out.append(p)
    return "<![CDATA[".join(out)


def _text(el):
    return None if el is None else "".join(el.itertext())


def _entries(body):
    try:
        root = ET.fromstring(_escape(body))
    except ET.ParseError:
        return None
    if root.tag == "rss":
        channel = root.find("channel")
        if channel is None:
            return None
        return [(_text(i.find("title")), _text(i.find("link")), _text(i.find("description")),
                 _text(i.find("pubDate")), None) for i in channel.findall("item")]
    if root.tag in ("feed", ATOM + "feed"):
        ns = ATOM if root.tag.startswith("{") else ""
        rows = []
        for e in root.findall(ns + "entry"):
            links = [lk.get("href") for lk in e.findall(ns + "link") if lk.get("rel") in (None, "alternate")]
            rows.append((_text(e.find(ns + "title")), links[0] if links else None, _text(e.find(ns + "summary")),
                         _text(e.find(ns + "published")), _text(e.find(ns + "updated"))))
        return rows
    return None


def _latest(rows):
    best = {}
    for r in rows:
        k = (r["source"], r["run_id"], r["unit"], r["page_no"])
        if k not in best or r["fetched_at"] > best[k]["fetched_at"]:
            best[k] = r
    return list(best.values())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_feed_entries_equal_python_xml(spark, scale):
    p = read_table(spark, data_dir(scale), "payloads")
    want = []
    for r in _latest(p.collect()):
        if r["source"] != "news" or r["status"] != 200 or r["body"] is None:
            continue
        for i, e in enumerate(_entries(r["body"]) or [], start=1):
            want.append((r["run_id"], r["unit"], i) + e)
    got = [tuple(r) for r in extract.feed_entries(extract.requests(p)).collect()]
    assert normalise(got) == normalise(want) and len(got) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_listing_posts_equal_python_json(spark, scale):
    p = read_table(spark, data_dir(scale), "payloads")
    pages = {}
    for r in _latest(p.collect()):
        if r["source"] == "reddit" and r["page_no"] >= 1:
            pages.setdefault((r["run_id"], r["unit"]), {})[r["page_no"]] = r
    want = []
    for (run, coin), by_page in pages.items():
        posts, seen, ok = [], set(), True
        for n in range(1, 4):
            r = by_page.get(n)
            if r is None or r["status"] != 200:
                ok = False
                break
            try:
                doc = json.loads(r["body"])
            except (TypeError, ValueError):
                ok = False
                break
            if not isinstance(doc, dict):
                ok = False
                break
            data = doc.get("data") or {}
            for pos, child in enumerate(data.get("children") or [], start=1):
                d = child.get("data") or {}
                pid = d.get("id")
                if not pid or pid in seen:
                    continue
                seen.add(pid)
                posts.append((run, coin, n, pos, pid, d.get("subreddit"), d.get("title"), d.get("selftext"),
                              d.get("author"), d.get("score"), d.get("upvote_ratio"), d.get("num_comments"),
                              None if d.get("created_utc") is None else float(d["created_utc"]), d.get("url"),
                              d.get("permalink")))
            if not data.get("after"):
                break
        if ok:
            want.extend(posts)
    got = [tuple(r) for r in extract.listing_posts(extract.requests(p)).collect()]
    assert normalise(got) == normalise(want) and len(got) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_top_coins_and_universe_equal_python(spark, scale):
    p = read_table(spark, data_dir(scale), "payloads")
    want_top, want_uni = [], []
    for r in _latest(p.collect()):
        if r["source"] != "coingecko" or r["status"] != 200 or r["body"] is None:
            continue
        try:
            arr = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        objs = [(i, o) for i, o in enumerate(arr) if isinstance(o, dict)]

        def cap(o):
            v = o.get("market_cap")
            return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

        def sid(o):
            v = o.get("id")
            return v if isinstance(v, str) else None

        ranked = sorted(objs, key=lambda io: (cap(io[1]) is None, -(cap(io[1]) or 0), sid(io[1]) is None,
                                              sid(io[1]) or "", io[0]))[:30]
        want_top += [(r["run_id"], n, sid(o), cap(o)) for n, (_, o) in enumerate(ranked, start=1)]
        best = {}
        for i, o in ranked:
            name, sym = o.get("name"), o.get("symbol")
            if not all(isinstance(v, str) and v for v in (sid(o), name, sym)):
                continue
            key = sid(o)
            if key not in best or (cap(o) or float("-inf"), -i) > (cap(best[key][1]) or float("-inf"), -best[key][0]):
                best[key] = (i, o)
        want_uni += [(r["run_id"], k, o["name"], o["symbol"]) for k, (_, o) in best.items()]
    reqs = extract.requests(p)
    assert normalise([tuple(x) for x in extract.top_coins_by_market_cap(reqs).collect()]) == normalise(want_top)
    assert normalise([tuple(x) for x in extract.coin_universe(reqs).collect()]) == normalise(want_uni)


_MONTHS = {m: i for i, m in enumerate(
    ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"], start=1)}
_ZONES = {"GMT": 0, "UT": 0, "UTC": 0, "Z": 0, "EST": -300, "EDT": -240, "CST": -360, "CDT": -300,
          "MST": -420, "MDT": -360, "PST": -480, "PDT": -420}
_RFC = re.compile(r"^(?:[A-Za-z]+\s*,\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+(\d{2}):(\d{2})(?::(\d{2}))?\s+([A-Za-z]+|[+-]\d{4})$",
                  re.ASCII)


def _py_feed_date(text):
    import datetime as dt

    if text is None:
        return None
    t = text.strip()
    m = _RFC.match(t)
    if m:
        d, mon, y, hh, mi, ss, zone = m.groups()
        month = _MONTHS.get(mon.lower())
        z = zone.upper()
        if z in _ZONES:
            off = _ZONES[z]
        elif re.fullmatch(r"[+-]\d{4}", z):
            sign = 1 if z[0] == "+" else -1
            if int(z[1:3]) > 18 or int(z[3:]) > 59:
                return None
            off = sign * (int(z[1:3]) * 60 + int(z[3:]))
        else:
            return None
        try:
            value = dt.datetime(int(y), month or 0, int(d), int(hh), int(mi), int(ss or 0))
        except (ValueError, TypeError):
            return None
        return value - dt.timedelta(minutes=off)
    iso = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?", t)
    if not iso:
        return None
    y, mo, d, hh, mi, ss, zone = iso.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0))
    except ValueError:
        return None
    if zone and zone != "Z":
        digits = zone[1:].replace(":", "")
        if int(digits[:2]) > 18 or int(digits[2:]) > 59:
            return None
        value -= (1 if zone[0] == "+" else -1) * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
    return value


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_feed_dates_equal_python(spark, scale):
    reqs = extract.requests(read_table(spark, data_dir(scale), "payloads"))
    entries = extract.feed_entries(reqs)
    want = {}
    for e in entries.collect():
        ts = _py_feed_date(e["published"]) or _py_feed_date(e["updated"])
        want[(e["run_id"], e["feed"], e["entry_no"])] = None if ts is None else ts.strftime("%Y-%m-%dT%H:%M:%S+00:00")
    got = {(r["run_id"], r["feed"], r["entry_no"]): r["published_at"] for r in extract.feed_dates(entries).collect()}
    assert got == want and any(v is None for v in got.values()) and any(v for v in got.values())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clean_feed_text_equals_python(spark, scale):
    import html

    def clean(v):
        v = re.sub(r"<[^>]+>", " ", v or "")
        v = html.unescape(v)
        return re.sub(r"[\s\x1c-\x1f]+", " ", v).strip(" ")

    entries = extract.feed_entries(extract.requests(read_table(spark, data_dir(scale), "payloads")))
    want = {}
    for e in entries.collect():
        title, summary = clean(e["title"]), clean(e["summary"])[:2000]
        score = title if summary == "" else f"{title}. {summary}"
        want[(e["run_id"], e["feed"], e["entry_no"])] = (
            title, summary, score, f"{title} {summary}", title != "" and (e["link"] or "") != "")
    got = {(r["run_id"], r["feed"], r["entry_no"]): tuple(r)[3:] for r in extract.clean_feed_text(entries).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_failed_units_equal_python(spark, scale):
    p = read_table(spark, data_dir(scale), "payloads")
    latest = _latest(p.collect())
    want = set()
    for r in latest:
        if r["source"] == "coingecko":
            if r["status"] != 200:
                want.add((r["run_id"], "coingecko", r["unit"], "status"))
            else:
                try:
                    ok = isinstance(json.loads(r["body"]), list)
                except (TypeError, ValueError):
                    ok = False
                if not ok:
                    want.add((r["run_id"], "coingecko", r["unit"], "unparseable"))
        elif r["source"] == "news":
            if r["status"] != 200:
                want.add((r["run_id"], "news", r["unit"], "status"))
            elif r["body"] is None or _entries(r["body"]) is None:
                want.add((r["run_id"], "news", r["unit"], "unparseable"))
    pages = {}
    for r in latest:
        if r["source"] == "reddit" and r["page_no"] >= 1:
            pages.setdefault((r["run_id"], r["unit"]), {})[r["page_no"]] = r
    for (run, coin), by_page in pages.items():
        for n in range(1, 4):
            r = by_page.get(n)
            if r is None:
                want.add((run, "reddit", coin, "missing_page"))
                break
            if r["status"] != 200:
                want.add((run, "reddit", coin, "status"))
                break
            try:
                doc = json.loads(r["body"])
            except (TypeError, ValueError):
                doc = None
            if not isinstance(doc, dict):
                want.add((run, "reddit", coin, "unparseable"))
                break
            if not (doc.get("data") or {}).get("after"):
                break
    got = {tuple(r) for r in extract.failed_units(extract.requests(p)).collect()}
    assert got == want and len(got) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_post_records_format_equals_python(spark, scale):
    import datetime as dt

    d = data_dir(scale)
    reqs = extract.requests(read_table(spark, d, "payloads"))
    listed = extract.listing_posts(reqs).collect()
    markets = {r["run_id"] for r in extract.top_coins_by_market_cap(reqs).collect()}
    want = []
    for r in listed:
        if r["run_id"] not in markets:
            continue
        created = None if r["created_utc"] is None else dt.datetime.fromtimestamp(r["created_utc"], tz=dt.timezone.utc).isoformat()
        want.append((r["post_id"], r["coin_id"], r["subreddit"], r["title"], (r["selftext"] or "")[:5000], r["author"],
                     r["score"], r["upvote_ratio"], r["num_comments"], created, r["url"],
                     "https://forum.example.net" + (r["permalink"] or ""), r["run_id"]))
    cols = ["post_id", "coin_id", "subreddit", "title", "selftext", "author", "score", "upvote_ratio", "num_comments",
            "created_utc", "url", "permalink", "_run_id"]
    got = [tuple(r) for r in extract.post_records(reqs, read_table(spark, d, "lexicon")).select(*cols).collect()]
    assert normalise(got) == normalise(want) and len(got) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_article_records_equal_python(spark, scale):
    import hashlib
    import html

    from test_sentiment_and_mentions import _matches

    def clean(v):
        v = re.sub(r"<[^>]+>", " ", v or "")
        return re.sub(r"[\s\x1c-\x1f]+", " ", html.unescape(v)).strip(" ")

    d = data_dir(scale)
    p = read_table(spark, d, "payloads")
    reqs = extract.requests(p)
    universe = extract.coin_universe(reqs).collect()
    runs = {r["run_id"] for r in extract.top_coins_by_market_cap(reqs).collect()}
    want = []
    for r in _latest(p.collect()):
        if r["source"] != "news" or r["status"] != 200 or r["body"] is None or r["run_id"] not in runs:
            continue
        for title, link, summary, published, updated in _entries(r["body"]) or []:
            t, s = clean(title), clean(summary)[:2000]
            if t == "" or not link:
                continue
            ts = _py_feed_date(published) or _py_feed_date(updated)
            pub = None if ts is None else ts.strftime("%Y-%m-%dT%H:%M:%S+00:00")
            aid = hashlib.sha1(f"{link}|{t}".encode()).hexdigest()
            tag = f"{t} {s}"
            coins = {c["coin_id"] for c in universe if c["run_id"] == r["run_id"] and (
                _matches(c["name"], tag, True)
                or (len(c["symbol"].upper()) >= 3 and _matches(c["symbol"].upper(), tag, False)))} or {None}
            want += [(aid, r["unit"], t, s, link, pub, c, r["run_id"]) for c in coins]
    cols = ["article_id", "feed", "title", "summary", "link", "published_at", "coin_id", "_run_id"]
    got = [tuple(x) for x in extract.article_records(reqs, read_table(spark, d, "lexicon")).select(*cols).collect()]
    assert normalise(got) == normalise(want) and len(got) > 0
