"""Raw fetched responses: one row per request.

``payloads(source, run_id, unit, page_no, status, body, fetched_at)``. A unit
is what can fail on its own: the market request, one feed, one coin search.
Bodies are parsed with Spark's JSON and XML readers under fixed schemas.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_pulse.functions.json import STRICT_JSON_OPTIONS, is_json_array, is_json_object, typed_value
from market_pulse.operators.dedup import keep_first

REQUEST_KEY = ["source", "run_id", "unit", "page_no"]

# Fields of a market object and of a listed post, with their types. Bodies are
# read as structs of VARIANT so that each value is typed by its JSON type.
MARKET_FIELDS = [
    ("id", "STRING"), ("symbol", "STRING"), ("name", "STRING"), ("market_cap_rank", "BIGINT"),
    ("current_price", "DOUBLE"), ("market_cap", "DOUBLE"), ("total_volume", "DOUBLE"), ("high_24h", "DOUBLE"),
    ("low_24h", "DOUBLE"), ("price_change_percentage_24h", "DOUBLE"), ("circulating_supply", "DOUBLE"),
    ("last_updated", "STRING"),
]
POST_FIELDS = [
    ("id", "STRING"), ("subreddit", "STRING"), ("title", "STRING"), ("selftext", "STRING"), ("author", "STRING"),
    ("score", "BIGINT"), ("upvote_ratio", "DOUBLE"), ("num_comments", "BIGINT"), ("created_utc", "DOUBLE"),
    ("url", "STRING"), ("permalink", "STRING"),
]


def _typed(e: Column, fields: list[tuple[str, str]]) -> Column:
    """The fields of a VARIANT object; all are null where it is no object."""
    return F.struct(*[typed_value(F.try_variant_get(e, f"$.{n}", "variant"), t).alias(n) for n, t in fields])


RSS_DDL = (
    "channel STRUCT<item: ARRAY<STRUCT<title: STRING, link: STRING, description: STRING, "
    "pubDate: STRING>>>, _corrupt_record STRING"
)
ATOM_DDL = (
    "entry ARRAY<STRUCT<title: STRING, link: ARRAY<STRUCT<_href: STRING, _rel: STRING>>, "
    "summary: STRING, published: STRING, updated: STRING>>, _corrupt_record STRING"
)
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

LISTING_DDL = "data STRUCT<after: VARIANT, children: ARRAY<VARIANT>>"

# The first element of an XML document, after the prolog, comments and DOCTYPE.
_ROOT_PATTERN = r"^\x{FEFF}?\s*(?:<\?[\s\S]*?\?>\s*|<!--[\s\S]*?-->\s*|<!DOCTYPE[^>]*>\s*)*<([A-Za-z_][\w.:-]*)"
# An '&' that does not start a character reference (named, decimal or hex).
_BARE_AMP = r"&(?!#[0-9]+;|#[xX][0-9a-fA-F]+;|[A-Za-z][A-Za-z0-9]*;)"


def latest_requests(payloads: DataFrame) -> DataFrame:
    """A request recorded twice (same source, run, unit and page) counts once: the latest fetch."""
    return keep_first(
        payloads, REQUEST_KEY,
        [F.col("fetched_at").desc_nulls_last(), F.col("status").asc_nulls_last(), F.col("body").asc_nulls_last()],
    )


# ---------------------------------------------------------------- markets

def market_elements(requests: DataFrame) -> DataFrame:
    """Elements of usable market responses (status 200 and a JSON array): ``run_id, unit, page_no, pos, e`` and ``is_object``.

    ``pos`` counts from 0 over all elements of the body.
    """
    usable = requests.filter(
        (F.col("source") == "coingecko") & (F.col("status") == 200) & is_json_array(F.col("body"))
    )
    elements = usable.select("run_id", "unit", "page_no", F.posexplode(F.from_json("body", "ARRAY<VARIANT>", STRICT_JSON_OPTIONS)).alias("pos", "e"))
    return elements.withColumn("is_object", _is_object(F.col("e")))


def _is_object(e: Column) -> Column:
    return F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False))


def market_objects(requests: DataFrame) -> DataFrame:
    """Objects of usable market responses: ``run_id``, ``pos`` and the market fields.

    Missing fields and mistyped numbers are null. Elements that are no objects are passed over.
    """
    objects = market_elements(requests).filter("is_object")
    return objects.select("run_id", "pos", _typed(F.col("e"), MARKET_FIELDS).alias("o")).select("run_id", "pos", "o.*")


def runs_with_markets(requests: DataFrame) -> DataFrame:
    """Runs with a usable market response; the other runs land nothing."""
    return (
        requests.filter((F.col("source") == "coingecko") & (F.col("status") == 200) & is_json_array(F.col("body")))
        .select("run_id").distinct()
    )


# ---------------------------------------------------------------- feeds

def outside_cdata(body: Column, esc: Callable[[Column], Column]) -> Column:
    """Rewrite an XML document with ``esc``, but not its CDATA.

    The body is split at CDATA openers; in every piece the CDATA content (up
    to the first ']]>') is kept verbatim and only the rest is rewritten.
    """
    parts = F.split(body, r"<!\[CDATA\[", -1)

    def fix(piece: Column, i: Column) -> Column:
        has_end = F.instr(piece, "]]>") > 0
        inside = F.substring_index(piece, "]]>", 1)
        rest = F.substring(piece, F.length(inside) + 4, 1 << 30)
        in_cdata = F.when(has_end, F.concat(inside, F.lit("]]>"), esc(rest))).otherwise(piece)
        return F.when(i == 0, esc(piece)).otherwise(in_cdata)

    return F.array_join(F.transform(parts, fix), "<![CDATA[")


def escape_bare_ampersands(body: Column) -> Column:
    """Rewrite '&' that starts no character reference as '&amp;', outside CDATA."""
    return outside_cdata(body, lambda text: F.regexp_replace(text, _BARE_AMP, "&amp;"))


def without_atom_prefix(xml: Column, root: Column) -> Column:
    """An Atom document whose elements carry a prefix, such as ``<a:feed>``, without it; other documents as they are."""
    prefix = F.regexp_extract(root, r"^([^:]+):feed$", 1)
    bound = F.regexp_like(xml, F.concat(F.lit(r"\sxmlns:\Q"), prefix, F.lit(r"\E\s*=\s*[\"']http://www\.w3\.org/2005/Atom[\"']")))
    tag = F.concat(F.lit(r"(</?)\Q"), prefix, F.lit(r"\E:"))
    return F.when((prefix != "") & bound, outside_cdata(xml, lambda text: F.regexp_replace(text, tag, F.lit("$1")))).otherwise(xml)


def feed_documents(requests: DataFrame) -> DataFrame:
    """News responses with their parse outcome.

    Columns: ``run_id, feed, status, kind ('rss' | 'atom' | None), parsed``
    and ``readable``: true when the status is 200 and the document is a
    well-formed RSS (rss/channel) or Atom (feed) document after bare
    ampersands are escaped. ``rss``/``atom`` hold the parsed structures.
    """
    news = requests.filter(F.col("source") == "news")
    body = escape_bare_ampersands(F.col("body"))
    root = F.regexp_extract(F.col("body"), _ROOT_PATTERN, 1)
    docs = news.select("run_id", F.col("unit").alias("feed"), "page_no", "status", body.alias("xml"), root.alias("root"))
    plain = without_atom_prefix(F.col("xml"), F.col("root"))
    docs = docs.select("run_id", "feed", "page_no", "status", plain.alias("xml"), F.when(plain != F.col("xml"), "feed").otherwise(F.col("root")).alias("root"))
    ok200 = (F.col("status") == 200) & F.col("xml").isNotNull()
    docs = docs.select(
        "*",
        F.when(ok200 & (F.col("root") == "rss"), F.from_xml("xml", RSS_DDL, XML_OPTIONS)).alias("rss"),
        F.when(ok200 & (F.col("root") == "feed"), F.from_xml("xml", ATOM_DDL, XML_OPTIONS)).alias("atom"),
    )
    rss_ok = F.col("rss").isNotNull() & F.col("rss._corrupt_record").isNull() & F.col("rss.channel").isNotNull()
    atom_ok = F.col("atom").isNotNull() & F.col("atom._corrupt_record").isNull()
    return docs.select(
        "run_id", "feed", "page_no", "status", "rss", "atom",
        F.when(rss_ok, F.lit("rss")).when(atom_ok, F.lit("atom")).alias("kind"),
        (ok200 & (rss_ok | atom_ok)).alias("readable"),
    )


def feed_entries(docs: DataFrame) -> DataFrame:
    """One row per RSS item or Atom entry of readable documents, in document order.

    Columns: ``run_id, feed, page_no, entry_no`` (1-based), ``title, link, summary,
    published, updated``: element text after XML decoding, CDATA as is, not
    trimmed; absent elements are null. An Atom link is the href of the first
    link whose rel is 'alternate' or absent.
    """
    readable = docs.filter("readable")
    items = F.when(F.col("kind") == "rss", F.transform(
        F.col("rss.channel.item"),
        lambda e: F.struct(
            e["title"].alias("title"), e["link"].alias("link"), e["description"].alias("summary"),
            e["pubDate"].alias("published"), F.lit(None).cast("string").alias("updated"),
        ),
    )).otherwise(F.transform(
        F.col("atom.entry"),
        lambda e: F.struct(
            e["title"].alias("title"),
            F.get(
                F.filter(e["link"], lambda lk: lk["_rel"].isNull() | (lk["_rel"] == "alternate")), 0
            )["_href"].alias("link"),
            e["summary"].alias("summary"), e["published"].alias("published"), e["updated"].alias("updated"),
        ),
    ))
    return readable.select("run_id", "feed", "page_no", F.posexplode(items).alias("pos", "e")).select(
        "run_id", "feed", "page_no", (F.col("pos") + 1).cast("int").alias("entry_no"),
        "e.title", "e.link", "e.summary", "e.published", "e.updated",
    )


# ---------------------------------------------------------------- forum listings

def listing_pages(requests: DataFrame) -> DataFrame:
    """Forum search pages with parse outcome: ``run_id, coin_id, page_no, status, is_object, after, children``."""
    reddit = requests.filter(F.col("source") == "reddit")
    parsed = F.from_json(F.col("body"), LISTING_DDL, STRICT_JSON_OPTIONS)
    is_obj = is_json_object(F.col("body"))

    def child(c: Column) -> Column:
        data = F.try_variant_get(c, "$.data", "variant")
        return F.struct(_typed(data, POST_FIELDS).alias("data"), (_is_object(c) & _is_object(data)).alias("is_object"))

    children = F.transform(parsed["data"]["children"], child)
    after = parsed["data"]["after"]
    return reddit.select(
        "run_id", F.col("unit").alias("coin_id"), "page_no", "status",
        is_obj.alias("is_object"),
        F.when(is_obj & ~F.is_variant_null(after), F.coalesce(F.try_variant_get(after, "$", "string"), F.to_json(after))).alias("after"),
        F.when(is_obj, children).alias("children"),
    )
