"""Text cleaning, ISO and RFC 822 parsing, epoch formatting."""

from __future__ import annotations

import datetime as dt
import html
import re

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from market_pulse import jobs
from market_pulse.functions.text import clean_text, truncate
from market_pulse.functions.times import epoch_to_iso, parse_feed_date, parse_iso_utc, to_iso_utc_seconds


def _one(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_order_of_steps(spark):
    values = ["<p>a&nbsp; b</p>", "&lt;b&gt;", "&amp;lt;", None, "  x  y\x1c z  ", "<!-- c -->t<script>s</script>",
              "caf&eacute; &#233; &#xE9; &amp", "a<b"]
    assert _one(spark, clean_text, values) == ["a b", "<b>", "&lt;", "", "x y z", "t s", "café é é &", "a<b"]


def test_truncate_counts_code_points(spark):
    assert _one(spark, lambda c: truncate(c, 3), ["ab😀cd", None]) == ["ab😀", ""]


def _python_clean(value):
    value = "" if value is None else value
    value = re.sub(r"<[^>]+>", " ", value)
    value = html.unescape(value)
    value = re.sub(r"[\s\x1c-\x1f]+", " ", value)
    return value.strip(" ")


def test_clean_html_text_equals_python_on_pages(spark):
    d = data_dir("sf0.01")
    got = {r["page_id"]: r["text"] for r in jobs.clean_html_text(spark, d).collect()}
    pages = spark.read.parquet(f"{d}/pages.parquet").collect()
    want = {r["page_id"]: _python_clean(r["html"]) for r in pages}
    assert got == want


@pytest.mark.parametrize("text,expected", [
    ("2026-06-01", dt.datetime(2026, 6, 1)),
    ("2026-06-01T10:00", dt.datetime(2026, 6, 1, 10)),
    ("2026-06-01 10:00:05", dt.datetime(2026, 6, 1, 10, 0, 5)),
    ("2026-06-01T10:00:05.5Z", dt.datetime(2026, 6, 1, 10, 0, 5, 500000)),
    ("2026-06-01T10:00:05.123456789+0530", dt.datetime(2026, 6, 1, 4, 30, 5, 123456)),
    ("2026-09-27T23:30:00-02:00", dt.datetime(2026, 9, 28, 1, 30)),
    ("2026-02-30", None), ("2026-06-01T24:00", None), ("2026-06-01T10:00:05.1234567891", None),
    ("yesterday", None), ("", None), (" 2026-06-01", None), ("2026-06-01Z", None),
])
def test_iso_rule(spark, text, expected):
    assert _one(spark, parse_iso_utc, [text]) == [expected]


@pytest.mark.parametrize("text,expected", [
    ("Sat, 27 Sep 2026 10:00:00 GMT", "2026-09-27T10:00:00+00:00"),
    ("7 Sep 2026 10:00:00 +0200", "2026-09-07T08:00:00+00:00"),
    ("  Mon, 07 sep 2026 10:00 EST ", "2026-09-07T15:00:00+00:00"),
    ("Tue, 1 Jun 2026 23:59:59 PDT", "2026-06-02T06:59:59+00:00"),
    ("2026-06-23T13:11:36Z", "2026-06-23T13:11:36+00:00"),
    ("2026-06-23T13:11:36.9+01:00", "2026-06-23T12:11:36+00:00"),
    ("TBD", None), ("soon", None), ("31 Foo 2026 10:00:00 GMT", None), ("30 Feb 2026 10:00:00 GMT", None), (None, None),
])
def test_feed_dates(spark, text, expected):
    assert _one(spark, lambda c: to_iso_utc_seconds(parse_feed_date(c)), [text]) == [expected]


def test_epoch_to_iso_matches_python(spark):
    values = [0.0, 1717243200.0, 1717243200.123456, 202743.845, -38944.0, 1.5, 1717243200.9999996, None]
    got = _one(spark, epoch_to_iso, values, "v double")

    def py(v):
        return None if v is None else dt.datetime.fromtimestamp(v, tz=dt.timezone.utc).isoformat()

    assert got == [py(v) for v in values]


def test_run_id_and_landing_date(spark):
    from market_pulse.functions.times import landing_date, run_id

    df = spark.createDataFrame([(dt.datetime(2026, 6, 1, 0, 0, 35), "2026-06-01T00:00:41.732795+00:00")], "t timestamp, s string")
    row = df.select(run_id(F.col("t")).alias("r"), landing_date(F.col("s")).alias("d")).first()
    assert (row["r"], row["d"]) == ("20260601T000035Z", "2026-06-01")
