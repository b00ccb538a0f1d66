"""Properties: results do not depend on partitioning; the ISO rule matches a Python reading."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import data_dir, diff, spark_rows
from market_pulse import jobs, schemas
from market_pulse.functions.times import parse_iso_utc


def test_results_do_not_depend_on_shuffle_partitions(spark):
    d = data_dir("sf0.01")
    cols = [c for c in schemas.COIN_DAILY_COLUMNS if c != "_built_at"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((
                spark_rows(jobs.coin_daily_without_posts(spark, d), cols),
                spark_rows(jobs.sentiment_vs_next_move(spark, d)),
                spark_rows(jobs.feed_daily(spark, d)),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(results[0], results[1]):
        assert diff(a, b, digits=15) == ""


_ISO = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?"
    r"(Z|[+-]\d{2}:\d{2}|[+-]\d{4})?)?$", re.ASCII,
)


def _python_iso(text):
    m = _ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                            int((frac or "0").ljust(9, "0")[:6]))
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            hh, mm = int(zone[1:3]), int(zone[-2:])
            if hh > 18 or mm > 59 or (hh == 18 and mm > 0):
                return None
            value -= sign * dt.timedelta(hours=hh, minutes=mm)
        return value
    except (ValueError, OverflowError):
        return None


parts = st.tuples(
    st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
    st.integers(0, 61), st.one_of(st.none(), st.text("0123456789", min_size=1, max_size=10)),
    st.sampled_from(["", "Z", "+02:00", "-0530", "+25:00", "+05", "z", " "]),
    st.sampled_from(["T", " ", "t"]), st.integers(0, 3),
)


def _render(p):
    y, mo, d, h, mi, s, frac, zone, sep, shape = p
    text = f"{y:04d}-{mo:02d}-{d:02d}"
    if shape >= 1:
        text += f"{sep}{h:02d}:{mi:02d}"
    if shape >= 2:
        text += f":{s:02d}"
        if frac is not None and shape == 3:
            text += "." + frac
    if shape >= 1:
        text += zone
    return text


@settings(max_examples=300, deadline=None)
@given(st.lists(parts, min_size=1, max_size=40))
def test_iso_rule_matches_python(spark, batch):
    texts = [_render(p) for p in batch]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "v string").select(parse_iso_utc(F.col("v"))).collect()]
    assert got == [_python_iso(t) for t in texts]
