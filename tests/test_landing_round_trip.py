"""Landed NDJSON files read back in batch and as a stream.

Records below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from market_pulse import schemas
from market_pulse.plans import bronze
from market_pulse.sources import landing


def records(spark, run, ingested, ids):
    rows = [(f"p{i}", "coin", "sub", f"title {i}", "", None, i, 0.5, 1, "2026-06-01T00:00:00+00:00", None,
             "https://forum.example.net/x", 0.1, "positive", run, ingested) for i in ids]
    return spark.createDataFrame(rows, schemas.landed_ddl("reddit"))


def test_land_then_load_in_batch(spark, tmp_root):
    landing.land_records(records(spark, "r1", "2026-06-01T00:00:05+00:00", [1, 2]), tmp_root, "reddit")
    landing.land_records(records(spark, "r2", "2026-06-02T00:00:05+00:00", [3]), tmp_root, "reddit")
    lines = landing.read_landing_lines(spark, tmp_root, "reddit")
    rows = landing.bronze_rows(lines, "reddit", F.current_timestamp())
    got = {(r["post_id"], r["_run_id"], r["_source_file"].split("/")[-1]) for r in rows.collect()}
    assert got == {("p1", "r1", "reddit_r1.json"), ("p2", "r1", "reddit_r1.json"), ("p3", "r2", "reddit_r2.json")}
    assert rows.filter("author is null and url is null").count() == 3     # nulls written, read back as null
    target = f"{tmp_root}/bronze"
    assert bronze.append_bronze(lines, "reddit", None, target) == 3
    assert bronze.append_bronze(lines, "reddit", bronze.read_bronze(spark, "reddit", [target]), target) == 0
