"""Landing lines to bronze: typing, quarantine, incremental and streaming loads.

Lines below are made up for the tests; some are deliberately broken JSON.
"""

from __future__ import annotations

import datetime as dt
import shutil
import os

from pyspark.sql import functions as F

from market_pulse import schemas
from market_pulse.plans import bronze
from market_pulse.sources import landing

T = dt.datetime(2026, 6, 1, 0, 0, 0)


def lines(spark, rows):
    return spark.createDataFrame(
        [(s, f, n, l, T) for s, f, n, l in rows], schemas.LANDING_LINES_DDL
    )


ROWS = [
    ("reddit", "/l/reddit/a.json", 1, '{"post_id": "p1", "coin_id": "c", "score": 12, "sentiment_compound": 0.5, "extra": [1]}'),
    ("reddit", "/l/reddit/a.json", 2, '{"post_id": "p2", "coin_id": "c", "score": "12", "num_comments": 1.5, "title": 7}'),
    ("reddit", "/l/reddit/a.json", 3, '{"post_id": "p3", "coin_id": "c", "score": 99999999999999999999, "upvote_ratio": null}'),
    ("reddit", "/l/reddit/a.json", 4, '{"post_id": "p4", "coin_id": "c", "sc'),
    ("news", "/l/news/b.json", 1, '{"article_id": "x", "sentiment_compound": "-0.9", "coin_id": true}'),
    ("news", "/l/news/b.json", 2, '[1, 2]'),
    ("news", "/l/news/b.json", 3, '{"article_id": "y"} trailing'),
    ("coingecko", "/l/coingecko/c.json", 1, '{"coin_id": "lumen", "market_cap_rank": 1, "current_price": 5}'),
]


def test_typed_records_follow_json_types(spark):
    got = {r["line_no"] if r["source"] == "reddit" else -r["line_no"]: r
           for r in landing.typed_records(lines(spark, ROWS).filter("source != 'coingecko'"), "reddit").collect()}
    assert got[1]["score"] == 12 and got[1]["sentiment_compound"] == 0.5
    assert got[2]["score"] is None and got[2]["num_comments"] is None and got[2]["title"] == "7"
    assert got[3]["score"] is None
    assert got[4]["post_id"] is None                  # truncated line: all data fields null
    news = {r["line_no"]: r for r in landing.typed_records(lines(spark, ROWS).filter("source = 'news'"), "news").collect()}
    assert news[1]["sentiment_compound"] is None and news[1]["coin_id"] == "true"
    assert news[2]["article_id"] is None and news[3]["article_id"] is None


def test_malformed_lines(spark):
    got = sorted((r["file_path"], r["line_no"], r["problem"], r["field"] or "")
                 for r in bronze.malformed_lines(lines(spark, ROWS)).collect())
    assert got == [
        ("/l/news/b.json", 1, "wrong_type", "sentiment_compound"),
        ("/l/news/b.json", 2, "not_json", ""),
        ("/l/news/b.json", 3, "not_json", ""),
        ("/l/reddit/a.json", 2, "wrong_type", "num_comments"),
        ("/l/reddit/a.json", 2, "wrong_type", "score"),
        ("/l/reddit/a.json", 3, "wrong_type", "score"),
        ("/l/reddit/a.json", 4, "not_json", ""),
    ]


def test_incremental_load_runs_once_per_file(spark, tmp_root):
    target = f"{tmp_root}/bronze"
    first = lines(spark, ROWS[:2])
    assert bronze.append_bronze(first, "reddit", None, target) == 2
    loaded = bronze.read_bronze(spark, "reddit", [target])
    assert bronze.append_bronze(first, "reddit", loaded, target) == 0           # replay adds nothing
    more = lines(spark, ROWS[:2] + [("reddit", "/l/reddit/new.json", 1, '{"post_id": "p9"}')])
    assert bronze.append_bronze(more, "reddit", bronze.read_bronze(spark, "reddit", [target]), target) == 1
    table = bronze.read_bronze(spark, "reddit", [target])
    assert table.count() == 3 and table.select("_loaded_at").distinct().count() == 2
    assert table.columns == [n for n, _ in schemas.landed_fields("reddit") + schemas.LINEAGE]
    assert bronze.append_bronze(more, "reddit", table, target, full_refresh=True) == 3
    assert bronze.read_bronze(spark, "reddit", [target]).count() == 3


def test_unseen_files_compares_exact_paths(spark):
    ls = lines(spark, ROWS)
    loaded = spark.createDataFrame([("/l/reddit/a.json",), ("/L/news/b.json",)], "_source_file string")
    got = {r["file_path"]: r["lines"] for r in bronze.unseen_files(ls, {"reddit": loaded, "news": loaded}).collect()}
    assert got == {"/l/news/b.json": 3, "/l/coingecko/c.json": 1}
    assert os.sep == "/"


def _python_problems(source, line):
    import json

    def no_constants(name):
        raise ValueError(name)

    try:
        obj = json.loads(line, parse_constant=no_constants)
    except ValueError:
        return [("not_json", None)]
    if not isinstance(obj, dict):
        return [("not_json", None)]
    out = []
    for name, typ in schemas.landed_fields(source):
        v = obj.get(name)
        if v is None or typ == "STRING":
            continue
        if typ == "BIGINT" and not (isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63):
            out.append(("wrong_type", name))
        if typ == "DOUBLE" and not (isinstance(v, (int, float)) and not isinstance(v, bool)):
            out.append(("wrong_type", name))
    return out


def test_malformed_lines_equal_python_on_landing_lines(spark):
    from compare import data_dir

    for scale in ("sf0.01", "odd"):
        ls = spark.read.parquet(f"{data_dir(scale)}/landing_lines.parquet")
        want = sorted(
            (r["file_path"], r["line_no"], p, f or "")
            for r in ls.collect() for p, f in _python_problems(r["source"], r["line"])
        )
        got = sorted((r["file_path"], r["line_no"], r["problem"], r["field"] or "")
                     for r in bronze.malformed_lines(ls).collect())
        assert got == want and len(got) > 0


def _python_typed(source, line):
    import json

    fields = schemas.landed_fields(source)
    try:
        obj = json.loads(line, parse_constant=lambda n: (_ for _ in ()).throw(ValueError(n)))
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return tuple(None for _ in fields)
    out = []
    for name, typ in fields:
        v = obj.get(name)
        if v is None:
            out.append(None)
        elif typ == "STRING":
            out.append(v if isinstance(v, str) else json.dumps(v))
        elif typ == "BIGINT":
            ok = isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63
            out.append(v if ok else None)
        else:
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            out.append(float(v) if ok else None)
    return tuple(out)


def test_bronze_rows_equal_python_typing(spark):
    from compare import data_dir, normalise

    ls = spark.read.parquet(f"{data_dir('sf0.01')}/landing_lines.parquet")
    for source in schemas.SOURCES:
        mine = ls.filter(F.col("source") == source)
        names = [n for n, _ in schemas.landed_fields(source)]
        got = normalise([(r["_source_file"],) + tuple(r[n] for n in names)
                         for r in landing.bronze_rows(mine, source, T).collect()])
        want = normalise([(r["file_path"],) + _python_typed(source, r["line"]) for r in mine.collect()])
        assert got == want
