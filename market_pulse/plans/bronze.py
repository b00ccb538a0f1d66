"""Bronze: landed files loaded once each, plus checks on landed data.

Bronze tables are append-only: raw landed columns plus file lineage. The
loader compares landing files with the distinct ``_source_file`` values
already loaded, by exact path text, and appends only unseen files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_pulse import schemas
from market_pulse.functions.json import STRICT_JSON_OPTIONS, is_json_object
from market_pulse.functions.labels import LABELS, sentiment_label
from market_pulse.functions.times import parse_iso_utc
from market_pulse.operators import quality
from market_pulse.sources import landing


def unseen_files(lines: DataFrame, bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Landing files that the bronze table of their source has not loaded.

    ``bronze`` maps a source name to its bronze table. Returns ``source,
    file_path, lines, file_modified_at``. The loaded paths are reduced to
    distinct values map-side before they meet the landing files.
    """
    files = lines.groupBy("source", "file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.max("file_modified_at").alias("file_modified_at")
    )
    seen = None
    for source, table in bronze.items():
        s = table.select(F.lit(source).alias("source"), F.col("_source_file").alias("file_path"))
        seen = s if seen is None else seen.unionByName(s)
    if seen is not None:
        files = files.join(seen.distinct(), ["source", "file_path"], "left_anti")
    return files.select("source", "file_path", F.col("lines").cast("bigint"), F.col("file_modified_at").cast("timestamp"))


def new_bronze_rows(lines: DataFrame, bronze: DataFrame | None, source: str,
                    loaded_at: dt.datetime | None = None) -> DataFrame:
    """Bronze rows of the ``source`` files not yet loaded into ``bronze``.

    With ``bronze=None`` (first load or full refresh) every landed file of
    the source is read. All rows of one call share one ``_loaded_at``.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    mine = lines.filter(F.col("source") == source)
    if bronze is not None:
        todo = unseen_files(mine, {source: bronze}).select("file_path")
        mine = mine.join(todo, "file_path", "left_semi")
    return landing.bronze_rows(mine, source, loaded_at)


def read_if_written(spark: SparkSession, path: str, ddl: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        df = spark.read.schema(ddl).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_bronze(spark: SparkSession, source: str, paths: list[str], base: DataFrame | None = None) -> DataFrame:
    """A bronze table: an optional ``base`` table plus the Parquet folders in ``paths`` that exist."""
    ddl = schemas.bronze_ddl(source)
    cols = [n for n, _ in schemas.landed_fields(source) + schemas.LINEAGE]
    parts = [] if base is None else [base.select(*cols)]
    for p in paths:
        df = read_if_written(spark, p, ddl)
        if df is not None:
            parts.append(df.select(*cols))
    if not parts:
        return spark.createDataFrame([], ddl)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_bronze(lines: DataFrame, source: str, loaded: DataFrame | None, target: str,
                  loaded_at: dt.datetime | None = None, full_refresh: bool = False) -> int:
    """Append the unseen landing files of ``source`` to the Parquet folder ``target``.

    ``loaded`` is the bronze table as loaded so far (it may span several
    folders). Returns the number of rows appended; a re-run with no new
    files appends nothing. ``full_refresh`` reloads every landed file into
    an emptied ``target``.
    """
    rows = new_bronze_rows(lines, None if full_refresh else loaded, source, loaded_at).persist()
    try:
        n = rows.count()
        if full_refresh:
            rows.write.mode("overwrite").parquet(target)
        elif n:
            rows.write.mode("append").parquet(target)
        return n
    finally:
        rows.unpersist()


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Quarantine of landed lines: ``source, file_path, line_no, problem, field``.

    'not_json' (null field) for a line that is not one complete JSON object;
    otherwise one 'wrong_type' row per schema field present with a non-null
    value of the wrong type (BIGINT needs an integral number within 64 bits,
    DOUBLE any number, STRING accepts anything). Unknown fields are ignored.
    """
    parts = []
    raw = F.from_json(F.col("line"), "MAP<STRING,STRING>")
    for source in schemas.SOURCES:
        fields = schemas.landed_fields(source)
        typed = F.col("_typed")
        wrong = [
            F.when(F.element_at(F.col("_raw"), F.lit(name)).isNotNull() & typed[name].isNull(), F.lit(name))
            for name, typ in fields if typ != "STRING"
        ]
        df = lines.filter(F.col("source") == source).select(
            "source", "file_path", "line_no", "line", is_json_object(F.col("line")).alias("_ok"),
        ).withColumns({
            "_raw": F.when(F.col("_ok"), raw),
            "_typed": F.when(F.col("_ok"), F.from_json(F.col("line"), schemas.ddl(fields), STRICT_JSON_OPTIONS)),
        })
        bad_fields = F.filter(F.array(*wrong), lambda x: x.isNotNull()) if wrong else F.array().cast("array<string>")
        problems = F.when(~F.col("_ok"), F.array(F.struct(F.lit("not_json").alias("problem"), F.lit(None).cast("string").alias("field")))) \
            .otherwise(F.transform(bad_fields, lambda f: F.struct(F.lit("wrong_type").alias("problem"), f.alias("field"))))
        parts.append(df.select("source", "file_path", "line_no", F.explode(problems).alias("p")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", "file_path", F.col("line_no").cast("int"), "p.problem", "p.field")


_TIME_COLUMNS = {
    "coin_markets": ["last_updated", "_ingested_at"],
    "news_articles": ["published_at", "_ingested_at"],
    "forum_posts": ["created_utc", "_ingested_at"],
}


def timestamp_quarantine(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Time texts that are present but not valid ISO-8601.

    One row per input row and time column whose value is non-null and does
    not parse (the empty string included): ``table_name, _source_file,
    record_id, column_name, value``.
    """
    out = None
    for name, cols in _TIME_COLUMNS.items():
        if name not in tables:
            continue
        df = tables[name]
        rid = schemas.RECORD_ID[name]
        stacked = df.select(
            "_source_file", F.col(rid).alias("record_id"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("t"),
        ).select(F.lit(name).alias("table_name"), "_source_file", "record_id", "t.column_name", "t.value")
        bad = stacked.filter(F.col("value").isNotNull() & parse_iso_utc(F.col("value")).isNull())
        out = bad if out is None else out.unionByName(bad)
    return out


def landing_file_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and loaded file: run, rows, distinct rows, loads and load delay.

    ``distinct_rows`` compares all columns except ``_loaded_at`` with nulls
    equal; ``loads`` counts distinct ``_loaded_at``; ``load_delay_seconds`` is
    the least ``_loaded_at`` minus the least ``_file_modified_at``.
    """
    out = None
    for name, df in tables.items():
        # Rows are told apart by 128 bits of hash, so texts don't travel; nulls are hashed as such.
        values = [part for c in df.columns if c != "_loaded_at" for part in (F.col(c), F.col(c).isNull())]
        row = F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))
        # Every level keeps fixed-width buffers (counts, times), so each is a
        # hash aggregate with map-side combining; the one string minimum runs
        # over distinct (file, run) pairs only.
        per_file = (
            df.groupBy("_source_file", row.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("_source_file").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        )
        times = df.groupBy(F.col("_source_file").alias("_f")).agg(
            F.min("_loaded_at").alias("_l0"), F.min("_file_modified_at").alias("_f0"),
            F.count_distinct("_loaded_at").alias("loads"),
        )
        runs = (
            df.select(F.col("_source_file").alias("_r"), "_run_id").distinct()
            .groupBy("_r").agg(F.min("_run_id").alias("run_id"))
        )
        delay = (F.unix_micros(F.col("_l0")) - F.unix_micros(F.col("_f0"))) / F.lit(1_000_000.0)
        audit = (
            per_file.join(times, F.col("_source_file").eqNullSafe(F.col("_f")), "left")
            .join(runs, F.col("_source_file").eqNullSafe(F.col("_r")), "left")
            .select(
                F.lit(name).alias("table_name"), "_source_file", "run_id", F.col("rows").cast("bigint"),
                F.col("distinct_rows").cast("bigint"), F.col("loads").cast("bigint"), delay.alias("load_delay_seconds"),
            )
        )
        out = audit if out is None else out.unionByName(audit)
    return out


def duplicate_snapshot_keys(markets: DataFrame) -> DataFrame:
    """Coin and update-time text pairs held by more than one landed market row."""
    return quality.unique_combination(markets, ["coin_id", "last_updated"])


_REQUIRED = [
    ("coin_markets", "coin_id"), ("coin_markets", "current_price"), ("coin_markets", "last_updated"),
    ("news_articles", "article_id"), ("forum_posts", "post_id"), ("forum_posts", "coin_id"),
]


def null_required_fields(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null counts of the fields the typed layer requires, zero counts included."""
    out = None
    for name in dict.fromkeys(t for t, _ in _REQUIRED):
        cols = [c for t, c in _REQUIRED if t == name]
        counts = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        part = counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, nulls)").select(
            F.lit(name).alias("table_name"), "column_name", F.col("nulls").cast("bigint")
        )
        out = part if out is None else out.unionByName(part)
    return out


def unknown_sentiment_labels(news: DataFrame, posts: DataFrame) -> DataFrame:
    """Non-accepted label values per table with their row counts; nulls pass."""
    out = None
    for name, df in (("news_articles", news), ("forum_posts", posts)):
        bad = quality.accepted_values(df, "sentiment_label", LABELS).groupBy("sentiment_label").agg(
            F.count(F.lit(1)).alias("rows")
        ).select(F.lit(name).alias("table_name"), "sentiment_label", F.col("rows").cast("bigint"))
        out = bad if out is None else out.unionByName(bad)
    return out


def sentiment_label_audit(news: DataFrame, posts: DataFrame) -> DataFrame:
    """Landed records whose stored label differs from the label rule on their stored score."""
    out = None
    for name, df in (("news_articles", news), ("forum_posts", posts)):
        rid = schemas.RECORD_ID[name]
        expected = sentiment_label(F.col("sentiment_compound"))
        bad = df.select(
            F.lit(name).alias("table_name"), F.col(rid).alias("record_id"), "coin_id", "_source_file",
            "sentiment_compound", "sentiment_label", expected.alias("expected_label"),
        ).filter(~F.col("sentiment_label").eqNullSafe(F.col("expected_label")))
        out = bad if out is None else out.unionByName(bad)
    return out
