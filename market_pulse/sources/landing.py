"""The landing zone: immutable NDJSON files, one per source and run.

Layout: ``<root>/<source>/<ingestion date>/<source>_<run_id>.json``.

A *landing line* is ``(source, file_path, line_no, line, file_modified_at)``.
Both the batch and the streaming bronze loaders work on landing lines, read
either from real files (``read_landing_lines``) or from a table of lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from market_pulse import schemas
from market_pulse.functions.json import STRICT_JSON_OPTIONS, is_json_object
from market_pulse.functions.times import landing_date
from market_pulse.sources.text_files import write_named_text


def typed_records(lines: DataFrame, source: str) -> DataFrame:
    """Read landing lines with the fixed schema of ``source``.

    Absent fields and values of the wrong JSON type are null (a quoted
    number in a numeric field gives null; BIGINT needs an integral number
    within 64 bits); a number or boolean in a STRING field is its JSON text;
    unknown fields are ignored. A line that is not one complete JSON object
    gives a row whose data fields are all null. Other input columns are kept.
    """
    fields = schemas.landed_fields(source)
    parsed = F.when(is_json_object(F.col("line")), F.from_json(F.col("line"), schemas.ddl(fields), STRICT_JSON_OPTIONS))
    record = lines.withColumn("_record", parsed)  # a column of its own, so that each line is parsed once
    return record.select(*lines.columns, *[F.col("_record")[name].cast(typ.lower()).alias(name) for name, typ in fields])


def with_lineage(records: DataFrame, loaded_at: dt.datetime | Column) -> DataFrame:
    """Bronze lineage: source file, file time, and the load's single timestamp."""
    loaded = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at).cast("timestamp")
    return records.withColumns({
        "_source_file": F.col("file_path"),
        "_file_modified_at": F.col("file_modified_at").cast("timestamp"),
        "_loaded_at": loaded,
    })


def bronze_rows(lines: DataFrame, source: str, loaded_at: dt.datetime | Column) -> DataFrame:
    """Landing lines of ``source`` as bronze rows, columns in bronze order."""
    cols = [n for n, _ in schemas.landed_fields(source)] + [n for n, _ in schemas.LINEAGE]
    return with_lineage(typed_records(lines, source), loaded_at).select(*cols)


def landing_lines(raw: DataFrame, source: Column) -> DataFrame:
    """Landing lines of text files as Spark reads them. Line numbers are not tracked by the text reader and left null."""
    return raw.select(
        source.alias("source"), F.col("_metadata.file_path").alias("file_path"), F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("file_modified_at"),
    )


def read_landing_lines(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Landing lines of the files under ``<root>/<source>/*/*.json``."""
    return landing_lines(spark.read.format("text").load(f"{root.rstrip('/')}/{source}/*/*.json"), F.lit(source))


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """All landed files: ``source``, ``run_id`` and ``file_path``. Lists names only; no file is opened."""
    try:
        files = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/*/*/*.json").select(F.col("_metadata.file_path"))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "source string, run_id string, file_path string")
    name = F.regexp_extract("file_path", r"([^/]*)/[^/]*/([^/]*)\.json$", 2)
    source = F.regexp_extract("file_path", r"([^/]*)/[^/]*/[^/]*\.json$", 1)
    return files.select(source.alias("source"), F.substring(name, F.length(source) + 2, 1 << 30).alias("run_id"), "file_path")


def read_landed_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Landing lines of the given landed files, of any source."""
    if not paths:
        return spark.createDataFrame([], schemas.LANDING_LINES_DDL)
    return landing_lines(spark.read.format("text").load(paths), F.regexp_extract("_metadata.file_path", r"([^/]*)/[^/]*/[^/]*$", 1))


def landing_path(root: str, source: str, run_id: str, ingestion_date: str) -> str:
    return f"{root.rstrip('/')}/{source}/{ingestion_date}/{source}_{run_id}.json"


def landing_rows(records: DataFrame, source: str) -> DataFrame:
    """Records as lines of landing files: ``source``, ``run_id``, ``file`` (below the landing root) and ``line``. Nulls are written out."""
    name = F.concat(F.lit(f"{source}/"), landing_date(F.col("_ingested_at")), F.lit(f"/{source}_"), F.col("_run_id"), F.lit(".json"))
    fields = [field for field, _ in schemas.landed_fields(source)]
    return records.select(F.lit(source).alias("source"), F.col("_run_id").alias("run_id"), name.alias("file"), F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("line"))


def land_records(records: DataFrame, root: str, source: str) -> list[str]:
    """Write each run's records as one NDJSON landing file; return the paths.

    All runs are written by one job. An existing landing file is never overwritten: the write fails instead, before
    any file appears, so landed history stays immutable. A run with no records writes nothing.
    """
    rows = landing_rows(records, source).persist()
    try:
        paths = sorted(f"{root.rstrip('/')}/{row['file']}" for row in rows.select("file").distinct().collect())
        if paths:
            write_named_text(rows, root)
    finally:
        rows.unpersist()
    return paths
