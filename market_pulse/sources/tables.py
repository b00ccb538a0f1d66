"""Reading stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def empty_frame(spark: SparkSession, ddl: str) -> DataFrame:
    """A typed empty DataFrame, e.g. for a source that was switched off."""
    return spark.createDataFrame([], ddl)
