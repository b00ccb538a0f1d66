"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame

from market_pulse.session import scratch_dir

#: Folders that ``staged`` made, for each open ``short_lived`` block.
_made: list[list[str]] = []


def staged(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later branches read the files instead of repeating the work, and a lost executor costs only
    its running tasks. A ``lasting`` table outlives the ``short_lived`` block it is made in.
    """
    path = scratch_dir(df.sparkSession, name)
    if _made and not lasting:
        _made[-1].append(path)
    df.write.mode("append").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived() -> Iterator[None]:
    """Remove the tables staged inside the block when it ends; what is needed of them must be written by then."""
    _made.append([])
    try:
        yield
    finally:
        for path in _made.pop():
            files, folder = fs.FileSystem.from_uri(path if "://" in path else path.removeprefix("file:"))
            files.delete_dir(folder)
