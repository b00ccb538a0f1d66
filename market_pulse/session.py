"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Days, ISO texts and run ids are all defined in UTC; Spark renders and
    buckets timestamps in the session zone, so every job sets it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage that every executor can
    reach. Only a local session may leave it unset, as in tests: a fresh local
    folder is then created and registered. On a cluster that is an error, as
    every machine would write to a disk of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="market-pulse-ckpt-")
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        # Sessions without a SparkContext (Spark Connect) manage this themselves.
        pass
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's tables."""
    path = f"{checkpoint_root(spark)}/market-pulse/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:") or "://" not in path:
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where several branches of one job read the same expensive input:
    the reliable checkpoint cuts the lineage, so a lost executor re-reads the
    written files instead of recomputing the input, and no branch repeats
    its shuffle.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
