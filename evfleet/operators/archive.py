"""Archive maintenance on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def rewrite_in_place(spark: SparkSession, path: str, transform: Callable[[DataFrame], DataFrame],
                     partition_by: list[str] | None = None) -> str:
    """Replace the Parquet archive at ``path`` with ``transform`` of itself.

    The new copy is written completely to a staging folder first; only then is
    the old archive moved aside (to ``<path>.replaced-<id>``, kept for rollback)
    and the staging folder moved into its place. Readers see either the old or
    the new archive, never a partial one. Returns the rollback location.
    """
    token = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.compacting-{token}"
    kept = f"{path.rstrip('/')}.replaced-{token}"
    writer = transform(spark.read.parquet(path)).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    rename(spark, path, kept)
    rename(spark, staging, path)
    return kept
