"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from evfleet.session import run_folder

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, a query's shuffle files go as soon as its result is written."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


class WorkTables:
    """Writes tables to a new folder of this run and reads them back, which cuts their lineage."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.folder, self.written = spark, run_folder(spark, job), 0

    def keep(self, *parts: DataFrame) -> DataFrame:
        """Write the table, given whole or in parts, and read it back.

        Parts are worked out one after another, and each frees its shuffle files
        before the next begins, so many parts need little temporary disk.
        """
        self.written += 1
        paths = [f"{self.folder}/{self.written:03d}/{n}" for n in range(len(parts))]
        for part, path in zip(parts, paths, strict=True):
            with freed_shuffles(self.spark):
                part.write.parquet(path)
        return self.spark.read.schema(parts[0].schema).parquet(*paths)

    def drop(self, table: DataFrame) -> None:
        """Remove the files of a table that this object wrote and nothing reads any more."""
        jvm, conf = self.spark._jvm, self.spark._jsparkSession.sessionState().newHadoopConf()
        made = jvm.org.apache.hadoop.fs.Path(self.folder)
        system = made.getFileSystem(conf)
        inside = system.makeQualified(made).toUri().getPath() + "/"
        for file in table.inputFiles():
            path = jvm.org.apache.hadoop.fs.Path(file)
            if path.toUri().getPath().startswith(inside):
                system.delete(path, False)
