"""Scans of the fleet's Parquet tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Scans declare nothing beyond the path: Catalyst prunes columns and pushes
filters into the Parquet reader for every query built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READING_TABLES = ("bus_positions", "fatigue_readings", "seat_readings", "can_frames")
DICTIONARY_TABLES = ("can_messages", "can_signals", "dbc_lines", "pgn_catalogue")
#: Files that a micro-batch takes from a backlog; the rest follow in later ones.
MAX_FILES_PER_TRIGGER = 64


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one table."""
    return spark.read.parquet(table_path(root, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """File-stream scan of one table, files taken in modification order.

    The stream's schema is the batch table's schema, so stream and batch share
    every transformation. ``max_files_per_trigger`` bounds a micro-batch. A
    table stored as a single file is streamed from its folder, filtered to
    that file name.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def read_archive(spark: SparkSession, root: str, topic: str, schema=None) -> DataFrame:
    """One topic's archive under ``root/topic=<topic>``, in either layout the jobs write
    (``bus_id=<b>/`` from a file sink, or ``batch_id=<n>/bus_id=<b>/`` from a batch-keyed sink).

    With ``schema`` the column types are declared, partition columns included;
    otherwise they are inferred. The batch folder level is dropped.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(f"{root.rstrip('/')}/topic={topic}")
    return df.drop("batch_id") if "batch_id" in df.columns else df
