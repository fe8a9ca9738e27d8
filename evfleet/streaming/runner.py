"""Starting streaming queries and reading their batch-keyed outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

BATCH_COLUMN = "batch_id"


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` per micro-batch with its own checkpoint.

    Without ``processing_time`` the query drains what is available and stops
    (``availableNow``); with it, the query runs continuously on that trigger.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows into its own folder, replacing a replay's partial output.

    With ``partition_by``, rows are first brought together by those columns, so a
    folder gets few files rather than one per task. A value with more rows than
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` is shared out among tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType | str, columns: list[str]) -> DataFrame:
    """All micro-batch folders under ``root`` with the declared column types."""
    full = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if BATCH_COLUMN not in full.fieldNames():
        full = full.add(BATCH_COLUMN, LongType())
    return spark.read.schema(full).parquet(root).select(*columns)


def preview_stream(stream: DataFrame, mode: str = "append", sink: str = "console", name: str | None = None,
                   checkpoint: str | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Show micro-batches untruncated (``console``), or keep them queryable (``memory`` with ``name``)."""
    writer = stream.writeStream.format(sink).outputMode(mode).option("truncate", "false")
    if name:
        writer = writer.queryName(name)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
