"""The mixed envelope stream: one row per broker record.

Schema as a Kafka source delivers it with headers included: ``key, value,
topic, partition, offset, timestamp, timestampType, headers``. Offline and in
tests the same records come from Parquet; ``kafka_envelopes`` is the broker
source for deployments that ship the Kafka connector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evfleet.sources.tables import MAX_FILES_PER_TRIGGER, read_table, stream_table


def read_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "envelopes")


def stream_envelopes(spark: SparkSession, root: str,
                     max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    return stream_table(spark, root, "envelopes", max_files_per_trigger)


def kafka_envelopes(spark: SparkSession, servers: str, topics: list[str], starting_offsets: str = "latest",
                    max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Broker source with headers; columns renamed to the Parquet layout."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)).option("includeHeaders", "true")
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().withColumnRenamed("timestampType", "timestamp_type")
