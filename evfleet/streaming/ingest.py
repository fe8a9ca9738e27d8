"""Envelope ingest: decode each logical topic once and fan it out.

Per topic: an archive (Parquet, one folder per topic, partitioned by bus_id
under each micro-batch folder), a keyed serving table upserted with the
newest source offset winning, and a quarantine table of unusable records.
``ingest_fleet`` handles all four topics from one stream in one
``foreachBatch`` (the source is read once per micro-batch), adding the keyed
sensor table and the republished signal records for CAN frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.functions import protobuf_wire as wire
from evfleet.functions.j1939 import hex8
from evfleet.functions.timeparts import MILLISECONDS
from evfleet.operators import decode
from evfleet.operators import envelopes as env
from evfleet.operators.dictionary import Dictionary, fold_dictionary
from evfleet.operators.keyed_table import KeyedTable
from evfleet.plans.serving import seat_set
from evfleet.session import run_folder
from evfleet.sources.envelopes import stream_envelopes
from evfleet.sources.tables import read_table
from evfleet.streaming.runner import read_batches, run_to_end, start_batches, write_batch

OFFSET_ORDER = ["source_offset", "source_partition"]
FRAME_ORDER = [*OFFSET_ORDER, "frame_index"]
ARCHIVE_SCHEMAS = {
    wire.LOCATION: "topic string, lat double, long double, timestamp timestamp, source_partition int, "
                   "source_offset bigint, bus_id string, sender string",
    wire.FATIGUE: "topic string, status int, timestamp timestamp, source_partition int, source_offset bigint, "
                  "bus_id string, sender string",
    wire.SEATS: "topic string, seat_number array<int>, timestamp timestamp, source_partition int, "
                "source_offset bigint, bus_id string, sender string",
    wire.FRAMES: "topic string, source_partition int, source_offset bigint, frame_index int, can_id bigint, "
                 "dlc int, data binary, timestamp timestamp, bus_id string, sender string",
}
ARCHIVE_COLUMNS = {
    wire.LOCATION: ["topic", "bus_id", "lat", "long", "timestamp", "source_partition", "source_offset"],
    wire.FATIGUE: ["topic", "bus_id", "status", "timestamp", "source_partition", "source_offset"],
    wire.SEATS: ["topic", "bus_id", "seat_number", "timestamp", "source_partition", "source_offset"],
    wire.FRAMES: ["topic", "bus_id", "source_partition", "source_offset", "frame_index", "can_id", "dlc", "data",
                  "timestamp"],
}
TABLE_NAMES = {wire.LOCATION: "bus_location", wire.FATIGUE: "driver_fatigue", wire.SEATS: "seat_occupancy"}
QUARANTINE_SCHEMA = "source_partition int, source_offset bigint, broker_topic string, header_topic string, reason string"
QUARANTINE_COLUMNS = ["source_partition", "source_offset", "broker_topic", "header_topic", "reason"]


class IngestLayout:
    """Folders of one ingest deployment under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def archive(self, topic: str) -> str:
        return f"{self.root}/archive/topic={topic}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def outbound(self) -> str:
        return f"{self.root}/outbound"

    def checkpoint(self, job: str) -> str:
        return f"{self.root}/_checkpoints/{job}"

    def table(self, topic: str) -> KeyedTable:
        name = TABLE_NAMES[topic]
        path = f"{self.root}/tables/{name}"
        if topic == wire.LOCATION:
            cols = ["topic", "bus_id", "lat", "long", "timestamp"]
        elif topic == wire.FATIGUE:
            cols = ["topic", "bus_id", "status", "timestamp"]
        else:
            cols = ["topic", "bus_id", "seat_number", "timestamp"]
        return KeyedTable(self.spark, path, ["bus_id", "timestamp"], OFFSET_ORDER, [*cols, *OFFSET_ORDER])

    def sensor_table(self) -> KeyedTable:
        from evfleet.plans.can import SENSOR_COLUMNS, SENSOR_KEY
        return KeyedTable(self.spark, f"{self.root}/tables/sensor_data_bus", SENSOR_KEY, FRAME_ORDER,
                          [*SENSOR_COLUMNS, *FRAME_ORDER])

    def read_archive(self, topic: str) -> DataFrame:
        """One topic's archived rows, with each bus id exactly as it was sent."""
        rows = read_batches(self.spark, self.archive(topic), ARCHIVE_SCHEMAS[topic], [*ARCHIVE_COLUMNS[topic], "sender"])
        return rows.withColumn("bus_id", F.col("sender")).drop("sender")

    def read_quarantine(self) -> DataFrame:
        return read_batches(self.spark, self.quarantine, QUARANTINE_SCHEMA, QUARANTINE_COLUMNS)


def table_rows(topic: str, rows: DataFrame) -> DataFrame:
    """Decoded rows as the topic's keyed table stores them."""
    if topic == wire.SEATS:
        return rows.withColumn("seat_number", seat_set())
    return rows


def _write_archive(layout: IngestLayout, topic: str, rows: DataFrame, batch_id: int) -> None:
    """Archive by bus; the id is also stored as a column, since an empty folder value reads back as NULL."""
    write_batch(rows.withColumn("sender", F.col("bus_id")), layout.archive(topic), batch_id, partition_by=["bus_id"])


def _write_topic(layout: IngestLayout, topic: str, decoded: DataFrame, batch_id: int,
                 compact_every: int | None = None) -> DataFrame:
    rows = env.TOPIC_ROWS[topic](decoded)
    _write_archive(layout, topic, rows, batch_id)
    if topic in TABLE_NAMES:
        table = layout.table(topic)
        table.upsert(table_rows(topic, rows), batch_id=batch_id)
        _maybe_compact(table, batch_id, compact_every)
    return rows


def _maybe_compact(table: KeyedTable, batch_id: int, compact_every: int | None) -> None:
    """Fold a keyed table's batches every ``compact_every`` micro-batches."""
    if compact_every and (batch_id + 1) % compact_every == 0:
        table.compact()


def sensor_rows(decoded: DataFrame) -> DataFrame:
    """Keyed sensor rows from decoded frames; per key the newest source offset wins, then the last frame of its record."""
    return decoded.where(F.col("bus_id").isNotNull() & F.col("can_id").isNotNull()).select(
        "bus_id", "timestamp", hex8(F.col("can_id")).alias("can_id"), "dlc", F.upper(F.hex("data")).alias("data"),
        "message_name", "value", "decode_status", *FRAME_ORDER)


def outbound_records(decoded: DataFrame) -> DataFrame:
    """Republished records from decoded frames: topic canbus_data, MQTT bridge headers, JSON value."""
    header_keys = F.array(F.lit("MqttTopic"), F.lit("MqttSenderClientId"))
    return decoded.select(
        F.lit("canbus_data").alias("out_topic"), header_keys.alias("header_keys"),
        F.col("bus_id").alias("sender"), "value", "timestamp",
        F.array(F.struct(F.lit("MqttTopic").alias("key"), F.lit("canbus_data").cast("binary").alias("value")),
                F.struct(F.lit("MqttSenderClientId").alias("key"), F.col("bus_id").cast("binary").alias("value")))
        .alias("headers"),
        *[c for c in ("seq", "source_partition", "source_offset", "frame_index") if c in decoded.columns],
    )


def ingest_topic(spark: SparkSession, envelopes: DataFrame, topic: str, root: str,
                 processing_time: str | None = None, compact_every: int | None = None, time_unit: str = MILLISECONDS):
    """Start one topic's ingest: archive, keyed table (not for CAN frames) and quarantine.

    ``compact_every`` folds the keyed table's upsert batches every that many micro-batches.
    ``time_unit`` is what this stream's senders count event times in, milliseconds or seconds.
    """
    layout = IngestLayout(spark, root)
    routed = envelopes.where(F.get(F.col("headers"), 0)["value"].cast("string") == F.lit(topic))

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = env.decode_envelopes(batch, time_unit).persist()
        try:
            _write_topic(layout, topic, decoded, batch_id, compact_every)
            write_batch(env.quarantine(decoded), layout.quarantine, batch_id)
        finally:
            decoded.unpersist()

    return start_batches(routed, handle, layout.checkpoint(f"ingest_{topic}"), processing_time=processing_time)


def ingest_fleet(spark: SparkSession, envelopes: DataFrame, dictionary: Dictionary, root: str,
                 processing_time: str | None = None, compact_every: int | None = None):
    """The deployed entry point: all topics from one stream; payloads and CAN signals are decoded once per micro-batch."""
    layout = IngestLayout(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = env.decode_envelopes(batch).persist()
        frames = decode.with_signal_json(env.frames(decoded), dictionary).persist()
        try:
            for topic in (wire.LOCATION, wire.FATIGUE, wire.SEATS):
                _write_topic(layout, topic, decoded, batch_id, compact_every)
            _write_archive(layout, wire.FRAMES, frames.select(*ARCHIVE_COLUMNS[wire.FRAMES]), batch_id)
            sensor = layout.sensor_table()
            sensor.upsert(sensor_rows(frames), batch_id=batch_id)
            _maybe_compact(sensor, batch_id, compact_every)
            write_batch(outbound_records(frames).drop("header_keys"), layout.outbound, batch_id)
            write_batch(env.quarantine(decoded), layout.quarantine, batch_id)
        finally:
            frames.unpersist()
            decoded.unpersist()

    return start_batches(envelopes, handle, layout.checkpoint("ingest_fleet"), processing_time=processing_time)


# ---- registered queries: run the stream over the envelope table, read the archive back ----

def _ingest_and_read(spark: SparkSession, root: str, topic: str) -> DataFrame:
    out = run_folder(spark, f"ingest_{topic}")
    run_to_end(ingest_topic(spark, stream_envelopes(spark, root), topic, out))
    return IngestLayout(spark, out).read_archive(topic)


def ingest_bus_location(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_and_read(spark, root, wire.LOCATION)


def ingest_driver_fatigue(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_and_read(spark, root, wire.FATIGUE)


def ingest_seat_detection(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_and_read(spark, root, wire.SEATS)


def ingest_can_frames(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_and_read(spark, root, wire.FRAMES)


def envelope_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write every unusable envelope, with one reason, to the quarantine table and read that back."""
    layout = IngestLayout(spark, run_folder(spark, "envelope_quarantine"))
    write_batch(env.quarantine(env.decode_envelopes(read_table(spark, root, "envelopes"))), layout.quarantine, batch_id=0)
    return layout.read_quarantine()


def fleet_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the fleet ingest over the envelope table; one row per sink with its stored row count."""
    out = run_folder(spark, "fleet_stream_ingest")
    dictionary = fold_dictionary(read_table(spark, root, "can_messages"), read_table(spark, root, "can_signals"))
    run_to_end(ingest_fleet(spark, stream_envelopes(spark, root), dictionary, out))
    layout = IngestLayout(spark, out)
    counts = [layout.read_archive(t).select(F.lit(f"archive/{t}").alias("sink")) for t in wire.TOPICS]
    counts += [layout.table(t).read().select(F.lit(f"table/{TABLE_NAMES[t]}").alias("sink")) for t in TABLE_NAMES]
    counts.append(layout.sensor_table().read().select(F.lit("table/sensor_data_bus").alias("sink")))
    counts.append(spark.read.parquet(layout.outbound).select(F.lit("outbound/canbus_data").alias("sink")))
    counts.append(layout.read_quarantine().select(F.lit("quarantine").alias("sink")))
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    return union.groupBy("sink").agg(F.count(F.lit(1)).alias("rows"))
