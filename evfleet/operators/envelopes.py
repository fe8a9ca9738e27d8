"""Envelope routing, payload decoding and quarantine.

Routing reads header 0 (logical topic) and header 2 (bus id) as text; the
broker's topic column is not used for routing. Header checks run as column
expressions; only payloads of known topics with a value go through the
protobuf reader, once per record, in Arrow batches (``mapInArrow``), which
works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evfleet.functions import protobuf_wire as wire
from evfleet.functions.timeparts import MILLISECONDS, epoch_millis, epoch_millis_to_time
from evfleet.operators.partitioning import spread

UNKNOWN_TOPIC, MISSING_BUS_ID, NULL_VALUE, BAD_PAYLOAD = "unknown_topic", "missing_bus_id", "null_value", "bad_payload"

DECODED_SCHEMA = (
    "source_partition int, source_offset bigint, broker_topic string, header_topic string, bus_id string, "
    "pre_reason string, parsed boolean, lat double, long double, status int, seat_number array<int>, "
    "ts_ms bigint, frames array<struct<can_id:bigint,dlc:int,data:binary,ts_ms:bigint>>"
)

_FRAME_TYPE = pa.list_(pa.struct([("can_id", pa.int64()), ("dlc", pa.int32()), ("data", pa.binary()),
                                  ("ts_ms", pa.int64())]))


def header_text(name: str, headers: str = "headers") -> Column:
    """Text of the first header called ``name``, at whatever position it stands; NULL without one or without a value."""
    found = F.get(F.filter(F.col(headers), lambda h: h["key"] == name), 0)
    return F.make_valid_utf8(found["value"].cast("string"))


def envelope_fields(env: DataFrame, *more: str) -> DataFrame:
    """source_partition, source_offset, broker_topic, header_topic, bus_id, pre_reason, value, and ``more`` columns as they are."""
    # Bytes that are not UTF-8 make an unknown topic, not an error.
    header_topic = F.make_valid_utf8(F.get(F.col("headers"), 0)["value"].cast("string"))
    n_headers = F.coalesce(F.size("headers"), F.lit(0))
    known = header_topic.isin(*wire.TOPICS)
    pre_reason = (
        F.when(header_topic.isNull() | ~known, F.lit(UNKNOWN_TOPIC))
        .when(n_headers < 3, F.lit(MISSING_BUS_ID))
        .when(F.col("value").isNull(), F.lit(NULL_VALUE))
    )
    return env.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.col("topic").alias("broker_topic"), header_topic.alias("header_topic"),
        F.make_valid_utf8(F.get(F.col("headers"), 2)["value"].cast("string")).alias("bus_id"),
        pre_reason.alias("pre_reason"), "value", *more,
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        topics = batch.column("header_topic").to_pylist()
        values = batch.column("value").to_pylist()
        n = len(topics)
        parsed = [None] * n
        lat, lon, status, seats, ts, frames = ([None] * n for _ in range(6))
        for i in range(n):
            topic, value = topics[i], values[i]
            if value is None or topic not in wire.TOPICS:
                continue
            try:
                if topic == wire.LOCATION:
                    lat[i], lon[i], ts[i] = wire.decode_location(value)
                elif topic == wire.FATIGUE:
                    status[i], ts[i] = wire.decode_fatigue(value)
                elif topic == wire.SEATS:
                    seats[i], ts[i] = wire.decode_seats(value)
                else:
                    frames[i] = [{"can_id": c, "dlc": d, "data": b, "ts_ms": t} for c, d, b, t in wire.decode_frames(value)]
                parsed[i] = True
            except wire.WireError:
                parsed[i] = False
        names = ["source_partition", "source_offset", "broker_topic", "header_topic", "bus_id", "pre_reason"]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in names] + [
                pa.array(parsed, pa.bool_()), pa.array(lat, pa.float64()), pa.array(lon, pa.float64()),
                pa.array(status, pa.int32()), pa.array(seats, pa.list_(pa.int32())), pa.array(ts, pa.int64()),
                pa.array(frames, _FRAME_TYPE)],
            names=names + ["parsed", "lat", "long", "status", "seat_number", "ts_ms", "frames"])


def decode_envelopes(env: DataFrame, time_unit: str = MILLISECONDS) -> DataFrame:
    """Every envelope with its routing fields, decoded payload and ``reason`` (NULL when usable).

    ``time_unit`` is what the senders count their event times in.
    """
    decoded = spread(envelope_fields(env)).mapInArrow(_decode_batches, DECODED_SCHEMA)
    if time_unit != MILLISECONDS:
        decoded = decoded.withColumns({
            "ts_ms": epoch_millis("ts_ms", time_unit),
            "frames": F.transform("frames", lambda f: f.withField("ts_ms", epoch_millis(f["ts_ms"], time_unit)))})
    reason = F.coalesce(F.col("pre_reason"), F.when(~F.col("parsed"), F.lit(BAD_PAYLOAD)))
    return decoded.withColumn("reason", reason).drop("pre_reason")


def _usable(decoded: DataFrame, topic: str) -> DataFrame:
    """Records of one logical topic whose payload parsed (bus id may be missing)."""
    return decoded.where((F.col("header_topic") == F.lit(topic)) & F.col("parsed"))


def locations(decoded: DataFrame) -> DataFrame:
    return _usable(decoded, wire.LOCATION).select(
        F.col("header_topic").alias("topic"), "bus_id", "lat", "long",
        epoch_millis_to_time("ts_ms").alias("timestamp"), "source_partition", "source_offset")


def fatigue(decoded: DataFrame) -> DataFrame:
    return _usable(decoded, wire.FATIGUE).select(
        F.col("header_topic").alias("topic"), "bus_id", "status",
        epoch_millis_to_time("ts_ms").alias("timestamp"), "source_partition", "source_offset")


def seats(decoded: DataFrame) -> DataFrame:
    return _usable(decoded, wire.SEATS).select(
        F.col("header_topic").alias("topic"), "bus_id", "seat_number",
        epoch_millis_to_time("ts_ms").alias("timestamp"), "source_partition", "source_offset")


def frames(decoded: DataFrame) -> DataFrame:
    """One row per frame of each frame list, with its 0-based position."""
    listed = _usable(decoded, wire.FRAMES).select(
        F.col("header_topic").alias("topic"), "bus_id", "source_partition", "source_offset",
        F.posexplode("frames").alias("frame_index", "f"))
    return listed.select(
        "topic", "bus_id", "source_partition", "source_offset", F.col("frame_index").cast("int"),
        F.col("f.can_id").alias("can_id"), F.col("f.dlc").alias("dlc"), F.col("f.data").alias("data"),
        epoch_millis_to_time(F.col("f.ts_ms")).alias("timestamp"))


def quarantine(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select(
        "source_partition", "source_offset", "broker_topic", "header_topic", "reason")


TOPIC_ROWS = {wire.LOCATION: locations, wire.FATIGUE: fatigue, wire.SEATS: seats, wire.FRAMES: frames}
