import datetime as dt

import pyarrow.parquet as pq
import pytest
from evfleet.operators import envelopes as env
from evfleet.operators.dictionary import fold_dictionary
from evfleet.sources.tables import read_table
from evfleet.streaming import ingest

TS = 1700000000123
ENV_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
              "timestamp_type int, headers array<struct<key:string,value:binary>>")


def _headers(topic, bus="EV-1", n=3):
    h = [("mqtt_topic", topic.encode()), ("qos", b"1"), ("sender_id", bus.encode())]
    return [{"key": k, "value": v} for k, v in h[:n]]


def _envelopes(spark, records):
    # Made-up broker records for the test.
    now = dt.datetime(2026, 3, 2, 6, 0)
    rows = [(None, value, topic, 0, i, now, 0, _headers(topic, n=n)) for i, (topic, value, n) in enumerate(records)]
    return spark.createDataFrame(rows, ENV_SCHEMA)


def test_wire_vectors(spark):
    frame_list = bytes.fromhex("0A190A040CFE482710081A08393040E201001E0520FBD095FFBC31")
    records = [
        ("bus_location", bytes.fromhex("0900000000000019C0110000000000B05A4018FBD095FFBC31"), 3),
        ("driver_fatigue_detection", bytes.fromhex("080110FBD095FFBC31"), 3),
        ("driver_fatigue_detection", bytes.fromhex("10FBD095FFBC31"), 3),
        ("driver_fatigue_detection", bytes.fromhex("08FFFFFFFFFFFFFFFFFF0110FBD095FFBC31"), 3),
        ("seat_detection", bytes.fromhex("0A04020A020110FBD095FFBC31"), 3),
        ("canbus_test", frame_list + frame_list, 3),
    ]
    decoded = env.decode_envelopes(_envelopes(spark, records)).cache()
    ts = dt.datetime(2023, 11, 14, 22, 13, 20, 123000)
    loc = env.locations(decoded).first()
    assert (loc.lat, loc.long, loc.timestamp) == (-6.25, 106.75, ts)
    assert [r.status for r in env.fatigue(decoded).orderBy("source_offset").collect()] == [1, 0, -1]
    assert env.seats(decoded).first().seat_number == [2, 10, 2, 1]
    frames = env.frames(decoded).orderBy("frame_index").collect()
    assert [(f.frame_index, f.can_id, f.dlc, f.data.hex().upper()) for f in frames] == \
        [(0, 0x0CFE4827, 8, "393040E201001E05"), (1, 0x0CFE4827, 8, "393040E201001E05")]
    assert env.quarantine(decoded).count() == 0


def _dictionary(spark, sf):
    return fold_dictionary(read_table(spark, sf, "can_messages"), read_table(spark, sf, "can_signals"))


def test_quarantine_table_holds_every_unusable_record(spark, odd):
    expected = env.quarantine(env.decode_envelopes(read_table(spark, odd, "envelopes")))
    got = ingest.envelope_quarantine(spark, odd)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.select(*got.columns).collect()))
