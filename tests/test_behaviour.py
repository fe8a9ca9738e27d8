"""Targeted checks of deliberate behaviours: where the plain reading of the
data could go two ways, these pin the choice."""

import datetime as dt

from pyspark.sql import functions as F

from evfleet.operators import envelopes as env
from evfleet.operators import lookup
from evfleet.plans import serving
from evfleet.sources.tables import read_table

TS = dt.datetime(2026, 3, 2, 6, 0)


def test_by_topic_reads_apply_both_filters(spark, sf):
    rows = serving.fatigue_by_topic(spark, sf, topic="no_such_topic", bus_id="EV-000000").collect()
    assert rows == []
    rows = serving.fatigue_by_topic(spark, sf, topic="driver_fatigue_detection", bus_id="EV-999999").collect()
    assert rows == []
    rows = serving.fatigue_by_topic(spark, sf).collect()
    assert rows and all(r.bus_id == "EV-000000" and r.topic == "driver_fatigue_detection" for r in rows)


def test_fallback_only_on_a_miss(spark):
    messages = spark.createDataFrame([(0x18D12AFE, "EXACT", 16), (0x18D1FEFE, "WILD", 8)],
                                     "frame_id long, message_name string, length int")
    frames = spark.createDataFrame([(1, 0x18D12A11), (2, 0x18D13B11), (3, None)], "seq long, can_id long")
    got = {r.seq: (r.message_name, r.matched_by) for r in lookup.message_names_fallback(frames, messages).collect()}
    # seq 1 hits exactly (even though an 8-byte payload would not decode a 16-byte message).
    assert got == {1: ("EXACT", "exact"), 2: ("WILD", "fallback"), 3: (None, None)}


def test_bus_id_comes_from_the_third_header(spark):
    # Made-up broker record whose second header looks like a bus id.
    headers = [{"key": "mqtt_topic", "value": b"driver_fatigue_detection"},
               {"key": "qos", "value": b"EV-WRONG"}, {"key": "sender_id", "value": b"EV-RIGHT"}]
    df = spark.createDataFrame([(None, bytes.fromhex("080110FBD095FFBC31"), "t", 0, 0, TS, 0, headers)],
                               "key binary, value binary, topic string, partition int, offset bigint, "
                               "timestamp timestamp, timestamp_type int, headers array<struct<key:string,value:binary>>")
    row = env.fatigue(env.decode_envelopes(df)).first()
    assert (row.bus_id, row.status) == ("EV-RIGHT", 1)


def test_topic_is_kept_in_serving_rows(spark, sf):
    rows = serving.locations_by_topic(spark, sf, topic="bus_location")
    assert rows.count() == serving.locations_all(spark, sf).count()
    assert rows.where(F.col("topic").isNull() | (F.col("topic") == "")).count() == 0


def test_fleet_ingest_writes_one_sink_folder_per_topic(spark, sf, tmp_path):
    import os

    from evfleet.operators.dictionary import fold_dictionary
    from evfleet.sources.envelopes import stream_envelopes
    from evfleet.streaming import ingest
    from evfleet.streaming.runner import run_to_end
    d = fold_dictionary(read_table(spark, sf, "can_messages"), read_table(spark, sf, "can_signals"))
    out = str(tmp_path / "fleet")
    run_to_end(ingest.ingest_fleet(spark, stream_envelopes(spark, sf), d, out))
    topics = sorted(os.listdir(os.path.join(out, "archive")))
    assert topics == sorted(f"topic={t}" for t in ("bus_location", "driver_fatigue_detection", "seat_detection", "canbus_test"))
    layout = ingest.IngestLayout(spark, out)
    decoded = env.decode_envelopes(read_table(spark, sf, "envelopes"))
    for t in ("bus_location", "canbus_test"):
        assert layout.read_archive(t).count() == env.TOPIC_ROWS[t](decoded).count()
