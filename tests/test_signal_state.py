"""The latest value per signal, whatever the micro-batches, with late records, replays and a restart."""

import datetime as dt
import itertools

import pytest

from evfleet.streaming.runner import run_to_end
from evfleet.streaming.signal_state import read_signal_state, start_signal_state

SCHEMA = "seq long, value string, timestamp timestamp, headers array<struct<key:string,value:binary>>"


def record(seq, minute, value, bus=b"EV-1", name="MqttSenderClientId", first=False):
    # A made-up outbound record.
    headers = [("MqttTopic", b"canbus_data"), (name, bus)]
    return seq, value, dt.datetime(2026, 3, 2, 6, minute), headers[::-1] if first else headers


RECORDS = [
    record(1, 5, '{"speed": 40.5, "gear": "drive", "MessageName": "MOTION"}'),
    record(2, 3, '{"speed": 10, "MessageName": "MOTION"}'),                          # late
    record(3, 5, '{"gear": 2, "MessageName": "MOTION"}', first=True),                # same time, later record, number for a text
    record(4, 9, '{"speed": 1.5, "MessageName": "AXLE"}'),
    record(5, 9, '{"speed": 99, "MessageName": "MOTION"}', name="OtherId"),          # no sender
    record(6, 9, '{"speed": 99, "MessageName": "MOTION"}', bus=None),                # sender without value
    record(7, 9, None),
    record(8, 2, '{"odd name.$": "12", "none": null, "MessageName": "MOTION"}', bus=b"EV-2"),
]
EXPECTED = {
    ("EV-1", "MOTION", "speed"): (5, 40.5, None), ("EV-1", "MOTION", "gear"): (5, 2.0, None), ("EV-1", "AXLE", "speed"): (9, 1.5, None),
    ("EV-2", "MOTION", "odd name.$"): (2, None, "12"), ("EV-2", "MOTION", "none"): (2, None, None),
}


@pytest.mark.parametrize("order", [range(8), [7, 2, 5, 0, 3, 1, 6, 4]])
def test_state_does_not_depend_on_batches(spark, tmp_path, order):
    source, target = str(tmp_path / "records"), str(tmp_path / "job")
    stream = lambda: spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    chunks = list(itertools.batched(order, 3))
    for restart in (chunks[:2], [*chunks[2:], chunks[0]]):   # the last file is a replay
        for chunk in restart:
            spark.createDataFrame([RECORDS[i] for i in chunk], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run_to_end(start_signal_state(spark, stream(), target, compact_every=2))
    got = {tuple(r)[:3]: (r["timestamp"].minute, r["number"], r["label"]) for r in read_signal_state(spark, target).collect()}
    assert got == EXPECTED
