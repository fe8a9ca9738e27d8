import datetime as dt
import json

import pytest

from evfleet.operators import decode
from evfleet.operators.dictionary import fold_dictionary
from evfleet.plans import can, messages
from evfleet.plans.dictionary import layered_dictionary
from tests.compare import assert_matches_sql, duck, norm

CAN = ["can_frames", "can_messages", "can_signals"]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_signal_values(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(can.signal_values_query(spark, root), root, CAN, can.SIGNAL_VALUES_SQL)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_signal_aggregates(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(can.signals_wide_query(spark, root), root, CAN, can.SIGNALS_WIDE_SQL)
    assert_matches_sql(can.signal_names_query(spark, root), root, CAN, can.SIGNAL_NAMES_SQL)
    assert_matches_sql(can.signal_daily_summary_query(spark, root), root, CAN, can.SIGNAL_DAILY_SUMMARY_SQL)
    assert_matches_sql(can.out_of_range_signals_query(spark, root), root, CAN, can.OUT_OF_RANGE_SIGNALS_SQL)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_lookups(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(can.j1939_fields_query(spark, root), root, CAN, can.J1939_FIELDS_SQL)
    assert_matches_sql(can.message_names_query(spark, root), root, CAN, can.MESSAGE_NAMES_SQL)
    assert_matches_sql(can.message_names_fallback_query(spark, root), root, CAN, can.MESSAGE_NAMES_FALLBACK_SQL)
    assert_matches_sql(can.known_frames_query(spark, root), root, CAN, can.KNOWN_FRAMES_SQL)
    assert_matches_sql(can.seen_messages_query(spark, root), root, CAN, can.SEEN_MESSAGES_SQL)
    assert_matches_sql(can.unseen_messages_query(spark, root), root, CAN, can.UNSEEN_MESSAGES_SQL)
    assert_matches_sql(can.dictionary_coverage_query(spark, root), root, CAN, can.DICTIONARY_COVERAGE_SQL)
    assert_matches_sql(can.unknown_frame_ids_query(spark, root), root, CAN, can.UNKNOWN_FRAME_IDS_SQL)


def _expected_by_frame(root):
    """Decoded signals per frame row from the bit-by-bit reference SQL."""
    con = duck(root, CAN)
    rows = con.execute(f"SELECT seq, can_id, timestamp, message_name, signal_name, value, label FROM ({can.SIGNAL_VALUES_SQL})").fetchall()
    out = {}
    for seq, can_id, ts, msg, name, value, label in rows:
        out.setdefault((seq, can_id, norm(ts)), (msg, {}))[1][name] = (value, label)
    return out


def test_map_and_json_agree_with_long_form(spark, sf):
    expected = _expected_by_frame(sf)
    maps = can.signal_map_query(spark, sf).collect()
    assert len(maps) == spark.read.parquet(f"{sf}/can_frames.parquet").count()
    for r in maps:
        key = (r.seq, r.can_id, norm(r.timestamp))
        if r.message_name is None:
            assert r.signals is None and key not in expected
            continue
        msg, sigs = expected.get(key, (r.message_name, {}))
        assert r.message_name == msg
        assert set(r.signals) == set(sigs)
        for name, v in r.signals.items():
            assert v == pytest.approx(sigs[name][0], rel=1e-12, abs=1e-12)
    for r in can.signal_json_query(spark, sf).collect():
        key = (r.seq, r.can_id, norm(r.timestamp))
        if r.decode_status != "ok":
            assert r.value is None
            continue
        obj = json.loads(r.value)
        msg, sigs = expected.get(key, (obj["MessageName"], {}))
        assert obj.pop("MessageName") == msg
        assert set(obj) == set(sigs)
        for name, v in obj.items():
            value, label = sigs[name]
            if label is not None:
                assert v == label
            else:
                assert v == pytest.approx(value, rel=1e-12, abs=1e-12)


def test_decode_status_reasons(spark, sf):
    con = duck(sf, CAN)
    exp = con.execute(f"""
      SELECT CASE WHEN f.can_id IS NULL OR f.data IS NULL THEN 'null_input'
                  WHEN m.frame_id IS NULL THEN 'unknown_id'
                  WHEN octet_length(f.data) < m.length THEN 'short_payload' ELSE 'ok' END s, count(*)
      FROM can_frames f LEFT JOIN can_messages m ON m.frame_id = {can.KEY_SQL.replace('can_id', 'f.can_id')}
      GROUP BY 1""").fetchall()
    got = can.signal_json_query(spark, sf).groupBy("decode_status").count().collect()
    assert dict(exp) == {r.decode_status: r["count"] for r in got}


def test_quantiles_within_rank_bounds(spark, sf):
    import math
    con = duck(sf, CAN)
    groups = {}
    for msg, name, v in con.execute(f"SELECT message_name, signal_name, value FROM ({can.SIGNAL_VALUES_SQL})").fetchall():
        groups.setdefault((msg, name), []).append(v)
    got = can.signal_quantiles_approx_query(spark, sf).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.message_name, r.signal_name)])
        n = len(vals)
        assert r.samples == n
        for q, p in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            lo, hi = vals[max(0, target - 1 - slack)], vals[min(n - 1, target - 1 + slack)]
            assert lo <= p <= hi


# ---- fixed vectors on an invented dictionary ----

def _fixture_dictionary(spark):
    messages = spark.createDataFrame(
        [(0x0CFF10FE, "MOTION", 8), (0x18FF20FE, "PACK", 8), (0x18D1FEFE, "DOOR", 8),
         (0x1CFF30FE, "SERIAL", 8), (0x18FF40FE, "CELLS", 16)],
        "frame_id long, message_name string, length int")
    S = "frame_id long, signal_name string, start_bit int, width int, little_endian boolean, signed boolean, " \
        "scale double, offset double, minimum double, maximum double, unit string, is_selector boolean, " \
        "selector_value int, labels map<bigint,string>"
    rows = [
        (0x0CFF10FE, "speed", 0, 16, True, False, 0.001, 0.0, None, None, "km/h", False, None, None),
        (0x0CFF10FE, "odometer", 16, 32, True, False, 0.001, 0.0, None, None, "km", False, None, None),
        (0x0CFF10FE, "cabin_temp", 48, 8, True, False, 1.0, -40.0, None, None, "degC", False, None, None),
        (0x0CFF10FE, "direction", 56, 2, True, False, 1.0, 0.0, None, None, "", False, None, {0: "reverse", 1: "forward"}),
        (0x18FF20FE, "voltage", 7, 16, False, False, 0.1, 0.0, None, None, "V", False, None, None),
        (0x18FF20FE, "current", 23, 16, False, True, 0.05, 0.0, None, None, "A", False, None, None),
        (0x18FF20FE, "charge", 32, 8, True, False, 0.4, 0.0, None, None, "%", False, None, None),
        (0x18D1FEFE, "page", 0, 8, True, False, 1.0, 0.0, None, None, "", True, None, None),
        (0x18D1FEFE, "is_open", 8, 1, True, False, 1.0, 0.0, None, None, "", False, 0, None),
        (0x18D1FEFE, "cycles", 8, 16, True, False, 1.0, 0.0, None, None, "", False, 1, None),
        (0x1CFF30FE, "serial", 0, 64, True, False, 1.0, 0.0, None, None, "", False, None, None),
        (0x18FF40FE, "cell_first", 0, 16, True, False, 0.001, 0.0, None, None, "V", False, None, None),
        (0x18FF40FE, "cell_span", 60, 8, True, False, 1.0, 0.0, None, None, "", False, None, None),
        (0x18FF40FE, "cell_last", 112, 16, True, False, 0.001, 0.0, None, None, "V", False, None, None),
    ]
    return fold_dictionary(messages, spark.createDataFrame(rows, S))


def _frames(spark, items):
    ts = dt.datetime(2023, 11, 14, 22, 13, 20, 123000)
    return spark.createDataFrame(
        [(i, "canbus_test", "bus", ts, cid, 8, bytes.fromhex(h)) for i, (cid, h) in enumerate(items)],
        "seq long, topic string, bus_id string, timestamp timestamp, can_id long, dlc int, data binary")


def test_frame_vectors(spark):
    d = _fixture_dictionary(spark)
    frames = _frames(spark, [
        (0x0CFF1027, "393040E201001E05"), (0x18FF2003, "1964FF38C8FFFFFF"), (0x18D12A11, "01E8030000000000"),
        (0x1CFF3001, "FFFFFFFFFFFFFFFF"), (0x18FF4005, "E40C0000000000A0050000000000F80C"),
        (0x18FF1027, "393040E201001E05"), (0x18D1FE11, "00E8030000000000")])
    got = {(r.seq, r.signal_name): (r.raw, r.value, r.label) for r in decode.signal_values(frames, d).collect()}
    assert got[(0, "speed")][1] == pytest.approx(12.345)
    assert got[(0, "odometer")][1] == pytest.approx(123.456)
    assert got[(0, "cabin_temp")][1] == -10
    assert got[(0, "direction")][2] == "forward"
    assert got[(1, "voltage")][1] == pytest.approx(650)
    assert got[(1, "current")][1] == pytest.approx(-10)
    assert got[(1, "charge")][1] == pytest.approx(80)
    assert int(got[(3, "serial")][0]) == 18446744073709551615
    assert got[(4, "cell_first")][1] == pytest.approx(3.3)
    assert got[(4, "cell_span")][1] == 90
    assert got[(4, "cell_last")][1] == pytest.approx(3.32)
    # 18D12A11 is DOOR only through the PS fallback; 18FF1027 is MOTION's PGN at another priority.
    assert not any(k[0] in (2, 5) for k in got)
    # Page 0 shows is_open, not cycles.
    assert (6, "is_open") in got and (6, "cycles") not in got


def test_json_vector(spark):
    d = _fixture_dictionary(spark)
    r = decode.signal_json(_frames(spark, [(0x0CFF1027, "393040E201001E05")]), d).first()
    obj = json.loads(r.value)
    assert obj["direction"] == "forward" and obj["MessageName"] == "MOTION" and obj["cabin_temp"] == -10


def test_sensor_table_keys(spark, sf):
    from evfleet.sources.tables import read_table
    d = can.base_dictionary(spark, sf)
    frames = read_table(spark, sf, "can_frames")
    known = frames.where("bus_id IS NOT NULL AND can_id IS NOT NULL")
    for key, cols in can.SENSOR_KEYS.items():
        rows = can.sensor_rows(frames, d, key=key)
        assert rows.count() == rows.select(*cols).distinct().count()
    assert can.sensor_rows(frames, d, "frame").count() == known.select("bus_id", "timestamp", "can_id").distinct().count()
    assert can.sensor_rows(frames, d, "time").count() == known.select("bus_id", "timestamp").distinct().count()


def test_recent_sensor_rows_are_the_newest_of_all(spark, sf):
    everything = can.sensor_rows(can.frames_of(spark, sf).where("bus_id = 'EV-000000'"), can.base_dictionary(spark, sf))
    expected = can.newest_sensor_rows(everything.select(*can.SENSOR_COLUMNS), can.RECENT_ROWS).collect()
    assert can.sensors_recent(spark, sf).collect() == expected and len(expected) == can.RECENT_ROWS


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_archive_decoded_with_layered_dictionary(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.seq: r for r in messages.fleet_can_decode(spark, root).collect()}
    assert len(got) == messages.fleet_can_decode(spark, root).count()
    layers = {r.frame_id: r for r in layered_dictionary(spark, root)[0].collect()}
    short = {r.seq: r for r in can.signal_json_query(spark, root).where("decode_status = 'ok'").collect()}
    for r in got.values():
        layer = layers[r.can_id & 0x1FFFFF00 | 0xFE]
        assert (r.message_name, r.source) == (layer.message_name, layer.source)
        if r.source == "base" and layer.length <= 8:
            assert json.loads(r.value) == json.loads(short[r.seq].value)
    base = {s for s, r in short.items() if layers[r.can_id & 0x1FFFFF00 | 0xFE].source == "base"}
    assert base <= got.keys()
    rebuilt = {r.last_seq for r in messages.reassemble_archive(
        can.frames_of(spark, root), layered_dictionary(spark, root)[0]).collect()}
    assert rebuilt <= got.keys() and {r.source for r in got.values()} > {"base"}
