"""Plan shape and invariance: decoders broadcast the dictionary and run no
Python; results do not depend on input order or partition count."""

import pytest

from evfleet.plans import can, fleet, mileage
from evfleet.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [can.j1939_fields_query, can.signal_values_query, can.signal_map_query,
                                   can.signal_json_query, can.message_names_query, can.known_frames_query])
def test_decoders_broadcast_and_stay_in_jvm(spark, sf, query):
    plan = _plan(query(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES), plan
    if query is not can.j1939_fields_query:
        assert "BroadcastHashJoin" in plan


def test_decode_does_not_shuffle_frames(spark, sf):
    plan = _plan(can.signal_values_query(spark, sf))
    frame_side = plan.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in frame_side


@pytest.mark.parametrize("partitions", [1, 7])
def test_mileage_independent_of_order_and_partitions(spark, sf, partitions):
    positions = read_table(spark, sf, "bus_positions")
    baseline = rows_of(mileage.daily_mileage(mileage.trip_legs(positions)))
    shuffled = positions.orderBy(positions.seq.desc()).repartition(partitions)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        again = rows_of(mileage.daily_mileage(mileage.trip_legs(shuffled)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert_same_rows(again, baseline)


def test_snapshot_independent_of_order(spark, sf):
    tables = [read_table(spark, sf, t) for t in ("bus_positions", "fatigue_readings", "seat_readings")]
    baseline = rows_of(fleet.bus_status_snapshot(*tables))
    flipped = [t.orderBy(t.seq.desc()).repartition(3) for t in tables]
    assert_same_rows(rows_of(fleet.bus_status_snapshot(*flipped)), baseline)
